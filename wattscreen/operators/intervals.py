"""Conformal prediction intervals and detection of drop and spike anomalies.

Operates on forecasts from any model, given as a table with ``actual_kwh`` and ``prediction_kwh`` columns.
Errors are relative to the forecast, so a single threshold applies to postcodes of all sizes.
"""

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    when,
)

from wattscreen.errors import NotEnoughDataError
from wattscreen.functions.arithmetic import clamp_min, percent, fraction_where
from wattscreen.operators.grouping import (
    aggregate,
    for_sketching,
    with_percent_of_total,
)
from wattscreen.operators.quantiles import OrderStatistic, median, summarise

CONFIDENCE = 0.9
DROP = "Drop anomaly"
SPIKE = "Spike anomaly"
WITHIN = "Within expected range"
ERROR_COLUMNS = ("absolute_error_kwh", "relative_error")
INTERVAL_COLUMNS = (
    "lower_90_kwh",
    "upper_90_kwh",
    "inside_90_interval",
    "residual_kwh",
    "anomaly_type",
)
# Denominator for relative errors: the forecast, clamped to at least 1 kWh.
ERROR_SCALE = "greatest(prediction_kwh, 1)"

# Upward offset added to the requested quantile, ten times the sketch's maximum rank error.
ESTIMATE_MARGIN = 0.001
ESTIMATE_ACCURACY = 10_000

CALIBRATION_SCHEMA = "confidence double, calibration_rows bigint, threshold_rank bigint, threshold double"


class Calibration(NamedTuple):
    """A fitted relative error threshold and its rank among the calibration errors."""

    confidence: float
    calibration_rows: int
    threshold_rank: int
    threshold: float


def with_errors(forecasts_df: DataFrame) -> DataFrame:
    """Add the absolute error and the error relative to the forecast."""
    abs_error = "abs(actual_kwh - prediction_kwh)"
    return forecasts_df.selectExpr(
        "*",
        f"{abs_error} AS absolute_error_kwh",
        f"{abs_error} / {ERROR_SCALE} AS relative_error",
    )


def threshold_rank(row_count: int, confidence: float = CONFIDENCE) -> int:
    """Return the threshold's rank among the errors: the standard conformal rank plus one, to be conservative."""
    if row_count == 0:
        raise NotEnoughDataError(
            "There are no forecast errors to calibrate the intervals on"
        )
    return min(row_count, math.ceil(_to_fraction(confidence) * (row_count + 1)) + 1)


def calibrate(forecasts_df: DataFrame, confidence: float = CONFIDENCE) -> Calibration:
    """Compute the exact threshold from out-of-sample forecasts."""
    numerator, denominator = _to_fraction(confidence).as_integer_ratio()
    threshold_stat = OrderStatistic(
        "relative_error",
        lambda n: f"least({n} - 1, ({numerator} * ({n} + 1) + {denominator - 1}) div {denominator})",
    )
    row_count, threshold = summarise(
        with_errors(forecasts_df),
        [],
        errors=count("relative_error"),
        threshold=threshold_stat,
    ).first()
    return Calibration(
        confidence, row_count, threshold_rank(row_count, confidence), threshold
    )


def calibrate_approximately(
    forecasts_df: DataFrame, confidence: float = CONFIDENCE
) -> Calibration:
    """Estimate the threshold with a single quantile sketch.

    The estimate is never below the exact threshold, and its rank is higher by at most 0.2% of the rows.
    """
    errors_df = with_errors(forecasts_df).filter("relative_error IS NOT NULL")
    row_count = errors_df.count()
    rank = threshold_rank(row_count, confidence)
    estimate = percentile_approx(
        "relative_error",
        min(1.0, rank / row_count + ESTIMATE_MARGIN),
        ESTIMATE_ACCURACY,
    )
    return Calibration(
        confidence, row_count, rank, for_sketching(errors_df).agg(estimate).first()[0]
    )


def _to_fraction(confidence: float) -> Fraction:
    """Convert the confidence to an exact fraction: in floating point, 0.9 times a multiple of ten may round up."""
    if not 0 < confidence < 1:
        raise ValueError(f"The confidence lies between 0 and 1, not at {confidence}")
    return Fraction(confidence).limit_denominator(10_000)


def lower_bound(threshold: float) -> Column:
    """Return the interval's lower bound, clamped to at least 0."""
    return clamp_min(col("prediction_kwh") - threshold * expr(ERROR_SCALE), 0.0)


def interval_bounds(threshold: float) -> dict[str, Column]:
    """Return the lower and upper bounds around ``prediction_kwh``, keyed by column name."""
    return {
        "lower_90_kwh": lower_bound(threshold),
        "upper_90_kwh": col("prediction_kwh") + threshold * expr(ERROR_SCALE),
    }


def flag_anomalies(forecasts_df: DataFrame, threshold: float) -> DataFrame:
    """Add ``INTERVAL_COLUMNS`` and ``severity``, the relative distance outside the interval.

    Both bounds are inclusive. Rows missing an actual value or a forecast get nulls instead of a classification.
    """
    intervals_df = forecasts_df.withColumns(interval_bounds(threshold))
    is_below = expr("actual_kwh < lower_90_kwh")
    is_above = expr("actual_kwh > upper_90_kwh")
    is_inside = expr("actual_kwh BETWEEN lower_90_kwh AND upper_90_kwh")
    relative_distance = expr(
        f"greatest(lower_90_kwh - actual_kwh, actual_kwh - upper_90_kwh) / {ERROR_SCALE}"
    )
    return intervals_df.withColumns(
        {
            "inside_90_interval": is_inside,
            "residual_kwh": expr("actual_kwh - prediction_kwh"),
            "anomaly_type": when(is_below, DROP)
            .when(is_above, SPIKE)
            .when(is_inside, WITHIN),
            "severity": clamp_min(relative_distance, 0.0),
        }
    )


def count_anomaly_type(anomaly_type: str) -> Column:
    """Return an aggregate expression that counts rows of the given anomaly type."""
    return count_if(col("anomaly_type") == anomaly_type)


def evaluate_intervals(flagged: DataFrame, threshold: float) -> DataFrame:
    """Return a single-row summary of interval coverage and width."""
    metrics_df = summarise(
        flagged.withColumn("width_kwh", expr("upper_90_kwh - lower_90_kwh")),
        [],
        test_rows=count("*"),
        rows_outside=expr("count_if(NOT inside_90_interval)"),
        coverage=fraction_where("inside_90_interval"),
        mean_width_kwh=avg("width_kwh"),
        median_width_kwh=median("width_kwh"),
    )
    return metrics_df.select(lit(threshold).alias("threshold"), "*")


def anomaly_summary(flagged: DataFrame) -> DataFrame:
    """Return the row count and percentage for each anomaly type present."""
    return with_percent_of_total(
        aggregate(flagged, ["anomaly_type"], records=count("*"))
    )


def intervals_by_group(flagged: DataFrame, group_col: str) -> DataFrame:
    """Compute coverage and anomaly rates per non-null group, to check the threshold's fairness across groups."""
    metrics_df = aggregate(
        flagged.filter(isnotnull(group_col)),
        [group_col],
        records=count("*"),
        coverage=fraction_where("inside_90_interval"),
        average_actual_kwh=avg("actual_kwh"),
        average_prediction_kwh=avg("prediction_kwh"),
        drop_anomalies=count_anomaly_type(DROP),
        spike_anomalies=count_anomaly_type(SPIKE),
    )
    return metrics_df.withColumns(
        {
            f"{kind}_percent": percent(f"{kind}_anomalies", "records")
            for kind in ("drop", "spike")
        }
    )
