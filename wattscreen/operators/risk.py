"""Explainable 0-100 risk score.

The score is a weighted sum of three components scaled to [0, 1]: area deprivation, the consumption
drop below the prediction interval, and the previous decline in consumption. Fitting the scales and
applying them are separate steps, so once they are fitted each row is scored independently.
"""

import math
from dataclasses import astuple, dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from wattscreen.errors import NotEnoughDataError
from wattscreen.functions.arithmetic import all_of, clamp_min, clamp
from wattscreen.operators.grouping import aggregate
from wattscreen.operators.intervals import (
    DROP,
    ERROR_SCALE,
    INTERVAL_COLUMNS,
    flag_anomalies,
)
from wattscreen.operators.quantiles import quantile, summarise
from wattscreen.schema import PERCENT_CHANGE_COLUMNS, CONTEXT_COLUMNS

COMPONENTS = ("deprivation_component", "drop_component", "previous_decline_component")
POINTS = ("deprivation_points", "unexpected_drop_points", "previous_decline_points")

# Inclusive lower bound of each risk band.
BANDS = {"Low": 0.0, "Moderate": 25.0, "High": 50.0, "Critical": 75.0}
# Published labels for the primary risk driver (in POINTS order) and the warning reason.
DRIVER_LABELS = (
    "Deprivation vulnerability",
    "Unexpected consumption drop",
    "Previous downward trend",
)
NO_DRIVER = "No active driver"
EQUAL_DRIVERS = "Multiple equal drivers"
REASON_BOTH = "Unexpected consumption drop and high deprivation"
REASON_DROP = "Unexpected consumption drop"
REASON_DEPRIVATION = "High deprivation vulnerability"
REASON_NONE = "No primary warning rule triggered"

MAX_DEPRIVED_DECILE = 3
SCALE_QUANTILE = 0.95
POINTS_EPSILON = 1e-12
SCORE_TOLERANCE = 1e-8

FLAGGED_COLUMNS = (
    *CONTEXT_COLUMNS,
    "actual_kwh",
    "baseline_prediction_kwh",
    "prediction_kwh",
    *INTERVAL_COLUMNS,
    *PERCENT_CHANGE_COLUMNS,
)
SCORED_COLUMNS = (
    *FLAGGED_COLUMNS,
    "deprivation_component",
    "drop_severity_raw",
    "drop_component",
    "previous_decline_raw",
    "previous_decline_component",
    *POINTS,
    "risk_score",
    "risk_band",
    "high_priority_warning",
    "primary_risk_driver",
    "warning_reason",
)
SCORE_RESULT_COLUMNS = (
    "imd_decile",
    "actual_kwh",
    "prediction_kwh",
    "lower_90_kwh",
    "upper_90_kwh",
    "anomaly_type",
    "risk_score",
    "risk_band",
    "high_priority_warning",
)
SCALES_SCHEMA = (
    "drop_rows bigint, drop_scale double, decline_rows bigint, decline_scale double"
)


@dataclass(frozen=True)
class Weights:
    """Component weights of the risk score. The defaults are exact thirds so that the maximum score is 100."""

    deprivation: Fraction | float = Fraction(1, 3)
    drop: Fraction | float = Fraction(1, 3)
    decline: Fraction | float = Fraction(1, 3)

    def __post_init__(self):
        if min(astuple(self)) < 0 or not math.isclose(sum(astuple(self)), 1):
            raise ValueError(f"Weights must add up to 1 and not be negative: {self}")


@dataclass(frozen=True)
class ScoringRules:
    """Fitted and configured parameters needed to score a forecast."""

    interval_threshold: float
    drop_scale: float
    decline_scale: float
    weights: Weights = Weights()

    def __post_init__(self):
        if not (
            self.interval_threshold >= 0
            and self.drop_scale > 0
            and self.decline_scale > 0
        ):
            raise ValueError(
                f"The threshold must not be negative and both scales must be positive: {self}"
            )


# Threshold and scales from the national calibration, frozen so that scores are comparable across years.
FROZEN_RULES = ScoringRules(
    interval_threshold=0.274257, drop_scale=0.264499, decline_scale=29.775560
)


class TieRule(NamedTuple):
    """Tolerances for a tie between the top two components, and whether a row with zero points is a tie."""

    absolute: float = 1e-9
    relative: float = 0.0
    no_points_is_a_tie: bool = False


STRICT_TIES = TieRule()
LOOSE_TIES = TieRule(absolute=1e-12, relative=1e-5, no_points_is_a_tie=True)


class IndicatorScales(NamedTuple):
    """Normalisation scale of each indicator (the value that gives maximum points) and its sample size."""

    drop_rows: int
    drop_scale: float
    decline_rows: int
    decline_scale: float


def with_indicators(flagged_df: DataFrame) -> DataFrame:
    """Add the raw drop severity and previous decline indicators; spikes and increases count as 0."""
    return flagged_df.withColumns(
        {
            "drop_severity_raw": clamp_min(
                expr(f"(lower_90_kwh - actual_kwh) / {ERROR_SCALE}"), 0.0
            ),
            "previous_decline_raw": clamp_min(
                expr("0 - prior_total_change_percent"), 0.0
            ),
        }
    )


def fit_scales(
    flagged_df: DataFrame, probability: float = SCALE_QUANTILE
) -> IndicatorScales:
    """Fit each indicator's scale as an upper quantile of its positive values. Raise if it has none."""
    positive_df = with_indicators(flagged_df).selectExpr(
        "nullif(drop_severity_raw, 0) AS drop_size",
        "nullif(previous_decline_raw, 0) AS decline_size",
    )
    scales_df = summarise(
        positive_df,
        [],
        drop_rows=count("drop_size"),
        drop_scale=quantile("drop_size", probability),
        decline_rows=count("decline_size"),
        decline_scale=quantile("decline_size", probability),
    )
    scales = IndicatorScales(*scales_df.first())
    if not (scales.drop_rows and scales.decline_rows):
        raise NotEnoughDataError(
            f"The risk scales need at least one drop and one earlier decline: {scales}"
        )
    return scales


def risk_band(score: Column) -> Column:
    """Map an unrounded score to its risk band; lower bounds are inclusive."""
    band = when(score.isNull(), None)
    for name, lower_bound in reversed(BANDS.items()):
        band = band.when(score >= lower_bound, name)
    return band


def primary_driver(tie_rule: TieRule = STRICT_TIES) -> Column:
    """Return the label of the component with the most points, or null if the score is null."""
    first, second, third = POINTS
    highest = greatest(*POINTS)
    second_highest = greatest(
        least(first, second), least(first, third), least(second, third)
    )
    label = (
        when(isnull("risk_score"), None)
        .when(
            highest <= POINTS_EPSILON,
            EQUAL_DRIVERS if tie_rule.no_points_is_a_tie else NO_DRIVER,
        )
        .when(
            highest - second_highest <= tie_rule.absolute + tie_rule.relative * highest,
            EQUAL_DRIVERS,
        )
    )
    for points_column, name in zip(POINTS, DRIVER_LABELS):
        label = label.when(col(points_column) == highest, name)
    return label


def score_forecasts(
    forecasts: DataFrame, rules: ScoringRules, tie_rule: TieRule = STRICT_TIES
) -> DataFrame:
    """Add the interval, anomaly, component, points, score, band, warning and explanation columns.

    A null decile gives a null score rather than a low one. No shuffle is needed, so this also
    works on streaming DataFrames.
    """
    scaled_indicators = (
        expr("(10 - double(imd_decile)) / 9"),
        col("drop_severity_raw") / rules.drop_scale,
        col("previous_decline_raw") / rules.decline_scale,
    )
    points = (
        float(100 * weight) * col(name)
        for name, weight in zip(COMPONENTS, astuple(rules.weights))
    )
    is_drop = col("anomaly_type") == DROP
    is_deprived = col("imd_decile") <= MAX_DEPRIVED_DECILE
    is_priority = is_drop & is_deprived
    reason = (
        when(is_priority, REASON_BOTH)
        .when(is_drop, REASON_DROP)
        .when(is_deprived, REASON_DEPRIVATION)
        .otherwise(REASON_NONE)
    )
    return (
        with_indicators(flag_anomalies(forecasts, rules.interval_threshold))
        .withColumns(
            {
                name: clamp(indicator, 0.0, 1.0)
                for name, indicator in zip(COMPONENTS, scaled_indicators)
            }
        )
        .withColumns(dict(zip(POINTS, points)))
        .withColumn("risk_score", clamp(expr(" + ".join(POINTS)), 0.0, 100.0))
        .withColumns(
            {
                "risk_band": risk_band(col("risk_score")),
                "high_priority_warning": coalesce(is_priority, lit(False)),
                "primary_risk_driver": primary_driver(tie_rule),
                "warning_reason": reason,
            }
        )
    )


def audit_scores(scored: DataFrame) -> DataFrame:
    """Return a one-row audit with value ranges and counts of missing, invalid or inconsistent values."""
    priority_condition = (
        f"anomaly_type = '{DROP}' AND imd_decile <= {MAX_DEPRIVED_DECILE}"
    )
    violations = {
        "missing_predictions": "prediction_kwh IS NULL",
        "missing_scores": "risk_score IS NULL",
        "invalid_scores": "risk_score NOT BETWEEN 0 AND 100",
        "invalid_priority_flags": f"high_priority_warning AND ({priority_condition}) IS NOT TRUE",
        "invalid_intervals": "prediction_kwh NOT BETWEEN lower_90_kwh AND upper_90_kwh",
        "non_additive_scores": f"abs(risk_score - ({' + '.join(POINTS)})) >= {SCORE_TOLERANCE}",
    }
    audit = aggregate(
        scored,
        [],
        row_count=count("*"),
        postcodes=count_distinct("postcode"),
        duplicate_postcodes=count("*") - count_distinct("postcode"),
        min_year=F.min("target_year"),
        max_year=F.max("target_year"),
        min_decile=F.min("imd_decile"),
        max_decile=F.max("imd_decile"),
        min_score=F.min("risk_score"),
        max_score=F.max("risk_score"),
        **{name: count_if(expr(condition)) for name, condition in violations.items()},
    )
    return audit.withColumn(
        "passed",
        all_of(col(name) == 0 for name in ("duplicate_postcodes", *violations)),
    )
