"""Simple anomaly screening: standardise residuals by area and combine them into a national risk percentile."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    lit,
    try_divide,
    when,
)

from wattscreen.functions.arithmetic import percent, stddev_or_null
from wattscreen.operators.grouping import aggregate, filter_latest_period
from wattscreen.operators.joins import join_group_aggregates
from wattscreen.operators.ranking import (
    top_rows,
    with_approximate_rank,
    with_average_rank,
)

DROP_CUTOFF = -2.5
# Weights of the residual, year-over-year change and deprivation in the raw risk score.
RESIDUAL_WEIGHT = 0.6
CHANGE_WEIGHT = 0.3
DEPRIVATION_WEIGHT = 0.1

SCREENED_COLUMNS = (
    "postcode",
    "year",
    "outward",
    "sector",
    "total_kwh",
    "yoy_total",
    "imd_decile",
    "prediction_kwh",
)


def with_zscores(df: DataFrame, by: list[str], **columns: Column) -> DataFrame:
    """Add each column's z-score within its group, using the population standard deviation; null if constant.

    The moments are aggregated and joined back because a window would need a whole group in one task.
    """
    means = {f"{name}_mean": avg(column) for name, column in columns.items()}
    stddevs = {
        f"{name}_spread": stddev_or_null(column) for name, column in columns.items()
    }
    zscores = {
        name: try_divide(column - col(f"{name}_mean"), f"{name}_spread")
        for name, column in columns.items()
    }
    moments = aggregate(df, by, **means, **stddevs)
    return (
        join_group_aggregates(df, moments, by, many=bool(by))
        .withColumns(zscores)
        .drop(*means, *stddevs)
    )


def flag_low_residuals(
    forecasts: DataFrame, area_col: str = "outward", cutoff: float = DROP_CUTOFF
) -> DataFrame:
    """Add the residual and its z-score per area across all years, and flag z-scores at or below ``cutoff``."""
    residuals = forecasts.withColumn("residual_kwh", expr("total_kwh - prediction_kwh"))
    standardised = with_zscores(
        residuals, [area_col], resid_z=when(isnotnull(area_col), col("residual_kwh"))
    )
    return standardised.withColumn(
        "anomaly_drop", coalesce(col("resid_z") <= cutoff, lit(False))
    )


def with_percentile_risk(flagged: DataFrame, exact: bool = True) -> DataFrame:
    """Add ``risk_raw`` and its percentile rank (0 to 100) among non-null scores. ``flagged`` should be materialised."""
    zscores = with_zscores(
        flagged,
        [],
        change_z=col("yoy_total"),
        deprivation_z=expr("11 - double(imd_decile)"),
    )
    raw_risk = (
        -RESIDUAL_WEIGHT * col("resid_z")
        - CHANGE_WEIGHT * col("change_z")
        + DEPRIVATION_WEIGHT * col("deprivation_z")
    )
    scored = zscores.select(*flagged.columns, raw_risk.alias("risk_raw"))
    ranked = (
        with_average_rank(scored, "risk_raw")
        if exact
        else with_approximate_rank(scored, "risk_raw")
    )
    return ranked.select(
        *scored.columns, percent("rank", "ranked_rows").alias("risk_percentile")
    )


def top_risk_in_latest_year(
    ranked: DataFrame, count: int = 50, tie_breaks: Sequence[str] = ()
) -> DataFrame:
    """Return the latest year's top rows by risk percentile, breaking ties by postcode and then ``tie_breaks``."""
    latest = filter_latest_period(ranked, "year").filter("risk_percentile IS NOT NULL")
    return top_rows(
        latest, [desc("risk_percentile"), *map(asc, ["postcode", *tie_breaks])], count
    )


def select_flagged_drops(
    flagged: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return flagged consumption drops across all years, with the columns needed to investigate them."""
    return flagged.filter("anomaly_drop").select(
        *extra_cols,
        "year",
        "postcode",
        "outward",
        "resid_z",
        "residual_kwh",
        "prediction_kwh",
        "total_kwh",
        "imd_decile",
    )
