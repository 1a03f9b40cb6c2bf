"""Consecutive-year and positional lag features. Both expect one row per postcode and year, as returned by
``deduplicate_by_key``, so the size of each postcode's window partition is bounded by the number of years.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, log1p, try_divide

from wattscreen.functions.arithmetic import all_positive, percent_change
from wattscreen.operators.grouping import drop_conflicts
from wattscreen.schema import CONTEXT_COLUMNS, MEASURES, PANEL_COLUMNS, TARGET_YEARS

LAGS = (1, 2)
LAGGED_MEASURES = tuple(f"lag{lag}_{measure}" for lag in LAGS for measure in MEASURES)
LOGGED_MEASURES = ("lag1_total_kwh", "lag2_total_kwh", "lag1_meters", "lag2_meters")
MIDDLE_DECILE = 5


def history_years(target_years: Sequence[int]) -> list[int]:
    """Return all years needed to build features for the target years."""
    return sorted({year - lag for year in target_years for lag in (0, *LAGS)})


def build_forecast_features(
    postcode_years_df: DataFrame, target_years: Sequence[int] | None = TARGET_YEARS
) -> DataFrame:
    """Build features for postcode-years with a positive total and all measures positive in both preceding years.

    To prevent target leakage, a row's own measures are used only for its target.
    If ``target_years`` is ``None``, every year with eligible rows is a target year.
    """
    valid_df = drop_conflicts(postcode_years_df)
    is_target = lit(True)
    if target_years is not None:
        valid_df = valid_df.filter(col("year").isin(history_years(target_years)))
        is_target = col("year").isin(list(target_years))
    eligible_df = _with_history(valid_df.withColumn("target_year", col("year"))).filter(
        is_target & (col("total_kwh") > 0)
    )
    targets = col("total_kwh").alias("target_total_kwh"), log1p("total_kwh").alias(
        "target_log_total_kwh"
    )
    return eligible_df.select(*CONTEXT_COLUMNS, *targets, *_history_features())


def build_inference_features(
    postcode_years_df: DataFrame, target_year: int
) -> DataFrame:
    """Build unlabelled features for an unpublished year, taking context columns from the previous year."""
    history_df = drop_conflicts(postcode_years_df).filter(
        col("year").isin([target_year - lag for lag in LAGS])
    )
    eligible_df = _with_history(
        history_df.withColumn("target_year", col("year") + 1), years_ahead=1
    )
    return eligible_df.select(*CONTEXT_COLUMNS, *_history_features())


def next_year_baselines(postcode_years_df: DataFrame, target_year: int) -> DataFrame:
    """Return scoring baselines for postcodes with all measures positive in both years preceding ``target_year``."""
    history_df = drop_conflicts(postcode_years_df).filter(
        col("year").isin([target_year - lag for lag in LAGS])
    )
    change = percent_change("total_kwh", _lag("total_kwh", 1)).alias(
        "prior_total_change_percent"
    )
    baselines_df = history_df.filter(all_positive(MEASURES)).select(
        "postcode", "imd_decile", col("total_kwh").alias("prediction_kwh"), change
    )
    return baselines_df.filter("prior_total_change_percent IS NOT NULL")


def positional_lags(
    postcode_years_df: DataFrame,
    default_decile: int = MIDDLE_DECILE,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add lagged totals from the two previous records per postcode and ``within`` group, ignoring year gaps."""
    lagged_df = drop_conflicts(postcode_years_df).select(
        *within,
        *PANEL_COLUMNS,
        coalesce("imd_decile", lit(default_decile)).alias("imd_decile"),
        *(_lag("total_kwh", lag, within).alias(f"lag{lag}_total") for lag in LAGS),
    )
    non_null_df = lagged_df.filter(isnotnull("total_kwh") & isnotnull("lag1_total"))
    return non_null_df.withColumn("yoy_total", col("total_kwh") - col("lag1_total"))


def with_baseline_forecast(features_df: DataFrame) -> DataFrame:
    """Add ``actual_kwh`` and ``prediction_kwh``, using the previous year's total as a naive forecast."""
    return features_df.withColumns(
        {
            "actual_kwh": col("target_total_kwh"),
            "prediction_kwh": col("baseline_prediction_kwh"),
        }
    )


def _lag(column: str, offset: int, within: Sequence[str] = ()) -> Column:
    return F.lag(column, offset).over(
        Window.partitionBy(*within, "postcode").orderBy("year")
    )


def _with_history(df: DataFrame, years_ahead: int = 0) -> DataFrame:
    """Add lag columns and keep rows with all measures positive in both years preceding ``target_year``.

    ``years_ahead`` is the offset from a row's ``year`` to its ``target_year``.
    """
    lag_columns = {
        f"lag{lag}_{name}": _lag(name, lag - years_ahead)
        for lag in LAGS
        for name in ("year", *MEASURES)
    }
    return df.withColumns(lag_columns).filter(
        expr("lag2_year = target_year - 2") & all_positive(LAGGED_MEASURES)
    )


def _history_features() -> list[Column | str]:
    return [
        col("lag1_total_kwh").alias("baseline_prediction_kwh"),
        *LAGGED_MEASURES,
        *(log1p(name).alias(f"log_{name}") for name in LOGGED_MEASURES),
        *_prior_change(
            "total_kwh", "prior_total_change_kwh", "prior_total_change_percent"
        ),
        *_prior_change("meters", "prior_meter_change", "prior_meter_change_percent"),
        *_prior_change(
            "mean_kwh", "prior_mean_change_kwh", "prior_mean_change_percent"
        ),
        try_divide("lag1_mean_kwh", "lag1_median_kwh").alias("lag1_mean_median_ratio"),
    ]


def _prior_change(
    measure: str, diff_alias: str, percent_alias: str
) -> tuple[Column, Column]:
    lag1 = col(f"lag1_{measure}")
    lag2 = col(f"lag2_{measure}")
    return (lag1 - lag2).alias(diff_alias), percent_change(lag1, lag2).alias(
        percent_alias
    )
