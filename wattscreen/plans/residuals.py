"""Jobs for the simpler residual screen, which covers all countries and does not require consecutive years."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wattscreen.models.backtest import run_backtest
from wattscreen.models.base import RAW_PREDICTION
from wattscreen.models.folds import build_rolling_folds
from wattscreen.models.inputs import RESIDUAL_SCREEN_INPUTS, SAME_YEAR_INPUTS
from wattscreen.models.methods import SAME_YEAR_TREES
from wattscreen.operators import residuals
from wattscreen.operators.grouping import aggregate, union_with_source
from wattscreen.operators.joins import join_group_aggregates
from wattscreen.operators.metrics import error_metrics
from wattscreen.plans.views import Views
from wattscreen.runtime.scratch import materialise, materialised
from wattscreen.schema import PANEL_KEY, TEST_YEARS
from wattscreen.sources.warehouse import Warehouse


def outward_zscores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute z-scores of the change from the previous total per outward code, and publish the flagged drops."""
    flagged = _flag_yearly_changes(spark, data_dir)
    Warehouse(spark, output_dir).report("drop_register").publish(
        residuals.select_flagged_drops(flagged)
    )
    return flagged.drop("sector")


def drop_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postcode-years, across all years, whose change is a low outlier for their outward code."""
    return residuals.select_flagged_drops(_flag_yearly_changes(spark, data_dir))


def percentile_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each postcode-year on residual, change and deprivation, and add its exact percentile rank."""
    ranked = residuals.with_percentile_risk(_flag_yearly_changes(spark, data_dir))
    return ranked.select(*PANEL_KEY, "outward", "risk_raw", "risk_percentile")


def approx_percentile_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``percentile_risk`` to within about 0.1 percentile points, avoiding a global sort."""
    ranked = residuals.with_percentile_risk(
        _flag_yearly_changes(spark, data_dir), exact=False
    )
    return ranked.select(*PANEL_KEY, "risk_raw", "risk_percentile")


def top_percentile_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 postcodes with the highest risk percentile in the latest year."""
    top = residuals.top_risk_in_latest_year(
        residuals.with_percentile_risk(_flag_yearly_changes(spark, data_dir))
    )
    metric_columns = ("resid_z", "yoy_total", "imd_decile", "risk_percentile")
    return top.select("position", *PANEL_KEY, "outward", "sector", *metric_columns)


def backtest_same_year_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the errors of boosted trees that also see same-year figures, beside the previous total's.

    Those figures give the target away, so this shows what such a leak does to a backtest.
    """
    return publish_same_year_backtest(
        Warehouse(spark, output_dir), _load_lags(spark, data_dir)
    )


def residual_risk_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all postcode-years using one boosted model's residuals, and publish the top 50 and all flagged drops."""
    return publish_residual_screen(
        Warehouse(spark, output_dir), _load_lags(spark, data_dir)
    ).drop("sector")


def publish_same_year_backtest(
    warehouse: Warehouse, lags: DataFrame, test_years: Sequence[int] = TEST_YEARS
) -> DataFrame:
    """Backtest the same-year model on materialised positional lags, and publish model and baseline error metrics."""
    boosted = run_backtest(
        SAME_YEAR_TREES, build_rolling_folds(lags, SAME_YEAR_INPUTS, test_years)
    ).forecasts()
    forecasts = {
        "baseline": lags.selectExpr(
            "year AS test_year",
            "total_kwh AS actual_kwh",
            f"lag1_total AS {RAW_PREDICTION}",
        ),
        "boosted_trees": boosted.select("test_year", "actual_kwh", RAW_PREDICTION),
    }
    test_forecasts = union_with_source(forecasts, "model").filter(
        col("test_year").isin(list(test_years))
    )
    metrics = aggregate(
        test_forecasts, ["test_year", "model"], **error_metrics(forecast=RAW_PREDICTION)
    )
    report = metrics.select("test_year", "model", "test_rows", "mae", "rmse").orderBy(
        "test_year", "model"
    )
    return warehouse.report("same_year_metrics").publish(report)


def publish_residual_screen(
    warehouse: Warehouse, lags: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Fit one boosted model on materialised positional lags, and publish the residual-based risk ranking.

    ``within`` lists additional key columns, for when the same postcode can come from multiple sources.
    """
    features = RESIDUAL_SCREEN_INPUTS.complete_rows(lags)
    key_columns = [*within, *PANEL_KEY]
    fitted = SAME_YEAR_TREES.fit(features, RESIDUAL_SCREEN_INPUTS).predict(features)
    forecasts = fitted.withColumnRenamed(RAW_PREDICTION, "prediction_kwh").select(
        *within, *residuals.SCREENED_COLUMNS
    )
    ranked = warehouse.table("residual_risk").publish(
        residuals.with_percentile_risk(_materialise_flagged_residuals(forecasts))
    )
    reports = warehouse.publish_reports(
        top_risk_latest_year=lambda: residuals.top_risk_in_latest_year(
            ranked, tie_breaks=within
        ),
        drop_register=residuals.select_flagged_drops(ranked, within),
    )
    top_risk_flags = reports["top_risk_latest_year"].select(
        *key_columns, lit(True).alias("in_top_50")
    )
    return join_group_aggregates(ranked, top_risk_flags, key_columns).fillna(
        {"in_top_50": False}
    )


def _load_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialise(Views(spark, data_dir).positional_lags())


def _materialise_flagged_residuals(forecasts: DataFrame) -> DataFrame:
    """Flag low residuals and materialise the result so ranking passes do not repeat the join to area statistics."""
    with materialised(forecasts) as materialised_df:
        return materialise(residuals.flag_low_residuals(materialised_df))


def _flag_yearly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    features = RESIDUAL_SCREEN_INPUTS.complete_rows(
        Views(spark, data_dir).positional_lags()
    )
    return _materialise_flagged_residuals(
        features.withColumnRenamed("lag1_total", "prediction_kwh").select(
            *residuals.SCREENED_COLUMNS
        )
    )
