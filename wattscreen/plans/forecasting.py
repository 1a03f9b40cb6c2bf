"""Jobs for fold construction, backtesting and forecast model selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wattscreen.models import methods
from wattscreen.models.backtest import (
    FORECAST_COLUMNS,
    BacktestResult,
    run_backtest,
    compare_methods,
)
from wattscreen.models.base import Forecaster
from wattscreen.models.encoding import design_table
from wattscreen.models.folds import (
    Fold,
    clipping_report,
    union_folds,
    build_rolling_folds,
)
from wattscreen.models.inputs import FORECAST_INPUTS
from wattscreen.operators import metrics
from wattscreen.operators.checks import require_no_violations
from wattscreen.operators.grouping import union_all, union_with_source
from wattscreen.operators.quality import audit_model_inputs
from wattscreen.plans.views import Views
from wattscreen.runtime.scratch import create_literal_df, materialise
from wattscreen.runtime.session import map_concurrently, run_concurrently
from wattscreen.schema import SCORING_YEAR, TEST_YEARS
from wattscreen.sources.warehouse import Warehouse

FOREST_FORECASTS = "forest_forecasts"
TRACE_SCHEMA = "boosting_round int, training_rows bigint, held_out_rows bigint, fit_loss double, held_out_loss double"


def validated_folds(
    warehouse: Warehouse, features: DataFrame, test_years: Sequence[int] = TEST_YEARS
) -> list[Fold]:
    """Build the folds and report the rows excluded for null inputs. Raise on any other data quality violation."""

    def validate() -> None:
        violation_counts = audit_model_inputs(
            features, FORECAST_INPUTS.names, stored=True
        )
        audit = warehouse.report("model_input_faults").publish(violation_counts)
        has_violations = expr(
            "non_finite_cells + non_positive_targets + duplicate_rows > 0"
        )
        require_no_violations(
            audit, has_violations, "The features are not fit to train on"
        )

    return run_concurrently(
        warehouse.spark,
        validate,
        lambda: build_rolling_folds(features, FORECAST_INPUTS, test_years),
    )[1]


def publish_forest_backtest(
    warehouse: Warehouse, features: DataFrame, test_years: Sequence[int] = TEST_YEARS
) -> BacktestResult:
    """Backtest the selected random forest, publish its forecasts, and report its metrics alongside the baseline's."""
    result = run_backtest(
        methods.SELECTED_FOREST, validated_folds(warehouse, features, test_years)
    )
    forecasts = result.forecasts().select(*FORECAST_COLUMNS)

    def report_metrics() -> None:
        baseline_metrics = metrics.metrics_by_fold(
            forecasts, forecast="baseline_prediction_kwh"
        )
        combined_metrics = union_with_source(
            {"random_forest": result.metrics(), "baseline": baseline_metrics}, "model"
        )
        warehouse.report("random_forest_metrics").publish(
            combined_metrics.orderBy("test_year", "model")
        )

    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(FOREST_FORECASTS).publish(forecasts),
        report_metrics,
    )
    return result


def fold_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fold's training and test rows as they are passed to the model."""
    return union_folds(
        build_rolling_folds(_load_model_inputs(spark, data_dir), FORECAST_INPUTS)
    )


def fold_clip_bounds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each fold's clipping bounds and the number of clipped test values."""
    folds = build_rolling_folds(_load_model_inputs(spark, data_dir), FORECAST_INPUTS)
    return (
        Warehouse(spark, output_dir)
        .report("fold_clip_bounds")
        .publish(clipping_report(folds))
    )


def encode_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise and encode each fold using parameters fitted on its training rows only."""
    return union_all(
        map_concurrently(
            spark,
            design_table,
            build_rolling_folds(_load_model_inputs(spark, data_dir), FORECAST_INPUTS),
        )
    )


def baseline_backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the naive baseline (previous year's total), per test year and overall."""
    forecasts = Views(spark, data_dir).baseline_forecasts()
    return metrics.metrics_by_fold(
        forecasts.withColumnRenamed("target_year", "test_year")
    )


def backtest_random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the selected random forest's out-of-sample forecasts and report its error metrics."""
    warehouse = Warehouse(spark, output_dir)
    publish_forest_backtest(warehouse, _load_model_inputs(spark, data_dir))
    return warehouse.table(FOREST_FORECASTS).read()


def backtest_ridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return out-of-sample ridge regression forecasts and report their error metrics."""
    return _run_and_report_backtest(
        Warehouse(spark, output_dir), data_dir, "ridge", methods.RIDGE
    )


def backtest_extra_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return out-of-sample forecasts from extremely randomised trees and report their error metrics."""
    return _run_and_report_backtest(
        Warehouse(spark, output_dir), data_dir, "extra_trees", methods.EXTRA_TREES
    )


def backtest_boosted_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return out-of-sample boosted tree forecasts with each fold's tree count, and report their error metrics."""
    return _run_and_report_backtest(
        Warehouse(spark, output_dir), data_dir, "boosted_trees", methods.BOOSTED_TREES
    )


def boosting_stop_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fold's training and validation loss per boosting round, to inspect early stopping."""
    (fold,) = build_rolling_folds(
        _load_model_inputs(spark, data_dir), FORECAST_INPUTS, [SCORING_YEAR]
    )
    trace = methods.BOOSTED_TREES.fit(fold.train, fold.inputs).trace
    is_last = col("boosting_round") == trace[-1].boosting_round
    return create_literal_df(spark, trace, TRACE_SCHEMA).withColumn("is_last", is_last)


def improvement_over_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the selected random forest's improvement over the previous-year baseline, per fold and metric."""
    folds = build_rolling_folds(_load_model_inputs(spark, data_dir), FORECAST_INPUTS)
    return metrics.improvement_over_baseline(
        run_backtest(methods.SELECTED_FOREST, folds).forecasts()
    )


def compare_forecast_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report error metrics for all five methods on the same folds."""
    comparison = _publish_comparison(Warehouse(spark, output_dir), data_dir)
    return comparison.select("model", "test_year", *metrics.METRIC_COLUMNS)


def rank_forecast_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the five methods ranked by backtest performance; the top-ranked one should be deployed."""
    warehouse = Warehouse(spark, output_dir)
    return warehouse.report("model_ranking").publish(
        metrics.rank_models(_publish_comparison(warehouse, data_dir))
    )


def _load_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    features = Views(spark, data_dir).features()
    return materialise(
        features.select(
            "postcode",
            FORECAST_INPUTS.target,
            "baseline_prediction_kwh",
            *FORECAST_INPUTS.names,
        )
    )


def _run_and_report_backtest(
    warehouse: Warehouse, data_dir: str, name: str, method: Forecaster
) -> DataFrame:
    result = run_backtest(
        method,
        validated_folds(warehouse, _load_model_inputs(warehouse.spark, data_dir)),
    )
    warehouse.report(f"{name}_metrics").publish(result.metrics().orderBy("test_year"))
    return result.forecasts().select(
        *FORECAST_COLUMNS, *result.results[0].model.facts()
    )


def _publish_comparison(warehouse: Warehouse, data_dir: str) -> DataFrame:
    folds = validated_folds(warehouse, _load_model_inputs(warehouse.spark, data_dir))
    return warehouse.report("model_comparison").publish(
        compare_methods(methods.COMPARED_METHODS, folds)
    )
