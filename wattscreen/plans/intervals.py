"""Jobs that calibrate the 90% prediction intervals and flag the drops and spikes outside them.

All except the two random forest jobs use the previous year's total as the forecast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from wattscreen.errors import NotEnoughDataError
from wattscreen.functions.arithmetic import any_null, fraction_where
from wattscreen.models.backtest import FORECAST_COLUMNS
from wattscreen.models.base import with_non_negative_forecast
from wattscreen.models.calibration import (
    FORECAST_VALUES,
    FULL_CONTEXT,
    CalibratedForecasts,
    with_feature_context,
)
from wattscreen.models.folds import build_rolling_folds
from wattscreen.models.inputs import FORECAST_INPUTS
from wattscreen.models.methods import SELECTED_FOREST
from wattscreen.operators import intervals, metrics, profiling
from wattscreen.operators.checks import require_unique
from wattscreen.operators.grouping import aggregate
from wattscreen.operators.joins import join_group_aggregates
from wattscreen.operators.risk import FLAGGED_COLUMNS
from wattscreen.plans.forecasting import FOREST_FORECASTS, publish_forest_backtest
from wattscreen.plans.views import Views
from wattscreen.runtime.scratch import create_literal_df, materialise
from wattscreen.runtime.session import run_concurrently
from wattscreen.schema import (
    AREA_COLUMNS,
    CALIBRATION_YEARS,
    CONTEXT_COLUMNS,
    FEATURE_KEY,
    SCORING_YEAR,
)
from wattscreen.sources.warehouse import Warehouse


def calibration_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of absolute and relative errors in the calibration set."""
    errors = profiling.unpivot_measures(
        intervals.with_errors(_load_calibration_rows(spark, data_dir)),
        intervals.ERROR_COLUMNS,
    )
    return profiling.describe(errors, intervals.ERROR_COLUMNS, [25, 50, 75]).select(
        "measure",
        "value_count",
        "mean",
        "stddev",
        "minimum",
        "p25",
        "p50",
        "p75",
        "maximum",
    )


def conformal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact relative error threshold for 90% interval coverage."""
    return create_literal_df(
        spark,
        [intervals.calibrate(_load_calibration_rows(spark, data_dir))],
        intervals.CALIBRATION_SCHEMA,
    )


def approx_conformal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold from a single quantile sketch, with its coverage. Sketch error only widens intervals."""
    forecasts = materialise(
        Views(spark, data_dir)
        .baseline_forecasts()
        .select("target_year", *FORECAST_VALUES)
    )
    calibration = intervals.calibrate_approximately(
        forecasts.filter(f"target_year < {SCORING_YEAR}")
    )
    flagged_df = CalibratedForecasts(forecasts, SCORING_YEAR, calibration).flagged
    coverage_df = aggregate(
        flagged_df,
        [],
        test_rows=count("*"),
        coverage=fraction_where("inside_90_interval"),
    )
    calibration_df = create_literal_df(
        spark, [calibration], intervals.CALIBRATION_SCHEMA
    ).drop("confidence")
    return join_group_aggregates(coverage_df, calibration_df, []).select(
        *calibration_df.columns, *coverage_df.columns
    )


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each postcode's prediction interval for the latest year, flagging drops and spikes outside it."""
    forecasts = materialise(Views(spark, data_dir).baseline_forecasts())
    _, calibrated = run_concurrently(
        spark,
        lambda: require_unique(forecasts, FEATURE_KEY, "The forecast table"),
        lambda: CalibratedForecasts.fit(forecasts),
    )
    return calibrated.flagged.select(*FLAGGED_COLUMNS, "severity")


def interval_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate interval coverage and width in the latest year."""
    calibrated = Views(spark, data_dir).calibrated_baseline(context=())
    return intervals.evaluate_intervals(
        calibrated.flagged, calibrated.calibration.threshold
    )


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drops, spikes and non-anomalous postcodes in the latest year."""
    return intervals.anomaly_summary(
        Views(spark, data_dir).calibrated_baseline(context=()).flagged
    )


def intervals_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interval coverage and anomaly rates per deprivation decile."""
    return intervals.intervals_by_group(
        Views(spark, data_dir).calibrated_baseline(context=()).flagged, "imd_decile"
    )


def split_conformal_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish split conformal intervals for a single random forest.

    The model is trained on the early years, calibrated on the next year and tested on the last.
    """
    features = materialise(Views(spark, data_dir).features())
    (fold,) = build_rolling_folds(features, FORECAST_INPUTS, [SCORING_YEAR - 1])
    if fold.rows.filter(f"target_year = {SCORING_YEAR}").isEmpty():
        raise NotEnoughDataError(
            f"There are no complete feature rows of {SCORING_YEAR} to test the intervals on"
        )
    model = SELECTED_FOREST.fit(fold.train, fold.inputs)
    predictions = with_non_negative_forecast(
        model.predict(fold.clipped.filter(f"target_year >= {fold.test_year}"))
    )
    forecasts = predictions.withColumnRenamed(fold.inputs.target, "actual_kwh").select(
        *CONTEXT_COLUMNS, *FORECAST_VALUES
    )
    calibrated = CalibratedForecasts.fit(materialise(forecasts))
    publish_intervals(Warehouse(spark, output_dir), "split_conformal", calibrated)
    return calibrated.by_role()


def rolling_conformal_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the production intervals, calibrated on the pooled backtest errors of the earlier folds."""
    warehouse = Warehouse(spark, output_dir)
    features = materialise(Views(spark, data_dir).features())
    publish_forest_backtest(warehouse, features)
    calibrated = calibrate_stored_backtest(warehouse, features)
    publish_intervals(warehouse, "rolling_conformal", calibrated)
    return calibrated.by_role()


def calibrate_stored_backtest(
    warehouse: Warehouse,
    features: DataFrame,
    test_year: int = SCORING_YEAR,
    context: Sequence[str] = FULL_CONTEXT,
) -> CalibratedForecasts:
    """Calibrate on the random forest's published backtest forecasts for the years before ``test_year``."""
    forecasts = with_feature_context(
        warehouse.table(FOREST_FORECASTS).read(FORECAST_COLUMNS), features, context
    )
    return CalibratedForecasts.fit(materialise(forecasts), test_year)


def publish_intervals(
    warehouse: Warehouse, name: str, calibrated: CalibratedForecasts
) -> None:
    """Publish the test year's intervals and report coverage, error metrics and forecasts with null area columns."""
    flagged_df = calibrated.flagged
    forecasts = calibrated.forecasts
    reports = {
        f"{name}_evaluation": lambda: intervals.evaluate_intervals(
            flagged_df, calibrated.calibration.threshold
        ),
        f"{name}_by_decile": lambda: intervals.intervals_by_group(
            flagged_df, "imd_decile"
        ),
        f"{name}_errors": lambda: metrics.yearly_improvement(flagged_df),
        f"{name}_without_context": forecasts.filter(any_null(AREA_COLUMNS)).select(
            *CONTEXT_COLUMNS
        ),
    }
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(f"{name}_intervals").publish(flagged_df),
        lambda: warehouse.publish_reports(**reports),
    )


def _load_calibration_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts = Views(spark, data_dir).baseline_forecasts(CALIBRATION_YEARS)
    return materialise(forecasts.select("actual_kwh", "prediction_kwh"))
