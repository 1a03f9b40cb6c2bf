"""Forecast error metrics and model comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    rank,
    row_number,
    struct,
    when,
)

from wattscreen.functions.arithmetic import sum_columns, percent, is_non_constant
from wattscreen.operators.grouping import aggregate, with_total_group
from wattscreen.schema import OVERALL

METRIC_COLUMNS = ("test_rows", "mae", "rmse", "mape_percent", "smape_percent", "r2")
METRIC_LABELS = {
    "mae": "MAE",
    "rmse": "RMSE",
    "mape_percent": "MAPE",
    "smape_percent": "sMAPE",
}
RANKED_METRICS = {"mae": "mae_rank", "rmse": "rmse_rank", "mape_percent": "mape_rank"}
MIN_DIVISOR = 1e-9


def error_metrics(
    actual: str = "actual_kwh",
    forecast: str = "prediction_kwh",
    min_divisor: float = 0.0,
) -> dict[str, Column]:
    """Return aggregate expressions for ``METRIC_COLUMNS``.

    MAPE and sMAPE clamp their divisors to at least ``min_divisor`` and exclude rows where the divisor is still 0.
    """
    abs_error = f"abs({actual} - {forecast})"
    mse = f"avg({abs_error} * {abs_error})"
    mape_divisor = f"greatest(abs({actual}), {min_divisor!r}D)"
    smape_divisor = f"greatest(abs({actual}) + abs({forecast}), {min_divisor!r}D)"
    return {
        "test_rows": count(actual),
        "mae": expr(f"avg({abs_error})"),
        "rmse": expr(f"sqrt({mse})"),
        "mape_percent": expr(f"100 * avg(try_divide({abs_error}, {mape_divisor}))"),
        "smape_percent": expr(
            f"100 * avg(try_divide(2 * {abs_error}, {smape_divisor}))"
        ),
        "r2": when(
            is_non_constant(actual), expr(f"1 - try_divide({mse}, var_pop({actual}))")
        ),
    }


def metrics_by_fold(
    forecasts_df: DataFrame, forecast: str = "prediction_kwh", **extra_metrics: Column
) -> DataFrame:
    """Compute error metrics per ``test_year``, plus an overall row that pools all rows instead of averaging years."""
    folds_df = with_total_group(forecasts_df, "test_year", OVERALL)
    return aggregate(
        folds_df, ["test_year"], **error_metrics(forecast=forecast), **extra_metrics
    )


def improvement_over_baseline(
    forecasts_df: DataFrame, min_divisor: float = 0.0
) -> DataFrame:
    """Compute the percentage improvement over the baseline on the same rows, per fold and metric."""
    baseline_metrics = error_metrics(
        forecast="baseline_prediction_kwh", min_divisor=min_divisor
    )
    model_metrics = error_metrics(min_divisor=min_divisor)
    metric_pairs = (
        struct(
            lit(label).alias("metric"),
            baseline_metrics[name].alias("baseline_value"),
            model_metrics[name].alias("model_value"),
        )
        for name, label in METRIC_LABELS.items()
    )
    folds_df = aggregate(
        with_total_group(forecasts_df, "test_year", OVERALL),
        ["test_year"],
        test_rows=model_metrics["test_rows"],
        pairs=array(*metric_pairs),
    )
    improvement = percent(expr("baseline_value - model_value"), "baseline_value")
    return folds_df.select("*", inline("pairs")).select(
        "test_year",
        "metric",
        "test_rows",
        "baseline_value",
        "model_value",
        improvement.alias("improvement_percent"),
    )


def yearly_improvement(forecasts_df: DataFrame, min_divisor: float = 0.0) -> DataFrame:
    """Compute ``improvement_over_baseline`` for each ``target_year`` of a flagged or scored table."""
    improvement_df = improvement_over_baseline(
        forecasts_df.withColumnRenamed("target_year", "test_year"), min_divisor
    )
    return improvement_df.filter(col("test_year") != OVERALL)


def rank_models(
    comparison_df: DataFrame, tie_breakers: Sequence[str] = ("mae", "model")
) -> DataFrame:
    """Rank models by their average rank across overall MAE, RMSE and MAPE. Position 1 is the best model."""
    rank_columns = {
        rank_col: rank().over(Window.orderBy(metric))
        for metric, rank_col in RANKED_METRICS.items()
    }
    return (
        comparison_df.filter(col("test_year") == OVERALL)
        .select("model", "test_rows", *RANKED_METRICS)
        .withColumns(rank_columns)
        .withColumn(
            "average_rank", sum_columns(map(col, rank_columns)) / len(rank_columns)
        )
        .withColumn(
            "final_position",
            row_number().over(Window.orderBy("average_rank", *tie_breakers)),
        )
    )
