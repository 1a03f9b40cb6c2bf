"""Backtesting: fit a new model on each fold and materialise its out-of-sample forecasts."""

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from wattscreen.models.base import (
    RAW_PREDICTION,
    Forecaster,
    Model,
    with_non_negative_forecast,
)
from wattscreen.models.folds import Fold
from wattscreen.operators.grouping import union_all, union_with_source
from wattscreen.operators.metrics import metrics_by_fold
from wattscreen.runtime.scratch import materialise
from wattscreen.runtime.session import map_concurrently
from wattscreen.schema import OVERALL

FORECAST_COLUMNS = (
    "postcode",
    "test_year",
    "actual_kwh",
    "baseline_prediction_kwh",
    "prediction_kwh",
    "residual_kwh",
)


@dataclass(frozen=True)
class FoldResult:
    """The fitted model, materialised forecasts and timings for one fold."""

    fold: Fold
    model: Model
    forecasts: DataFrame
    fit_seconds: float
    forecast_seconds: float

    def facts(self) -> dict[str, float]:
        """Return fit statistics and timings for the metrics report."""
        return {
            **self.model.facts(),
            "fit_seconds": self.fit_seconds,
            "forecast_seconds": self.forecast_seconds,
        }


@dataclass(frozen=True)
class BacktestResult:
    """The results of one forecaster across all folds."""

    results: Sequence[FoldResult]

    def forecasts(self) -> DataFrame:
        """Return ``FORECAST_COLUMNS``, the raw prediction before flooring, and the fit statistics for every fold."""
        return union_all(
            result.forecasts.withColumns(
                {name: lit(value) for name, value in result.facts().items()}
            )
            for result in self.results
        )

    def metrics(self) -> DataFrame:
        """Return error metrics and floored forecast counts per fold and overall, with per-fold fit statistics."""
        fit_stats = {
            name: when(col("test_year") != OVERALL, F.max(name))
            for name in self.results[0].facts()
        }
        return metrics_by_fold(
            self.forecasts(),
            floored_forecasts=count_if(col(RAW_PREDICTION) < 0),
            **fit_stats,
        )


def run_backtest(method: Forecaster, folds: Sequence[Fold]) -> BacktestResult:
    """Run the folds concurrently, fitting each on its own training rows only."""
    spark = folds[0].rows.sparkSession
    total = sum(fold.train_rows for fold in folds)
    results = map_concurrently(
        spark,
        lambda fold: _run_fold(method.with_core_share(fold.train_rows / total), fold),
        folds,
    )
    return BacktestResult(results)


def compare_methods(
    methods: Mapping[str, Forecaster], folds: Sequence[Fold]
) -> DataFrame:
    """Backtest several methods on the same folds and return their metrics by year, with the overall rows last."""
    spark = folds[0].rows.sparkSession
    metrics_dfs = map_concurrently(
        spark, lambda method: run_backtest(method, folds).metrics(), methods.values()
    )
    return union_with_source(dict(zip(methods, metrics_dfs)), "model").orderBy(
        "test_year", "model"
    )


def _run_fold(method: Forecaster, fold: Fold) -> FoldResult:
    inputs = fold.inputs
    fit_start = time.perf_counter()
    model = method.fit(fold.train, inputs)
    fit_end = time.perf_counter()
    forecasts_df = with_non_negative_forecast(model.predict(fold.test)).selectExpr(
        "postcode",
        f"{inputs.period} AS test_year",
        f"{inputs.target} AS actual_kwh",
        f"{inputs.baseline} AS baseline_prediction_kwh",
        "prediction_kwh",
        f"{inputs.target} - prediction_kwh AS residual_kwh",
        RAW_PREDICTION,
    )
    return FoldResult(
        fold,
        model,
        materialise(forecasts_df),
        fit_end - fit_start,
        time.perf_counter() - fit_end,
    )
