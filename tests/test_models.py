"""Folds, ridge regression, the backtest protocol and permutation importance."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.support import assert_same_rows
from wattscreen.errors import DataCheckError, NotEnoughDataError
from wattscreen.models import encoding, folds, methods
from wattscreen.models.backtest import run_backtest
from wattscreen.models.folds import build_rolling_folds
from wattscreen.models.inputs import FORECAST_INPUTS, ModelInputs
from wattscreen.plans import forecasting
from wattscreen.plans.views import Views
from wattscreen.runtime.scratch import materialise


@pytest.fixture(scope="module")
def features(spark, odd_dir):
    return materialise(Views(spark, odd_dir).features())


@pytest.fixture(scope="module")
def latest(features):
    return FORECAST_INPUTS.complete_rows(features).where("target_year = 2024")


@pytest.mark.parametrize(
    "method",
    [
        methods.RIDGE,
        methods.SELECTED_FOREST,
        methods.EXTRA_TREES,
        replace(methods.BOOSTED_TREES, max_rounds=3),
    ],
    ids=["ridge", "forest", "extra trees", "boosted trees"],
)
def test_holdout_targets_and_future_rows_do_not_leak_into_forecasts(features, method):
    perturbed_df = features.withColumns(
        {
            "target_total_kwh": expr("if(target_year >= 2023, 1D, target_total_kwh)"),
            "prior_total_change_percent": expr(
                "if(target_year > 2023, 1e9, prior_total_change_percent)"
            ),
        }
    )
    baseline_forecasts, perturbed_forecasts = (
        run_backtest(method, build_rolling_folds(df, FORECAST_INPUTS, [2023]))
        .forecasts()
        .select("postcode", "prediction_kwh")
        for df in (features, perturbed_df)
    )
    assert_same_rows(baseline_forecasts, perturbed_forecasts)


@pytest.mark.parametrize("year", [2021, 2025])
def test_fold_without_train_or_test_rows_raises(features, year):
    with pytest.raises(NotEnoughDataError, match=str(year)):
        build_rolling_folds(features, FORECAST_INPUTS, [2023, year])


def test_duplicate_feature_rows_fail_validation(features, warehouse):
    with pytest.raises(DataCheckError, match="not fit"):
        forecasting.validated_folds(warehouse, features.union(features))


def test_rejects_high_cardinality_categorical_column(features, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_CATEGORY_VALUES", 50)
    with pytest.raises(DataCheckError, match="postcode"):
        encoding.Categories.fit(features, ["postcode"])


def test_clipping_bounds_are_exact_and_computed_from_tails_only(spark, monkeypatch):
    df = spark.range(9001, numPartitions=3).selectExpr(
        "int(2020 + ceil(id / 3000)) AS year",
        "1D AS y",
        "tan(id) * (1 + id div 3000) AS wide",
        "if(id % 7 = 0, double('NaN'), round(tan(3 * id) / 4)) AS tied",
    )
    row_counts, summarise = [], folds.summarise
    monkeypatch.setattr(
        folds,
        "summarise",
        lambda tails_df, by, **kwargs: row_counts.append(tails_df.count())
        or summarise(tails_df, by, **kwargs),
    )
    inputs = ModelInputs("y", "y", "year", numeric=("wide",), clipped=("wide", "tied"))
    pdf = df.toPandas()
    first_fold, *later_folds = build_rolling_folds(df, inputs, [2021, 2022, 2023])
    assert (first_fold.train_rows, first_fold.test_rows, first_fold.bounds) == (
        1,
        3000,
        {"wide": (0, 0), "tied": (None, None)},
    )
    for fold in later_folds:
        train_pdf = pdf[pdf["year"] < fold.test_year]
        assert (fold.train_rows, fold.test_rows) == (len(train_pdf), 3000)
        for column in inputs.clipped:
            assert fold.bounds[column] == pytest.approx(
                np.nanquantile(train_pdf[column], [0.01, 0.99]), rel=1e-12
            )
    assert sum(row_counts) < 1000
