"""Expanding-window yearly folds: test on one year and train on all earlier years, with no test-year leakage."""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    expr,
    isnan,
    lit,
    log1p,
    posexplode,
    signum,
)

from wattscreen.errors import NotEnoughDataError
from wattscreen.functions.arithmetic import any_of, clamp
from wattscreen.models.inputs import ModelInputs
from wattscreen.operators.grouping import aggregate, distinct_years, union_all
from wattscreen.operators.quantiles import OrderStatistic, quantile, summarise
from wattscreen.runtime.scratch import create_literal_df
from wattscreen.schema import TEST_YEARS

CLIP_QUANTILES = {"lower": 0.01, "upper": 0.99}
CLIP_TOLERANCE = 1e-9
_BUCKETS_PER_LOG_UNIT = 8

Bounds = Mapping[str, tuple[float, float]]
# Histograms of training values: clipped column -> test year -> bucket -> count.
BucketCounts = Mapping[str, Mapping[int, Mapping[float, int]]]


def clip(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Clip each column in ``bounds`` to its range, preserving nulls."""
    return df.withColumns(
        {name: clamp(name, lower, upper) for name, (lower, upper) in bounds.items()}
    )


@dataclass(frozen=True)
class Fold:
    """The train/test split for one test year, with clipping bounds fitted on the preceding years."""

    rows: DataFrame
    inputs: ModelInputs
    test_year: int
    train_rows: int
    test_rows: int
    bounds: Bounds

    @cached_property
    def clipped(self) -> DataFrame:
        """All rows, including those after the test year, clipped to this fold's bounds."""
        return clip(self.rows, self.bounds)

    @property
    def train(self) -> DataFrame:
        """The clipped rows before the test year."""
        return self.clipped.filter(f"{self.inputs.period} < {self.test_year}")

    @property
    def test(self) -> DataFrame:
        """The clipped rows of the test year."""
        return self.clipped.filter(f"{self.inputs.period} = {self.test_year}")

    @property
    def labelled(self) -> DataFrame:
        """The training and test rows, labelled by a ``role`` column."""
        period, year = self.inputs.period, self.test_year
        return self.clipped.filter(f"{period} <= {year}").selectExpr(
            f"{year} AS test_year",
            f"if({period} = {year}, 'test', 'train') AS role",
            "*",
        )


def usable_years(df: DataFrame, inputs: ModelInputs) -> list[int]:
    """Return the years that have complete rows. All but the first can be test years."""
    return distinct_years(inputs.complete_rows(df), inputs.period)


def build_rolling_folds(
    df: DataFrame, inputs: ModelInputs, test_years: Sequence[int] = TEST_YEARS
) -> list[Fold]:
    """Build one fold per test year in shared passes over the complete rows. Raise if a train or test set is empty."""
    if not test_years:
        raise NotEnoughDataError("A backtest needs complete rows of two years at least")
    folds = {
        fold.test_year: fold
        for fold in _fit_folds(df, inputs, test_years)
        if fold.test_rows
    }
    if missing_years := [year for year in test_years if year not in folds]:
        raise NotEnoughDataError(
            f"The folds for {missing_years} have no training rows or no test rows"
        )
    return [folds[year] for year in test_years]


def build_full_training_fold(
    df: DataFrame, inputs: ModelInputs, forecast_year: int
) -> Fold:
    """Build a fold that trains on all years before ``forecast_year`` and requires no test rows."""
    for fold in _fit_folds(df, inputs, [forecast_year]):
        return fold
    raise NotEnoughDataError(f"There are no training rows before {forecast_year}")


def _fit_folds(
    df: DataFrame, inputs: ModelInputs, test_years: Sequence[int]
) -> list[Fold]:
    """Build a fold for each test year that has training rows."""
    complete_df = inputs.complete_rows(df)
    period = inputs.period

    def assign_folds(source_df: DataFrame) -> DataFrame:
        fold_df = source_df.withColumn(
            "test_year", explode(lit(list(test_years)))
        ).filter(f"{period} <= test_year")
        return fold_df.withColumn("is_test", expr(f"{period} = test_year"))

    buckets_df = complete_df.select(
        period,
        posexplode(array(lit(0.0), *map(_log_bucket, inputs.clipped))).alias(
            "at", "grade"
        ),
    )
    counts_df = assign_folds(
        aggregate(buckets_df, buckets_df.columns, rows=F.count("*"))
    )
    counts = defaultdict(dict)
    for *key, bucket, count in (
        counts_df.groupBy("test_year", "is_test", "at", "grade")
        .sum("rows")
        .dropna()
        .collect()
    ):
        counts[tuple(key)][bucket] = count
    years = [year for year in test_years if counts[year, False, 0]]
    histograms = {
        name: {year: counts[year, False, i] for year in years}
        for i, name in enumerate(inputs.clipped, 1)
    }
    bounds = _compute_clip_bounds(
        assign_folds(complete_df).filter("NOT is_test"), years, histograms
    )
    return [
        Fold(
            complete_df,
            inputs,
            year,
            counts[year, False, 0][0],
            counts[year, True, 0].get(0, 0),
            bounds[year],
        )
        for year in years
    ]


def _log_bucket(name: str) -> Column:
    """Map values monotonically to signed log-scale buckets. About 11,000 buckets cover the full range of doubles."""
    value = expr(f"nanvl(double({name}), NULL)")
    return signum(value) * ceil(_BUCKETS_PER_LOG_UNIT * log1p(F.abs(value)))


def _compute_clip_bounds(
    train_df: DataFrame, years: Sequence[int], histograms: BucketCounts
) -> dict[int, Bounds]:
    """Compute each fold's exact clipping quantiles using only rows that fall in a tail of at least one column."""
    filters, aggs = [], {}
    for name, counts_by_year in histograms.items():
        for year, counts in counts_by_year.items():
            if counts:
                low, high = _tail_cutoffs(counts)
                is_tail = ((col(name) <= low) | (col(name) >= high)) & ~isnan(name)
                filters.append((col("test_year") == year) & is_tail)
        size_cases = " ".join(
            f"WHEN {year} THEN {sum(counts.values())}L"
            for year, counts in counts_by_year.items()
        )
        aggs |= _tail_quantiles(name, f"CASE test_year {size_cases} END")
    rows = (
        summarise(train_df.filter(any_of(filters)), ["test_year"], **aggs).take(
            len(years)
        )
        if filters
        else ()
    )
    quantiles = {(row.test_year, name): row[name] for row in rows for name in aggs}
    return {
        year: {
            name: tuple(
                quantiles.get((year, f"{name}_{side}")) for side in CLIP_QUANTILES
            )
            for name in histograms
        }
        for year in years
    }


def _tail_cutoffs(counts: Mapping[float, int]) -> tuple[float, float]:
    """Return tail cutoffs just past the inner edges of the buckets needed to interpolate the two clipping quantiles."""
    buckets = sorted(counts)
    cumsum = list(accumulate(counts[bucket] for bucket in buckets))
    lower, upper = ((cumsum[-1] - 1) * q for q in CLIP_QUANTILES.values())
    low = buckets[bisect_right(cumsum, math.ceil(lower))]
    high = buckets[bisect_right(cumsum, math.floor(upper))]
    log_cutoffs = np.array([low + (low < 0) + 0.01, high - (high > 0) - 0.01])
    with np.errstate(over="ignore"):
        return tuple(
            np.copysign(
                np.expm1(np.abs(log_cutoffs) / _BUCKETS_PER_LOG_UNIT), log_cutoffs
            ).tolist()
        )


def _tail_quantiles(name: str, size: str) -> dict[str, OrderStatistic]:
    """Express the clipping quantiles of ``size`` values as order statistics, adjusted for rows dropped between them."""
    lower_pos, upper_pos = (
        quantile(name, q).position(size) for q in CLIP_QUANTILES.values()
    )
    return {
        f"{name}_lower": OrderStatistic(name, lambda _: lower_pos),
        f"{name}_upper": OrderStatistic(
            name, lambda retained_count: f"{upper_pos} - ({size} - {retained_count})"
        ),
    }


def clipping_report(folds: Sequence[Fold]) -> DataFrame:
    """Report each fold's clipping bounds and the number of test values outside them."""
    df, inputs = folds[0].rows, folds[0].inputs
    bounds_df = create_literal_df(
        df.sparkSession,
        [
            (fold.test_year, name, fold.train_rows, fold.test_rows, *column_bounds)
            for fold in folds
            for name, column_bounds in fold.bounds.items()
        ],
        "test_year int, feature string, train_rows bigint, test_rows bigint, lower_bound double, upper_bound double",
    )
    long_df = df.unpivot(
        col(inputs.period).alias("test_year"), list(inputs.clipped), "feature", "value"
    )
    return aggregate(
        long_df.join(bounds_df, ["test_year", "feature"]),
        bounds_df.columns,
        test_rows_below=count_if(expr("lower_bound - value") > CLIP_TOLERANCE),
        test_rows_above=count_if(expr("value - upper_bound") > CLIP_TOLERANCE),
    )


def union_folds(folds: Sequence[Fold]) -> DataFrame:
    """Union all folds, selecting the test year, role, key, clipped features and target."""
    inputs = folds[0].inputs
    columns = dict.fromkeys(
        [
            "test_year",
            "role",
            "postcode",
            inputs.period,
            *inputs.categorical,
            *inputs.numeric,
        ]
    )
    return union_all(fold.labelled for fold in folds).select(*columns, inputs.target)
