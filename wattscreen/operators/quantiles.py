"""Exact quantiles for groups of any size, without sorting or shuffling the input rows.

Spark's exact ``percentile`` collects every distinct value of a group in one task. This module first
uses a mergeable sketch to find a narrow bracket guaranteed to contain the target rank. A final pass
counts the values up to the lower bound and collects only those strictly inside the bracket, which is
enough to select the exact rank. Each sketch pass narrows the bracket by a factor of about 150, and
passes repeat until it contains at most ``MAX_BRACKET_VALUES``: one pass handles 75 million values per
group, and three handle a trillion. Ties cannot prevent convergence, because a frequent value becomes
one of the bounds.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from wattscreen.operators.grouping import aggregate, for_sketching
from wattscreen.operators.joins import GroupFigures

MAX_BRACKET_VALUES = 500_000
GRID_STEPS = 1000
# Bounds the sketch's rank error to half a grid step, so a one-step margin on each side is twice the error.
SKETCH_ACCURACY = 2 * GRID_STEPS
# Two steps around the target rank, two margin steps, and sketch error plus rounding at both bounds.
_MAX_BRACKET_FRACTION = 6 / GRID_STEPS


@dataclass(frozen=True)
class OrderStatistic:
    """The value at a zero-based position in a column's sorted non-null values.

    ``position`` maps the name of the non-null count column to an SQL expression for that position.
    Fractional positions are linearly interpolated.
    """

    column: str
    position: Callable[[str], str]


def quantile(column: str, fraction: float) -> OrderStatistic:
    """Return the order statistic for an exact, linearly interpolated quantile."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A quantile's fraction lies between 0 and 1, not {fraction}")
    return OrderStatistic(
        column, lambda count_col: f"({count_col} - 1) * {float(fraction)!r}D"
    )


def median(column: str) -> OrderStatistic:
    """Return the order statistic for the exact median."""
    return quantile(column, 0.5)


def sketch_grid(value: str, steps: int, accuracy: int) -> Column:
    """Return an aggregate that estimates the quantiles 0, 1/steps, ..., 1 of an SQL expression."""
    fractions = ",".join(repr(step / steps) for step in range(steps + 1))
    return expr(
        f"percentile_approx({value}, cast(split('{fractions}', ',') AS array<double>), {accuracy})"
    )


def summarise(
    df: DataFrame, by: Sequence[str], /, **figures: Column | OrderStatistic
) -> DataFrame:
    """Like ``aggregate``, but also accepts order statistics, which are null for a group with no values.

    ``df`` is scanned at least twice, so it should be cheap to recompute. Avoid distinct counts in the
    same call: Spark would buffer a bracket for every distinct value.
    """
    order_stats = {
        name: agg for name, agg in figures.items() if isinstance(agg, OrderStatistic)
    }
    if not order_stats:
        return aggregate(df, by, **figures)
    searches = [_Search(name, statistic) for name, statistic in order_stats.items()]
    native_aggs = {
        name: agg for name, agg in figures.items() if name not in order_stats
    }
    bracketed = _with_brackets(df, by, searches)
    aggregated = aggregate(
        bracketed,
        by,
        **native_aggs,
        **_merge_dicts(search.last_tallies() for search in searches),
    )
    return aggregated.withColumns(
        {search.name: search.result() for search in searches}
    ).select(*by, *figures)


def _with_brackets(
    df: DataFrame, by: Sequence[str], searches: Sequence["_Search"]
) -> DataFrame:
    initial_bounds = _merge_dicts(search.open_bracket() for search in searches)
    too_wide_sql = " OR ".join(search.may_stay_too_wide() for search in searches)
    bracketed = df.withColumns(initial_bounds)
    while True:
        sketches = aggregate(
            for_sketching(bracketed),
            by,
            **_merge_dicts(search.sketch_tallies() for search in searches),
        )
        narrowed = sketches.withColumns(
            _merge_dicts(search.narrowed_bracket() for search in searches)
        )
        brackets = GroupFigures.compute(
            narrowed.select(*by, *initial_bounds, expr(too_wide_sql).alias("too_wide")),
            by,
        )
        bracketed = brackets.attach_to(df)
        if not brackets.table.filter("too_wide").take(1):
            return bracketed


def _merge_dicts(mappings: Iterable[Mapping[str, Column]]) -> dict[str, Column]:
    return {name: column for mapping in mappings for name, column in mapping.items()}


class _Search:
    """Intermediate columns used to compute one order statistic, all prefixed with its name."""

    def __init__(self, name: str, statistic: OrderStatistic):
        self.name = name
        self.value = f"nanvl(double({statistic.column}), NULL)"
        self.low = f"{name}_low"
        self.high = f"{name}_high"
        self.count = f"{name}_count"
        self.passed = f"{name}_passed"
        self.inside = f"{name}_inside"
        self.grid = f"{name}_grid"
        self.values = f"{name}_values"
        self.under = f"{name}_under"
        self.reached = f"{name}_reached"
        self.position = f"({statistic.position(self.count)})"
        self.value_if_inside = f"if({self.value} > {self.low} AND {self.value} < {self.high}, {self.value}, NULL)"

    def open_bracket(self) -> Mapping[str, Column]:
        return {self.low: lit(float("-inf")), self.high: lit(float("inf"))}

    def sketch_tallies(self) -> Mapping[str, Column]:
        return {
            **self._tallies(),
            self.inside: expr(f"count({self.value_if_inside})"),
            self.grid: sketch_grid(self.value_if_inside, GRID_STEPS, SKETCH_ACCURACY),
        }

    def narrowed_bracket(self) -> Mapping[str, Column]:
        """Return bounds one grid step beyond the target ranks, keeping the previous bound if outside the grid."""

        def compute_bound(round_func: str, margin: int, previous_bound: str) -> Column:
            fraction = f"try_divide({round_func}{self.position} + 1 - {self.passed}, {self.inside})"
            grid_index = f"int({round_func}(least(greatest({fraction}, 0), 1) * {GRID_STEPS})) + {margin}"
            return expr(f"coalesce(get({self.grid}, {grid_index}), {previous_bound})")

        return {
            self.low: compute_bound("floor", -1, self.low),
            self.high: compute_bound("ceil", 1, self.high),
        }

    def may_stay_too_wide(self) -> str:
        return f"{self.inside} > {int(MAX_BRACKET_VALUES / _MAX_BRACKET_FRACTION)}"

    def last_tallies(self) -> Mapping[str, Column]:
        return {
            **self._tallies(),
            self.under: expr(f"count_if({self.value} < {self.low})"),
            self.reached: expr(f"count_if({self.value} <= {self.high})"),
            self.values: expr(f"sort_array(collect_list({self.value_if_inside}))"),
        }

    def result(self) -> Column:
        """Return the statistic, validating against exact counts that the bracket contains its rank."""
        lower = self._value_at(f"floor{self.position}")
        upper = self._value_at(f"ceil{self.position}")
        return expr(f"""CASE
                WHEN {self.count} = 0 THEN NULL
                WHEN floor{self.position} < {self.under} OR ceil{self.position} >= {self.reached}
                    THEN raise_error('The rows changed between two passes of a quantile search')
                WHEN {lower} = {upper} THEN {lower}
                ELSE {lower} + ({upper} - {lower}) * ({self.position} - floor{self.position})
            END""")

    def _tallies(self) -> Mapping[str, Column]:
        return {
            self.low: expr(f"max({self.low})"),
            self.high: expr(f"max({self.high})"),
            self.count: expr(f"count({self.value})"),
            self.passed: expr(f"count_if({self.value} <= {self.low})"),
        }

    def _value_at(self, position: str) -> str:
        offset = f"{position} - {self.passed}"
        return f"if({offset} < 0, {self.low}, coalesce(get({self.values}, try_cast({offset} AS int)), {self.high}))"
