"""Arithmetic and aggregate expressions that preserve nulls and handle division by zero."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    create_map,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def literal_map(mapping: Mapping) -> Column:
    """Build a literal map column from a small dictionary."""
    return create_map(*(lit(item) for pair in mapping.items() for item in pair))


def clamp_min(value: Column | str, lower: float) -> Column:
    """Return ``max(value, lower)``, preserving nulls, which ``greatest`` alone would replace with ``lower``."""
    return when(isnotnull(value), greatest(value, lit(lower)))


def clamp(value: Column | str, lower: float, upper: float) -> Column:
    """Clamp the value between ``lower`` and ``upper``, preserving nulls."""
    return when(isnotnull(value), least(greatest(value, lit(lower)), lit(upper)))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null if ``denominator`` is 0."""
    return try_divide(100.0 * to_column(numerator), denominator)


def percent_change(new: Column | str, old: Column | str) -> Column:
    """Return the change from ``old`` to ``new`` as a percentage of ``old``."""
    return percent(to_column(new) - to_column(old), old)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum the columns from left to right, returning null if any is null."""
    return reduce(operator.add, columns)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def all_positive(column_names: Iterable[str]) -> Column:
    """Check whether all the given columns are greater than 0."""
    return all_of(col(name) > 0 for name in column_names)


def any_null(column_names: Iterable[str]) -> Column:
    """Check whether any of the given columns is null."""
    return any_of(isnull(name) for name in column_names)


def is_non_finite(value: Column | str) -> Column:
    """Check whether a number is infinite or NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(to_column(value).cast("double")) >= float("inf")


def total(counts: Column | str) -> Column:
    """Aggregate function: sum a column of counts, returning 0 instead of null if there are no values."""
    return coalesce(F.sum(counts), lit(0))


def fraction_where(condition: Column | str) -> Column:
    """Aggregate function: return the fraction of rows (0 to 1) that satisfy the condition."""
    return avg(to_column(condition).cast("int"))


def is_non_constant(value: Column | str) -> Column:
    """Aggregate function: check whether values differ. Uses min/max as rounding can give a constant nonzero variance."""
    return F.min(value) < F.max(value)


def stddev_or_null(value: Column | str) -> Column:
    """Aggregate function: return the population standard deviation, or null for a constant column."""
    return when(is_non_constant(value), stddev_pop(value))


def correlation(left: Column | str, right: Column | str) -> Column:
    """Aggregate function: return the Pearson correlation of two non-null columns, or null if either is constant."""
    denominator = sqrt(covar_pop(left, left) * covar_pop(right, right))
    return when(
        is_non_constant(left) & is_non_constant(right),
        clamp(try_divide(covar_pop(left, right), denominator), -1.0, 1.0),
    )
