"""Distributed ranking and row numbering over whole tables.

An unpartitioned window would shuffle every row to one task. The exact functions here split the sort
order into range buckets (slices) of bounded size, count each slice, and offset each local rank by
the cumulative count.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    expr,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nanvl,
    pmod,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from wattscreen.functions.arithmetic import is_non_constant
from wattscreen.operators.grouping import aggregate, for_sketching, union_all
from wattscreen.operators.joins import join_group_aggregates
from wattscreen.operators.quantiles import sketch_grid
from wattscreen.runtime.scratch import materialise
from wattscreen.runtime.session import get_shuffle_partitions

MIN_SLICES, MAX_SLICES = 64, 5000
PERCENTILE_STEPS = 1000
# monotonically_increasing_id stores the per-partition row number in the lower 33 bits and the partition ID above them.
_PARTITION_SHIFT = 33


def top_rows(
    df: DataFrame, order: Sequence[Column], count: int, name: str = "position"
) -> DataFrame:
    """Return the first ``count`` rows by ``order``, numbered from 1. Each task emits only its local top rows."""
    return with_report_row_number(df.orderBy(*order).limit(count), order, name)


def with_report_row_number(
    report: DataFrame, order: Sequence[Column], name: str = "position"
) -> DataFrame:
    """Add row numbers to a small report, such as one row per region, in a single partition."""
    return report.select(row_number().over(Window.orderBy(*order)).alias(name), "*")


def with_row_number(
    df: DataFrame, order: Sequence[Column], name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Number the rows of each group from 1, and add the group's row count as ``ranked_rows``.

    End ``order`` with a key so that ties cannot skew a partition. The sorted rows are materialised
    before they are counted, so recomputation after an executor failure cannot renumber them.
    """
    ordered = materialise(
        df.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumn("sort_id", monotonically_increasing_id())
    )
    sliced = ordered.withColumn("slice", shiftright("sort_id", _PARTITION_SHIFT))
    with_counts = _with_slice_counts(sliced, by, first_id=F.min("sort_id"))
    return with_counts.select(
        *df.columns,
        expr("rows_before + sort_id - first_id + 1").alias(name),
        "ranked_rows",
    )


def flag_top_percent(
    df: DataFrame,
    value: str,
    tie_breaks: Sequence[Column],
    top_percent: float,
    name: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Flag the highest ``top_percent`` percent of each group's rows by ``value``, rounding up. Nulls sort last.

    Only the slice containing the cutoff is sorted; all other slices are flagged from their counts alone.
    """

    def is_in_top_percent(position: str) -> Column:
        return expr(f"100 * (rows_above + {position} - 1) < {top_percent} * group_rows")

    descending_key = -coalesce(
        nanvl(col(value).cast("double"), lit(math.inf)), lit(-math.inf)
    )
    sliced = _slice_by_value(
        df.withColumn("falling", descending_key), "falling", _num_slices(df)
    )
    renames = {"rows_before": "rows_above", "ranked_rows": "group_rows"}
    with_counts = _with_slice_counts(sliced, by).withColumnsRenamed(renames)
    is_boundary_slice = is_in_top_percent("1") != is_in_top_percent("slice_rows")
    boundary_rows = with_counts.filter(is_boundary_slice).select(
        *df.columns, "rows_above", "group_rows"
    )
    numbered = with_row_number(
        boundary_rows, [desc(value), *tie_breaks], "slice_place", by
    )
    combined = union_all(
        [
            with_counts.filter(~is_boundary_slice).withColumn("slice_place", lit(1)),
            numbered,
        ]
    )
    return combined.select(*df.columns, is_in_top_percent("slice_place").alias(name))


def with_average_rank(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Add the exact ascending ``rank``, averaging ties, and the group's ``ranked_rows``.

    A frequent value gets its own slice, whose rank is derived from the counts alone, so its rows are
    salted across tasks to avoid skew. Rows with a null value are also salted and get a null rank.
    """
    num_slices = _num_slices(df)
    with_counts = _with_slice_counts(
        _slice_by_value(df, value, num_slices), by, mixed=is_non_constant(value)
    )
    has_multiple_values = col("mixed")
    salt = when(has_multiple_values, 0).otherwise(
        pmod(xxhash64(*df.columns), lit(num_slices))
    )
    window = Window.partitionBy(*by, "slice", "salt").orderBy(value)
    window_rank_sum = F.rank().over(window) + F.count("*").over(window)
    min_plus_max_rank = when(has_multiple_values, window_rank_sum).otherwise(
        col("slice_rows") + 1
    )
    rank = when(isnotnull(value), col("rows_before") + min_plus_max_rank / 2)
    return with_counts.withColumn("salt", salt).select(
        *df.columns, rank.alias("rank"), "ranked_rows"
    )


def with_approximate_rank(df: DataFrame, value: str) -> DataFrame:
    """Approximate ``with_average_rank`` to within about 0.1% of the row count, without shuffling the input rows."""
    with_counts = _with_slice_counts(_slice_by_value(df, value, PERCENTILE_STEPS), ())
    rank = when(isnotnull(value), expr("rows_before + (slice_rows + 1) / 2"))
    return with_counts.select(*df.columns, rank.alias("rank"), "ranked_rows")


def weighted_quantiles(
    value_counts: DataFrame, value: str, by: Sequence[str], **fractions: float
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per group from distinct values weighted by ``copies``."""
    sliced = _with_slice_counts(
        _slice_by_value(value_counts, value, _num_slices(value_counts)),
        by,
        F.sum("copies"),
    )
    running_count = col("rows_before") + F.sum("copies").over(
        Window.partitionBy(*by, "slice").orderBy(value)
    )

    def interpolate_quantile(fraction: float) -> Column:
        position = (col("ranked_rows") - 1) * fraction
        lower, upper = (
            F.min(when(col("through") > func(position), col(value)))
            for func in (floor, ceil)
        )
        return lower + (upper - lower) * F.max(position - floor(position))

    aggs = {
        name: interpolate_quantile(fraction) for name, fraction in fractions.items()
    }
    return aggregate(sliced.withColumn("through", running_count), by, **aggs)


def _num_slices(df: DataFrame) -> int:
    return min(max(4 * get_shuffle_partitions(df.sparkSession), MIN_SLICES), MAX_SLICES)


def _slice_by_value(df: DataFrame, value: str, steps: int) -> DataFrame:
    """Bucket rows into slices in value order: one per estimated quantile and one per interval between quantiles."""
    grid = (
        for_sketching(df)
        .agg(sketch_grid(f"double({value})", steps, 4 * steps))
        .first()[0]
        or []
    )
    splits = {
        -math.inf,
        0.0,
        math.inf,
        *grid,
        *(math.nextafter(boundary, math.inf) for boundary in grid),
    }
    bucketizer = Bucketizer(
        splits=sorted(splits), inputCol="sliced_value", outputCol="slice"
    )
    # Adding 0 normalises -0.0 to 0.0, which the bucketizer would otherwise treat as different values.
    return bucketizer.transform(df.withColumn("sliced_value", col(value) + 0.0)).drop(
        "sliced_value"
    )


def _with_slice_counts(
    sliced: DataFrame, by: Sequence[str], rows: Column | None = None, **aggs: Column
) -> DataFrame:
    """Add row counts for the current slice, the group's preceding slices, and all of the group's slices."""
    key = [*by, "slice"]
    running_window = Window.partitionBy(*by).orderBy("slice")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = aggregate(
        sliced, key, slice_rows=F.count("slice") if rows is None else rows, **aggs
    ).withColumns(
        {
            "rows_before": F.sum("slice_rows").over(running_window) - col("slice_rows"),
            "ranked_rows": F.sum("slice_rows").over(group_window),
        }
    )
    return join_group_aggregates(sliced, counts, key)
