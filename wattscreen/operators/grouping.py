"""Deduplication and aggregation helpers, including total rows and empty groups for reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
)

from wattscreen.errors import DataCheckError
from wattscreen.functions.arithmetic import percent

MAX_YEARS = 1000
MAX_SKETCH_TASKS = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(
    dfs_by_source: Mapping[str, DataFrame], source_col: str
) -> DataFrame:
    """Apply ``union_all``, adding a leading column that identifies each row's source."""
    return union_all(
        df.select(lit(source).alias(source_col), "*")
        for source, df in dfs_by_source.items()
    )


def aggregate(df: DataFrame, by: Sequence[str], /, **aggregations: Column) -> DataFrame:
    """Compute named aggregations per group. If ``by`` is empty, return one row even for empty input."""
    return df.groupBy(*by).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )


def deduplicate_with_counts(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Return distinct rows with their occurrence counts."""
    return df.groupBy(*df.columns).agg(count("*").alias(count_col))


def row_weight(df: DataFrame) -> Column:
    """Return the row weight: the ``copies`` column if present, otherwise 1."""
    return col("copies") if "copies" in df.columns else lit(1)


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate to one row per key, adding a ``copies`` count and a ``conflicting`` flag.

    A key is conflicting when its min and max rows differ under null-safe comparison. Both use map-side
    aggregation, so each task shuffles one record per key regardless of skew. Existing ``copies`` and
    ``conflicting`` columns are carried forward.
    """
    value_columns = [
        name for name in df.columns if name not in (*key, "copies", "conflicting")
    ]
    row_struct = struct(*value_columns)
    copies = count("*")
    conflicting = F.min(row_struct) != F.max(row_struct)
    if "conflicting" in df.columns:
        copies = F.expr("sum(coalesce(copies, 1))")
        conflicting = conflicting | (count_if("conflicting") > 0)
    deduplicated_df = aggregate(
        df, key, smallest=F.min(row_struct), copies=copies, conflicting=conflicting
    )
    return deduplicated_df.select(*key, "smallest.*", "copies", "conflicting")


def deduplicate_postcode_years(panel_df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Deduplicate the given panel years like ``deduplicate_by_key``, with a single shuffle on postcode only.

    Each postcode has a fixed set of aggregates per year, so hot postcodes are still aggregated map-side.
    Downstream joins and windows on postcode reuse the partitioning without another shuffle.
    """
    if not years:
        return deduplicate_by_key(panel_df.limit(0), ["postcode", "year"])
    row_struct = f"struct({', '.join(name for name in panel_df.columns if name not in ('postcode', 'year'))})"

    def build_year_aggregate(year: int) -> str:
        year_filter = f"FILTER (WHERE year = {year})"
        min_row = f"min(row) {year_filter}"
        max_row = f"max(row) {year_filter}"
        copies = f"count(*) {year_filter}"
        return f"struct({year} AS year, {min_row} AS row, {copies} AS copies, {min_row} != {max_row} AS conflicting)"

    filtered_df = panel_df.filter(col("year").isin(list(years))).selectExpr(
        "postcode", "year", f"{row_struct} AS row"
    )
    aggregated_df = aggregate(
        filtered_df,
        ["postcode"],
        slots=F.expr(f"array({', '.join(map(build_year_aggregate, years))})"),
    )
    exploded_df = aggregated_df.select("postcode", inline("slots")).filter("copies > 0")
    return exploded_df.select("postcode", "year", "row.*", "copies", "conflicting")


def drop_conflicts(df: DataFrame) -> DataFrame:
    """Drop conflicting keys from the output of ``deduplicate_by_key``, treating them as missing."""
    return df.filter("NOT conflicting").drop("copies", "conflicting")


def for_sketching(df: DataFrame) -> DataFrame:
    """Cap the partition count, because a single task must merge the sketches from all partitions."""
    return df.coalesce(MAX_SKETCH_TASKS)


def with_empty_groups(df: DataFrame, **labels: Sequence) -> DataFrame:
    """Add a null-filled placeholder row per label combination, so every group appears after aggregation.

    Aggregates ignore nulls, so count an otherwise non-null column instead of ``*`` to exclude the placeholders.
    """
    placeholders_df = df.sparkSession.range(1, numPartitions=1).drop("id")
    for name, values in labels.items():
        placeholders_df = placeholders_df.withColumn(name, explode(lit(list(values))))
    return df.unionByName(placeholders_df, allowMissingColumns=True)


def with_total_group(df: DataFrame, key: str, total_label: str) -> DataFrame:
    """Emit each row twice: once with its key cast to string, and once with ``total_label`` as the key.

    Grouping by the key then gives a rollup that has a total row even for empty input. As with
    ``with_empty_groups``, do not count ``*``.
    """
    exploded_df = df.withColumn(
        key, explode(array(col(key).cast("string"), lit(total_label)))
    )
    return with_empty_groups(exploded_df, **{key: [total_label]})


def with_percent_of_total(
    report_df: DataFrame,
    count_col: str = "records",
    output_col: str = "records_percent",
) -> DataFrame:
    """Add each row's percentage of the ``count_col`` total. Meant for small reports, such as one row per decile."""
    return report_df.withColumn(
        output_col, percent(count_col, F.sum(count_col).over(Window.partitionBy()))
    )


def filter_latest_period(df: DataFrame, period_col: str) -> DataFrame:
    """Filter to the latest period, using a literal to allow predicate pushdown."""
    latest_period = df.agg(F.max(period_col)).first()[0]
    return df.filter(col(period_col) == lit(latest_period))


def distinct_years(df: DataFrame, year_col: str = "year") -> list[int]:
    """Return the sorted distinct years, for selecting partitions and folds."""
    years = [year for (year,) in df.select(year_col).distinct().take(MAX_YEARS + 1)]
    if len(years) > MAX_YEARS:
        raise DataCheckError(f"The year column has more than {MAX_YEARS} values")
    return sorted(years)
