"""Joins that guard against oversized broadcasts, data skew and duplicate keys."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    equal_null,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    when,
    xxhash64,
)

from wattscreen.functions.arithmetic import all_of, any_null, literal_map
from wattscreen.operators.checks import require_unique
from wattscreen.runtime.scratch import create_literal_df, materialise
from wattscreen.runtime.session import run_concurrently, get_shuffle_partitions

MAX_BROADCAST_GROUPS = 50_000
KEY_BUCKETS = 16_384
# A key bucket is hot if it holds more than 1 / HOT_KEY_SHARE_DIVISOR of all rows.
HOT_KEY_SHARE_DIVISOR = 200


@dataclass(frozen=True)
class GroupFigures:
    """Precomputed aggregates, one row per group, to be joined back to the source rows."""

    table: DataFrame
    by: Sequence[str]
    is_small: bool

    @classmethod
    def compute(
        cls, aggregates_df: DataFrame, by: Sequence[str], many: bool = False
    ) -> "GroupFigures":
        """Collect the aggregates to the driver, or materialise them if they exceed ``MAX_BROADCAST_GROUPS`` rows.

        Set ``many`` if the group count may be large, to materialise first and avoid recomputation.
        """
        materialised_df = materialise(aggregates_df) if many else None
        rows = (materialised_df or aggregates_df).take(MAX_BROADCAST_GROUPS + 1)
        if len(rows) > MAX_BROADCAST_GROUPS:
            return cls(
                materialised_df or materialise(aggregates_df), by, is_small=False
            )
        return cls(
            create_literal_df(aggregates_df.sparkSession, rows, aggregates_df.schema),
            by,
            is_small=True,
        )

    def attach_to(self, df: DataFrame) -> DataFrame:
        """Add the group aggregates to each row using a null-safe join.

        If ``by`` is empty, they are added as literals. A small table is broadcast, which avoids a shuffle and
        is unaffected by skew. A materialised table uses a shuffle join whose skewed partitions adaptive query
        execution (AQE) can split, which it would not do when joining directly to an aggregation.
        """
        if not self.by:
            field_values = zip(self.table.schema, self.table.first())
            return df.withColumns(
                {
                    field.name: lit(value).cast(field.dataType)
                    for field, value in field_values
                }
            )
        key_aliases = {name: f"group_{name}" for name in self.by}
        groups_df = self.table.withColumnsRenamed(key_aliases)
        join_condition = all_of(
            equal_null(name, alias) for name, alias in key_aliases.items()
        )
        return df.join(
            broadcast(groups_df) if self.is_small else groups_df, join_condition, "left"
        ).drop(*key_aliases.values())


def join_group_aggregates(
    df: DataFrame, aggregates_df: DataFrame, by: Sequence[str], many: bool = False
) -> DataFrame:
    """Compute per-group aggregates once and join them to the rows of each group."""
    return GroupFigures.compute(aggregates_df, by, many).attach_to(df)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    lookup_repeats: bool = False,
) -> DataFrame:
    """Run an inner, left or anti join, salting the hot keys of ``rows`` to spread them across tasks.

    A first pass counts rows per hash bucket of the join key. Only lookup rows in hot buckets are
    replicated, in proportion to the bucket size. The salt comes from the partition ID, which also separates
    identical rows and is stable across task retries. Milder skew is left to adaptive query execution (AQE).
    AQE cannot split the right side of a left join; set ``lookup_repeats`` to salt the lookup's hot keys too.
    """
    bucket = pmod(xxhash64(*key), lit(KEY_BUCKETS))
    hot_buckets, hot_lookup_keys = run_concurrently(
        rows.sparkSession,
        lambda: _find_hot_values(rows, bucket),
        lambda: lookup_repeats and _find_hot_keys(lookup_df, key, bucket),
    )
    join_keys = list(key)
    if hot_buckets:
        rows, lookup_df = _salt_and_replicate(
            rows, lookup_df, "salt", _salt_count(hot_buckets, bucket)
        )
        join_keys.append("salt")
    if not hot_lookup_keys:
        return rows.join(lookup_df, join_keys, how).drop("salt")
    num_salts = _salt_count(hot_lookup_keys, _key_hash(key))
    lookup_df, rows = _salt_and_replicate(
        lookup_df.withColumn("matched", lit(True)), rows, "lookup_salt", num_salts
    )
    # A hot lookup key always has a match, so drop replicas that are unmatched for their own salt value.
    joined_df = rows.join(lookup_df, [*join_keys, "lookup_salt"], how).filter(
        isnotnull("matched") | (num_salts == 1)
    )
    return joined_df.drop("salt", "lookup_salt", "matched")


def _find_hot_values(df: DataFrame, value: Column) -> dict[int, int]:
    """Find values that exceed the skew threshold and map each to the number of tasks it needs."""
    value_counts = (
        df.rollup(value.alias("value"))
        .count()
        .orderBy(desc("count"))
        .take(HOT_KEY_SHARE_DIVISOR + 1)
    )
    total_rows = value_counts[0]["count"] if value_counts else 0
    num_tasks = 4 * get_shuffle_partitions(df.sparkSession)
    return {
        candidate: math.ceil(num_tasks * row_count / total_rows)
        for candidate, row_count in value_counts
        if candidate is not None
        and row_count * min(HOT_KEY_SHARE_DIVISOR, num_tasks) > total_rows
    }


def _find_hot_keys(df: DataFrame, key: Sequence[str], bucket: Column) -> dict[int, int]:
    """Apply ``_find_hot_values`` to individual key hashes, counting only keys in hot buckets."""
    hot_buckets = list(_find_hot_values(df, bucket))
    return (
        _find_hot_values(df, when(bucket.isin(hot_buckets), _key_hash(key)))
        if hot_buckets
        else {}
    )


def _key_hash(key: Sequence[str]) -> Column:
    return when(~any_null(key), xxhash64(*key))


def _salt_count(salt_counts: Mapping[int, int], value: Column) -> Column:
    return coalesce(
        try_element_at(literal_map(salt_counts).cast("map<bigint, int>"), value), lit(1)
    )


def _salt_and_replicate(
    skewed_df: DataFrame, other_df: DataFrame, name: str, num_salts: Column
) -> tuple[DataFrame, DataFrame]:
    salt_values = explode(sequence(lit(0), num_salts - 1))
    return skewed_df.withColumn(
        name, spark_partition_id() % num_salts
    ), other_df.withColumn(name, salt_values)


def join_one_to_one(
    left_df: DataFrame,
    right_df: DataFrame,
    key: Sequence[str],
    table_names: tuple[str, str],
) -> DataFrame:
    """Left join two tables, raising an error that names the table if either has duplicate join keys."""
    run_concurrently(
        left_df.sparkSession,
        lambda: require_unique(left_df, key, table_names[0]),
        lambda: require_unique(right_df, key, table_names[1]),
    )
    return left_df.join(right_df, list(key), "left")
