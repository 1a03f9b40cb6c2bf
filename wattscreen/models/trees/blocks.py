"""Training rows cached as a DataFrame of serialised NumPy blocks, with helpers to aggregate over them.

Tree training makes many passes over the same rows. Packing them into matrices once avoids converting
Spark rows on every pass. Blocks are derived deterministically from stored tables, so Spark can
recompute them from lineage if an executor is lost.
"""

import ctypes
import math
import pickle
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wattscreen.models.trees.nodes import take_unchecked

MIN_PARTITION_ROWS = 40_000
MAX_PARTITION_ROWS = 500_000
# Maximum number of partial results merged at once by a task or the driver.
MERGE_FAN_IN = 16
# Maximum number of partitions read by one task in a short pass.
PARTITIONS_PER_TASK = 16
# Number of rows a task buffers from Spark before processing them.
ROWS_PER_RUN = 1 << 17
# Values are rounded to this many significant bits to bound the number of candidate bin edges.
EDGE_DIGITS = 12
PACKED_SCHEMA = "key bigint, source bigint, payload binary"

# A block is (features with shape (columns, rows), targets, row hashes).
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def _pack(key: int, source: int, value: Any) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "key": [int(key)],
            "source": [source],
            "payload": [pickle.dumps(value, protocol=5)],
        }
    )


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, int, Any]]:
    for batch in batches:
        for key, source, payload in zip(
            batch["key"], batch["source"], batch["payload"]
        ):
            yield key.as_py(), source.as_py(), pickle.loads(payload.as_buffer())


def _return_free_memory() -> None:
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def _map_to_packed(df: DataFrame, func: Callable[[Iterator], Iterator]) -> DataFrame:
    """Run ``mapInArrow``, then release freed memory so idle workers do not stay at their peak memory usage."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _return_free_memory()

    return df.mapInArrow(map_partition, PACKED_SCHEMA)


def concat_blocks(chunks: list[Block]) -> Block:
    """Concatenate chunks into one block. Empties ``chunks`` while copying to avoid holding the rows in memory twice."""
    end = rows_at_last_release = sum(len(targets) for _, targets, _ in chunks)
    block = tuple(
        np.empty((*field.shape[:-1], end), field.dtype) for field in chunks[0]
    )
    while chunks:
        start = end - len(chunks[-1][1])
        for dest, field in zip(block, chunks.pop()):
            dest[..., start:end] = field
        if rows_at_last_release - (end := start) >= ROWS_PER_RUN:
            rows_at_last_release = end
            _return_free_memory()
    return block


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce small record batches into batches of roughly ``rows`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_rows := buffered_rows + len(batch)) >= rows:
            yield pa.Table.from_batches(buffer).combine_chunks().to_batches()[0]
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer).combine_chunks().to_batches()[0]


def count_rounded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a task's per-column value counts, including nulls, after rounding to ``EDGE_DIGITS`` significant bits."""
    value_counts, null_counts = {}, Counter()
    for batch in _coalesce_batches(batches, ROWS_PER_RUN):
        for index, column in enumerate(batch.columns):
            values = column.drop_null().to_numpy()
            null_counts[index] += column.null_count
            # Veltkamp splitting rounds with one multiplication and two subtractions.
            with np.errstate(over="ignore", invalid="ignore"):
                scaled = values * (2.0 ** (53 - EDGE_DIGITS) + 1)
                rounded, counts = np.unique(
                    scaled - (scaled - values), return_counts=True
                )
            if index in value_counts:
                rounded, inverse = np.unique(
                    np.append(value_counts[index][0], rounded), return_inverse=True
                )
                counts = np.bincount(
                    inverse, np.append(value_counts[index][1], counts)
                ).astype(np.int64)
            value_counts[index] = rounded, counts
    for index, (rounded, counts) in value_counts.items():
        rounded = pa.concat_arrays([pa.array(rounded), pa.nulls(1, pa.float64())])
        counts = np.append(counts, null_counts[index])
        columns = {
            "input": np.full(len(counts), index, np.int32),
            "rounded": rounded,
            "count": counts,
        }
        yield pa.record_batch(columns).filter(counts > 0)
    _return_free_memory()


def make_bin_finder(upper_edges: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a vectorised equivalent of ``np.searchsorted`` over the bin edges that avoids branch mispredictions."""
    num_steps = len(upper_edges).bit_length()
    padded = np.pad(
        upper_edges, (1, (1 << num_steps) - len(upper_edges)), constant_values=np.inf
    )

    def find_bins(values: np.ndarray) -> np.ndarray:
        bins = np.zeros(len(values), np.min_scalar_type((1 << num_steps) - 1))
        for step in reversed(range(num_steps)):
            bins += (
                take_unchecked(padded[1 << step :], bins) < values
            ) * bins.dtype.type(1 << step)
        bins[np.isnan(values)] = np.searchsorted(upper_edges, np.nan)
        return bins

    return find_bins


def _argsort_by_hash(hashes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Argsort by hash, breaking ties by target so the result is independent of input order even with duplicate keys."""
    order = np.argsort(hashes)
    return order if np.diff(hashes[order]).all() else np.lexsort((targets, hashes))


def reduce_packed(
    packed_df: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[int, list], Any],
    tasks: int,
) -> DataFrame:
    """Shuffle packed values into ``tasks`` partitions and reduce each group with ``func(key, values)``."""

    def reduce_group(group: pa.Table) -> pa.Table:
        keys, sources, values = zip(*_unpack(group.to_batches()))
        return pa.Table.from_batches(
            [_pack(keys[0], sources[0], func(keys[0], list(values)))]
        )

    return (
        packed_df.repartition(tasks, *group_cols)
        .groupBy(*group_cols)
        .applyInArrow(reduce_group, PACKED_SCHEMA)
    )


def reduce_packed_in_separate_tasks(
    packed_df: DataFrame, func: Callable[[int, list], Any], num_keys: int
) -> DataFrame:
    """Reduce expensive keys 0, 1, ... in one task each, since hashing two to the same task would double the runtime."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, rows in groupby(_unpack(batches), itemgetter(0)):
            yield _pack(key, 0, func(key, [value for *_, value in rows]))

    return _map_to_packed(
        packed_df.repartitionById(num_keys, col("key").cast("int")), reduce_partition
    )


def collect(packed_df: DataFrame) -> dict[int, list]:
    """Collect values to the driver, grouped by key. Use only when the model's settings bound the result size."""
    rows = sorted(_unpack(packed_df.toArrow().to_batches()), key=itemgetter(0, 1))
    return {
        key: [value for *_, value in group]
        for key, group in groupby(rows, itemgetter(0))
    }


@dataclass(frozen=True)
class Blocks:
    """Training data with one block per partition. Use as a context manager to persist and then unpersist it."""

    packed: DataFrame
    partitions: int
    rows: int
    row_bytes: int
    cores: int

    @classmethod
    def pack(
        cls,
        design: DataFrame,
        rows: int,
        bin_edges: Mapping[int, np.ndarray] | None,
        feature_dtype: np.dtype,
        min_rows: int,
        cores: int,
    ) -> "Blocks":
        """Pack float feature columns followed by ``target`` and ``row_hash``, binning them if ``bin_edges`` is given.

        Rows are hash-partitioned by key to avoid skew. There is one partition per core as long as each gets about
        ``min_rows``, and larger datasets use a multiple of the core count. Unbinned float rows are wide, so they are
        sorted by target to improve memory locality within a node. Rows are encoded first and then shuffled as block
        chunks.
        """
        min_partitions = math.ceil(rows / MAX_PARTITION_ROWS)
        num_partitions = max(
            2,
            min(
                max(math.ceil(rows / min_rows), min_partitions),
                cores * math.ceil(min_partitions / cores),
            ),
        )

        def encode_batch(
            batch: pa.RecordBatch, bin_finders: Mapping[int, Callable]
        ) -> tuple:
            *features, targets, hashes = (column.to_numpy() for column in batch.columns)
            for column, find_bins in bin_finders.items():
                features[column] = find_bins(features[column])
            return np.array(features, feature_dtype), targets.copy(), hashes.copy()

        def partition_by_hash(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bin_finders = {
                column: make_bin_finder(upper_edges)
                for column, upper_edges in (bin_edges or {}).items()
            }
            for batch in _coalesce_batches(batches, ROWS_PER_RUN):
                fields = encode_batch(batch, bin_finders)
                partition_ids = (fields[2] % num_partitions).astype(
                    np.min_scalar_type(num_partitions)
                )
                order = np.argsort(partition_ids, kind="stable")
                ends = np.cumsum(np.bincount(partition_ids))
                for key, row_idx in enumerate(np.split(order, ends)):
                    if len(row_idx):
                        yield _pack(
                            key,
                            key,
                            tuple(take_unchecked(field, row_idx) for field in fields),
                        )

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for key, chunks in groupby(_unpack(batches), itemgetter(0)):
                _, targets, hashes = fields = concat_blocks(
                    [chunk for *_, chunk in chunks]
                )
                order = (
                    np.argsort(targets)
                    if bin_edges is None
                    else _argsort_by_hash(hashes, targets)
                )
                yield _pack(
                    0, key, tuple(take_unchecked(field, order) for field in fields)
                )

        chunks_df = _map_to_packed(design, partition_by_hash).repartitionById(
            num_partitions, col("key").cast("int")
        )
        packed_df = _map_to_packed(chunks_df, pack_partition)
        return cls(
            packed_df,
            num_partitions,
            rows,
            row_bytes=(len(design.columns) - 2) * feature_dtype.itemsize + 16,
            cores=cores,
        )

    def __enter__(self) -> "Blocks":
        self.packed.persist()
        return self

    def __exit__(self, *_) -> None:
        self.packed.unpersist()

    def flat_map(self, func: Callable[[Any], Iterable[tuple[int, Any]]]) -> DataFrame:
        """Apply ``func`` to each block and return the (key, value) pairs it yields as a packed DataFrame."""

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, source, block in _unpack(batches):
                for key, value in func(block):
                    yield _pack(key, source, value)

        return _map_to_packed(self.packed, map_partition)

    def as_rdd(self) -> RDD:
        """Return an RDD of deserialised blocks, for loops of many short passes where query planning would dominate.

        Launching a task per block would dominate too, so each core's blocks are coalesced into shared tasks.
        """
        num_tasks = max(
            2,
            self.cores
            * math.ceil(self.partitions / (self.cores * PARTITIONS_PER_TASK)),
        )
        return self.packed.coalesce(num_tasks).rdd.map(
            lambda row: pickle.loads(row.payload)
        )

    def summarise(
        self,
        map_func: Callable[[Any], Iterable[tuple[int, Any]]],
        merge_func: Callable[[list], Any],
    ) -> DataFrame:
        """Run ``flat_map``, then tree-aggregate until each key has at most ``MERGE_FAN_IN`` partial results."""
        partial_df = self.flat_map(map_func)
        num_sources = self.partitions
        while num_sources > MERGE_FAN_IN:
            regrouped_df = partial_df.withColumn(
                "source", expr(f"source div {MERGE_FAN_IN}")
            )
            partial_df = reduce_packed(
                regrouped_df,
                ["key", "source"],
                lambda _, values: merge_func(values),
                tasks=num_sources,
            )
            num_sources = math.ceil(num_sources / MERGE_FAN_IN)
        return partial_df
