"""Approximate nearest neighbours by Euclidean distance, through learned partitions.

A router learned from a bounded sample puts every row in one partition and sends each query to its most probable ones,
where distances are exact. How many partitions a query visits is not guessed: the index measures, against brute force
over all its rows, how many it takes to reach the recall that was asked for. Clustered data needs a few, and data
without structure needs most. Partitions and their queries meet in blocks of bounded size, however uneven they are.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from wattscreen.llm.arrays import sizes_to_bounds
from wattscreen.llm.learned_partitions import Router, train_router
from wattscreen.llm.reranking import NEAREST_SCHEMA, to_matrix, nearest_in_block
from wattscreen.llm.tasks import deduplicate_by_key
from wattscreen.runtime.scratch import materialise

SAMPLE_ROWS = 16_384
SAMPLE_ROWS_PER_PARTITION = 32
CALIBRATION_QUERIES = 500
BLOCK_ROWS = 8192
NEIGHBOURS = 10


@dataclass(frozen=True)
class VectorIndex:
    """Stored ``rows`` with their partitions, the ``sizes`` of those, and the ``recall`` measured at ``probes``."""

    router: Router
    rows: DataFrame
    sizes: Sequence[int]
    probes: int
    recall: float = 1.0
    block_rows: int = BLOCK_ROWS

    def search(self, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
        """For each ``vec_id`` and ``embedding``: ``query_id``, ``rank`` from 1, ``vec_id`` and distance ``score``.

        A query never finds its own id, and ties go to the smaller id. It visits further partitions until they hold
        enough rows, so it gets ``count`` neighbours if the index has them. Queries are cleaned as rows are.
        """
        usable = deduplicate_by_key(
            _filter_valid_vectors(queries), "vec_id", "embedding"
        )
        return self._nearest(
            usable.filter(F.size("embedding") == len(self.router.centre)), count
        ).drop("partition")

    def exhaustive(self) -> "VectorIndex":
        """The same index visiting every partition: brute force, in blocks."""
        return replace(self, probes=self.router.partitions, recall=1.0)

    def calibrated(self, recall: float, queries: int, seed: int) -> "VectorIndex":
        """The same index with the fewest probes that find this share of the true neighbours of some of its rows."""
        trial = materialise(
            self.rows.orderBy(xxhash64(lit(seed), "vec_id"), "vec_id").limit(queries)
        )
        truth = self.exhaustive()._nearest(trial, NEIGHBOURS).toArrow()
        if not len(truth):
            return self.exhaustive()
        asked = trial.toArrow().sort_by("vec_id")
        turns = np.argsort(self.router.rank(to_matrix(asked["embedding"])), axis=1) + 1
        needed = turns[
            np.searchsorted(asked["vec_id"], truth["query_id"]),
            truth["partition"].to_numpy(),
        ]
        probes = int(np.quantile(needed, recall, method="higher"))
        return replace(self, probes=probes, recall=float((needed <= probes).mean()))

    def _nearest(self, queries: DataFrame, count: int) -> DataFrame:
        router = self.router
        sizes = np.array(self.sizes)
        probes = self.probes

        def choose_partitions(vectors: np.ndarray) -> pa.Array:
            ranked = router.rank(vectors)
            chosen = (np.arange(len(sizes)) < probes) | (
                np.cumsum(sizes[ranked], axis=1) - sizes[ranked] <= count
            )
            return pa.ListArray.from_arrays(
                sizes_to_bounds(chosen.sum(axis=1)), ranked[chosen].astype(np.int32)
            )

        def rerank(asking: pa.Table, rows: pa.Table) -> pa.Table:
            return nearest_in_block(asking, rows, count)

        chosen = _apply_vector_udf(choose_partitions, "array<int>")
        routed = materialise(
            queries.select("vec_id", "embedding", chosen).toDF(
                "query_id", "query", "chosen"
            )
        )
        visits = routed.select(
            "query_id", "query", explode("chosen").alias("partition")
        )
        row_blocks = self._blocks(self.sizes)
        query_blocks = self._blocks(_partition_sizes(visits, len(sizes)))
        asking = visits.withColumn(
            "query_block", pmod(F.hash("query_id"), query_blocks)
        )
        asking = asking.withColumn(
            "row_block", explode(sequence(lit(0), row_blocks - 1))
        )
        held = self.rows.withColumn("row_block", pmod(F.hash("vec_id"), row_blocks))
        held = held.withColumn(
            "query_block", explode(sequence(lit(0), query_blocks - 1))
        )
        cell = ("partition", "row_block", "query_block")
        found = (
            asking.groupBy(*cell)
            .cogroup(held.groupBy(*cell))
            .applyInArrow(rerank, NEAREST_SCHEMA)
        )
        rank = (
            row_number()
            .over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
            .alias("rank")
        )
        return found.select("query_id", rank, "vec_id", "score", "partition").filter(
            col("rank") <= count
        )

    def _blocks(self, sizes: Sequence[int]) -> Column:
        return lit([max(1, math.ceil(size / self.block_rows)) for size in sizes])[
            col("partition")
        ]


def build_index(
    vectors: DataFrame,
    recall: float = 0.98,
    sample_rows: int = SAMPLE_ROWS,
    calibration_queries: int = CALIBRATION_QUERIES,
    seed: int = 0,
) -> VectorIndex:
    """Index every ``vec_id`` and ``embedding``. At most ``sample_rows`` and ``calibration_queries`` are collected.

    A row takes no part if its id is null, or its vector is null, all zero, holds a null or non-finite value, or has
    another length than most (the longer, on a tie). Of rows that share an id the smallest vector counts. Other columns
    are ignored, and an index of no rows finds nothing.
    """
    usable = deduplicate_by_key(_filter_valid_vectors(vectors), "vec_id", "embedding")
    lengths = usable.groupBy(F.size("embedding").alias("length")).count()
    dimension, total = lengths.orderBy(desc("count"), desc("length")).first() or (1, 0)
    usable = usable.filter(F.size("embedding") == dimension)
    drawn = (
        usable.orderBy(xxhash64("vec_id", lit(seed)), "vec_id")
        .limit(sample_rows)
        .toArrow()
    )
    sample = (
        np.unique(to_matrix(drawn["embedding"]), axis=0) if total else np.zeros((1, 1))
    )
    router = train_router(
        sample,
        max(1, min(math.isqrt(total) // 2, len(sample) // SAMPLE_ROWS_PER_PARTITION)),
        seed,
    )

    def assign_partitions(vectors: np.ndarray) -> pa.Array:
        return pa.array(router.rank(vectors)[:, 0], pa.int32())

    rows = materialise(
        usable.withColumn("partition", _apply_vector_udf(assign_partitions, "int"))
    )
    index = VectorIndex(
        router, rows, _partition_sizes(rows, router.partitions), router.partitions
    )
    return index.calibrated(recall, calibration_queries, seed)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    rows = vectors.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
    return rows.filter(
        col("vec_id").isNotNull()
        & finite
        & exists("embedding", lambda value: value != 0)
    )


def _apply_vector_udf(work: Callable[[np.ndarray], pa.Array], result: str) -> Column:
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            yield work(to_matrix(vectors))

    run.__name__ = work.__name__
    return arrow_udf(run, result)("embedding")


def _partition_sizes(rows: DataFrame, partitions: int) -> list[int]:
    counted = dict(rows.groupBy("partition").count().collect())
    return [counted.get(partition, 0) for partition in range(partitions)]
