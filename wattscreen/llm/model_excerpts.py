"""Distributed lookups for a language model too large for one machine. Results match memory-mapping the full model.

Texts are stored in blocks. Each block looks up its distinct words in the shards that hold them, then uses the word ids
to look up its distinct n-grams. A lookup task memory-maps one shard at a time, and a block's responses form the excerpt
of the model that it needs. Deduplicating requests limits skew: even a hot n-gram is looked up only once per block.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
)

from wattscreen.llm.arrays import encode_ragged_array, run_bounds, decode_ragged_array
from wattscreen.llm.hash_arrays import ShardedHashArray, Shard
from wattscreen.llm.kneser_ney import KneserNey, ModelLayout, token_hashes
from wattscreen.llm.tasks import ddl_to_arrow_schema, map_texts
from wattscreen.runtime.scratch import materialise
from wattscreen.runtime.session import get_shuffle_partitions

BLOCK_BYTES = 1 << 20
# ``source`` is an index into ``ModelLayout.arrays``; ``width`` is the size in bytes of each element of ``values``.
_REQUEST_SCHEMA = "asker long, source int, shard long, hashes binary"
_RESPONSE_SCHEMA = "asker long, source int, shard long, width int, values binary"


@dataclass(frozen=True)
class Excerpts:
    """Materialised text blocks and their lookup responses from the model's shards."""

    layout: ModelLayout
    folder: str
    blocks: DataFrame
    answers: DataFrame
    summaries: Sequence[np.ndarray | None] = (None,)

    @classmethod
    def of_words(cls, rows: DataFrame, layout: ModelLayout, folder: str) -> "Excerpts":
        """Look up the words in the binary ``text`` column of ``rows``. Only the vocabulary is required."""
        arrow_schema = ddl_to_arrow_schema(_REQUEST_SCHEMA)

        def pack_block(rows: pa.RecordBatch, _: list[bytes]) -> dict:
            return {"rows": [rows.to_pylist()]}

        def request_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                batch[i : i + 1] for batch in batches for i in range(len(batch))
            ):
                hashes, _ = token_hashes(_unpack_block_rows(block)["text"].to_pylist())
                yield pa.record_batch(
                    _build_lookup_requests(block, layout, 0, hashes),
                    schema=arrow_schema,
                )

        blocks = map_texts(
            rows, pack_block, f"rows array<{rows.schema.simpleString()}>", BLOCK_BYTES
        )
        blocks = materialise(blocks.withColumn("block", monotonically_increasing_id()))
        return cls(
            layout,
            folder,
            blocks,
            _resolve_lookup_requests(
                blocks.mapInArrow(request_words, _REQUEST_SCHEMA), layout, folder
            ),
        )

    def with_ngrams(self) -> "Excerpts":
        """Return a copy that also includes lookup responses for n-grams of every length."""
        layout = self.layout
        folder = self.folder
        lengths = range(1, self.layout.order + 1)

        def request_ngrams(model: KneserNey, block: pa.Table) -> list[dict]:
            sentences = model.sentences(_unpack_block_rows(block)["text"].to_pylist())
            return [
                _build_lookup_requests(block, layout, length, sentences.keys(length))
                for length in lengths
            ]

        responses = _resolve_lookup_requests(
            self._per_block(request_ngrams, _REQUEST_SCHEMA), layout, folder
        )
        summaries = [
            _sum_shard_summaries(
                self.blocks.sparkSession, layout.ngrams(length), folder
            )
            for length in lengths
        ]
        return replace(
            self, answers=self.answers.union(responses), summaries=(None, *summaries)
        )

    def map(
        self,
        func: Callable[[KneserNey, pa.RecordBatch], Mapping[str, Any]],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block's model excerpt and rows. It must return output columns keyed by name."""
        return self._per_block(
            lambda model, block: [func(model, _unpack_block_rows(block))], schema
        )

    def _per_block(
        self, func: Callable[[KneserNey, pa.Table], list[Mapping]], schema: str
    ) -> DataFrame:
        layout = self.layout
        summaries = self.summaries
        arrow_schema = ddl_to_arrow_schema(schema)

        def map_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            def get_array(array: ShardedHashArray) -> _PrefetchedArray:
                source = layout.arrays.index(array)
                return _PrefetchedArray(
                    array,
                    responses.filter(pc.equal(responses["source"], source)),
                    summaries[source],
                )

            return pa.concat_tables(
                pa.table(part, arrow_schema)
                for part in func(KneserNey(layout, get_array), block)
            )

        return (
            self.blocks.groupBy("block")
            .cogroup(self.answers.groupBy("asker"))
            .applyInArrow(map_block, schema)
        )


class _PrefetchedArray(NamedTuple):
    """A hash array backed by lookup responses. They omit their keys, so pass ``get`` exactly the requested hashes."""

    array: ShardedHashArray
    answers: pa.Table
    summary: np.ndarray | None

    def get(self, hashes: np.ndarray) -> np.ndarray:
        responses = self.answers.sort_by("shard")
        encoded = responses["values"]
        widths = responses["width"].to_numpy()
        counts = pc.binary_length(encoded).to_numpy() // widths
        values = np.empty(counts.sum(), np.int64)
        for width in np.unique(widths):
            values[np.repeat(widths == width, counts)] = decode_ragged_array(
                encoded.filter(widths == width), f"u{width}"
            )[0]
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        positions = np.argsort(
            np.argsort(self.array.shard_of(unique_hashes), kind="stable")
        )
        return values.reshape(len(unique_hashes), -1).take(positions[inverse], axis=0)


def _unpack_block_rows(block: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(block["rows"][0].values)


def _build_lookup_requests(
    block: pa.Table | pa.RecordBatch,
    layout: ModelLayout,
    source: int,
    hashes: np.ndarray,
) -> dict:
    """Build one ``_REQUEST_SCHEMA`` row per shard, containing its sorted distinct hashes."""
    unique_hashes = np.unique(hashes)
    shards = layout.arrays[source].shard_of(unique_hashes).astype(np.int64)
    order = np.argsort(shards, kind="stable")
    bounds = run_bounds(shards[order])
    target_shards = shards[order[bounds[:-1]]]
    return {
        "asker": pa.repeat(block["block"][0], len(target_shards)),
        "source": np.full(len(target_shards), source, np.int32),
        "shard": target_shards,
        "hashes": encode_ragged_array(unique_hashes[order], bounds),
    }


def _resolve_lookup_requests(
    requests: DataFrame, layout: ModelLayout, folder: str
) -> DataFrame:
    """Resolve requests shard by shard. Arrays with few shards are salted so that several tasks serve each shard."""
    arrow_schema = ddl_to_arrow_schema(_RESPONSE_SCHEMA)
    num_partitions = get_shuffle_partitions(requests.sparkSession)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_shard = lru_cache(1)(
            lambda source, shard_id: Shard(layout.arrays[source], folder, shard_id)
        )
        for batch in batches:
            sources = batch["source"].to_numpy()
            shard_ids = batch["shard"].to_numpy()
            for start, end in pairwise(run_bounds(sources, shard_ids).tolist()):
                shard = open_shard(sources[start], shard_ids[start])
                chunk = batch[start:end]
                hashes, bounds = decode_ragged_array(chunk["hashes"], np.uint64)
                values = np.zeros(
                    (len(hashes), shard.values.shape[1]), shard.values.dtype
                )
                shard.fill(values, hashes)
                encoded = encode_ragged_array(values.ravel(), bounds * values.shape[1])
                yield pa.record_batch(
                    [*chunk.columns[:3], [values.itemsize] * len(chunk), encoded],
                    schema=arrow_schema,
                )

    salt_buckets = lit(
        [math.ceil(num_partitions / array.shards) for array in layout.arrays]
    )[col("source")]
    partitioned = requests.repartition(
        "source", "shard", pmod(xxhash64("asker"), salt_buckets)
    )
    return materialise(
        partitioned.sortWithinPartitions("source", "shard").mapInArrow(
            look_up, _RESPONSE_SCHEMA
        )
    )


def _sum_shard_summaries(
    spark: SparkSession, array: ShardedHashArray, folder: str
) -> np.ndarray:
    """Return the element-wise sum of all shard summaries."""

    def read_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "summary": [
                        Shard(array, folder, shard).summary
                        for shard in batch["id"].tolist()
                    ]
                }
            )

    summaries = spark.range(array.shards).mapInArrow(
        read_summaries, "summary array<long>"
    )
    totals = summaries.select(posexplode("summary")).groupBy("pos").sum("col").collect()
    return np.array([total for _, total in sorted(totals)])
