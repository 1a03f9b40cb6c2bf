"""Serialization of n-gram counts for the shuffle, as one compressed batch per source block and destination shard.

Most long n-grams occur only once, so map-side aggregation saves little, and one Spark row per n-gram would shuffle
several times the corpus size. Frequent words have small ids, so an encoded n-gram takes about four bytes in a batch.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from wattscreen.llm.arrays import sizes_to_bounds, downcast_unsigned, run_bounds
from wattscreen.llm.hash_arrays import ShardedHashArray, hash_rows

NGRAM_BATCH_SCHEMA = "shard long, parcel binary"


class Tallies(NamedTuple):
    """Columnar n-gram counts: one word id column per position, plus additive count columns."""

    words: list[np.ndarray]
    counts: list[np.ndarray]

    def summed(
        self, hashes: np.ndarray, order: np.ndarray
    ) -> tuple[np.ndarray, "Tallies"]:
        """Reorder the hashes and rows by ``order`` and merge adjacent duplicate n-grams, summing their counts."""
        hashes = hashes.take(order)
        bounds = run_bounds(hashes)
        first_rows = order.take(bounds[:-1])
        duplicates = np.flatnonzero(hashes[1:] == hashes[:-1])
        duplicate_rows = order[duplicates + 1]
        group_ids = duplicates - np.arange(len(duplicates))

        def sum_by_ngram(column: np.ndarray) -> np.ndarray:
            if not column.any():
                return np.zeros(len(first_rows), np.uint8)
            sums = column.take(first_rows).astype(np.int64)
            np.add.at(sums, group_ids, column.take(duplicate_rows).astype(np.int64))
            return downcast_unsigned(sums)

        counts = list(map(sum_by_ngram, self.counts))
        return hashes.take(bounds[:-1]), Tallies(
            [column.take(first_rows) for column in self.words], counts
        )


def serialize_ngram_batches(ngrams: Tallies, destination: ShardedHashArray) -> pa.Table:
    """Encode ``NGRAM_BATCH_SCHEMA`` rows, sharded by full n-gram hash to avoid skew from frequent words or contexts."""
    hashes = hash_rows(ngrams.words)
    first_word_bits = int(ngrams.words[0].max(initial=0)).bit_length()
    prefix = destination.shard_of(hashes) << first_word_bits | ngrams.words[0].astype(
        np.uint64
    )
    prefix_bits = destination.shards.bit_length() + first_word_bits
    hashes, (words, counts) = ngrams.summed(
        hashes, np.argsort(prefix << 64 - prefix_bits | hashes >> prefix_bits)
    )
    shards = destination.shard_of(hashes).view(np.int64)
    bounds = run_bounds(shards)
    deltas = np.diff(words[0], prepend=words[0][:1])
    deltas[bounds[:-1]] = words[0][bounds[:-1]]

    columns = [deltas, *words[1:], *counts]
    widths = [-(-int(column.max(initial=0)).bit_length() // 8) for column in columns]
    planes = [
        (column >> 8 * byte).astype(np.uint8)
        for column, width in zip(columns, widths)
        for byte in range(width)
    ]
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = [
        bytes(widths) + _compress(compressor, [plane[start:end] for plane in planes])
        for start, end in pairwise(bounds.tolist())
    ]
    return pa.table(
        {"shard": shards[bounds[:-1]], "parcel": pa.array(payloads, pa.binary())}
    )


def merge_ngram_batches(
    batches: pa.Table, length: int, counts: int
) -> tuple[np.ndarray, Tallies]:
    """Decode batches of n-grams of the given length into sorted hashes and summed counts. Null batches are skipped."""
    columns = [[np.zeros(0, np.uint8)] for _ in range(length + counts)]
    for payload in batches["parcel"].drop_null().to_pylist():
        widths = list(payload[: len(columns)])
        planes = np.frombuffer(
            zstandard.decompress(payload[len(columns) :]), np.uint8
        ).reshape(sum(widths), -1)
        for chunks, (start, end) in zip(
            columns, pairwise(sizes_to_bounds(widths).tolist())
        ):
            high_bytes = (
                planes[plane].astype(np.int64) << 8 * (plane - start)
                for plane in range(start + 1, end)
            )
            chunks.append(
                sum(high_bytes, planes[start])
                if start < end
                else np.zeros(planes.shape[1], np.uint8)
            )
        columns[0][-1] = np.cumsum(columns[0][-1], dtype=np.int64)
    columns = [downcast_unsigned(np.concatenate(chunks)) for chunks in columns]
    ngrams = Tallies(columns[:length], columns[length:])
    hashes = hash_rows(ngrams.words)
    return ngrams.summed(hashes, np.argsort(hashes))


def _compress(compressor: zstandard.ZstdCompressor, planes: list[np.ndarray]) -> bytes:
    """Compress into one Zstandard frame with a block per byte plane, so each plane is entropy-coded separately."""
    stream = compressor.compressobj(sum(map(len, planes)))
    blocks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, stream.flush()])
