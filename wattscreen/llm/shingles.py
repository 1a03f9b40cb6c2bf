"""Build word shingle sets for prefix filtering, ranking shingles by ascending document frequency.

Two sets can reach Jaccard similarity ``t`` only if their *prefixes*, the first ``n - ceil(t n) + 1`` shingles of each,
overlap. Any global ordering gives exact results. Ranking rare shingles first keeps boilerplate out of the prefixes, so
most documents have no prefix shingle that appears in another document.

Frequencies are computed over the whole corpus. Documents are hash-partitioned into blocks. Each block sends its
distinct shingles and partial counts to shards for aggregation, and receives a one-byte frequency level per shingle.
This avoids skew: even a shingle found in every document adds only one entry per block to its shard.
"""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from wattscreen.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    segment_sums,
    parent_indices,
    encode_ragged_array,
    concat_ranges,
    run_bounds,
    decode_ragged_array,
)
from wattscreen.llm.tasks import ddl_to_arrow_schema, iter_text_blocks
from wattscreen.llm.texts import TextBlock

COUNT_BLOCK_BYTES = 1 << 22
RANKED_SETS_SCHEMA = (
    "doc_id long, size long, fingerprint binary, shingles binary, unshared long, prefix array<long>, label long,"
    " centrality double"
)


def build_shingle_sets(
    texts: list[bytes], words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one concatenated array, and the set size per text.

    ASCII letters are lowercased first. A text with fewer than ``words_per_shingle`` words yields a single shingle of
    all its words, and a text with no words yields none.
    """
    words = TextBlock(texts, lower_case=True).words()
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - words_per_shingle + 1, word_counts > 0)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    bounds = sizes_to_bounds(shingle_counts)
    doc_indices = parent_indices(bounds)
    hashes = np.zeros(len(starts), np.uint64)
    available_words = word_counts[doc_indices]
    for offset in range(words_per_shingle):
        hashes = hashes * GOLDEN_GAMMA + words.hashes.take(
            starts + offset, mode="clip"
        ) * (offset < available_words)
    for low, high in pairwise(bounds.tolist()):
        hashes[low:high].sort()
    distinct_indices = run_bounds(doc_indices, hashes)[:-1]
    return hashes[distinct_indices], np.diff(np.searchsorted(distinct_indices, bounds))


def build_ranked_sets(
    texts: DataFrame,
    words_per_shingle: int,
    threshold: Fraction,
    block_bytes: int = COUNT_BLOCK_BYTES,
) -> DataFrame:
    """Return each document's shingle set ``size`` and the columns used for prefix filtering.

    All columns except ``doc_id`` and ``size`` are null unless a prefix shingle also appears in another document.

    ``fingerprint`` identifies the set and ``shingles`` contains its hashes. The prefix starts with ``unshared``
    shingles unique to the document, and ``prefix`` lists the rest. ``label`` is the minimum hash from the last prefix
    shingle onwards, which near-duplicates tend to share despite their edits. ``centrality`` is highest for the
    near-duplicate with the fewest edits.
    """
    n_blocks = math.ceil(
        (texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 1) / block_bytes
    )
    # Shingles have 32-bit keys within a shard. A collision only overestimates their frequency.
    dropped_bits = 32 - (n_blocks - 1).bit_length()
    result_schema = ddl_to_arrow_schema(RANKED_SETS_SCHEMA)

    def shingle_documents(docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes, sizes = zip(
            *(
                build_shingle_sets(chunk, words_per_shingle)
                for _, chunk in iter_text_blocks([docs])
            )
        )
        return np.concatenate(hashes), np.concatenate(sizes)

    def count_shingles(docs: pa.Table) -> pa.Table:
        keys = np.sort(shingle_documents(docs)[0] >> dropped_bits)
        key_bounds = run_bounds(keys)
        keys = keys[key_bounds[:-1]]
        bounds = run_bounds(keys >> 32)
        shards = (keys[bounds[:-1]] >> 32).astype(np.int64)
        encoded = [
            encode_ragged_array(values.astype(np.uint32), bounds)
            for values in (keys, np.diff(key_bounds))
        ]
        block_ids = pa.repeat(docs["block"][0], len(shards))
        return pa.table(
            [shards, block_ids, *encoded], ["shard", "block", "keys", "counts"]
        )

    def rank_shingles(docs: pa.Table, frequencies: pa.Table) -> pa.Table:
        hashes, sizes = shingle_documents(docs)
        key_levels, _ = decode_ragged_array(
            frequencies.sort_by("shard")["levels"], np.uint8
        )
        levels = key_levels[np.unique(hashes >> dropped_bits, return_inverse=True)[1]]
        bounds = sizes_to_bounds(sizes)
        prefix_sizes = sizes * (
            threshold.denominator - threshold.numerator
        ) // threshold.denominator + (sizes > 0)
        rows = [
            {"doc_id": doc_id, "size": size}
            for doc_id, size in zip(docs["doc_id"].to_pylist(), sizes.tolist())
        ]
        for doc_index in np.flatnonzero(
            segment_sums(levels == 0, bounds) < prefix_sizes
        ):
            doc_slice = slice(bounds[doc_index], bounds[doc_index + 1])
            rows[doc_index] |= _build_set_record(
                hashes[doc_slice], levels[doc_slice], prefix_sizes[doc_index]
            )
        return pa.Table.from_pylist(rows, result_schema)

    docs_by_block = texts.withColumn(
        "block", pmod(xxhash64("doc_id"), lit(n_blocks))
    ).groupBy("block")
    partial_counts = docs_by_block.applyInArrow(
        count_shingles, "shard long, block long, keys binary, counts binary"
    )
    frequencies = partial_counts.groupBy("shard").applyInArrow(
        _aggregate_document_frequencies, "asker long, shard long, levels binary"
    )
    return docs_by_block.cogroup(frequencies.groupBy("asker")).applyInArrow(
        rank_shingles, RANKED_SETS_SCHEMA
    )


def _aggregate_document_frequencies(requests: pa.Table) -> pa.Table:
    """Sum partial counts into log-scaled document frequencies for each block's shingles. Level 0 means one document."""
    keys, bounds = decode_ragged_array(requests["keys"], np.uint32)
    key_indices = np.unique(keys, return_inverse=True)[1]
    doc_frequencies = np.bincount(
        key_indices, decode_ragged_array(requests["counts"], np.uint32)[0]
    )
    levels = np.ceil(4 * np.log2(doc_frequencies)).astype(np.uint8)[key_indices]
    return pa.table(
        {
            "asker": requests["block"],
            "shard": requests["shard"],
            "levels": encode_ragged_array(levels, bounds),
        }
    )


def _build_set_record(hashes: np.ndarray, levels: np.ndarray, prefix_size: int) -> dict:
    order = np.argsort(levels, kind="stable")
    n_unshared = len(levels) - np.count_nonzero(levels)
    ranked_hashes = hashes[order].view(np.int64)
    return {
        "fingerprint": xxhash.xxh3_128_digest(hashes),
        "shingles": hashes.tobytes(),
        "unshared": n_unshared,
        "prefix": ranked_hashes[n_unshared:prefix_size],
        "label": ranked_hashes[prefix_size - 1 :].min(),
        "centrality": levels[order[:prefix_size]].mean(),
    }
