"""Exact substring deduplication using a suffix array built one bucket at a time.

The suffix array of a corpus does not fit on one machine, and only suffixes that share their first ``min_bytes`` (their
*window*) matter. Spark therefore partitions suffixes into buckets by a q-gram of the window, and tasks refine them:

1. Runs of windows are keyed by their anchor q-gram. Buckets that cannot contain a duplicate window are discarded.
2. The remaining runs are joined to their bytes, shuffled by bucket and deduplicated, keeping the earliest. A skewed
   bucket, such as one for a line found in every third document, is repartitioned by the hash of each full window.
3. Bucket-pointer refinement sorts each bucket's suffixes and reports the first occurrence of each window.
4. All other windows from step 2 are duplicates, and their bytes are removed.

Hashes are used only for bucketing. Windows are always compared for equality by their bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from wattscreen.llm.arrays import (
    sizes_to_bounds,
    merge_spans,
    run_bounds,
    decode_ragged_array,
)
from wattscreen.llm.suffix_buckets import (
    MIN_DEPTH,
    compute_anchor_runs,
    find_first_occurrences,
)
from wattscreen.llm.tasks import (
    ddl_to_arrow_schema,
    select_id_and_bytes,
    map_texts,
    deduplicate_by_key,
    releasing_shuffles,
    iter_text_blocks,
)
from wattscreen.llm.texts import TextBlock
from wattscreen.runtime.scratch import materialise, materialise_step, materialised

MIN_BYTES = 100
MAX_MIN_BYTES = 10_000
BUCKET_BYTES = 1 << 20
SORT_BYTES = 48_000
# Batch limits, in text bytes and segment bytes, for map-side deduplication of segments before the shuffle.
_COMBINE_BYTES = 1 << 21
_COMBINE_SEGMENT_BYTES = 1 << 24
_RUNS_SCHEMA = "doc_id long, start int, windows int"
_SEGMENTS_SCHEMA = (
    "segment binary, origin struct<doc_id: long, start: int, bucket: long>"
)
_SPANS_SCHEMA = "spans array<struct<start: long, end: long>>"
_RESULT_SCHEMA = f"doc_id long, n_bytes long, {_SPANS_SCHEMA}, kept binary, text string"


def deduplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also starts earlier in the input.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Occurrences may overlap
    but never cross documents. Returns one row per document with ``doc_id``, ``n_bytes``, the maximal removed byte
    ``spans`` (end exclusive), the remaining bytes in ``kept``, and ``text``, which is those bytes decoded without any
    partial characters left at span boundaries.

    Null text is treated as empty. For duplicate ids, only the row with the smallest text is used. Rows with a null id
    are returned intact and excluded from matching. Other columns are dropped. A bucket that could exceed
    ``bucket_bytes`` is handled as skewed, which affects performance but not the result.
    """
    with releasing_shuffles(docs.sparkSession):
        texts = deduplicate_by_key(select_id_and_bytes(docs), "doc_id", "text")

    def remove_duplicate_spans(batch: pa.RecordBatch, texts: list[bytes]) -> dict:
        pieces = [
            _slices_outside_spans(text, *spans)
            for text, spans in zip(texts, _fields_by_row(batch["spans"]))
        ]
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": list(map(len, texts)),
            "spans": [spans or [] for spans in batch["spans"].to_pylist()],
            "kept": [b"".join(doc_pieces) for doc_pieces in pieces],
            "text": list(map(_decode_pieces, pieces)),
        }

    return map_texts(
        texts.join(_find_spans(texts, min_bytes, bucket_bytes), "doc_id", "left"),
        remove_duplicate_spans,
        _RESULT_SCHEMA,
    )


def find_duplicate_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` as in ``deduplicate_substrings``, only for documents with duplicate spans.

    Join the result to a wider table and apply it with ``remove_spans`` to avoid an extra shuffle of the texts.
    """
    with releasing_shuffles(docs.sparkSession):
        return _find_spans(
            deduplicate_by_key(select_id_and_bytes(docs), "doc_id", "text"),
            min_bytes,
            bucket_bytes,
        )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove byte ``spans``, and any partial characters they leave, from ``text``. Return null if either is null."""

    def remove_batch_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), _fields_by_row(span_lists))
        return pa.array(
            [
                (
                    None
                    if raw is None
                    else _decode_pieces(_slices_outside_spans(raw, *doc_spans))
                )
                for raw, doc_spans in rows
            ],
            pa.string(),
        )

    # Mark the UDF as nondeterministic so that filtering on its result does not evaluate it twice.
    return arrow_udf(remove_batch_spans, "string").asNondeterministic()(
        when(spans.isNotNull(), text.cast("binary")), spans
    )


def _find_spans(texts: DataFrame, depth: int, bucket_bytes: int) -> DataFrame:
    """Materialise the duplicate spans of texts with unique ids, then release the intermediate tables."""
    if not MIN_DEPTH <= depth <= MAX_MIN_BYTES or bucket_bytes > BUCKET_BYTES:
        raise ValueError(
            f"Need {MIN_DEPTH} <= min_bytes <= {MAX_MIN_BYTES} and bucket_bytes <= {BUCKET_BYTES}"
        )
    schema = f"doc_id long, {_SPANS_SCHEMA}"
    arrow_schema = ddl_to_arrow_schema(schema)

    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                _runs_to_spans(*runs, depth) for runs in _fields_by_row(batch["runs"])
            ]
            yield pa.record_batch([batch["doc_id"], spans], schema=arrow_schema)

    def compute_spans() -> DataFrame:
        signed_runs = _build_signed_runs(
            texts.filter("doc_id IS NOT NULL"), depth, crowd=bucket_bytes // (2 * depth)
        )
        return signed_runs.mapInArrow(merge_runs, schema).filter(size("spans") > 0)

    with releasing_shuffles(texts.sparkSession):
        return materialise_step(texts.sparkSession, compute_spans)


def _build_signed_runs(texts: DataFrame, depth: int, crowd: int) -> DataFrame:
    """Collect each document's candidate runs (sign +1) and first-occurrence runs (sign -1)."""
    candidates = _find_candidate_runs(texts, depth, crowd)
    first_runs = materialise(
        _find_first_occurrence_runs(
            _extract_distinct_segments(texts, candidates, depth), depth
        )
    )
    return _group_runs_by_document(
        first_runs.withColumn("sign", lit(-1)).union(
            candidates.select(*first_runs.columns, lit(1))
        )
    )


def _find_candidate_runs(texts: DataFrame, depth: int, crowd: int) -> DataFrame:
    """Return the runs whose bucket may contain a duplicate window.

    Buckets larger than ``crowd`` are flagged as skewed in the ``crowded`` column. Both sides of the join are
    materialised so that Spark can split skewed partitions.
    """

    def extract_runs(batch: pa.RecordBatch, texts: list[bytes]) -> dict:
        runs = compute_anchor_runs(TextBlock(texts), depth)
        location = {
            "doc_id": batch["doc_id"].take(runs.rows),
            "start": runs.starts,
            "windows": runs.windows,
        }
        return {**location, "bucket": runs.anchors, "recurs": runs.recurs}

    with materialised(
        map_texts(texts, extract_runs, f"{_RUNS_SCHEMA}, bucket long, recurs boolean")
    ) as runs:
        sizes = (
            runs.groupBy("bucket")
            .agg(F.sum(1 + col("recurs").cast("int")).alias("size"))
            .filter("size > 1")
        )
        with materialised(
            sizes.select("bucket", (col("size") > crowd).alias("crowded"))
        ) as buckets:
            return materialise(
                runs.join(buckets, "bucket").select(
                    "doc_id", "start", "windows", "bucket", "crowded"
                )
            )


def _extract_distinct_segments(
    texts: DataFrame, candidates: DataFrame, depth: int
) -> DataFrame:
    """Return the runs' distinct byte segments with their earliest locations, sorted by bucket within partitions."""
    arrow_schema = ddl_to_arrow_schema(_SEGMENTS_SCHEMA)

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in iter_text_blocks(batches, _COMBINE_BYTES):
            for chunk in batched(
                _iter_ordered_segments(batch, block, depth),
                _COMBINE_SEGMENT_BYTES // depth,
            ):
                first_origins = dict(reversed(chunk))
                yield pa.record_batch(
                    [list(first_origins), list(first_origins.values())],
                    schema=arrow_schema,
                )

    segments = texts.join(_group_runs_by_document(candidates), "doc_id").mapInArrow(
        extract_segments, _SEGMENTS_SCHEMA
    )
    return (
        segments.withColumn("bucket", coalesce("origin.bucket", xxhash64("segment")))
        .repartition("bucket")
        .groupBy("bucket", "segment")
        .agg(F.min(struct("origin.doc_id", "origin.start")).alias("place"))
        .select("bucket", "segment", "place.*")
        .sortWithinPartitions("bucket")
    )


def _iter_ordered_segments(
    batch: pa.RecordBatch, texts: list[bytes], depth: int
) -> Iterator[tuple[bytes, tuple]]:
    """Yield ``_SEGMENTS_SCHEMA`` rows ordered by document id and offset.

    Runs in skewed buckets are split into individual windows with a null bucket, to be assigned later.
    """
    documents = zip(batch["doc_id"].to_pylist(), texts, _fields_by_row(batch["runs"]))
    split_segments = set()
    for doc_id, text, runs in sorted(documents, key=lambda document: document[0]):
        for start, n_windows, bucket, is_skewed in sorted(
            zip(*(field.tolist() for field in runs))
        ):
            segment = text[start : start + n_windows + depth - 1]
            if not is_skewed:
                yield segment, (doc_id, start, bucket)
            elif segment not in split_segments:
                split_segments.add(segment)
                yield from (
                    (text[pos : pos + depth], (doc_id, pos, None))
                    for pos in range(start, start + n_windows)
                )


def _find_first_occurrence_runs(segments: DataFrame, depth: int) -> DataFrame:
    """Return the runs of windows that have no earlier occurrence."""
    to_batch = partial(pa.record_batch, schema=ddl_to_arrow_schema(_RUNS_SCHEMA))

    def refine_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(batches):
            doc_ids, starts, runs = (
                batch["doc_id"].to_numpy(),
                batch["start"].to_numpy(),
                [],
            )
            bucket_bounds = run_bounds(batch["bucket"].to_numpy())
            byte_offsets = decode_ragged_array(batch["segment"], np.uint8)[1][
                bucket_bounds[:-1]
            ]
            for low, high in pairwise(
                bucket_bounds[run_bounds(byte_offsets // SORT_BYTES)]
            ):
                order = low + np.lexsort((starts[low:high], doc_ids[low:high]))
                data, bounds = decode_ragged_array(
                    batch["segment"].take(order), np.uint8
                )
                segment_indices, offsets, window_counts = find_first_occurrences(
                    data, bounds, depth
                )
                runs.append(
                    (
                        doc_ids[order[segment_indices]],
                        starts[order[segment_indices]] + offsets,
                        window_counts,
                    )
                )
            yield to_batch([np.concatenate(column) for column in zip(*runs)])

    return segments.mapInArrow(refine_buckets, _RUNS_SCHEMA)


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by bucket so that no bucket is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        buckets = combined["bucket"].to_numpy()
        last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
        pending = [combined[last_bucket_start:]]
        if last_bucket_start:
            yield combined[:last_bucket_start]
    yield from pending


def _group_runs_by_document(runs: DataFrame) -> DataFrame:
    """Collect runs into one list per document, bounded in size by the document's length.

    Repartitions first because partial aggregation would not reduce the amount of data shuffled.
    """
    fields = struct(*(name for name in runs.columns if name != "doc_id"))
    return (
        runs.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list(fields).alias("runs"))
    )


def _fields_by_row(struct_lists: pa.ListArray) -> Iterator[list[np.ndarray]]:
    fields = [
        field.to_numpy(zero_copy_only=False)
        for field in struct_lists.flatten().flatten()
    ]
    bounds = sizes_to_bounds(struct_lists.value_lengths().fill_null(0))
    return (
        [field[low:high] for field in fields] for low, high in pairwise(bounds.tolist())
    )


def _runs_to_spans(
    starts: np.ndarray, window_counts: np.ndarray, signs: np.ndarray, depth: int
) -> list[tuple[int, int]]:
    """Return the byte spans of windows that are in a candidate run (+1) but not in a first-occurrence run (-1)."""
    if not window_counts @ signs:
        return []
    edges = np.append(starts, starts + window_counts)
    order = np.argsort(edges)
    edges = edges[order]
    coverage = np.cumsum(np.append(signs, -signs)[order])
    duplicate_indices = np.flatnonzero((coverage[:-1] > 0) & (edges[:-1] < edges[1:]))
    span_starts, span_ends = merge_spans(
        edges[duplicate_indices], edges[duplicate_indices + 1] + depth - 1
    )
    return list(zip(span_starts.tolist(), span_ends.tolist()))


def _slices_outside_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    return [
        text[end:start]
        for end, start in zip([0, *ends.tolist()], [*starts.tolist(), len(text)])
    ]


def _decode_pieces(pieces: list[bytes]) -> str:
    return "".join(piece.decode(errors="ignore") for piece in pieces)
