"""Pack tokenized documents into fixed-length sequences, splitting only documents that exceed the sequence length.

``tokenize_into_pieces`` tokenizes the text, ``assign_to_sequences`` assigns each piece a sequence and an offset, and
``assemble_sequences`` concatenates the pieces. Only the length histogram is collected to the driver, and only the
packing plan built from it is broadcast; both are bounded by the sequence length. Token ids are stored in binary
columns as little-endian unsigned 32-bit integers.
"""

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from wattscreen.errors import DataCheckError
from wattscreen.llm.arrays import (
    sizes_to_bounds,
    parent_indices,
    encode_ragged_array,
    concat_ranges,
)
from wattscreen.llm.pack_patterns import PATTERN_DEPTH, Pack, plan_packs
from wattscreen.llm.tasks import PerWorker, select_id_and_bytes, map_texts
from wattscreen.llm.word_tokens import WordTokenizer
from wattscreen.runtime.scratch import create_literal_df, materialise
from wattscreen.runtime.session import get_shuffle_partitions

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_SLOTS_SCHEMA = "slot_length long, first_rank long, end_rank long, copies long, first_sequence long, first_offset long"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eod_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each text, append ``eod_token_id``, and split the result into pieces of ``capacity`` tokens.

    Only a document's last piece may be shorter. ``piece`` is zero-based and ``start`` is the piece's token offset in
    the document. A null or empty text yields one piece containing only ``eod_token_id``. Every row is treated as a
    document, even if its id is null or duplicated. Other columns are dropped.
    """
    tokenizer = PerWorker(
        docs.sparkSession,
        WordTokenizer,
        Path(tokenizer_path).read_text(encoding="utf-8"),
    )

    def tokenize(batch: pa.RecordBatch, texts: list[bytes]) -> dict:
        token_ids, bounds = tokenizer.get().encode(texts)
        doc_lengths = np.diff(bounds) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = parent_indices(sizes_to_bounds(piece_counts))
        piece_indices = concat_ranges(0, piece_counts)
        lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * capacity, capacity
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": lengths,
            "token_ids": encode_ragged_array(
                np.insert(token_ids, bounds[1:], eod_token_id), sizes_to_bounds(lengths)
            ),
        }

    return map_texts(select_id_and_bytes(docs), tokenize, PIECES_SCHEMA)


def assign_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, depth: int = PATTERN_DEPTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, replacing any existing columns of those names.

    Sequences are numbered from 0 and filled without gaps. The assignment among pieces of equal length is arbitrary
    but fixed once this function returns, so a task retry cannot assign the same position twice. Raises
    ``DataCheckError`` if a length is null or not between 1 and ``capacity``. Empty input yields no rows.
    """
    spark = pieces.sparkSession
    row_id = monotonically_increasing_id().alias("serial")
    indexed = materialise(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"), "length", row_id
        )
    )
    # Salt the window partition key with a lane so that a very common length does not cause skew.
    indexed = indexed.withColumn(
        "lane", pmod(xxhash64("serial"), lit(get_shuffle_partitions(spark)))
    )
    slots = create_literal_df(
        spark,
        _slots(plan_packs(_length_histogram(indexed, capacity), depth)),
        _SLOTS_SCHEMA,
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    lane_offsets = (
        indexed.groupBy("length", "lane")
        .count()
        .select("length", "lane", rank_offset.alias("before"))
    )
    rank = (
        col("before")
        + row_number().over(Window.partitionBy("length", "lane").orderBy("serial"))
        - 1
    )
    ranked = indexed.join(lane_offsets, ["length", "lane"]).withColumn("rank", rank)
    join_condition = expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    return ranked.join(broadcast(slots), join_condition).select(
        "row.*",
        expr("first_sequence + (rank - first_rank) DIV copies").alias("sequence_id"),
        expr("first_offset + (rank - first_rank) % copies * length").alias("offset"),
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, plus ``doc_ids`` and ``lengths`` for attention masking."""
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    ).alias("pieces")
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            unhex(array_join(transform("pieces.token_ids", F.hex), "")).alias(
                "token_ids"
            ),
        )
    )


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    valid_length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(valid_length).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise DataCheckError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )
    return histogram


def _slots(packs: list[Pack]) -> Iterator[tuple]:
    """Yield ``_SLOTS_SCHEMA`` rows that map rank ranges of equal-length pieces to adjacent positions in sequences."""
    next_rank, sequence_id = Counter(), 0
    for pack in packs:
        offset = 0
        for length, copies in pack.pieces.items():
            yield length, next_rank[length], next_rank[
                length
            ] + copies * pack.repeats, copies, sequence_id, offset
            next_rank[length] += copies * pack.repeats
            offset += copies * length
        sequence_id += pack.repeats
