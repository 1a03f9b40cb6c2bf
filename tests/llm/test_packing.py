from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support import collect_sorted_rows, table
from wattscreen.errors import DataCheckError
from wattscreen.llm.jobs import PACKING_TOKENIZER
from wattscreen.llm.pack_patterns import (
    enumerate_patterns,
    non_negative_least_squares,
    plan_packs,
)
from wattscreen.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    assign_to_sequences,
)
from wattscreen.llm.tasks import resolve_tokenizer_path
from wattscreen.llm.word_tokens import WordTokenizer


def load_reference_tokenizer(name: str = PACKING_TOKENIZER) -> Tokenizer:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> int:
    free_space = []
    for length in sorted(lengths.tolist(), reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_contiguous_packing(rows, capacity: int) -> None:
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_word_tokenizer_matches_reference_under_cache_eviction(name):
    reference = load_reference_tokenizer(name)
    tokenizer = WordTokenizer(reference.to_str(), cache_bits=5, cache_ids=600)
    for seed in range(8):
        texts = [*EDGE_CASE_TEXTS[1:], generate_text(seed, 300, vocabulary=60)]
        ids, bounds = tokenizer.encode([text.encode() for text in texts])
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])
        ] == expected


def test_pattern_enumeration_and_nnls_optimality():
    assert list(enumerate_patterns(6, 3, 6)) == [
        (6,),
        (5, 1),
        (4, 2),
        (4, 1, 1),
        (3, 3),
        (3, 2, 1),
        (2, 2, 2),
    ]
    for seed in range(20):
        rng = np.random.default_rng(seed)
        matrix = rng.integers(3, size=(12, 30)).astype(float)
        target = rng.integers(100, size=12)
        solution = non_negative_least_squares(matrix, target)
        neg_gradient = (target - matrix @ solution) @ matrix
        assert (
            solution.min() >= 0
            and neg_gradient.max() < 1e-6
            and np.abs(neg_gradient[solution > 0]).max() < 1e-6
        )


def test_pattern_packing_beats_best_fit_decreasing():
    lengths = np.repeat([51, 27, 26, 23], [600, 600, 600, 1200])
    packs = plan_packs(np.bincount(lengths, minlength=101), depth=4)
    assert all(pack.from_pattern for pack in packs)
    assert (sum(pack.repeats for pack in packs), best_fit_decreasing(lengths, 100)) == (
        900,
        1100,
    )


@pytest.mark.parametrize(
    ("capacity", "typical", "count"),
    [(2048, 600, 20_000), (2048, 900, 300), (999, 40, 5000)],
)
def test_plan_assigns_every_piece_with_low_padding(capacity, typical, count):
    lengths = (
        np.random.default_rng(1).lognormal(np.log(typical), 0.9, count).astype(int)
        % capacity
        + 1
    )
    packs = plan_packs(np.bincount(lengths, minlength=capacity + 1))
    assigned_counts = Counter()
    for pack in packs:
        assert (
            sum(length * copies for length, copies in pack.pieces.items()) <= capacity
        )
        assigned_counts.update(
            {length: copies * pack.repeats for length, copies in pack.pieces.items()}
        )
    assert assigned_counts == Counter(lengths.tolist())
    assert (
        sum(pack.repeats for pack in packs)
        <= 1.002 * best_fit_decreasing(lengths, capacity) + 1
    )


def test_packed_sequences_preserve_document_tokens(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, seed) for seed in range(40)),
        "a " * 63,
        "a " * 64,
        generate_text(1, 3000),
    ]
    assigned_df = assign_to_sequences(
        tokenize_into_pieces(
            make_documents(spark, texts), resolve_tokenizer_path(PACKING_TOKENIZER), 64
        ),
        64,
    )
    rows = sorted(assigned_df.collect())
    rebuilt = [[] for _ in texts]
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(assigned_df).collect()
    }
    assert_contiguous_packing(rows, 64)
    for row in rows:
        assert row.start == 64 * row.piece == len(rebuilt[row.doc_id])
        rebuilt[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    reference = load_reference_tokenizer()
    assert rebuilt == [
        [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def test_packing_handles_skewed_lengths_and_conflicting_columns(spark):
    pieces = (
        with_conflicting_columns(spark.range(3000))
        .drop("length")
        .selectExpr("*", "if(id < 100, 4, 3) length", "'x' offset")
    )
    rows = assign_to_sequences(pieces, 10).collect()
    assert_contiguous_packing(rows, 10)
    assert len({row.id for row in rows}) == 3000 and {
        (row.rank, row.lane, row.row) for row in rows
    } == {("other",) * 3}
    assert max(row.sequence_id for row in rows) == 999


def test_handles_edge_case_inputs_and_rejects_invalid_lengths(spark):
    def tokenize_and_assign(docs):
        return assign_to_sequences(
            tokenize_into_pieces(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
        )

    assigned_df = tokenize_and_assign(
        make_documents_with_ids(spark, [(None, None), (1, "a"), (1, "a")])
    )
    assert collect_sorted_rows(assigned_df, "doc_id", "length") == [
        (None, 1),
        (1, 2),
        (1, 2),
    ]
    assert_contiguous_packing(assigned_df.collect(), 5)
    assert tokenize_and_assign(make_documents(spark, [])).count() == 0
    with pytest.raises(DataCheckError, match="3 pieces"):
        assign_to_sequences(
            table(spark, "length long", [(None,), (0,), (11,), (10,)]), 10
        )


def test_word_cache_uses_under_64_mb_per_worker():
    tokenizer = WordTokenizer(load_reference_tokenizer().to_str())
    ids, _ = tokenizer.encode([b"some words to remember"])
    assert ids.dtype == "<u4"
    assert (
        sum(
            value.nbytes
            for value in vars(tokenizer).values()
            if isinstance(value, np.ndarray)
        )
        < 64e6
    )
