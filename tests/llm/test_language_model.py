import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    generate_text,
    make_documents_with_ids,
)
from tests.support import collect_sorted_rows
from wattscreen.llm import language_model, model_excerpts
from wattscreen.llm.hash_arrays import ShardedHashArray, MappedHashArray, mounted_path
from wattscreen.llm.kneser_ney import FALLBACK_DISCOUNTS, MappedModel
from wattscreen.llm.language_model import load_model, train_model
from wattscreen.llm.ngram_parcels import (
    Tallies,
    serialize_ngram_batches,
    merge_ngram_batches,
)

TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 150, vocabulary=2 + seed**2) for seed in range(30)),
    *[generate_text(50, 9)] * 3,
]
UNSEEN_TEXTS = [
    "never seen before",
    "ka ka ka ka",
    "one two",
    generate_text(60, 300),
    generate_text(61, 60_000, vocabulary=50),
]


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order: int):
        self.order = order
        self.words = Counter(token for text in texts for token in tokenize(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        self.weights = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            can_estimate = all(n[count] for count in (1, 2, 3, 4))
            discounts = (
                [
                    c - (c + 1) * n[1] / (n[1] + 2 * n[2]) * n[c + 1] / n[c]
                    for c in (1, 2, 3)
                ]
                if can_estimate
                else [0]
            )
            self.discounts[length - 1] = (
                (0, *discounts) if min(discounts) > 0 else FALLBACK_DISCOUNTS
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        for context, next_token_counts in self.followers.items():
            discount_mass = sum(
                self.discounts[len(context)][min(count, 3)]
                for count in next_token_counts.values()
            )
            self.weights[context] = discount_mass, sum(next_token_counts.values())

    def ngrams(self, text) -> list[tuple]:
        padded = ["start"] * (self.order - 1) + tokenize(text)
        return [
            tuple(padded[start : start + self.order])
            for start in range(len(padded) - self.order + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if context not in self.weights:
            return lower_order_prob
        count, (discount_mass, total) = (
            self.followers[context].get(ngram[-1], 0),
            self.weights[context],
        )
        return (
            count
            - self.discounts[len(context)][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def row(self, text) -> tuple:
        counts = [self.words[token] for token in tokenize(text)]
        smoothed_total = self.words.total() + len(self.words) + 1
        base_score = sum(math.log10((count + 1) / smoothed_total) for count in counts)
        score = sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))
        return (
            len(counts),
            sum(map(bool, counts)),
            base_score,
            score,
            10 ** (-score / len(counts)),
        )


@pytest.mark.parametrize(
    ("order", "shard_entries"), [(1, 300), (2, 10**6), (3, 300), (5, 2000)]
)
def test_scores_match_reference_model(spark, order, shard_entries):
    model = train_model(
        make_documents(spark, TRAINING_TEXTS), order, None, shard_entries
    )
    reference = ReferenceModel(TRAINING_TEXTS, order)
    rows = collect_sorted_by_id(
        model.score(make_documents(spark, TRAINING_TEXTS + UNSEEN_TEXTS))
    )
    assert any(
        discounts != FALLBACK_DISCOUNTS for discounts in reference.discounts.values()
    )
    for text, row in zip(TRAINING_TEXTS + UNSEEN_TEXTS, rows, strict=True):
        assert row[1:] == pytest.approx(reference.row(text), rel=1e-9)


def test_saved_model_loads_and_probabilities_sum_to_one(spark, tmp_path):
    model_dir = str(tmp_path / "a model")
    trained = train_model(make_documents(spark, TRAINING_TEXTS), folder=model_dir)
    assert load_model(spark, model_dir) == trained
    with pytest.raises(FileExistsError):
        train_model(make_documents(spark, TRAINING_TEXTS), folder=model_dir)
    model = MappedModel(trained.layout, mounted_path(trained.folder))
    words = [
        b"",
        b"unknown",
        *{word for text in TRAINING_TEXTS for word in tokenize(text)[:-1]},
    ]
    for context in (b"ka lo ", b"one one ", b"strange words "):
        sentences = model.sentences([context + word for word in words])
        assert model.probabilities(sentences)[
            sentences.bounds[:-1] + 2
        ].sum() == pytest.approx(1)


def test_workers_fetch_model_when_directory_is_not_mounted(spark, monkeypatch):
    docs = make_documents(spark, TRAINING_TEXTS)
    expected = collect_sorted_rows(train_model(docs, 2).score(docs))
    monkeypatch.setattr(language_model, "mounted_path", lambda folder: None)
    assert collect_sorted_rows(train_model(docs, 2).score(docs)) == expected


def test_oversized_model_matches_reference_without_full_memory_mapping(
    spark, monkeypatch
):
    monkeypatch.setattr(model_excerpts, "BLOCK_BYTES", 3000)
    monkeypatch.delattr(language_model, "_mapped_by_workers")
    model = train_model(
        make_documents(spark, TRAINING_TEXTS), shard_entries=600, max_mapped_bytes=0
    )
    input_rows = [
        (None, "ka lo"),
        (-1, "one"),
        (-1, "one"),
        *enumerate(TRAINING_TEXTS + UNSEEN_TEXTS),
    ]
    reference = ReferenceModel(TRAINING_TEXTS, 3)
    rows = collect_sorted_by_id(
        model.score(make_documents_with_ids(spark, input_rows), max_mapped_bytes=0)
    )
    for (doc_id, text), row in zip(input_rows, rows, strict=True):
        assert (row.doc_id, row[1:]) == (
            doc_id,
            pytest.approx(reference.row(text), rel=1e-9),
        )
    monkeypatch.setattr(language_model, "MAX_MAPPED_FILES", 3)
    assert model.score(make_documents(spark, [])).count() == 0


def test_hash_array_is_memory_mapped_not_loaded(tmp_path):
    array = ShardedHashArray("any", 1)
    hashes = np.arange(1, 200_001, dtype=np.uint64) << 40
    array.write_shard(str(tmp_path), 0, hashes, [np.arange(200_000) % 7 + 1])
    allocated_before = pa.total_allocated_bytes()
    mapped = MappedHashArray(array, str(tmp_path))
    assert pa.total_allocated_bytes() - allocated_before < 10_000
    assert mapped.get(np.append(hashes[[0, 9]], hashes[9] + (1 << 20))).tolist() == [
        [1],
        [3],
        [0],
    ]


def test_ngram_batches_preserve_large_ids_and_counts():
    rng = np.random.default_rng(0)
    word_ids = list(rng.choice([0, 1, 255, 256, 2**33], (2, 500)))
    counts = rng.choice([1, 200, 2**40], 500)
    _, merged = merge_ngram_batches(
        serialize_ngram_batches(
            Tallies(word_ids, [counts]), ShardedHashArray("any", 4)
        ),
        length=2,
        counts=1,
    )
    expected = Counter()
    for *ngram, count in zip(*word_ids, counts):
        expected[tuple(ngram)] += count
    assert dict(zip(zip(*merged.words), merged.counts[0])) == expected


def test_handles_null_ids_duplicates_and_empty_input(spark):
    docs = make_documents_with_ids(spark, [(None, "a"), (1, "a a"), (1, "a a")])
    empty_docs = make_documents(spark, [])
    model = train_model(docs, shard_entries=1)
    reference = ReferenceModel(["a", "a a", "a a"], 3)
    assert [row[1:] for row in collect_sorted_by_id(model.score(docs))] == [
        pytest.approx(reference.row(text)) for text in ("a", "a a", "a a")
    ]
    assert model.score(empty_docs).count() == 0
    assert (
        collect_sorted_rows(
            train_model(empty_docs).score(docs), "n_known", "base_score", "score"
        )
        == [(0, 0.0, 0.0)] * 3
    )
