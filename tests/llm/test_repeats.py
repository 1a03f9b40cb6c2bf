import random
import re

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    collect_sorted_by_id,
    generate_text,
    make_documents_with_ids,
)
from wattscreen.llm.repeats import (
    deduplicate_substrings,
    find_duplicate_spans,
    remove_spans,
)
from wattscreen.llm.suffix_buckets import compute_anchor_runs, bucket_pointers
from wattscreen.llm.texts import TextBlock


def brute_force_remove_repeats(texts: list[str | None], length: int) -> list[tuple]:
    seen, results = set(), []
    for raw in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(raw))
        for start in range(len(raw) - length + 1):
            if raw[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(raw[start : start + length])
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(raw, removal_mask) if not is_removed
        )
        results.append(
            (
                len(raw),
                [match.span() for match in re.finditer(b"\1+", removal_mask)],
                remaining_bytes,
            )
        )
    return results


def assert_matches_brute_force(spark, texts, length=100, **kwargs):
    rows = collect_sorted_by_id(
        deduplicate_substrings(make_documents(spark, texts), length, **kwargs)
    )
    assert [
        (row.n_bytes, list(map(tuple, row.spans)), row.kept) for row in rows
    ] == brute_force_remove_repeats(texts, length)


@pytest.mark.parametrize(
    ("size", "depth"), [(1, 8), (300, 8), (3000, 13), (70_000, 100)]
)
def test_bucket_pointers_order_suffixes_by_prefix(size, depth):
    rng = random.Random(size)
    phrases = [
        bytes(rng.choices(b"ab\0\xff", k=rng.randrange(1, depth))) for _ in range(5)
    ]
    data = b"".join(rng.choices(phrases, k=size))[:size]
    pointers = bucket_pointers(
        np.frombuffer(data, np.uint8), np.arange(size, 0, -1), depth
    ).tolist()
    buckets = sorted(
        {
            (data[start : start + depth], pointers[start])
            for start in range(size - depth + 1)
        }
    )
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1]
        for prev, curr in zip(buckets, buckets[1:])
    )


def test_every_window_has_one_content_defined_anchor():
    texts = [
        generate_text(1, 9000).encode(),
        b"",
        b"z" * 99,
        generate_text(1, 9000).encode()[777:],
        b"ab" * 200,
        b"q" * 100,
    ]
    anchors, positions = {}, []
    for row, start, n_windows, anchor, _ in zip(
        *compute_anchor_runs(TextBlock(texts), 100)
    ):
        for offset in range(start, start + n_windows):
            assert (
                anchors.setdefault(texts[row][offset : offset + 100], anchor) == anchor
            )
            positions.append((row, offset))
    assert positions == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - 99)
    ]


def test_matches_brute_force_on_duplicates_boundaries_overlaps_and_long_texts(spark):
    original = generate_text(1, 300)
    texts = [
        original,
        *EDGE_CASE_TEXTS,
        original,
        replace_random_words(original, 6, seed=1),
    ]
    texts += [f"<{original[50:149]}>", f"<{original[50:150]}>"]
    texts += [
        generate_text(2, 10),
        generate_text(3, 10),
        generate_text(2, 10) + generate_text(3, 10),
        f"{generate_text(2, 10)}\n{generate_text(3, 10)}",
    ]
    texts += [
        "y" * 100,
        "z" * 101,
        "0123456789" * 11,
        f"{generate_text(4, 30)} | {generate_text(4, 30)}",
    ]
    assert_matches_brute_force(
        spark,
        [
            *texts,
            f"{generate_text(5, 50_000)} {original[:400]} {generate_text(5, 40)}",
            "w" * 300_000,
        ],
    )


@pytest.mark.parametrize("bucket_bytes", [0, 2000])
def test_matches_brute_force_with_oversized_buckets(spark, set_conf, bucket_bytes):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    passage = generate_text(1, 40)
    line = generate_text(2, 8)
    shared_segments = enumerate([line, passage] * 30)
    texts = [
        f"{generate_text(10 + seed, 12)} {segment} {generate_text(100 + seed % 40, 12)}"
        for seed, segment in shared_segments
    ]
    assert_matches_brute_force(
        spark, [*texts, *[passage] * 30], bucket_bytes=bucket_bytes
    )


@pytest.mark.parametrize("length", [8, 25, 49])
def test_matches_brute_force_with_small_vocabulary_and_custom_min_bytes(spark, length):
    assert_matches_brute_force(
        spark,
        [generate_text(seed, 10 * seed, vocabulary=2) for seed in range(25)],
        length,
    )


def test_output_text_drops_partial_utf8_characters(spark):
    passage = generate_text(1, 30)
    rows = collect_sorted_by_id(
        deduplicate_substrings(
            make_documents(spark, [f"é{passage}é", f"a©{passage}èb"])
        )
    )
    assert (rows[1].kept, rows[1].text) == (b"a\xc2\xa8b", "ab")


def test_remove_spans_works_after_joining_spans_to_documents(spark):
    passage = generate_text(1, 30)
    docs = make_documents(
        spark, [f"é{passage}é", f"a©{passage}èb", passage, None, "short"]
    ).drop("spans")
    spans = find_duplicate_spans(docs)
    assert [row.doc_id for row in collect_sorted_by_id(spans)] == [1, 2]
    deduplicated_df = docs.join(spans, "doc_id", "left").withColumn(
        "text", remove_spans(docs["text"], spans["spans"])
    )
    assert [row.text for row in collect_sorted_by_id(deduplicated_df)] == [
        None,
        "ab",
        "",
        None,
        None,
    ]


def test_handles_edge_case_inputs_and_rejects_invalid_min_bytes(spark):
    text = generate_text(1, 30)
    docs = make_documents_with_ids(
        spark, [(None, text), (5, text), (-7, text), (-7, text), (-7, "~ sorts last")]
    )
    assert [
        (row.doc_id, row.text)
        for row in collect_sorted_by_id(deduplicate_substrings(docs))
    ] == [(None, text), (-7, text), (5, "")]
    assert deduplicate_substrings(make_documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="min_bytes"):
        deduplicate_substrings(docs, min_bytes=7)
