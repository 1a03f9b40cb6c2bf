from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    generate_text,
    make_documents_with_ids,
)
from wattscreen.llm.repetition import (
    MAX_DUP_NGRAM_FRACTIONS,
    RepetitionRules,
    evaluate_repetition,
)


def brute_force_metrics(text: str | None) -> dict:
    raw = (text or "").encode()
    words = [word.decode() for word in raw.split()]
    lines = [line for line in raw.split(b"\n") if line.split()]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    metrics = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_lines": len(lines),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_chars": sum(
            len(word.decode()) for line in duplicate_lines for word in line.split()
        ),
        "n_repeat_words": len(
            {
                start + offset
                for start, window in enumerate(windows)
                if counts[window] > 1
                for offset in range(8)
            }
        ),
    }
    for length in MAX_DUP_NGRAM_FRACTIONS:
        seen, covered = set(), set()
        for start in range(len(words) - length + 1):
            if (ngram := tuple(words[start : start + length])) in seen:
                covered.update(range(start, start + length))
            seen.add(ngram)
        metrics[f"dup_{length}gram_chars"] = sum(len(words[i]) for i in covered)
    return metrics


def test_metrics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 200, vocabulary=2 + seed) for seed in range(4)),
        "a b\na b\r\na b\n \n \na  b\na b",
        "#1 *** <b>$5 & 10%</b> | é é é é é é é é é é",
        *[generate_text(7, 30)] * 2,
        generate_text(8, 90_000, vocabulary=9)
        + " "
        + generate_text(8, 20, vocabulary=9),
    ]
    for text, row in zip(
        texts,
        collect_sorted_by_id(evaluate_repetition(make_documents(spark, texts))),
        strict=True,
    ):
        expected = brute_force_metrics(text)
        assert {name: row[name] for name in expected} == expected


def test_default_rules_set_filter_flags(spark):
    phrase = generate_text(1, 6)
    line = "\nsubscribe-to-our-very-fine-newsletter today\n"
    cases = {
        generate_text(2, 20): (False, True),
        generate_text(2, 19): (True, False),
        f"{generate_text(3, 15)} {generate_text(4, 70)} {generate_text(3, 15)}": (
            False,
            False,
        ),
        f"{generate_text(3, 15)} {generate_text(4, 69)} {generate_text(3, 15)}": (
            True,
            False,
        ),
        f"{generate_text(3, 15)} {generate_text(4, 400)} {generate_text(3, 15)}": (
            False,
            True,
        ),
        " ".join(f"{phrase} {generate_text(seed, 5)}" for seed in range(10, 20)): (
            False,
            False,
        ),
        line.join(generate_text(seed, 6) for seed in range(20, 26)): (False, False),
    }
    rows = collect_sorted_by_id(evaluate_repetition(make_documents(spark, cases)))
    assert [(row.base_failed, row.kept) for row in rows] == list(cases.values())


def test_handles_custom_rules_and_edge_case_inputs(spark):
    rules = RepetitionRules(min_words=1, max_dup_ngram_char_shares={2: 0.5})
    docs = make_documents_with_ids(
        spark, [(None, "a b a b"), (1, "a b a b a"), (1, "a b a b a")]
    )
    rows = collect_sorted_by_id(evaluate_repetition(docs, rules))
    assert [(row.doc_id, row.dup_2gram_chars, row.kept) for row in rows] == [
        (None, 2, True),
        *[(1, 3, False)] * 2,
    ]
    assert evaluate_repetition(make_documents(spark, [])).count() == 0
