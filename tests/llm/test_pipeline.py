"""Tests for the cleaning stages and the full pipeline, using a corpus seeded with one example of each defect."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_contiguous_packing, load_reference_tokenizer
from tests.support import table
from wattscreen.llm.credentials import PLACEHOLDER
from wattscreen.runtime.scratch import materialise

SCHEMA = "doc_id long, text string, lang string, `odd.name` string, n_chars int"
# Fake credential, used only in tests.
SECRET = "password=only.made.up.here"
REPEATED_PASSAGE = generate_text(1, 60)
CLEAN_TEXTS = {
    **{doc_id: generate_text(doc_id, 80) for doc_id in range(10, 30)},
    **{
        doc_id: generate_text(doc_id, 80, syllables="κα λο μι νυ πε")
        for doc_id in range(30, 40)
    },
    40: f"{generate_text(2, 100)} ({REPEATED_PASSAGE})",
    41: generate_text(3, 40_000),
}
DIRTY_TEXTS = {
    50: CLEAN_TEXTS[10],
    51: replace_random_words(CLEAN_TEXTS[11], 1, seed=1),
    52: f"{generate_text(4, 50)} [{REPEATED_PASSAGE}] {generate_text(5, 50)}",
    53: REPEATED_PASSAGE,
    54: f"{generate_text(6, 40)} {SECRET} {generate_text(7, 40)}",
    55: None,
    56: "",
    57: "1 + 2",
    None: generate_text(8, 40),
}
TEXTS = CLEAN_TEXTS | DIRTY_TEXTS
CUT = {52: TEXTS[52].replace(REPEATED_PASSAGE, "")}
REDACTED = {54: TEXTS[54].replace(SECRET, PLACEHOLDER)}


@pytest.fixture(scope="module")
def docs(spark):
    languages = {12: None} | dict.fromkeys(range(30, 40), "greek")
    rows = [
        (doc_id, text, languages.get(doc_id, "open"), None, len(text) if text else None)
        for doc_id, text in TEXTS.items()
    ]
    return materialise(with_conflicting_columns(table(spark, SCHEMA, [*rows, rows[5]])))


def texts_excluding(*doc_ids) -> dict:
    return {doc_id: text for doc_id, text in TEXTS.items() if doc_id not in doc_ids}


def run_and_check_stage(stage, docs) -> tuple[dict, int]:
    """Run a stage, check the invariants shared by all stages, and return (texts by ID, duplicate ID count)."""
    result_df = stage(docs.sparkSession, docs, "unused")
    rows = result_df.collect()
    assert result_df.dtypes == docs.dtypes and {
        row[name] for row in rows for name in CONFLICTING_COLUMNS
    } == {"other"}
    assert all(row.n_chars == len(row.text) for row in rows if row.text)
    assert stage(docs.sparkSession, docs.limit(0), "unused").collect() == []
    texts = {row.doc_id: row.text for row in rows}
    return texts, len(rows) - len(texts)


def test_drops_texts_with_no_detected_language(docs):
    assert run_and_check_stage(corpus_pipeline.identify_languages, docs) == (
        texts_excluding(55, 56, 57),
        1,
    )
    unlabelled = docs.withColumn("lang", lit(None).cast("string"))
    assert run_and_check_stage(corpus_pipeline.identify_languages, unlabelled) == (
        texts_excluding(55, 56, 57),
        1,
    )


def test_keeps_first_document_of_each_near_duplicate_group(docs):
    assert run_and_check_stage(corpus_pipeline.drop_near_copies, docs) == (
        texts_excluding(50, 51),
        0,
    )


def test_removes_later_occurrences_of_repeated_passages(docs):
    result = run_and_check_stage(
        corpus_pipeline.cut_repeated_passages, docs.filter("doc_id IS DISTINCT FROM 51")
    )
    assert result == (texts_excluding(50, 51, 53) | CUT, 0)


def test_secrets_are_redacted(docs):
    assert run_and_check_stage(corpus_pipeline.redact_secrets, docs) == (
        TEXTS | REDACTED,
        1,
    )


def test_pipeline_packs_exactly_the_cleaned_texts(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokens = {}
    reference = load_reference_tokenizer()
    assert_contiguous_packing(rows, 2048)
    for row in sorted(rows, key=lambda row: row.piece):
        tokens.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.token_ids, "<u4").tolist()
        )
    cleaned = texts_excluding(50, 51, 53, 55, 56, 57) | CUT | REDACTED
    assert tokens == {
        doc_id: [*reference.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in cleaned.items()
    }


def test_empty_input_produces_no_sequences(spark, docs, tmp_path):
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
