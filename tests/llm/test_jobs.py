"""Test the jobs on the shared datasets against SQL or Python reference implementations."""

import base64
import zlib
from hashlib import sha256
from importlib.resources import files
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet
import pytest
import tiktoken

from tests.llm import (
    test_credentials,
    test_language_model,
    test_neighbours,
    test_packing,
    test_repeats,
)
from tests.llm.corpus import collect_sorted_by_id
from tests.support import (
    assert_same_rows,
    data_dir,
    get_physical_plan,
    collect_sorted_rows,
    table,
)
from wattscreen.llm import jobs
from wattscreen.llm.byte_pairs import SPLIT_PATTERN
from wattscreen.llm.tasks import resolve_tokenizer_path
from wattscreen.runtime.session import map_concurrently


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def docs(folder):
    return (
        pyarrow.parquet.read_table(f"{folder}/documents.parquet")
        .sort_by("doc_id")
        .to_pandas()
    )


def run_sql(query_name: str, folder: str):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        return connection.sql(
            (files("wattscreen.llm") / "sql" / f"{query_name}.sql").read_text()
        ).to_arrow_table()


def held_out(docs, num_folds: int) -> list[bool]:
    return [
        zlib.crc32(str(doc_id).encode()) % num_folds == 2 for doc_id in docs["doc_id"]
    ]


def sha256_hex(content: bytes) -> str:
    return sha256(content).hexdigest()


def test_language_model_scores(spark, folder, docs):
    held_out_mask = held_out(docs, 7)
    reference = test_language_model.ReferenceModel(
        docs["text"][~np.array(held_out_mask)], order=3
    )
    rows = collect_sorted_by_id(jobs.language_model_scores(spark, folder))
    assert [row.held_out for row in rows] == held_out_mask and {
        row.train_tokens for row in rows
    } == {reference.words.total()}
    for text, row in zip(docs["text"], rows, strict=True):
        assert (row.n_tokens, row.n_known, *row[-3:]) == pytest.approx(
            reference.row(text), rel=1e-9
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_license_matches(spark, folder, docs):
    rows = collect_sorted_by_id(jobs.license_matches(spark, folder))
    assert [row.n_matches for row in rows] == docs["text"].str.count(
        r"(?i)ed under|rights reserved"
    ).tolist()
    assert ["MIT:" in row.spans for row in rows] == docs["text"].str.contains(
        "MIT License"
    ).tolist()


def test_byte_pair_round_trip(spark, folder, docs):
    lines = Path(resolve_tokenizer_path(jobs.BYTE_PAIR_RANKS)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    reference = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for text, row in zip(
        docs["text"],
        collect_sorted_by_id(jobs.byte_pair_round_trip(spark, folder)),
        strict=True,
    ):
        token_ids = np.array(reference.encode_ordinary(text), "<u4")
        assert row[1:] == (
            len(token_ids),
            sha256_hex(token_ids.tobytes()),
            sha256_hex(text.encode()),
        )


def test_packed_pieces(spark, folder, docs):
    rows = sorted(jobs.packed_pieces(spark, folder).collect())
    tokenizer = test_packing.load_reference_tokenizer()
    expected = []
    for doc_id, text in zip(docs["doc_id"], docs["text"]):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = enumerate(np.split(token_ids, range(2048, len(token_ids), 2048)))
        expected += [
            (doc_id, index, 2048 * index, len(piece), zlib.crc32(piece))
            for index, piece in pieces
        ]
    assert [row[:5] for row in rows] == expected
    test_packing.assert_contiguous_packing(rows, 2048)
    assert (
        len({row.sequence_id for row in rows})
        <= sum(row.length for row in rows) / 2048 + 2
    )


def test_language_predictions(spark, folder, docs):
    rows = collect_sorted_by_id(jobs.language_predictions(spark, folder))
    assert [row.held_out for row in rows] == held_out(docs, 4)
    assert (
        np.mean(
            [
                row.lang_pred == lang
                for row, lang in zip(rows, docs["lang"])
                if row.held_out
            ]
        )
        >= 0.97
    )


def test_repeated_passages(spark, folder, docs):
    expected = test_repeats.brute_force_remove_repeats(docs["text"], 100)
    assert [
        row[1:] for row in collect_sorted_by_id(jobs.repeated_passages(spark, folder))
    ] == [
        (size, size - len(deduplicated), len(spans), sha256_hex(deduplicated))
        for size, spans, deduplicated in expected
    ]


def test_repetition_verdicts(spark, folder):
    expected = run_sql("repetition_counts", folder)
    assert_same_rows(
        jobs.repetition_verdicts(spark, folder).select(*expected.column_names), expected
    )


def test_nearest_neighbours(spark):
    folder = data_dir("sf0.1")
    embeddings = pyarrow.parquet.read_table(f"{folder}/embeddings.parquet").sort_by(
        "vec_id"
    )
    vectors = np.stack(embeddings["embedding"].to_numpy())
    actual = collect_sorted_rows(jobs.nearest_neighbours(spark, folder))
    expected = test_neighbours.brute_force_neighbours(vectors, 100)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert test_neighbours.compute_recall(actual, expected) >= 0.9


def test_secret_findings(spark, folder, docs):
    for text, row in zip(
        docs["text"],
        collect_sorted_by_id(jobs.secret_findings(spark, folder)),
        strict=True,
    ):
        spans = [
            ":".join(map(str, span))
            for span in test_credentials.expected_base_spans(text)
        ]
        counts = (
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert row[1:5] == (*counts, sha256_hex(",".join(spans).encode())) and set(
            spans
        ) <= set(row.spans.split(","))


def test_near_copy_components(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(
        jobs.near_copy_components(spark, folder),
        run_sql("near_copy_components", folder),
    )


@pytest.mark.parametrize(
    "text", [None, b"\xff\x80 broken \xc3 " * 20], ids=["null", "not UTF-8"]
)
def test_jobs_return_one_row_per_document_when_all_text_is_null_or_malformed(
    spark, tmp_path, text
):
    # The corrupted text is synthetic test data.
    df = table(
        spark,
        "doc_id int, text binary, lang string",
        [(1, text, None), (2, text, "en")],
    )
    df.withColumn("text", df["text"].cast("string")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    document_jobs = [
        jobs.language_model_scores,
        jobs.license_matches,
        jobs.byte_pair_round_trip,
        jobs.packed_pieces,
        jobs.language_predictions,
        jobs.repeated_passages,
        jobs.repetition_verdicts,
        jobs.secret_findings,
        jobs.near_copy_components,
    ]
    for result in map_concurrently(
        spark,
        lambda job: collect_sorted_by_id(job(spark, str(tmp_path))),
        document_jobs,
    ):
        assert [row.doc_id for row in result] == [1, 2] and None not in result[1]


@pytest.mark.parametrize(
    "job", [jobs.license_matches, jobs.repetition_verdicts, jobs.secret_findings]
)
def test_scan_prunes_columns_and_evaluates_udf_once_without_shuffle(spark, folder, job):
    plan = get_physical_plan(job(spark, folder))
    assert "Exchange" not in plan and plan.count("EvalPython") == 1
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
