import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    generate_text,
    make_documents_with_ids,
)
from wattscreen.llm.credentials import (
    PLACEHOLDER,
    MAX_LINK_DISTANCE_CHARS,
    redact_text,
    scan_secrets,
)

# All credentials in this file are fake test values.
ACCESS_ID = "AKIA" + "MADEUP0000TEST00"
KEY = "madeUp0Key1For2Tests3Only4/xYzQwVbNjHgPl"
HEX = "0123456789abcdef00"

LINKING_CASES = {
    f"the string {KEY} alone": [],
    f"{ACCESS_ID} then {KEY}": ["access", "key"],
    f"{KEY}\n{ACCESS_ID}": ["key", "access"],
    f"{ACCESS_ID}{' ' * MAX_LINK_DISTANCE_CHARS}{KEY}": ["access", "key"],
    f"{ACCESS_ID} {' ' * MAX_LINK_DISTANCE_CHARS}{KEY}": ["access"],
    f"{ACCESS_ID}\n \n{KEY}": ["access"],
    f"[one]\n{ACCESS_ID}\n[two]\n{KEY}": ["access"],
    f"{ACCESS_ID} {'long-but-plain-' * 3}": ["access"],
    f"client_id: {KEY.replace('/', '')}": [],
    "password: s3cr!t": [],
    "user=alice host=db.example.com see https://example.com": [],
    "user=alice password=******": [],
    "user=alice; pwd=s3cr!t": ["account", "password"],
    "Server=db.example.com:5432;Uid=alice;Password=s3cr!t;": [
        "endpoint",
        "account",
        "password",
    ],
    "https://api.example.com with password=only.made.up.here": ["endpoint", "assign"],
    f"checksum {HEX} at https://example.com": ["hex"],
    "postgres://alice:s3cr!t@db.example.com/app": ["url_login"],
}


def expected_base_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def texts():
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        "AKIA",
        "ABC12345",
        "0123abcd",
        "é😀",
        " ",
        "\n",
    ]
    fuzz_texts = [
        "".join(random.Random(seed).choices(fragments, k=400)) for seed in range(40)
    ]
    return [
        *LINKING_CASES,
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        f"{generate_text(1, 60_000)} é {ACCESS_ID}",
        f"{ACCESS_ID} {KEY} " * 5000,
    ]


@pytest.fixture(scope="module")
def findings(spark, texts):
    return [
        row.findings
        for row in collect_sorted_by_id(scan_secrets(make_documents(spark, texts)))
    ]


def test_base_spans_match_reference_regexes(texts, findings):
    for text, doc_findings in zip(texts, findings, strict=True):
        base_spans = [
            (finding.kind, finding.start, finding.end)
            for finding in doc_findings
            if finding.kind in ("assign", "access", "hex")
        ]
        assert base_spans == expected_base_spans(text or "")


def test_weak_candidates_require_nearby_complementary_part_in_same_scope(findings):
    assert {
        text: [finding.kind for finding in doc_findings]
        for text, doc_findings in zip(LINKING_CASES, findings)
    } == LINKING_CASES
    assert len(findings[-1]) == 10_000


def test_findings_are_numbered_by_credential(spark):
    text = f"😀 {ACCESS_ID} {KEY}\n\nuser=alice pwd=s3cr!t"
    [row] = scan_secrets(make_documents(spark, [text])).collect()
    actual = [
        (text[finding.start : finding.end], finding.credential)
        for finding in row.findings
    ]
    assert actual == [(ACCESS_ID, 0), (KEY, 0), ("user=alice", 1), ("pwd=s3cr!t", 1)]


def test_redaction_replaces_only_detected_spans(spark, texts, findings):
    rows = collect_sorted_by_id(
        make_documents(spark, texts).select("doc_id", redact_text("text").alias("text"))
    )
    for text, doc_findings, row in zip(texts, findings, rows, strict=True):
        redacted_offsets = {
            offset
            for finding in doc_findings
            for offset in range(finding.start, finding.end)
        }
        masked_text = text and "".join(
            "█" if offset in redacted_offsets else character
            for offset, character in enumerate(text)
        )
        assert row.text == (masked_text and re.sub("█+", PLACEHOLDER, masked_text))


def test_handles_null_ids_duplicates_and_empty_input(spark):
    rows = collect_sorted_by_id(
        scan_secrets(make_documents_with_ids(spark, [(None, HEX), (1, HEX), (1, HEX)]))
    )
    assert [(row.doc_id, len(row.findings)) for row in rows] == [
        (None, 1),
        (1, 1),
        (1, 1),
    ]
    assert scan_secrets(make_documents(spark, [])).count() == 0
