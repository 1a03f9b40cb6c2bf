import random
import textwrap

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
from wattscreen.llm.license_templates import (
    COMMON_TEMPLATES,
    LICENSE_TEXTS,
    LicenseTemplate,
)
from wattscreen.llm.licenses import (
    EDIT_POINTS,
    MATCH_POINTS,
    align,
    scan_licenses,
    winnow,
)


def normalize_template_text(text: str) -> str:
    return " ".join(text.replace("{", "").replace("}", "").split())


def collect_license_matches(spark, texts, *scan_args):
    return [
        row.matches
        for row in collect_sorted_by_id(
            scan_licenses(make_documents(spark, texts), *scan_args)
        )
    ]


def test_winnowing_selects_rightmost_minimum_of_each_window():
    hashes = np.random.default_rng(0).integers(6, size=200)
    expected = {
        max(range(start, start + 4), key=lambda index: (-hashes[index], index))
        for start in range(197)
    }
    assert winnow(hashes, 4).tolist() == sorted(expected)


@pytest.mark.parametrize("band", [2, 40])
def test_alignment_score_matches_banded_smith_waterman(band):
    for seed in range(100):
        template, text = (
            random.Random(seed + offset).choices("abc", k=20) for offset in (0, 1000)
        )
        scores = np.zeros((21, 21), int)
        for row, column in np.ndindex(20, 20):
            substitution_score = (
                MATCH_POINTS if template[row] == text[column] else EDIT_POINTS
            )
            gap_score = (
                max(scores[row, column + 1], scores[row + 1, column]) + EDIT_POINTS
            )
            scores[row + 1, column + 1] = max(
                0, scores[row, column] + substitution_score, gap_score
            ) * (abs(column - row - 1) <= band)
        assert align(template, [False] * 20, text, 1, band).points == scores.max()


def test_every_template_matches_itself_with_correct_span(spark):
    texts = [
        f"Ünï 😀 {generate_text(1, 40)}. {normalize_template_text(template.text)} {generate_text(2, 40)}"
        for template in COMMON_TEMPLATES
    ]
    for template, text, [match] in zip(
        COMMON_TEMPLATES, texts, collect_license_matches(spark, texts), strict=True
    ):
        assert (match.license, match.form, match.coverage) == (
            template.license,
            template.form,
            1.0,
        )
        assert text[match.start : match.end] == normalize_template_text(
            template.text
        ).rstrip(".")


def test_edits_reduce_coverage_but_formatting_does_not(spark):
    mit = normalize_template_text(LICENSE_TEXTS["MIT"])
    commented = textwrap.indent(textwrap.fill(mit.upper(), 50), " * ")
    with_insertion = mit.replace(
        "free of charge,", f"free of charge, {generate_text(3, 10)}"
    )
    matches_by_doc = collect_license_matches(
        spark,
        [
            commented,
            with_insertion,
            replace_random_words(mit, 8, seed=1),
            mit[: len(mit) // 2],
        ],
    )
    assert [[match.coverage for match in matches] for matches in matches_by_doc] == [
        [1.0],
        [1.0],
        [pytest.approx(0.9, abs=0.02)],
        [],
    ]


def test_notice_match_requires_keywords(spark):
    texts = [
        "Released under the Acme License.",
        "licensed under the GNU General Public License, version 9",
    ]
    assert collect_license_matches(spark, [*texts, *EDGE_CASE_TEXTS]) == [[]] * (
        2 + len(EDGE_CASE_TEXTS)
    )


def test_finds_all_occurrences_in_very_long_text(spark):
    text = f"{'All rights reserved. ' * 3}{generate_text(4, 60_000)} {'Licensed under CC BY-NC 4.0. ' * 2}"
    [matches] = collect_license_matches(spark, [text])
    assert [match.license for match in matches] == [
        "LicenseRef-All-Rights-Reserved"
    ] * 3 + ["CC-BY-NC-4.0"] * 2


def test_handles_custom_templates_ties_and_edge_case_inputs(spark):
    templates = [
        LicenseTemplate("First", "notice", "for house use only"),
        LicenseTemplate("Second", "notice", "for house use only"),
    ]
    docs = make_documents_with_ids(
        spark, [(None, "For house use only"), (1, "for house"), (1, "use only")]
    )
    assert [
        row.licenses for row in collect_sorted_by_id(scan_licenses(docs, templates))
    ] == [["First"], [], []]
    assert scan_licenses(make_documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(docs, [LicenseTemplate("Short", "notice", "too short")])
