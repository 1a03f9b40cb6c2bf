"""Test reports against hand-computed values on small datasets with ties, nulls and zero divisors."""

import pytest

from tests.raw_data import consumption
from tests.support import collect_sorted_rows, table
from wattscreen.operators import profiling, quality, reconciliation, sensitivity
from wattscreen.operators.intervals import WITHIN
from wattscreen.sources.raw import ELECTRICITY


def assert_rows(df, expected, *columns):
    assert collect_sorted_rows(df, *columns) == [pytest.approx(row) for row in expected]


@pytest.fixture(scope="module")
def scores(spark):
    scores_by_scenario = {
        "base": [40, 30, 30, 10],
        "other": [10, 20, 30, 40],
        "flat": [5, 5, 5, 5],
    }
    rows = [
        (scenario, postcode, score, postcode == "A" and scenario != "flat")
        for scenario, scenario_scores in scores_by_scenario.items()
        for postcode, score in zip("ABCD", scenario_scores)
    ]
    return table(
        spark,
        "scenario string, postcode string, scenario_score double, high_priority_warning boolean",
        rows,
    )


def test_rank_correlation_averages_tied_ranks_and_is_null_for_constant_scores(scores):
    correlation_df = sensitivity.rank_correlation(
        scores, ["base", "other", "flat"]
    ).filter("scenario_a = 'base'")
    assert_rows(
        correlation_df,
        [("base", 1), ("flat", None), ("other", -(0.9**0.5))],
        "scenario_b",
        "spearman",
    )


def test_top_list_stability_rounds_size_up_and_breaks_ties_by_postcode(scores):
    assert_rows(
        sensitivity.top_list_stability(scores, "base", top_percent=30),
        [
            ("base", 2, 2, 100, 1, 1, 1, 100),
            ("flat", 2, 2, 100, 1, 0, 0, None),
            ("other", 2, 0, 0, 0, 0, 1, 0),
        ],
    )


def test_priority_score_comparison_and_score_distribution(scores):
    assert_rows(
        sensitivity.compare_priority_scores(scores),
        [
            ("base", 1, 3, 40, 40, 70 / 3, 30),
            ("flat", 0, 4, None, None, 5, 5),
            ("other", 1, 3, 10, 10, 30, 30),
        ],
    )
    assert_rows(
        sensitivity.score_distribution(scores).filter("scenario != 'other'"),
        [
            ("base", 4, 27.5, 30, (475 / 3) ** 0.5, 32.5, 37, 38.5, 39.7, 40),
            ("flat", 4, 5, 5, 0, 5, 5, 5, 5, 5),
        ],
    )


def test_panel_total_consistency_and_yearly_trends(spark):
    schema = "postcode string, year int, meters bigint, total_kwh double, mean_kwh double, median_kwh double"
    rows = [
        ("A", 2019, 0, 0, 10, None),
        ("A", 2021, 2, 100, 50, 40),
        ("A", 2021, 2, 200, 110, None),
        ("B", 2021, 1, 300, None, 60),
    ]
    panel_df = table(spark, schema, rows)
    assert_rows(
        quality.total_consistency(panel_df), [(2, 1, 10, 10, 19, 20, 5, 9.5, 50)]
    )
    assert_rows(
        profiling.yearly_trends(panel_df),
        [
            (2019, 1, 1, 0, 0, 10, 10, *[None] * 5),
            (2021, 3, 2, 5, 600, 80, 80, 50, 70, 700, None, None),
        ],
    )


def test_duplicate_join_keys_fan_out_in_linkage_coverage_and_country_counts(spark):
    entries = [("A", "X"), ("A", "X"), ("B", "Y"), ("C", "Y")]
    directory_df = table(
        spark,
        "postcode string, lsoa11cd string, rgncd string, ctrycd string, in_england boolean",
        [
            *((*entry, None, "E92000001", True) for entry in entries),
            ("D", None, None, None, False),
        ],
    )
    coverage_df = reconciliation.linkage_coverage(
        directory_df, table(spark, "lsoa11cd string", ["X", "X", "X", (None,)])
    )
    assert_rows(coverage_df, [(8, 6, 2, 1, 75)])
    countries_df = reconciliation.panel_by_country(
        table(spark, "postcode string", "ABDDZ"), directory_df
    )
    assert_rows(
        countries_df,
        [("E92000001", "England", 3, 2, 1), ("UNMATCHED", "Unmatched", 3, 2, 2)],
    )


def test_subtotal_gaps_with_larger_missing_and_zero_subtotals(spark):
    subtotals = [
        (area, *consumption("All postcodes", 2024, total, 25)[1:])
        for area, total in (("Q1", 400), ("Q3", 0))
    ]
    rows = [consumption(f"{area} 1AA", 2024, 100) for area in ("Q1", "Q1", "Q2", "Q3")]
    gaps_df = reconciliation.subtotal_gaps(
        table(spark, ELECTRICITY.schema, subtotals + rows)
    )
    expected = [("Q1", 5, 50), ("Q2", None, None), ("Q3", 15, None)]
    assert_rows(gaps_df, expected, "outward", "meter_gap", "kwh_covered_percent")
