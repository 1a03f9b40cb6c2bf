"""Year-over-year risk trajectories, checked against hand-calculated values."""

import pytest

from tests.support import data_dir, get_physical_plan, collect_sorted_rows, table
from wattscreen.operators.trajectories import band_transitions, find_persistent_risk
from wattscreen.plans import risk

SCORES = {
    "lasting": {2022: 50, 2023: 60, 2024: 70},
    "recovered": {2022: 60, 2023: 60, 2024: 10},
    "skips a year": {2022: 60, 2024: 60},
    "unknown once": {2022: 60, 2023: None, 2024: 60},
}
WARNING_KEYS = {("lasting", 2024), ("recovered", 2022), ("recovered", 2023)}


@pytest.fixture(scope="module")
def scores(spark):
    rows = [
        (
            postcode,
            year,
            score,
            score and ("High" if score >= 50 else "Low"),
            (postcode, year) in WARNING_KEYS,
        )
        for postcode, scores_by_year in SCORES.items()
        for year, score in scores_by_year.items()
    ]
    schema = "postcode string, target_year int, risk_score double, risk_band string, high_priority_warning boolean"
    return table(spark, schema, rows)


def test_band_transitions_pair_only_consecutive_years(scores):
    assert collect_sorted_rows(band_transitions(scores)) == [
        (2023, "High", None, 1, None, 0, 0, pytest.approx(100 / 3)),
        (2023, "High", "High", 2, 5.0, 0, 0, pytest.approx(200 / 3)),
        (2024, None, "High", 1, None, 0, 0, 100.0),
        (2024, "High", "High", 1, 10.0, 1, 0, 50.0),
        (2024, "High", "Low", 1, -50.0, 0, 1, 50.0),
    ]


def test_persistent_risk_requires_consecutive_years_through_target_year(scores):
    assert collect_sorted_rows(find_persistent_risk(scores, 2024)) == [
        ("lasting", 2022, 3, 60.0, 70.0, 1)
    ]
    assert collect_sorted_rows(find_persistent_risk(scores, 2023)) == [
        ("lasting", 2022, 2, 55.0, 60.0, 0),
        ("recovered", 2022, 2, 60.0, 60.0, 2),
    ]
    assert collect_sorted_rows(find_persistent_risk(scores, 2025)) == []


@pytest.mark.parametrize("job", [risk.risk_band_moves, risk.lasting_risk_postcodes])
def test_trajectory_jobs_scan_electricity_source_once(spark, set_conf, job):
    set_conf({"spark.sql.maxMetadataStringLength": "10000"})
    assert (
        get_physical_plan(job(spark, data_dir("sf0.001"))).count("electricity.parquet")
        == 1
    )
