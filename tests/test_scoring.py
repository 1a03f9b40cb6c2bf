"""Intervals, risk scores and residual screens on worked examples."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tests.support import (
    SKEW_JOIN_SETTINGS,
    get_physical_plan,
    collect_sorted_rows,
    table,
)
from wattscreen.errors import DataCheckError, NotEnoughDataError
from wattscreen.operators import intervals, joins, metrics, residuals, risk
from wattscreen.operators.grouping import aggregate
from wattscreen.plans.stages import publish_scores

FORECAST_SCHEMA = (
    "postcode string, target_year int, prediction_kwh double, "
    "actual_kwh double, imd_decile int, prior_total_change_percent double"
)
EXAMPLES = [
    (
        (6000, 1, -20),
        ("Drop anomaly", 71.5697, "High", True, "Deprivation vulnerability"),
    ),
    ((1000, 1, -50), ("Drop anomaly", 100, "Critical", True, "Multiple equal drivers")),
    (
        (1000, 10, 0),
        ("Drop anomaly", 33.3333, "Moderate", False, "Unexpected consumption drop"),
    ),
    (
        (14000, 4, -10),
        ("Spike anomaly", 33.4171, "Moderate", False, "Deprivation vulnerability"),
    ),
    ((10000, 10, 5), ("Within expected range", 0, "Low", False, "No active driver")),
    (
        (10000, 12, -10),
        ("Within expected range", 11.1949, "Low", False, "Previous downward trend"),
    ),
    ((1000, None, -50), ("Drop anomaly", None, None, False, None)),
    ((None, 1, -50), (None, None, None, False, None)),
]


def forecasts(spark, cases):
    return table(
        spark,
        FORECAST_SCHEMA,
        [(f"P{index}", 2024, 10000, *case) for index, case in enumerate(cases)],
    )


@pytest.fixture(scope="module")
def scored(spark):
    return risk.score_forecasts(
        forecasts(spark, [case for case, _ in EXAMPLES]), risk.FROZEN_RULES
    )


def test_scores_match_worked_examples(scored):
    rounded_df = scored.withColumn("risk_score", F.round("risk_score", 4))
    actual_rows = collect_sorted_rows(
        rounded_df,
        "postcode",
        "anomaly_type",
        "risk_score",
        "risk_band",
        "high_priority_warning",
        "primary_risk_driver",
    )
    assert [row[1:] for row in actual_rows] == [expected for _, expected in EXAMPLES]


def test_loose_ties_include_zero_score_rows(spark):
    scored_df = risk.score_forecasts(
        forecasts(spark, [(10000, 10, 5), (10000, 1, -29.7755)]),
        risk.FROZEN_RULES,
        risk.LOOSE_TIES,
    )
    assert (
        collect_sorted_rows(scored_df, "primary_risk_driver")
        == [(risk.EQUAL_DRIVERS,)] * 2
    )


def test_boundary_score_falls_in_higher_band(spark):
    scores_df = table(spark, "score double", [(None,), (24.999,), (25,), (50,), (75,)])
    bands = [
        band
        for _, band in collect_sorted_rows(
            scores_df.withColumn("band", risk.risk_band(col("score")))
        )
    ]
    assert bands == [None, "Low", "Moderate", "High", "Critical"]


def test_interval_bounds_are_inclusive_and_lower_bound_is_clipped_at_zero(spark):
    df = forecasts(spark, [(7500, 1, 0), (12500, 1, 0)])
    assert (
        collect_sorted_rows(
            intervals.flag_anomalies(df, 0.25), "anomaly_type", "severity"
        )
        == [(intervals.WITHIN, 0)] * 2
    )
    assert (
        collect_sorted_rows(intervals.flag_anomalies(df, 1.5), "lower_90_kwh")
        == [(0,)] * 2
    )


@pytest.mark.parametrize(
    ("size", "rank"), [(5, 5), (9, 9), (20, 20), (29, 28), (100, 92), (1000, 902)]
)
def test_calibrated_threshold_is_an_order_statistic_of_the_errors(spark, size, rank):
    df = table(
        spark,
        "prediction_kwh double, actual_kwh double",
        [(0, error) for error in range(1, size + 1)],
    )
    assert intervals.calibrate(df) == (0.9, size, rank, rank)


@pytest.mark.parametrize("size", [3, 100, 200_000])
def test_approximate_threshold_never_underestimates(spark, size):
    df = (
        spark.range(1, size + 1)
        .repartition(7)
        .selectExpr("0D AS prediction_kwh", "double(id) AS actual_kwh")
    )
    estimate = intervals.calibrate_approximately(df)
    assert (
        estimate.threshold_rank
        <= estimate.threshold
        <= min(size, estimate.threshold_rank + np.ceil(0.002 * size) + 1)
    )


def test_threshold_and_scale_fitting_raise_on_insufficient_data(spark):
    non_anomalous_df = forecasts(spark, [(10000, 1, -5)])
    with pytest.raises(NotEnoughDataError):
        intervals.calibrate(non_anomalous_df.limit(0))
    with pytest.raises(NotEnoughDataError):
        risk.fit_scales(intervals.flag_anomalies(non_anomalous_df, 0.2))


def test_rejects_invalid_weights_and_scales():
    with pytest.raises(ValueError, match="add up to 1"):
        risk.Weights(0.5, 0.5, 0.5)
    with pytest.raises(ValueError, match="scales"):
        risk.ScoringRules(0.2, 0.0, 1.0)


@pytest.mark.parametrize(
    ("fault", "damage"),
    [
        ("duplicate_postcodes", {"postcode": "'P0'"}),
        ("missing_predictions", {"prediction_kwh": "double(NULL)"}),
        (
            "invalid_scores",
            {
                "risk_score": "risk_score + 1",
                "deprivation_points": "deprivation_points + 1",
            },
        ),
        ("invalid_priority_flags", {"high_priority_warning": "imd_decile IS NULL"}),
        ("invalid_intervals", {"upper_90_kwh": "lower_90_kwh"}),
        ("non_additive_scores", {"deprivation_points": "deprivation_points + 1e-7"}),
    ],
)
def test_invalid_scores_fail_audit_and_are_not_published(
    scored, warehouse, fault, damage
):
    publish_scores(warehouse, "scores", scored)
    with pytest.raises(DataCheckError):
        publish_scores(
            warehouse,
            "scores",
            scored.withColumns({column: expr(sql) for column, sql in damage.items()}),
        )
    audit = warehouse.report("scores_audit").read().first()
    assert audit[fault] > 0 and not audit.passed
    assert collect_sorted_rows(warehouse.table("scores").read()) == collect_sorted_rows(
        scored
    )


def test_error_metrics_match_worked_example(spark):
    df = table(
        spark, "actual_kwh double, prediction_kwh double", [(100, 110), (200, 180)]
    )
    assert tuple(aggregate(df, [], **metrics.error_metrics()).first()) == pytest.approx(
        (2, 15, 15.8114, 10, 10.0251, 0.9), abs=1e-4
    )
    assert (
        aggregate(df.filter("actual_kwh = 100"), [], **metrics.error_metrics())
        .first()
        .r2
        is None
    )


def test_tied_models_share_the_minimum_rank(spark):
    comparison_df = table(
        spark,
        "model string, test_year string, test_rows bigint, mae double, rmse double, mape_percent double",
        [
            ("a", "Overall", 9, 2, 1, 1),
            ("b", "Overall", 9, 1, 2, 1),
            ("c", "Overall", 9, 3, 3, 3),
            ("c", "2024", 3, 0, 0, 0),
        ],
    )
    assert collect_sorted_rows(
        metrics.rank_models(comparison_df), "final_position", "model", "mape_rank"
    ) == [
        (1, "b", 1),
        (2, "a", 1),
        (3, "c", 3),
    ]


def test_residuals_are_standardised_within_their_area(spark):
    rows = [("A", 0.0)] * 9 + [
        ("A", -10.0),
        ("B", 5.0),
        ("C", 0.1),
        ("C", 0.1),
        ("C", 0.1),
        (None, 1.0),
        (None, -99.0),
    ]
    df = table(spark, "outward string, total_kwh double", rows).withColumn(
        "prediction_kwh", lit(0.0)
    )
    flagged_df = residuals.flag_low_residuals(df)
    assert collect_sorted_rows(
        flagged_df.filter("anomaly_drop"), "outward", "resid_z"
    ) == [("A", pytest.approx(-3))]
    assert set(
        collect_sorted_rows(
            flagged_df.filter("outward IS DISTINCT FROM 'A'"), "resid_z", "anomaly_drop"
        )
    ) == {(None, False)}


def test_uses_skew_join_when_area_count_exceeds_broadcast_limit(
    spark, monkeypatch, set_conf
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_GROUPS", 5)
    set_conf(SKEW_JOIN_SETTINGS)
    skewed_df = spark.range(30_000, numPartitions=6).selectExpr(
        "string(least(id, 50)) AS outward",
        "sin(id) AS total_kwh",
        "0D AS prediction_kwh",
    )
    flagged_df = residuals.flag_low_residuals(skewed_df)
    assert len(flagged_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(flagged_df)


def test_one_to_one_join_reports_side_with_duplicate_keys(spark):
    unique_df = table(spark, "id int", [(1,)])
    duplicated_df = table(spark, "id int", [(1,), (1,)])
    with pytest.raises(DataCheckError, match="Right repeats"):
        joins.join_one_to_one(unique_df, duplicated_df, ["id"], ("Left", "Right"))
