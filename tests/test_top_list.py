"""Top-score selection per scenario, checked against a full-sort reference implementation."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from tests.support import assert_same_rows, table
from wattscreen.operators import ranking
from wattscreen.operators.sensitivity import flag_top_scores

SCHEMA = "scenario string, postcode string, scenario_score double"


def reference_top_list(scores_df, top_percent):
    scenario_window = Window.partitionBy("scenario")
    row_number = F.row_number().over(
        scenario_window.orderBy(desc("scenario_score"), "postcode")
    )
    return scores_df.withColumn(
        "listed",
        100 * (row_number - 1) < top_percent * count("*").over(scenario_window),
    )


def test_sorts_only_scores_near_the_cutoff(spark, monkeypatch):
    scores_df = table(
        spark,
        SCHEMA,
        [
            (scenario, f"P{index}", index * 37 % 701 / 7)
            for scenario in "ab"
            for index in range(2001)
        ],
    )
    materialised_dfs = []
    materialise = ranking.materialise
    monkeypatch.setattr(
        ranking,
        "materialise",
        lambda df: materialised_dfs.append(materialise(df)) or materialised_dfs[-1],
    )
    assert_same_rows(
        flag_top_scores(scores_df, "listed"), reference_top_list(scores_df, 5)
    )
    assert 0 < sum(df.count() for df in materialised_dfs) < 200


@pytest.mark.parametrize("top_percent", [5, 50, 95])
def test_matches_reference_with_ties_duplicate_keys_and_missing_scores(
    spark, top_percent
):
    scores = [None, math.nan, math.inf, -math.inf, 1.0, 1.0, 0.0, 2.5]
    postcodes = [None, "A", "A", "B", "C"]
    scores_df = table(
        spark,
        SCHEMA,
        [
            (scenario, postcode, score)
            for scenario in ("a", None)
            for postcode in postcodes
            for score in scores
        ],
    )
    actual_df = flag_top_scores(scores_df, "listed", top_percent)
    expected_df = reference_top_list(scores_df, top_percent)
    assert actual_df.count() == 80 and actual_df.exceptAll(expected_df).isEmpty()


def test_empty_input_returns_empty_result(spark):
    assert flag_top_scores(table(spark, SCHEMA, []), "listed").isEmpty()
