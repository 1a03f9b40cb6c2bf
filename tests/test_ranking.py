import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import asc, desc, spark_partition_id

from tests.support import collect_sorted_rows, table
from wattscreen.operators import ranking


@pytest.fixture(scope="module")
def frame():
    """Build skewed data: a third of rows share one value; others tie in small groups, differ by one ULP, or are null."""
    rng = np.random.default_rng(5)
    values = np.concatenate(
        [
            np.full(4000, 0.25),
            np.full(900, np.nextafter(0.25, 1)),
            rng.normal(size=3000).round(1),
            rng.normal(size=4000),
        ]
    )
    values = rng.permutation(np.append(values, [np.nan] * 98 + [np.inf, -np.inf]))
    return pd.DataFrame(
        {
            "id": np.arange(len(values)),
            "side": rng.choice(["a", "b"], len(values)),
            "value": values,
        }
    )


@pytest.fixture(scope="module")
def rows(spark, frame):
    return table(
        spark,
        "id bigint, side string, value double",
        frame.replace({np.nan: None}).itertuples(index=False),
    )


@pytest.mark.parametrize("by", [[], ["side"]])
def test_average_ranks_match_pandas(rows, frame, by):
    ranked_pdf = (
        ranking.with_average_rank(rows, "value", by).toPandas().sort_values("id")
    )
    values = frame.groupby(by)["value"] if by else frame["value"]
    np.testing.assert_array_equal(ranked_pdf["rank"], values.rank())
    np.testing.assert_array_equal(
        ranked_pdf["ranked_rows"], values.transform("count") if by else values.count()
    )


def test_ranking_spreads_skewed_value_across_partitions(rows, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranked_pdf = (
        ranking.with_average_rank(rows, "value")
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert ranked_pdf["task"].value_counts(normalize=True).max() < 0.25


def test_approximate_ranks_are_within_tolerance_and_monotonic(rows, frame):
    ranked_pdf = (
        ranking.with_approximate_rank(rows, "value")
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    assert (ranked_pdf["rank"].isna() == frame["value"].isna()).all()
    non_null_pdf = ranked_pdf.dropna()
    tolerance = 0.002 * len(frame)
    assert (
        non_null_pdf["rank"]
        .between(
            non_null_pdf["value"].rank(method="min") - tolerance,
            non_null_pdf["value"].rank(method="max") + tolerance,
        )
        .all()
    )
    assert non_null_pdf.sort_values("value")["rank"].is_monotonic_increasing
    assert non_null_pdf.groupby("value")["rank"].nunique().max() == 1


def test_row_numbers_restart_in_each_group(rows, frame, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = ranking.with_row_number(
        rows, [desc("value"), asc("id")], "place", ["side"]
    )
    expected = (
        frame.sort_values(["value", "id"], ascending=[False, True])
        .groupby("side")
        .cumcount()
        + 1
    )
    assert collect_sorted_rows(numbered_df, "id", "place") == sorted(expected.items())


def test_top_rows_numbers_all_rows_when_limit_exceeds_row_count(spark):
    top_df = ranking.top_rows(
        table(spark, "value int", [(1,), (3,), (3,)]), [desc("value")], 5
    )
    assert collect_sorted_rows(top_df) == [(1, 3), (2, 3), (3, 1)]
