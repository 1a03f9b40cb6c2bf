import numpy as np
import pytest
from pyspark.sql.functions import count

from tests.support import collect_sorted_rows, table
from wattscreen.operators import joins, quantiles
from wattscreen.operators.quantiles import OrderStatistic, median, quantile, summarise

PROBABILITIES = (0, 0.01, 0.25, 0.5, 0.95, 0.999, 1)


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(3)
    return {
        "heavy tail": rng.lognormal(0, 4, 30_000),
        "hot value": np.concatenate([np.full(20_000, 7.0), rng.normal(7, 1, 10_000)]),
        "two values": np.repeat([1.0, 2.0], 3_000),
        "nearly equal": 1 + np.arange(9_000) * 2.0**-52,
        "signed zeros": np.array([-1.0, -0.0, 0.0, 0.0, 3.0]),
        "single": np.array([5.0]),
        None: np.array([4.0, 1.0]),
    }


def assert_matches_numpy(spark, groups):
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values.tolist(), None]
    ]
    aggregations = {
        f"q{index}": quantile("value", probability)
        for index, probability in enumerate(PROBABILITIES)
    }
    result = summarise(
        table(spark, "name string, value double", rows),
        ["name"],
        size=count("value"),
        **aggregations,
    ).collect()
    assert len(result) == len(groups)
    for name, size, *actual in result:
        assert size == len(groups[name])
        assert actual == pytest.approx(
            np.quantile(groups[name], PROBABILITIES).tolist(), rel=1e-15, abs=0
        )


def test_quantiles_are_exact(spark, groups):
    assert_matches_numpy(spark, groups)


def test_wide_brackets_are_narrowed_over_multiple_passes(spark, groups, monkeypatch):
    sketch_calls = []
    monkeypatch.setattr(quantiles, "MAX_BRACKET_VALUES", 0.5)
    monkeypatch.setattr(
        quantiles, "for_sketching", lambda df: sketch_calls.append(df) or df
    )
    assert_matches_numpy(spark, groups)
    assert len(sketch_calls) >= 2


def test_quantiles_are_exact_with_shuffle_join_fallback(
    spark, groups, monkeypatch, set_conf
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_GROUPS", 2)
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_matches_numpy(spark, groups)


def test_bracket_size_does_not_exceed_max_fraction(spark):
    df = spark.range(400_000, numPartitions=16).selectExpr(
        "double(xxhash64(id)) AS value"
    )
    searches = [
        quantiles._Search(f"q{index}", quantile("value", probability))
        for index, probability in enumerate(PROBABILITIES)
    ]
    bracketed_df = quantiles._with_brackets(df, [], searches)
    bracket_sizes = bracketed_df.selectExpr(
        *(f"count({search.value_if_inside})" for search in searches)
    ).first()
    assert max(bracket_sizes) <= 400_000 * quantiles._MAX_BRACKET_FRACTION


def test_median_is_null_for_empty_or_all_null_input(spark):
    df = table(spark, "name string, value double", [("a", None)])
    assert collect_sorted_rows(summarise(df, ["name"], middle=median("value"))) == [
        ("a", None)
    ]
    assert collect_sorted_rows(
        summarise(df.limit(0), [], size=count("*"), middle=median("value"))
    ) == [(0, None)]


def test_order_statistics_handle_infinities(spark):
    df = table(spark, "value double", [(-np.inf,), (1.0,), (np.inf,)])
    aggregations = {
        f"at{rank}": OrderStatistic("value", lambda _, rank=rank: str(rank))
        for rank in range(3)
    }
    assert collect_sorted_rows(summarise(df, [], **aggregations)) == [
        (-np.inf, 1.0, np.inf)
    ]


def test_rejects_out_of_range_probability():
    with pytest.raises(ValueError):
        quantile("value", 50)
