"""Tree ensembles, checked against brute-force references on synthetic data with a known signal."""

import math
import tracemalloc
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.support import get_physical_plan, collect_sorted_rows, table
from wattscreen.errors import NotEnoughDataError
from wattscreen.models.base import RAW_PREDICTION, Model
from wattscreen.models.inputs import ModelInputs
from wattscreen.models.methods import BOOSTED_TREES, EXTRA_TREES, SELECTED_FOREST
from wattscreen.models.trees import blocks, nodes
from wattscreen.models.trees.splits import ExactSums, FeatureLayout
from wattscreen.models.trees.tables import (
    HistogramCodec,
    propagate_carries,
    widen_limbs,
)
from wattscreen.models.trees.training_set import TrainingSet

INPUTS = ModelInputs(
    "y",
    "size",
    "year",
    numeric=("size", "steps", "noise", "year"),
    categorical=("kind",),
)
SCHEMA = "postcode string, year int, size double, steps double, noise double, kind string, y double"


def generate_training_data(num_rows, seed):
    rng = np.random.default_rng(seed)
    size = rng.lognormal(2, 0.5, num_rows).round()
    steps = rng.integers(-5, 5, num_rows).astype(float)
    kind = rng.choice(list("abcd"), num_rows, p=[0.5, 0.3, 0.19, 0.01])
    y = 3 * size + 10 * (steps > 0) + 25 * (kind == "b") + rng.normal(0, 2, num_rows)
    columns = {
        "year": 2021,
        "size": size,
        "steps": steps,
        "noise": rng.integers(0, 30, num_rows) / 8,
        "kind": kind,
        "y": y,
    }
    return pd.DataFrame(
        {"postcode": [f"P{index}" for index in range(num_rows)], **columns}
    )


def to_spark_df(spark, frame):
    return table(spark, SCHEMA, frame.itertuples(index=False))


def to_feature_matrix(frame):
    return np.array(
        [*(frame[name] for name in INPUTS.numeric), frame["kind"].map("abcd".index)],
        np.float32,
    )


def compute_node_masks(tree, features):
    """Map each node id to a boolean mask of the rows that reach it, traversing one node at a time."""
    node_masks = {tree["id"][0]: np.ones(features.shape[1], bool)}
    for node in tree[~nodes.is_leaf(tree)]:
        right_mask = (features[node["column"]] > node["low"]) & (
            features[node["column"]] <= node["high"]
        )
        left_id = nodes.left_child(node["id"])
        node_masks[left_id], node_masks[left_id + 1] = (
            node_masks[node["id"]] & ~right_mask,
            node_masks[node["id"]] & right_mask,
        )
    return node_masks


def split_squared_error(targets, right_mask):
    return sum(
        len(side) * side.var() for side in (targets[right_mask], targets[~right_mask])
    )


def have_same_nodes(model_a, model_b):
    return np.array_equal(
        *(
            np.concatenate(nodes.group_by_tree(model.nodes))
            for model in (model_a, model_b)
        )
    )


@pytest.fixture(scope="module")
def frame():
    return generate_training_data(3000, seed=1)


@pytest.fixture(scope="module")
def train(spark, frame):
    return to_spark_df(spark, frame)


def test_extra_trees_use_all_rows_and_respect_depth_and_node_size_limits(train, frame):
    trees = nodes.group_by_tree(replace(EXTRA_TREES, trees=3).fit(train, INPUTS).nodes)
    features = to_feature_matrix(frame)
    assert len({len(tree) for tree in trees}) > 1
    for tree in trees:
        node_masks, is_leaf = compute_node_masks(tree, features), nodes.is_leaf(tree)
        assert tree["rows"].tolist() == [
            node_masks[node_id].sum() for node_id in tree["id"]
        ]
        assert 3 * tree["value"] == pytest.approx(
            [frame["y"][node_masks[node_id]].mean() for node_id in tree["id"]]
        )
        assert tree["rows"][is_leaf].min() >= 5 and tree["rows"][~is_leaf].min() >= 10
        assert nodes.depth(tree["id"]).max() <= 16
        assert all(
            node_masks[leaf_id][row]
            for row, leaf_id in enumerate(
                tree["id"][nodes.route_to_leaves(tree, features)]
            )
        )


@pytest.mark.parametrize("rows", [5000, 10**7, 10**12])
def test_exact_sums_are_order_independent_and_preserve_precision_at_any_row_count(rows):
    values = np.append(np.random.default_rng(0).uniform(1e4, 1e6, 4999), 0.001)
    parts = ExactSums.of(rows, values.max()).parts(values)
    assert np.array_equal(parts[::-1].sum(axis=0)[:-1], values[:-1]) and parts[
        :, -1
    ].sum() == pytest.approx(0.001)
    assert all(
        np.cumsum(part)[-1] == np.cumsum(part[::-1])[-1] == math.fsum(part)
        for part in parts
    )


def best_first_leaves(features, residuals, max_leaves, min_rows):
    """Grow a tree best-first using exhaustive split search and return the row indices of each leaf."""

    def score_leaf(rows):
        return residuals[rows].sum() ** 2 / (len(rows) + 1)

    def find_best_split(rows):
        *numeric, categories = features[:, rows]
        split_masks = [
            values > threshold for values in numeric for threshold in set(values)
        ] + [categories == category for category in set(categories)]
        splits = [
            (rows[~mask], rows[mask])
            for mask in split_masks
            if min_rows <= mask.sum() <= len(rows) - min_rows
        ]
        candidates = [
            (
                score_leaf(left) + score_leaf(right) - score_leaf(rows),
                rows,
                (left, right),
            )
            for left, right in splits
        ]
        return max(
            candidates, key=lambda candidate: candidate[0], default=(0, rows, ())
        )

    leaves = [find_best_split(np.arange(len(residuals)))]
    while len(leaves) < max_leaves and leaves[-1][0] > 0:
        leaves = sorted(
            [*leaves[:-1], *map(find_best_split, leaves[-1][2])],
            key=lambda leaf: leaf[0],
        )
    return sorted(rows.tolist() for _, rows, _ in leaves)


def test_predicts_constant_target_exactly_on_tiny_dataset(spark, frame):
    df = to_spark_df(spark, frame.head(3).assign(y=0.1))
    predictions_df = SELECTED_FOREST.fit(df, INPUTS).predict(df)
    assert {row[RAW_PREDICTION] for row in predictions_df.collect()} == {0.1}


def test_rejects_empty_training_set_and_excessive_depth(train):
    with pytest.raises(NotEnoughDataError):
        SELECTED_FOREST.fit(train.limit(0), INPUTS)
    with pytest.raises(ValueError, match="nodes"):
        replace(
            SELECTED_FOREST, settings=SELECTED_FOREST.settings._replace(max_depth=25)
        )


@pytest.fixture
def rows_added(monkeypatch):
    """Record the input length of every subsequent np.bincount call."""
    lengths, bincount = [], np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda keys, *args, **kwargs: lengths.append(len(keys))
        or bincount(keys, *args, **kwargs),
    )
    return lengths


@pytest.mark.parametrize(("kinds", "code_type"), [(256, np.uint8), (257, np.uint16)])
def test_codes_use_smallest_dtype_that_fits_cardinality(spark, frame, kinds, code_type):
    df = to_spark_df(
        spark, frame.assign(kind=[f"k{index % kinds}" for index in range(len(frame))])
    )
    codes = np.hstack(
        [
            block[0]
            for block in TrainingSet.prepare(df, INPUTS, 0, 255)
            .blocks()
            .as_rdd()
            .collect()
        ]
    )
    assert codes.dtype == code_type and set(codes[-1].tolist()) == set(range(kinds))


def test_random_forest_subtree_size_scales_with_row_count_up_to_cap():
    assert SELECTED_FOREST.largest_subtree(
        40_000_000
    ) == 10 * SELECTED_FOREST.largest_subtree(4_000_000)
    assert SELECTED_FOREST.largest_subtree(10**12) == 2_000_000


def test_residual_histogram_derived_from_leaf_histograms_matches_recomputation():
    rng = np.random.default_rng(0)
    leaf_sizes = [40_000, 0, 7, 9993]
    leaf_values = np.array([0.1, 5.0, -9e5, 1 / 3])
    codec = HistogramCodec(FeatureLayout(1, (3,)), (2, 3), ExactSums.of(10**12, 1e6))
    codes = rng.integers(0, 2, (2, 50_000), np.uint8)
    units = codec.units(rng.uniform(-1e6, 1e6, 50_000))
    derived_histogram = propagate_carries(
        codec.less(widen_limbs(codec.of_rows(codes, units, leaf_sizes)), leaf_values)
    )
    residual_units = units - np.repeat(codec.units(leaf_values), leaf_sizes)
    assert np.array_equal(
        derived_histogram,
        propagate_carries(widen_limbs(codec.of_rows(codes, residual_units, [50_000]))),
    )
    count, high_limb, mid_limb, low_limb = derived_histogram[:, 0, 1].tolist()
    assert (count, (high_limb << 48) + (mid_limb << 24) + low_limb) == (
        codes[0].sum(),
        sum(residual_units[codes[0] == 1].tolist()),
    )


def test_batched_predict_swapped_matches_base_implementation(spark, train):
    original_pdf = generate_training_data(400, seed=2)
    donor_pdf = generate_training_data(400, seed=3).replace({"kind": {"c": "new"}})
    paired_df = spark.createDataFrame(
        original_pdf.join(donor_pdf[list(INPUTS.names)].add_prefix("donor_"))
    )
    feature_groups = {
        "size": ["size"],
        "both": ["kind", "steps"],
        "noise": ["noise"],
        "year": ["year"],
    }
    model = replace(SELECTED_FOREST, trees=4).fit(train, INPUTS)
    batched_df = model.predict_swapped(paired_df, feature_groups)
    columns = ("postcode", "shuffled", RAW_PREDICTION)
    assert collect_sorted_rows(batched_df, *columns) == collect_sorted_rows(
        Model.predict_swapped(model, paired_df, feature_groups), *columns
    )
    assert get_physical_plan(batched_df).index("Generate") < get_physical_plan(
        batched_df
    ).index("ArrowEvalPython")


def test_rows_are_encoded_before_shuffle_and_blocks_are_order_independent(
    train, monkeypatch
):
    training_set = TrainingSet.prepare(
        train.union(train.withColumn("y", -train["y"])), INPUTS, 0, 255
    )
    plan = get_physical_plan(training_set.blocks().packed)
    baseline_blocks = training_set.blocks().as_rdd().collect()
    assert "Sort" not in plan and plan.index("Exchange") < plan.rindex("MapInArrow")
    monkeypatch.setattr(blocks, "ROWS_PER_RUN", 100)
    repartitioned_blocks = (
        replace(training_set, design=training_set.design.repartition(3))
        .blocks()
        .as_rdd()
        .collect()
    )
    assert sum(len(targets) for _, targets, _ in baseline_blocks) == 6000
    np.testing.assert_equal(repartitioned_blocks, baseline_blocks)


@pytest.mark.parametrize("ends", [0, 1, 2, 254, 255, 256, 1000])
def test_bin_finder_matches_searchsorted(ends):
    upper_edges = np.arange(ends, dtype=np.float32)
    values = np.append(np.arange(-1, ends + 1, 0.5), [-np.inf, np.inf, np.nan]).astype(
        np.float32
    )
    assert np.array_equal(
        blocks.make_bin_finder(upper_edges)(values),
        np.searchsorted(upper_edges, values),
    )


@pytest.fixture(scope="module")
def long_tailed(spark, frame):
    """Build data whose target varies in only a tenth of the rows, so all splits below the root fall in that subset."""
    return to_spark_df(
        spark, frame.assign(y=(frame["steps"] == 4) * (1e4 + 100 * frame["noise"]))
    )


def test_tree_layout_is_not_recomputed_per_prediction_batch(train, frame, monkeypatch):
    model = replace(SELECTED_FOREST, trees=3).fit(train, INPUTS)
    features = to_feature_matrix(frame)
    expected = np.zeros(len(frame))
    for tree in nodes.group_by_tree(model.nodes):
        node_masks = compute_node_masks(tree, features)
        for leaf in tree[nodes.is_leaf(tree)]:
            expected[node_masks[leaf["id"]]] += leaf["value"]
    broadcast_trees = model._broadcast_trees.value
    monkeypatch.setattr(
        nodes, "is_leaf", lambda _: pytest.fail("A batch went through all nodes again")
    )
    assert np.array_equal(nodes.sum_leaf_values(broadcast_trees, features), expected)


def test_concat_blocks_releases_chunks_incrementally(monkeypatch):
    block = (
        np.arange(60, dtype=np.uint8).reshape(2, 30),
        np.arange(30.0),
        np.arange(30),
    )
    remaining_counts = []
    chunks = list(zip(*(np.split(field, [10, 10, 20], axis=-1) for field in block)))
    monkeypatch.setattr(blocks, "ROWS_PER_RUN", 10)
    monkeypatch.setattr(
        blocks, "_return_free_memory", lambda: remaining_counts.append(len(chunks))
    )
    np.testing.assert_equal(blocks.concat_blocks(chunks), block)
    assert remaining_counts == [3, 2, 0]


def test_count_rounded_matches_group_by_count(spark, monkeypatch):
    edge_cases = [None, math.nan, math.inf, -math.inf, 1e308, 0.0, -0.0, 5e-324]
    values = [*np.random.default_rng(0).normal(0, 1e3, 500).tolist(), *edge_cases] * 3
    batches = pa.table({"x": values, "same": [2.0] * len(values)}).to_batches(70)
    monkeypatch.setattr(blocks, "ROWS_PER_RUN", 100)
    actual_df = spark.createDataFrame(
        pa.Table.from_batches(blocks.count_rounded(batches))
    )
    scaled_sql = f"(x * {2 ** (53 - blocks.EDGE_DIGITS) + 1}D)"
    rounded_df = table(spark, "x double", zip(values)).selectExpr(
        "0 AS input", f"{scaled_sql} - ({scaled_sql} - x) AS rounded"
    )
    constant_df = table(
        spark, "input int, rounded double, count bigint", [(1, 2.0, len(values))]
    )
    expected_df = rounded_df.groupBy("input", "rounded").count().union(constant_df)
    assert (
        actual_df.exceptAll(expected_df).isEmpty()
        and expected_df.exceptAll(actual_df).isEmpty()
    )
