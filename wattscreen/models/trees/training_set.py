"""Compute training set statistics and encode features in Spark before fitting trees."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, floor, sort_array

from wattscreen.errors import NotEnoughDataError
from wattscreen.models.encoding import Categories
from wattscreen.models.inputs import ModelInputs
from wattscreen.models.trees.blocks import (
    EDGE_DIGITS,
    MIN_PARTITION_ROWS,
    Blocks,
    count_rounded,
)
from wattscreen.models.trees.nodes import is_leaf
from wattscreen.models.trees.splits import ExactSums, FeatureLayout
from wattscreen.operators.grouping import aggregate
from wattscreen.runtime.session import run_concurrently


def input_columns(inputs: ModelInputs, categories: Categories) -> list[str]:
    """Return SQL expressions for the feature matrix. The category slot columns must already exist."""
    return [
        f"float({name}) AS input_{index}"
        for index, name in enumerate([*inputs.numeric, *categories.slot_columns])
    ]


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training data with untransformed targets."""

    design: DataFrame
    rows: int
    target_range: tuple[float, float]
    sums: ExactSums
    categories: Categories
    layout: FeatureLayout
    edges: Mapping[int, np.ndarray] | None

    @classmethod
    def prepare(
        cls, train_df: DataFrame, inputs: ModelInputs, seed: int, max_bins: int | None
    ) -> "TrainingSet":
        """Compute statistics and encode the rows. If ``max_bins`` is set, also compute numeric bin edges."""
        target = inputs.target
        (row_count, min_target, max_target), categories, edges = run_concurrently(
            train_df.sparkSession,
            train_df.selectExpr("count(*)", f"min({target})", f"max({target})").first,
            lambda: Categories.fit(train_df, inputs.categorical),
            lambda: max_bins and _bin_edges(train_df, inputs.numeric, max_bins),
        )
        if row_count == 0:
            raise NotEnoughDataError("There are no rows to train on")
        design_df = categories.with_slots(train_df).selectExpr(
            *input_columns(inputs, categories),
            f"double({target}) AS target",
            f"xxhash64({seed}, postcode, {inputs.period}) AS row_hash",
        )
        layout = FeatureLayout(len(inputs.numeric), categories.sizes)
        sums = ExactSums.of(row_count, max(-min_target, max_target))
        return cls(
            design_df,
            row_count,
            (min_target, max_target),
            sums,
            categories,
            layout,
            edges,
        )

    @property
    def code_counts(self) -> tuple[int, ...]:
        """The number of bins or categories per feature. Requires bin edges."""
        return (
            *(len(self.edges[column]) + 1 for column in range(self.layout.numeric)),
            *self.layout.category_sizes,
        )

    def blocks(
        self, min_rows: int = MIN_PARTITION_ROWS, core_fraction: float = 1.0
    ) -> Blocks:
        """Pack the rows into blocks for a fraction of the cores, using the smallest dtype that fits the codes."""
        input_dtype = (
            np.dtype(np.float32)
            if self.edges is None
            else np.min_scalar_type(max(self.code_counts) - 1)
        )
        num_cores = max(
            1,
            round(
                core_fraction * self.design.sparkSession.sparkContext.defaultParallelism
            ),
        )
        return Blocks.pack(
            self.design, self.rows, self.edges, input_dtype, min_rows, num_cores
        )

    def in_input_units(self, nodes: np.ndarray) -> np.ndarray:
        """Return a copy of the nodes with split thresholds converted from bin indices to feature values."""
        converted = nodes.copy()
        for column, upper_edges in (self.edges or {}).items():
            split_mask = (nodes["column"] == column) & ~is_leaf(nodes)
            converted["low"][split_mask] = upper_edges[
                nodes["low"][split_mask].astype(int)
            ]
        return converted


def _bin_edges(
    train_df: DataFrame, columns: Sequence[str], max_bins: int
) -> dict[int, np.ndarray]:
    """Compute the upper edges of up to ``max_bins`` equal-frequency bins per column, omitting the last edge.

    Uses exact counts of rounded values, because a quantile sketch would be non-deterministic.
    """
    values_df = train_df.selectExpr(
        *(f"double({name}) AS input_{index}" for index, name in enumerate(columns))
    )
    partial_counts_df = values_df.mapInArrow(
        count_rounded, "input int, rounded double, count bigint"
    )
    counts_df = aggregate(partial_counts_df, ["input", "rounded"], count=F.sum("count"))
    counts_df = counts_df.withColumn(
        "edge", expr(f"float(rounded + abs(rounded) / {2**EDGE_DIGITS})")
    )
    window = Window.partitionBy("input")
    preceding_count = F.sum("count").over(window.orderBy("edge")) - col("count")
    mid_quantile = (preceding_count + col("count") / 2) / F.sum("count").over(window)
    edges_df = aggregate(
        counts_df.withColumn("bin", floor(mid_quantile * max_bins)),
        ["input", "bin"],
        edge=F.max("edge"),
    )
    edge_rows = (
        edges_df.groupBy("input")
        .agg(sort_array(collect_list("edge")))
        .take(len(columns))
    )
    return {
        column: np.array(upper_edges[:-1], np.float32)
        for column, upper_edges in edge_rows
    }
