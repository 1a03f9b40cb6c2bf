"""Prediction and serialisation for fitted tree ensembles."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, lit, posexplode, size

from wattscreen.errors import DataCheckError
from wattscreen.functions.arithmetic import total
from wattscreen.models.base import RAW_PREDICTION, FeatureGroups, Model
from wattscreen.models.encoding import Categories
from wattscreen.models.inputs import ModelInputs
from wattscreen.models.trees.nodes import (
    NODE_DTYPE,
    sum_leaf_values,
    sum_permuted_leaf_values,
    group_by_tree,
    to_routing_arrays,
)
from wattscreen.models.trees.training_set import input_columns

# Size limit for broadcasting a model (360 MB). Model size is bounded by the hyperparameters alone.
MAX_NODES = 10_000_000


def require_broadcastable(num_trees: int, max_leaves: int) -> None:
    """Raise ``ValueError`` unless these hyperparameters guarantee a non-empty model small enough to broadcast."""
    if num_trees < 1 or num_trees * 2 * max_leaves > MAX_NODES:
        raise ValueError(
            f"{num_trees} trees of {max_leaves:,} leaves are not between one tree and {MAX_NODES:,} nodes"
        )


@dataclass(frozen=True, eq=False)
class TreeEnsemble(Model):
    """A model that predicts ``offset`` plus the sum of a row's leaf values, clipped to ``limits``."""

    inputs: ModelInputs
    categories: Categories
    nodes: np.ndarray
    offset: float = 0.0
    limits: tuple[float | None, float | None] = (None, None)

    def predict(self, df: DataFrame) -> DataFrame:
        trees = self._broadcast_trees
        offset = self.offset
        limits = self.limits

        @arrow_udf("double")
        def predict_udf(*columns: pa.Array) -> pa.Array:
            features = np.array([column.to_numpy() for column in columns])
            return pa.array(
                np.clip(offset + sum_leaf_values(trees.value, features), *limits)
            )

        feature_cols = map(expr, input_columns(self.inputs, self.categories))
        predictions_df = self.categories.with_slots(df).withColumn(
            RAW_PREDICTION, predict_udf(*feature_cols)
        )
        return predictions_df.drop(*self.categories.slot_columns)

    def predict_swapped(self, paired_df: DataFrame, groups: FeatureGroups) -> DataFrame:
        trees = self._broadcast_trees
        offset = self.offset
        limits = self.limits
        feature_names = self.inputs.names
        group_by_feature = {
            name: index
            for index, members in enumerate(groups.values())
            for name in members
        }
        group_ids = np.array([group_by_feature.get(name, 0) for name in feature_names])
        num_variants = len(groups) + 1

        @arrow_udf("array<double>")
        def predict_variants_udf(*columns: pa.Array) -> pa.Array:
            paired_features = np.array(
                [column.to_numpy() for column in columns]
            ).reshape(2, len(feature_names), -1)
            values = np.clip(
                offset
                + sum_permuted_leaf_values(
                    trees.value, paired_features, group_ids, num_variants
                ),
                *limits,
            )
            return pa.ListArray.from_arrays(
                np.arange(0, values.size + 1, num_variants, np.int32), values.T.ravel()
            )

        donor_cols = {name: f"donor_{name}" for name in feature_names}
        donor_categories = Categories(
            {
                donor_cols[name]: values
                for name, values in self.categories.values.items()
            }
        )
        df = paired_df.withColumns(
            {
                donor_cols[name]: col(name)
                for name in feature_names
                if name not in group_by_feature
            }
        )
        feature_cols = (
            *(*self.inputs.numeric, *self.categories.slot_columns),
            *(
                *map(donor_cols.get, self.inputs.numeric),
                *donor_categories.slot_columns,
            ),
        )
        exploded = posexplode(
            predict_variants_udf(*(col(name).cast("float") for name in feature_cols))
        )
        passthrough_cols = [
            name for name in paired_df.columns if name not in group_by_feature
        ]
        predictions_df = donor_categories.with_slots(
            self.categories.with_slots(df)
        ).select(*passthrough_cols, exploded.alias("at", RAW_PREDICTION))
        return predictions_df.select(
            *passthrough_cols,
            lit([*groups, None])[col("at")].alias("shuffled"),
            RAW_PREDICTION,
        )

    @cached_property
    def _broadcast_trees(self):
        return SparkSession.active().sparkContext.broadcast(
            [to_routing_arrays(tree) for tree in group_by_tree(self.nodes)]
        )


def nodes_to_table(spark: SparkSession, nodes: np.ndarray) -> DataFrame:
    """Convert nodes to a DataFrame for storage, with one row per tree and one array column per node field."""
    trees = group_by_tree(nodes)
    return spark.createDataFrame(
        pa.table(
            {name: [tree[name].copy() for tree in trees] for name in NODE_DTYPE.names}
        )
    )


def read_nodes(trees_df: DataFrame) -> np.ndarray:
    """Load the node array from a stored table in the ``nodes_to_table`` format."""
    num_nodes = trees_df.agg(total(size("id"))).first()[0]
    if num_nodes > MAX_NODES:
        raise DataCheckError(f"The stored model has more than {MAX_NODES:,} nodes")
    arrow_table = trees_df.toArrow()
    nodes = np.zeros(num_nodes, NODE_DTYPE)
    for name in NODE_DTYPE.names:
        nodes[name] = arrow_table[name].combine_chunks().flatten().to_numpy()
    return nodes
