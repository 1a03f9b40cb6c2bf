"""Connected components of an edge list, using alternating large-star and small-star steps (Kiveris et al., 2014).

The iteration count is logarithmic in component size, the edge count never grows, and no task has to hold a
node's adjacency list in memory.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from wattscreen.operators.joins import salted_join
from wattscreen.runtime.scratch import materialise


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``doc_id`` in a two-column edge list to its component's minimum id, as ``component_id``."""
    oriented_edges = input_edges.select(
        greatest(*input_edges.columns).alias("high"),
        least(*input_edges.columns).alias("low"),
    )
    edges = materialise(oriented_edges.filter("high > low").distinct())
    steps = cycle((_small_star, _large_star))
    while not _is_star_forest(edges):
        edges = materialise(next(steps)(edges).distinct())
    return edges.toDF("doc_id", "component_id")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = salted_join(edges, _min_neighbours(edges), ["high"])
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined_df.select(source_node.alias("high"), col("lowest").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = salted_join(
        edges, _min_neighbours(edges).toDF("low", "lowest"), ["low"], "left"
    )
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    endpoints_df = edges.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees_df.filter("is_high = 1 AND degree > 1").isEmpty()
