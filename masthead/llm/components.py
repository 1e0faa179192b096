"""Connected components via alternating large-star and small-star steps, from Kiveris et al., "Connected
components in MapReduce and beyond" (2014). No task has to hold an entire component or neighbourhood.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from masthead.llm.frames import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Nodes that are their own root are omitted.
    """
    oriented = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    current_edges = stage(oriented.filter("node != root").distinct())
    while not _is_star_forest(current_edges):
        current_edges = stage(_small_star(stage(_large_star(current_edges))))
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbors = (
        edges.groupBy("node")
        .agg(F.min("root").alias("smallest"))
        .withColumnRenamed("node", "root")
    )
    joined = edges.join(stage(min_neighbors), "root", "left")
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbors = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    joined = edges.join(stage(min_neighbors), "node")
    return joined.select(node.alias("node"), col("smallest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots, and no root points to another node."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, roots, is_root)"
    )
    star_counts = endpoints.groupBy("id").agg(
        (F.sum("roots") + F.max("is_root")).alias("ties")
    )
    return star_counts.filter("ties > 1").count() == 0
