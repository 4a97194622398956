"""Connected components of a graph given as an edge table.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). Each iteration roughly halves every path, and a node's neighbours are only ever aggregated to their
minimum, so the algorithm scales to both long paths and high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrsync.operators.joins import lookup
from attrsync.operators.rowsets import count_by_table
from attrsync.sources.scratch import materialize_to_parquet


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node in its component."""
    oriented_edges = edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    oriented_edges = materialize_to_parquet(oriented_edges.distinct(), "links")
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize_to_parquet(
            _small_star(_large_star(oriented_edges)), "links"
        )
    return oriented_edges.toDF("node", "root")


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = lookup(edges, _find_min_neighbours(edges, "low"), ["low"])
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    joined = lookup(edges, _find_min_neighbours(edges, "high"), ["high"])
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined.select(high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node either is a root or points to exactly one root."""
    degrees = count_by_table(
        ["node"],
        up=edges.selectExpr("low AS node"),
        down=edges.selectExpr("high AS node"),
    )
    return degrees.filter("down > 1 OR (down > 0 AND up > 0)").isEmpty()
