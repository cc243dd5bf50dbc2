"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.runtime import lookup, scratch_table


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` in the two-column `edges_df` to its component's smallest node, `root`.

    Root nodes get no row of their own. The edge count never increases, the number of iterations is
    logarithmic in component size, and a node's neighbours are only ever aggregated to their
    minimum, so the algorithm scales to both long chains and high-degree nodes.

    Each iteration is materialised as a table. A checkpoint would propagate the planner's size
    estimate, whose digit count doubles with every join, until planning took longer than execution.
    """
    endpoints = F.greatest(*edges_df.columns).alias("node"), F.least(
        *edges_df.columns
    ).alias("root")
    edges_df = scratch_table(
        edges_df.select(*endpoints).filter("node > root").distinct(), "edges"
    )
    while not _is_star_forest(edges_df):
        edges_df = scratch_table(_small_star(_large_star(edges_df)), "edges")
    return edges_df


def _with_min_neighbour(edges_df: DataFrame, end: str) -> DataFrame:
    """Add `lowest`, the minimum of the endpoint in column `end` and all of its neighbours."""
    min_neighbours_df = edges_df.groupBy(F.col("node").alias("centre")).agg(
        F.min("root").alias("lowest")
    )
    joined_df = edges_df.join(
        lookup(min_neighbours_df), F.col(end) == F.col("centre"), "left"
    )
    return joined_df.select("node", "root", F.coalesce("lowest", end).alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    return _with_min_neighbour(edges_df, "root").select(
        "node", F.col("lowest").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    node_sql = "if(root = lowest, node, root) AS node"
    return (
        _with_min_neighbour(edges_df, "node")
        .selectExpr(node_sql, "lowest AS root")
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints_df = edges_df.selectExpr("stack(2, node, 1, root, 0) AS (node, has_root)")
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("n")
    )
    return degrees_df.filter("has_root = 1 AND n > 1").count() == 0
