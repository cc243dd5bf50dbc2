"""Detect cliques of near-duplicates without pairwise comparisons.

The centroid of a family of sets contains the shingles present in a majority of them. Two sets that
contain `a` and `b` of the centroid's `c` shingles share at least `a + b - c`. Each set can
therefore be tested independently for contributing half of the overlap that the similarity threshold
requires, and all sets that pass form a clique.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.runtime import broadcast_if_small, checkpoint


def find_cliques(sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Find at most one clique per `family` from rows of `set_id`, `copies`, `size` and `shingles`.

    Returns one row per member with its `set_id`, the clique's smallest id as `root`, and the total
    `copies` of the other members as `links`. The cliques are valid for any grouping into families.
    """
    overlap = F.size(F.array_intersect("shingles", "centre")).cast("long")
    meets_threshold = (100 + threshold_pct) * (
        2 * overlap - F.size("centre")
    ) >= 2 * threshold_pct * F.col("size")
    members_df = checkpoint(
        sets_df.join(broadcast_if_small(_compute_centroids(sets_df)), "family")
        .filter(meets_threshold)
        .select("family", "set_id", "copies")
    )
    totals_df = members_df.groupBy("family").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("all_copies")
    )
    return members_df.join(broadcast_if_small(totals_df), "family").selectExpr(
        "set_id", "root", "all_copies - copies AS links"
    )


def _compute_centroids(sets_df: DataFrame) -> DataFrame:
    """Return each family's centroid as `centre`. Its size is under twice the mean set size."""
    family_sizes_df = sets_df.groupBy("family").agg(F.count("*").alias("members"))
    return checkpoint(
        sets_df.select("family", F.explode("shingles").alias("shingle"))
        .groupBy("family", "shingle")
        .agg(F.count("*").alias("holders"))
        .join(broadcast_if_small(family_sizes_df), "family")
        .filter("2 * holders > members")
        .groupBy("family")
        .agg(F.collect_list("shingle").alias("centre"))
    )
