"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated to one representative.
2. A lossless prefilter drops sets with too many unique shingles to match any other set.
3. The remaining sets' shingles are counted and sorted rarest first. Matching sets share a shingle
   within a short prefix of that order, so the prefix rarely includes boilerplate.
4. A shingle's leader is the lowest id of the sets containing it. Each set is assigned to the group
   of every leader in its prefix.
5. In a large group, the sets close to its centre form a clique, whose link counts follow from its
   size. All other pairs are partitioned into tiles of bounded size and compared by `set_join`.
6. Both paths return a spanning forest and link counts instead of pairs, and the forests are merged.

Shingles are compared by 64-bit hashes and whole sets by 128-bit digests.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.llm.arrays import build_list_array, lengths_to_offsets
from creaseline.llm.batches import map_texts
from creaseline.llm.cliques import find_cliques
from creaseline.llm.components import find_connected_components
from creaseline.llm.packing import PACKED_ROW_COLUMN, pack_row, unpack_rows
from creaseline.llm.set_join import LINKED_SETS_SCHEMA, join_tile, min_overlap
from creaseline.llm.words import build_shingle_sets
from creaseline.operators.keyed import latest_per_key
from creaseline.runtime import broadcast_if_small, checkpoint, lookup

BLOCK_SHINGLES = 1 << 20

# Fixed overhead per set, in shingles, so that the number of sets in a block is bounded too.
_SET_OVERHEAD = 768

# The prefilter's prefix is long enough to cover 1/N of the required overlap.
_PREFILTER_DIVISOR = 8


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `percent` per cent.

    Text is split on ASCII whitespace, with A-Z lowercased. A set holds a text's distinct n-grams of
    `width` words, or all its words as one shingle if it has fewer. Returns one row per `doc_id` with
    `n_shingles`, `component_id` (the lowest id in its connected component), `n_links` (the number of
    directly linked documents) and `n_rows`. `block_shingles` only affects task size, not results.

    Null and blank texts have an empty set and never match. Rows with a null id are ignored. The
    `n_rows` rows sharing an id count as one document, represented by the largest set. Columns other
    than `doc_id` and `text` are ignored, and empty input produces empty output.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    doc_sets = checkpoint(
        _with_shingle_sets(texts, width, keep_shingles=False)
        .groupBy("doc_id")
        .agg(
            F.max(F.struct("size", "digest")).alias("set"), F.count("*").alias("n_rows")
        )
        .select("doc_id", "set.*", "n_rows")
    )
    docs_by_set = doc_sets.filter("size > 0").groupBy("digest", "size")
    sets = docs_by_set.agg(
        F.min("doc_id").alias("set_id"),
        F.count("*").alias("copies"),
        F.max("n_rows").alias("rows"),
    )
    ordered_sets = _order_shingles_by_frequency(
        texts, _prefilter_candidates(texts, sets, width, percent), width, percent
    )
    cliques = find_cliques(
        _find_oversized_groups(ordered_sets, block_shingles), percent
    )
    tiles = _assign_tiles(ordered_sets, cliques, block_shingles)
    linked_sets = checkpoint(_join_tiles(tiles, percent).union(cliques))

    link_counts = linked_sets.groupBy("set_id").agg(F.sum("links").alias("links"))
    components = find_connected_components(
        linked_sets.select("set_id", "root")
    ).withColumnRenamed("node", "set_id")
    sets_with_counts = sets.join(link_counts, "set_id", "left")
    sets_with_components = sets_with_counts.join(
        broadcast_if_small(components), "set_id", "left"
    )
    return doc_sets.join(
        sets_with_components.drop("size"), "digest", "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(root, set_id, doc_id) AS component_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the document with the lowest id in each group from `find_near_duplicate_groups`.

    All columns are preserved. For a duplicate id, only one row with the largest set is kept. Rows
    with a null id and texts without words never count as near-duplicates, so they are all kept.
    """
    groups = find_near_duplicate_groups(docs, width, percent)
    duplicates = checkpoint(groups.filter("doc_id != component_id OR n_rows > 1"))
    repeated_ids = duplicates.filter("doc_id = component_id")
    packed_rows = docs.select(pack_row(), "doc_id", "text")
    unique_rows = packed_rows.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    versions = packed_rows.join(
        broadcast_if_small(repeated_ids.select("doc_id")), "doc_id", "left_semi"
    )
    versions = _with_shingle_sets(versions, width, keep_shingles=False)
    deduplicated = latest_per_key(
        versions, ["doc_id"], ["size", "digest", f"{PACKED_ROW_COLUMN}.text"]
    )
    return unpack_rows(
        unique_rows.select(PACKED_ROW_COLUMN).union(
            deduplicated.select(PACKED_ROW_COLUMN)
        )
    )


def _to_list_array(sets: list[np.ndarray]) -> pa.Array:
    return build_list_array(
        lengths_to_offsets([len(shingles) for shingles in sets]), np.concatenate(sets)
    )


def _summarize_shingle_sets(
    width: int, keep_shingles: bool, texts: list[bytes]
) -> pa.Array:
    sets = build_shingle_sets(texts, width)
    fields = {
        "size": [len(shingles) for shingles in sets],
        "digest": [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
        "shingles": _to_list_array(
            [shingles if keep_shingles else shingles[:0] for shingles in sets]
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def _with_shingle_sets(texts: DataFrame, width: int, keep_shingles: bool) -> DataFrame:
    schema = "struct<size: long, digest: binary, shingles: array<long>>"
    summary = map_texts(
        F.col("text"), partial(_summarize_shingle_sets, width, keep_shingles), schema
    )
    return texts.withColumn("set", summary).select("*", "set.*").drop("text", "set")


def _min_overlap(percent: int) -> Column:
    return F.expr(f"(size * {percent} + 99) div 100")


def _compute_hash_prefixes(width: int, percent: int, texts: list[bytes]) -> pa.Array:
    def get_prefix(shingles: np.ndarray) -> np.ndarray:
        overlap = min_overlap(len(shingles), percent)
        return shingles[: len(shingles) - overlap + -(-overlap // _PREFILTER_DIVISOR)]

    return _to_list_array(
        [get_prefix(shingles) for shingles in build_shingle_sets(texts, width)]
    )


def _prefilter_candidates(
    texts: DataFrame, sets: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the `sets` that may have a match, based on each set's prefix in hash order.

    The prefix length is the number of shingles a matching set may lack, plus a fraction of the
    required overlap. That fraction of the shared shingles must appear in both prefixes, so a set is
    pruned if more shingles are unique to its prefix than a matching set may lack.
    """
    prefixes = map_texts(
        F.col("text"), partial(_compute_hash_prefixes, width, percent), "array<long>"
    )
    unshared_counts = (
        texts.select("doc_id", prefixes.alias("head"))
        .select("doc_id", F.explode("head").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("set_id"))
        .filter("holders = 1")
        .groupBy("set_id")
        .agg(F.count("*").alias("unshared"))
    )
    is_candidate = F.coalesce("unshared", F.lit(0)) <= F.col("size") - _min_overlap(
        percent
    )
    # The count for a duplicate id may span several texts, so it cannot be used for pruning.
    candidates = sets.join(unshared_counts, "set_id", "left").filter(
        is_candidate | (F.col("rows") > 1)
    )
    return checkpoint(
        candidates.select("set_id", "copies", F.col("digest").alias("wanted"))
    )


def _order_shingles_by_frequency(
    texts: DataFrame, sets: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return `sets` with their shared `shingles` in global frequency order and their prefix `leaders`."""
    candidate_texts = texts.withColumnRenamed("doc_id", "set_id").join(
        broadcast_if_small(sets), "set_id"
    )
    postings = (
        _with_shingle_sets(candidate_texts, width, keep_shingles=True)
        .filter("digest = wanted")
        .select("set_id", "copies", "size", F.explode("shingles").alias("shingle"))
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("set_id").alias("leader"))
        .filter("holders > 1")
    )
    prefix_length = F.size("entries") - _min_overlap(percent) + 1
    return checkpoint(
        postings.join(lookup(shared_shingles), "shingle")
        .repartition("set_id")
        .groupBy("set_id", "copies", "size")
        .agg(
            F.sort_array(F.collect_set(F.struct("holders", "leader", "shingle"))).alias(
                "entries"
            )
        )
        .filter(prefix_length > 0)
        .withColumn("shingles", F.col("entries.shingle"))
        .withColumn(
            "leaders", F.array_distinct(F.slice("entries.leader", 1, prefix_length))
        )
        .drop("entries")
    )


def _explode_prefix_groups(ordered_sets: DataFrame) -> DataFrame:
    """Return one row per set and leader, with the `weight` that the set adds to a block."""
    weight = (F.size("shingles") + _SET_OVERHEAD).alias("weight")
    return ordered_sets.select("set_id", weight, F.explode("leaders").alias("leader"))


def _find_oversized_groups(ordered_sets: DataFrame, block_shingles: int) -> DataFrame:
    """Return the sets in groups larger than one block, each with its largest group as `family`."""
    memberships = _explode_prefix_groups(ordered_sets)
    group_weights = memberships.groupBy("leader").agg(F.sum("weight").alias("load"))
    largest_group_per_set = (
        memberships.join(
            lookup(group_weights.filter(F.col("load") > block_shingles)), "leader"
        )
        .groupBy("set_id")
        .agg(F.max(F.struct("load", "leader"))["leader"].alias("family"))
    )
    return checkpoint(
        ordered_sets.drop("leaders").join(largest_group_per_set, "set_id")
    )


def _assign_tiles(
    ordered_sets: DataFrame, cliques: DataFrame, block_shingles: int
) -> DataFrame:
    """Hash-partition each group into blocks and replicate each set to its tiles (block pairs).

    The last blocks are reserved for the group's largest clique. They need no comparison with each
    other, so its members are replicated once per block outside the clique, or not at all if none exists.
    """

    def count_blocks(set_count: Column, weight: Column) -> Column:
        return F.least(set_count, F.ceil(weight / block_shingles))

    memberships = _explode_prefix_groups(ordered_sets).join(
        cliques.select("set_id", "root"), "set_id", "left"
    )
    clique_stats = memberships.groupBy("leader", "root").agg(
        F.count("*").alias("sets"), F.sum("weight").alias("weight")
    )
    largest_clique = F.max(
        F.when(F.isnotnull("root"), F.struct("weight", "sets", "root"))
    )
    clique_size, clique_weight = (
        F.coalesce(largest_clique[name], F.lit(0)) for name in ("sets", "weight")
    )
    groups = clique_stats.groupBy("leader").agg(
        F.sum("sets").alias("all_sets"),
        largest_clique["root"].alias("inner_root"),
        count_blocks(clique_size, clique_weight).alias("inner_blocks"),
        count_blocks(
            F.sum("sets") - clique_size, F.sum("weight") - clique_weight
        ).alias("outer_blocks"),
    )
    groups_to_compare = lookup(groups.filter("all_sets > 1 AND outer_blocks > 0"))
    block_assignments = memberships.join(groups_to_compare, "leader").selectExpr(
        "set_id",
        "leader",
        "coalesce(root, set_id) AS clique",
        """if(
            root = inner_root,
            outer_blocks + pmod(xxhash64(set_id), inner_blocks),
            pmod(xxhash64(set_id), outer_blocks)
        ) AS block""",
        "outer_blocks + if(root = inner_root, 0, inner_blocks) AS meetings",
    )
    return (
        ordered_sets.join(block_assignments, "set_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("meetings") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )


def _join_tiles(tiles: DataFrame, percent: int) -> DataFrame:
    def process_tile(key: tuple, tile: pa.Table) -> pa.Table:
        leader, low_block, high_block = (part.as_py() for part in key)
        return join_tile(tile, leader, low_block != high_block, percent)

    return tiles.groupBy("leader", "low", "high").applyInArrow(
        process_tile, LINKED_SETS_SCHEMA
    )
