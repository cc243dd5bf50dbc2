"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Each vector is assigned to a cell, and cells are packed into shards of bounded size; an oversized
cell is split across several shards. A query probes cells nearest first and is routed to the shards
that contain them, where the entries of those cells are scored exactly. Each task joins one shard
with one bounded block of its queries, so neither table is broadcast.

The search depth is tuned per search by scoring a sample of its queries against all entries. True
neighbours are closer in larger datasets, so the fraction scanned decreases as the index grows.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseline.llm.arrays import (
    flatten_lists,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
)
from creaseline.llm.batches import ddl_to_arrow_type
from creaseline.llm.multi_index import Codebooks, SearchDepth
from creaseline.operators.keyed import latest_per_key
from creaseline.runtime import checkpoint, collect_bounded, create_local_df, lookup

log = logging.getLogger(__name__)

SAMPLE_ROWS = 16_384
TUNING_QUERIES = 400
SHARD_ROWS = 16_384
# Shards are replicated per block, so with much smaller blocks the copies would dominate the shuffle.
QUERY_BLOCK = 8192
MAX_LENGTHS = 64

_CELL_ROWS = 12
_SCAN_BATCH_SIZE = 256
_TUNING_BATCH_SIZE = 2048
_ROUNDING_TOLERANCE = 1e-12
_CENTROID_RANGE = 32, 512
_SHARD_PROBES_SCHEMA = "array<struct<shard: long, cells: array<int>>>"
_SCORES_SCHEMA = "query_id long, vec_id long, score double"


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for rows with a non-null id and a finite, non-zero vector.

    Rows are deduplicated by id, keeping the vector that sorts last.
    """
    valid_vectors = vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: F.abs(x) < math.inf)
        & F.exists("embedding", lambda x: x != 0)
    )
    return latest_per_key(valid_vectors, ["vec_id"], ["embedding"])


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97
) -> DataFrame:
    """Run `VectorIndex.search` on vectors of mixed dimensions, with one index per dimension.

    Each query is compared only with vectors of the same dimension. Raises an error if the queries
    have more than `MAX_LENGTHS` distinct dimensions.
    """
    dim_col = F.size("embedding")
    distinct_dims = filter_valid_vectors(queries).select(dim_col).distinct()
    query_dims = collect_bounded(distinct_dims, MAX_LENGTHS, "vector lengths")
    indexes = (
        VectorIndex.build(vectors.filter(dim_col == dim))
        for (dim,) in query_dims or [(0,)]
    )
    return reduce(
        DataFrame.union, (index.search(queries, k, recall) for index in indexes)
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten_lists(embeddings)[0].astype(np.float64).reshape(len(embeddings), -1)


@dataclass(frozen=True)
class VectorIndex:
    """Sharded index. `entries` has each valid vector's `vec_id`, `embedding`, `cell` and `shard`."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray
    shard_rows: int
    length: int

    @staticmethod
    def build(
        vectors: DataFrame, sample_rows: int = SAMPLE_ROWS, shard_rows: int = SHARD_ROWS
    ) -> "VectorIndex":
        """Build an index of the vectors that pass `filter_valid_vectors`.

        Mixed dimensions raise an error; use `find_nearest_neighbours` for those. The codebooks are
        fitted on at most `sample_rows` vectors, sampled by id hash.
        """
        vectors = checkpoint(filter_valid_vectors(vectors))
        dim_counts = vectors.groupBy(F.size("embedding")).count()
        ((dim, num_rows),) = collect_bounded(dim_counts, 1, "vector length") or [(2, 0)]
        arrow_sample = (
            vectors.orderBy(F.xxhash64("vec_id"))
            .limit(sample_rows)
            .toArrow()["embedding"]
        )
        sample = _to_matrix(arrow_sample) if num_rows else np.ones((1, dim))
        sample = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
        codebooks = Codebooks.fit(
            sample, np.clip(math.isqrt(num_rows // _CELL_ROWS), *_CENTROID_RANGE)
        )

        @F.arrow_udf("long")
        def assign_cells(embeddings: pa.Array) -> pa.Array:
            return pa.array(codebooks.cell_of(_to_matrix(embeddings)))

        assigned = checkpoint(vectors.withColumn("cell", assign_cells("embedding")))
        sizes = np.zeros(codebooks.cells, np.int64)
        cell_counts = assigned.groupBy("cell").count().toArrow()
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        layout = np.column_stack(
            [np.arange(len(sizes)), lengths_to_offsets(sizes)[:-1], sizes]
        )[sizes > 0]
        cells = create_local_df(
            assigned.sparkSession, layout.tolist(), "cell long, start long, size long"
        )
        shard = F.expr(f"(start + pmod(hash(vec_id), size)) div {shard_rows}").alias(
            "shard"
        )
        entries = assigned.join(F.broadcast(cells), "cell").select(
            *assigned.columns, shard
        )
        return VectorIndex(entries, codebooks, sizes, shard_rows, dim)

    def depth_for(
        self,
        queries: DataFrame,
        k: int,
        recall: float,
        sample_size: int = TUNING_QUERIES,
    ) -> SearchDepth:
        """Estimate the search depth needed to reach `recall` of the true top `k` neighbours.

        Samples at most `sample_size` queries by id hash and finds their exact neighbours in one
        pass over all entries. Only those neighbours' cells are collected to the driver.
        """
        sample = (
            self._answerable(queries).orderBy(F.xxhash64("vec_id")).limit(sample_size)
        )
        if recall >= 1 or not len(sample := sample.toArrow()):
            return SearchDepth(self.codebooks.cells, 1.0)
        sample_queries = _to_matrix(sample["embedding"])
        partition_top_k = self.entries.select("vec_id", "embedding", "cell").mapInArrow(
            partial(_find_top_k_cells, sample["vec_id"].to_numpy(), sample_queries, k),
            "trial long, score double, cell long",
        )
        top_k = latest_per_key(
            partition_top_k, ["trial"], ["score", "cell"], k
        ).toArrow()
        query_indices = top_k["trial"].to_numpy()
        cells = top_k["cell"].to_numpy()
        target_cells = [cells[query_indices == i] for i in range(len(sample_queries))]
        return self.codebooks.depth_for(
            sample_queries, target_cells, recall, self.cell_sizes
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        recall: float = 0.97,
        sample_size: int = TUNING_QUERIES,
    ) -> DataFrame:
        """Return the approximate top `k` entries by inner product for each row of `queries`.

        The output has `query_id`, a 1-based `rank`, `vec_id` and the exact double-precision `score`.
        Ties are broken by the smaller id, and an entry with the query's own id is excluded.

        Each query probes enough cells to reach `recall` relative to brute force (see `depth_for`),
        and more if needed to cover `k` other entries. A `recall` of 1 probes all cells and is exact.
        Invalid queries and queries of a different dimension produce no rows, as does an empty index.
        Columns other than `vec_id` and `embedding` are ignored.
        """
        codebooks = self.codebooks
        depth = self.depth_for(queries, k, recall, sample_size)
        log.info(
            "a query visits %d cells, with %.1f%% of the rows",
            depth.cells,
            100 * depth.share,
        )
        route = partial(
            _route_query,
            codebooks,
            self.cell_sizes,
            self.shard_rows,
            depth.cells,
            k + 1,
        )
        probes_type = ddl_to_arrow_type(_SHARD_PROBES_SCHEMA)

        @F.arrow_udf(_SHARD_PROBES_SCHEMA)
        def route_queries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for embeddings in batches:
                for chunk in np.array_split(
                    _to_matrix(embeddings), len(embeddings) // 64 + 1
                ):
                    yield pa.array([route(query) for query in chunk], probes_type)

        # Routing is expensive relative to its input size, so Spark would give it too few tasks. Use
        # a hash of the id: the rows were just grouped by id, so Spark would elide a shuffle on it.
        num_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        queries = self._answerable(queries).repartition(
            num_partitions, F.xxhash64("vec_id")
        )
        probes = checkpoint(
            queries.select("vec_id", "embedding", F.inline(route_queries("embedding")))
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        ranked = self._scored(probes, k).select("query_id", rank, "vec_id", "score")
        return ranked.filter(F.col("rank") <= k)

    def _answerable(self, queries: DataFrame) -> DataFrame:
        return filter_valid_vectors(queries).filter(F.size("embedding") == self.length)

    def _scored(self, probes: DataFrame, k: int) -> DataFrame:
        """Return the top `k` entries per shard probe, replicating each shard per query block."""
        num_blocks = F.ceil(F.count("*") / QUERY_BLOCK).alias("blocks")
        block_counts = lookup(probes.groupBy("shard").agg(num_blocks))
        routed_queries = probes.join(block_counts, "shard").select(
            F.col("shard").alias("visited"),
            F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"),
            F.col("vec_id").alias("query_id"),
            F.col("embedding").alias("query"),
            "cells",
        )
        block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        shards = self.entries.join(block_counts, "shard").withColumn("block", block)

        def rerank(entries: pa.Table, shard_probes: pa.Table) -> pa.Table:
            return _rerank(entries, shard_probes, k)

        cogrouped = shards.groupBy("shard", "block").cogroup(
            routed_queries.groupBy("visited", "block")
        )
        return cogrouped.applyInArrow(rerank, _SCORES_SCHEMA)


def _find_top_k_cells(
    ids: np.ndarray, queries: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield scores and cells of each query's top `k` entries in a partition, excluding self-matches."""
    scores, cells = np.full((len(ids), k), -np.inf), np.zeros((len(ids), k), np.int64)
    for batch in batches:
        for start in range(0, len(batch), _TUNING_BATCH_SIZE):
            chunk = batch.slice(start, _TUNING_BATCH_SIZE)
            products = queries @ _to_matrix(chunk["embedding"]).T
            products[ids[:, None] == chunk["vec_id"].to_numpy()] = -np.inf
            scores = np.hstack([scores, products])
            cells = np.hstack(
                [cells, np.broadcast_to(chunk["cell"].to_numpy(), products.shape)]
            )
            top_k = np.argpartition(scores, -k)[:, -k:]
            scores, cells = (
                np.take_along_axis(values, top_k, 1) for values in (scores, cells)
            )
    hits = np.nonzero(scores > -np.inf)
    yield pa.record_batch(
        [hits[0], scores[hits], cells[hits]], names=["trial", "score", "cell"]
    )


def _route_query(
    codebooks: Codebooks,
    sizes: np.ndarray,
    shard_rows: int,
    probes: int,
    least_entries: int,
    query: np.ndarray,
) -> list[tuple[int, np.ndarray]]:
    """Return the shards to probe for a query, each paired with the cells to scan in it."""
    cell_iter = codebooks.traverse(query)
    probed = list(islice(cell_iter, probes))
    num_entries = sizes[probed].sum()
    while num_entries < least_entries and (cell := next(cell_iter, None)) is not None:
        probed.append(cell)
        num_entries += sizes[cell]
    cells = np.array(probed, np.int32)[sizes[probed] > 0]
    starts = lengths_to_offsets(sizes)[cells]
    first = starts // shard_rows
    last = (starts + sizes[cells] - 1) // shard_rows
    shards = concat_ranges(first, last - first + 1)
    cells = np.repeat(cells, last - first + 1)
    order = np.argsort(shards, kind="stable")
    unique_shards, offsets = np.unique(shards[order], return_index=True)
    return list(
        zip(unique_shards.tolist(), np.split(cells[order], offsets)[1:], strict=True)
    )


def _scan_cells(
    vectors: np.ndarray, cells: np.ndarray, queries: np.ndarray, query_cells: pa.Array
) -> np.ndarray:
    """Compute each query's inner products with the entries in its `query_cells`; -inf elsewhere."""
    probed, counts = flatten_lists(query_cells)
    order = np.argsort(probed, kind="stable")
    unique_cells, offsets = np.unique(probed[order], return_index=True)
    starts, ends = (
        np.searchsorted(cells, unique_cells, side).tolist()
        for side in ("left", "right")
    )
    queries_by_cell = np.split(get_parent_indices(counts)[order], offsets[1:])
    products = np.full((len(queries), len(vectors)), -np.inf)
    for start, end, query_indices in zip(starts, ends, queries_by_cell, strict=True):
        products[query_indices, start:end] = (
            queries[query_indices] @ vectors[start:end].T
        )
    return products


def _rerank(entries: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    """Return a shard's top `k` entries for each query routed to it.

    Matrix multiplication may round identical vectors differently. To preserve ties, candidates
    above the cutoff score or within rounding error of it are rescored row by row.
    """
    entries = entries.sort_by("cell")
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    results = [(ids[:0], ids[:0], np.empty(0))]
    if len(entries) and len(probes):
        vectors = _to_matrix(entries["embedding"])
        tolerance = _ROUNDING_TOLERANCE * np.abs(vectors).max()
        kth = -min(k + 1, len(ids))
        for batch in probes.to_batches(_SCAN_BATCH_SIZE):
            query_ids = batch["query_id"].to_numpy()
            queries = _to_matrix(batch["query"])
            batch_products = _scan_cells(vectors, cells, queries, batch["cells"])
            for query_id, query, products in zip(
                query_ids, queries, batch_products, strict=True
            ):
                cutoff = (
                    np.partition(products, kth)[kth] - tolerance * np.abs(query).sum()
                )
                rows = np.flatnonzero(products >= max(cutoff, np.finfo(float).min))
                rows = rows[ids[rows] != query_id]
                scores = np.einsum("ij,j->i", vectors[rows], query)
                top_k = np.lexsort((ids[rows], -scores))[:k]
                results.append(
                    (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
                )
    columns = [np.concatenate(parts) for parts in zip(*results, strict=True)]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float | None:
    """Return the fraction of `exact` neighbours in `retrieved`, or None if `exact` is empty."""
    join_keys = ["query_id", "vec_id"]
    hits = exact.select(join_keys).join(
        retrieved.select(*join_keys, "rank"), join_keys, "left"
    )
    return hits.agg(F.try_divide(F.count("rank"), F.count("*"))).first()[0]
