import math

import numpy as np
import pytest

from creaseline.llm import neighbours
from creaseline.llm.multi_index import Codebooks
from creaseline.llm.neighbours import (
    VectorIndex,
    compute_recall,
    find_nearest_neighbours,
)
from creaseline.llm.queries import nearest_embeddings
from creaseline.runtime import checkpoint, create_local_df
from tests.llm import corpus
from tests.support import (
    assert_same_records,
    read_input_records,
    records,
    collect_sorted_tuples,
)

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(
    vectors: dict[int, list], query_ids: list[int], k: int
) -> list[dict]:
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    results = []
    for query_id in query_ids:
        scores = (matrix * matrix[ids.index(query_id)]).sum(axis=1).tolist()
        ranked = sorted(
            (-score, n) for score, n in zip(scores, ids, strict=True) if n != query_id
        )
        results += [
            {"query_id": query_id, "rank": rank, "vec_id": n, "score": -neg_score}
            for rank, (neg_score, n) in enumerate(ranked[:k], start=1)
        ]
    return results


def test_traverse_yields_each_cell_once_in_descending_similarity():
    rng = np.random.default_rng(1)
    codebooks = Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    query = rng.normal(size=5)
    similarities = np.add.outer(
        codebooks.left @ query[:3], codebooks.right @ query[3:]
    ).ravel()
    assert list(codebooks.traverse(query)) == np.argsort(-similarities).tolist()


def test_search_on_sample_data_has_high_recall_and_exact_scores(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_input_records(input_dir, "embeddings")
    }
    expected = brute_force_knn(vectors, [n for n in vectors if n % 20 == 0], 20)
    rows = records(nearest_embeddings(spark, input_dir))
    scores = {(row["query_id"], row["vec_id"]): row["score"] for row in rows}
    hits = [row for row in expected if (row["query_id"], row["vec_id"]) in scores]
    assert len(scores) == len(expected) and len(hits) >= 0.93 * len(expected)
    assert all(
        math.isclose(scores[row["query_id"], row["vec_id"]], row["score"])
        for row in hits
    )


def test_index_handles_small_sample_many_shards_varied_norms_and_skew(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(12, 15))[rng.integers(12, size=3000)] + rng.normal(
        size=(3000, 15)
    )
    points *= rng.lognormal(sigma=0.4, size=(3000, 1))
    points[::3] = 3 * points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_local_df(spark, vectors.items(), VECTOR_SCHEMA)
    index = VectorIndex.build(vectors_df, sample_rows=900, shard_rows=250)
    assert (
        max(
            count
            for _, count in collect_sorted_tuples(
                index.entries.groupBy("shard").count()
            )
        )
        < 330
    )

    queries_df = vectors_df.filter("vec_id % 20 = 0")
    exact_df = index.search(queries_df, k=10, recall=1)
    assert_same_records(
        records(exact_df), brute_force_knn(vectors, list(range(0, 3000, 20)), 10)
    )
    assert compute_recall(index.search(queries_df, k=10), exact_df) >= 0.93
    assert index.depth_for(queries_df, 10, 0.97).cells < index.codebooks.cells / 2


def test_scan_fraction_decreases_as_clustered_dataset_grows(spark):
    rng, scan_fractions = np.random.default_rng(4), []
    points = rng.normal(size=(300, 16))[rng.integers(300, size=30_000)]
    points += 0.4 * rng.normal(size=points.shape)
    for n_rows in (2000, 30_000):
        vectors_df = create_local_df(
            spark, enumerate(points[:n_rows].tolist()), VECTOR_SCHEMA
        ).repartition(5)
        index = VectorIndex.build(vectors_df, sample_rows=2000)
        queries_df = vectors_df.filter("vec_id % 20 = 0")
        scan_fractions.append(index.depth_for(queries_df, 20, 0.97).share)
    assert scan_fractions[1] < 0.6 * scan_fractions[0]
    assert (
        compute_recall(index.search(queries_df), index.search(queries_df, recall=1))
        >= 0.95
    )


def test_small_query_set_is_routed_across_multiple_partitions(spark, monkeypatch):
    def checkpoint_spy(df):
        checkpoints.append(checkpoint(df))
        return checkpoints[-1]

    points = np.random.default_rng(3).normal(size=(200, 4))
    vectors_df = create_local_df(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    checkpoints = []
    index = VectorIndex.build(vectors_df)
    monkeypatch.setattr(neighbours, "checkpoint", checkpoint_spy)
    index.search(vectors_df)
    assert checkpoints[0].selectExpr("spark_partition_id()").distinct().count() == 8


def test_search_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    vectors_2d = {0: [1.0, 0.0], 1: [2.0, 1.0], 2: [2.0, 1.0], 3: [-1.0, 5.0]}
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 9,
    ]
    rows = [
        *vectors_2d.items(),
        *enumerate(edge_cases, start=4),
        (1, vectors_2d[1]),
        (None, [9.0, 9.0]),
    ]
    vectors_9d = {10: edge_cases[-1], 20: [2.0] * 9}
    rows.append((20, vectors_9d[20]))
    vectors_df = corpus.with_edge_case_columns(
        create_local_df(spark, rows, VECTOR_SCHEMA), "cell", "shard", "score"
    )
    expected = [
        row
        for vectors in (vectors_2d, vectors_9d)
        for row in brute_force_knn(vectors, list(vectors), 20)
    ]
    assert_same_records(
        records(find_nearest_neighbours(vectors_df, vectors_df)), expected
    )
    with pytest.raises(ValueError, match="vector length"):
        VectorIndex.build(vectors_df)


@pytest.mark.parametrize("rows", [[], [(0, [1.5])]])
def test_search_returns_no_rows_without_candidate_vectors(spark, rows):
    index = VectorIndex.build(create_local_df(spark, rows, VECTOR_SCHEMA))
    assert (
        records(
            index.search(
                create_local_df(spark, [*rows, (1, [1.0, 2.0])], VECTOR_SCHEMA)
            )
        )
        == []
    )
