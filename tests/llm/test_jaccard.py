import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from creaseline.llm import components, jaccard
from creaseline.llm.cliques import find_cliques
from creaseline.llm.components import find_connected_components
from creaseline.llm.jaccard import (
    BLOCK_SHINGLES,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from creaseline.llm.queries import near_duplicate_groups
from creaseline.llm.set_join import OverlapCalculator, TileSets, SkippingIndex
from creaseline.runtime import checkpoint, create_local_df
from tests.llm import corpus
from tests.support import read_input_records, physical_plan, collect_sorted_tuples

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_components(
    rows: list[tuple], width: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    sets, neighbors = {}, defaultdict(set)
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        sets[doc_id] = {b" ".join(words[start : start + width]) for start in starts}
    for a, b in combinations(sets, 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            neighbors[a].add(b)
            neighbors[b].add(a)
    component_ids = {}
    for root_id in sorted(sets):
        frontier = {root_id} - component_ids.keys()
        while frontier:
            component_ids |= dict.fromkeys(frontier, root_id)
            frontier = {
                neighbor for doc_id in frontier for neighbor in neighbors[doc_id]
            } - component_ids.keys()
    return [
        (n, len(sets[n]), component_ids[n], len(neighbors[n])) for n in sorted(sets)
    ]


def make_near_duplicate_corpus(seed: int) -> list[tuple]:
    """Generate duplicates, borderline near-duplicates, an edit chain, boilerplate and tiny texts."""
    rng = random.Random(seed)
    footer, template, chain_doc = (
        corpus.random_words(rng, size) for size in (60, 90, 70)
    )
    texts = [
        corpus.apply_random_edits(rng, template, rng.randint(0, 4)) for _ in range(150)
    ]
    for _ in range(40):
        chain_doc = corpus.apply_random_edits(rng, chain_doc, 1)
        base = corpus.random_words(rng, rng.randint(8, 150))
        texts += [
            chain_doc,
            corpus.random_words(rng, rng.randint(0, 30)) + footer,
            base + footer,
        ]
        texts += [
            corpus.apply_random_edits(rng, base, rng.randint(0, 3))
            for _ in range(rng.randint(0, 4))
        ]
    texts += [rng.choices(["a", "A", "b"], k=rng.randint(0, 9)) for _ in range(60)]
    rng.shuffle(texts)
    return [(n - 100, " ".join(words)) for n, words in enumerate(texts)]


@pytest.mark.parametrize(
    ("width", "percent", "block"),
    [(5, 75, BLOCK_SHINGLES), (5, 75, 20_000), (2, 55, 50_000)],
)
def test_groups_and_links_match_brute_force(spark, configure, width, percent, block):
    configure("spark.sql.execution.arrow.maxBytesPerBatch", "20000")
    rows = make_near_duplicate_corpus(block)
    actual = find_near_duplicate_groups(
        corpus.texts(spark, rows), width, percent, block
    )
    assert collect_sorted_tuples(actual, *COLUMNS) == brute_force_components(
        rows, width, percent
    )


def test_near_duplicate_clique_is_compared_only_with_non_members(spark, monkeypatch):
    def spy_join_tiles(tiles, percent):
        max_row_counts.append(
            tiles.groupBy("leader").count().agg({"count": "max"}).first()[0]
        )
        return original_join_tiles(tiles, percent)

    rng = random.Random(5)
    max_row_counts = []
    original_join_tiles = jaccard._join_tiles
    monkeypatch.setattr(jaccard, "_join_tiles", spy_join_tiles)
    base = corpus.random_words(rng, 100)
    texts = [
        corpus.apply_random_edits(rng, base, num_edits)
        for num_edits in [1] * 600 + [2, 2, 3, 3, 4, 9]
    ]
    rows = list(enumerate(map(" ".join, texts + texts[:50])))
    actual = find_near_duplicate_groups(
        corpus.texts(spark, rows), block_shingles=20_000
    )
    assert collect_sorted_tuples(actual, *COLUMNS) == brute_force_components(rows)
    assert max_row_counts[0] < 2 * len(texts)


def test_clique_includes_sets_exactly_at_threshold(spark):
    def shingles_without(*excluded: int) -> list[int]:
        return [shingle for shingle in range(14) if shingle not in excluded]

    rows = [
        (1, 1, shingles_without(0, 1)),
        (2, 10, shingles_without(2)),
        (3, 100, shingles_without(3)),
        (4, 1000, shingles_without()),
    ]
    sets = create_local_df(
        spark, rows, "set_id long, copies long, shingles array<long>"
    )
    sets = sets.selectExpr("*", "14L AS size", "0L AS family")
    assert collect_sorted_tuples(find_cliques(sets, 75)) == [
        (2, 2, 1100),
        (3, 2, 1010),
        (4, 2, 110),
    ]
    assert collect_sorted_tuples(find_cliques(sets, 76)) == [(4, 4, 0)]


def test_sample_corpus_groups_match_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_input_records(data_dir, "documents")
    ]
    assert collect_sorted_tuples(
        near_duplicate_groups(spark, data_dir)
    ) == brute_force_components(rows)


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    long_doc = corpus.random_words(rng, 120_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two words"),
        (5, "two\nWORDS"),
        (6, "É"),
    ]
    rows += [
        (7, "é"),
        (8, "a b c d e f g h"),
        (9, "a b c d e f g"),
        (10, "b c d e f g"),
    ]
    rows += [
        (11, " ".join(long_doc)),
        (12, " ".join(corpus.apply_random_edits(rng, long_doc, 900))),
    ]
    extra_rows = [rows[3], rows[3], (8, "q r s t u v"), (None, "two words")]
    docs = corpus.with_edge_case_columns(
        corpus.texts(spark, rows + extra_rows), "size", "digest", "set_id"
    )
    expected = brute_force_components(rows)
    assert [row[2] for row in expected] == [1, 2, 3, 4, 4, 6, 7, 8, 8, 10, 11, 11]
    assert collect_sorted_tuples(find_near_duplicate_groups(docs), *COLUMNS) == expected

    deduplicated = drop_near_duplicates(docs)
    expected_rows = [row for row in rows if row[0] not in (5, 9, 12)] + extra_rows[-1:]
    assert deduplicated.columns == docs.columns
    assert Counter(collect_sorted_tuples(deduplicated, "doc_id", "text")) == Counter(
        expected_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(corpus.texts(spark, [])).count() == 0


def test_index_prunes_candidates_by_shingle_position():
    early_match = [0, *range(10, 21)]
    late_match = [1, 2, 0, *range(30, 39)]
    sets = TileSets(
        pa.table(
            {"size": [12] * 3, "shingles": [early_match, early_match, late_match]}
        ),
        75,
    )
    assert 0 in late_match[: sets.prefixes[2]]
    assert set(SkippingIndex(sets).candidates(0).tolist()) == {0, 1}


def test_near_duplicate_overlaps_are_exact_and_mostly_derived():
    rng = random.Random(3)
    shingle_sets = [sorted(rng.sample(range(100), 96)) for _ in range(30)]
    calculator = OverlapCalculator(
        TileSets(pa.table({"size": [96] * 30, "shingles": shingle_sets}), 75)
    )
    for n, shingles in enumerate(shingle_sets):
        expected = [len(set(shingles) & set(other)) for other in shingle_sets[n + 1 :]]
        assert calculator.overlaps(n, np.arange(n + 1, 30)).tolist() == expected
    assert calculator.derived > 0.8 * 30 * 29 / 2


def test_finds_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, n) for n in range(500, 600)),
        (7, 7),
    ]
    actual = find_connected_components(create_local_df(spark, edges, "a long, b long"))
    assert collect_sorted_tuples(actual) == [(n, 0) for n in range(1, 300)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]


@pytest.fixture
def split_keys(monkeypatch, splitting_hot_keys) -> set[str]:
    """Record the join keys whose skewed partitions AQE splits during a test."""
    join_keys = set()

    def spy_checkpoint(df):
        checkpointed = checkpoint(df)
        join_keys.update(
            re.findall(r"skew=true.*\nLeft keys \[1\]: \[(\w+)", physical_plan(df))
        )
        return checkpointed

    monkeypatch.setattr(jaccard, "checkpoint", spy_checkpoint)
    monkeypatch.setattr(
        components, "scratch_table", lambda df, purpose: spy_checkpoint(df)
    )
    return join_keys


def test_shingle_shared_by_all_documents_triggers_skew_join(spark, split_keys):
    rows = [
        (n, f"all rights are reserved by owner{n // 2} a b {n % 2 * 'c'}")
        for n in range(1200)
    ]
    actual = find_near_duplicate_groups(corpus.texts(spark, rows))
    assert collect_sorted_tuples(actual, *COLUMNS) == brute_force_components(rows)
    assert "shingle" in split_keys


def test_high_degree_node_triggers_skew_join(spark, split_keys):
    actual = find_connected_components(
        spark.range(5000).selectExpr("5000L AS hub", "id")
    )
    assert collect_sorted_tuples(actual) == [(n, 0) for n in range(1, 5001)]
    assert "node" in split_keys


def test_plan_size_estimates_do_not_compound_across_iterations(spark):
    actual = find_connected_components(
        spark.range(20).selectExpr("id", "id + 1 AS next")
    )
    estimate = actual._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert int(estimate).bit_length() < 20


def test_long_chain_of_sequential_ids_is_one_component(spark):
    actual = find_connected_components(
        spark.range(5000).selectExpr("id", "id + 1 AS next")
    )
    assert collect_sorted_tuples(actual) == [(n, 0) for n in range(1, 5001)]
