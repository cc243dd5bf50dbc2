import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from creaseline.llm.mixing import mix_sources, compute_source_targets, word_count
from creaseline.llm.queries import compute_mixture_targets, source_mixture
from creaseline.runtime import create_local_df
from tests.llm import corpus
from tests.support import physical_plan, records, collect_sorted_tuples


def reference_allocation(
    sizes: dict, weights: dict, budget: float, max_repeats: float
) -> dict:
    """Allocate the budget by weight, repeatedly capping sources and redistributing the excess."""
    capped = {source: 0 for source in sizes if not weights[source]}
    while True:
        remaining = [source for source in sizes if source not in capped]
        scale = (budget - sum(capped.values())) / (
            sum(weights[source] for source in remaining) or 1
        )
        over_cap = {
            s: max_repeats * sizes[s]
            for s in remaining
            if scale * weights[s] > max_repeats * sizes[s]
        }
        if not over_cap:
            return capped | {source: scale * weights[source] for source in remaining}
        capped |= over_cap


@pytest.mark.parametrize("share", [0.6, 5])
def test_source_targets_match_reference_allocation(spark, many_partitions, share):
    rng = random.Random(1)
    sizes = {f"s{n}": rng.choice([0, 5, 5, 80, 900, 10_000]) for n in range(60)} | {
        None: 40
    }
    weights = {source: rng.choice([None, 0.0, 0.5, 1.0, 7.0, 7.0]) for source in sizes}
    rows = [(source, sizes[source], weights[source]) for source in sizes]
    sources_df = create_local_df(
        spark, rows, "source string, source_size long, weight double"
    )
    actual = dict(
        collect_sorted_tuples(
            compute_source_targets(sources_df, share, 2.5), "source", "target"
        )
    )
    assert actual == pytest.approx(
        reference_allocation(sizes, weights, share * sum(sizes.values()), 2.5)
    )


def test_mixing_emits_whole_copies_and_samples_fraction_deterministically(spark):
    rates = {"thin": 0.25, "twice": 2.0, None: 1.7}
    rows = [(n, "a b", source) for n, source in enumerate([*rates, "unlisted"] * 2000)]
    docs = corpus.with_edge_case_columns(
        corpus.documents(spark, rows), "rate", "taken", "target_source"
    )
    targets_df = create_local_df(spark, rates.items(), "source string, rate double")
    mixed_df = mix_sources(docs, targets_df, copy_column="copy")
    assert mixed_df.columns == [
        *docs.columns,
        "copy",
    ] and "Python" not in physical_plan(mixed_df)

    mixed_rows = collect_sorted_tuples(mixed_df, "source", "doc_id", "copy", "rate")
    assert len(set(mixed_rows)) == len(mixed_rows) and {
        row[3] for row in mixed_rows
    } == {"mine"}
    copy_counts = Counter((source, copy) for source, _, copy, _ in mixed_rows)
    assert copy_counts.pop(("thin", 0)) == pytest.approx(500, abs=60)
    assert copy_counts.pop((None, 1)) == pytest.approx(1400, abs=60)
    assert copy_counts == {("twice", 0): 2000, ("twice", 1): 2000, (None, 0): 2000}
    ids = collect_sorted_tuples(mixed_df, "doc_id")
    assert (
        collect_sorted_tuples(mix_sources(docs.repartition(3), targets_df), "doc_id")
        == ids
    )
    assert collect_sorted_tuples(mix_sources(docs, targets_df, seed=1), "doc_id") != ids


def test_mixture_report_includes_edge_case_rows(spark, tmp_path):
    rows = [(n, "w " * (n % 40), "bÉa"[n % 3]) for n in range(1500)]
    rows += [(2000, None, "silent"), (2001, "", "silent"), (2002, "a b\x0bc\td", None)]
    rows += [(2003, "long " * 100_000, "Z"), (None, "no id", "b"), rows[5]]
    corpus.documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = records(source_mixture(spark, str(tmp_path)))

    word_counts = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    assert Counter((r["doc_id"], r["size"], r["source"]) for r in report) == Counter(
        word_counts
    )
    weights = dict(
        zip(["Z", "a", "b", "silent", "É", None], [1, 2, 3] * 2, strict=True)
    )
    sizes = {
        s: sum(size for _, size, source in word_counts if source == s) for s in weights
    }
    for source, target in reference_allocation(
        sizes, weights, sum(sizes.values()), 3
    ).items():
        source_rows = [row for row in report if row["source"] == source]
        assert (source_rows[0]["source_size"], source_rows[0]["target"]) == (
            sizes[source],
            pytest.approx(target),
        )
        assert all(
            row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
            for row in source_rows
        )
        max_stddev = math.sqrt(sum(row["size"] ** 2 for row in source_rows)) / 2
        assert abs(sum(row["taken"] for row in source_rows) - target) <= 3 * max_stddev


def test_mixing_empty_input_returns_no_rows(spark):
    docs = corpus.documents(spark, [])
    assert (
        mix_sources(
            docs, compute_mixture_targets(docs, word_count(F.col("text")))
        ).count()
        == 0
    )
