import random
from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from creaseline.runtime import create_local_df, scratch_table
from creaseline.sources.lake import Lake
from tests.llm import corpus
from tests.support import records

CLEAN_DOC_IDS = range(100, 250)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    """Write clean, toxic (IDs < 50), duplicate (300-301), contaminated (400) and edge-case documents."""
    rng = random.Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    words_by_id = {
        n: corpus.random_words(rng, 120)
        for n in (*range(50), *CLEAN_DOC_IDS, 400, None)
    }
    benchmark_words = corpus.random_words(rng, 30)
    for n in range(50):
        # These insults are synthetic test data.
        words_by_id[n] += rng.sample(["idiot", "moron", "stupid", "loser"], 3)
    words_by_id |= {
        300: words_by_id[100],
        301: corpus.apply_random_edits(rng, words_by_id[101], 2),
        400: benchmark_words + words_by_id[400],
    }
    words_by_id |= {500: [], 502: corpus.random_words(rng, 30_000)}
    rows = [
        (n, " ".join(words), ["a", "b", None][(n or 0) % 3])
        for n, words in words_by_id.items()
    ]
    rows += [(501, None, None), rows[60]]
    labels = [(n, int(n < 50)) for n in (*range(40), *CLEAN_DOC_IDS[:120])]
    tables = {
        "documents": corpus.with_edge_case_columns(
            corpus.documents(spark, rows), "score", "copy", "rate"
        ),
        "labels": create_local_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_local_df(
            spark, [(1, " ".join(benchmark_words))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, planted_dir):
    docs = spark.read.parquet(f"{planted_dir}/documents.parquet")
    input_dtypes = docs.dtypes
    id_counts = [Counter(row["doc_id"] for row in records(docs))]
    for name, stage in corpus_pipeline.STAGES:
        docs = scratch_table(stage(spark, docs, planted_dir), name)
        added_dtypes = (
            [("shard", "int"), ("slot", "bigint")] if name == "sharding" else []
        )
        assert docs.dtypes == input_dtypes + added_dtypes
        id_counts.append(Counter(row["doc_id"] for row in records(docs)))

    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = id_counts
    assert raw - non_toxic == Counter(range(50))
    assert non_toxic - deduplicated == Counter([110, 300, 301])
    assert deduplicated - decontaminated == Counter([400])
    assert decontaminated == Counter([*CLEAN_DOC_IDS, 500, 501, 502, None])
    assert set(mixed) < set(decontaminated) and max(mixed.values()) == 3
    assert sharded == mixed


def test_failed_run_resumes_after_last_completed_stage(
    spark, lake, planted_dir, monkeypatch
):
    def stub_stage(name: str, spark, docs, input_dir):
        started_stages.append(name)
        if started_stages == ["one", "two", "three"]:
            raise OSError("power cut")
        return docs.selectExpr("doc_id + 1 AS doc_id")

    started_stages = []
    stages = [(name, partial(stub_stage, name)) for name in ("one", "two", "three")]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(OSError, match="power cut"):
        corpus_pipeline.run_in(lake, planted_dir)
    result_df = corpus_pipeline.run_in(Lake(spark, lake.root), planted_dir)
    assert started_stages == ["one", "two", "three", "three"]
    assert result_df.selectExpr("min(doc_id)").first()[0] == 3
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.run_in(Lake(spark, lake.root), "another folder")


def test_pipeline_handles_empty_corpus(spark, planted_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        spark.read.parquet(f"{planted_dir}/{name}").limit(0).write.parquet(
            str(tmp_path / name)
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns[-2:] == ["shard", "slot"] and result_df.count() == 0
