import zlib
from collections import Counter

import pyarrow.parquet as pq
import xxhash

from creaseline.llm.queries import shard_plan
from creaseline.llm.sharding import assign_shards, write_shards
from tests.llm import corpus
from tests.support import physical_plan, records, collect_sorted_tuples

SOURCES = ["hot"] * 700 + ["middle"] * 230 + [None] * 64 + ["rare"] * 9


def assert_shards_balanced_and_contiguous(rows: list[dict], n_shards: int) -> None:
    shard_slots = [
        sorted(row["slot"] for row in rows if row["shard"] == n)
        for n in range(n_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in shard_slots)
    assert (
        sum(map(len, shard_slots)) == len(rows)
        and max(map(len, shard_slots)) - min(map(len, shard_slots)) <= 1
    )


def test_shards_are_stratified_by_source_regardless_of_partitioning(
    spark, many_partitions, tmp_path
):
    docs = corpus.documents(
        spark, [(n, "text", source) for n, source in enumerate(SOURCES)]
    )
    sharded_df = assign_shards(docs, 7)
    sharded_rows = records(sharded_df)
    assert_shards_balanced_and_contiguous(sharded_rows, 7)
    counts = Counter((row["shard"], row["source"]) for row in sharded_rows)
    for source, total in Counter(SOURCES).items():
        assert all(abs(counts[shard, source] - total / 7) < 2 for shard in range(7))
    first_shard_ids = [
        row["doc_id"]
        for row in sharded_rows
        if (row["shard"], row["source"]) == (0, "hot")
    ]
    assert min(first_shard_ids) < 70 and max(first_shard_ids) > 630
    assert "Python" not in physical_plan(sharded_df)
    assert collect_sorted_tuples(
        assign_shards(docs.repartition(3), 7)
    ) == collect_sorted_tuples(sharded_df)
    assert collect_sorted_tuples(
        assign_shards(docs, 7, seed=1)
    ) != collect_sorted_tuples(sharded_df)

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=3").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == sorted(row["slot"] for row in sharded_rows if row["shard"] == 3)


def test_duplicate_and_null_rows_are_preserved_and_spread_across_shards(spark):
    rows = (
        [(1, "same", "a")] * 40 + [(2, "same", "a")] * 40 + [(1, "x" * 2_000_000, "a")]
    )
    rows += [(None, None, None)] * 3
    docs = corpus.with_edge_case_columns(
        corpus.documents(spark, rows), "serial", "position", "Shard"
    )
    sharded_rows = records(assign_shards(docs, 4))
    assert Counter(
        (row["doc_id"], row["text"], row["source"]) for row in sharded_rows
    ) == Counter(rows)
    assert_shards_balanced_and_contiguous(sharded_rows, 4)
    assert {row["shard"] for row in sharded_rows if row["doc_id"] == 2} == {0, 1, 2, 3}
    assert (
        sharded_rows[0]["serial"] == sharded_rows[0]["odd.name"] == "mine"
        and "Shard" not in sharded_rows[0]
    )


def test_sharding_empty_input_returns_no_rows(spark):
    assert assign_shards(corpus.documents(spark, [])).count() == 0


def test_shard_plan_handles_fewer_rows_than_shards(spark, tmp_path):
    rows = [(1, "né", "a"), (2, "", "a"), (3, None, None)]
    corpus.documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    plan_df = shard_plan(spark, str(tmp_path))
    assert collect_sorted_tuples(
        plan_df, "doc_id", "size", "text_crc32", "law", "slot", "grown_shard"
    ) == [
        (1, 4, zlib.crc32("né".encode()), "rows", 0, None),
        (2, 1, 0, "rows", 0, None),
        (3, 1, 0, "rows", 0, None),
    ]


def test_shard_order_matches_reference_interleaving(spark):
    seed_hash, positions = corpus.unsigned_xxhash64(0, size=4), []

    def shuffle_key(doc_id: int) -> int:
        return (
            corpus.unsigned_xxhash64(
                1, seed=corpus.unsigned_xxhash64(doc_id, seed=seed_hash)
            )
            ^ 1 << 63
        )

    for source in set(SOURCES):
        ids = sorted(
            (n for n, doc_source in enumerate(SOURCES) if doc_source == source),
            key=shuffle_key,
        )
        offset = (
            xxhash.xxh64_intdigest(source.encode(), seed_hash) if source else seed_hash
        ) % 2**20
        positions += [
            ((rank + offset / 2**20) / len(ids), n) for rank, n in enumerate(ids)
        ]
    docs = corpus.documents(
        spark, ((n, "text", source) for n, source in enumerate(SOURCES))
    )
    sharded_rows = collect_sorted_tuples(
        assign_shards(docs, shards=7), "shard", "slot", "doc_id"
    )
    assert [doc_id for *_, doc_id in sharded_rows] == [
        doc_id for _, doc_id in sorted(positions)
    ]
