import json
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline import runtime
from creaseline.ingest import bronze, matches
from creaseline.operators import keyed
from creaseline.runtime import create_local_df
from creaseline.sources import layout
from creaseline.sources.lake import Lake
from tests import builders as make
from tests.support import physical_plan, collect_sorted_tuples

SCHEMA = "key string, version int"


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, SCHEMA).coalesce(1)


def reopen_lake(lake: Lake) -> Lake:
    return Lake(lake.spark, lake.root)


def rows_scanned(executed_df: DataFrame) -> int:
    scan = executed_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_tables_and_marks_are_committed_atomically(lake, rows):
    with lake.transaction() as txn:
        assert txn.replace("silver.one", rows(("a", 1), ("b", 1))).count() == 2
        assert txn.replace("silver.empty", rows()).isEmpty()
        txn.set_mark("batch", 0)
        assert txn.read("silver.one").count() == 2
        assert lake.tables() == reopen_lake(lake).tables() == []
    assert reopen_lake(lake).tables() == ["silver.empty", "silver.one"]
    assert reopen_lake(lake).mark("batch") == 0
    assert reopen_lake(lake).read("silver.empty").columns == ["key", "version"]


def test_failed_transaction_is_rolled_back(lake, rows):
    lake.replace_together({"silver.one": rows(("a", 1))})
    with pytest.raises(ZeroDivisionError), lake.transaction() as txn:
        txn.replace_together({"silver.one": rows(("a", 2)), "silver.two": rows()})
        raise ZeroDivisionError
    assert lake.tables() == reopen_lake(lake).tables() == ["silver.one"]
    assert collect_sorted_tuples(reopen_lake(lake).read("silver.one")) == [("a", 1)]


def test_concurrent_write_is_rejected(lake, rows):
    concurrent_writer = reopen_lake(lake)
    lake.replace_together({"silver.one": rows(("a", 1))})
    with pytest.raises(FileExistsError):
        concurrent_writer.replace_together({"silver.one": rows(("b", 1))})
    assert collect_sorted_tuples(reopen_lake(lake).read("silver.one")) == [("a", 1)]


def test_upsert_rewrites_only_touched_files(lake, rows):
    lake.replace_together({"silver.one": rows(("a", 1), ("b", 1))})
    untouched_files = set(lake.read("silver.one").inputFiles())
    with lake.transaction() as txn:
        txn.append("silver.one", rows(("c", 1), ("d", 1)))
        before_df = txn.read("silver.one")
        assert (
            txn.upsert("silver.one", rows(("c", None), ("e", 0)), ["key"]).count() == 2
        )
    after_df = lake.read("silver.one")
    assert collect_sorted_tuples(after_df) == [
        ("a", 1),
        ("b", 1),
        ("c", None),
        ("d", 1),
        ("e", 0),
    ]
    assert set(before_df.inputFiles()) & set(after_df.inputFiles()) == untouched_files
    assert before_df.count() == 4


def test_versioned_upsert_ignores_stale_and_duplicate_rows(lake, rows):
    with lake.transaction() as txn:
        batches = [
            rows(("a", 2), ("b", 2)),
            rows(("a", 1), ("b", 3)),
            rows(("a", 1), ("b", 3)),
        ]
        upserted_dfs = [
            txn.upsert("silver.one", b, ["key"], version=["version"]) for b in batches
        ]
    assert [df.count() for df in upserted_dfs] == [2, 1, 0]
    assert collect_sorted_tuples(lake.read("silver.one")) == [("a", 2), ("b", 3)]


def test_upsert_deletes_replaced_keys_missing_from_batch(lake, rows):
    with lake.transaction() as txn:
        txn.replace("silver.one", rows(("a", 1), ("a", 2), ("b", 1), ("c", 1)))
        txn.upsert(
            "silver.one", rows(("a", 9)), ["key"], replaces=rows(("a", 0), ("b", 0))
        )
    assert collect_sorted_tuples(lake.read("silver.one")) == [("a", 9), ("c", 1)]


def test_upsert_does_not_modify_external_files(lake, rows, tmp_path):
    source_dir = tmp_path / "stored"
    rows(("a", 1), ("b", 1)).write.parquet(str(source_dir))
    original_contents = {path: path.read_bytes() for path in Path(source_dir).iterdir()}
    with lake.transaction() as txn:
        txn.adopt("silver.one", str(source_dir), rows().schema)
        txn.upsert("silver.one", rows(("a", 2)), ["key"])
    assert collect_sorted_tuples(lake.read("silver.one")) == [("a", 2), ("b", 1)]
    assert {
        path: path.read_bytes() for path in Path(source_dir).iterdir()
    } == original_contents


def test_compaction_preserves_rows(lake, rows):
    with lake.transaction() as txn:
        for key in "abc":
            txn.append("silver.one", rows((key, 1)))
    lake.compact("silver.one")
    assert collect_sorted_tuples(lake.read("silver.one")) == [
        ("a", 1),
        ("b", 1),
        ("c", 1),
    ]
    assert len(lake.read("silver.one").inputFiles()) == 1


def test_sql_resolves_tables_by_layer_and_name(lake, rows):
    tables = {"bronze.items": rows(("a", 1)), "silver.items": rows(("b", 2))}
    lake.replace_together(tables | {"gold.totals": rows(("c", 3))})
    query = """
        WITH both_layers AS (SELECT * FROM bronze_items UNION ALL SELECT * FROM Silver_Items)
        SELECT key || '{}', (SELECT max(version) FROM totals) FROM both_layers ORDER BY key DESC;
    """
    assert [tuple(row) for row in lake.sql(query).collect()] == [("b{}", 3), ("a{}", 3)]
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        lake.sql("SELECT * FROM items")


def test_narrow_key_range_update_rewrites_few_files(
    spark, lake, configure, many_partitions
):
    def load_batch(match_ids: range, runs: int) -> set[str]:
        document = make.match_document(
            make.innings("A", make.ball(runs), make.ball(runs))
        )
        files = [
            make.match_file(f"{match_id}.json", runs, document)
            for match_id in match_ids
        ]
        validated_df = bronze.validate_files(make.table(spark, "match_files", files))
        matches.load_matches(lake, bronze.get_latest_documents(validated_df))
        return set(lake.read(matches.DELIVERIES).inputFiles())

    configure("spark.sql.shuffle.partitions", "32")
    files_before = load_batch(range(1000, 1640), 1)
    files_after = load_batch(range(1300, 1320), 4)
    assert len(files_before) == 32 and len(files_before - files_after) <= 3
    assert collect_sorted_tuples(
        lake.read(matches.DELIVERIES).groupBy("runs_total").count()
    ) == [
        (1, 1240),
        (4, 40),
    ]


def test_commit_references_earlier_commit_for_unchanged_tables(lake, rows):
    lake.replace_together({"silver.one": rows(("a", 1)), "silver.two": rows()})
    for version in (1, 2):
        reopen_lake(lake).replace_together({"silver.two": rows(("b", version))})
    latest_commit = json.loads(
        max(Path(lake.root, "commits").glob("*.json")).read_text()
    )
    assert latest_commit["tables"]["silver.one"] == 1
    assert collect_sorted_tuples(
        reopen_lake(lake).sql("TABLE one UNION TABLE two")
    ) == [("a", 1), ("b", 2)]


def test_filter_prunes_partitions(lake, rows):
    values = [(None, 1), ("", 1), ("a", 1), ("é/ %+=", 1)]
    with lake.transaction() as txn:
        txn.replace("bronze.log", rows(("a", 0)))
        for batch_df in (rows(), rows(*values), rows(("a", 2))):
            txn.append("bronze.log", batch_df, partition_by="key")
    for _ in range(2):
        log_df = reopen_lake(lake).read("bronze.log")
        assert collect_sorted_tuples(log_df) == [
            *values[:2],
            ("a", 0),
            ("a", 1),
            ("a", 2),
            values[3],
        ]
        assert "PartitionFilters" in physical_plan(log_df.filter("key = 'a'"))
        assert log_df.filter("key = 'a'").count() == 3
        lake.compact("bronze.log")


@pytest.fixture
def ranged(spark, lake, configure, many_partitions):
    """Write 16,000 keys to 16 files and provide an upsert helper that returns rewritten files."""

    def make_batch(condition: str, version: int):
        ids_df = spark.range(10_000, 30_000).filter(condition)
        return ids_df.selectExpr("string(id) AS key", f"{version} AS version")

    def upsert(condition: str, version: int) -> set[str]:
        files_before = layout.get_input_files(lake.read("silver.one"))
        with lake.transaction() as txn:
            txn.upsert("silver.one", make_batch(condition, version), ["key"])
        return files_before - layout.get_input_files(lake.read("silver.one"))

    configure("spark.sql.shuffle.partitions", "16")
    with lake.transaction() as txn:
        txn.replace("silver.one", make_batch("id < 26000", 0), ["key"])
    return upsert


def test_non_broadcast_upsert_preserves_range_partitioning(
    spark, lake, ranged, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", -1)
    assert len(ranged("id % 100 = 0", 1)) == 16
    rewritten = ranged("id BETWEEN 17301 AND 17340", 2)
    assert (
        1 <= len(rewritten) <= 2 and spark.read.parquet(*rewritten).count() < 16_000 / 5
    )
    assert collect_sorted_tuples(
        lake.read("silver.one").groupBy("version").count()
    ) == [
        (0, 15_800),
        (1, 200),
        (2, 40),
    ]


@pytest.mark.parametrize("max_cells", [keyed.MAX_CELLS, 100])
def test_range_filter_skips_files_between_existing_and_new_keys(
    spark, lake, ranged, monkeypatch, max_cells
):
    monkeypatch.setattr(keyed, "MAX_CELLS", max_cells)
    batch_df = (
        spark.range(29_000)
        .filter("id = 10007 OR id >= 26000")
        .selectExpr("string(id) AS key")
    )
    filtered_df = lake.read("silver.one").filter(
        keyed.KeySet.of(batch_df, ["key"]).in_range
    )
    assert [row.key for row in filtered_df.collect()] == ["10007"]
    assert rows_scanned(filtered_df) < 16_000 / 8


def test_bloom_filter_skips_files_for_scattered_new_keys(
    spark, lake, ranged, monkeypatch
):
    def count_scanned_rows() -> int:
        batch_df = spark.range(10_007, 26_000, 160).selectExpr(
            "id || if(id = 10007, '', 'b') AS key"
        )
        filtered_df = lake.read("silver.one").filter(
            keyed.KeySet.of(batch_df, ["key"]).in_range
        )
        assert [row.key for row in filtered_df.collect()] == ["10007"]
        return rows_scanned(filtered_df)

    assert count_scanned_rows() < 16_000 / 8
    ranged("id % 100 = 0", 1)
    assert count_scanned_rows() < 16_000 / 8
    monkeypatch.setattr(layout, "_bloom_filter", lambda column: {})
    lake.compact("silver.one")
    assert count_scanned_rows() > 16_000 / 2


@pytest.mark.parametrize(
    "key", ["id - 90", "timestamp_seconds(id * id)", "repeat('é', int(id))"]
)
def test_key_ranges_cover_all_keys_across_data_types(spark, monkeypatch, key):
    monkeypatch.setattr(keyed, "MAX_CELLS", 30)
    target_df = spark.range(200).selectExpr("id", f"if(id = 3, NULL, {key}) AS key")
    matched_df = keyed.filter_by_batch_keys(
        target_df, target_df.filter("id % 3 = 0"), ["key"]
    )
    assert collect_sorted_tuples(matched_df, "id") == [
        (i,) for i in range(0, 200, 3) if i != 3
    ]


def test_rewrites_all_files_when_touched_file_limit_is_exceeded(
    lake, ranged, monkeypatch
):
    monkeypatch.setattr(layout, "MAX_TOUCHED_FILES", 2)
    assert len(ranged("id IN (10001, 15001, 25001)", 1)) == 16
    with lake.transaction() as txn:
        txn.remove("silver.one", F.nullif("version", F.lit(1)) == 0)
    assert collect_sorted_tuples(lake.read("silver.one")) == [
        ("10001", 1),
        ("15001", 1),
        ("25001", 1),
    ]


def test_scattered_updates_do_not_shuffle_unchanged_deliveries(
    spark, lake, sorted_balls
):
    balls = [make.delivery_row(str(i // 2), number=i % 2) for i in range(200)]
    lake.replace_together(
        {matches.DELIVERIES: make.table(spark, "silver_deliveries", balls)}
    )
    document = make.match_document(make.innings("A", make.ball(6)))
    files = [
        make.match_file(f"{match_id}.json", 1, document)
        for match_id in range(0, 100, 5)
    ]
    bronze.load_bronze(lake, make.table(spark, "match_files", files))
    matches.load_unparsed_matches(lake)
    assert sorted_balls == [20]
    deliveries_df = lake.read(matches.DELIVERIES)
    assert collect_sorted_tuples(deliveries_df.groupBy("runs_total").count()) == [
        (1, 160),
        (6, 20),
    ]
