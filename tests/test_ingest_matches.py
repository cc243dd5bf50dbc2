import io
import json
import zipfile

import pytest

from creaseline import runtime
from creaseline.ingest import bronze, folders, matches, queries
from creaseline.sources.lake import Lake, Transaction
from creaseline.statements import build_sql_statement
from tests import builders as make
from tests.odd_tables import BREAKING_CHANGES, FULL_DOCUMENT, HARMLESS_CHANGES
from tests.support import (
    physical_plan,
    records,
    run_duckdb_sql,
    collect_sorted_tuples,
)


def documents(spark, contents: dict, hours: int = 1):
    files = [
        make.match_file(f"{name}.json", hours, content)
        for name, content in contents.items()
    ]
    return bronze.get_latest_documents(
        bronze.validate_files(make.table(spark, "match_files", files))
    )


def test_load_bronze_upserts_by_match_id(spark, lake):
    def make_files_df(*rows):
        return make.table(spark, "match_files", [make.match_file(*row) for row in rows])

    bronze.load_bronze(
        lake, make_files_df(("1.json", 1, "1"), ("2.json", 1, "2"), ("3.json", 1, "3"))
    )
    updates_df = make_files_df(("1.json", 2, "10"), ("2.json", 2, "{"))
    tied_df = make_files_df(("1.json", 2, "11"), ("4.json", 0, "4"))
    assert bronze.load_bronze(lake, updates_df, tied_df) == {
        "loaded": 2,
        "malformed": 1,
    }
    assert bronze.load_bronze(lake, updates_df, tied_df) == {
        "loaded": 0,
        "malformed": 1,
    }
    stored = collect_sorted_tuples(
        lake.read(bronze.BRONZE_MATCHES), "match_id", "raw_content"
    )
    assert stored == [("1", "10"), ("2", "2"), ("3", "3"), ("4", "4")]
    assert collect_sorted_tuples(lake.read(bronze.MALFORMED_FILES), "file_name") == [
        ("2.json",)
    ]


def test_schema_violation_at_any_depth_rejects_document(spark, lake):
    changes = {f"{path}={value}": (path, value) for path, value in BREAKING_CHANGES}
    invalid_ids = set(changes)
    changes |= {f"{path}={value}": (path, value) for path, value in HARMLESS_CHANGES}
    contents = {
        name: make.changed(FULL_DOCUMENT, *change) for name, change in changes.items()
    }
    results = records(matches.validate_documents(lake, documents(spark, contents)))

    assert len(results) == len(BREAKING_CHANGES) + len(HARMLESS_CHANGES)
    assert {row["match_id"] for row in results if not row["is_valid"]} == invalid_ids
    reasons = dict(
        collect_sorted_tuples(
            lake.read(matches.REJECTED_DOCUMENTS), "match_id", "reason"
        )
    )
    assert reasons == {
        row["match_id"]: row["reason"] for row in results if row["reason"]
    }
    assert reasons["info.venue=7"] == "$.info.venue is not text"
    assert reasons["innings.1.overs.0.deliveries.0.bowler=None"] == (
        "$.innings[].overs[].deliveries[].bowler is missing"
    )


def test_validation_accepts_exactly_the_flattened_documents(spark, any_data_dir):
    bronze_ids, valid_ids = (
        run_duckdb_sql(any_data_dir, build_sql_statement(name))["match_id"].to_pylist()
        for name in ("bronze_match_load", "match_flatten")
    )
    results = collect_sorted_tuples(
        queries.match_validate(spark, any_data_dir), "match_id", "is_valid"
    )
    assert results == sorted(
        (match_id, match_id in valid_ids) for match_id in bronze_ids
    )


def test_deliveries_are_numbered_by_position(spark):
    parsed_df = matches.parse_matches(documents(spark, {"1": FULL_DOCUMENT}))
    columns = [
        "innings",
        "ball_in_over",
        "bowling_team",
        "batter",
        "extras_type",
        "player_out",
    ]
    assert collect_sorted_tuples(matches.build_delivery_rows(parsed_df), *columns) == [
        (1, 1, "B", "Ana", None, None),
        (1, 2, "B", "Ana", "byes", None),
        (1, 3, "B", "Ana", None, "Ana"),
        (3, 1, "A", "7", None, None),
    ]
    (row,) = records(matches.build_match_rows(parsed_df))
    assert len(row) == 16
    assert row["officials"] == (
        '{"umpires":["Cy"],"tv_umpires":[],"reserve_umpires":[],"match_referees":["Zoë \\"Z\\""]}'
    )


def test_documents_are_parsed_once_regardless_of_filters(spark, small_data_dir):
    plan = physical_plan(queries.deliveries_explode(spark, small_data_dir))
    assert plan.count("(columnNameOfCorruptRecord,") == 1


def test_dry_run_limit_uses_lexicographic_id_order(spark):
    bronze_df = documents(
        spark, {"999": FULL_DOCUMENT, "1000": {}, "1001": FULL_DOCUMENT}
    )
    assert collect_sorted_tuples(matches.dry_run_parse(bronze_df, 2)) == [
        ("1000", 1, False, 0),
        ("1001", 2, True, 4),
    ]
    assert matches.dry_run_parse(bronze_df, 0).count() == 3


@pytest.fixture
def loaded(spark, lake):
    two_delivery_document = make.match_document(
        make.innings("A", make.ball(), make.ball()), venue="X"
    )
    matches.load_matches(
        lake, documents(spark, dict.fromkeys("1234", two_delivery_document))
    )
    return lake


def silver(lake: Lake) -> list[tuple]:
    lake = Lake(lake.spark, lake.root)
    totals_df = matches.with_delivery_totals(
        lake.read(matches.MATCHES), lake.read(matches.DELIVERIES)
    )
    return collect_sorted_tuples(totals_df, "match_id", "venue", "deliveries", "runs")


def test_corrections_replace_match_and_all_its_deliveries(spark, loaded):
    six_run_document = make.match_document(make.innings("A", make.ball(6)))
    corrections_df = documents(
        spark,
        {
            "1": six_run_document,
            "2": make.match_document(),
            "3": {},
            "5": six_run_document,
        },
        hours=0,
    )
    for _ in range(2):
        report = matches.load_matches(
            loaded, corrections_df, parsed_at=make.timestamp_at(9)
        )
        assert report == {"errors": 1, "matches": 3, "deliveries": 2}
        assert silver(loaded) == [
            ("1", None, 1, 6),
            ("2", None, 0, 0),
            ("3", "X", 2, 2),
            ("4", "X", 2, 2),
            ("5", None, 1, 6),
        ]
    rejected_df = loaded.read(matches.REJECTED_DOCUMENTS)
    assert collect_sorted_tuples(rejected_df, "match_id", "raw_content") == [
        ("3", "{}")
    ]
    assert ("5", make.timestamp_at(9)) in collect_sorted_tuples(
        loaded.read(matches.MATCHES), "match_id", "parsed_at"
    )


def test_matches_and_deliveries_are_committed_atomically(spark, loaded, monkeypatch):
    original_upsert = Transaction.upsert
    before = silver(loaded)

    def failing_upsert(self, name, *args, **kwargs):
        if name == matches.DELIVERIES:
            raise OSError("disk full")
        return original_upsert(self, name, *args, **kwargs)

    monkeypatch.setattr(Transaction, "upsert", failing_upsert)
    with pytest.raises(OSError, match="disk full"):
        matches.load_matches(loaded, documents(spark, {"1": make.match_document()}))
    assert silver(loaded) == before


def test_only_new_documents_are_parsed(spark, lake):
    def ingest_file(name, hours, venue):
        file = make.match_file(name, hours, make.match_document(venue=venue))
        bronze.load_bronze(lake, make.table(spark, "match_files", [file]))

    ingest_file("1.json", 1, "X")
    assert matches.load_unparsed_matches(lake)["matches"] == 1
    ingest_file("1.json", 0, "Stale")
    ingest_file("2.json", 1, "Old")
    ingest_file("2.json", 2, "New")
    assert matches.load_unparsed_matches(lake)["matches"] == 1
    assert silver(lake) == [("1", "X", 0, 0), ("2", "New", 0, 0)]


def test_folder_ingest_avoids_caching_and_second_shuffle(
    lake, tmp_path, cached_columns, monkeypatch
):
    def latest_per_key_spy(df, *args):
        dedup_input_counts.append(df.count())
        return latest_per_key(df, *args)

    dedup_input_counts = []
    latest_per_key = matches.latest_per_key
    monkeypatch.setattr(matches, "latest_per_key", latest_per_key_spy)
    (tmp_path / "1.json").write_text(json.dumps(FULL_DOCUMENT))
    (tmp_path / "2.json").touch()
    report_df = folders.ingest_match_folder(lake, str(tmp_path))
    assert collect_sorted_tuples(report_df, "status", "deliveries") == [
        ("malformed", 0),
        ("parsed", 4),
    ]
    assert dedup_input_counts == [0] and not cached_columns & {
        "raw_content",
        "innings_list",
    }


def test_delivery_load_parallelism_scales_with_data_size(
    spark, lake, cached_columns, monkeypatch
):
    monkeypatch.setattr(runtime, "TASK_BYTES", 10_000)
    document = make.match_document(make.innings("A", *[make.ball()] * 6))
    matches.load_matches(lake, documents(spark, dict.fromkeys(range(100), document)))
    deliveries_df = lake.read(matches.DELIVERIES)
    assert deliveries_df.count() == 600 and len(deliveries_df.inputFiles()) > 12
    assert not cached_columns & {"innings_list", "batter"}


def test_get_latest_documents_does_not_shuffle_raw_content(spark):
    def make_files_df(*rows: tuple):
        return make.table(spark, "match_files", [make.match_file(*row) for row in rows])

    # Synthetic test data: one document is deliberately truncated.
    first_df = make_files_df(
        ("1.json", 1, [1]), *[("1.json", 2, [2])] * 2, ("1.json", 3, "[3")
    )
    second_df = make_files_df(("1.json", 2, [4]), ("2.json", 1, [5]))
    latest_df = bronze.get_latest_documents(bronze.validate_files(first_df, second_df))
    assert "hashpartitioning" not in physical_plan(latest_df)
    assert collect_sorted_tuples(latest_df, "match_id", "raw_content") == [
        ("1", "[2]"),
        ("2", "[5]"),
    ]


def test_rejected_document_quarantine_parallelism_scales_with_data_size(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(runtime, "TASK_BYTES", 5_000)
    invalid_df = documents(spark, dict.fromkeys(range(100), {"notes": "x" * 1_000}))
    assert matches.load_matches(lake, invalid_df)["errors"] == 100
    assert len(lake.read(matches.REJECTED_DOCUMENTS).inputFiles()) >= 20


def test_bronze_load_parallelism_scales_with_data_size(
    spark, lake, cached_columns, monkeypatch
):
    monkeypatch.setattr(runtime, "TASK_BYTES", 5_000)
    files = [
        make.match_file(f"{n % 100}.json", n, {"notes": "x" * 1_000})
        for n in range(150)
    ]
    assert (
        bronze.load_bronze(lake, make.table(spark, "match_files", files))["loaded"]
        == 100
    )
    bronze_df = lake.read(bronze.BRONZE_MATCHES)
    assert collect_sorted_tuples(bronze_df, "ingested_at") == [
        (make.timestamp_at(n),) for n in range(50, 150)
    ]
    assert len(bronze_df.inputFiles()) >= 20 and "raw_content" not in cached_columns


def test_malformed_file_quarantine_parallelism_scales_with_data_size(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(runtime, "TASK_BYTES", 5_000)
    # Synthetic test data: deliberately truncated JSON.
    payloads = [(f"{n}.json", '{"notes": "' + "x" * 1_000) for n in range(100)] + [
        ("0.json", "")
    ]
    files = [make.match_file(name, 1, text) for name, text in payloads * 2]
    report = bronze.load_bronze(lake, make.table(spark, "match_files", files))
    assert report == {"loaded": 0, "malformed": 101}
    quarantined_df = lake.read(bronze.MALFORMED_FILES)
    assert collect_sorted_tuples(quarantined_df, "file_name", "raw_content") == sorted(
        payloads
    )
    assert len(quarantined_df.inputFiles()) >= 20
