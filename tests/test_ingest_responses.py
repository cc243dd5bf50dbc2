import re

import pytest

from creaseline.ingest import fixtures, queries, responses, venues
from creaseline.statements import build_sql_statement
from tests import brute_force
from tests import builders as make
from tests.support import (
    assert_same_records,
    records,
    run_duckdb_sql,
    collect_sorted_tuples,
)


def logged(spark, *rows):
    return make.table(spark, "http_responses", rows)


def entries(spark, *pairs):
    rows = [
        {"entry_id": n, "venue_alias": a, "page_title": t}
        for n, (a, t) in enumerate(pairs)
    ]
    return make.table(spark, "venue_aliases", rows)


def test_response_body_is_normalized_to_either_json_or_text(spark):
    # Synthetic test data: includes deliberately malformed response bodies.
    bodies = [b"{}", b" null\n", b"", b'{"a":', b"{} x"]
    bodies += [b'"caf\xe9"', b"\xff\xfe", b"\xef\xbb\xbf{}"]
    headers = [
        '{"content-type":"Application/JSON; v=1"}',
        '{"content-type":"text/html"}',
        "{}",
    ]
    captures = [make.capture(1, body, headers=h) for body in bodies for h in headers]
    normalized_df = responses.normalize_captures(
        make.table(spark, "http_captures", captures)
    )
    assert_same_records(
        records(normalized_df), brute_force.build_response_log(captures)
    )


@pytest.mark.parametrize(
    "ids", [(5, 6, 9), (-(2**62), 0, 2**62 + 1)], ids=["close", "sparse"]
)
def test_response_log_is_append_only_with_sequential_ids(spark, lake, ids):
    rows = [*map(make.capture, ids), make.capture(7, status_code=400)]
    captures_df = make.table(spark, "http_captures", rows)
    assert responses.land_responses(lake, captures_df) == {"landed": 3, "refused": 1}
    first_batch = collect_sorted_tuples(lake.read(responses.RESPONSES))
    responses.land_responses(lake, captures_df)
    responses.land_responses(lake, captures_df.filter("false"))

    log_rows = collect_sorted_tuples(lake.read(responses.RESPONSES))
    assert log_rows[:3] == first_batch
    assert [row[0] for row in log_rows] == [1, 2, 3, 4, 5, 6]
    assert [row[-1] for row in log_rows] == [*ids, *ids]
    counts = collect_sorted_tuples(
        lake.read(responses.LANDING_COUNTS), "source", "landed", "errors"
    )
    assert counts == [("notices", 3, 1)] * 2
    assert set(
        collect_sorted_tuples(lake.read(responses.REJECTED_CAPTURES), "log_url")
    ) == {("https://feed.example/v1",)}


def test_invalid_summary_does_not_fall_back_to_older_version(spark, lake):
    venues.load_venues(
        lake, logged(spark, make.venue_response(1, "a/Kept", 0, {"title": "K"}))
    )
    responses_df = logged(
        spark,
        make.venue_response(2, "a/Spoilt", 1, {"title": "Old"}),
        make.venue_response(
            3, "a/Spoilt", 1, {"title": "New", "coordinates": {"lat": 1}}
        ),
        make.venue_response(4, "a/Shared", 9, {"title": "From a"}),
        make.venue_response(5, "b/Shared", 1, {"title": "From b"}),
        make.venue_response(6, "b/Shared", 2, {"title": "Gone"}, status_code=304),
    )
    for _ in range(2):
        assert venues.load_venues(lake, responses_df) == {"venues": 1, "errors": 1}
    stored = collect_sorted_tuples(
        lake.read(venues.VENUES), "page_title", "display_title"
    )
    assert stored == [("Kept", "K"), ("Shared", "From b")]
    rejected = collect_sorted_tuples(
        lake.read(venues.REJECTED_SUMMARIES), "response_id", "reason"
    )
    assert rejected == [(3, "$.coordinates.lon is missing")]


def test_orphan_alias_blocks_publishing_venues_and_aliases(spark, lake):
    def read_published_tables():
        titles = collect_sorted_tuples(lake.read(venues.VENUES), "page_title")
        return titles, collect_sorted_tuples(lake.read(venues.VENUE_ALIASES))

    old_df, new_df = (
        logged(spark, make.venue_response(1, f"a/{t}", 0, {"title": t})) for t in "XY"
    )
    assert (
        venues.load_venues_with_aliases(lake, old_df, entries(spark, ("x", "X"))) == 0
    )
    overridden_orphan_df = entries(
        spark, ("y", "Nowhere"), ("y", "Y"), (None, "Ignored")
    )
    assert venues.load_venues_with_aliases(lake, new_df, overridden_orphan_df) == 1
    assert read_published_tables() == ([("X",)], [("x", "X")])
    assert collect_sorted_tuples(lake.read(venues.ORPHAN_ALIASES), "page_title") == [
        ("Nowhere",)
    ]

    assert (
        venues.load_venues_with_aliases(
            lake, new_df, entries(spark, ("y", "Y"), ("z", "X"))
        )
        == 0
    )
    assert read_published_tables() == (
        [("X",), ("Y",)],
        [("x", "X"), ("y", "Y"), ("z", "X")],
    )


def test_invalid_element_rejects_entire_page(spark, lake):
    initial_fixtures = [make.fixture("kept"), make.fixture("a", "Live", venue="X")]
    fixtures.load_fixtures(
        lake, logged(spark, make.fixture_response(1, 5, *initial_fixtures))
    )
    duplicate_fixtures = [
        make.fixture("a", "First"),
        make.fixture("a", "Last", name="Cup"),
    ]
    responses_df = logged(
        spark,
        make.fixture_response(2, 6, *duplicate_fixtures),
        make.fixture_response(3, 7, make.fixture("a", "Spoilt"), {"id": "b"}),
        make.fixture_response(4, 1, make.fixture("kept", "Stale")),
    )
    for _ in range(2):
        report = fixtures.load_fixtures(lake, responses_df)
        assert report == {"elements": 3, "league_elements": 2, "errors": 1}
    stored = collect_sorted_tuples(
        lake.read(fixtures.FIXTURES), "fixture_id", "status", "venue", "is_league"
    )
    assert stored == [("a", "Last", None, False), ("kept", None, None, True)]
    assert collect_sorted_tuples(
        lake.read(fixtures.REJECTED_PAGES), "response_id", "log_url", "reason"
    ) == [(3, "https://feed.example/v1", "$.data[].name is missing")]


def test_rejection_totals_match_error_counts(spark, any_data_dir):
    reasons_df = queries.rejection_reasons(spark, any_data_dir)
    totals = dict(collect_sorted_tuples(reasons_df.groupBy("input").sum("rejected")))
    counts = run_duckdb_sql(
        any_data_dir, build_sql_statement("ingest_counts")
    ).to_pylist()
    errors = {row["job"]: row["errors"] for row in counts}
    well_formed_count = run_duckdb_sql(
        any_data_dir, build_sql_statement("document_versions")
    ).num_rows
    input_files = run_duckdb_sql(
        any_data_dir, "SELECT DISTINCT * FROM match_files WHERE file_name LIKE '%.json'"
    )
    assert totals == {
        "match file": input_files.num_rows - well_formed_count,
        "match document": errors["matches"],
        "venue summary": errors["venues"],
        "fixture page": errors["fixtures"],
    }
