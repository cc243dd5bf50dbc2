"""Build the silver fixture table and fixture status history from logged fixture pages."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.text import extract_after_last_comma, contains_any
from creaseline.functions.times import parse_iso_timestamp, timestamp_literal
from creaseline.ingest.responses import (
    RECENCY_COLUMNS,
    get_rejected_responses,
    get_usable_responses,
)
from creaseline.operators.documents import parse_documents
from creaseline.operators.keyed import latest_per_key
from creaseline.operators.ordered import build_value_history
from creaseline.runtime import cached, run_concurrently, repartition_across_cores
from creaseline.sources.lake import Lake

log = logging.getLogger(__name__)

FIXTURES = "silver.fixtures"
REJECTED_PAGES = "quarantine.fixture_pages"

FIXTURE_SOURCE = "fixture_feed"

# Lineage-only columns of the fixture table, excluding the response ID.
LINEAGE_COLUMNS = ("fetched_at", "capture_id", "content_sha256", "parsed_at")

# Name substrings that identify league fixtures. The abbreviation's trailing space is intentional.
LEAGUE_MARKERS = ("veldmar crown league", "vcl ")

# Schema of the fields read from a fixture page.
PAGE_SCHEMA = """
    status string NOT NULL,
    data array<struct<
        id string NOT NULL,
        name string NOT NULL,
        date string NOT NULL,
        dateTimeGMT string,
        venue string,
        status string,
        matchType string,
        teams array<string>,
        matchStarted boolean,
        matchEnded boolean,
        series_id string
    >>
"""


def parse_pages(responses: DataFrame, source: str = FIXTURE_SOURCE) -> DataFrame:
    """Parse each usable page into a row with its `elements` or a page-level rejection `reason`."""
    pages = repartition_across_cores(
        get_usable_responses(responses, source), "raw_response_id"
    )
    return parse_documents(pages, "response_body", PAGE_SCHEMA).select(
        *RECENCY_COLUMNS,
        "url",
        "content_sha256",
        "reason",
        F.when(F.col("reason").isNull(), F.col("document.data")).alias("elements"),
    )


def _explode_fixture_snapshots(pages: DataFrame) -> DataFrame:
    exploded = pages.select("*", F.posexplode("elements").alias("position", "element"))
    columns = [*RECENCY_COLUMNS, "content_sha256", "position", "element.*"]
    return exploded.select(*columns).withColumnRenamed("id", "fixture_id")


def build_fixture_rows(
    pages: DataFrame, league_markers: Sequence[str] = LEAGUE_MARKERS
) -> DataFrame:
    """Return the latest snapshot of each fixture, with lineage columns from its source page."""
    name = F.col("name")
    return latest_per_key(
        _explode_fixture_snapshots(pages),
        ["fixture_id"],
        [*RECENCY_COLUMNS, "position"],
    ).select(
        "fixture_id",
        name.alias("match_name"),
        F.col("matchType").alias("match_type"),
        "status",
        "venue",
        F.coalesce(
            parse_iso_timestamp(F.col("dateTimeGMT")),
            parse_iso_timestamp(F.col("date")),
        ).alias("match_date"),
        extract_after_last_comma(name).alias("series_name"),
        F.get("teams", 0).alias("team_1"),
        F.get("teams", 1).alias("team_2"),
        contains_any(name, league_markers).alias("is_league"),
        "raw_response_id",
        "fetched_at",
        "capture_id",
        "content_sha256",
    )


def compute_page_counts(
    pages: DataFrame, league_markers: Sequence[str] = LEAGUE_MARKERS
) -> DataFrame:
    """Return one row counting valid pages' `elements` and `league_elements`, and page `errors`."""

    def count_elements(elements: Column) -> Column:
        return F.coalesce(F.sum(F.array_size(elements)), F.lit(0))

    league_match_names = F.filter(
        "elements.name", lambda name: contains_any(name, league_markers)
    )
    return pages.agg(
        count_elements(F.col("elements")).alias("elements"),
        count_elements(league_match_names).alias("league_elements"),
        F.count("reason").alias("errors"),
    )


def load_fixtures(
    lake: Lake,
    responses: DataFrame,
    league_markers: Sequence[str] = LEAGUE_MARKERS,
    parsed_at: datetime | None = None,
) -> dict[str, int]:
    """Upsert fixtures from `responses`, which may be the full response log or any subset.

    A stored fixture is only updated by a newer page. Returns the counts from `compute_page_counts`.
    """
    with cached(parse_pages(responses)) as pages, lake.transaction() as txn:
        counts = compute_page_counts(pages, league_markers).first().asDict()
        fixtures = build_fixture_rows(pages, league_markers).withColumn(
            "parsed_at", timestamp_literal(parsed_at)
        )
        run_concurrently(
            lake.spark,
            [
                lambda: txn.upsert(
                    FIXTURES, fixtures, ["fixture_id"], version=RECENCY_COLUMNS
                ),
                lambda: txn.upsert(
                    REJECTED_PAGES, get_rejected_responses(pages), ["response_id"]
                ),
            ],
        )
    log.info("loaded fixtures: %s", counts)
    return counts


def build_status_history(pages: DataFrame) -> DataFrame:
    """Return one row per interval in which a fixture's status was unchanged (SCD Type 2)."""
    snapshot_keys = ["fixture_id", "fetched_at"]
    snapshots = latest_per_key(
        _explode_fixture_snapshots(pages), snapshot_keys, [*RECENCY_COLUMNS, "position"]
    )
    return build_value_history(snapshots, ["fixture_id"], "fetched_at", "status")
