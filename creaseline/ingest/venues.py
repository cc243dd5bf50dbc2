"""Load logged page summaries into the silver venue table, along with the venue aliases."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions.text import extract_url_title
from creaseline.functions.times import timestamp_literal
from creaseline.ingest.responses import (
    RECENCY_COLUMNS,
    get_rejected_responses,
    get_usable_responses,
)
from creaseline.operators.documents import parse_documents
from creaseline.operators.keyed import latest_per_key, filter_by_batch_keys
from creaseline.runtime import cached, run_writes_concurrently
from creaseline.sources.lake import Lake, Transaction

log = logging.getLogger(__name__)

VENUES = "silver.venues"
VENUE_ALIASES = "silver.venue_aliases"
REJECTED_SUMMARIES = "quarantine.venue_summaries"
ORPHAN_ALIASES = "quarantine.orphan_aliases"

# The latest summary per URL, valid or not. The venue table is derived from these.
VENUE_SUMMARIES = "bronze.venue_summaries"

VENUE_SOURCE = "venue_pages"

# The subset of page summary fields to parse.
SUMMARY_SCHEMA = """
    title string NOT NULL,
    description string,
    extract string,
    coordinates struct<lat double NOT NULL, lon double NOT NULL>,
    content_urls struct<desktop struct<page string NOT NULL> NOT NULL>
"""


def get_latest_summaries(responses: DataFrame, source: str = VENUE_SOURCE) -> DataFrame:
    """Parse the latest usable response per URL, with a rejection `reason` if it is invalid.

    Deduplication runs before validation, so an invalid summary never falls back to an older one.
    """
    usable = get_usable_responses(responses, source)
    latest = latest_per_key(usable, ["url"], RECENCY_COLUMNS)
    return parse_documents(latest, "response_body", SUMMARY_SCHEMA).select(
        extract_url_title(F.col("url")).alias("page_title"),
        F.col("document.title").alias("display_title"),
        "document.description",
        "document.extract",
        F.col("document.coordinates.lat").alias("latitude"),
        F.col("document.coordinates.lon").alias("longitude"),
        F.col("document.content_urls.desktop.page").alias("page_url"),
        "content_sha256",
        *RECENCY_COLUMNS,
        "url",
        "reason",
    )


def build_venue_rows(summaries: DataFrame) -> DataFrame:
    """Deduplicate valid summaries by page title, keeping the URL that sorts last across hosts."""
    deduplicated = latest_per_key(
        summaries.filter("reason IS NULL"), ["page_title"], ["url"]
    )
    return deduplicated.drop("url", "fetched_at", "capture_id", "reason")


def build_alias_rows(entries: DataFrame) -> DataFrame:
    """Return the last entry for each venue alias."""
    non_null_entries = entries.filter("venue_alias IS NOT NULL")
    return latest_per_key(non_null_entries, ["venue_alias"], ["entry_id"]).drop(
        "entry_id"
    )


def get_page_status(entries: DataFrame, summaries: DataFrame) -> DataFrame:
    """Label each title in the alias list as 'loaded', 'invalid' or 'missing' for the fetcher."""
    titles = entries.dropna().groupBy("page_title").agg(F.count("*").alias("entries"))
    fetched = summaries.groupBy("page_title").agg(
        F.when(F.bool_or(F.isnull("reason")), "loaded")
        .otherwise("invalid")
        .alias("status"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return titles.join(fetched, "page_title", "left").fillna({"status": "missing"})


def load_venues(
    lake: Lake, responses: DataFrame, parsed_at: datetime | None = None
) -> dict[str, int]:
    """Upsert the latest summaries into the venue table and return `venues` and `errors` counts."""
    with cached(get_latest_summaries(responses)) as summaries:
        return _write_venues(lake, summaries, parsed_at)


def update_venues_incrementally(lake: Lake, responses: DataFrame) -> dict[str, int]:
    """Update the venue table from new `responses`, which may arrive out of order.

    A newer invalid summary deletes the venue row loaded from its URL, and another host's summary
    of the same page may then replace it. Returns the same counts as `load_venues`.
    """
    with lake.transaction() as txn, _merge_affected_summaries(
        txn, responses
    ) as summaries:
        return _write_venues(txn, summaries, None, withdrawn=summaries)


@contextmanager
def _merge_affected_summaries(
    pending: Transaction, responses: DataFrame
) -> Iterator[DataFrame]:
    """Merge `responses` into `VENUE_SUMMARIES` and yield all summaries for the affected pages."""
    is_initial_load = not pending.has(VENUE_SUMMARIES)
    with cached(get_latest_summaries(responses)) as incoming:
        pending.upsert(VENUE_SUMMARIES, incoming, ["url"], version=RECENCY_COLUMNS)
        stored = pending.read(VENUE_SUMMARIES)
        yield (
            stored
            if is_initial_load
            else filter_by_batch_keys(stored, incoming, ["page_title"])
        )


def load_venues_with_aliases(
    lake: Lake,
    responses: DataFrame,
    entries: DataFrame,
    *,
    allow_orphans: bool = False,
    parsed_at: datetime | None = None,
) -> int:
    """Publish venues and their aliases in one transaction, and return the orphan entry count.

    `responses` may be the full log or an incremental batch. An orphan is an entry whose title
    matches neither a new nor a stored venue. Orphans are always quarantined. Unless
    `allow_orphans` is set, any orphan leaves both silver tables unchanged.
    """
    with lake.transaction() as txn, _merge_affected_summaries(
        txn, responses
    ) as summaries:
        titles = summaries.filter("reason IS NULL").select("page_title")
        if lake.has(VENUES):
            titles = titles.union(lake.read(VENUES).select("page_title"))
        unmatched = entries.filter("venue_alias IS NOT NULL").join(
            titles, "page_title", "anti"
        )
        orphan_count = txn.replace(ORPHAN_ALIASES, unmatched).count()
        if orphan_count:
            log.warning(
                "%d venue aliases have no page; see %s", orphan_count, ORPHAN_ALIASES
            )
        if allow_orphans or not orphan_count:
            _write_venues(txn, summaries, parsed_at)
            txn.upsert(VENUE_ALIASES, build_alias_rows(entries), ["venue_alias"])
    return orphan_count


def _write_venues(
    lake: Lake,
    summaries: DataFrame,
    parsed_at: datetime | None,
    withdrawn: DataFrame | None = None,
) -> dict[str, int]:
    venues = build_venue_rows(summaries).withColumn(
        "parsed_at", timestamp_literal(parsed_at)
    )
    rejected = get_rejected_responses(summaries)
    with lake.transaction() as txn:
        writes = {
            "venues": lambda: txn.upsert(
                VENUES, venues, ["page_title"], replaces=withdrawn
            ),
            "errors": lambda: txn.upsert(REJECTED_SUMMARIES, rejected, ["response_id"]),
        }
        report = run_writes_concurrently(lake.spark, writes)
    log.info("loaded venues: %s", report)
    return report
