"""Streaming versions of the ingest jobs.

Stored rows record their source version, so input can arrive out of order and no watermark is
needed. Late data is never dropped, and the tables converge to the same state as in the batch jobs.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from creaseline.ingest import bronze, fixtures, matches, responses, venues
from creaseline.runtime import run_concurrently, repartition_across_cores
from creaseline.sources.lake import Lake
from creaseline.streaming.sink import start_stream


def stream_match_files(
    lake: Lake, files: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Stream new and corrected match files into the bronze, matches and deliveries tables.

    Silver holds the latest valid version of each match, even if bronze has a newer invalid one.
    Otherwise the result would depend on micro-batch boundaries.
    """
    return start_stream(lake, "match_files", files, _ingest_files, interval)


def _ingest_files(lake: Lake, files: DataFrame) -> None:
    with bronze.stage_files(files) as staged_files:
        versions = bronze.document_versions(bronze.deduplicate_files(staged_files))
        versions = repartition_across_cores(versions, "match_id", "ingested_at")
        run_concurrently(
            lake.spark,
            [
                lambda: bronze.load_staged_files(lake, staged_files),
                lambda: matches.load_matches(lake, versions, newest_wins=True),
            ],
        )


def stream_captures(
    lake: Lake, captures: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each captured response to the response log exactly once."""
    return start_stream(lake, "captures", captures, responses.land_responses, interval)


def stream_fixtures(
    lake: Lake,
    logged: DataFrame,
    interval: str | None = None,
    league_markers: Sequence[str] = fixtures.LEAGUE_MARKERS,
) -> StreamingQuery:
    """Incrementally update the fixture table, reading only newly logged responses."""
    load_batch = partial(fixtures.load_fixtures, league_markers=league_markers)
    return start_stream(lake, "fixtures", logged, load_batch, interval)


def stream_venues(
    lake: Lake, logged: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the venue table as page summaries are logged.

    A newer invalid summary retracts the previous one from the same URL. The venue may then fall
    back to another host's summary of the same page.
    """
    return start_stream(
        lake, "venues", logged, venues.update_venues_incrementally, interval
    )
