"""Streaming pipeline that logs captured responses and parses them into fixture and venue tables."""

import logging
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creaseline.ingest.fixtures import FIXTURES, LEAGUE_MARKERS, load_fixtures
from creaseline.ingest.responses import (
    RESPONSES,
    land_responses,
    consume_unparsed_responses,
)
from creaseline.ingest.venues import (
    VENUE_SUMMARIES,
    VENUES,
    update_venues_incrementally,
)
from creaseline.runtime import run_concurrently
from creaseline.sources.lake import Lake
from creaseline.streaming.sink import start_stream

log = logging.getLogger(__name__)


class ResponsePipeline:
    """Lands each micro-batch of captures, then parses the newly committed log entries.

    Landing commits its batch ID and parsing its log offset, each atomically with its tables, so a
    restart at any point neither loses nor duplicates data. `report` counts the responses `landed`,
    `refused` and `parsed` in this run.
    """

    def __init__(self, lake: Lake, league_markers: Sequence[str] = LEAGUE_MARKERS):
        self._lake = lake
        self._league_markers = league_markers
        self.report = Counter(landed=0, refused=0, parsed=0)

    def start(self, captures: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Parse any backlog in the response log, then start streaming `captures`."""
        if self._lake.has(RESPONSES):
            self._parse()
        return start_stream(
            self._lake,
            "captures",
            captures,
            self._land,
            interval,
            afterwards=self._parse,
        )

    def _land(self, txn: Lake, captures: DataFrame) -> None:
        self.report.update(land_responses(txn, captures))

    def _parse(self) -> None:
        with self._lake.transaction() as txn, consume_unparsed_responses(
            txn
        ) as new_responses:
            parsed_count, *_ = run_concurrently(
                txn.spark,
                [
                    new_responses.count,
                    lambda: load_fixtures(txn, new_responses, self._league_markers),
                    lambda: update_venues_incrementally(txn, new_responses),
                ],
            )
        self.report.update(parsed=parsed_count)
        log.info("responses in this run: %s", dict(self.report))


def list_fixtures_and_venues(lake: Lake) -> DataFrame:
    """Union fixtures and venues, tagged by `kind`, with each response's fetch time and hash."""
    lineage_columns = ["fetched_at", "content_sha256"]
    fetch_times = lake.read(VENUE_SUMMARIES).select("raw_response_id", "fetched_at")

    def to_entities(kind: str, df: DataFrame, key: str) -> DataFrame:
        tagged_df = df.select(
            F.lit(kind).alias("kind"), F.col(key).alias("entity_id"), "*"
        )
        return tagged_df.drop(key, "raw_response_id", "capture_id", "parsed_at")

    entities = to_entities("fixture", lake.read(FIXTURES), "fixture_id").unionByName(
        to_entities(
            "venue",
            lake.read(VENUES).join(fetch_times, "raw_response_id"),
            "page_title",
        ),
        allowMissingColumns=True,
    )
    return entities.select(*entities.drop(*lineage_columns).columns, *lineage_columns)
