import pyarrow as pa
import pytest
from creaseline.features.queries import match_set
from creaseline.ingest.fixtures import FIXTURES
from creaseline.ingest.responses import land_responses
from creaseline.ingest.venues import ORPHAN_ALIASES, VENUES
from creaseline.plans import backfill, queries
from creaseline.sources.tables import read_table
from creaseline.warehouse.queries import fact_matches
from tests import brute_force
from tests.support import read_input_records, collect_sorted_tuples


def extracted_match_files(data_dir: str) -> list[dict]:
    archives = read_input_records(data_dir, "match_archives")
    download_times = {
        archive["archive_id"]: archive["downloaded_at"] for archive in archives
    }
    return [
        file | {"ingested_at": download_times[file["archive_id"]]}
        for file in brute_force.extract_archive_files(archives)
    ]


def test_backfill_is_idempotent(spark, lake, odd_data_dir):
    def run_backfill():
        inputs = (
            read_table(spark, odd_data_dir, n)
            for n in ("match_archives", "team_aliases")
        )
        backfill.backfill(lake, *inputs)
        return {
            name: collect_sorted_tuples(lake.read(name).drop("parsed_at"))
            for name in lake.tables()
        }

    assert run_backfill() == run_backfill()
