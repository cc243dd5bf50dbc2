"""Ingest jobs that read a folder of input tables and write to a scratch lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.functions.text import redact_url
from creaseline.ingest import bronze, fixtures, matches, previews, responses, venues
from creaseline.sources.lake import Lake
from creaseline.sources.tables import read_table

DRY_RUN_DOCUMENT_LIMIT = 100


def bronze_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of `bronze_match_load` without writing them."""
    return bronze.get_latest_documents(
        bronze.validate_files(read_table(spark, data_dir, "match_files"))
    )


def current_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of `venue_load` without writing them."""
    return venues.build_venue_rows(
        venues.get_latest_summaries(read_table(spark, data_dir, "http_responses"))
    )


def current_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of `fixture_load` without writing them."""
    pages = fixtures.parse_pages(read_table(spark, data_dir, "http_responses"))
    return fixtures.build_fixture_rows(pages).drop(*fixtures.LINEAGE_COLUMNS)


def bronze_match_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the match files into bronze, keeping the latest well-formed document per match."""
    lake = Lake.scratch(spark)
    bronze.load_bronze(lake, read_table(spark, data_dir, "match_files"))
    return lake.read(bronze.BRONZE_MATCHES)


def match_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell valid match documents from rejected ones, with the reason for each rejection."""
    return matches.validate_documents(
        Lake.scratch(spark), bronze_documents(spark, data_dir)
    )


def match_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """A typed row for each valid match document."""
    return matches.build_match_rows(
        matches.parse_matches(bronze_documents(spark, data_dir))
    )


def deliveries_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row for each ball of the valid match documents."""
    return matches.build_delivery_rows(
        matches.parse_matches(bronze_documents(spark, data_dir))
    )


def first_n_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the parser on the first 100 documents to check a change before a full run."""
    return matches.dry_run_parse(
        bronze_documents(spark, data_dir), DRY_RUN_DOCUMENT_LIMIT
    )


def correction_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff incoming documents against matches that are already loaded."""
    return previews.preview_corrections(
        bronze_documents(spark, data_dir),
        read_table(spark, data_dir, "silver_matches"),
        read_table(spark, data_dir, "silver_deliveries"),
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and error counts for the match, venue and fixture parsers."""
    return previews.preview_load_counts(
        bronze_documents(spark, data_dir),
        read_table(spark, data_dir, "http_responses"),
        read_table(spark, data_dir, "venue_aliases"),
    )


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected files, documents and pages by reason, with counts and time ranges."""
    return previews.summarize_rejections(
        read_table(spark, data_dir, "match_files"),
        read_table(spark, data_dir, "http_responses"),
    )


def response_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetches and content changes per endpoint, with access keys redacted."""
    return responses.summarize_endpoint_activity(
        read_table(spark, data_dir, "http_responses")
    )


def venue_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the venue table from the latest logged summary of each page."""
    lake = Lake.scratch(spark)
    venues.load_venues(lake, read_table(spark, data_dir, "http_responses"))
    return lake.read(venues.VENUES).drop("parsed_at")


def venue_alias_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the venue aliases, publishing them with the venues only if every page title exists."""
    lake = Lake.scratch(spark)
    entries = read_table(spark, data_dir, "venue_aliases")
    response_log = read_table(spark, data_dir, "http_responses")
    orphan_count = venues.load_venues_with_aliases(lake, response_log, entries)
    orphans = lake.read(venues.ORPHAN_ALIASES).select(
        "entry_id", F.lit(False).alias("has_venue")
    )
    flagged = entries.join(orphans, "entry_id", "left").fillna({"has_venue": True})
    return venues.build_alias_rows(flagged).withColumn(
        "published", F.lit(orphan_count == 0)
    )


def venue_page_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which pages in the alias list are loaded and which need to be refetched."""
    summaries = venues.get_latest_summaries(
        read_table(spark, data_dir, "http_responses")
    )
    return venues.get_page_status(
        read_table(spark, data_dir, "venue_aliases"), summaries
    )


def fixture_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged fixture pages into a table with the latest state of each fixture."""
    lake = Lake.scratch(spark)
    fixtures.load_fixtures(lake, read_table(spark, data_dir, "http_responses"))
    return lake.read(fixtures.FIXTURES).drop(*fixtures.LINEAGE_COLUMNS)


def fixture_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each fixture's status history from the response log."""
    pages = fixtures.parse_pages(read_table(spark, data_dir, "http_responses"))
    return fixtures.build_status_history(pages)
