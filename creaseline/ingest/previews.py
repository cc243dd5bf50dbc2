"""Dry-run previews that report what a load would do without modifying any table."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.ingest import bronze, fixtures, matches, venues
from creaseline.operators.keyed import filter_by_batch_keys
from creaseline.runtime import checkpoint

COMPARED_FIELDS = (
    "season",
    "match_date",
    "venue",
    "city",
    "team_home",
    "team_away",
    "toss_winner",
    "toss_decision",
    "winner",
    "win_margin_type",
    "win_margin",
    "method",
    "player_of_match",
)
DELIVERY_KEY = ["match_id", "innings", "over_number", "ball_in_over"]


def preview_load_counts(
    documents: DataFrame, responses: DataFrame, alias_entries: DataFrame
) -> DataFrame:
    """Return row and error counts for the match, venue and fixture parsers, one row per job."""
    match_counts = matches.parse_matches(documents).agg(
        F.lit("matches").alias("job"),
        F.count_if(F.col("reason").isNull()).alias("rows_written"),
        F.coalesce(F.sum(matches.delivery_count()), F.lit(0)).alias("child_rows"),
        F.count("reason").alias("errors"),
    )
    venue_counts = venues.get_latest_summaries(responses).agg(
        F.lit("venues").alias("job"),
        F.count_if(F.col("reason").isNull()).alias("rows_written"),
        alias_entries.agg(F.count("venue_alias")).scalar().alias("child_rows"),
        F.count("reason").alias("errors"),
    )
    fixture_counts = fixtures.compute_page_counts(
        fixtures.parse_pages(responses)
    ).select(
        F.lit("fixtures").alias("job"),
        F.col("elements").alias("rows_written"),
        F.col("league_elements").alias("league_rows"),
        "errors",
    )
    jobs = match_counts.union(venue_counts).unionByName(
        fixture_counts, allowMissingColumns=True
    )
    return jobs.select("job", "rows_written", "child_rows", "league_rows", "errors")


def summarize_rejections(files: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the rejection count, time range and an example for each input type and reason.

    A reason that appears suddenly and keeps recurring suggests an upstream format change.
    """
    validated_files = bronze.validate_files(files)
    documents = matches.parse_matches(bronze.get_latest_documents(validated_files))
    validation_results = {
        "match file": (
            bronze.get_malformed_files(validated_files),
            "file_name",
            "ingested_at",
        ),
        "match document": (documents, "match_id", "raw_ingested_at"),
        "venue summary": (
            venues.get_latest_summaries(responses),
            "raw_response_id",
            "fetched_at",
        ),
        "fixture page": (
            fixtures.parse_pages(responses),
            "raw_response_id",
            "fetched_at",
        ),
    }
    rejection_stats = (
        df.filter("reason IS NOT NULL")
        .groupBy(F.lit(input_type).alias("input"), "reason")
        .agg(
            F.count("*").alias("rejected"),
            F.min(timestamp_col).alias("first_seen"),
            F.max(timestamp_col).alias("last_seen"),
            F.min(id_col).cast("string").alias("example"),
        )
        for input_type, (df, id_col, timestamp_col) in validation_results.items()
    )
    return reduce(DataFrame.union, rejection_stats)


def preview_corrections(
    documents: DataFrame, stored_matches: DataFrame, stored_deliveries: DataFrame
) -> DataFrame:
    """Report the field and delivery changes each valid document would make to its stored match."""
    updates = documents.join(stored_matches, "match_id", "left_semi")
    parsed = checkpoint(matches.parse_matches(updates).filter("reason IS NULL"))

    stored = stored_matches.select(
        "match_id", F.struct(*COMPARED_FIELDS).alias("stored")
    )
    changed = (
        F.when(~F.col(f).eqNullSafe(F.col("stored")[f]), f) for f in COMPARED_FIELDS
    )
    field_diffs = parsed.join(stored, "match_id").select(
        "match_id", F.concat_ws(",", *changed).alias("changed_fields")
    )

    new_deliveries = matches.build_delivery_rows(parsed)
    old_deliveries = filter_by_batch_keys(stored_deliveries, parsed, ["match_id"])
    content = F.struct(
        *(name for name in new_deliveries.columns if name not in DELIVERY_KEY)
    )
    old, new = F.col("old"), F.col("new")
    delivery_diffs = (
        new_deliveries.select(*DELIVERY_KEY, content.alias("new"))
        .join(
            old_deliveries.select(*DELIVERY_KEY, content.alias("old")),
            DELIVERY_KEY,
            "full",
        )
        .groupBy("match_id")
        .agg(
            F.count_if(old.isNull()).alias("balls_added"),
            F.count_if(new.isNull()).alias("balls_removed"),
            F.count_if(old != new).alias("balls_changed"),
        )
    )
    return field_diffs.join(delivery_diffs, "match_id", "left").fillna(0)
