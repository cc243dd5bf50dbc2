"""Backfill match facts from archives of past seasons."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.ingest import archives, bronze, matches
from creaseline.sources.lake import Lake
from creaseline.warehouse.gold import FACT_MATCHES, fact_matches


def backfill(
    lake: Lake,
    match_archives: DataFrame,
    team_aliases: DataFrame,
    seasons: Sequence[str] = archives.DEFAULT_SEASONS,
) -> None:
    """Extract, land and parse the matches of `seasons`, then rebuild the match facts.

    Every step overwrites by key, so reruns and restarts are idempotent.
    """
    archives.extract_archives(lake, match_archives, seasons)
    bronze.load_bronze(lake, archives.extracted_match_files(lake))
    matches.load_unparsed_matches(lake)
    with lake.transaction() as txn:
        txn.replace(
            FACT_MATCHES, fact_matches(lake.read(matches.MATCHES), team_aliases)
        )


def count_by_season(lake: Lake) -> DataFrame:
    """Return per-season counts that reconcile the extracted files with each backfill table."""
    one = F.lit(1)
    files = lake.read(archives.EXTRACTED_FILES).select(
        bronze.extract_match_id(F.col("file_name")).alias("match_id"), "season"
    )
    table_counts = [
        files.select("match_id", one.alias("files")),
        lake.read(matches.MATCHES).select("match_id", one.alias("valid_matches")),
        lake.read(matches.DELIVERIES)
        .groupBy("match_id")
        .agg(F.count("*").alias("deliveries"), F.sum("runs_total").alias("runs")),
        lake.read(FACT_MATCHES).select(
            "match_id",
            one.alias("decided"),
            F.col("batting_first_won").cast("int").alias("bat_first_wins"),
        ),
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), table_counts
    )
    _, *count_cols = combined.columns
    totals = combined.join(files, "match_id").groupBy("season")
    totals = totals.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols)
    )
    rejected = (F.col("files") - F.col("valid_matches")).alias("rejected")
    return totals.select("season", "files", rejected, *count_cols[1:])
