"""Run the multi-stage jobs on a directory of input tables, writing to a scratch lake."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.features.queries import match_set
from creaseline.ingest.matches import DELIVERIES, MATCHES
from creaseline.plans.backfill import backfill, count_by_season
from creaseline.plans.release import build_release
from creaseline.sources.lake import Lake
from creaseline.sources.tables import read_table
from creaseline.warehouse import gold, reports, serving
from creaseline.warehouse import queries as warehouse


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the match facts from the archives and return counts per season."""
    lake = Lake.scratch(spark)
    match_archives = read_table(spark, data_dir, "match_archives")
    backfill(lake, match_archives, read_table(spark, data_dir, "team_aliases"))
    return count_by_season(lake)


def _build_serving_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    builders = {
        "gold.fact_matches": warehouse.fact_matches,
        "gold.upcoming_fixtures": warehouse.upcoming_fixtures,
        "gold.dim_teams": warehouse.dim_teams,
        "gold.dim_venues": warehouse.dim_venues,
        "features.match_set": match_set,
    }
    return {name: builders[name](spark, data_dir) for name in serving.SERVED_TABLES}


def serving_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five tables that reports read and profile the exported copies."""
    serving_lake = Lake.scratch(spark)
    serving.export_tables(_build_serving_tables(spark, data_dir), serving_lake)
    return serving.profile_tables(serving_lake)


def layered_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same team overview SQL against the live tables and their serving copy."""
    live_lake = Lake.scratch(spark)
    serving_lake = Lake.scratch(spark)
    live_lake.replace_together(_build_serving_tables(spark, data_dir))
    serving.export_tables(
        {name: live_lake.read(name) for name in serving.SERVED_TABLES}, serving_lake
    )

    def query_overview(backend: str, lake: Lake) -> DataFrame:
        overview = serving.run_report_query(spark, lake.root, reports.TEAM_OVERVIEW_SQL)
        return overview.selectExpr(f"'{backend}' AS backend", "*")

    return query_overview("live", live_lake).union(query_overview("copy", serving_lake))


def serving_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the serving tables and production model, and evaluate it against the baselines."""
    return build_release(_build_serving_tables(spark, data_dir), Lake.scratch(spark))
