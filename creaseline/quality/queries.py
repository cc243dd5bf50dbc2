"""Data quality checks and audits that run on a directory of input tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.features.tables import build_feature_layer
from creaseline.ingest.queries import current_fixtures, current_venues
from creaseline.ingest.venues import build_alias_rows
from creaseline.quality import delivery_keys, drift
from creaseline.quality.suites import SUITES
from creaseline.runtime import checkpoint, run_concurrently
from creaseline.sources.lake import Lake
from creaseline.sources.tables import read_table
from creaseline.warehouse import gold
from creaseline.warehouse import queries as warehouse


def _load_silver_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "silver.matches": read_table(spark, data_dir, "silver_matches"),
        "silver.deliveries": read_table(spark, data_dir, "silver_deliveries"),
        "silver.venue_aliases": build_alias_rows(
            read_table(spark, data_dir, "venue_aliases")
        ),
        "silver.fixtures": current_fixtures(spark, data_dir),
        "silver.venues": current_venues(spark, data_dir),
    }


def _build_gold_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Build the star schema. Match facts are checkpointed because the checks read them twice."""
    builders = {
        "gold.fact_matches": lambda *args: checkpoint(warehouse.fact_matches(*args)),
        "gold.fact_ball_by_ball": _build_unsorted_ball_facts,
        "gold.dim_teams": warehouse.dim_teams,
        "gold.dim_players": warehouse.dim_players,
        "gold.dim_venues": warehouse.dim_venues,
        "gold.upcoming_fixtures": warehouse.upcoming_fixtures,
    }
    tables = run_concurrently(
        spark, (partial(build, spark, data_dir) for build in builders.values())
    )
    return dict(zip(builders, tables, strict=True))


def _build_unsorted_ball_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ball facts with a hash join, holding each task's matches in memory to avoid sorting deliveries."""
    matches = read_table(spark, data_dir, "silver_matches").hint("shuffle_hash")
    return gold.fact_ball_by_ball(
        read_table(spark, data_dir, "silver_deliveries"), matches
    )


def _build_feature_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    match_facts = warehouse.fact_matches(spark, data_dir)
    return {"gold.fact_matches": match_facts, **build_feature_layer(match_facts)}


_LAYER_TABLE_BUILDERS = {
    "silver": _load_silver_tables,
    "gold": _build_gold_tables,
    "features": _build_feature_tables,
}


def delivery_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate delivery keys and gaps in over and ball numbers for each innings."""
    lake = Lake.scratch(spark)
    delivery_keys.check_delivery_keys(
        lake, read_table(spark, data_dir, "silver_deliveries")
    )
    return lake.read(delivery_keys.KEY_REPORT)


def schema_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's fields and types, when they were seen, and whether they are parsed."""
    files = drift.extract_file_documents(read_table(spark, data_dir, "match_files"))
    responses = drift.extract_response_documents(
        read_table(spark, data_dir, "http_responses")
    )
    return drift.profile_fields(files.union(responses))
