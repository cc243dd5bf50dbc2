"""Queries that compute the star schema and its reports from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.ingest.queries import current_fixtures, current_venues
from creaseline.sources.lake import Lake
from creaseline.sources.tables import read_table
from creaseline.warehouse import gold, reports


def fact_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decided matches with canonical team names, who batted first and whether they won."""
    return gold.fact_matches(
        read_table(spark, data_dir, "silver_matches"),
        read_table(spark, data_dir, "team_aliases"),
    )


def fact_ball_by_ball(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries of decided matches with a surrogate key, season, match date and venue."""
    return gold.fact_ball_by_ball(
        read_table(spark, data_dir, "silver_deliveries"),
        read_table(spark, data_dir, "silver_matches"),
    )


def dim_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams that appear in any match, with their short names."""
    return gold.dim_teams(
        read_table(spark, data_dir, "silver_matches"),
        read_table(spark, data_dir, "team_aliases"),
    )


def dim_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per player, with match and ball counts for batting and bowling."""
    return gold.dim_players(read_table(spark, data_dir, "silver_deliveries"))


def dim_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of descriptive attributes per venue page."""
    return gold.dim_venues(current_venues(spark, data_dir))


def upcoming_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return league fixtures that have no winner yet."""
    return gold.upcoming_fixtures(current_fixtures(spark, data_dir))


def overview_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decided match count, season count and overall bat-first win percentage."""
    return reports.compute_overview(fact_matches(spark, data_dir))


def bat_first_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and bat-first win percentage per season."""
    return reports.summarize_by_season(fact_matches(spark, data_dir))


def match_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all decided matches, numbered in date order for pagination."""
    return reports.build_match_listing(fact_matches(spark, data_dir))


def recent_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent decided matches, oldest first."""
    return reports.latest(fact_matches(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sorted distinct teams, venues and venue pages available to requests and fetches."""
    return reports.list_distinct_values(
        dim_teams(spark, data_dir),
        fact_matches(spark, data_dir),
        read_table(spark, data_dir, "venue_aliases"),
    )


def approx_player_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct batters and batter-bowler matchups per season and team."""
    return reports.estimate_player_counts(fact_ball_by_ball(spark, data_dir))
