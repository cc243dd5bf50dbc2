"""Queries that compute the feature tables from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.features import chase, maintenance, players, requests, tables
from creaseline.features.definitions import FEATURE_NAMES
from creaseline.features.history import ScoringHistory
from creaseline.ingest.venues import build_alias_rows
from creaseline.sources.lake import Lake
from creaseline.sources.tables import read_table
from creaseline.warehouse import gold
from creaseline.warehouse.queries import fact_matches


def _read_requests_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ScoringHistory]:
    accepted_requests = requests.get_accepted_requests(
        read_table(spark, data_dir, "prediction_requests")
    )
    return accepted_requests, ScoringHistory.of(fact_matches(spark, data_dir))


def _read_deliveries_and_matches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    deliveries = read_table(spark, data_dir, "silver_deliveries")
    return deliveries, read_table(spark, data_dir, "silver_matches")


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's win rate over its last five matches before the match date."""
    return tables.team_form(fact_matches(spark, data_dir)).drop(
        tables.LATEST_SOURCE_DATE_COLUMN
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two teams' head-to-head record before the match date."""
    return tables.head_to_head(fact_matches(spark, data_dir)).drop(
        tables.LATEST_SOURCE_DATE_COLUMN
    )


def venue_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the venue's bat-first win rate before the match date."""
    return tables.venue_effects(fact_matches(spark, data_dir)).drop(
        tables.LATEST_SOURCE_DATE_COLUMN
    )


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's rest days and the match number within the season."""
    return tables.temporal_features(fact_matches(spark, data_dir)).drop(
        tables.LATEST_SOURCE_DATE_COLUMN
    )


def match_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table: context, ten features, label and split per decided match."""
    return tables.match_set(fact_matches(spark, data_dir))


def canonical_venue_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bat-first history per venue after resolving aliases to canonical names."""
    aliases = build_alias_rows(read_table(spark, data_dir, "venue_aliases"))
    return tables.compute_canonical_venue_effects(
        fact_matches(spark, data_dir), aliases
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten features for each request, using history strictly before its target date."""
    features_df = requests.with_features(*_read_requests_and_history(spark, data_dir))
    return features_df.select("request_id", *FEATURE_NAMES)


def request_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's features formatted for display."""
    return requests.build_feature_cards(*_read_requests_and_history(spark, data_dir))


def chase_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run rate, wickets in hand and runs required before each delivery of a chase."""
    return chase.compute_chase_state(*_read_deliveries_and_matches(spark, data_dir))


def player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's match count, recent runs and rest days before each match."""
    return players.compute_player_form(*_read_deliveries_and_matches(spark, data_dir))


def lineup_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's pre-match strength, based on its players' prior win rates."""
    return players.compute_lineup_strength(
        *_read_deliveries_and_matches(spark, data_dir)
    )


def feature_skew_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match features whose serving values differ from their training values."""
    return maintenance.detect_serving_skew(fact_matches(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles per feature and season for drift monitoring."""
    return maintenance.compute_feature_quantiles(match_set(spark, data_dir))
