"""Predict win probabilities for hypothetical matches and upcoming fixtures from a saved bundle.

The model predicts whether the team batting first wins, and `team_home` is assumed to bat first.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.features.history import ScoringHistory
from creaseline.features.requests import (
    get_accepted_requests,
    get_rejected_requests,
    with_features,
)
from creaseline.functions.probability import confidence_band
from creaseline.functions.times import to_utc_date
from creaseline.models.bundle import Bundle
from creaseline.runtime import checkpoint
from creaseline.sources.lake import Lake
from creaseline.warehouse.gold import with_canonical_teams

log = logging.getLogger(__name__)

REJECTED_REQUESTS = "quarantine.requests"
UNSCORED_FIXTURES = "quarantine.unscored_fixtures"

PREDICTION_COLUMNS = (
    "probability_batting_first_wins",
    "probability_batting_second_wins",
    "confidence",
)


def with_predictions(
    requests: DataFrame, history: ScoringHistory, bundle: Bundle
) -> DataFrame:
    """Add the ten features and the `PREDICTION_COLUMNS`."""
    scored = bundle.model.transform(with_features(requests, history))
    probability = F.col("probability")
    values = (probability, 1 - probability, confidence_band(probability))
    predictions = dict(zip(PREDICTION_COLUMNS, values, strict=True))
    return scored.withColumns(predictions).drop("probability")


def predict_requests(
    lake: Lake, requests: DataFrame, history: ScoringHistory, bundle: Bundle
) -> DataFrame:
    """Score each request once. Requests with the same home and away team are quarantined instead."""
    with lake.transaction() as txn:
        rejected = txn.upsert(
            REJECTED_REQUESTS, get_rejected_requests(requests), ["request_id"]
        )
    log.info("rejected %d requests", rejected.count())
    return with_predictions(get_accepted_requests(requests), history, bundle)


def predict_fixtures(
    lake: Lake,
    fixtures: DataFrame,
    team_aliases: DataFrame,
    history: ScoringHistory,
    bundle: Bundle,
) -> DataFrame:
    """Score upcoming fixtures, quarantining those without a date or two distinct known teams."""
    raw_requests = fixtures.select(
        "fixture_id",
        to_utc_date(F.col("match_date")).alias("target_date"),
        F.col("team_1").alias("team_home"),
        F.col("team_2").alias("team_away"),
        "venue",
    )
    rejection_reason = (
        F.when(F.isnull("target_date"), "no date")
        .when(
            F.isnull("team_home") | F.isnull("team_away"),
            "a team is missing or unknown",
        )
        .when(F.col("team_home") == F.col("team_away"), "the two teams are the same")
    )
    canonical_requests = with_canonical_teams(
        raw_requests, team_aliases, "team_home", "team_away"
    )
    requests = checkpoint(canonical_requests.withColumn("reason", rejection_reason))
    with lake.transaction() as txn:
        unscored = txn.replace(UNSCORED_FIXTURES, requests.filter("reason IS NOT NULL"))
    log.info("%d fixtures cannot be scored", unscored.count())
    return with_predictions(
        requests.filter("reason IS NULL").drop("reason"), history, bundle
    )
