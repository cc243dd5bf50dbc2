"""Features for prediction requests, using history strictly before each target date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.features import definitions
from creaseline.features.history import ScoringHistory, team_pair_key
from creaseline.functions.percentages import label, format_percent
from creaseline.operators.timelines import with_prior_states
from creaseline.runtime import checkpoint

REQUEST_COLUMNS = ("request_id", "target_date", "team_home", "team_away", "venue")


def _has_distinct_teams() -> Column:
    return F.col("team_home") != F.col("team_away")


def get_accepted_requests(requests: DataFrame) -> DataFrame:
    """Return deduplicated requests whose home and away teams differ."""
    return requests.filter(_has_distinct_teams()).select(*REQUEST_COLUMNS).distinct()


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    rejected_requests = (
        requests.filter(~_has_distinct_teams()).select(*REQUEST_COLUMNS).distinct()
    )
    return rejected_requests.withColumn("reason", F.lit("the two teams are the same"))


def _join_prior_states(requests: DataFrame, history: ScoringHistory) -> DataFrame:
    """As-of join requests to the timelines, checkpointing first because each lookup reads them."""
    target_date = F.col("target_date")
    lookups = [
        (history.pairs, {"pair": team_pair_key()}),
        (history.teams, {"home": F.col("team_home"), "away": F.col("team_away")}),
        (history.venues, {"ground": F.col("venue")}),
        (history.years, {"period": F.year(target_date)}),
    ]
    return with_prior_states(checkpoint(requests), target_date, lookups)


def with_features(requests: DataFrame, history: ScoringHistory) -> DataFrame:
    """Add the ten features to rows that have a `target_date`, two teams and a `venue`.

    Two features differ from training: the match number is counted within the calendar year
    because requests have no season, and the venue win rate excludes unlabelled matches.
    """
    features = definitions.build_feature_columns(
        F.col("target_date"), labelled_only=True
    )
    return _join_prior_states(requests, history).select(*requests.columns, *features)


def build_feature_cards(requests: DataFrame, history: ScoringHistory) -> DataFrame:
    """Format each request's features as human-readable text."""
    h2h_matches, h2h_wins, _ = definitions.head_to_head().values()
    home_rest_days, away_rest_days, _ = definitions.build_temporal_features(
        F.col("target_date")
    ).values()
    h2h_record = F.format_string(
        "%s / %s (%s)", h2h_wins, h2h_matches, format_percent(h2h_wins, h2h_matches)
    )
    return _join_prior_states(requests, history).select(
        "request_id",
        format_percent(F.col("home.wins"), F.col("home.events")).alias("home_form"),
        format_percent(F.col("away.wins"), F.col("away.events")).alias("away_form"),
        label(home_rest_days).alias("home_rest"),
        label(away_rest_days).alias("away_rest"),
        h2h_record.alias("h2h_record"),
        format_percent(F.col("ground.wins"), F.col("ground.labelled")).alias(
            "venue_rate"
        ),
    )
