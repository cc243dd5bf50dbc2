"""Player and lineup features for decided matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.features.history import FORM_LENGTH
from creaseline.operators.timelines import (
    rolling_totals,
    running_totals,
    with_prior_states,
)
from creaseline.runtime import checkpoint
from creaseline.warehouse.gold import filter_decided_matches, unpivot_player_roles


def _join_decided_matches(
    appearances: DataFrame, matches: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join appearances to decided matches and checkpoint so deliveries are scanned only once."""
    decided_matches = filter_decided_matches(matches).select(
        "match_id", "match_date", *extra_columns
    )
    return checkpoint(appearances.join(decided_matches, "match_id"))


def compute_player_form(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute prior match count, last-five batting totals and rest days per match and player."""
    is_batter = F.col("role") == "batter"
    batting_stats = (
        unpivot_player_roles(deliveries, "match_id", "runs_batter")
        .groupBy("match_id", "player_name")
        .agg(
            F.sum(F.when(is_batter, F.col("runs_batter"))).alias("runs"),
            F.count_if(is_batter).alias("balls"),
        )
    )
    appearances = _join_decided_matches(batting_stats, matches)
    player = F.col("player_name")
    match_date = F.col("match_date")
    measures = {"runs": F.col("runs"), "balls": F.col("balls")}
    career_totals = running_totals(appearances, player, match_date)
    recent_totals = rolling_totals(
        appearances, player, match_date, F.col("match_id"), FORM_LENGTH, **measures
    )
    lookups = [(career_totals, {"career": player}), (recent_totals, {"recent": player})]
    return with_prior_states(appearances, match_date, lookups, own_events=True).select(
        "match_id",
        "player_name",
        F.coalesce("career.events", F.lit(0)).alias("prior_matches"),
        F.coalesce("recent.runs", F.lit(0)).alias("runs_last_5"),
        F.coalesce("recent.balls", F.lit(0)).alias("balls_last_5"),
        F.datediff(match_date, "career.last_day").alias("days_since_last_match"),
    )


def compute_lineup_strength(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Average the players' prior career win rates (across all teams) for each match and team."""
    team = F.when(F.col("role") == "bowler", F.col("bowling_team")).otherwise(
        F.col("batting_team")
    )
    roles = unpivot_player_roles(deliveries, "match_id", "batting_team", "bowling_team")
    lineups = roles.select("match_id", team.alias("team"), "player_name").distinct()
    appearances = _join_decided_matches(lineups, matches, "winner")

    player = F.col("player_name")
    match_date = F.col("match_date")
    career_totals = running_totals(
        appearances, player, match_date, wins=F.col("team") == F.col("winner")
    )
    win_rate = F.col("career.wins") / F.col("career.events")
    return (
        with_prior_states(
            appearances,
            match_date,
            [(career_totals, {"career": player})],
            own_events=True,
        )
        .groupBy("match_id", "team")
        .agg(
            F.count("*").alias("players"),
            F.count(win_rate).alias("rated_players"),
            F.avg(win_rate).alias("mean_win_rate"),
        )
    )
