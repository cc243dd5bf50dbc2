"""Estimate each team's final rank distribution from win probabilities for the remaining matches.

Runs a Monte Carlo simulation of the rest of the season. Matches are hash-partitioned into blocks of
bounded size, and each block yields one vector per team with its wins in every trial. The vectors
are summed per team, so only one row per team is shuffled to the task that ranks a season.
"""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.runtime import broadcast_if_small, checkpoint, collect_bounded

SEASON_OUTLOOK = "models.season_outlook"

# With this many trials, the standard error of an estimated probability is at most 0.005.
TRIALS = 10_000
BLOCK_MATCHES = 10_000
MAX_MODELS = 1000

# Decimal sums do not depend on row order, so reruns give identical results.
_EXACT_DECIMAL_TYPE = "decimal(20, 18)"
_SEASON_KEYS = ["model", "season"]


def season_outlook(
    facts: DataFrame,
    scores: DataFrame,
    cutoff: date,
    trials: int = TRIALS,
    max_models: int = MAX_MODELS,
) -> DataFrame:
    """Return `probability` and `expected_wins` per `model`, unfinished `season`, `team` and `place`.

    Matches before `cutoff` use the actual winner. In the rest, the team batting first wins with the
    model's mean `probability` in `scores` for that `match_id`, or 0.5 if there is none. Teams are
    ranked by wins, with ties broken at random. Matches are excluded unless they have two distinct
    known teams, one of which won and one of which batted first.
    """
    scores = scores.filter("probability BETWEEN 0 AND 1")
    models = collect_bounded(scores.select("model").distinct(), max_models, "models")
    model = F.explode(F.lit([name for (name,) in models]).cast("array<string>")).alias(
        "model"
    )

    matchups = checkpoint(_select_matchups(facts, cutoff))
    mean_probabilities = scores.groupBy("model", "match_id").agg(
        F.avg(F.col("probability").cast(_EXACT_DECIMAL_TYPE)).alias("chance")
    )
    remaining = (
        matchups.filter("remains")
        .select(model, "season", "match_id", "first", "second")
        .join(mean_probabilities, ["model", "match_id"], "left")
        .withColumn("chance", F.expr("coalesce(chance, 0.5)").cast(_EXACT_DECIMAL_TYPE))
    )
    remaining = checkpoint(remaining)
    seasons = matchups.filter("remains").groupBy("season")
    seasons = broadcast_if_small(
        seasons.agg(F.ceil(F.count("*") / BLOCK_MATCHES).alias("blocks"))
    )

    actual_wins = (
        matchups.join(seasons, "season")
        .withColumn("team", F.explode(F.array("first", "second")))
        .groupBy("season", "team")
        .agg(F.expr("count_if(team = winner AND NOT remains) AS kept_wins"))
        .select(model, "*")
    )
    unpivot_expr = f"stack(2, first, chance, second, cast(1 - chance AS {_EXACT_DECIMAL_TYPE})) AS (team, p)"
    expected_remaining_wins = (
        remaining.selectExpr(*_SEASON_KEYS, unpivot_expr)
        .groupBy(*_SEASON_KEYS, "team")
        .agg(F.sum("p").cast("double").alias("wins_to_come"))
    )
    teams = actual_wins.join(
        expected_remaining_wins, [*_SEASON_KEYS, "team"], "left"
    ).fillna({"wins_to_come": 0})
    simulated_wins = _simulate_remaining_wins(remaining.join(seasons, "season"), trials)

    def rank_season(season: pd.DataFrame) -> pd.DataFrame:
        return _compute_rank_probabilities(season, trials)

    return (
        teams.join(simulated_wins, [*_SEASON_KEYS, "team"], "left")
        .groupBy(_SEASON_KEYS)
        .applyInPandas(
            rank_season,
            "model string, season string, team string, place int, "
            "probability double, expected_wins double",
        )
    )


def _select_matchups(facts: DataFrame, cutoff: date) -> DataFrame:
    teams_sql = "(team_home, team_away)"
    is_valid = f"team_home != team_away AND winner IN {teams_sql} AND batting_first IN {teams_sql}"
    return facts.filter(is_valid).select(
        "match_id",
        "season",
        F.col("batting_first").alias("first"),
        F.expr("if(batting_first = team_home, team_away, team_home) AS second"),
        "winner",
        (F.col("match_date") >= F.lit(cutoff)).alias("remains"),
    )


def _simulate_remaining_wins(remaining: DataFrame, trials: int) -> DataFrame:
    """Simulate the `remaining` matches and return per-trial `wins` by model, season and team."""

    def simulate(block: pd.DataFrame) -> pd.DataFrame:
        return _simulate_block(block, trials)

    blocks = remaining.withColumn("block", F.pmod(F.xxhash64("match_id"), "blocks"))
    return (
        blocks.withColumn("chance", F.col("chance").cast("double"))
        .groupBy(*_SEASON_KEYS, "block")
        .applyInPandas(
            simulate, "model string, season string, team string, wins array<double>"
        )
        .groupBy(*_SEASON_KEYS, "team")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("wins"))).alias("wins"))
    )


def _simulate_block(block: pd.DataFrame, trials: int) -> pd.DataFrame:
    """Sample once per team pair and trial from the exact distribution of head-to-head wins."""
    model, season, block_id = block.iloc[0][[*_SEASON_KEYS, "block"]]
    rng = np.random.default_rng(block_id + 1)
    wins = {
        team: np.zeros(trials) for team in sorted({*block["first"], *block["second"]})
    }
    for (first, second), pair_matches in block.sort_values("match_id").groupby(
        ["first", "second"]
    ):
        wins_pmf = np.ones(1)
        for probability in pair_matches["chance"]:
            wins_pmf = np.convolve(wins_pmf, [1 - probability, probability])
        first_wins = np.searchsorted(
            np.cumsum(wins_pmf[:-1]), rng.random(trials), "right"
        )
        wins[first] += first_wins
        wins[second] += len(pair_matches) - first_wins
    return pd.DataFrame(wins.items(), columns=["team", "wins"]).assign(
        model=model, season=season
    )


def _compute_rank_probabilities(season: pd.DataFrame, trials: int) -> pd.DataFrame:
    season = season.sort_values("team")
    simulated_wins = [
        np.zeros(trials) if wins is None else wins for wins in season["wins"]
    ]
    total_wins = np.column_stack(simulated_wins) + season["kept_wins"].to_numpy()
    standings = np.argsort(
        np.random.default_rng(0).random(total_wins.shape) / 2 - total_wins, axis=1
    )
    expected = season[[*_SEASON_KEYS, "team"]].assign(
        expected_wins=season["kept_wins"] + season["wins_to_come"]
    )
    return pd.concat(
        expected.assign(
            place=rank,
            probability=np.bincount(team_indices, minlength=len(season)) / trials,
        )
        for rank, team_indices in enumerate(standings.T, start=1)
    )
