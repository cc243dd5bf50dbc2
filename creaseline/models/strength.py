"""Team ratings adjusted for opponent strength (Bradley and Terry, 1952).

Spark aggregates the matches to one row per season and team pair, so the rows per season are bounded
by the number of pairs regardless of match volume. Each season is fitted in its own task.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_NEWTON_STEPS = 200
TOLERANCE = 1e-9

_SCHEMA = "season string, team string, played bigint, won bigint, strength double"


def team_strength(facts: DataFrame) -> DataFrame:
    """Estimate each team's strength s per season, where s beats t with probability s / (s + t).

    Every team gets one pseudo-win and one pseudo-loss against a team of strength 1. This prior
    fixes the scale and keeps the ratings of unbeaten and winless teams finite.
    """
    home = F.col("team_home")
    away = F.col("team_away")
    winner = F.col("winner")
    loser = F.when(winner == home, away).otherwise(home)
    results = facts.filter((home != away) & ((winner == home) | (winner == away)))
    pairs = results.groupBy("season", "winner", loser.alias("loser")).count()
    return pairs.groupBy("season").applyInPandas(rate_season, _SCHEMA)


def rate_season(pairs: pd.DataFrame) -> pd.DataFrame:
    codes, teams = pd.factorize(pd.concat([pairs["winner"], pairs["loser"]]))
    winners, losers = codes.reshape(2, -1)
    counts = pairs["count"].to_numpy(dtype=float)
    won, lost = (
        np.bincount(team_codes, counts, len(teams)) for team_codes in (winners, losers)
    )
    return pd.DataFrame(
        {
            "season": pairs["season"].iloc[0],
            "team": teams,
            "played": (won + lost).astype("int64"),
            "won": won.astype("int64"),
            "strength": np.exp(_fit_log_strengths(winners, losers, counts, len(teams))),
        }
    )


def _fit_log_strengths(
    winners: np.ndarray, losers: np.ndarray, counts: np.ndarray, n_teams: int
) -> np.ndarray:
    """Fit log strengths with Newton's method.

    The usual fixed-point iteration converges slowly when pairs have played many matches.
    """

    def net_sum_by_team(values: np.ndarray) -> np.ndarray:
        return np.bincount(winners, values, n_teams) - np.bincount(
            losers, values, n_teams
        )

    def newton_step(ratings: np.ndarray) -> np.ndarray:
        p_loss = 1 / (1 + np.exp(ratings[winners] - ratings[losers]))
        p_prior_win = 1 / (1 + np.exp(-ratings))
        weights = counts * p_loss * (1 - p_loss)
        prior_weights = 2 * p_prior_win * (1 - p_prior_win)
        return _conjugate_gradient(
            lambda v: net_sum_by_team(weights * (v[winners] - v[losers]))
            + prior_weights * v,
            np.bincount(winners, weights, n_teams)
            + np.bincount(losers, weights, n_teams)
            + prior_weights,
            net_sum_by_team(counts * p_loss) + 1 - 2 * p_prior_win,
        )

    ratings = np.zeros(n_teams)
    for _ in range(MAX_NEWTON_STEPS):
        step = newton_step(ratings)
        step_norm = np.abs(step).max()
        ratings += step / max(1.0, 2 * step_norm)
        if step_norm < TOLERANCE**0.5:
            return ratings
    raise ArithmeticError("team ratings did not converge")


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system without materializing its teams-by-teams matrix."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    rho = initial_rho = residual @ direction
    for _ in range(10 * len(rhs)):
        if rho <= initial_rho * TOLERANCE**2:
            break
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        rho, previous_rho = residual @ (residual / diagonal), rho
        direction = residual / diagonal + rho / previous_rho * direction
    return solution
