"""Sigmoid calibration (Platt, 1999), fitted for many models in shared passes over the data.

Each pass is one aggregation that returns a loss, a gradient and a Hessian per model: six numbers.
Newton's method with step halving (Lin, Lin and Weng, 2007) converges in about four passes.
"""

import math
from collections.abc import Hashable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from creaseline.functions.probability import sigmoid
from creaseline.runtime import cached, collect_bounded, create_local_df

# Limits the parameters collected to the driver after each pass and broadcast for the next.
MAX_MODELS = 100_000
MAX_ITERATIONS = 100

# A Newton step that changes no logit by more than this is accepted without another pass over the
# data; the remaining error is roughly the square of the step size.
STEP_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Sigmoid:
    """Maps a score to `1 / (1 + exp(-(slope * (score - center) + intercept)))`."""

    center: float
    slope: float
    intercept: float

    def __call__(self, score: Column) -> Column:
        return sigmoid((score - self.center) * self.slope + self.intercept)


class _NewtonState:
    """Newton solver state for one model's slope and intercept."""

    def __init__(self, summary: Row):
        positives = summary.positives
        negatives = summary.size - summary.positives
        self.targets = ((positives + 1) / (positives + 2), 1 / (negatives + 2))
        self.center = summary.center
        self.reach = summary.reach
        mean = (
            positives * self.targets[0] + negatives * self.targets[1]
        ) / summary.size
        self.best = np.array([0.0, math.log(mean / (1 - mean))])
        self.best_loss = math.inf
        self.trial = self.best
        self.done = summary.reach == 0

    def advance(self, terms: Row) -> None:
        """Take a Newton step from the trial point, or halve the last step if the loss increased."""
        if terms.loss > self.best_loss * (1 + 1e-12):
            self.trial = (self.trial + self.best) / 2
            return
        scale = np.array([1 / self.reach, 1.0])
        step = np.linalg.lstsq(
            np.outer(scale, scale) * terms.hessian, scale * terms.gradient
        )[0]
        self.best, self.best_loss = self.trial, terms.loss
        self.trial = self.trial - step * scale
        self.done = np.abs(step).sum() < STEP_TOLERANCE

    def result(self) -> Sigmoid:
        """Return the fitted sigmoid, with slope and intercept rounded to ten significant digits.

        Further digits depend on summation order and would differ on a refit.
        """
        return Sigmoid(self.center, *(float(f"{value:.10g}") for value in self.trial))


def fit_sigmoids(
    df: DataFrame, key: str, score: str, max_models: int = MAX_MODELS
) -> dict[Hashable, Sigmoid]:
    """Fit a sigmoid that predicts the 0/1 `label` from `score`, for each value of `key`.

    Labels are smoothed to (P + 1)/(P + 2) and 1/(N + 2), so a fit exists even with a single class
    or perfect separation. Constant scores get slope 0. Raises on more than `max_models` keys.
    """
    per_score = df.groupBy(F.col(key).alias("key"), F.col(score).alias("score")).agg(
        F.count("*").alias("size"), F.sum("label").alias("positives")
    )
    with cached(per_score):
        return _run_newton_solver(per_score, max_models)


def _run_newton_solver(
    per_score: DataFrame, max_models: int
) -> dict[Hashable, Sigmoid]:
    summaries = per_score.groupBy("key").agg(
        F.sum("size").alias("size"),
        F.sum("positives").alias("positives"),
        F.expr("(min(score) + max(score)) / 2").alias("center"),
        F.expr("max(score) - min(score)").alias("reach"),
    )
    states = {
        s.key: _NewtonState(s) for s in collect_bounded(summaries, max_models, "models")
    }
    for _ in range(MAX_ITERATIONS):
        unconverged = {name: state for name, state in states.items() if not state.done}
        if not unconverged:
            return {name: state.result() for name, state in states.items()}
        for terms in _aggregate_newton_terms(per_score, unconverged).collect():
            unconverged[terms.key].advance(terms)
    raise ArithmeticError(
        f"sigmoid calibration did not converge for {list(unconverged)}"
    )


def _aggregate_newton_terms(
    per_score: DataFrame, states: dict[Hashable, _NewtonState]
) -> DataFrame:
    trial_params = create_local_df(
        per_score.sparkSession,
        [(name, s.center, *s.trial, *s.targets) for name, s in states.items()],
        f"key {dict(per_score.dtypes)['key']}, center double, slope double, intercept double, "
        "high double, low double",
    )
    terms = per_score.join(F.broadcast(trial_params), "key").selectExpr(
        "key",
        "size",
        "score - center AS x",
        "slope * x + intercept AS logit",
        "1 / (1 + exp(-logit)) AS fitted",
        "positives * high + (size - positives) * low AS target",
        "size * fitted - target AS residual",
        "size * fitted * (1 - fitted) AS w",
        "size * (greatest(logit, 0) + log1p(exp(-abs(logit)))) - target * logit AS loss",
    )
    return terms.groupBy("key").agg(
        F.expr("sum(loss) AS loss"),
        F.expr("array(sum(residual * x), sum(residual)) AS gradient"),
        F.expr(
            "array(array(sum(w * x * x), sum(w * x)), array(sum(w * x), sum(w))) AS hessian"
        ),
    )


def calibrate_sigmoid(
    fitting: DataFrame, applied: DataFrame, key: str, max_models: int = MAX_MODELS
) -> DataFrame:
    """Add `calibrated_probability` to `applied`, dropping rows whose key is not in `fitting`."""
    calibrators = fit_sigmoids(fitting, key, "probability", max_models)
    params_df = create_local_df(
        applied.sparkSession,
        [(name, s.center, s.slope, s.intercept) for name, s in calibrators.items()],
        f"{key} {dict(applied.dtypes)[key]}, _center double, _slope double, _intercept double",
    )
    logit = (F.col("probability") - F.col("_center")) * F.col("_slope") + F.col(
        "_intercept"
    )
    return applied.join(F.broadcast(params_df), key).select(
        *applied.columns, sigmoid(logit).alias("calibrated_probability")
    )
