"""L2-regularised logistic regression, fitted by MLlib."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.features.definitions import FEATURE_NAMES
from creaseline.functions.json_text import constant
from creaseline.models.encoding import assemble_features, active_indicator_indices
from creaseline.models.scaling import imputation_value, sum_squared_deviations
from creaseline.runtime import cached, run_concurrently
from creaseline.sources import filesystem

Solver = Literal["newton", "lbfgs"]

MAX_ITERATIONS = {"newton": 100, "lbfgs": 1000}

# The feature limit of MLlib's Newton solver, minus one for the intercept.
MAX_NEWTON_INPUTS = 4095

# Feature value of a penalty row: small enough that its log loss is quadratic in the coefficient.
_PENALTY_INPUT = 1e-3


def fit_weights(
    rows: DataFrame, inputs: str, scales: np.ndarray, solver: Solver = "newton"
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimise total log loss plus sum((w * scale)^2) / 2.

    Newton's method takes about seven iterations, each computing a Hessian in every task. The
    indicators are nearly collinear, so L-BFGS takes well over a hundred, but it supports any number
    of features. Raises ArithmeticError if the solver reaches its `MAX_ITERATIONS` limit.
    """
    fit = {"newton": _fit_by_newton, "lbfgs": _fit_by_lbfgs}[solver]
    return fit(rows.select("label", inputs), inputs, scales)


def _require_convergence(solver: Solver, iterations: int) -> None:
    if iterations >= MAX_ITERATIONS[solver]:
        raise ArithmeticError(
            f"the {solver} solver did not converge in {iterations} passes"
        )


def _fit_by_newton(
    rows: DataFrame, inputs: str, scales: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit with Newton's method, applying the L2 penalty by data augmentation (Greenland, 2007).

    MLlib's Newton solver ties its penalty to the working weights, so it cannot express this one.
    Instead, each feature gets one heavily weighted pseudo-observation, with label 1/2 and no
    intercept, whose log loss equals that feature's penalty term.
    """
    if len(scales) > MAX_NEWTON_INPUTS:
        raise ValueError(
            f"{len(scales)} inputs are too many for Newton's method; choose lbfgs"
        )
    intercept_assembler = VectorAssembler(
        inputCols=[inputs, "weight"], outputCol="design"
    )
    observations = intercept_assembler.transform(rows.withColumn("weight", F.lit(1.0)))
    penalty_features = F.expr(
        f"transform(sequence(0, {len(scales)}), i -> IF(i = id, {_PENALTY_INPUT}D, 0D))"
    )
    penalty_weights = constant(
        ((2 * scales / _PENALTY_INPUT) ** 2).tolist(), "array<double>"
    )
    penalty_rows = rows.sparkSession.range(len(scales), numPartitions=1).select(
        F.lit(0.5),
        penalty_weights[F.col("id").cast("int")],
        array_to_vector(penalty_features),
    )
    regression = GeneralizedLinearRegression(
        family="binomial", featuresCol="design", weightCol="weight", fitIntercept=False
    )
    with cached(
        observations.select("label", "weight", "design").union(penalty_rows)
    ) as design:
        fitted = regression.setMaxIter(MAX_ITERATIONS["newton"]).fit(design)
    _require_convergence("newton", fitted.summary.numIterations)
    *weights, intercept = fitted.coefficients.toArray().tolist()
    return np.array(weights), intercept


def _fit_by_lbfgs(
    rows: DataFrame, inputs: str, scales: np.ndarray
) -> tuple[np.ndarray, float]:
    factors = Vectors.dense(1 / scales)
    scaler = ElementwiseProduct(scalingVec=factors, inputCol=inputs, outputCol="z")
    regression = LogisticRegression(
        featuresCol="z", regParam=1 / rows.count(), standardization=False, tol=1e-10
    )
    fitted = regression.setMaxIter(MAX_ITERATIONS["lbfgs"]).fit(scaler.transform(rows))
    _require_convergence("lbfgs", fitted.summary.totalIterations)
    return fitted.coefficients.toArray() / scales, fitted.intercept


def sum_indicator_weights(weights: np.ndarray) -> Column:
    """Sum the `weights` of a row's active indicators."""
    lookup = constant(weights.tolist(), "array<double>")
    return F.aggregate(
        active_indicator_indices(),
        F.lit(0.0),
        lambda total, index: total + lookup[index],
    )


@dataclass(frozen=True)
class LinearScorer:
    """A fitted linear model over unscaled features. Its score is the logit."""

    numbers: Sequence[str]
    weights: np.ndarray
    intercept: float
    centers: np.ndarray
    deviations: np.ndarray

    @classmethod
    def load(cls, path: str) -> "LinearScorer":
        values = json.loads(filesystem.read_text(SparkSession.active(), path))
        arrays = {
            name: np.array(values[name])
            for name in ("weights", "centers", "deviations")
        }
        return cls(**values | arrays)

    def save(self, path: str) -> None:
        text = json.dumps(vars(self), default=np.ndarray.tolist)
        filesystem.create_text_file_atomically(SparkSession.active(), path, text)

    def with_score(self, encoded: DataFrame, output_col: str) -> DataFrame:
        numeric = zip(
            self.numbers, self.weights.tolist(), self.centers.tolist(), strict=False
        )
        terms = (
            f"{weight}D * coalesce({feature}, {fill_value}D)"
            for feature, weight, fill_value in numeric
        )
        logit = F.expr(" + ".join(terms))
        if len(self.weights) > len(self.numbers):
            logit += sum_indicator_weights(self.weights[len(self.numbers) :])
        return encoded.withColumn(output_col, logit + self.intercept)

    def standardised(self) -> tuple[np.ndarray, float]:
        """Return the equivalent weights and intercept for zero-mean, unit-variance features."""
        return self.weights * self.deviations, self.intercept + float(
            self.weights @ self.centers
        )


@dataclass(frozen=True)
class Logistic:
    """Mean imputation, standard scaling and logistic regression with a unit L2 penalty.

    Centring only shifts the intercept and scaling only reweights the penalty, so the features are
    left untransformed and any indicators stay sparse.
    """

    numbers: Sequence[str] = FEATURE_NAMES
    solver: Solver = "newton"

    def fit(self, encoded: DataFrame) -> LinearScorer:
        has_indicators = "indicators" in encoded.columns
        count, means, sums_of_squares, nonzero_counts = encoded.agg(
            F.count("*"),
            F.array(*map(imputation_value, self.numbers)),
            F.array(*map(sum_squared_deviations, self.numbers)),
            (
                Summarizer.numNonZeros(F.col("indicators"))
                if has_indicators
                else F.array()
            ),
        ).first()
        frequencies = (
            nonzero_counts.toArray() if has_indicators else np.empty(0)
        ) / count
        stddevs = np.sqrt(
            np.concatenate(
                [np.array(sums_of_squares) / count, frequencies * (1 - frequencies)]
            )
        )
        scales = np.where(stddevs > 0, stddevs, 1.0)
        assembled = assemble_features(encoded, means, numbers=self.numbers)
        fitted = fit_weights(assembled, "features", scales, self.solver)
        return LinearScorer(
            self.numbers, *fitted, np.concatenate([means, frequencies]), stddevs
        )

    def fit_without(
        self, encoded: DataFrame, folds: Iterable[int]
    ) -> list[LinearScorer]:
        """Fit one model per held-out `fold`. Each fit computes its own means and scales."""
        train_sets = (encoded.filter(F.col("fold") != fold) for fold in folds)
        return run_concurrently(
            encoded.sparkSession, (partial(self.fit, train) for train in train_sets)
        )
