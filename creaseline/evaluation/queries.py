"""Metrics and calibration of the logged predictions in a folder of input tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.evaluation import metrics
from creaseline.evaluation.isotonic import calibrate_isotonic
from creaseline.evaluation.sigmoid import calibrate_sigmoid
from creaseline.evaluation.significance import compare_with_baseline
from creaseline.sources.lake import Lake
from creaseline.sources.tables import read_table

_RUN_KEYS = ["model", "split"]


def _read_scores(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    scores = metrics.usable_scores(read_table(spark, data_dir, "prediction_log"))
    return scores.filter(F.col("split") == split) if split else scores


def _calibrate_holdout(
    spark: SparkSession,
    data_dir: str,
    calibrate: Callable[[DataFrame, DataFrame, str], DataFrame],
) -> DataFrame:
    holdout = _read_scores(spark, data_dir, "holdout").groupBy("model", "probability")
    distinct_scores = holdout.agg(F.count("*").alias("n_samples"))
    calibrated = calibrate(
        _read_scores(spark, data_dir, "val"), distinct_scores, "model"
    )
    return calibrated.withColumnRenamed("probability", "predicted_probability")


def prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, log loss, Brier score and exact ROC AUC per model and split."""
    return metrics.compute_classification_metrics(
        _read_scores(spark, data_dir), _RUN_KEYS
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC per model and split, for very large prediction logs."""
    return metrics.approximate_roc_auc(_read_scores(spark, data_dir), _RUN_KEYS)


def confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per model, split and confidence band (high, medium or low)."""
    return metrics.summarize_confidence_bands(_read_scores(spark, data_dir), _RUN_KEYS)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best logged models by validation Brier score."""
    return metrics.build_leaderboard(_read_scores(spark, data_dir, "val"), ["model"])


def platt_calibrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Platt scaling on each model's validation scores and apply it to the holdout."""
    return _calibrate_holdout(spark, data_dir, calibrate_sigmoid)


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit isotonic regression on each model's validation scores and apply it to the holdout."""
    return _calibrate_holdout(spark, data_dir, calibrate_isotonic)


def baseline_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model with the baseline on four metrics, with 95% bootstrap intervals."""
    return compare_with_baseline(_read_scores(spark, data_dir))
