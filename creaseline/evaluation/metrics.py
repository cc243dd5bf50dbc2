"""Evaluation metrics for predicted probabilities.

A `scores` DataFrame has a `probability`, a 0/1 `label` and any grouping columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseline.functions.probability import clip, confidence_band
from creaseline.operators.ordered import (
    SLICE_COLUMN,
    with_range_slice,
    sum_before,
    top_rows,
)

METRIC_NAMES = ("n_samples", "accuracy", "log_loss", "brier_score", "roc_auc")

# Each class is summarised by this many quantiles, with a relative rank error of at most
# 1 / `_SKETCH_ACCURACY`. That keeps the approximate ROC AUC within 0.003 of the exact value.
_SKETCH_POINTS = 500
_SKETCH_ACCURACY = 2000


def usable_scores(prediction_log: DataFrame) -> DataFrame:
    """Convert the prediction log to scores, keeping rows with a valid probability and label."""
    scores = prediction_log.withColumnsRenamed(
        {"predicted_probability": "probability", "actual_outcome": "label"}
    )
    return scores.filter("probability BETWEEN 0 AND 1 AND label IN (0, 1)")


def is_correct() -> Column:
    return ((F.col("probability") >= 0.5) == (F.col("label") == 1)).cast("int")


def squared_error() -> Column:
    return (F.col("probability") - F.col("label")) ** 2


def log_loss() -> Column:
    probability = clip(F.col("probability"))
    return -F.log(F.when(F.col("label") == 1, probability).otherwise(1 - probability))


def compute_classification_metrics(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `METRIC_NAMES` per group. ROC AUC is exact, and null if a class is missing.

    AUC needs each score's rank. Ranks are computed within slices of the score range and then
    across the slice totals, so no single task has to process all of a model's scores.
    """
    per_score = scores.groupBy(*keys, "probability").agg(
        F.sum("label").alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
        F.sum(is_correct()).alias("correct"),
        F.sum(log_loss()).alias("log_loss"),
        F.sum(squared_error()).alias("squared_error"),
    )
    slices = with_range_slice(_with_tied_pairs(per_score), keys, ["probability"])
    per_slice = _merge_score_ranges(slices, [SLICE_COLUMN, *keys], "probability")
    n_samples = F.col("positives") + F.col("negatives")
    return _merge_score_ranges(per_slice, keys, SLICE_COLUMN).select(
        *keys,
        n_samples.alias("n_samples"),
        (F.col("correct") / n_samples).alias("accuracy"),
        (F.col("log_loss") / n_samples).alias("log_loss"),
        (F.col("squared_error") / n_samples).alias("brier_score"),
        _roc_auc(),
    )


def _with_tied_pairs(per_score: DataFrame) -> DataFrame:
    """Initialise the concordant pair count, with each tied positive-negative pair counting 0.5."""
    return per_score.withColumn("ordered_pairs", F.expr("0.5D * positives * negatives"))


def _roc_auc() -> Column:
    return F.expr("try_divide(ordered_pairs, double(positives) * negatives) AS roc_auc")


def _merge_score_ranges(
    ranges: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Aggregate score ranges, adding concordant pairs of positives with lower-range negatives."""
    negatives_below = sum_before(
        "negatives", Window.partitionBy(*keys).orderBy(order_col)
    ).cast("double")
    ranked = ranges.withColumn(
        "ordered_pairs", F.col("ordered_pairs") + negatives_below * F.col("positives")
    )
    sum_cols = (name for name in ranges.columns if name not in (*keys, order_col))
    return ranked.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in sum_cols))


def approximate_roc_auc(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Approximate ROC AUC in a single pass, using evenly spaced quantiles of each class.

    Only sketches are shuffled, and the error bound holds however tightly the scores cluster.
    """
    midpoints = ", ".join(
        f"{(i + 0.5) / _SKETCH_POINTS}D" for i in range(_SKETCH_POINTS)
    )
    quantile_levels = F.expr(f"array({midpoints})")
    per_class = scores.groupBy(*keys, "label").agg(
        F.count("*").alias("size"),
        F.percentile_approx("probability", quantile_levels, _SKETCH_ACCURACY).alias(
            "quantiles"
        ),
    )
    is_positive = F.col("label") == 1
    points = (
        per_class.withColumn("probability", F.explode("quantiles"))
        .groupBy(*keys, "probability")
        .agg(
            F.sum(F.when(is_positive, F.col("size")).otherwise(0)).alias("positives"),
            F.sum(F.when(~is_positive, F.col("size")).otherwise(0)).alias("negatives"),
        )
    )
    return _merge_score_ranges(_with_tied_pairs(points), keys, "probability").select(
        *keys,
        *(
            F.expr(f"{name} DIV {_SKETCH_POINTS} AS {name}")
            for name in ("positives", "negatives")
        ),
        _roc_auc(),
    )


def summarize_confidence_bands(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's accuracy in the high, medium and low confidence bands."""
    probability = F.col("probability")
    return scores.groupBy(*keys, confidence_band(probability).alias("confidence")).agg(
        F.count("*").alias("n_samples"),
        F.avg(F.greatest(probability, 1 - probability)).alias(
            "mean_favourite_probability"
        ),
        F.avg(is_correct()).alias("accuracy"),
    )


def build_leaderboard(
    scores: DataFrame, keys: Sequence[str], top_n: int = 10
) -> DataFrame:
    """Return the `top_n` groups with the lowest Brier score.

    Scores are compared at nine decimal places to ignore floating-point noise from summation
    order. Ties are broken by `keys`.
    """
    candidates = scores.groupBy(*keys).agg(
        F.count("*").alias("n_samples"),
        F.avg(squared_error()).alias("brier_score"),
        F.avg(is_correct()).alias("accuracy"),
    )
    rounded_df = candidates.withColumn("compared", F.round("brier_score", 9))
    top_df = top_rows(rounded_df, ["compared", *keys], top_n)
    return top_df.select(F.col("position").cast("int"), *candidates.columns)
