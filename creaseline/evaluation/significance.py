"""Test whether a model differs significantly from the baseline, using a paired bootstrap.

Each replicate samples n of the n matches with replacement. Matches are numbered and split into
blocks. Each block independently derives its draw count by recursively bisecting the range with
seeded binomial draws, then samples uniformly from its own matches. This is an exact bootstrap at
any scale, and only one block is processed at a time per task. All four metrics are functions of
sums, so each block emits only partial sums.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.evaluation.metrics import is_correct, log_loss, squared_error
from creaseline.functions.probability import equal_width_bin
from creaseline.operators.ordered import with_position

BOOTSTRAP_REPLICATES = 2000
BLOCK_MATCHES = 16_384

_RUN_KEYS = ["model", "split"]
_CALIBRATION_BINS = 10
_MEAN_METRICS = ("accuracy", "log_loss", "brier_score")
_SUM_COLUMNS = (
    "size",
    *_MEAN_METRICS,
    *(f"excess_{number}" for number in range(_CALIBRATION_BINS)),
)
_PAIRED_SUM_COLUMNS = [
    f"{side}_{name}" for side in ("own", "baseline") for name in _SUM_COLUMNS
]

# Further digits depend on summation order and would make identical models appear different.
_DECIMALS = 12


def compare_with_baseline(
    scores: DataFrame,
    baseline: str = "baseline",
    confidence_level: float = 0.95,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Compute each other model's `difference` from `baseline`, per `split` and `metric`.

    Uses all rows of the `n_matches` matches that both models scored in the split. The metrics are
    accuracy, log loss, Brier score and expected calibration error. `is_clear` is true if the
    confidence interval [`ci_low`, `ci_high`] excludes 0. The result is independent of row order.
    """
    numbered = with_position(
        _compute_paired_sums(scores, baseline), _RUN_KEYS, ["match_id"]
    )
    blocks = numbered.withColumn("block", F.expr(f"(position - 1) div {BLOCK_MATCHES}"))
    ddl = ", ".join(f"{name} double" for name in _PAIRED_SUM_COLUMNS)
    resample = partial(_resample_block, BLOCK_MATCHES, replicates, seed)
    block_sums = blocks.groupBy(*_RUN_KEYS, "block").applyInArrow(
        lambda matches: resample(matches),
        f"model string, split string, n_matches bigint, replicate bigint, {ddl}",
    )
    totals = block_sums.groupBy(*_RUN_KEYS, "n_matches", "replicate").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in _PAIRED_SUM_COLUMNS)
    )
    model_exprs = _build_metric_exprs("own")
    baseline_exprs = _build_metric_exprs("baseline")
    diff_entries = ", ".join(
        f"'{name}', round({model_exprs[name]} - {baseline_exprs[name]}, {_DECIMALS})"
        for name in model_exprs
    )
    ci_quantiles = (
        f"array({(1 - confidence_level) / 2}D, {(1 + confidence_level) / 2}D)"
    )
    return (
        totals.selectExpr("*", f"explode(map({diff_entries})) AS (metric, gap)")
        .groupBy(*_RUN_KEYS, "metric", "n_matches")
        .agg(
            F.expr("max(gap) FILTER (WHERE replicate = 0) AS difference"),
            F.expr(
                f"percentile(gap, {ci_quantiles}) FILTER (WHERE replicate > 0) AS ends"
            ),
        )
        .selectExpr("* EXCEPT (ends)", "ends[0] AS ci_low", "ends[1] AS ci_high")
        .withColumn("is_clear", F.expr("ci_low > 0 OR ci_high < 0"))
    )


def _compute_paired_sums(scores: DataFrame, baseline: str) -> DataFrame:
    """Return one row per run and match, with `_SUM_COLUMNS` for the model and the baseline."""
    bin_number = equal_width_bin(
        F.col("probability"), _CALIBRATION_BINS, right_closed=False
    )
    residuals = (
        F.expr(f"if(bin = {n + 1}, label - probability, 0)")
        for n in range(_CALIBRATION_BINS)
    )
    terms = (F.lit(1), is_correct(), log_loss(), squared_error(), *residuals)
    join_keys = ["split", "match_id"]
    sums = (
        scores.withColumn("bin", bin_number)
        .groupBy(*join_keys, "model")
        .agg(*map(F.sum, terms))
    )
    model_sums = sums.filter(F.col("model") != baseline).toDF(
        *join_keys, "model", *_PAIRED_SUM_COLUMNS[: len(_SUM_COLUMNS)]
    )
    baseline_sums = sums.filter(F.col("model") == baseline).drop("model")
    return model_sums.join(
        baseline_sums.toDF(*join_keys, *_PAIRED_SUM_COLUMNS[len(_SUM_COLUMNS) :]),
        join_keys,
    )


def _build_metric_exprs(prefix: str) -> dict[str, str]:
    calibration_error = " + ".join(
        f"abs({prefix}_excess_{i})" for i in range(_CALIBRATION_BINS)
    )
    totals = {name: f"{prefix}_{name}" for name in _MEAN_METRICS} | {
        "ece": calibration_error
    }
    return {name: f"({total}) / {prefix}_size" for name, total in totals.items()}


def sample_block_counts(
    block: int, block_size: int, total: int, replicates: int, seed: int
) -> np.ndarray:
    """Return how many of each replicate's `total` draws fall in the given block."""
    low = 0
    high = -(-total // block_size)
    draws = np.full(replicates, total)
    while high - low > 1:
        mid = (low + high) // 2
        left_fraction = (
            (mid - low)
            * block_size
            / (min(high * block_size, total) - low * block_size)
        )
        left_draws = np.random.default_rng([seed, low, high]).binomial(
            draws, left_fraction
        )
        low, high, draws = (
            (low, mid, left_draws) if block < mid else (mid, high, draws - left_draws)
        )
    return draws


def _resample_block(
    block_size: int, replicates: int, seed: int, matches: pa.Table
) -> pa.Table:
    """Compute one block's partial sums for each replicate. Replicate 0 is the original sample."""
    first_row = matches.slice(0, 1).to_pylist()[0]
    n_rows = len(matches)
    sums = np.column_stack(
        matches.sort_by("position").select(_PAIRED_SUM_COLUMNS).columns
    ).astype(float)
    block = first_row["block"]
    total = first_row["group_size"]
    rng = np.random.default_rng([seed, block, block + 1])
    totals = [sums.sum(axis=0)]
    for draws in sample_block_counts(block, block_size, total, replicates, seed):
        totals.append(
            np.bincount(rng.integers(n_rows, size=draws), minlength=n_rows) @ sums
        )
    run_metadata = {
        "model": first_row["model"],
        "split": first_row["split"],
        "n_matches": total,
    }
    return pa.table(
        {name: pa.repeat(value, len(totals)) for name, value in run_metadata.items()}
        | {"replicate": np.arange(len(totals))}
        | dict(zip(_PAIRED_SUM_COLUMNS, np.array(totals).T, strict=True))
    )
