"""Isotonic calibration, fitted for many models at once.

The pool adjacent violators algorithm (Ayer et al., 1955) merges neighbouring scores into blocks
until their win rates are increasing. The result is independent of merge order, so pooling runs
first within slices of the score range and then across the remaining blocks. Few blocks remain: a
slice's block rates are distinct fractions, and n rows can produce only about n^(2/3) of those.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseline.operators.ordered import SLICE_COLUMN, with_range_slice

# Number of slices merged per intermediate group, before the final per-model pooling.
FAN_IN = 32

# Number of bins over [0, 1]. The bin is the join key for matching scores to curve segments.
GRID_CELLS = 4096


def _pool_adjacent_violators(blocks: pd.DataFrame) -> pd.DataFrame:
    """Pool adjacent violators. `blocks` must be sorted by key and score."""
    keys = pd.factorize(blocks["key"])[0].tolist()
    stack: list[tuple[int, int, int]] = []
    for idx, (size, positives) in enumerate(
        zip(blocks["size"], blocks["positives"], strict=True)
    ):
        start = idx
        while stack and keys[stack[-1][0]] == keys[idx]:
            _, prev_size, prev_positives = stack[-1]
            if prev_positives * size < positives * prev_size:
                break
            start = stack.pop()[0]
            size = size + prev_size
            positives = positives + prev_positives
        stack.append((start, size, positives))
    starts, sizes, positives = np.array(stack, dtype=np.int64).reshape(-1, 3).T
    upper_bounds = np.maximum.reduceat(blocks["high"].to_numpy(), starts)
    return blocks.iloc[starts].assign(
        high=upper_bounds, size=sizes, positives=positives
    )


def _pool_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return map(_pool_adjacent_violators, batches)


def _pool_group(blocks: pd.DataFrame) -> pd.DataFrame:
    return _pool_adjacent_violators(blocks.sort_values("low"))


def fit_isotonic_blocks(scores: DataFrame, key: str) -> DataFrame:
    """Fit isotonic regression per `key`, returning each block's `low`, `high` and `value`."""
    per_score = scores.groupBy(
        F.col(key).alias("key"), F.col("probability").alias("low")
    ).agg(F.count("*").alias("size"), F.sum("label").alias("positives"))
    blocks = with_range_slice(per_score, ["key"], ["low"]).withColumn(
        "high", F.col("low")
    )
    schema = blocks.schema
    return (
        blocks.sortWithinPartitions("key", "low")
        .mapInPandas(_pool_batches, schema)
        .withColumn(SLICE_COLUMN, F.floor(F.col(SLICE_COLUMN) / FAN_IN).cast("int"))
        .groupBy("key", SLICE_COLUMN)
        .applyInPandas(_pool_group, schema)
        .groupBy("key")
        .applyInPandas(_pool_group, schema)
        .select(
            "key", "low", "high", (F.col("positives") / F.col("size")).alias("value")
        )
    )


def calibrate_isotonic(fitting: DataFrame, applied: DataFrame, key: str) -> DataFrame:
    """Add `calibrated_probability` to `applied`, dropping rows whose key is not in `fitting`.

    The curve is interpolated linearly between blocks and is constant beyond the outermost ones.
    """
    block_window = Window.partitionBy("key").orderBy("low")
    segments = fit_isotonic_blocks(fitting, key).select(
        "*",
        F.when(F.row_number().over(block_window) > 1, F.col("low"))
        .otherwise(0.0)
        .alias("start"),
        F.lead("low", default=2.0).over(block_window).alias("end"),
        F.coalesce(F.lead("value").over(block_window), "value").alias("end_value"),
    )
    start = F.col("start")
    end = F.col("end")
    probability = F.col("probability")
    cells = F.sequence(
        F.floor(start * GRID_CELLS), F.floor(F.least(end, F.lit(1)) * GRID_CELLS)
    )
    join_conditions = [
        F.col(key) == F.col("_key"),
        F.floor(probability * GRID_CELLS) == F.col("cell"),
        (probability >= start) & (probability < end),
    ]
    curve = segments.withColumn("cell", F.explode(cells)).withColumnRenamed(
        "key", "_key"
    )
    fraction = F.greatest(probability - F.col("high"), F.lit(0)) / (end - F.col("high"))
    value = F.col("value") + fraction * (F.col("end_value") - F.col("value"))
    return applied.join(curve, join_conditions).select(
        *applied.columns, value.alias("calibrated_probability")
    )
