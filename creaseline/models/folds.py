"""Stratified cross-validation folds that preserve chronological order."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from creaseline.operators.ordered import with_position
from creaseline.runtime import collect_bounded

FOLDS = 3

_ORDER = ("match_date", "match_id")


def require_labels(train: DataFrame, at_least: int) -> None:
    """Raise ValueError if either class has fewer than `at_least` training rows."""
    counts = train.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    if min(counts) < at_least:
        raise ValueError(
            f"training needs {at_least} rows of each label, but has {tuple(counts)}"
        )


def with_folds(train: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Add a 1-based `fold` by splitting each class, in date order, into near-equal folds.

    Earlier folds take the remainder. Equivalent to `ntile` without sorting a whole class in one task.
    Only the keys are ranked. Full rows are not shuffled but compared with each fold's first key,
    so duplicate rows always share a fold. Labels must be 0 or 1.
    """
    ranked = with_position(train.select("label", *_ORDER), ["label"], _ORDER)
    base_size = F.expr(f"group_size div {num_folds}")
    remainder = F.col("group_size") % num_folds
    fold_starts = [
        fold * base_size + F.least(F.lit(fold), remainder) + 1
        for fold in range(1, num_folds)
    ]
    boundaries = ranked.filter(F.col("position").isin(fold_starts))

    def is_at_or_after(boundary: Row) -> Column:
        key = (
            F.lit(boundary[name]).cast(train.schema[name].dataType).alias(name)
            for name in _ORDER
        )
        return F.col("label").eqNullSafe(boundary["label"]) & (
            F.struct(*_ORDER) >= F.struct(*key)
        )

    conditions = map(
        is_at_or_after,
        collect_bounded(boundaries, 2 * (num_folds - 1), "borders between folds"),
    )
    return train.withColumn(
        "fold", sum((condition.cast("int") for condition in conditions), F.lit(1))
    )
