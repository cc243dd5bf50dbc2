"""Skew-resistant operations over the ordered rows of a group.

A plain window sorts each group in a single task. Here the rows are range-partitioned into slices
of roughly equal size instead, so a skewed group spans many of them. Each slice is processed
independently, and only one or two summary rows per slice and group are combined afterwards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from creaseline.runtime import checkpoint

SLICE_COLUMN = "_slice"


def with_range_slice(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `SLICE_COLUMN`, a range partition ID that is non-decreasing in `keys`, then `order_by`.

    The range boundaries are sampled, so checkpoint the result before reading it more than once.
    """
    return df.repartitionByRange(*keys, *order_by).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def sum_before(value_col: str, window: WindowSpec) -> Column:
    """Sum `value_col` over the preceding rows of an ordered window; 0 for the first row."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value_col).over(cumulative_window) - F.col(value_col)


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `position`, the 1-based row number within the group, and `group_size`.

    If `keys` is empty, the whole table is one group. `order_by` should leave no ties.
    """
    sorted_df = with_range_slice(df, keys, order_by).sortWithinPartitions(
        *keys, *order_by
    )
    numbered = checkpoint(
        sorted_df.withColumn("_serial", F.monotonically_increasing_id())
    )
    slice_totals = numbered.groupBy(SLICE_COLUMN, *keys).agg(
        F.count("*").alias("_amount"), F.min("_serial").alias("_first")
    )
    return _with_slice_offsets(numbered, slice_totals, keys).select(
        *df.columns,
        (F.col("_offset") + F.col("_serial") - F.col("_first") + 1).alias("position"),
        F.col("_total").alias("group_size"),
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add `total_before`, the group's sum of `value_col` over preceding rows, and `group_total`."""
    partitioned = checkpoint(with_range_slice(df, keys, order_by))
    slice_totals = partitioned.groupBy(SLICE_COLUMN, *keys).agg(
        F.sum(value_col).alias("_amount")
    )
    local_sum = sum_before(
        value_col, Window.partitionBy(SLICE_COLUMN, *keys).orderBy(*order_by)
    )
    return _with_slice_offsets(
        partitioned.withColumn("_within", local_sum), slice_totals, keys
    ).select(
        *df.columns,
        (F.col("_offset") + F.col("_within")).alias("total_before"),
        F.col("_total").alias("group_total"),
    )


def _with_slice_offsets(
    df: DataFrame, slice_totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the group's `_amount` summed over earlier slices (`_offset`) and over all (`_total`)."""
    group_key = F.struct(F.lit(0), *keys)
    group_window = Window.partitionBy("_group")
    offsets = (
        slice_totals.withColumn("_group", group_key)
        .withColumn(
            "_offset", sum_before("_amount", group_window.orderBy(SLICE_COLUMN))
        )
        .withColumn("_total", F.sum("_amount").over(group_window))
        .drop(*keys)
    )
    return df.withColumn("_group", group_key).join(offsets, [SLICE_COLUMN, "_group"])


def build_value_history(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Build an SCD Type 2 history: one row per interval in which a key's value was unchanged.

    `df` holds one observation per key and `time_col`. The result has the keys, the value,
    `valid_from`, `valid_to` (null for the current version) and the observation count, `sightings`.
    Null is treated as a regular value, and reverting to an earlier value starts a new version.
    """
    observations = with_range_slice(
        df.select(*keys, time_col, value_col), keys, [time_col]
    ).select(
        SLICE_COLUMN,
        *keys,
        value_col,
        F.col(time_col).alias("valid_from"),
        F.lit(None).cast(df.schema[time_col].dataType).alias("valid_to"),
        F.lit(1).alias("sightings"),
    )
    slice_versions = _merge_adjacent_intervals(
        observations, [SLICE_COLUMN, *keys], value_col
    )
    # Only a slice's first and last versions can cross a slice boundary. Interior versions are
    # final, so each passes through the second merge in its own group.
    is_interior = (F.col("_version") > 1) & F.col("valid_to").isNotNull()
    flagged = slice_versions.withColumn(
        "_alone", F.when(is_interior, F.col("valid_from"))
    )
    merged = _merge_adjacent_intervals(flagged, [*keys, "_alone"], value_col)
    return merged.select(*keys, value_col, "valid_from", "valid_to", "sightings")


def _merge_adjacent_intervals(
    intervals: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Close each open interval at the start of the next, merging the two if their values match."""
    window = Window.partitionBy(*keys).orderBy("valid_from")
    open_value = F.when(F.col("valid_to").isNull(), F.struct(value_col))
    with_bounds = intervals.withColumns(
        {
            "_starts": ~F.lag(open_value).over(window).eqNullSafe(F.struct(value_col)),
            "_ends": F.coalesce("valid_to", F.lead("valid_from").over(window)),
        }
    )
    return (
        with_bounds.withColumn(
            "_version", F.sum(F.col("_starts").cast("int")).over(window)
        )
        .groupBy(*keys, "_version", value_col)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("_ends", "valid_from").alias("valid_to"),
            F.sum("sightings").alias("sightings"),
        )
    )


def top_rows(
    df: DataFrame, order_by: Sequence[str], count: int, *, last: bool = False
) -> DataFrame:
    """Return the first (or `last`) `count` rows by `order_by`, with `position` ascending from 1."""
    limited = df.orderBy(*order_by, ascending=not last).limit(count)
    entry = F.struct(*order_by, F.struct(*df.columns).alias("_row"))
    sorted_entries = limited.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return sorted_entries.select(
        F.posexplode("entries").alias("index", "entry")
    ).select((F.col("index") + 1).cast("bigint").alias("position"), "entry._row.*")
