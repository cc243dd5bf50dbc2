"""Split a corpus into shuffled shards that each preserve its source distribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.llm.packing import PACKED_ROW_COLUMN, pack_row, unpack_rows
from creaseline.operators.ordered import with_position
from creaseline.runtime import scratch_table

_PHASE_STEPS = 1 << 20


def assign_shards(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it using proportional stratified interleaving.

    Rows are shuffled within their `source` by a hash of `seed` and `doc_id`. Dividing rank by source
    size spreads each source evenly between 0 and 1, so any contiguous range in that order preserves
    the source distribution. The rows are split into `shards` ranges whose row counts differ by at
    most one; slots are consecutive from 0. Only keys are sorted, in range partitions, so even a
    large source is spread across many tasks and the texts are shuffled only once.

    Every row is assigned. Null is treated as a separate source. Rows with duplicate ids, including
    nulls, are shuffled independently so that copies of a document do not cluster together. Other
    columns pass through, except that `shard` and `slot` are replaced. Empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    content_hash = F.xxhash64(F.struct("*").cast("string")).alias("content")
    row_id = F.monotonically_increasing_id().alias("serial")
    packed = scratch_table(
        docs.select(pack_row(), "doc_id", "source", content_hash, row_id), "unsharded"
    )

    shard_expr = f"(position - 1) * {shards} div group_size"
    assignments = _compute_interleaved_positions(
        packed.drop(PACKED_ROW_COLUMN), seed
    ).selectExpr(
        "serial",
        f"int({shard_expr}) AS shard",
        f"position - 1 - (({shard_expr}) * group_size + {shards - 1}) div {shards} AS slot",
    )
    sharded = packed.select(PACKED_ROW_COLUMN, "serial").join(assignments, "serial")
    return unpack_rows(sharded, shard=F.col("shard"), slot=F.col("slot"))


def _compute_interleaved_positions(keys: DataFrame, seed: int) -> DataFrame:
    """Return each `serial` with its global `position` and the total row count (`group_size`)."""
    shuffled = with_position(keys, ["doc_id"], ["content", "serial"]).select(
        "serial",
        "source",
        "doc_id",
        F.col("position").alias("occurrence"),
        F.xxhash64(F.lit(seed), "doc_id", "position").alias("draw"),
    )
    sort_keys = ["draw", "doc_id", "occurrence"]
    # Give each source its own phase offset so that tiny sources do not all land in the same shard.
    phase = (
        F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(_PHASE_STEPS)) / _PHASE_STEPS
    )
    fraction = ((F.col("position") - 1 + phase) / F.col("group_size")).alias("fraction")
    fractional_ranks = with_position(shuffled, ["source"], sort_keys).select(
        "serial", fraction, *sort_keys
    )
    return with_position(fractional_ranks, [], ["fraction", *sort_keys])


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new partition directory per shard. Reading its files in name order gives slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
