"""Key-based deduplication, filtering and change detection."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from creaseline.runtime import (
    checkpoint,
    fits_broadcast,
    apply_join_hint,
    broadcast_size_expr,
)

# Limits on the buckets that summarize a batch's keys and on the ranges that cover them.
MAX_CELLS = 50_000
MAX_RANGES = 16
# Up to this many keys are also pushed down to the scan as an IN list.
MAX_IN_LIST_KEYS = 256

_KEY_PREFIX_BYTES = 128


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str], count: int = 1
) -> DataFrame:
    """Return the top `count` rows per key, in descending order of the `version` columns.

    Spark applies the limit in every input partition before the shuffle, so a hot key shuffles
    only `count` rows per partition.
    """
    newest_first = Window.partitionBy(*keys).orderBy(
        *(F.desc(name) for name in version)
    )
    ranked = rows.withColumn("_age", F.row_number().over(newest_first))
    return ranked.filter(F.col("_age") <= count).drop("_age")


@dataclass(frozen=True)
class KeySet:
    """The distinct keys of a batch, with their ranges and broadcast eligibility computed once.

    `in_range` covers the first key column with ranges that exclude the widest gaps. It is pushed
    down to the Parquet scan, so a batch of new keys with a few old ones skips the files in between.
    A small batch also adds an IN list, which lets Parquet's Bloom filters and dictionaries prune
    row groups within the ranges.
    """

    names: list[str]
    keys: DataFrame
    in_range: Column
    is_broadcast: bool

    @staticmethod
    def of(batch: DataFrame, names: list[str]) -> "KeySet":
        keys = batch.select(names).distinct()
        first_key = F.col(names[0])
        buckets = _bucket_keys_by_prefix(keys)
        ranges = (
            first_key.between(F.lit(low), F.lit(high))
            for low, high in _compute_covering_ranges(buckets)
        )
        in_range = reduce(or_, ranges, F.lit(False))
        if len(buckets) <= MAX_IN_LIST_KEYS and buckets["low"].equals(buckets["high"]):
            in_range &= first_key.isin(buckets["low"].drop_null().to_pylist())
        size = sum(buckets["size"].to_pylist())
        return KeySet(
            names, apply_join_hint(keys, size), in_range, fits_broadcast(size)
        )

    def narrowed_to(self, rows: DataFrame) -> "KeySet":
        """Restrict the set to the keys present in `rows`, unless it is already broadcast.

        A large batch may be small enough to broadcast once its new keys are dropped.
        """
        if self.is_broadcast:
            return self
        return KeySet.of(
            checkpoint(self.matching(rows.select(self.names).distinct())), self.names
        )

    def matching(self, rows: DataFrame) -> DataFrame:
        matched = rows.filter(self.in_range).join(self.keys, self.names, "left_semi")
        return matched.select(rows.columns)

    def others(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.keys, self.names, "left_anti").select(rows.columns)


def _bucket_keys_by_prefix(keys: DataFrame) -> pa.Table:
    """Bucket keys by prefix and return each bucket's `low` and `high` bounds and its `size`.

    Most batches get one bucket per key. For larger ones the prefix (`beginning`) is shortened until
    there are at most `MAX_CELLS` buckets.
    """
    first_key, prefix_len = keys.schema[0], _KEY_PREFIX_BYTES
    key_str = F.col(first_key.name).cast("string")
    if isinstance(first_key.dataType, IntegralType):
        key_str = F.lpad(key_str, 20, "0")
    while True:
        buckets = keys.groupBy(F.substring(key_str.cast("binary"), 1, prefix_len))
        buckets = buckets.agg(
            F.min(first_key.name), F.max(first_key.name), broadcast_size_expr()
        )
        collected = (
            buckets.toDF("beginning", "low", "high", "size")
            .limit(MAX_CELLS + 1)
            .toArrow()
        )
        if len(collected) <= MAX_CELLS:
            return collected
        prefixes = collected["beginning"].drop_null().to_pylist()
        while 2 * len({prefix[:prefix_len] for prefix in prefixes}) > MAX_CELLS:
            prefix_len = min(prefix_len, max(map(len, prefixes))) - 1


def _compute_covering_ranges(buckets: pa.Table) -> list[tuple]:
    buckets = buckets.drop_null().sort_by("low")
    positions = [
        int.from_bytes(b.ljust(_KEY_PREFIX_BYTES, b"\0"))
        for b in buckets["beginning"].to_pylist()
    ]
    widest_gaps = sorted(
        range(1, len(positions)), key=lambda i: positions[i - 1] - positions[i]
    )
    bounds = sorted({0, *widest_gaps[: MAX_RANGES - 1], len(positions)})
    lows, highs = buckets["low"], buckets["high"]
    return [
        (lows[start].as_py(), pc.max(highs[start:end]).as_py())
        for start, end in pairwise(bounds)
    ]


def find_changed_keys(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose rows were inserted, updated or deleted between two table versions.

    Rows are compared by the sum of their 64-bit hashes, so only one number per key is shuffled.
    """
    row_hash = F.xxhash64(*new.columns, *map(F.isnull, new.columns)).cast(
        "decimal(28, 0)"
    )
    hashes = new.select(*keys, row_hash.alias("_sum")).union(
        old.select(*keys, -row_hash)
    )
    return (
        hashes.groupBy(*keys)
        .agg(F.sum("_sum").alias("_sum"))
        .filter("_sum != 0")
        .drop("_sum")
    )


def filter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the `stored` rows whose key occurs in `batch`. A small batch avoids shuffling them."""
    return KeySet.of(batch, keys).matching(stored)


def drop_stale_rows(
    rows: DataFrame, stored: DataFrame, keys: list[str], version: Sequence[str]
) -> DataFrame:
    """Return the `rows` whose key is not stored yet, or is stored with a lower version.

    `rows` is read more than once, so cache it if it is expensive to compute.
    """
    existing = filter_by_batch_keys(stored, rows, keys).select(
        *(F.col(key).alias(f"_held_{key}") for key in keys),
        F.struct(*version).alias("_held"),
    )
    keys_match = [F.col(key) == F.col(f"_held_{key}") for key in keys]
    return rows.join(
        existing, [*keys_match, F.col("_held") >= F.struct(*version)], "left_anti"
    )
