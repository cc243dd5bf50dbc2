"""Mix sources to target weights by upsampling and downsampling their documents.

Only one row per source is ever sorted or shuffled; documents just look up their source's rate.
A null source is treated as a separate source, and empty input produces empty output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.llm.packing import pack_row, unpack_rows
from creaseline.operators.ordered import with_position, with_running_total
from creaseline.runtime import broadcast_if_small, checkpoint

_SAMPLING_RESOLUTION = 1 << 53


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def compute_source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Sum `size` per `source` as `source_size`, in words, tokens or any other unit."""
    source_size = F.coalesce(F.sum(size), F.lit(0)).alias("source_size")
    return checkpoint(docs.groupBy("source").agg(source_size))


def with_cyclic_weights(
    sizes: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each source a `weight` from `cycle` round-robin, in code point order with nulls last."""
    sources = sizes.select("source", "source_size", F.isnull("source").alias("unnamed"))
    cycle_index = ((F.col("position") - 1) % len(cycle)).cast("int")
    return with_position(sources, [], ["unnamed", "source"]).select(
        "source", "source_size", F.get(F.lit(list(cycle)), cycle_index).alias("weight")
    )


def compute_source_targets(
    sources: DataFrame, share: float = 1.0, max_repeats: float = 3.0
) -> DataFrame:
    """Allocate a budget of `share` times the total `source_size` across sources by `weight`.

    Adds each source's `target` and the sampling `rate` needed to reach it. A target is capped at
    `max_repeats` times the source size, and the excess is redistributed to the other sources by
    weight. A source with no size, or with a null or non-positive weight, gets nothing.

    Sources reach their caps in order of cap-to-weight ratio (water-filling). Assuming that all
    sources before a given one are capped yields a budget per unit weight for the rest, and the
    maximum of these values is the correct one.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight")
    limit = (F.col("source_size") * float(max_repeats)).alias("limit")
    sources = checkpoint(sources.select("source", "source_size", weight, limit))
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    order_by = ["full_at", "source"]
    active_sources = sources.filter("weight > 0").withColumn(
        "full_at", F.col("limit") / F.col("weight")
    )
    for column in ("limit", "weight"):
        active_sources = with_running_total(active_sources, [], order_by, column).drop(
            "group_total"
        )
        active_sources = active_sources.withColumnRenamed(
            "total_before", f"{column}_before"
        )
    remaining_budget = share * (total_size or 0) - F.col("limit_before")
    remaining_weight = F.greatest(
        (total_weight or 0) - F.col("weight_before"), "weight"
    )
    budget_per_weight = (
        active_sources.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )

    target = F.least("limit", F.col("weight") * budget_per_weight)
    rate = F.coalesce(F.try_divide(target, F.col("source_size")), F.lit(0.0))
    return sources.withColumns({"target": target, "rate": rate}).drop("limit")


def with_targets(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Join `df` to `targets` on `source` with null-safe equality, dropping unmatched rows."""
    lookup = broadcast_if_small(targets.withColumnRenamed("source", "target_source"))
    return df.join(lookup, F.equal_null("source", "target_source")).drop(
        "target_source"
    )


def mix_sources(
    docs: DataFrame, targets: DataFrame, seed: int = 0, copy_column: str | None = None
) -> DataFrame:
    """Emit each document floor(rate) times, plus once more with probability rate - floor(rate).

    Sampling uses a hash of `seed` and `doc_id`, so it is deterministic across reruns and task
    retries, and rows with equal ids, including null, share a sample value. Duplicate rows are each
    resampled. All columns are preserved, except that `copy_column`, if given, is set to the
    zero-based copy index.
    """
    packed_rows = docs.select(pack_row(), "doc_id", "source")
    rate = F.col("rate")
    sample_value = (
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(_SAMPLING_RESOLUTION))
        / _SAMPLING_RESOLUTION
    )
    copy_count = (
        F.floor(rate) + (sample_value < rate - F.floor(rate)).cast("int")
    ).cast("int")
    resampled = with_targets(packed_rows, targets.select("source", "rate")).select(
        "row",
        F.posexplode(F.array_repeat(F.lit(True), copy_count)).alias("copy", "taken"),
    )
    return unpack_rows(
        resampled, **({copy_column: F.col("copy")} if copy_column else {})
    )
