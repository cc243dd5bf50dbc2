"""Point-in-time lookups of a key's state as of the start of a day.

A timeline has the columns `key`, `day` and `state`: one row for each day on which the key had
events, holding its end-of-day state. `state.last_day` repeats the day, so every lookup result
includes the date of the latest event that contributed to it.

Events are reduced per day before the timeline windows are applied. Window partition size is
therefore bounded by the number of days, regardless of how many events a key has.

To update a timeline incrementally, pass `get_latest_states_before(timeline, day)` as `start`, with
only the events from that day on. The result is correct from each key's starting state onwards.
"""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseline.operators.keyed import latest_per_key
from creaseline.runtime import run_concurrently, lookup

# A timeline and a mapping from output column names to the keys to look up in it.
Lookup = tuple[DataFrame, dict[str, Column]]


def _select_keyed_events(
    events: DataFrame, key: Column, day: Column, values: dict[str, Column]
) -> DataFrame:
    value_cols = (value.alias(name) for name, value in values.items())
    return events.select(key.alias("key"), day.alias("day"), *value_cols).filter(
        "key IS NOT NULL"
    )


def running_totals(
    events: DataFrame,
    key: Column,
    day: Column,
    start: DataFrame | None = None,
    **values: Column,
) -> DataFrame:
    """Build a timeline whose state holds the cumulative `events` count and sum of each value.

    True counts as 1 and null as 0. Events with a null key are dropped.
    """
    measures = _build_measure_columns(values)
    daily = _select_keyed_events(events, key, day, measures).groupBy("key", "day")
    daily = daily.agg(*(F.sum(name).alias(name) for name in measures))
    if start is not None:
        daily = daily.unionByName(
            start.select("key", "day", "state.*").drop("last_day")
        )
    window = (
        Window.partitionBy("key")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = (F.sum(name).over(window).alias(name) for name in measures)
    return daily.select("key", "day", _state(*totals))


def rolling_totals(
    events: DataFrame,
    key: Column,
    day: Column,
    tie_break: Column,
    length: int,
    start: DataFrame | None = None,
    **values: Column,
) -> DataFrame:
    """Build a timeline like `running_totals`, but over each key's latest `length` events only.

    Within a day, events are ordered by `tie_break`. The extra column `latest` lists the events
    that make up each state, which incremental updates require.
    """
    measures = _build_measure_columns(values)
    keyed_events = _select_keyed_events(
        events, key, day, {"tie_break": tie_break, **measures}
    )
    candidates = latest_per_key(keyed_events, ["key", "day"], ["tie_break"], length)
    if start is not None:
        candidates = candidates.unionByName(start.select("key", F.inline("latest")))
    window = Window.partitionBy("key").orderBy("day", "tie_break")
    frame = window.rowsBetween(1 - length, 0)
    totals = (F.sum(name).over(frame).alias(name) for name in measures)
    latest = (
        F.collect_list(F.struct("day", "tie_break", *measures))
        .over(frame)
        .alias("latest")
    )
    is_day_end = ~F.lead("day").over(window).eqNullSafe(F.col("day"))
    states = candidates.select(
        "key", "day", _state(*totals), latest, is_day_end.alias("ends_day")
    )
    return states.filter("ends_day").drop("ends_day")


def get_latest_states_before(timeline: DataFrame, day: date) -> DataFrame:
    """Return each key's latest timeline row before `day`."""
    return latest_per_key(timeline.filter(F.col("day") < day), ["key"], ["day"])


def _build_measure_columns(values: dict[str, Column]) -> dict[str, Column]:
    measures = {
        name: F.coalesce(value.cast("bigint"), F.lit(0))
        for name, value in values.items()
    }
    return {"events": F.lit(1), **measures}


def _state(*totals: Column) -> Column:
    return F.struct(F.col("day").alias("last_day"), *totals).alias("state")


def with_prior_states(
    df: DataFrame, day: Column, lookups: Iterable[Lookup], *, own_events: bool = False
) -> DataFrame:
    """Add a struct column per lookup key with its state before the row's `day`, or null if none.

    Set `own_events` if the timelines were built from `df` itself. Every requested day is then
    already in its timeline, which saves a pass over `df`.

    The size of each state table is measured, and `df` is only shuffled for those too large to
    broadcast. The day is part of each join key, which spreads a hot key across partitions.
    """

    def resolve_states(timeline: DataFrame, keys: dict[str, Column]) -> Lookup:
        timeline = timeline.select("key", "day", "state")
        if own_events:
            return lookup(_lag_states(timeline)), keys
        probes = df.select(
            F.explode(F.array(*keys.values())).alias("key"), day.alias("day")
        )
        return lookup(_as_of_join_states(timeline, probes.distinct())), keys

    enriched = df
    jobs = (partial(resolve_states, *spec) for spec in lookups)
    for states, keys in run_concurrently(df.sparkSession, jobs):
        for name, key in keys.items():
            join_condition = [key == F.col("_key"), day == F.col("_day")]
            enriched = enriched.join(
                states.toDF("_key", "_day", name), join_condition, "left"
            )
            enriched = enriched.drop("_key", "_day")
    return enriched


def _lag_states(timeline: DataFrame) -> DataFrame:
    window = Window.partitionBy("key").orderBy("day")
    return timeline.withColumn("state", F.lag("state").over(window))


def _as_of_join_states(timeline: DataFrame, probes: DataFrame) -> DataFrame:
    """As-of join states to probes by forward fill. Probes sort first to exclude same-day states."""
    combined = timeline.unionByName(probes, allowMissingColumns=True)
    combined = combined.withColumn("is_probe", F.isnull("state"))
    probes_first = Window.partitionBy("key").orderBy("day", F.desc("is_probe"))
    frame = probes_first.rowsBetween(Window.unboundedPreceding, 0)
    filled = combined.withColumn("state", F.last("state", ignorenulls=True).over(frame))
    return filled.filter("is_probe").drop("is_probe")
