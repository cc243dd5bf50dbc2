import itertools
import random

import pytest
from pyspark.sql import functions as F

from creaseline.operators import keyed, ordered, timelines
from creaseline.runtime import create_local_df
from tests.builders import day
from tests.support import physical_plan, records, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def events():
    """Return skewed (key, time, value) rows that include a hot key and a null key."""
    rng = random.Random(3)
    keys = ["hot"] * 6 + ["a", "z", None]
    values = [1] * 9 + [2, None]
    return [
        (rng.choice(keys), time, rng.choice(values))
        for time in rng.sample(range(999), 400)
    ]


@pytest.fixture
def frame(spark, events):
    return create_local_df(
        spark, events, "key string, time int, value int"
    ).repartition(5)


def group_events_by_key(events):
    for key in {key for key, _, _ in events}:
        yield key, sorted((time, value) for k, time, value in events if k == key)


def test_hot_key_is_split_across_range_slices(frame):
    sizes = (
        ordered.with_range_slice(frame, ["key"], ["time"])
        .groupBy(ordered.SLICE_COLUMN)
        .count()
        .collect()
    )
    assert max(size for _, size in sizes) < 100


def test_positions_match_python_sort(frame, events):
    ranked_df = ordered.with_position(frame, ["key"], ["time"])
    assert set(
        collect_sorted_tuples(ranked_df, "key", "time", "position", "group_size")
    ) == {
        (key, time, position, len(rows))
        for key, rows in group_events_by_key(events)
        for position, (time, _) in enumerate(rows, start=1)
    }
    global_ranks = collect_sorted_tuples(
        ordered.with_position(frame, [], ["time"]), "time", "position"
    )
    assert [position for _, position in global_ranks] == list(range(1, len(events) + 1))
    assert ordered.with_position(frame.filter("time < 0"), [], ["time"]).isEmpty()


def test_running_totals_match_python_sum(frame, events):
    totals_df = ordered.with_running_total(frame, ["key"], ["time"], "time")
    assert set(
        collect_sorted_tuples(totals_df, "key", "time", "total_before", "group_total")
    ) == {
        (key, time, sum(t for t, _ in rows if t < time), sum(t for t, _ in rows))
        for key, rows in group_events_by_key(events)
        for time, _ in rows
    }


@pytest.mark.parametrize("coarseness", [1, 100])
def test_value_history_merges_versions_across_slices(spark, events, coarseness):
    events = [(key, time, value and value // coarseness) for key, time, value in events]
    events = [event for event in events if coarseness == 1 or event[2] is not None]
    expected = set()
    for key, rows in group_events_by_key(events):
        runs = [list(run) for _, run in itertools.groupby(rows, key=lambda row: row[1])]
        for run, end in zip(
            runs, [next_run[0][0] for next_run in runs[1:]] + [None], strict=True
        ):
            expected.add((key, run[0][1], run[0][0], end, len(run)))
    events_df = create_local_df(spark, events, "key string, time int, value int")
    versions = collect_sorted_tuples(
        ordered.build_value_history(events_df, ["key"], "time", "value")
    )
    assert (set(versions), len(versions)) == (expected, len(expected))


def test_latest_per_key_limits_rows_before_shuffle(frame, events):
    latest_df = keyed.latest_per_key(frame, ["key"], ["time"], 2)
    expected = {
        (key, *row) for key, rows in group_events_by_key(events) for row in rows[-2:]
    }
    assert set(collect_sorted_tuples(latest_df)) == expected
    assert "row_number(), 2, Partial" in physical_plan(latest_df)


def test_drop_stale_rows_keeps_newer_versions_and_new_keys(spark):
    target_df = create_local_df(
        spark, [("a", 2), ("b", 2), ("c", 2)], "key string, version int"
    )
    batch_df = create_local_df(
        spark, [("a", 1), ("b", 2), ("c", 3), ("d", 0)], "key string, version int"
    )
    assert collect_sorted_tuples(
        keyed.drop_stale_rows(batch_df, target_df, ["key"], ["version"])
    ) == [("c", 3), ("d", 0)]


def test_point_in_time_lookup_uses_only_prior_days(spark, frame, events):
    key = F.col("key")
    event_date = F.date_add(F.lit(day(0)), (F.col("time") / 100).cast("int") * 2)
    requests = [
        (k, day(offset)) for k in ("hot", "a", "new", None) for offset in range(-1, 21)
    ]
    total = F.col("value")
    lookups = [
        (timelines.running_totals(frame, key, event_date, total=total), {"all": key}),
        (
            timelines.rolling_totals(
                frame, key, event_date, F.col("time"), 5, total=total
            ),
            {"recent": key},
        ),
    ]
    requests_df = create_local_df(spark, requests, "key string, day date")
    result_df = timelines.with_prior_states(requests_df, F.col("day"), lookups)

    def expected_state(prior_events):
        if not prior_events:
            return None
        total = sum(value or 0 for _, value in prior_events)
        return {
            "last_day": day(prior_events[-1][0] // 100 * 2),
            "events": len(prior_events),
            "total": total,
        }

    actual = records(result_df)
    history = dict(group_events_by_key(events)) | {None: [], "new": []}
    assert len(actual) == len(requests)
    for row in actual:
        prior_events = [
            event
            for event in history[row["key"]]
            if day(event[0] // 100 * 2) < row["day"]
        ]
        assert (row["all"], row["recent"]) == (
            expected_state(prior_events),
            expected_state(prior_events[-5:]),
        )
