"""Tests for incremental refresh, which should match a full rebuild without rewriting most files."""

import random
from datetime import date

import pytest
from creaseline.features import tables
from creaseline.ingest.matches import DELIVERIES, MATCHES
from creaseline.operators.keyed import find_changed_keys
from creaseline.runtime import create_local_df
from creaseline.sources.lake import Lake
from creaseline.sources.layout import get_input_files
from tests import builders as make
from tests.support import collect_sorted_tuples


def make_season_matches(count: int) -> list[dict]:
    rng, matches = random.Random(0), []
    for i in range(count):
        home, away = rng.sample("ABCD", 2)
        winner = rng.choice([home, home, away, away, None])
        venue = rng.choice(["X", "Y", None])
        matches.append(
            make.match(str(100 + i), i // 3, home, away, winner, venue=venue)
        )
    return matches


def stored_files(lake: Lake, *table_names: str) -> dict[str, set[str]]:
    return {name: get_input_files(lake.read(name)) for name in table_names}


def test_find_changed_keys_detects_null_position_changes_and_duplicates(spark):
    old_rows = [
        (1, "a", None),
        (2, "a", "b"),
        (3, "a", "b"),
        (4, "a", "b"),
        (4, "c", "d"),
    ]
    new_rows = [
        (1, None, "a"),
        *[(2, "a", "b")] * 3,
        (4, "c", "d"),
        (4, "a", "b"),
        (5, None, None),
    ]
    snapshots = (
        create_local_df(spark, rows, "key int, one string, two string")
        for rows in (old_rows, new_rows)
    )
    assert collect_sorted_tuples(find_changed_keys(*snapshots, ["key"])) == [
        (1,),
        (2,),
        (3,),
        (5,),
    ]
