from collections import Counter

import pandas as pd
import pytest

from creaseline.models import grounds, queries, strength
from creaseline.runtime import create_local_df
from tests import builders as make
from tests.support import read_input_records, records

ALIAS_SCHEMA = "venue_alias string, page_title string"
COORDINATES_SCHEMA = "page_title string, latitude double, longitude double"


def assert_wins_match_expected(ratings: list[dict], results: Counter) -> None:
    """Assert that each team's predicted wins equal its observed wins plus a pseudocount of one."""
    strengths = {(row["season"], row["team"]): row["strength"] for row in ratings}
    predicted = Counter(
        {team: 2 * rating / (rating + 1) for team, rating in strengths.items()}
    )
    played, won = Counter(), Counter()
    for (season, winner, loser), count in results.items():
        won[season, winner] += count
        for team in (winner, loser):
            win_prob = strengths[season, team] / (
                strengths[season, winner] + strengths[season, loser]
            )
            predicted[season, team] += count * win_prob
            played[season, team] += count
    for row in ratings:
        team = row["season"], row["team"]
        assert (row["played"], row["won"]) == (played[team], won[team])
        assert predicted[team] == pytest.approx(won[team] + 1, abs=1e-5)


def test_strengths_converge_for_large_imbalanced_win_counts():
    wins = {
        "AB": 10**9,
        "BC": 10**9,
        "CB": 3 * 10**8,
        "CD": 10**8,
        "EF": 1,
        "DG": 10**7,
    }
    results = Counter({("2022", *pair): count for pair, count in wins.items()})
    pairs_pdf = pd.DataFrame(
        [(*key, count) for key, count in results.items()],
        columns=["season", "winner", "loser", "count"],
    )
    assert_wins_match_expected(
        strength.rate_season(pairs_pdf).to_dict("records"), results
    )


def test_unseen_venue_is_clustered_with_similar_venues(spark):
    venue_stats = {
        "Flat 1": ("2022", 4),
        "Flat 2": ("2022", 4),
        "Slow 1": ("2022", 0),
        "Slow 2": ("2022", 0),
        "Flat new": ("2023", 4),
        "Slow new": ("2023", 0),
        " slow  1": ("2024", 99),
    }
    matches = [
        make.match(v, 0, "A", "B", "A", venue=v, season=s)
        for v, (s, _) in venue_stats.items()
    ]
    balls = [
        make.delivery_row(venue, over=over, runs_batter=runs, runs_total=runs)
        for venue, (_, runs) in venue_stats.items()
        for over in range(100)
    ]
    clustered_df = grounds.cluster_venues(
        make.table(spark, "silver_matches", matches),
        make.table(spark, "silver_deliveries", balls),
        create_local_df(spark, [("Slow 1", "Slow_One")], ALIAS_SCHEMA),
        create_local_df(spark, [("Slow_One", 10.0, 20.0)], COORDINATES_SCHEMA),
        clusters=2,
    )
    rows = {row["venue"]: row for row in records(clustered_df)}
    groups = {(venue.split()[0].lower(), row["cluster"]) for venue, row in rows.items()}
    assert len(groups) == len({cluster for _, cluster in groups}) == 2
    assert rows[" slow  1"]["ground"] == "Slow_One"
    assert {v for v, row in rows.items() if not row["seen_in_training"]} == {
        "Flat new",
        "Slow new",
    }


def test_every_venue_is_assigned_a_cluster_seen_in_training(spark, any_data_dir):
    rows = records(queries.venue_clusters(spark, any_data_dir))
    venues = {
        match["venue"] for match in read_input_records(any_data_dir, "silver_matches")
    } - {None}
    assert sorted(row["venue"] for row in rows) == sorted(venues)
    training_clusters = {row["cluster"] for row in rows if row["seen_in_training"]}
    assert {row["cluster"] for row in rows} == training_clusters and len(
        training_clusters
    ) > 1
