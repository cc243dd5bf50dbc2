import math
from collections import Counter
from itertools import product

import pytest

from creaseline.models import outlook, queries
from creaseline.runtime import create_local_df
from creaseline.warehouse.gold import fact_matches
from tests import builders as make
from tests.support import collect_sorted_tuples

# Remaining matches as (team batting first, opponent, predicted win probabilities).
REMAINING_FIXTURES = [
    ("A", "B", [0.9, 0.9, 0.3]),
    ("A", "B", [0.2]),
    ("B", "A", [1.0]),
    ("C", "A", [0.0, 7.0, None]),
    ("B", "C", []),
    ("C", "B", [0.65]),
]


def brute_force_standings(win_probs: list[float]) -> Counter:
    place_probs = Counter()
    for outcome in product((True, False), repeat=len(win_probs)):
        weight = math.prod(
            p if won else 1 - p for p, won in zip(win_probs, outcome, strict=True)
        )
        wins = Counter({"A": 0, "B": 0, "C": 1, "D": 1})
        wins.update(
            a if won else b
            for (a, b, _), won in zip(REMAINING_FIXTURES, outcome, strict=True)
        )
        for team, team_wins in wins.items():
            ahead, tied = sum(w > team_wins for w in wins.values()), list(
                wins.values()
            ).count(team_wins)
            place_probs.update(
                {(team, ahead + 1 + i): weight / tied for i in range(tied)}
            )
    return place_probs


def test_season_outlook_approximates_brute_force_probabilities(spark, monkeypatch):
    monkeypatch.setattr(outlook, "BLOCK_MATCHES", 3)
    rows = [
        make.match(str(n), 10 + n, a, b, a)
        for n, (a, b, _) in enumerate(REMAINING_FIXTURES)
    ]
    rows += [make.match("p1", 9, "C", "D", "C"), make.match("p2", 1, "A", "D", "D")]
    rows += [
        make.match("odd", 20, "A", "Z", "A"),
        make.match("old", 0, "E", "F", "E", season="1"),
    ]
    facts_df = fact_matches(
        make.table(spark, "silver_matches", rows), make.team_aliases(spark)
    )
    scores = [
        ("keen", str(n), p)
        for n, (*_, probs) in enumerate(REMAINING_FIXTURES)
        for p in probs
    ]
    scores += [("silent", "p1", 0.5), ("broken", "0", -1.0)]
    scores_df = create_local_df(
        spark, scores, "model string, match_id string, probability double"
    )

    actual = collect_sorted_tuples(
        outlook.season_outlook(facts_df, scores_df, make.day(10))
    )
    exact_probs = {
        "keen": brute_force_standings([0.7, 0.2, 1, 0, 0.5, 0.65]),
        "silent": brute_force_standings([0.5] * 6),
    }
    assert [row[:4] for row in actual] == list(
        product(exact_probs, ["2022"], "ABCD", (1, 2, 3, 4))
    )
    for model, _, team, place, probability, _ in actual:
        assert probability == pytest.approx(exact_probs[model][team, place], abs=0.02)
    wins = {
        team: expected_wins
        for model, _, team, *_, expected_wins in actual
        if model == "keen"
    }
    assert wins == pytest.approx({"A": 1.9, "B": 2.95, "C": 2.15, "D": 1})
    assert (
        collect_sorted_tuples(
            outlook.season_outlook(facts_df.repartition(5), scores_df, make.day(10))
        )
        == actual
    )


def test_probabilities_sum_to_one_per_team_and_per_place(spark, data_dir):
    outlook_pdf = queries.season_outlook(spark, data_dir).toArrow().to_pandas()
    assert set(outlook_pdf["season"]) == {"2023/24", "2024"}
    for column in ("team", "place"):
        sums = outlook_pdf.groupby(["model", "season", column])["probability"].sum()
        assert sums.to_numpy() == pytest.approx(1)
