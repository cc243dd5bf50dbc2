"""A complete set of small, synthetic input tables that cover edge cases.

The tables contain nulls in every nullable column, duplicate rows and keys, ties on every sort key,
and skew: a single team, venue, URL and player each account for about a third of the rows.
"""

import random
from datetime import date, timedelta

from pyspark.sql import SparkSession

from creaseline.sources.tables import table_path
from tests import builders as make
from tests.builders import ABSENT

TEAMS = ["A", "A", "A", "A", "B", "B old", "C", "D", "É", "😀", "ｚ", "a ", "Twice"]
VENUES = ["X", "X", "X", "X, Town", "x", "Y", "Ÿ", "", None]
PLAYERS = ["Ana", "Ana", "Ana", "ana", "O'Neil", "Zoë", "7", "Bo", "Cy"]
SEASON_STARTS = {
    "2021": date(2021, 4, 1),
    "2022": date(2022, 4, 1),
    "2023": date(2023, 4, 25),
    "2023/24": date(2023, 12, 26),
}

FULL_DOCUMENT = make.match_document(
    make.innings(
        "A",
        make.ball(4),
        make.ball(0, extras={"noballs": 1, "byes": 4}),
        make.ball(
            0, wickets=[{"player_out": p, "kind": f"out {p}"} for p in ("Ana", "Ari")]
        ),
    ),
    make.innings("B", make.ball(6), super_over=True),
    make.innings("Nobody", make.ball(2, batter="7", bowler="true")),
    venue="X",
    player_of_match=["Zoë", "Bo"],
    officials={"match_referees": ['Zoë "Z"'], "umpires": ["Cy"]},
)

# Mutations that make a match document invalid, followed by mutations that keep it valid.
BREAKING_CHANGES = [
    ("info", ABSENT),
    ("info", []),
    ("info.season", None),
    ("info.season", True),
    ("info.season", [2022]),
    ("info.season", 2**40),
    ("info.dates", []),
    ("info.dates", "2022-03-05"),
    ("info.dates", ["2022-03-05", "2022-02-30"]),
    ("info.dates", ["2022-3-5"]),
    ("info.dates", [20220305]),
    ("info.teams", ["A"]),
    ("info.teams", ["A", "B", None]),
    ("info.teams", ["A", 2]),
    ("info.venue", 7),
    ("info.venue", -1.5e300),
    ("info.city", {"name": "Town"}),
    ("info.toss.decision", ABSENT),
    ("info.outcome", None),
    ("info.outcome.winner", False),
    ("info.outcome.by.runs", 2**31),
    ("info.outcome.by.runs", 1.5),
    ("info.player_of_match", "Zoë"),
    ("info.officials.umpires", [["Cy"]]),
    ("innings", ABSENT),
    ("innings", {}),
    ("innings.0", None),
    ("innings.0.team", 1),
    ("innings.0.super_over", 1),
    ("innings.0.overs", [{"over": 3, "deliveries": []}, {"over": 3, "deliveries": []}]),
    ("innings.0.overs.0.over", 40_000),
    ("innings.0.overs.0.deliveries", ABSENT),
    ("innings.0.overs.0.deliveries.0.batter", 7),
    ("innings.0.overs.0.deliveries.0.runs.total", "four"),
    ("innings.0.overs.0.deliveries.1.extras.byes", None),
    ("innings.0.overs.0.deliveries.2.wickets.1.kind", ABSENT),
    ("innings.1.overs.0.deliveries.0.bowler", None),
]
HARMLESS_CHANGES = [
    ("meta", {"anything": [1, None]}),
    ("info.season", "2023/24"),
    ("info.dates", ["2024-02-29", "2020-01-01"]),
    ("info.teams", ["A", "B", "C"]),
    ("info.venue", None),
    ("info.venue", "[7]"),
    ("info.outcome", {"result": "tie", "eliminator": "A"}),
    ("info.outcome.by", {"runs": 0, "wickets": 2}),
    ("info.outcome.by", {"runs": None, "wickets": 2}),
    ("info.player_of_match", []),
    ("info.officials", {}),
    ("info.officials", None),
    ("innings", []),
    ("innings.0.overs", ABSENT),
    ("innings.0.overs.0.deliveries.1.extras", {}),
    ("innings.1.overs", [{"over": 0, "deliveries": []}, {"over": 0, "deliveries": []}]),
]
MALFORMED_TEXTS = [
    "",
    " ",
    '{"info": {',
    '{"a": 1} trailing',
    "{'a': 1}",
    '{"a": NaN}',
    "[1,]",
]

FIXTURE_TIMES = [
    "2024-05-01T23:30:00",
    "2024-05-01 23:30",
    "2024-05-01T23:30:00.25Z",
    "2024-05-01T23:30-05:30",
    "2024-05-01T24:00",
    "2024-02-30",
    "20240501",
    "soon",
    None,
]


def write_edge_case_tables(spark: SparkSession, output_dir: str) -> None:
    rng = random.Random(7)
    matches = [_random_match(rng, str(990 + i)) for i in range(260)]
    tables = {
        "match_archives": _archives(),
        "match_files": _match_files(),
        "silver_matches": matches,
        "silver_deliveries": [
            delivery for m in matches[:40] for delivery in _random_deliveries(rng, m)
        ]
        + [make.delivery_row("unknown")],
        "http_captures": [make.capture(i) for i in range(3)],
        "http_responses": [_random_response(rng, i) for i in range(150)],
        "team_aliases": _team_aliases(),
        "venue_aliases": _venue_aliases(),
        "team_listings": [_random_team_listing(rng) for _ in range(120)],
        "prediction_requests": [_random_request(rng, i) for i in range(80)] * 2,
        "prediction_log": [_random_score(rng) for _ in range(900)],
    }
    for name, rows in tables.items():
        make.table(spark, name, rows).repartition(2).write.parquet(
            table_path(output_dir, name)
        )


def _random_match_date(rng: random.Random, season: str) -> date:
    return SEASON_STARTS[season] + timedelta(days=rng.choice([0, 0, 0, 1, 2, 5, 6, 9]))


def _random_match(rng: random.Random, match_id: str) -> dict:
    home = rng.choice(TEAMS)
    away = rng.choice(TEAMS)
    season = rng.choice(list(SEASON_STARTS))
    winner = rng.choice([home] * 5 + [away] * 4 + ["D", None])
    return make.match(match_id, 0, home, away, winner) | {
        "season": season,
        "match_date": _random_match_date(rng, season),
        "venue": rng.choice(VENUES + [f"New in {season}"]),
        "toss_winner": rng.choice([home, away, None]),
        "toss_decision": rng.choice(["bat", "field", "Bat", None]),
        "win_margin_type": rng.choice(["runs", "wickets", "innings", None]),
        "win_margin": rng.choice([0, 9, 10, None]),
        "method": rng.choice([None, None, "D/L"]),
    }


def _random_deliveries(rng: random.Random, match: dict) -> list[dict]:
    return [
        make.delivery_row(match["match_id"], innings, over, ball_number)
        | {role: rng.choice(PLAYERS) for role in ("batter", "non_striker", "bowler")}
        | {
            "batting_team": match["team_home" if innings % 2 else "team_away"],
            "bowling_team": match["team_away" if innings % 2 else "team_home"],
            "runs_batter": rng.choice([0, 1, 4, 30_000]),
            "runs_extras": rng.choice([0, 0, 30_000]),
            "runs_total": rng.choice([0, 1, 4]),
            "extras_type": rng.choice([None, None, "wides", "noballs", "byes"]),
            "wicket_kind": rng.choice([None] * 5 + ["bowled"]),
        }
        for innings in rng.sample([1, 2, 3, 5, 6], 3)
        for over in (0, 3)
        for ball_number in range(1, rng.randint(1, 4))
    ]


def _match_files() -> list[dict]:
    variants = [
        make.changed(FULL_DOCUMENT, *c) for c in HARMLESS_CHANGES + BREAKING_CHANGES
    ]
    files = []
    for i, content in enumerate([*variants, *MALFORMED_TEXTS, "null", [FULL_DOCUMENT]]):
        name = f"{980 + 3 * i}.json"
        files += [make.match_file(name, 2, content)] * 2 + [
            make.match_file(name, 1, FULL_DOCUMENT)
        ]
    edge_case_names = ("1.JSON", "1.txt", "a.json.json")
    return files + [make.match_file(name, 1, FULL_DOCUMENT) for name in edge_case_names]


def _archives() -> list[dict]:
    valid_zip = make.zip_bytes(
        [("in/1.json", FULL_DOCUMENT), ("2.json", {"info": {"season": "2023"}})]
    )
    return [
        make.archive(1, 0, valid_zip),
        make.archive(2, 1, valid_zip[:-9]),
        make.archive(3, 1, b""),
    ]


def _random_response(rng: random.Random, response_id: int) -> dict:
    hours = rng.randrange(12)
    overrides = rng.choice([{}] * 8 + [{"status_code": 203}])
    overrides = rng.choice(
        [overrides] * 9 + [{"response_body": None}, {"response_body": '{"cut'}]
    )
    if response_id % 2:
        summary = {"title": f"Ground {response_id % 3}"} | rng.choice(
            [
                {},
                {"coordinates": {"lat": 1, "lon": -2.5}, "description": None},
                {
                    "content_urls": {"desktop": {"page": "https://pages.example/x"}},
                    "extract": "1",
                },
                {"coordinates": {"lat": 1}},
                {"title": 5},
            ]
        )
        url = f"{rng.choice('aab')}.example/{rng.choice(['X', 'X', 'X', 'Y', '%C5%B8', 'Z?q#f'])}"
        return make.venue_response(response_id, url, hours, summary, **overrides)
    names = [
        "A vs B, VCL 2024\t",
        "A vs B VELDMAR CROWN LEAGUE",
        "A vs B,\xa0vcl",
        "A vs B, vcl ,",
    ]
    fixtures = [
        make.fixture(
            rng.choice(["hot"] * 10 + [f"f{n}" for n in range(20)]),
            rng.choice([None, "Scheduled", "scheduled", "A WON BY 3 runs", "Tied"]),
            name=rng.choice(names),
            date=rng.choice(["2024-05-02", "TBC"]),
            dateTimeGMT=rng.choice(FIXTURE_TIMES),
            teams=rng.sample(TEAMS, rng.choice([0, 1, 2, 2, 3])),
        )
        for _ in range(rng.randrange(5))
    ]
    invalid_fixtures = rng.choice(
        [[]] * 8 + [[None], [make.fixture("f1", teams=["A", 2])]]
    )
    return make.fixture_response(
        response_id, hours, *fixtures, *invalid_fixtures, **overrides
    )


def _team_aliases() -> list[dict]:
    rows = [
        (team, team, team.lower())
        for team in ("A", "A", "B", "C", "É", "😀", "ｚ", "Idle")
    ]
    rows += [
        ("B old", "B", "bo"),
        ("D", "D", None),
        ("a ", None, None),
        (None, "Nameless", "n"),
    ]
    rows += [("Twice", "Twice 2", "t"), ("Twice", "Twice 1", "t")]
    columns = ("team_variant", "team_canonical", "team_short_name")
    return [dict(zip(columns, row, strict=True)) for row in rows]


def _venue_aliases() -> list[dict]:
    rows = [("X", "Y"), ("X, Town", "X"), ("X", "X"), ("Y", "Y"), ("Y", None)]
    rows += [("Ÿ", "Ÿ"), (None, "Q")]
    return [
        {"entry_id": n, "venue_alias": alias, "page_title": title}
        for n, (alias, title) in enumerate(rows)
    ]


def _random_team_listing(rng: random.Random) -> dict:
    return {
        "team_canonical": rng.choice(TEAMS),
        "team_short_name": rng.choice(["AB", "AB", "ab", "AB ", None]),
        "listed_at": make.timestamp_at(168 * rng.randrange(15)),
    }


def _random_request(rng: random.Random, request_id: int) -> dict:
    match_date = _random_match_date(rng, rng.choice(list(SEASON_STARTS)))
    return {
        "request_id": request_id,
        "target_date": rng.choice(
            [match_date] * 4 + [date(1999, 1, 1), date(2030, 1, 1)]
        ),
        "team_home": rng.choice(TEAMS),
        "team_away": rng.choice(TEAMS),
        "venue": rng.choice(VENUES + ["Nowhere"]),
        "requested_at": make.timestamp_at(0),
    }


def _random_score(rng: random.Random) -> dict:
    model = rng.choice(
        ["hot"] * 6 + ["constant", "one class"] + [f"m{n}" for n in range(10)]
    )
    edge_value = rng.choice(
        [0, 0.1, 0.3, 0.4, 0.5, 0.6, 0.7, 1, 3 * 0.1, -0.1, 1.1, float("nan"), None]
    )
    return {
        "match_id": "1",
        "model": model,
        "split": rng.choice(["train", "val", "holdout"]),
        "match_date": rng.choice([None, *map(make.day, range(20))]),
        "predicted_probability": (
            0.5 if model == "constant" else rng.choice([edge_value, rng.random()])
        ),
        "actual_outcome": (
            1 if model == "one class" else rng.choice([0, 0, 0, 1, 1, 1, 2, None])
        ),
    }
