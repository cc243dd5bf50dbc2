import hashlib
import json
import random
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from creaseline.functions import json_text, percentages, probability, text, times
from creaseline.runtime import create_local_df
from tests.odd_tables import MALFORMED_TEXTS
from tests.support import records


@pytest.fixture
def apply(spark):
    def apply_to_values(column_fn, values, data_type="string"):
        df = create_local_df(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return [
            row["out"]
            for row in records(df.select(column_fn(F.col("value")).alias("out")))
        ]

    return apply_to_values


def test_is_well_formed_accepts_single_json_value_of_any_type(apply):
    valid = [
        "{}",
        ' {"a": 1, "a": 2}\n',
        "[1, {}]",
        "null",
        "-1.5e3",
        '"text"',
        '{"_seal": 1}',
    ]
    # Synthetic test data: deliberately malformed JSON.
    malformed = [
        *MALFORMED_TEXTS,
        "{}{}",
        "{}]",
        "1, 2",
        '{}, {"_seal": 1}] x',
        '"a\tb"',
        None,
    ]
    assert apply(json_text.is_well_formed, valid) == [True] * len(valid)
    assert apply(json_text.is_well_formed, malformed) == [False] * len(malformed)


def test_is_well_formed_matches_json_loads_beyond_parser_limits(apply):
    def is_valid_json(document: str) -> bool:
        try:
            json.loads(document)
        except ValueError:
            return False
        return True

    # Synthetic test data: a valid document and random mutations of it.
    valid_json = (
        r'{"a": [1, -0.5e+3, true, null, {}], "b\"?\u00e9": {"c": [[], ""], "d": 10}}'
    )
    tokens = ["", *'{}[]:,"\\0?.e \t', "false"]
    rng = random.Random(1)
    spans = [(rng.randrange(len(valid_json)), rng.randint(0, 2)) for _ in range(1500)]
    mutations = [
        valid_json[:start] + rng.choice(tokens) + valid_json[start + length :]
        for start, length in spans
    ]
    documents = [f"[{'7' * 1100}, {mutation}]" for mutation in mutations]
    expected = list(map(is_valid_json, documents))
    assert (
        apply(json_text.is_well_formed, documents) == expected
        and 100 < sum(expected) < 1400
    )


def test_is_well_formed_rejects_invalid_utf8(apply):
    def is_well_formed_binary(content):
        return json_text.is_well_formed(content.cast("string"))

    assert apply(
        is_well_formed_binary, ['"é"'.encode(), '"é"'.encode("latin-1")], "binary"
    ) == [True, False]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_parse_iso_timestamp_ignores_session_time_zone(apply, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    valid_cases = {
        "2024-03-10": datetime(2024, 3, 10, tzinfo=UTC),
        "2024-03-10 02:30": datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
        "2024-03-10T02:30Z": datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
        "2024-03-10T02:30:05.1234567": datetime(
            2024, 3, 10, 2, 30, 5, 123456, tzinfo=UTC
        ),
        "2024-03-10T02:30:00+05:45": datetime(2024, 3, 9, 20, 45, tzinfo=UTC),
        "2024-03-10T23:45-00:30": datetime(2024, 3, 11, 0, 15, tzinfo=UTC),
    }
    invalid_inputs = [
        "2024",
        "2024-3-1",
        "2023-02-29",
        "2024-03-10Z",
        "2024-03-10\n",
        "",
        None,
    ]
    assert apply(times.parse_iso_timestamp, [*valid_cases, *invalid_inputs]) == [
        *valid_cases.values(),
        *[None] * 7,
    ]
    assert apply(times.to_utc_date, valid_cases.values(), "timestamp") == [
        timestamp.date() for timestamp in valid_cases.values()
    ]


def test_weeks_start_on_monday(apply):
    days = [date(2024, 1, 1), date(2024, 1, 7), date(2023, 1, 1)]
    assert apply(times.week_start, days, "date") == [
        days[0],
        days[0],
        date(2022, 12, 26),
    ]


def test_detects_league_keywords_and_extracts_series_names(apply):
    names = [
        "A vs B, 3rd Match,\tBig League\xa0",
        "A vs B, BL 2024",
        "A vs B, BL",
        " Solo ",
        "A,",
    ]
    league_flags = apply(
        lambda name: text.contains_any(name, ["Big League", "bl "]), names
    )
    assert league_flags == [True, True, False, False, False]
    assert apply(text.extract_after_last_comma, names) == [
        "Big League",
        "BL 2024",
        "BL",
        "Solo",
        "",
    ]


def test_url_redaction_and_title_extraction(apply):
    # The API key is a dummy value.
    urls = [
        "https://x.example/a/B%20c",
        "https://x.example/a?apikey=made-up#f",
        "x#f?q",
        "x/",
    ]
    assert apply(text.redact_url, urls) == [urls[0], "https://x.example/a", "x", "x/"]
    assert apply(text.extract_url_title, [urls[0], "x/"]) == ["B%20c", ""]


def test_shortest_key_compares_byte_length(apply):
    def shortest_key_from_json(value):
        return text.shortest_key(F.from_json(value, "map<string, int>"))

    maps = [{"noballs": 1, "byes": 4}, {"éé": 1, "zzz": 1}, {"b": 1, "a": 1}, {}, None]
    assert apply(shortest_key_from_json, map(json.dumps, maps)) == [
        "byes",
        "zzz",
        "a",
        None,
        None,
    ]


def test_surrogate_key_distinguishes_null_positions(spark):
    df = create_local_df(spark, [("é", 1), ("1", None), (None, 1)], "a string, b int")
    keys = [key for (key,) in df.select(text.surrogate_key("a", "b")).collect()]
    assert keys[0] == hashlib.md5("é-1".encode()).hexdigest()
    assert keys[1] != keys[2]


def test_format_percent_rounds_half_to_even(spark):
    fractions = [
        (part, whole) for whole in (1, 3, 16, 80, 2000) for part in range(whole + 1)
    ]
    df = create_local_df(
        spark, [*fractions, (0, 0), (None, None)], "part int, whole int"
    )
    labels = df.select(
        percentages.format_percent(F.col("part"), F.col("whole"))
    ).collect()
    expected = [f"{float(round(Fraction(100 * p, w), 1)):.1f}%" for p, w in fractions]
    assert [label for (label,) in labels] == [*expected, "n/a", "n/a"]


def test_bin_and_band_boundaries_use_double_precision(apply):
    edges = [0.0, 0.1, 0.3, 0.5, 0.6, 0.7, 1.0]

    def assign_bins(right_closed):
        return apply(
            lambda p: probability.equal_width_bin(p, 10, right_closed=right_closed),
            edges,
            "double",
        )

    assert assign_bins(right_closed=False) == [1, 2, 3, 6, 6, 7, 10]
    assert assign_bins(right_closed=True) == [1, 1, 3, 5, 6, 7, 10]
    bands = apply(probability.confidence_band, [0.3, 0.4, 0.6, 0.7], "double")
    assert bands == ["high", "low", "low", "medium"]
