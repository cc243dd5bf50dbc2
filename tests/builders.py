"""Test data builders. All names, addresses, keys and malformed texts are synthetic."""

import hashlib
import io
import json
import zipfile
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creaseline.runtime import create_local_df
from creaseline.sources.tables import SCHEMAS

ABSENT = object()


def day(number: int) -> date:
    return date(2022, 3, 1) + timedelta(days=number)


def timestamp_at(hours: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the schema of input table `name`; omitted columns are null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    values = [[row.get(column) for column in columns] for row in rows]
    return create_local_df(spark, values, SCHEMAS[name])


def legacy_response_log(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a legacy response log as migrated into the lake, with null capture ids."""
    return table(spark, "http_responses", rows).selectExpr(
        "*", "bigint(NULL) AS capture_id"
    )


def team_aliases(spark: SparkSession, teams: Iterable[str] = "ABCDEF") -> DataFrame:
    return create_local_df(
        spark, [(team, team, team) for team in teams], SCHEMAS["team_aliases"]
    )


def match(
    match_id: str, day_offset: int, home: str, away: str, winner: str | None, **others
) -> dict:
    """Build a silver match row in which the home team bats first."""
    return {
        "match_id": match_id,
        "season": "2022",
        "match_date": day(day_offset),
        "venue": "X",
        "team_home": home,
        "team_away": away,
        "toss_winner": home,
        "toss_decision": "bat",
        "winner": winner,
        "raw_ingested_at": timestamp_at(0),
        "parsed_at": timestamp_at(0),
    } | others


def delivery_row(
    match_id: str, innings: int = 1, over: int = 0, number: int = 1, **others
) -> dict:
    return {
        "match_id": match_id,
        "innings": innings,
        "over_number": over,
        "ball_in_over": number,
        "batting_team": "A",
        "bowling_team": "B",
        "batter": "Ana",
        "non_striker": "Ari",
        "bowler": "Bo",
        "runs_batter": 1,
        "runs_extras": 0,
        "runs_total": 1,
    } | others


def ball(runs: int = 1, **others) -> dict:
    run_counts = {"batter": runs, "extras": 0, "total": runs}
    return {
        "batter": "Ana",
        "non_striker": "Ari",
        "bowler": "Bo",
        "runs": run_counts,
    } | others


def innings(team: str, *balls: dict, **others) -> dict:
    return {"team": team, "overs": [{"over": 0, "deliveries": list(balls)}]} | others


def match_document(*all_innings: dict, **info) -> dict:
    defaults = {
        "season": 2022,
        "dates": ["2022-03-05"],
        "teams": ["A", "B"],
        "toss": {"winner": "A", "decision": "bat"},
        "outcome": {"winner": "A", "by": {"runs": 3}},
    }
    return {"info": defaults | info, "innings": list(all_innings)}


def changed(document: dict, path: str, value: object) -> dict:
    """Return a copy with the value at a dotted path replaced, or removed if `value` is `ABSENT`."""
    copy = parent = json.loads(json.dumps(document))
    *parent_keys, leaf_key = (
        int(key) if key.isdigit() else key for key in path.split(".")
    )
    for key in parent_keys:
        parent = parent[key]
    if value is ABSENT:
        del parent[leaf_key]
    else:
        parent[leaf_key] = value
    return copy


def as_text(content: object) -> str:
    return content if isinstance(content, str) else json.dumps(content)


def match_file(name: str, hours: float, content: object) -> dict:
    return {
        "file_name": name,
        "ingested_at": timestamp_at(hours),
        "raw_content": as_text(content),
    }


def zip_bytes(members: Iterable[tuple[str, object]]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for path, content in members:
            zip_file.writestr(
                path, content if isinstance(content, bytes) else as_text(content)
            )
    return buffer.getvalue()


def archive(archive_id: int, hours: float, content: bytes) -> dict:
    return {
        "archive_id": archive_id,
        "downloaded_at": timestamp_at(hours),
        "content": content,
    }


def capture(capture_id: int, content: bytes = b"{}", **others) -> dict:
    return {
        "capture_id": capture_id,
        "source": "notices",
        "url": "https://feed.example/v1?apikey=made-up",
        "status_code": 200,
        "headers": '{"content-type":"application/json"}',
        "content": content,
        "fetched_at": timestamp_at(0),
    } | others


def response(
    response_id: int, source: str, url: str, hours: float, body: object, **others
) -> dict:
    return {
        "response_id": response_id,
        "source": source,
        "url": url,
        "status_code": 200,
        "response_body": as_text(body),
        "content_sha256": hashlib.sha256(as_text(body).encode()).hexdigest(),
        "headers": "{}",
        "fetched_at": timestamp_at(hours),
    } | others


def venue_response(
    response_id: int, url: str, hours: float, body: object, **others
) -> dict:
    return response(response_id, "venue_pages", f"https://{url}", hours, body, **others)


def fixture(fixture_id: str, status: str | None = None, **others) -> dict:
    name = "A vs B, Match 1, Veldmar Crown League"
    return {
        "id": fixture_id,
        "name": name,
        "date": "2024-05-01",
        "status": status,
    } | others


def fixture_response(
    response_id: int, hours: float, *fixtures: object, **others
) -> dict:
    page = {"status": "success", "data": list(fixtures)}
    url = "https://feed.example/v1?apikey=made-up"
    return response(response_id, "fixture_feed", url, hours, page, **others)
