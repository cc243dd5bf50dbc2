"""Bronze match documents to the silver match and delivery tables."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.text import shortest_key
from creaseline.functions.times import parse_iso_date, timestamp_literal
from creaseline.ingest.bronze import UNPARSED_DOCUMENTS
from creaseline.operators.documents import parse_documents
from creaseline.operators.keyed import (
    KeySet,
    latest_per_key,
    filter_by_batch_keys,
    drop_stale_rows,
)
from creaseline.operators.ordered import with_position
from creaseline.runtime import (
    cached,
    checkpoint,
    run_writes_concurrently,
    estimate_decoded_bytes,
)
from creaseline.sources.lake import Lake, Transaction
from creaseline.sources.staging import staged

log = logging.getLogger(__name__)

MATCHES = "silver.matches"
DELIVERIES = "silver.deliveries"
REJECTED_DOCUMENTS = "quarantine.match_documents"
VALIDATION_RESULTS = "quality.match_verdicts"

# The subset of match document fields to parse. `season` may be a string or an integer.
MATCH_SCHEMA = """
    info struct<
        season variant NOT NULL,
        dates array<string> NOT NULL,
        teams array<string> NOT NULL,
        venue string,
        city string,
        toss struct<winner string NOT NULL, decision string NOT NULL> NOT NULL,
        outcome struct<
            winner string, result string, method string, eliminator string,
            by struct<runs int, wickets int>
        > NOT NULL,
        player_of_match array<string>,
        officials struct<
            umpires array<string>, tv_umpires array<string>,
            reserve_umpires array<string>, match_referees array<string>
        >
    > NOT NULL,
    innings array<struct<
        team string NOT NULL,
        super_over boolean,
        overs array<struct<
            over smallint NOT NULL,
            deliveries array<struct<
                batter string NOT NULL,
                non_striker string NOT NULL,
                bowler string NOT NULL,
                runs struct<
                    batter smallint NOT NULL, extras smallint NOT NULL, total smallint NOT NULL
                > NOT NULL,
                extras map<string, int>,
                wickets array<struct<player_out string NOT NULL, kind string NOT NULL>>
            >> NOT NULL
        >>
    >> NOT NULL
"""

OFFICIAL_ROLES = ("umpires", "tv_umpires", "reserve_umpires", "match_referees")

_NON_MATCH_COLUMNS = ("innings_list", "balls", "reason", "rejected_content")

# Approximate size of one `build_delivery_rows` row during a sort.
_BYTES_PER_DELIVERY = 280


def _is_regular_innings(innings: Column) -> Column:
    return ~innings["super_over"].eqNullSafe(True)


def _get_validation_error(document: Column) -> Column:
    season, dates, teams = (
        document["info"][name] for name in ("season", "dates", "teams")
    )
    season_type = F.schema_of_variant(season)
    is_year = (season_type == "BIGINT") & season.try_cast("int").isNotNull()

    def has_duplicate_overs(innings: Column) -> Column:
        numbers = innings["overs"]["over"]
        return _is_regular_innings(innings) & (
            F.size(F.array_distinct(numbers)) < F.size(numbers)
        )

    return (
        F.when(
            (season_type != "STRING") & ~is_year,
            "the season is neither text nor a year",
        )
        .when(F.size(dates) == 0, "no date")
        .when(
            F.exists(dates, lambda text: parse_iso_date(text).isNull()),
            "an impossible date",
        )
        .when(F.size(teams) < 2, "fewer than two teams")
        .when(
            F.exists(document["innings"], has_duplicate_overs),
            "an over number is repeated",
        )
    )


def win_margin(by: Column) -> list[Column]:
    """Return the win margin's type and value. Runs take precedence if a document has both."""
    margin_type = F.when(by["runs"].isNotNull(), "runs").when(
        by["wickets"].isNotNull(), "wickets"
    )
    margin = F.coalesce(by["runs"], by["wickets"])
    return [margin_type.alias("win_margin_type"), margin.alias("win_margin")]


def serialize_officials(officials: Column) -> Column:
    """Serialize the name lists for all four roles as compact JSON; null if `officials` is null."""
    name_lists = (
        F.coalesce(officials[role], F.array()).alias(role) for role in OFFICIAL_ROLES
    )
    return F.when(officials.isNotNull(), F.to_json(F.struct(*name_lists)))


def parse_matches(documents: DataFrame) -> DataFrame:
    """Parse each bronze document into match columns, `innings_list` and any rejection `reason`.

    Split the result with `build_match_rows`, `build_delivery_rows` and `get_rejected_documents`.
    """
    parsed = parse_documents(
        documents, "raw_content", MATCH_SCHEMA, _get_validation_error, well_formed=True
    )
    return parsed.select("*", "document.info.*").select(
        "match_id",
        F.expr("string(season) AS season"),
        parse_iso_date(F.get("dates", 0)).alias("match_date"),
        "venue",
        "city",
        F.expr("get(teams, 0) AS team_home"),
        F.expr("get(teams, 1) AS team_away"),
        F.expr("toss.winner AS toss_winner"),
        F.expr("toss.decision AS toss_decision"),
        "outcome.winner",
        *win_margin(F.col("outcome.by")),
        "outcome.method",
        F.expr("get(player_of_match, 0) AS player_of_match"),
        serialize_officials(F.col("officials")).alias("officials"),
        F.expr("ingested_at AS raw_ingested_at"),
        F.expr("document.innings AS innings_list"),
        "reason",
        F.expr("IF(reason IS NULL, NULL, raw_content) AS rejected_content"),
    )


def build_match_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NULL").drop(*_NON_MATCH_COLUMNS)


def build_delivery_rows(parsed: DataFrame) -> DataFrame:
    """Explode valid documents into one row per delivery.

    Innings and deliveries are numbered by position. Super overs are excluded after numbering,
    and wides and no-balls are numbered like any other delivery.
    """
    innings = F.col("one_innings")
    ball = F.col("ball")
    balls = (
        parsed.filter("reason IS NULL")
        .select("*", F.posexplode("innings_list").alias("innings_index", "one_innings"))
        .filter(_is_regular_innings(innings))
        .withColumn("batting_team", innings["team"])
        .select("*", F.inline(innings["overs"]))
        .select("*", F.posexplode("deliveries").alias("ball_index", "ball"))
    )
    is_home_batting = F.col("batting_team") == F.col("team_home")
    first_wicket = F.get(ball["wickets"], 0)
    return balls.select(
        "match_id",
        (F.col("innings_index") + 1).cast("smallint").alias("innings"),
        F.col("over").alias("over_number"),
        (F.col("ball_index") + 1).cast("smallint").alias("ball_in_over"),
        "batting_team",
        F.when(is_home_batting, F.col("team_away"))
        .otherwise(F.col("team_home"))
        .alias("bowling_team"),
        *(ball[role].alias(role) for role in ("batter", "non_striker", "bowler")),
        *(
            ball["runs"][field].alias(f"runs_{field}")
            for field in ("batter", "extras", "total")
        ),
        shortest_key(ball["extras"]).alias("extras_type"),
        first_wicket["kind"].alias("wicket_kind"),
        first_wicket["player_out"].alias("player_out"),
    )


def delivery_count() -> Column:
    """Count the rows that `build_delivery_rows` would produce for a parsed document."""
    overs = F.flatten(
        F.array_compact(F.filter("innings_list", _is_regular_innings)["overs"])
    )
    total = F.aggregate(
        overs, F.lit(0), lambda acc, over: acc + F.size(over["deliveries"])
    )
    return F.when(F.col("reason").isNull(), total).otherwise(0).cast("bigint")


def with_delivery_totals(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add `deliveries` and `runs` totals to each match, defaulting to 0."""
    totals = deliveries.groupBy("match_id").agg(
        F.count("*").alias("deliveries"), F.sum("runs_total").alias("runs")
    )
    return matches.join(totals, "match_id", "left").fillna({"deliveries": 0, "runs": 0})


def get_rejected_documents(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NOT NULL").select(
        "match_id",
        "raw_ingested_at",
        "reason",
        F.col("rejected_content").alias("raw_content"),
    )


def limit_documents(documents: DataFrame, count: int) -> DataFrame:
    """Return the first `count` documents in lexicographic ID order, or all if `count` is 0."""
    return documents.orderBy("match_id").limit(count) if count else documents


def dry_run_parse(documents: DataFrame, count: int) -> DataFrame:
    """Parse the first `count` documents without writing, as a smoke test before a full run."""
    parsed = parse_matches(limit_documents(documents, count)).select(
        "match_id",
        F.col("reason").isNull().alias("is_valid"),
        delivery_count().alias("deliveries"),
    )
    with cached(parsed):
        numbered = with_position(parsed, [], ["match_id"])
    return numbered.select(
        "match_id", F.col("position").cast("int"), "is_valid", "deliveries"
    )


def validate_documents(lake: Lake, documents: DataFrame) -> DataFrame:
    """Validate every document without loading it, and quarantine the rejected ones."""
    validated = parse_matches(documents).select(
        "match_id", "raw_ingested_at", "reason", "rejected_content"
    )
    results = validated.select(
        "match_id", F.col("reason").isNull().alias("is_valid"), "reason"
    )
    with cached(validated), lake.transaction() as txn:
        txn.replace(VALIDATION_RESULTS, results)
        _quarantine_documents(txn, validated)
    return lake.read(VALIDATION_RESULTS)


def load_matches(
    lake: Lake,
    documents: DataFrame,
    *,
    with_deliveries: bool = True,
    newest_wins: bool = False,
    parsed_at: datetime | None = None,
) -> dict[str, int]:
    """Parse bronze documents and upsert the silver matches and deliveries in one transaction.

    A valid document replaces its match and all stored deliveries, even if it has no deliveries.
    An invalid one is quarantined and leaves the stored match unchanged. With `newest_wins`,
    `documents` may contain several versions of a match, and a version only replaces an older one.

    Returns the counts of `matches` written, `deliveries` written and `errors`.
    """
    parsed = parse_matches(documents)
    if with_deliveries:
        parsed = parsed.withColumn("balls", delivery_count())
    else:
        parsed = parsed.drop("innings_list")
    with staged(parsed) as parsed, lake.transaction() as txn:
        error_count = _quarantine_documents(txn, parsed).count()
        accepted = _get_new_or_updated_matches(parsed, lake) if newest_wins else parsed
        matches = build_match_rows(accepted).withColumn(
            "parsed_at", timestamp_literal(parsed_at)
        )
        writes = {"matches": lambda: txn.upsert(MATCHES, matches, ["match_id"])}
        if with_deliveries:
            size_bytes = (
                accepted.agg(F.sum("balls")).first()[0] or 0
            ) * _BYTES_PER_DELIVERY
            writes["deliveries"] = lambda: txn.upsert(
                DELIVERIES,
                build_delivery_rows(accepted),
                ["match_id"],
                replaces=matches,
                size=size_bytes,
            )
        report = run_writes_concurrently(lake.spark, writes) | {"errors": error_count}
    log.info("loaded silver matches: %s", report)
    return report


def load_unparsed_matches(lake: Lake) -> dict[str, int]:
    """Incrementally load the documents added to bronze since the last call."""
    queued = lake.read(UNPARSED_DOCUMENTS)
    with lake.transaction() as txn:
        txn.replace(UNPARSED_DOCUMENTS, queued.limit(0))
        return load_matches(txn, _get_latest_queued_documents(queued))


def _get_latest_queued_documents(queued: DataFrame) -> DataFrame:
    """Return the latest document per match, shuffling only those with multiple queued versions."""
    key = ["match_id"]
    duplicate_keys = KeySet.of(queued.groupBy(key).count().filter("count > 1"), key)
    latest = latest_per_key(duplicate_keys.matching(queued), key, ["ingested_at"])
    return duplicate_keys.others(queued).union(latest)


def _get_new_or_updated_matches(parsed: DataFrame, lake: Lake) -> DataFrame:
    """Return each match's latest valid version, unless silver has the same or a newer one.

    Rows are selected using only the key and version columns.
    """
    key, version = ["match_id"], ["raw_ingested_at"]
    candidates = build_match_rows(parsed).select(key + version)
    if lake.has(MATCHES):
        candidates = drop_stale_rows(candidates, lake.read(MATCHES), key, version)
    return filter_by_batch_keys(
        parsed, checkpoint(latest_per_key(candidates, key, version)), key + version
    )


def _quarantine_documents(txn: Transaction, parsed: DataFrame) -> DataFrame:
    rejected = get_rejected_documents(parsed)
    keys = ["match_id", "raw_ingested_at"]
    return txn.upsert(
        REJECTED_DOCUMENTS, rejected, keys, size=estimate_decoded_bytes(rejected)
    )
