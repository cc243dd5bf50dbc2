"""Incrementally update each team's win record and recent form as match results arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creaseline.features.history import FORM_LENGTH, explode_team_results
from creaseline.operators.keyed import KeySet, latest_per_key, filter_by_batch_keys
from creaseline.sources.lake import Lake, Transaction
from creaseline.streaming.sink import start_stream
from creaseline.warehouse.gold import with_canonical_teams

TEAM_STATE = "features.team_state"
COUNTED_MATCHES = "features.counted_matches"

_RESULT_COLUMNS = ("match_date", "match_id", "won")
_VERSION_COLUMNS = ("raw_ingested_at", "parsed_at")


def stream_team_state(
    lake: Lake, matches: DataFrame, team_aliases: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per team from silver matches, tolerating out-of-order and duplicate rows.

    The state is two counts and the five latest results. Each batch is pre-aggregated to that shape
    before the shuffle, which a per-key state function could not do for a team with many matches.
    The counted version of each match is also stored, so a redelivered row is a no-op and a
    correction applies only the delta.
    """
    process_batch = partial(_update_team_state, team_aliases=team_aliases)
    return start_stream(lake, "team_state", matches, process_batch, interval)


def _get_latest_outcomes(matches: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """Return each match's latest version. Undecided matches get null teams and are not counted."""
    team_columns = ("team_home", "team_away")
    teams_if_decided = (
        F.when(F.isnotnull("winner"), F.col(c)).alias(c) for c in team_columns
    )
    df = matches.select(
        "match_id", *_VERSION_COLUMNS, "match_date", *teams_if_decided, "winner"
    )
    latest_df = latest_per_key(df, ["match_id"], _VERSION_COLUMNS)
    return with_canonical_teams(latest_df, team_aliases, *team_columns, "winner")


def _to_count_deltas(results: DataFrame, sign: int) -> DataFrame:
    return results.selectExpr("team", f"{sign} AS played", f"{sign} * int(won) AS won")


def _update_team_state(
    pending: Transaction, matches: DataFrame, team_aliases: DataFrame
) -> None:
    prev_outcomes = (
        pending.read(COUNTED_MATCHES) if pending.has(COUNTED_MATCHES) else None
    )
    outcomes = _get_latest_outcomes(matches, team_aliases)
    changed = pending.upsert(
        COUNTED_MATCHES, outcomes, ["match_id"], version=_VERSION_COLUMNS
    )
    results = explode_team_results(changed)
    counts = _to_count_deltas(results, 1)
    candidates = results.select("team", *_RESULT_COLUMNS)
    if prev_outcomes is not None:
        prev_state = pending.read(TEAM_STATE)
        changed_ids = KeySet.of(changed, ["match_id"])
        retracted = _to_count_deltas(
            explode_team_results(changed_ids.matching(prev_outcomes)), -1
        )
        counts = counts.union(retracted).union(prev_state.select(counts.columns))
        # Backfill from history only for teams that had one of their latest results retracted.
        latest = prev_state.select("team", F.inline("latest"))
        history = explode_team_results(pending.read(COUNTED_MATCHES)).select(
            candidates.columns
        )
        backfill = filter_by_batch_keys(history, changed_ids.matching(latest), ["team"])
        candidates = (
            candidates.union(changed_ids.others(latest)).union(backfill).distinct()
        )

    totals = counts.groupBy("team").agg(*(F.sum(c).alias(c) for c in ("played", "won")))
    recent_form = (
        latest_per_key(candidates, ["team"], ["match_date", "match_id"], FORM_LENGTH)
        .groupBy("team")
        .agg(
            F.max("match_date").alias("last_match_date"),
            F.avg(F.col("won").cast("int")).alias("form_5"),
            F.sort_array(F.collect_list(F.struct(*_RESULT_COLUMNS))).alias("latest"),
        )
    )
    pending.replace(TEAM_STATE, totals.join(recent_form, "team"))
