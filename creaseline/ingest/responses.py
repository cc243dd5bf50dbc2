"""The append-only HTTP response log, from which venues and fixtures are parsed."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creaseline.functions.json_text import is_json_null, is_well_formed
from creaseline.functions.text import redact_url
from creaseline.operators.ordered import build_value_history, with_position
from creaseline.runtime import (
    BROADCAST_ROW_OVERHEAD,
    run_concurrently,
    apply_join_hint,
    repartition_across_cores,
)
from creaseline.sources.lake import Lake
from creaseline.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

RESPONSES = "bronze.responses"
REJECTED_CAPTURES = "quarantine.captures"
LANDING_COUNTS = "quality.landing_counts"

# Rows written before the log was migrated to the lake have no capture ID.
LOG_SCHEMA = SCHEMAS["http_responses"] + ", capture_id bigint"

MIN_HTTP_ERROR_STATUS = 400

# High-water mark keys for the last logged and last parsed response IDs.
LAST_ID_KEY = "responses.last_id"
PARSED_ID_KEY = "responses.parsed_id"

# Columns that order parsed responses by recency. Capture IDs take precedence over response IDs,
# which depend on how the captures were batched on arrival.
RECENCY_COLUMNS = ("fetched_at", "capture_id", "raw_response_id")

_ID_ROW_BYTES = 2 * 8 + BROADCAST_ROW_OVERHEAD


def is_usable() -> Column:
    """Check whether a logged response has status 200 and a JSON body."""
    return (F.col("status_code") == 200) & F.col("response_body").isNotNull()


def get_usable_responses(responses: DataFrame, source: str) -> DataFrame:
    """Return the usable responses from `source`, including all `RECENCY_COLUMNS`."""
    usable = responses.filter((F.col("source") == source) & is_usable())
    if "capture_id" not in usable.columns:
        usable = usable.withColumn("capture_id", F.lit(None).cast("bigint"))
    return usable.withColumnRenamed("response_id", "raw_response_id")


def normalize_captures(captures: DataFrame) -> DataFrame:
    """Hash the raw bytes and decode them into a JSON `response_body` or a `response_text`."""
    content_type = F.lower(F.get_json_object("headers", "$['content-type']"))
    body = F.col("body")
    is_json = (
        content_type.contains("application/json")
        & is_well_formed(body)
        & ~is_json_null(body)
    )
    return (
        captures.withColumn("body", F.make_valid_utf8(F.col("content").cast("string")))
        .withColumn("response_body", F.when(is_json, body))
        .withColumn("response_text", F.when(F.col("response_body").isNull(), body))
        .withColumn("content_sha256", F.sha2("content", 256))
        .drop("body", "content")
    )


def with_response_ids(captures: DataFrame, last_id: int) -> DataFrame:
    """Assign sequential response IDs after `last_id` in capture ID order, sorting only the IDs."""
    ranked = with_position(captures.select("capture_id").distinct(), [], ["capture_id"])
    ids = ranked.select(
        "capture_id", (F.col("position") + last_id).alias("response_id")
    )
    hinted_ids = apply_join_hint(ids, captures.count() * _ID_ROW_BYTES)
    return repartition_across_cores(captures, "capture_id").join(
        hinted_ids, "capture_id"
    )


def _get_last_response_id(lake: Lake) -> int:
    """Return the highest response ID. Only a migrated log with no appends yet requires a scan."""
    if lake.mark(LAST_ID_KEY) is None and lake.has(RESPONSES):
        return (
            lake.read(RESPONSES).selectExpr("coalesce(max(response_id), 0)").first()[0]
        )
    return lake.mark(LAST_ID_KEY) or 0


@contextmanager
def consume_unparsed_responses(lake: Lake) -> Iterator[DataFrame]:
    """Yield the unparsed responses, and advance the high-water mark if the block succeeds."""
    responses = lake.read(RESPONSES)
    parsed_id = lake.mark(PARSED_ID_KEY)
    last_id = _get_last_response_id(lake)
    yield (
        responses
        if parsed_id is None
        else responses.filter(F.col("response_id") > parsed_id)
    )
    with lake.transaction() as txn:
        txn.set_mark(PARSED_ID_KEY, last_id)


def land_responses(lake: Lake, captures: DataFrame) -> dict[str, int]:
    """Append captures with a non-error status to the log, without deduplicating content.

    Rejected captures are quarantined with URL query strings removed, and per-source counts are
    appended to a separate table. Returns the `landed` and `refused` counts.
    """
    is_accepted = F.col("status_code") < MIN_HTTP_ERROR_STATUS
    last_id = _get_last_response_id(lake)
    numbered = with_response_ids(captures.filter(is_accepted), last_id)
    log_rows = normalize_captures(numbered).to(StructType.fromDDL(LOG_SCHEMA))
    rejected = captures.filter(~is_accepted).select(
        "capture_id", "source", redact_url(F.col("url")).alias("log_url"), "status_code"
    )
    source_counts = captures.groupBy("source").agg(
        F.count_if(is_accepted).alias("landed"),
        F.count_if(~is_accepted).alias("errors"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    with lake.transaction() as txn:
        *_, counts = run_concurrently(
            lake.spark,
            [
                lambda: txn.append(RESPONSES, log_rows, partition_by="source"),
                lambda: txn.append(REJECTED_CAPTURES, rejected),
                lambda: txn.append(LANDING_COUNTS, source_counts),
            ],
        )
        totals = counts.selectExpr("sum(landed) AS landed", "sum(errors) AS refused")
        report = totals.fillna(0).first().asDict()
        txn.set_mark(LAST_ID_KEY, last_id + report["landed"])
    log.info("landed responses: %s", report)
    return report


def get_rejected_responses(parsed: DataFrame) -> DataFrame:
    """Return quarantine rows for invalid responses. Bodies stay in the log under `response_id`."""
    return parsed.filter("reason IS NOT NULL").select(
        F.col("raw_response_id").alias("response_id"),
        redact_url(F.col("url")).alias("log_url"),
        "fetched_at",
        "reason",
    )


def summarize_endpoint_activity(responses: DataFrame) -> DataFrame:
    """Count fetches and content changes per source and endpoint, with access keys redacted."""
    group_cols = ["source", redact_url(F.col("url")).alias("endpoint")]
    fetch_stats = responses.groupBy(*group_cols).agg(
        F.count("*").alias("responses"),
        F.count_if(is_usable()).alias("usable"),
        F.countDistinct(F.when(is_usable(), F.col("content_sha256"))).alias(
            "distinct_contents"
        ),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    usable = responses.filter(is_usable()).withColumn(
        "seen", F.struct("fetched_at", "response_id")
    )
    content_history = build_value_history(
        usable, ["source", "url"], "seen", "content_sha256"
    )
    changes = content_history.groupBy(*group_cols).agg(
        F.count("valid_to").alias("content_changes")
    )
    return fetch_stats.join(changes, ["source", "endpoint"], "left").select(
        "source",
        "endpoint",
        "responses",
        "usable",
        "distinct_contents",
        F.coalesce("content_changes", F.lit(0)).alias("content_changes"),
        "first_fetched_at",
        "last_fetched_at",
    )
