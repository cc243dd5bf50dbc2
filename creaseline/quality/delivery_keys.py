"""Check the composite key of stored deliveries for duplicates and sequence gaps."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.operators.keyed import filter_by_batch_keys
from creaseline.sources.lake import Lake

log = logging.getLogger(__name__)

KEY_REPORT = "quality.delivery_key_report"
DUPLICATE_DELIVERIES = "quality.repeated_deliveries"

INNINGS_KEY = ["match_id", "innings"]
DELIVERY_KEY = [*INNINGS_KEY, "over_number", "ball_in_over"]


def _count_missing_numbers(sequence_col: str, start: int) -> Column:
    """Count the integers missing from `start` to the column's maximum. Values must be distinct."""
    expected = F.greatest(F.max(sequence_col).cast("bigint") - start + 1, F.lit(0))
    return expected - F.count_if(F.col(sequence_col) >= start)


def build_key_report(deliveries: DataFrame) -> DataFrame:
    """Count `balls`, `repeated_keys`, `missing_overs` and `missing_balls` per innings.

    Overs are numbered from 0 and balls from 1. An over or innings ending early is not a gap.
    """
    overs = (
        deliveries.groupBy(DELIVERY_KEY)
        .count()
        .groupBy(*INNINGS_KEY, "over_number")
        .agg(
            F.sum("count").alias("balls"),
            F.count_if(F.col("count") > 1).alias("repeated_keys"),
            _count_missing_numbers("ball_in_over", 1).alias("missing_balls"),
        )
    )
    return overs.groupBy(INNINGS_KEY).agg(
        F.sum("balls").alias("balls"),
        F.sum("repeated_keys").alias("repeated_keys"),
        _count_missing_numbers("over_number", 0).alias("missing_overs"),
        F.sum("missing_balls").alias("missing_balls"),
    )


def check_delivery_keys(lake: Lake, deliveries: DataFrame) -> bool:
    """Publish the key report and the rows with duplicate keys. Gaps alone do not fail the check."""
    with lake.transaction() as txn:
        report = txn.replace(KEY_REPORT, build_key_report(deliveries))
        candidates = filter_by_batch_keys(
            deliveries, report.filter("repeated_keys > 0"), INNINGS_KEY
        )
        duplicate_keys = candidates.groupBy(DELIVERY_KEY).count().filter("count > 1")
        duplicates = txn.replace(
            DUPLICATE_DELIVERIES,
            candidates.join(duplicate_keys, DELIVERY_KEY, "left_semi"),
        )
    if duplicate_count := duplicates.count():
        log.warning(
            "%d balls share their key with another; see %s",
            duplicate_count,
            DUPLICATE_DELIVERIES,
        )
    return not duplicate_count
