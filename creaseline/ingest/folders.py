"""Ingest a folder of match files through bronze to silver and report each file's status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.ingest import bronze, matches
from creaseline.operators.keyed import KeySet
from creaseline.sources.files import read_match_folder
from creaseline.sources.lake import Lake

FOLDER_REPORT = "quality.folder_report"


def ingest_match_folder(lake: Lake, folder: str) -> DataFrame:
    """Load the `*.json` files in `folder`, committing the tables and a report in one transaction.

    Returns the report, with each file's `match_id`, `size_bytes` and `status`. A `parsed` file has
    a count of its stored `deliveries`. The other statuses come with a `reason`: `malformed`
    (invalid JSON), `rejected` (invalid match) or `superseded` (bronze has a newer version).

    A missing folder raises an error, and an empty one loads nothing. The load is idempotent.
    """
    raw_files = read_match_folder(lake.spark, folder)
    with bronze.stage_files(raw_files) as files, lake.transaction() as txn:
        bronze.load_staged_files(txn, files, queue=bronze.UNPARSED_DOCUMENTS)
        matches.load_unparsed_matches(txn)
        return txn.replace(FOLDER_REPORT, _build_ingest_report(txn, files))


def _build_ingest_report(lake: Lake, validated_files: DataFrame) -> DataFrame:
    files = validated_files.select(
        bronze.extract_match_id(F.col("file_name")).alias("match_id"),
        F.col("ingested_at").alias("raw_ingested_at"),
        "size_bytes",
        F.when(~F.col("well_formed"), bronze.malformation()).alias("malformation"),
    )
    batch_keys = KeySet.of(files, ["match_id"])
    stored = batch_keys.matching(lake.read(bronze.BRONZE_MATCHES)).select(
        "match_id", "ingested_at"
    )
    rejected = batch_keys.matching(lake.read(matches.REJECTED_DOCUMENTS)).drop(
        "raw_content"
    )
    delivery_counts = (
        batch_keys.matching(lake.read(matches.DELIVERIES)).groupBy("match_id").count()
    )
    is_superseded = F.col("ingested_at") > F.col("raw_ingested_at")
    status = (
        F.when(F.isnotnull("malformation"), "malformed")
        .when(F.isnotnull("reason"), "rejected")
        .when(is_superseded, "superseded")
        .otherwise("parsed")
    )
    reason = F.coalesce(
        "malformation", "reason", F.when(is_superseded, "a newer file is loaded")
    )
    return (
        files.join(stored, "match_id", "left")
        .join(delivery_counts, "match_id", "left")
        .join(rejected, ["match_id", "raw_ingested_at"], "left")
        .select(
            "match_id",
            "size_bytes",
            status.alias("status"),
            F.coalesce(F.when(reason.isNull(), F.col("count")), F.lit(0)).alias(
                "deliveries"
            ),
            reason.alias("reason"),
        )
    )
