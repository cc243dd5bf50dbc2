"""The bronze table: one raw, well-formed document per match."""

import logging
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.json_text import is_well_formed
from creaseline.operators.keyed import latest_per_key, drop_stale_rows
from creaseline.runtime import run_writes_concurrently
from creaseline.sources.lake import Lake
from creaseline.sources.staging import (
    ROW_NUMBER,
    fetch_by_row_number,
    with_row_number,
    checkpoint_to_parquet,
    staged,
)

log = logging.getLogger(__name__)

BRONZE_MATCHES = "bronze.matches"
UNPARSED_DOCUMENTS = "bronze.unparsed_documents"
MALFORMED_FILES = "quarantine.match_files"

SOURCE_URL_TEMPLATE = "https://scores.example/matches/%s.json"


def extract_match_id(file_name: Column) -> Column:
    return F.left(file_name, F.length(file_name) - len(".json"))


def validate_files(*file_sets: DataFrame) -> DataFrame:
    """Union the `.json` files from all sets and add `well_formed` and `precedence` columns."""
    ranked_sets = (
        files.select(
            "file_name", "ingested_at", "raw_content", F.lit(-index).alias("precedence")
        )
        for index, files in enumerate(file_sets)
    )
    json_files = reduce(DataFrame.union, ranked_sets).filter(
        F.col("file_name").endswith(".json")
    )
    return json_files.withColumn("well_formed", is_well_formed(F.col("raw_content")))


def stage_files(*file_sets: DataFrame) -> AbstractContextManager[DataFrame]:
    """Stage the `validate_files` output with `size_bytes` so the block reads the source once."""
    size_bytes = F.octet_length("raw_content").cast("bigint")
    return staged(
        with_row_number(validate_files(*file_sets).withColumn("size_bytes", size_bytes))
    )


def document_versions(
    validated_files: DataFrame, source_url: str = SOURCE_URL_TEMPLATE
) -> DataFrame:
    """Return a bronze row for each well-formed file in the `validate_files` output."""
    return _to_document_rows(validated_files.filter("well_formed"), source_url)


def deduplicate_files(files: DataFrame) -> DataFrame:
    """Deduplicate well-formed files from `stage_files` by file name and ingestion time."""
    dedup_keys = ["file_name", "ingested_at"]
    return fetch_by_row_number(
        files, _get_latest_per_key(files.filter("well_formed"), dedup_keys, [])
    )


def get_latest_documents(
    validated_files: DataFrame, source_url: str = SOURCE_URL_TEMPLATE
) -> DataFrame:
    """Return the latest well-formed version of each match. Ties go to the earlier file set.

    Versions are selected using only their keys. File content is never shuffled, so each task
    reads one input split.
    """
    files = checkpoint_to_parquet(
        with_row_number(validated_files.filter("well_formed"))
    )
    latest_versions = _get_latest_per_key(
        files, ["file_name"], ["ingested_at", "precedence"]
    )
    return _to_document_rows(fetch_by_row_number(files, latest_versions), source_url)


def get_malformed_files(validated_files: DataFrame) -> DataFrame:
    return _to_quarantine_rows(validated_files.filter("NOT well_formed")).distinct()


def malformation() -> Column:
    """Return a malformed file's quarantine reason. An empty file indicates a failed download."""
    return F.when(F.col("raw_content") == "", "empty file").otherwise("malformed JSON")


def _to_quarantine_rows(files: DataFrame) -> DataFrame:
    return files.select(
        "file_name", "ingested_at", "raw_content", malformation().alias("reason")
    )


def _to_document_rows(files: DataFrame, source_url: str) -> DataFrame:
    match_id = extract_match_id(F.col("file_name"))
    return files.select(
        match_id.alias("match_id"),
        F.format_string(source_url, match_id).alias("source_url"),
        "raw_content",
        "ingested_at",
    )


def load_bronze(
    lake: Lake,
    *file_sets: DataFrame,
    source_url: str = SOURCE_URL_TEMPLATE,
    queue: str | None = UNPARSED_DOCUMENTS,
) -> dict[str, int]:
    """Upsert match files into bronze and quarantine the malformed ones.

    A stored match is only replaced by a newer version. Loaded documents are also added to `queue`
    for parsing. Returns the counts of `loaded` rows and `malformed` files.
    """
    with stage_files(*file_sets) as staged_files:
        return load_staged_files(lake, staged_files, source_url, queue)


def load_staged_files(
    lake: Lake,
    staged_files: DataFrame,
    source_url: str = SOURCE_URL_TEMPLATE,
    queue: str | None = None,
) -> dict[str, int]:
    """Load bronze like `load_bronze`, from `stage_files` output that the caller can reuse."""

    def upsert_documents() -> DataFrame:
        changed_files = _get_new_or_updated_files(lake, staged_files)
        documents = _to_document_rows(changed_files, source_url)
        size_bytes = _sum_size_bytes(changed_files)
        return txn.upsert(
            BRONZE_MATCHES, documents, ["match_id"], queue=queue, size=size_bytes
        )

    def quarantine_malformed_files() -> DataFrame:
        files = _deduplicate_malformed_files(staged_files)
        keys = ["file_name", "ingested_at"]
        return txn.upsert(
            MALFORMED_FILES,
            _to_quarantine_rows(files),
            keys,
            size=_sum_size_bytes(files),
        )

    with lake.transaction() as txn:
        counts = run_writes_concurrently(
            lake.spark,
            {"loaded": upsert_documents, "malformed": quarantine_malformed_files},
        )
    log.info("loaded bronze: %s", counts)
    return counts


def _get_new_or_updated_files(lake: Lake, files: DataFrame) -> DataFrame:
    """Return each match's latest well-formed file if new or newer than bronze, comparing only keys."""
    valid_files = files.filter("well_formed").withColumn(
        "match_id", extract_match_id(F.col("file_name"))
    )
    latest_versions = _get_latest_per_key(
        valid_files, ["match_id"], ["ingested_at", "precedence"]
    )
    if lake.has(BRONZE_MATCHES):
        latest_versions = drop_stale_rows(
            latest_versions, lake.read(BRONZE_MATCHES), ["match_id"], ["ingested_at"]
        )
    return fetch_by_row_number(files, latest_versions)


def _deduplicate_malformed_files(files: DataFrame) -> DataFrame:
    """Deduplicate malformed staged files by name, time and content hash. No content is shuffled."""
    malformed_files = files.filter("NOT well_formed")
    hashed_files = malformed_files.withColumn("_digest", F.sha2("raw_content", 256))
    return fetch_by_row_number(
        malformed_files,
        _get_latest_per_key(hashed_files, ["file_name", "ingested_at", "_digest"], []),
    )


def _sum_size_bytes(files: DataFrame) -> int:
    return files.agg(F.sum("size_bytes")).first()[0] or 0


def _get_latest_per_key(
    files: DataFrame, keys: list[str], version_columns: list[str]
) -> DataFrame:
    """Return the latest file per key. Ties go to the file that was read first."""
    return latest_per_key(
        files.withColumn("_lead", -F.col(ROW_NUMBER)), keys, [*version_columns, "_lead"]
    )
