"""Loose input files: match documents, downloaded archives and the hand-kept alias lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.runtime import create_local_df
from creaseline.sources import filesystem
from creaseline.sources.loose_files import read_loose_files
from creaseline.sources.tables import SCHEMAS

try:
    import yaml
except ImportError:
    yaml = None

# RFC 4180 quoting, with every character of a value preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_match_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's `*.json` files as `match_files` rows, timestamped by modification time.

    Empty and hidden files are included. A missing directory raises an error, while an empty one
    returns no rows.
    """
    return read_loose_files(spark, input_dir, ".json").select(
        "file_name",
        F.col("modified_at").alias("ingested_at"),
        F.col("content").cast("string").alias("raw_content"),
    )


def read_archive_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """List a directory's `*.zip` files, using a hash of the file name as the archive ID.

    The schema matches `match_archives`, but with a `path` instead of the content, so archives of
    any size can be read in byte ranges.
    """
    return read_loose_files(spark, input_dir, ".zip", with_content=False).select(
        F.xxhash64("file_name").alias("archive_id"),
        F.col("modified_at").alias("downloaded_at"),
        "path",
    )


def read_team_alias_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the team alias CSV as string columns, converting empty strings to null.

    The read fails if the header does not match the declared schema.
    """
    reader = spark.read.schema(SCHEMAS["team_aliases"])
    df = reader.options(**CSV_DIALECT, enforceSchema=False, mode="FAILFAST").csv(path)
    return df.select(*(F.nullif(name, F.lit("")).alias(name) for name in df.columns))


def read_venue_alias_yaml(
    spark: SparkSession, path: str, title_field: str = "page_title"
) -> DataFrame:
    """Read venue aliases from the `venues` list of a YAML file, numbered in list order.

    Each entry holds the alias under `venue` and its page title under `title_field`.
    """
    if yaml is None:
        raise ImportError("reading a venue list from YAML needs PyYAML")
    entries = yaml.safe_load(filesystem.read_text(spark, path))["venues"]
    rows = [
        (position, e["venue"], e[title_field])
        for position, e in enumerate(entries, start=1)
    ]
    return create_local_df(spark, rows, SCHEMAS["venue_aliases"])
