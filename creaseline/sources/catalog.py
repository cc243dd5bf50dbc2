"""Spark catalog integration for lake tables: layer-qualified names and bucketing.

Spark resolves a query's tables when its DataFrame is created. Tables and views are registered only
for that step, so the next query can reuse the names for another lake or a newer version.
All tables are external, so dropping them does not delete their files.
"""

import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creaseline.sources import filesystem

# All sessions of an application share one catalog.
_CATALOG_LOCK = threading.Lock()


class BucketSpec(NamedTuple):
    column: str
    number: int


def unqualified_name(table: str) -> str:
    """Return the table name without its layer prefix."""
    return table.rpartition(".")[2]


def find_referenced_tables(tables: Mapping[str, dict], query: str) -> dict[str, dict]:
    """Return the `tables` whose qualified name appears in the query text."""
    normalized_query = re.sub(r"[\s`]", "", query.lower())
    return {name: entry for name, entry in tables.items() if name in normalized_query}


@contextmanager
def layer_views(spark: SparkSession, tables: Mapping[str, dict]) -> Iterator[None]:
    """Register `tables` as views for the duration of the context, with one database per layer.

    The views are read-only. A name conflict raises an error and leaves the existing object unchanged.
    """
    with _CATALOG_LOCK, ExitStack() as stack:
        for name, entry in tables.items():
            schema, buckets = StructType.fromJson(entry["schema"]), entry.get("buckets")
            sources = [
                stack.enter_context(
                    _temp_bucketed_table(spark, schema, pattern, buckets)
                )
                for pattern in _build_glob_patterns(
                    spark, entry["paths"] + entry.get("partitioned", [])
                )
            ]
            union_sql = " UNION ALL ".join(
                f"SELECT * FROM {source}" for source in sources
            )
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.partition('.')[0]}")
            spark.sql(f"CREATE VIEW {name} AS {union_sql}")
            stack.callback(spark.sql, f"DROP VIEW IF EXISTS {name}")
        yield


def sql_with_table_aliases(
    spark: SparkSession,
    query: str,
    tables: Sequence[str],
    read_table: Callable[[str], DataFrame],
) -> DataFrame:
    """Run a query in which `gold.dim_teams` may be called `gold_dim_teams` or `dim_teams`.

    The shortest form exists only where no other layer has a table of that name.
    """
    short_names = [unqualified_name(table) for table in tables]
    aliases = {table.replace(".", "_"): table for table in tables}
    aliases |= {
        unqualified_name(table): table
        for table in tables
        if short_names.count(unqualified_name(table)) == 1
    }
    tokens = set(re.findall(r"(?<![\w.])\w+", query.lower()))
    referenced_dfs = {
        alias: read_table(table) for alias, table in aliases.items() if alias in tokens
    }
    if not referenced_dfs:
        return spark.sql(query)
    ctes = ", ".join(
        f"{alias} AS (SELECT * FROM {{{alias}}})" for alias in referenced_dfs
    )
    body = query.rstrip("; \n").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} (\n{body}\n)", **referenced_dfs)


def write_buckets(df: DataFrame, output_dir: str, buckets: BucketSpec) -> None:
    """Write one sorted file per bucket to a new directory."""
    name, (column, num_buckets) = _unique_table_name(), buckets
    writer = (
        df.repartition(num_buckets, column)
        .write.bucketBy(num_buckets, column)
        .sortBy(column)
    )
    writer.saveAsTable(
        name, "parquet", path=filesystem.qualify_path(df.sparkSession, output_dir)
    )
    df.sparkSession.sql(f"DROP TABLE {name}")


def read_buckets(
    spark: SparkSession, schema: StructType, paths: Iterable[str], buckets: BucketSpec
) -> DataFrame:
    """Read the output of one or more `write_buckets` calls as a single bucketed scan."""
    (pattern,) = _build_glob_patterns(spark, paths)
    with _temp_bucketed_table(spark, schema, pattern, buckets) as name:
        return spark.table(name)


@contextmanager
def _temp_bucketed_table(
    spark: SparkSession,
    schema: StructType,
    pattern: str,
    buckets: BucketSpec | None = None,
) -> Iterator[str]:
    name = _unique_table_name()
    location = re.sub(r"['\\]", r"\\\g<0>", pattern)
    bucket_clause = "CLUSTERED BY ({0}) SORTED BY ({0}) INTO {1} BUCKETS"
    spark.sql(f"""
        CREATE TABLE {name} ({schema.toDDL()}) USING parquet OPTIONS (recursiveFileLookup true)
        {bucket_clause.format(*buckets) if buckets else ""} LOCATION '{location}'
    """)
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE {name}")


def _build_glob_patterns(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Combine `paths` into one glob pattern per file system, since a table has only one location."""
    paths_by_fs = defaultdict(list)
    for path in paths:
        *fs_parts, relative_path = filesystem.qualify_path(spark, path).split("/", 3)
        paths_by_fs["/".join(fs_parts)].append(relative_path.replace(",", r"\,"))
    return [
        f"{fs_uri}/{{{','.join(fs_paths)}}}" for fs_uri, fs_paths in paths_by_fs.items()
    ]


def _unique_table_name() -> str:
    return f"default.lake_files_{uuid.uuid4().hex}"
