"""Physical Parquet layouts for tables: range-partitioned, hash-bucketed or partitioned by column.

A table's manifest entry is a plain dict with its `schema`, its file and directory `paths`, and at
most one of `keys`, `buckets` and `partition_by`. Partitioned directories are listed separately
under `partitioned`. Range-partitioned files also have a Bloom filter on their first key column.
Rows rewritten from large files preserve their existing sort order.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creaseline.operators.keyed import KeySet
from creaseline.runtime import estimate_decoded_bytes, num_partitions_for_size
from creaseline.sources import catalog, filesystem

# If a change touches more files than this, rewrite the whole table instead of listing each file.
MAX_TOUCHED_FILES = 100_000

# Files up to this total size are cheap to re-sort, which also compacts small files.
MAX_RESORTED_BYTES = 8 << 20

# Partition directory naming. The prefix distinguishes an empty string from null.
_PARTITION, _PARTITION_PREFIX = "partition", "of-"


def build_manifest_entry(schema: StructType, paths: list[str]) -> dict:
    return {"schema": schema.toNullable().jsonValue(), "paths": paths}


def write(
    df: DataFrame,
    folder: str,
    *,
    keys: list[str] | None = None,
    buckets: catalog.BucketSpec | None = None,
    partition_by: str | None = None,
    size: int = 0,
    laid_out: bool = False,
) -> dict:
    """Write `df` to a new directory and return its manifest entry.

    Set `laid_out` to skip the shuffle if `df` is already range-partitioned and sorted by `keys`.
    """
    table = build_manifest_entry(df.schema, [folder])
    if buckets and partition_by:
        raise ValueError("a partitioned table cannot have buckets")
    if buckets:
        catalog.write_buckets(df, folder, catalog.BucketSpec(*buckets))
        return table | {"buckets": list(buckets)}
    if partition_by:
        partition_value = F.concat(F.lit(_PARTITION_PREFIX), F.url_encode(partition_by))
        df.withColumn(_PARTITION, partition_value).write.parquet(
            folder, partitionBy=_PARTITION
        )
        return table | {
            "paths": [],
            "partition_by": partition_by,
            "partitioned": [folder],
        }
    if keys:
        sorted_df = df if laid_out else range_partition_and_sort(df, keys, size)
        # zstd halves the size of hexadecimal IDs, which the default codec cannot compress.
        sorted_df.write.options(**_bloom_filter(keys[0])).parquet(
            folder, compression="zstd"
        )
        return table | {"keys": keys}
    df.write.parquet(folder)
    return table


def range_partition_and_sort(
    df: DataFrame, keys: list[str], size: int = 0
) -> DataFrame:
    """Range-partition and sort `df`, using its decoded `size` to fit partitions in task memory.

    Spark sizes partitions by compressed bytes and never exceeds `spark.sql.shuffle.partitions`.
    """
    spark = df.sparkSession
    num_partitions = num_partitions_for_size(size)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_partitions > min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return df.repartitionByRange(num_partitions, *keys).sortWithinPartitions(*keys)
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def _bloom_filter(column: str) -> dict[str, object]:
    """Return Parquet options for an adaptively sized Bloom filter of up to 4 MB per row group.

    A lookup probes hundreds of keys at once, so the false positive rate must be unusually low.
    """
    return {
        f"parquet.bloom.filter.enabled#{column}": True,
        f"parquet.bloom.filter.fpp#{column}": 1e-5,
        f"parquet.bloom.filter.candidates.number#{column}": 10,
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.max.bytes": 4 << 20,
    }


def compact_table(spark: SparkSession, table: dict, folder: str) -> dict:
    """Rewrite a table as evenly sized files in a single new directory.

    Bucketed and range-partitioned writes already shuffle. Rebalancing first would scatter similar
    rows and make compression much worse in both shuffles.
    """
    # Read without the bucket spec, or Spark would treat the data as bucketed and skip the shuffle.
    df = scan(spark, table | {"buckets": None})
    if buckets := table.get("buckets"):
        return write(
            df, folder, buckets=buckets, partition_by=table.get("partition_by")
        )
    if "keys" in table and "partition_by" not in table:
        return write(df, folder, keys=table["keys"], size=estimate_decoded_bytes(df))
    return write(df.hint("rebalance"), folder, partition_by=table.get("partition_by"))


def scan(spark: SparkSession, table: dict) -> DataFrame:
    schema = StructType.fromJson(table["schema"])
    paths = table["paths"]
    if buckets := table.get("buckets"):
        return catalog.read_buckets(spark, schema, paths, catalog.BucketSpec(*buckets))
    scans = [scan_files(spark, schema, paths)] if paths else []
    if folders := table.get("partitioned"):
        reader = spark.read.schema(StructType([*schema]).add(_PARTITION, "string"))
        df = reader.option("basePath", folders[0].rpartition("/")[0]).parquet(*folders)
        partition_value = F.url_decode(
            F.substr(_PARTITION, F.lit(len(_PARTITION_PREFIX) + 1))
        )
        scans.append(
            df.withColumn(table["partition_by"], partition_value).select(schema.names)
        )
    return reduce(DataFrame.union, scans)


def scan_files(
    spark: SparkSession, schema: StructType, paths: Iterable[str]
) -> DataFrame:
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def get_input_files(scanned: DataFrame) -> set[str]:
    return set(map(filesystem.uri_to_path, scanned.inputFiles()))


def is_large(scanned: DataFrame) -> bool:
    """Return whether the files of a `scan_files` result are too large to re-sort cheaply."""
    sizes = (
        filesystem.file_size(scanned.sparkSession, uri) for uri in scanned.inputFiles()
    )
    return any(total > MAX_RESORTED_BYTES for total in accumulate(sizes))


def make_key_matcher(keys: KeySet) -> Callable[[DataFrame], DataFrame]:
    """Build a matcher for `split_files_by_match` that deduplicates keys per file before joining."""
    return lambda df: keys.matching(df.select(*keys.names, "_file").distinct())


def exclude_keys(cleared: KeySet, scanned: DataFrame) -> DataFrame:
    """Drop rows with `cleared` keys from a `scan_files` result, re-sorting as needed to write."""
    kept_df = cleared.others(scanned)
    if not cleared.is_broadcast:
        return range_partition_and_sort(
            kept_df, cleared.names, estimate_decoded_bytes(scanned)
        )
    return (
        kept_df
        if is_large(scanned)
        else range_partition_and_sort(kept_df, cleared.names)
    )


def split_files_by_match(
    spark: SparkSession, table: dict, sought: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame | None, list[str]]:
    """Return all rows from files with a `sought` match, and the table's untouched paths."""
    schema = StructType.fromJson(table["schema"])
    df = scan_files(spark, schema, table["paths"])
    matched_df = sought(df.withColumn("_file", F.col("_metadata.file_path"))).select(
        "_file"
    )
    matched_files = matched_df.distinct().limit(MAX_TOUCHED_FILES + 1).collect()
    if not matched_files:
        return None, table["paths"]
    if len(matched_files) > MAX_TOUCHED_FILES:
        return df, []
    touched = {filesystem.uri_to_path(uri) for (uri,) in matched_files}
    untouched = []
    affected_paths = {
        file.rsplit("/", n)[0] for file in touched for n in range(file.count("/"))
    }
    for path in table["paths"]:
        if filesystem.qualify_path(spark, path) in affected_paths:
            untouched += sorted(
                get_input_files(scan_files(spark, schema, [path])) - touched
            )
        else:
            untouched.append(path)
    return scan_files(spark, schema, sorted(touched)), untouched


@dataclass(frozen=True)
class Versions:
    """Two snapshots of a stored table, with their data files in `before` and `after`."""

    old: DataFrame
    new: DataFrame
    before: set[str]
    after: set[str]

    @staticmethod
    def of(old: DataFrame, new: DataFrame) -> "Versions":
        return Versions(old, new, get_input_files(old), get_input_files(new))

    @property
    def differ(self) -> bool:
        return self.before != self.after

    @property
    def overlap(self) -> bool:
        return self.old.schema == self.new.schema and not self.before.isdisjoint(
            self.after
        )

    def removed(self) -> DataFrame:
        return scan_files(
            self.old.sparkSession, self.old.schema, sorted(self.before - self.after)
        )

    def added(self) -> DataFrame:
        return scan_files(
            self.new.sparkSession, self.new.schema, sorted(self.after - self.before)
        )

    def shared(self) -> DataFrame:
        return scan_files(
            self.new.sparkSession, self.new.schema, sorted(self.after & self.before)
        )


def exclude_shared_files(old: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return both snapshots of a stored table, excluding the files they share."""
    versions = Versions.of(old, new)
    return versions.removed(), versions.added()
