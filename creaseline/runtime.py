"""Spark session setup, the shared scratch directory and job execution helpers."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8
MAX_BROADCAST_BYTES = 32 << 20
BROADCAST_ROW_OVERHEAD = 24

# Roughly the most a task can sort without spilling, given 1 GB of heap per core.
TASK_BYTES = 256 << 20

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The legacy INT96 default has no time zone for other readers and no statistics for file skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Documents and deliveries compress about 20x, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share many stages, so cache their generated code to compile it only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # No job adds classes, and per-session class loaders force recompilation in every session.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ADAPT_CACHED_PLANS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SETTINGS_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with the library defaults. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("creaseline")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_DEFAULTS | (settings or {})).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session that runs on one machine may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="creaseline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` as Parquet. Unlike `checkpoint`, this allows column pruning on wide rows."""
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions within the context. Lost blocks are recomputed.

    Partition coalescing is enabled for this cache only. It is off by default, so a small batch
    would otherwise be written as one file per shuffle partition.
    """
    if rows.is_cached:
        yield rows
        return
    conf = rows.sparkSession.conf
    with _SETTINGS_LOCK:
        previous_value = conf.get(_ADAPT_CACHED_PLANS)
        conf.set(_ADAPT_CACHED_PLANS, "true")
        try:
            rows.persist()
        finally:
            conf.set(_ADAPT_CACHED_PLANS, previous_value)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def run_writes_concurrently(
    spark: SparkSession, writes: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, int]:
    """Run named writes concurrently and return the row count of each result."""
    counts = run_concurrently(
        spark, (lambda write=write: write().count() for write in writes.values())
    )
    return dict(zip(writes, counts, strict=True))


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver. Raise rather than truncate if it exceeds `limit` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"more than {limit} {description}")
    return collected


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Hint a broadcast join if `rows` is small, otherwise a sort-merge join that can handle skew.

    The size is always measured, because the planner's estimate uses compressed bytes and can be
    1000x too low. For the same reason, oversized input is explicitly kept from being broadcast.
    """
    return apply_join_hint(rows, rows.agg(broadcast_size_expr()).first()[0])


def lookup(aggregate_df: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined on its grouping keys to potentially skewed data.

    Skew join optimization needs both sides to come directly from a shuffle, which an aggregate
    does not. After checkpointing, it is broadcast if small and reshuffled otherwise.
    """
    return broadcast_if_small(checkpoint(aggregate_df))


def broadcast_size_expr() -> Column:
    """Return an aggregate expression that estimates the in-memory broadcast size in bytes."""
    row_bytes = f"octet_length(to_json(struct(*))) + {BROADCAST_ROW_OVERHEAD}"
    return F.expr(f"coalesce(sum({row_bytes}), 0)")


def estimate_decoded_bytes(rows: DataFrame) -> int:
    """Estimate the memory needed to sort flat `rows`, which can be 50x their size on disk."""
    variable_width_columns = (
        name for name, dtype in rows.dtypes if dtype in ("string", "binary")
    )
    lengths = (
        F.coalesce(F.octet_length(name) + 4, F.lit(0))
        for name in variable_width_columns
    )
    fixed_bytes = F.lit(8 * len(rows.columns) + 32).cast("bigint")
    return rows.agg(F.sum(sum(lengths, fixed_bytes))).first()[0] or 0


def num_partitions_for_size(size: int) -> int:
    """Return the number of partitions needed to process `size` decoded bytes in memory."""
    return size // TASK_BYTES + 1


def apply_join_hint(rows: DataFrame, size: int) -> DataFrame:
    return rows.hint("broadcast" if fits_broadcast(size) else "merge")


def fits_broadcast(size: int) -> bool:
    return size <= MAX_BROADCAST_BYTES


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame of parameters or settings whose exact size is known to the planner."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Ensure at least one partition per core, for input that is small on disk but costly per row."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, *keys)
        if rows.rdd.getNumPartitions() < num_cores
        else rows
    )
