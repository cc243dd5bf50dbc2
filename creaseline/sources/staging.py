"""Stage large intermediate DataFrames as Parquet files for the duration of a step.

Caching keeps documents uncompressed on the executor heap, and every reader scans all columns.
Staged files are about 20 times smaller and support column pruning, e.g. reading only the keys.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.runtime import lookup, new_scratch_path

# Small row groups cap the read batch size; the reader otherwise decodes thousands of rows at once.
DOCUMENTS_PER_ROW_GROUP = 256

ROW_NUMBER = "_row"


@contextmanager
def staged(
    rows: DataFrame, rows_per_group: int = DOCUMENTS_PER_ROW_GROUP
) -> Iterator[DataFrame]:
    """Materialize `rows` in a new scratch directory that is deleted when the context exits."""
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "staged")
    staged_df = _materialize_parquet(rows, folder, rows_per_group)
    try:
        yield staged_df
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def checkpoint_to_parquet(documents: DataFrame) -> DataFrame:
    """Checkpoint `documents` to Parquet. Unlike `staged`, this keeps the files for later reads."""
    folder = new_scratch_path(documents.sparkSession, "documents")
    return _materialize_parquet(documents, folder, DOCUMENTS_PER_ROW_GROUP)


def _materialize_parquet(
    rows: DataFrame, folder: str, rows_per_group: int
) -> DataFrame:
    writer = rows.write.option("parquet.block.row.count.limit", rows_per_group)
    writer.parquet(folder, mode="errorifexists", compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def with_row_number(rows: DataFrame) -> DataFrame:
    """Add a `ROW_NUMBER` column that uniquely identifies rows, even duplicates, once `staged`."""
    return rows.withColumn(ROW_NUMBER, F.monotonically_increasing_id())


def fetch_by_row_number(rows: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the staged `rows` whose row number (see `with_row_number`) appears in `selected`.

    Only row numbers are read from `selected`, so computing the selection never shuffles documents.
    The selection is encoded as a bitmap with one bit per row, small enough to broadcast.
    """
    word = F.shiftright(ROW_NUMBER, 6)
    mask = F.expr(f"shiftleft(1L, int({ROW_NUMBER} & 63))")
    bitmap = lookup(
        selected.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    is_selected = (word == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) != 0)
    return rows.join(bitmap, is_selected, "left_semi").drop(ROW_NUMBER)
