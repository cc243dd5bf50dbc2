"""Apply Python functions to a text column with a working set independent of the batch size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4 * CHUNK_BYTES

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already sets a limit.

    Spark's default is 16x that, and the JVM and Python worker each hold several copies of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of about `CHUNK_BYTES` each, without splitting any text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // CHUNK_BYTES
    )
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries) if end > start)


def ddl_to_arrow_type(ddl: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(ddl))


def map_texts(
    text: Column, func: Callable[[list[bytes]], pa.Array | list], ddl: str
) -> Column:
    """Apply `func`, which returns one `ddl` value per UTF-8 text. Nulls are treated as empty."""
    configure_arrow_batch_size(SparkSession.active())
    result_type = ddl_to_arrow_type(ddl)

    @F.arrow_udf(ddl)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunk_slices(texts):
                result = func(texts[chunk].fill_null(b"").to_pylist())
                yield (
                    pa.array(result, result_type)
                    if isinstance(result, list)
                    else result
                )

    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    return process_batches.asNondeterministic()(text.cast("string").cast("binary"))
