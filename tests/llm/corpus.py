"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.runtime import create_local_df

_SYLLABLES = "ba ke lö mi nu ra sé ti vo wa xe zu an er il on".split()


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random replacements, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def unsigned_xxhash64(value: int, size: int = 8, seed: int = 42) -> int:
    """Return Spark's `xxhash64` of a `size`-byte integer as an unsigned value."""
    return xxhash.xxh64_intdigest(
        (value % (1 << 8 * size)).to_bytes(size, "little"), seed
    )


def texts(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string")


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string, source string")


def with_edge_case_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's own, a map column and a dotted column name."""
    extra_columns = [F.lit("mine").alias(name) for name in (*names, "row", "odd.name")]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("lookup")
    )
