"""Percentages rounded with exact integer arithmetic.

Doubles cannot reliably detect that a fraction such as 1/16 or 23/80 lies exactly halfway between
two tenths of a percent, so these functions use the integer counts and round half to even.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_LABEL = "n/a"


def _per_mille(numerator: Column, denominator: Column) -> Column:
    scaled = numerator.cast("bigint") * 1000
    denominator = F.nullif(denominator, F.lit(0))
    quotient = F.call_function("div", scaled, denominator)
    return quotient + (scaled % denominator * 2 + quotient % 2 > denominator).cast(
        "bigint"
    )


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the percentage rounded to one decimal place; null if `denominator` is 0 or null."""
    return _per_mille(numerator, denominator) / 10


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a fraction as a percentage such as '66.7%', or 'n/a' if it is undefined."""
    return label(F.concat(percent(numerator, denominator).cast("string"), F.lit("%")))


def label(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(MISSING_LABEL))
