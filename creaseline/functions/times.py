"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept formats such as '2026' or '2026-4-1', so validate with a regex first.
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_HOURS_MINUTES_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = rf"\A({_DATE_PATTERN})(?:[T ]({_HOURS_MINUTES_PATTERN}(?::[0-5]\d(?:\.\d+)?)?)(?:Z|([+-]{_HOURS_MINUTES_PATTERN}))?)?\z"

_SECONDS_PER_DAY = 86_400


def parse_iso_date(text: Column) -> Column:
    """Parse `text` strictly as YYYY-MM-DD; return null if it is invalid."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO date with optional time and UTC offset as a timestamp; return null if invalid.

    The time defaults to midnight and the offset defaults to UTC.
    """
    date_part, time_part, offset = (
        F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group) for group in (1, 2, 3)
    )
    time_padding = F.substr(F.lit("00:00:00"), F.length(time_part) + 1)
    local_as_utc = F.concat(
        date_part, F.lit("T"), time_part, time_padding, F.lit("Z")
    ).try_cast("timestamp")
    offset_interval = (
        F.when(offset != "", offset).otherwise("00:00").cast("interval hour to minute")
    )
    epoch_micros = (
        F.unix_micros(local_as_utc) - offset_interval.cast("bigint") * 60_000_000
    )
    return F.when(date_part != "", F.timestamp_micros(epoch_micros))


def to_utc_date(instant: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before `day`."""
    return F.date_sub(day, F.weekday(day))


def timestamp_literal(timestamp: datetime | None = None) -> Column:
    """Return `timestamp` (default: now) as a literal that stays constant across Spark actions."""
    return F.lit(timestamp or datetime.now(UTC))
