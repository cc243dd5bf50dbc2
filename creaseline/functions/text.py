"""String expressions for keys, names and URLs."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property; `trim` alone removes only U+0020.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def surrogate_key(*columns: str) -> Column:
    """Build a deterministic MD5 key from the '-'-joined columns, with a placeholder for nulls."""
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit("<null>")) for name in columns
    ]
    return F.md5(F.concat_ws("-", *parts))


def contains_any(text: Column, phrases: Sequence[str]) -> Column:
    """Return whether `text` contains any of the phrases, ignoring case."""
    return reduce(
        or_, (F.lower(text).contains(p.lower()) for p in phrases), F.lit(False)
    )


def extract_after_last_comma(text: Column) -> Column:
    """Return the trimmed text after the last comma, or the whole trimmed text if there is none."""
    return F.btrim(F.substring_index(text, ",", -1), F.lit(WHITESPACE))


def extract_url_title(url: Column) -> Column:
    """Return the substring after the last '/', without URL-decoding it."""
    return F.substring_index(url, "/", -1)


def redact_url(url: Column) -> Column:
    """Strip the URL's query string and fragment, either of which may contain an access key."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)


def shortest_key(map_column: Column) -> Column:
    """Return the shortest key in bytes, ties going to the smallest; null for an empty or null map."""
    keys_with_length = F.transform(
        F.map_keys(map_column), lambda k: F.struct(F.octet_length(k), k.alias("key"))
    )
    return F.when(F.size(map_column) > 0, F.array_min(keys_with_length)["key"])
