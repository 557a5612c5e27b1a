"""Text comparison rules of the order system.

Text compares ignoring case and trailing blanks but not accents. Rather than
collating every comparison (which costs filter pushdown and hash aggregation),
the key of a text value is computed once as ``upper(rtrim(value))`` and all
joins, groups and lookups run on that plain string. Where a report groups by a
name it shows one of the group's spellings: the binary minimum, so runs agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_key(c: Column | str) -> Column:
    """Comparison key: upper-cased, trailing blanks removed, accents kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.rtrim(c))


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units, the unit declared text lengths count in."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def key_equals(c: Column | str, value: str | None) -> Column:
    """``c`` equals ``value`` ignoring case and trailing blanks; null selects nothing.

    For an ASCII value a lower bound is added that every matching spelling
    satisfies: upper-casing maps a character to itself or to a smaller one,
    and non-ASCII characters sort above all ASCII ones, so no match sorts below
    the upper-case value. Unlike the key comparison, the bound reaches the
    Parquet scan as a pushed filter, so row groups wholly below the key are
    skipped (stored tables are sorted by key). No upper bound is exact: some
    non-ASCII letters upper-case to ASCII ones.
    """
    c = F.col(c) if isinstance(c, str) else c
    test = text_key(c) == text_key(F.lit(value).cast("string"))
    if value is not None and value.isascii():
        test = (c >= F.lit(value.rstrip(" ").upper())) & test
    return test


def longer_than(c: Column | str, limit: int) -> Column:
    """True when ``c`` has more than ``limit`` UTF-16 code units (null for null).

    UTF-16 units lie between the code-point count and the UTF-8 byte count, so
    the string is only re-encoded when those two bounds disagree about the
    limit; ASCII text never is.
    """
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(F.octet_length(c) <= limit, F.lit(False))
        .when(F.length(c) > limit, F.lit(True))
        .otherwise(utf16_length(c) > limit)
    )


def cut(value: str | None, length: int) -> str | None:
    """A text argument cut to its declared length, as a typed parameter is."""
    return None if value is None else value[:length]
