"""Row keys of the scored store: ``<site>_<epoch milliseconds>``.

Readings of one site and second share a key, so the store keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROW_KEY_PATTERN = r"^([\s\S]+)_([+-]?\d+)\z"
"""A non-empty site, an underscore, and a signed decimal number of milliseconds.
The site is everything before the last underscore."""

_MOST_MS = 9_223_372_036_854_775
"""Most milliseconds from 1970 that a timestamp can hold, some 292,000 years."""

NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
"""A plain decimal number with an optional exponent (no hex, suffixes or words)."""


def build_row_key(site: Column, ts: Column) -> Column:
    """``site + '_' + epoch milliseconds of ts``, negative before 1970."""
    return F.concat(site, F.lit("_"), F.unix_millis(ts).cast("string"))


def row_key_millis(key: Column) -> Column:
    """Epoch milliseconds of a well-formed key, else NULL."""
    ms = F.regexp_extract(key, ROW_KEY_PATTERN, 2)
    value = F.when(key.rlike(ROW_KEY_PATTERN), ms.try_cast("bigint"))
    return F.when(value.between(-_MOST_MS, _MOST_MS), value)


def row_key_site(key: Column) -> Column:
    """Site of a well-formed key, else NULL."""
    return F.when(row_key_millis(key).isNotNull(), F.regexp_extract(key, ROW_KEY_PATTERN, 1))


def row_key_time(key: Column) -> Column:
    """Event time of a well-formed key, else NULL."""
    return F.timestamp_millis(row_key_millis(key))


def parse_number(text: Column) -> Column:
    """A finite double from decimal text (``21.5``, ``-0.0``, ``1.2E-4``), else NULL."""
    value = F.when(F.trim(text).rlike(NUMBER_PATTERN), F.trim(text).try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def number_text(value: Column) -> Column:
    """Decimal text of a double that parses back to the same value."""
    return value.cast("string")
