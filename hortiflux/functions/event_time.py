"""Event-time parsing, rendering and UTC calendar arithmetic.

Sensors write ``y-M-d H:m:s`` with padded or unpadded fields and a space or an
underscore between date and time.  Everything here is expressed with built-in
functions, independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}[ _]\d{1,2}:\d{1,2}:\d{1,2}\z"
"""Accepted timestamp text: 4-digit year, then 1- or 2-digit fields."""

CHART_TIME_FORMAT = "dd-MM-yyyy HH:mm:ss"
"""How chart series render a reading's time (UTC)."""

DOCUMENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
"""How canonical documents write a reading's time (UTC)."""

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def parse_event_time(text: Column) -> Column:
    """Timestamp text to an instant in the session time zone (the table
    readers pin it to UTC); NULL unless it is a real date and time.

    Zone suffixes, a ``T`` separator, fractions and impossible dates give NULL.
    """
    return F.when(text.rlike(EVENT_TIME_PATTERN), F.translate(text, "_", " ")).try_cast("timestamp")


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """An instant truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)


def window_start(ts: Column, length_seconds: int) -> Column:
    """Start of the epoch-aligned half-open window of ``length_seconds`` holding ``ts``."""
    step = length_seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / step) * step)


def format_chart_time(ts: Column) -> Column:
    """Render an instant as ``dd-MM-yyyy HH:mm:ss`` (UTC session)."""
    return F.date_format(ts, CHART_TIME_FORMAT)


def format_document_time(ts: Column) -> Column:
    """Render an instant as ``yyyy-MM-dd HH:mm:ss`` (UTC session)."""
    return F.date_format(ts, DOCUMENT_TIME_FORMAT)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1_000_000.0
