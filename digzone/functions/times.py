"""Arithmetic on ``timestamp_ntz`` that does not depend on the session's time zone."""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    lit,
    pmod,
    rpad,
    split_part,
    substring_index,
)

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
EPOCH = datetime(1970, 1, 1)


def timestamp_literal(ts: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return lit(ts.isoformat(" ")).cast("timestamp_ntz")


def years_before(ts: datetime, years: int) -> datetime:
    """Subtract calendar years. 29 February falls back to the 28th in a non-leap year."""
    year = ts.year - years
    return ts.replace(
        year=year, day=min(ts.day, calendar.monthrange(year, ts.month)[1])
    )


def quarter_bounds(ts: datetime) -> tuple[datetime, datetime]:
    """Return the start and exclusive end of the calendar quarter containing ``ts``."""
    start_month = ts.year * 12 + (ts.month - 1) // 3 * 3
    return tuple(
        datetime(months // 12, months % 12 + 1, 1)
        for months in (start_month, start_month + 3)
    )


def month_ends(start: date, end: date) -> list[datetime]:
    """Return 00:00 on the last day of each month from ``start`` to ``end``, including both months."""
    timestamps = []
    for months in range(start.year * 12 + start.month - 1, end.year * 12 + end.month):
        year, month = months // 12, months % 12 + 1
        timestamps.append(datetime(year, month, calendar.monthrange(year, month)[1]))
    return timestamps


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference between two timestamps in microseconds."""
    return ((end - start).cast("decimal(18, 6)") * to_micros(SECOND)).cast("bigint")


def period_number(ts: Column, length: timedelta) -> Column:
    """Return the index of a fixed-length time bucket, used to partition a key's long history."""
    elapsed = micros_between(timestamp_literal(EPOCH), ts)
    return call_function(
        "div", elapsed - pmod(elapsed, to_micros(length)), lit(to_micros(length))
    )


def count_timestamps_before(
    column: str, timestamps: Sequence[datetime], or_at: bool = False
) -> str:
    """Build a SQL binary search that counts the sorted ``timestamps`` earlier than ``column``."""

    def search(low: int, high: int) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        is_before = (
            f"TIMESTAMP_NTZ '{timestamps[middle]}' {'<=' if or_at else '<'} {column}"
        )
        return f"if({is_before}, {search(middle + 1, high)}, {search(low, middle)})"

    return search(0, len(timestamps))


def format_month(ts: Column) -> Column:
    """Format a timestamp as year and month, e.g. ``2023-06``."""
    return substring_index(ts.cast("date").cast("string"), "-", 2)


def month_may_end_after(month: Column, ts: datetime) -> Column:
    """Return false only if ``month`` is a ``format_month`` string for a month ended by ``ts``."""
    has_ended = month.rlike(r"^\d{4}-\d\d$") & (month < f"{ts.year:04}-{ts.month:02}")
    return ~has_ended.eqNullSafe(True)


def format_timestamp(ts: Column) -> Column:
    """Format a timestamp with exactly six fractional digits, e.g. ``2024-03-01 00:00:00.000000``."""
    text, dot = ts.cast("string"), lit(".")
    fraction = rpad(split_part(text, dot, lit(2)), 6, "0")
    return concat(substring_index(text, ".", 1), dot, fraction)
