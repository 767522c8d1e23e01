"""Date and timestamp helpers, all in UTC."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    date_format,
    dayofmonth,
    dayofweek,
    dayofyear,
    expr,
    lit,
    month,
    quarter,
    regexp_replace,
    sequence,
    timestamp_diff,
    try_to_timestamp,
    weekofyear,
    year,
)

from offerhouse.functions import ColumnOrName

# Input is prefixed with "00", which is captured as the default for a missing hour, minute or second.
# The source's own format is left unchanged, since the cast accepts leading zeros in the year.
_ISO_8601_PATTERN = r"""(?sx)
    ^00 (?! \d{4}-\d\d-\d\d T \d\d:\d\d:\d\d (?:\.\d+)? Z\z )
    (?:
        (?<year>\d{4}) -? (?<month>\d\d) -? (?<day>\d\d)
        (?: [T\x20] (?<h>\d\d)                      | (?<= ^(?<h0>00) .{8,20}) \z )
        (?: :? (?<m>\d\d)                           | (?<= ^(?<m0>00) .{8,20}) )
        (?: :? (?<s>\d\d) (?:[.,](?<fraction>\d+))? | (?<= ^(?<s0>00) .{8,20}) )
        (?<zone> Z | [+-]\d\d (?::?\d\d)? )?
        | .*
    ) \z
"""
_ISO_8601_REPLACEMENT = (
    "${year}-${month}-${day}T${h}${h0}:${m}${m0}:${s}${s0}.${fraction}0${zone}"
)

_CALENDAR_PARTS = {
    "day": dayofmonth,
    "month": month,
    "year": year,
    "quarter": quarter,
    "iso_week": weekofyear,
    "day_of_week": dayofweek,
    "day_of_year": dayofyear,
}


def to_utc(dt: datetime) -> datetime:
    """Convert to UTC. Naive datetimes are interpreted as UTC, not local time."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    return lit(to_utc(dt))


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 string as a timestamp, returning null for any other input.

    Seconds, minutes and separators are optional, and fractional seconds may follow a comma. The
    pattern rejects input that Spark's lenient cast would accept, such as a bare year or time of day.
    It uses a single replacement, since more would make the generated code for a wide row too large
    for the JVM to compile.
    """
    padded = concat(lit("00"), text)
    return try_to_timestamp(
        regexp_replace(padded, _ISO_8601_PATTERN, _ISO_8601_REPLACEMENT)
    )


def age(unit: str, since: ColumnOrName, as_of: datetime) -> Column:
    """Return whole units elapsed up to ``as_of``, truncated toward zero. A ``DAY`` is 24 hours."""
    return timestamp_diff(unit, since, timestamp_literal(as_of))


def is_later(time: Column, other: Column) -> Column:
    """Test ``time > other`` with nulls ordered first. Never returns null."""
    return coalesce(time > other, time.isNotNull())


def year_month(time: ColumnOrName) -> Column:
    return date_format(time, "yyyy-MM")


def day_series(start: date, end: date, step_days: int = 1) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive; empty if ``end < start``."""
    if end < start:
        return array().cast("array<date>")
    return sequence(lit(start), lit(end), expr(f"INTERVAL {step_days} DAYS"))


def calendar_parts(day: ColumnOrName, *names: str) -> list[Column]:
    """Extract the named date parts, or all by default. Sunday is day 1 of the week."""
    return [
        _CALENDAR_PARTS[n](day).cast("long").alias(n) for n in names or _CALENDAR_PARTS
    ]
