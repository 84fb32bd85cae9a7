"""UTC date and time expressions. Arguments are column names or SQL expressions.

Timestamps are ``TIMESTAMP_NTZ`` values computed arithmetically from epoch milliseconds. Casts through Spark's
``TIMESTAMP`` type, ``date_trunc`` and ``date_format`` are avoided because they apply the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 60 * MS_PER_MINUTE
MS_PER_DAY = 24 * MS_PER_HOUR
MS_PER_WEEK = 7 * MS_PER_DAY
FIRST_MONDAY_MS = 4 * MS_PER_DAY

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

_CALENDAR_FIELDS = {
    "hour": "hour({})",
    "day": "dayofmonth({})",
    "week": "weekofyear({})",
    "month": "month({})",
    "year": "year({})",
    "weekday": "dayofweek({}) - 1",
}


def event_time(millis: str) -> Column:
    """Convert epoch milliseconds to a timestamp."""
    return F.expr(f"timestampadd(MILLISECOND, {millis}, {_EPOCH})")


def epoch_micros(timestamp: str) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {timestamp})")


def event_date(millis: str) -> Column:
    """Convert epoch milliseconds to a date."""
    midnight_ms = f"({millis}) - pmod({millis}, {MS_PER_DAY})"
    return F.expr(f"date_from_unix_date(CAST(({midnight_ms}) div {MS_PER_DAY} AS int))")


def event_week(millis: str) -> Column:
    """Convert epoch milliseconds to the week start date (Monday)."""
    return F.trunc(event_date(millis), "week")


def calendar_field(field: str, timestamp: str) -> Column:
    """Extract one time dimension field, aliased as ``t_<field>``.

    The fields are hour, day (of the month), week (ISO), month, year (calendar year, not ISO
    week-based year) and weekday (Sunday 0 to Saturday 6).
    """
    return F.expr(f"{_CALENDAR_FIELDS[field].format(timestamp)} AS t_{field}")


def calendar_fields(timestamp: str) -> list[Column]:
    """Extract all six time dimension fields, in schema order."""
    return [calendar_field(field, timestamp) for field in _CALENDAR_FIELDS]


def load_timestamp(loaded_at: datetime | None = None) -> Column:
    """Return the load time (default: now) truncated to seconds. A naive ``loaded_at`` is treated as UTC.

    The result is a literal, so all jobs in a run that share this column see the same timestamp.
    """
    loaded_at = loaded_at or datetime.now(timezone.utc)
    if loaded_at.tzinfo is not None:
        loaded_at = loaded_at.astimezone(timezone.utc).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{loaded_at.isoformat(timespec='seconds')}'")
