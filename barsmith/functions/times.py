"""UTC timestamp and date helpers that are independent of the session and system time zones."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

TimestampLike = datetime | date | str


def to_utc_datetime(timestamp: TimestampLike | None = None) -> datetime:
    """Convert a datetime, date or string to a UTC datetime, defaulting to now. Naive values are treated as UTC."""
    if timestamp is None:
        return datetime.now(timezone.utc)
    parsed = pd.to_datetime(timestamp, utc=True)
    if pd.isna(parsed):
        raise ValueError(f"not a point in time: {timestamp!r}")
    return parsed.to_pydatetime(warn=False)


def timestamp_literal(timestamp: TimestampLike | None = None) -> Column:
    """Build a timestamp literal. Unlike ``current_timestamp()``, it is constant across actions on a DataFrame."""
    return lit(to_utc_datetime(timestamp).isoformat()).cast("timestamp")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    days = floor(unix_seconds(timestamp.cast("timestamp")) / SECONDS_PER_DAY)
    return date_from_unix_date(days.cast("int"))


def utc_midnight(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC day."""
    return timestamp_seconds(
        unix_date(utc_date(timestamp)).cast("long") * SECONDS_PER_DAY
    )


def utc_month(timestamp: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def format_iso_timestamp(timestamp: Column) -> Column:
    """An instant written in UTC like ``2025-01-01 23:00:00+00:00``, with six decimals unless it is a whole second."""
    ts = timestamp.cast("timestamp")
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    micros = pmod(unix_micros(ts), 1_000_000)
    fraction = when(
        micros > 0, concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    ).otherwise("")
    return concat(
        timestamp_add("SECOND", unix_seconds(ts), epoch).cast("string"),
        fraction,
        lit("+00:00"),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds, negative if ``end`` precedes ``start``."""
    return (
        unix_micros(end.cast("timestamp")) - unix_micros(start.cast("timestamp"))
    ) / 1e6


def time_span() -> list[Column]:
    """Return the ``first_event_ts`` and ``last_event_ts`` aggregate expressions."""
    return [
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    ]
