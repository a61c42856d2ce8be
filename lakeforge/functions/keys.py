"""Hashes, surrogate keys, calendar attributes and audit columns."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_MARK = "NA"


def change_hash(*columns: Column | str, sep: str = "||") -> Column:
    """Lower-case hex SHA-256 of the tracked attributes joined by ``sep``, NULL read as 'NA'."""
    parts = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(NULL_MARK)) for c in columns]
    return F.sha2(F.concat_ws(sep, *parts), 256)


def next_keys(last: Column) -> Column:
    """64-bit keys above ``last`` (NULL: from 1), distinct in one written table.

    Each task numbers its own rows, so no step sees them all.  The keys have gaps: a load of a
    thousand tasks uses up about a millionth of their range.
    """
    return F.coalesce(last, F.lit(0)).cast("bigint") + 1 + F.monotonically_increasing_id()


def time_key(ts: Column | str) -> Column:
    """Microseconds since the epoch; -1 stands for a NULL instant in the time dimension."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.coalesce(F.unix_micros(c), F.lit(-1).cast("bigint"))


def calendar_attributes(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """Date, hour, minute, whole second, English weekday, month, year, weekend flag (UTC)."""
    c = F.col(column)
    return df.withColumns(
        {
            "date": F.to_date(c),
            "hour": F.hour(c),
            "minute": F.minute(c),
            "second": F.second(c).cast("int"),
            "day_of_week": F.date_format(c, "EEEE"),
            "month": F.month(c),
            "year": F.year(c),
            "is_weekend": F.coalesce(F.dayofweek(c).isin(1, 7), F.lit(False)),
        }
    )


def instant(value: str | datetime) -> Column:
    """A UTC instant given as 'YYYY-MM-DD HH:MM:SS' text (or a datetime) as a timestamp literal."""
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.to_timestamp(F.lit(str(value).replace("T", " ").rstrip("Z")))


def audit_columns(df: DataFrame, as_of: str | datetime, time_column: str = "timestamp") -> DataFrame:
    """Adds event_date (UTC date of the event) and the load time event_ingestion_time.

    The load time is an argument rather than the clock, so a rerun gives the
    same rows.
    """
    return df.withColumns(
        {
            "event_date": F.to_date(F.col(time_column)),
            "event_ingestion_time": instant(as_of),
        }
    )
