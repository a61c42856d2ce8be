"""Which readings come too late, by a watermark that moves with every minute of arrival.

The watermark of an arrival minute is the latest event time among all rows that
arrived in earlier minutes, less the allowed delay; the first minute has none.
There is one row per minute, so the ordered step over minutes grows with the
time that passes and not with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.operators.dedupe import dedupe_by_key
from lakeforge.schemas import TELEMETRY_COLUMNS

DEFAULT_DELAY = "10 minutes"
MINUTE = "arrival_minute"


def delayed(time: Column, delay: str) -> Column:
    return time - F.expr(f"INTERVAL {delay}")


def with_watermark(rows: DataFrame, delay: str = DEFAULT_DELAY, seen: Column | None = None) -> DataFrame:
    """Rows with the ``_watermark`` of their arrival minute; ``seen`` is the latest event time before all of them."""
    latest = rows.groupBy(MINUTE).agg(F.max("timestamp").alias("_latest"))
    before = F.max("_latest").over(Window.orderBy(MINUTE).rowsBetween(Window.unboundedPreceding, -1))
    if seen is not None:
        before = F.greatest(before, seen)
    marks = latest.select(F.col(MINUTE).alias("_minute"), delayed(before, delay).alias("_watermark"))
    return rows.join(marks, F.col(MINUTE).eqNullSafe(F.col("_minute")), "left").drop("_minute")


def is_late(time: Column) -> Column:
    """At or before the row's watermark; never for a NULL time or without a watermark."""
    return F.coalesce(time <= F.col("_watermark"), F.lit(False))


def first_readings(rows: DataFrame) -> DataFrame:
    """One row per (vehicle_id, timestamp), from the earliest arrival minute that holds the pair; NULL equals NULL."""
    keys = ["vehicle_id", "timestamp"]
    rest = [c for c in TELEMETRY_COLUMNS if c not in keys]
    order = F.coalesce(-F.unix_micros(MINUTE), F.lit(1)).alias("_order")
    return dedupe_by_key(rows.select(*keys, order, *rest), keys, ["_order", *rest]).select(*TELEMETRY_COLUMNS)


def late_rows(rows: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Every row that comes too late, with its arrival minute, watermark and lateness."""
    lag = F.floor((F.unix_micros(MINUTE) - F.unix_micros("timestamp")) / F.lit(1_000_000)).cast("bigint")
    return with_watermark(rows, delay).where(is_late(F.col("timestamp"))).select(
        "vehicle_id", "timestamp", MINUTE, F.col("_watermark").alias("watermark"), lag.alias("lag_seconds")
    )
