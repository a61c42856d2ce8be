"""Streaming aggregates over Silver: latest vehicle state and charging sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.streaming.silver import DEFAULT_DELAY, charging_only


def vehicle_latest_state(silver: DataFrame) -> DataFrame:
    """Per vehicle, the latest reading's state and the row count; for update mode, no watermark.

    State holds one row per vehicle, so it is bounded by the fleet.
    """
    rows = silver.where(F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull())
    best = F.max(F.struct("timestamp", "odo_km", "soc", "station_id", "is_charging")).alias("b")
    agg = rows.groupBy("vehicle_id").agg(best, F.count(F.lit(1)).alias("readings"))
    return agg.select(
        "vehicle_id",
        F.col("b.timestamp").alias("last_seen"),
        F.col("b.odo_km").alias("odo_km"),
        F.col("b.soc").alias("soc"),
        F.col("b.station_id").alias("station_id"),
        F.col("b.is_charging").alias("is_charging"),
        "readings",
    )


def charging_session_windows(silver: DataFrame, gap: str = "30 minutes", delay: str = DEFAULT_DELAY) -> DataFrame:
    """Charging sessions per vehicle and station as gap-based session windows under a watermark.

    A session closes once no charging reading of that vehicle at that
    station arrives within ``gap``; append mode emits it once, after the
    watermark passes its end.
    """
    rows = charging_only(silver.withWatermark("timestamp", delay)).where(F.col("vehicle_id").isNotNull())
    agg = rows.groupBy("vehicle_id", "station_id", F.session_window("timestamp", gap).alias("s")).agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("readings"),
        F.max("power_kw").alias("max_power_kw"),
        F.min_by("soc", F.struct("timestamp", "soc")).alias("soc_start"),
        F.max_by("soc", F.struct("timestamp", "soc")).alias("soc_end"),
    )
    return agg.select("vehicle_id", "station_id", "session_start", "session_end", "readings", "max_power_kw", "soc_start", "soc_end")


def upsert_latest(updates_path: str):
    """A foreachBatch sink that appends each batch's updated rows with the batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(updates_path)

    return write


def latest_updates(updates: DataFrame, key: str) -> DataFrame:
    """The last emitted row per key from an update log written by ``upsert_latest``."""
    best = F.max(F.struct("_batch_id", *[F.col(c) for c in updates.columns if c not in (key, "_batch_id")])).alias("b")
    cols = [c for c in updates.columns if c not in (key, "_batch_id")]
    out = updates.groupBy(key).agg(best)
    return out.select(key, *[F.col(f"b.{c}").alias(c) for c in cols])
