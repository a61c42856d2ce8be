"""Fleet analytics jobs over Silver, in batch and as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.telemetry import parse_events, refine
from lakeforge.operators import analytics
from lakeforge.plans import inputs as inp
from lakeforge.plans.silver import land_bronze
from lakeforge.schemas import BRONZE_SCHEMA
from lakeforge.session import new_run_dir
from lakeforge.sources import tables
from lakeforge.sources.tables import spread
from lakeforge.streaming import aggregates, arrivals
from lakeforge.streaming.runner import start


def latest_vehicle_state(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.latest_vehicle_state(inp.silver(spark, folder))


def vehicle_daily_distance(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.vehicle_daily_distance(inp.silver(spark, folder))


def station_hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.station_hourly_load(inp.silver(spark, folder))


def daily_active_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_active_counts(inp.silver(spark, folder))


def approx_daily_active(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_daily_active(inp.silver(spark, folder))


def ingestion_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    records = spread(inp.table(spark, folder, inp.FEED).select("value", "timestamp"))
    return analytics.ingestion_lag_percentiles(records)


def charging_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.charging_sessions(inp.silver(spark, folder), store=lambda rows: inp.stored(rows, "session-readings"))


def odometer_regressions(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.odometer_regressions(inp.silver(spark, folder), store=lambda rows: inp.stored(rows, "odometer-readings"))


def top_vehicles_by_readings(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_vehicles_by_readings(inp.silver(spark, folder))


def driver_vehicle_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.driver_vehicle_pairs(inp.silver(spark, folder))


def unknown_station_share(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.unknown_station_share(inp.silver(spark, folder))


def recover_unknown_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The station of readings sent without a usable station id, found by their coordinates."""
    columns = ["vehicle_id", "driver_id", "timestamp", "station_id", "station_lat", "station_lon"]
    path = f"{new_run_dir(spark, 'parsed-stations')}/rows"
    tables.write_snapshot(parse_events(inp.bronze(spark, folder)).select(*columns), path)
    return analytics.recover_stations(tables.read_table(spark, path))


#: The streams below take the month's events in two micro-batches.
MID_MONTH = "2026-03-16 00:00:00"


def stream_station_power_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Charging power per station in 10-minute windows, each stored once by a stream when it closes."""
    run_dir = new_run_dir(spark, "station-power")
    out = f"{run_dir}/windows"
    write = arrivals.store_power_windows(out, f"{run_dir}/parts", f"{run_dir}/progress")
    for _ in inp.arrivals_until(spark, folder, [MID_MONTH, None], f"{run_dir}/bronze"):
        arrivals.run_arrivals(spark, f"{run_dir}/bronze", f"{run_dir}/_checkpoints/windows", write)
    return tables.read_table(spark, out)


def _silver_tail(spark: SparkSession, folder: str, run_dir: str) -> DataFrame:
    """A Silver stream over a freshly landed Bronze table.

    Its files hold no order of arrival, so what has landed is one micro-batch:
    the watermark moves only after all of it, and no reading is late by file layout.
    """
    bronze_path = land_bronze(spark, folder, run_dir)
    bronze = spark.readStream.schema(BRONZE_SCHEMA).parquet(bronze_path)
    return refine(bronze)


def stream_vehicle_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per-vehicle latest state kept as streaming state; each batch appends the vehicles it touched,
    and the last update per vehicle is the final state."""
    run_dir = new_run_dir(spark, "vehicle-state")
    updates = f"{run_dir}/updates"
    for _ in inp.arrivals_until(spark, folder, [MID_MONTH, None], f"{run_dir}/bronze"):
        state = aggregates.vehicle_latest_state(arrivals.silver_arrivals(spark, f"{run_dir}/bronze"))
        start(state, None, f"{run_dir}/_checkpoints/state", mode="update", foreach_batch=aggregates.upsert_latest(updates))
    return aggregates.latest_updates(tables.read_table(spark, updates), "vehicle_id")


def stream_charging_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Charging sessions closed by the session-window stream (30-minute gap, 10-minute watermark)."""
    run_dir = new_run_dir(spark, "charging-sessions")
    out = f"{run_dir}/sessions"
    sessions = aggregates.charging_session_windows(_silver_tail(spark, folder, run_dir))
    start(sessions, out, f"{run_dir}/_checkpoints/sessions")
    return tables.read_table(spark, out)
