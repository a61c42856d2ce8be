"""Type-1 dimensions and the reading fact of the Gold star schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.functions.keys import audit_columns, calendar_attributes, time_key
from lakeforge.operators.dedupe import dedupe_by_key

VEHICLE_COLUMNS = ["vehicle_id", "vin", "make", "model", "year", "battery_kwh", "odo_km"]
STATION_COLUMNS = ["station_id", "station_name", "station_power_kw", "station_lat", "station_lon"]
READING_KEY = ["timestamp", "station_id", "driver_id", "vehicle_id"]
READING_MEASURES = ["speed_kmh", "soc", "power_kw", "distance_delta_km", "odo_km", "is_charging"]
FACT_COLUMNS = [
    "fact_id",
    "vehicle_id",
    "station_id",
    "driver_sk",
    "time_sk",
    "timestamp",
    "event_date",
    "speed_kmh",
    "soc",
    "power_kw",
    "distance_delta_km",
    "odo_km",
    "is_charging",
    "event_ingestion_time",
]


def _latest_attributes(silver: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """Per key, the attributes of its latest row (NULL times last; ties to the greatest attributes)."""
    picked = silver.select(key, "timestamp", *attributes)
    return dedupe_by_key(picked, [key], ["timestamp"] + attributes).select(key, *attributes)


def dim_vehicle(silver: DataFrame) -> DataFrame:
    """One row per vehicle_id (NULL is one member) with its latest attributes."""
    return _latest_attributes(silver, "vehicle_id", VEHICLE_COLUMNS[1:])


def dim_station(silver: DataFrame) -> DataFrame:
    """One row per station_id, the unknown-station member included."""
    return _latest_attributes(silver, "station_id", STATION_COLUMNS[1:])


def dim_time(silver: DataFrame) -> DataFrame:
    """One row per observed instant (not a dense calendar), NULL under key -1."""
    instants = silver.select("timestamp").distinct()
    out = calendar_attributes(instants, "timestamp").withColumn("surrogate_key", time_key("timestamp"))
    return out.select(
        "timestamp", "date", "hour", "minute", "second", "day_of_week", "month", "year", "is_weekend", "surrogate_key"
    )


def distinct_readings(silver: DataFrame) -> DataFrame:
    """One reading per (timestamp, station_id, driver_id, vehicle_id), NULL equal to NULL.

    Each group keeps its row greatest in the measures, NULL lowest.
    """
    return dedupe_by_key(silver.select(*READING_KEY, *READING_MEASURES), READING_KEY, READING_MEASURES)


def lookup_driver_key(facts: DataFrame, current_keys: DataFrame) -> DataFrame:
    """Adds driver_sk of the driver's current version(s); unmatched or NULL drivers keep NULL.

    A driver with several current versions gives one row per version.  The
    key table is one row per driver version; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise,
    and adaptive execution splits a driver whose readings are skewed.
    """
    keys = current_keys.select("driver_id", "driver_sk")
    return facts.join(keys, "driver_id", "left")


def lookup_time_key(facts: DataFrame, times: DataFrame) -> DataFrame:
    """Adds time_sk from the time dimension by exact timestamp (NULL when unmatched).

    ``fact_readings`` computes the same key directly, since the time key is
    the instant in microseconds and the time dimension is about as large as
    the fact: the join would be a second shuffle of the whole fact.
    """
    keys = times.select("timestamp", F.col("surrogate_key").alias("time_sk")).where(F.col("timestamp").isNotNull())
    return facts.join(keys, "timestamp", "left")


def fact_readings(silver: DataFrame, current_keys: DataFrame, as_of: str | datetime) -> DataFrame:
    """Distinct readings with driver and time keys, audit columns and a unique fact_id."""
    readings = distinct_readings(silver)
    joined = lookup_driver_key(readings, current_keys)
    out = audit_columns(joined, as_of).withColumns(
        {"time_sk": F.unix_micros(F.col("timestamp")), "fact_id": F.monotonically_increasing_id()}
    )
    return out.select(*FACT_COLUMNS)


def served_readings(vehicles: DataFrame, stations: DataFrame, drivers: DataFrame, times: DataFrame, facts: DataFrame) -> DataFrame:
    """Facts of the served star schema with the attributes their keys lead to; a NULL key leads to NULLs."""
    named = (
        facts.join(vehicles.select("vehicle_id", "make", "model"), "vehicle_id", "left")
        .join(stations.select("station_id", "station_name"), "station_id", "left")
        .join(drivers.select(F.col("surrogate_key").alias("driver_sk"), "driver_name", F.col("effective_from").alias("driver_since")), "driver_sk", "left")
        .join(times.select(F.col("surrogate_key").alias("time_sk"), "day_of_week"), "time_sk", "left")
    )
    return named.select(
        "vehicle_id", "make", "model", "station_id", "station_name", "driver_name", "driver_since", "timestamp", "day_of_week",
        "soc", "power_kw", "is_charging", "event_ingestion_time",
    )
