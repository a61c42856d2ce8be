"""Fleet and station analytics over Silver readings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.functions.telemetry import UNKNOWN_STATION, parse_events
from lakeforge.operators.sequences import last_marker, with_previous
from lakeforge.operators.star import distinct_readings

SESSION_GAP_SECONDS = 30 * 60


def sequence_bucket():
    """Buckets that split a vehicle's ordered readings: event minutes.

    A vehicle sending a third of all events then spreads over one task per
    minute of the period, and the per-bucket carry has at most one row per
    vehicle and minute.
    """
    return F.date_trunc("minute", "timestamp")


def _timed(df: DataFrame, *required: str) -> DataFrame:
    cond = F.col("timestamp").isNotNull()
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def vehicle_readings(silver: DataFrame) -> DataFrame:
    """Distinct readings (as in the fact) with a known vehicle and time."""
    return _timed(distinct_readings(silver), "vehicle_id")


def latest_vehicle_state(silver: DataFrame) -> DataFrame:
    """Per vehicle: its latest reading's odometer, charge, station and charging flag, and its row count."""
    rows = _timed(silver, "vehicle_id")
    best = F.max(F.struct("timestamp", "odo_km", "soc", "station_id", "is_charging")).alias("b")
    out = rows.groupBy("vehicle_id").agg(best, F.count(F.lit(1)).alias("readings"))
    return out.select(
        "vehicle_id",
        F.col("b.timestamp").alias("last_seen"),
        F.col("b.odo_km").alias("odo_km"),
        F.col("b.soc").alias("soc"),
        F.col("b.station_id").alias("station_id"),
        F.col("b.is_charging").alias("is_charging"),
        "readings",
    )


def vehicle_daily_distance(silver: DataFrame) -> DataFrame:
    """Per vehicle and UTC day: readings, distance, charging readings and highest odometer."""
    r = vehicle_readings(silver)
    return r.groupBy("vehicle_id", F.to_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("distance_delta_km").alias("distance_km"),
        F.count_if(F.col("is_charging")).alias("charging_readings"),
        F.max("odo_km").alias("max_odo_km"),
    )


def station_hourly_load(silver: DataFrame) -> DataFrame:
    """Per station and UTC hour: charging readings, distinct vehicles, mean and peak power."""
    r = _timed(distinct_readings(silver)).where(F.col("is_charging"))
    return r.groupBy("station_id", F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.avg("power_kw").alias("avg_power_kw"),
        F.max("power_kw").alias("max_power_kw"),
    )


def _known_station():
    return F.when(F.col("station_id") != UNKNOWN_STATION, F.col("station_id"))


def daily_active_counts(silver: DataFrame) -> DataFrame:
    """Per UTC day: readings and exact distinct vehicles, drivers and known stations."""
    r = _timed(silver)
    return r.groupBy(F.to_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.count_distinct("driver_id").alias("drivers"),
        F.count_distinct(_known_station()).alias("stations"),
    )


def approx_daily_active(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As daily_active_counts, with HyperLogLog++ estimates for the distinct counts."""
    r = _timed(silver)
    return r.groupBy(F.to_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("vehicle_id", rsd).alias("vehicles"),
        F.approx_count_distinct("driver_id", rsd).alias("drivers"),
        F.approx_count_distinct(_known_station(), rsd).alias("stations"),
    )


def ingestion_lag_percentiles(records: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Daily approximate percentiles of broker arrival time minus event time, in seconds.

    Only the event time is parsed from each payload.  ``accuracy`` 1000 bounds
    the rank error at 0.1% of a day's records, ten times inside the 1% that
    the report needs, with a smaller sketch per day.
    """
    parsed = parse_events(
        records.select(F.col("value").cast("string").alias("raw_json"), F.col("timestamp").alias("_arrival")),
        fields=[("timestamp", "timestamp")],
        keep=["_arrival"],
    ).where(F.col("timestamp").isNotNull())
    lag = (F.unix_micros("_arrival") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    p = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    out = parsed.groupBy(F.to_date("timestamp").alias("event_date")).agg(F.count(F.lit(1)).alias("records"), p.alias("p"))
    return out.select(
        "event_date",
        "records",
        F.col("p")[0].alias("p50_seconds"),
        F.col("p")[1].alias("p95_seconds"),
        F.col("p")[2].alias("p99_seconds"),
    )


def charging_sessions(
    silver: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, store: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> DataFrame:
    """Maximal runs of a vehicle's consecutive charging readings at one station.

    Readings are ordered by (timestamp, station_id, soc); a non-charging
    reading, another station or a gap over ``gap_seconds`` ends a session.
    Each vehicle's sequence is split by event minute (see ``sequences``).
    ``store`` may keep rows that are read more than once as a table.
    """
    order = ["timestamp", "station_id", "soc", "driver_id", "power_kw", "odo_km", "speed_kmh", "distance_delta_km"]
    r = store(vehicle_readings(silver).select("vehicle_id", *order, "is_charging"))
    bucket = sequence_bucket()
    r = with_previous(r, "vehicle_id", bucket, order, ["timestamp", "station_id", "is_charging"])
    gap = F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")
    starts = F.col("is_charging") & (
        F.col("prev_timestamp").isNull()
        | ~F.col("prev_is_charging")
        | (F.col("prev_station_id") != F.col("station_id"))
        | (gap > gap_seconds * 1_000_000)
    )
    r = r.withColumn("_start", F.when(starts, F.struct(*[F.col(c) for c in order])))
    r = last_marker(store(r.where("is_charging")), "vehicle_id", bucket, order, "_start", "_session")
    first = F.struct(*[F.col(c) for c in order])
    out = r.groupBy("vehicle_id", "_session").agg(
        F.first("station_id").alias("station_id"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("readings"),
        F.max("power_kw").alias("max_power_kw"),
        F.min_by("soc", first).alias("soc_start"),
        F.max_by("soc", first).alias("soc_end"),
    )
    return out.select(
        "vehicle_id",
        "station_id",
        F.col("_session.timestamp").alias("session_start"),
        "session_end",
        "readings",
        "max_power_kw",
        "soc_start",
        "soc_end",
    )


def odometer_regressions(silver: DataFrame, store: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Readings whose odometer is below the vehicle's previous reading (ordered by time, odometer).

    ``store`` may keep rows that are read more than once as a table.
    """
    order = ["timestamp", "odo_km"]
    r = store(vehicle_readings(silver).select("vehicle_id", *order))
    r = with_previous(r, "vehicle_id", sequence_bucket(), order, ["odo_km"])
    return r.where(F.col("odo_km") < F.col("prev_odo_km")).select("vehicle_id", "timestamp", "prev_odo_km", "odo_km")


def top_vehicles_by_readings(silver: DataFrame, n: int = 10) -> DataFrame:
    """The n vehicles with the most distinct readings (ties by id) and their share of all readings."""
    counts = vehicle_readings(silver).groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("readings"))
    top = counts.orderBy(F.desc("readings"), F.asc("vehicle_id")).limit(n)
    total = counts.agg(F.sum("readings").alias("_total")).withColumn("_g", F.lit(0))
    top = top.withColumn("_g", F.lit(0)).join(F.broadcast(total), "_g")
    w = Window.orderBy(F.desc("readings"), F.asc("vehicle_id"))
    return top.select(
        F.row_number().over(w).alias("rank"),
        "vehicle_id",
        "readings",
        (F.col("readings") / F.col("_total")).alias("share"),
    )


def driver_vehicle_pairs(silver: DataFrame) -> DataFrame:
    """Per (driver, vehicle): first and last sighting and the number of rows."""
    r = _timed(silver, "driver_id", "vehicle_id")
    return r.groupBy("driver_id", "vehicle_id").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("readings"),
    )


def unknown_station_share(silver: DataFrame) -> DataFrame:
    """Per UTC day: rows, rows mapped to the unknown station, and their share."""
    r = _timed(silver)
    out = r.groupBy(F.to_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("station_id") == UNKNOWN_STATION).alias("unknown"),
    )
    return out.withColumn("share", F.col("unknown") / F.col("readings"))


def recover_stations(events: DataFrame) -> DataFrame:
    """Parsed events without a usable station id, with the station that their coordinates belong to.

    A place (latitude and longitude) belongs to the station most events there
    name; ties go to the least id.  The counts are small next to the events,
    and only they are joined.
    """
    unknown = F.coalesce(F.col("station_id").isin("", UNKNOWN_STATION), F.lit(True))
    place = ["station_lat", "station_lon"]
    named = events.where(~unknown & F.col("station_lat").isNotNull() & F.col("station_lon").isNotNull())
    votes = named.groupBy(*place, "station_id").agg(F.count(F.lit(1)).alias("n"))
    owners = votes.groupBy(*place).agg(F.min(F.struct(-F.col("n"), "station_id"))["station_id"].alias("recovered_station_id"))
    return events.where(unknown).join(owners, place, "left").select(
        "vehicle_id", "driver_id", "timestamp", *place, "recovered_station_id"
    )


def driver_name_history(silver: DataFrame, history: DataFrame) -> DataFrame:
    """Every name each driver was seen with: first and last sighting, rows, and versions of the history that hold it.

    ``versions`` is 0 for a name that the type-2 history missed.
    """
    seen = _timed(silver, "driver_id").groupBy("driver_id", "driver_name").agg(
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"), F.count(F.lit(1)).alias("readings")
    )
    versions = history.groupBy(F.col("driver_id").alias("_id"), F.col("driver_name").alias("_name")).agg(F.count(F.lit(1)).alias("versions"))
    same = (F.col("driver_id") == F.col("_id")) & F.col("driver_name").eqNullSafe(F.col("_name"))
    return seen.join(versions, same, "left").drop("_id", "_name").withColumn("versions", F.coalesce("versions", F.lit(0).cast("long")))
