"""Gold jobs: type-1 dimensions, type-2 driver history, the reading fact and its serving exports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from lakeforge.operators import analytics, scd2, serving, star
from lakeforge.operators.quality import station_conflicts
from lakeforge.plans import inputs as inp
from lakeforge.schemas import BRONZE_SCHEMA, DRIVER_DIM_COLUMNS
from lakeforge.session import new_run_dir
from lakeforge.sources import tables
from lakeforge.streaming.silver import run_silver

REPLAY_FIRST_DAY = "2026-03-01"
REPLAY_LAST_DAY = "2026-03-30"

SERVED_NAMES = {
    "dim_vehicle": "dim_vehicle",
    "dim_station": "dim_station",
    "dim_driver": "dim_driver",
    "dim_time": "dim_time",
    "fact_trip": "fact_charging",
}


def _written(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new table snapshot at ``path`` and read it back."""
    tables.write_snapshot(df, path, partition_by=partition_by)
    return tables.read_table(spark, path)


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a table; one that cannot be read is an error, not an absent table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def dim_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    """The type-1 vehicle dimension, written and read back."""
    out = new_run_dir(spark, "dim-vehicle")
    return _written(spark, star.dim_vehicle(inp.silver(spark, folder)), f"{out}/dim_vehicle")


def dim_station(spark: SparkSession, folder: str) -> DataFrame:
    """The type-1 station dimension with the unknown member, written and read back."""
    out = new_run_dir(spark, "dim-station")
    return _written(spark, star.dim_station(inp.silver(spark, folder)), f"{out}/dim_station")


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """The time dimension of observed instants, written and read back."""
    out = new_run_dir(spark, "dim-time")
    return _written(spark, star.dim_time(inp.silver(spark, folder)), f"{out}/dim_time")


def load_driver_dimension(spark: SparkSession, silver: DataFrame, path: str, as_of: str) -> DataFrame:
    """First load of the driver dimension: written only when no table exists at ``path``."""
    if not _exists(spark, path):
        tables.write_snapshot(scd2.scd2_init(scd2.incoming_members(silver), as_of), path)
    return tables.read_table(spark, path)


def dim_driver_initial(spark: SparkSession, folder: str) -> DataFrame:
    """The driver dimension after a first load into an empty table."""
    out = new_run_dir(spark, "dim-driver-initial")
    return load_driver_dimension(spark, inp.silver(spark, folder), f"{out}/dim_driver", inp.AS_OF)


def _driver_versions(spark: SparkSession, folder: str) -> DataFrame:
    return inp.table(spark, folder, inp.DRIVER_VERSIONS).select(*DRIVER_DIM_COLUMNS)


def next_driver_snapshot(spark: SparkSession, dim: DataFrame, silver: DataFrame, path: str, as_of: str) -> DataFrame:
    """Apply one incremental load and write the whole next dimension as a new snapshot.

    The previous snapshot is not touched, so readers keep it until the new
    one is complete.
    """
    return _written(spark, scd2.scd2_apply(dim, scd2.incoming_members(silver), as_of), path)


def dim_driver_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The driver dimension after one incremental load over all Silver rows."""
    out = new_run_dir(spark, "dim-driver")
    return next_driver_snapshot(spark, _driver_versions(spark, folder), inp.silver(spark, folder), f"{out}/dim_driver", inp.AS_OF)


def driver_history_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The stored driver history repaired: one current version per driver, no gaps, no overlaps."""
    out = new_run_dir(spark, "driver-repair")
    return _written(spark, scd2.repaired(_driver_versions(spark, folder)), f"{out}/dim_driver")


def driver_changed_members(spark: SparkSession, folder: str) -> DataFrame:
    """Current driver versions that the incremental load expires, with old and new names."""
    return scd2.changed_members(_driver_versions(spark, folder), scd2.incoming_members(inp.silver(spark, folder)))


def driver_new_or_changed(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming drivers that need a new version."""
    return scd2.new_or_changed(_driver_versions(spark, folder), scd2.incoming_members(inp.silver(spark, folder)))


def current_driver_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Current driver versions as (driver_id, driver_sk) lookup pairs."""
    return scd2.current_rows(_driver_versions(spark, folder))


def replay_driver_days(spark: SparkSession, dim: DataFrame, silver: DataFrame, out: str, first_day: str, last_day: str) -> DataFrame:
    """Apply one driver load per event day, in order, each to the previous day's written snapshot.

    The day members are computed in one pass and written partitioned by
    day, so each day's load reads only its own partition.
    """
    members_path = f"{out}/daily_members"
    tables.write_snapshot(scd2.daily_members(silver, first_day, last_day), members_path, partition_by=["day"])
    members = tables.read_table(spark, members_path)
    day, end = date.fromisoformat(first_day), date.fromisoformat(last_day)
    current = dim
    while day <= end:
        incoming = members.where(F.col("day") == F.lit(day)).select(scd2.KEY, scd2.TRACKED, "_hash")
        as_of = f"{(day + timedelta(days=1)).isoformat()} 00:00:00"
        current = _written(spark, scd2.scd2_apply(current, incoming, as_of), f"{out}/dim_driver/{day.isoformat()}")
        day += timedelta(days=1)
    return current


def dim_driver_daily_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The driver dimension backfilled day by day over the month from the stored history."""
    out = new_run_dir(spark, "dim-driver-replay")
    return replay_driver_days(
        spark, _driver_versions(spark, folder), inp.silver(spark, folder), out, REPLAY_FIRST_DAY, REPLAY_LAST_DAY
    )


def fact_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The reading fact with driver keys of the stored current versions, written and read back."""
    out = new_run_dir(spark, "fact")
    keys = scd2.current_rows(_driver_versions(spark, folder))
    return _written(spark, star.fact_readings(inp.silver(spark, folder), keys, inp.AS_OF), f"{out}/fact_trip")


def refresh_star(spark: SparkSession, silver: DataFrame, previous_drivers: DataFrame, out: str, as_of: str) -> dict[str, DataFrame]:
    """The whole Gold job: four dimensions, then the fact keyed on the new driver dimension.

    Each table is written once and read back, so later steps and the counts
    read the stored rows rather than recomputing them.
    """
    written = {
        "dim_vehicle": _written(spark, star.dim_vehicle(silver), f"{out}/dim_vehicle"),
        "dim_driver": next_driver_snapshot(spark, previous_drivers, silver, f"{out}/dim_driver", as_of),
        "dim_station": _written(spark, star.dim_station(silver), f"{out}/dim_station"),
        "dim_time": _written(spark, star.dim_time(silver), f"{out}/dim_time"),
    }
    keys = scd2.current_rows(written["dim_driver"])
    written["fact_trip"] = _written(spark, star.fact_readings(silver, keys, as_of), f"{out}/fact_trip")
    return written


def publish(spark: SparkSession, written: dict[str, DataFrame], out: str) -> dict[str, DataFrame]:
    """Export the Gold tables as Parquet for SQL readers and register them by their served names.

    Booleans become 1/0 integers, timestamps are written as microseconds,
    the driver hash is not served, and earlier table definitions are
    replaced.
    """
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    served = {}
    for name, df in written.items():
        if name == "dim_driver":
            df = df.drop("_hash")
        path = f"{out}/{SERVED_NAMES[name]}"
        tables.export_parquet(serving.serving_casts(df), path)
        served[SERVED_NAMES[name]] = tables.register_external(spark, SERVED_NAMES[name], path)
    return served


def gold_star_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the star schema, export it, and report each table's row count as read back."""
    out = new_run_dir(spark, "gold")
    written = refresh_star(spark, inp.written_silver(spark, folder), _driver_versions(spark, folder), out, inp.AS_OF)
    publish(spark, written, f"{out}/serving")
    return tables.table_counts(written)


def serving_export(spark: SparkSession, folder: str) -> DataFrame:
    """The served fact table, read back by name after exporting and registering all five tables."""
    out = new_run_dir(spark, "serving")
    written = refresh_star(spark, inp.written_silver(spark, folder), _driver_versions(spark, folder), out, inp.AS_OF)
    publish(spark, written, f"{out}/serving")
    return spark.table("fact_charging")


def serving_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of the served tables against their declared SQL schemas."""
    out = new_run_dir(spark, "serving-check")
    written = refresh_star(spark, inp.written_silver(spark, folder), _driver_versions(spark, folder), out, inp.AS_OF)
    served = publish(spark, written, f"{out}/serving")
    declared = [
        (r["table_name"], r["column_name"], r["sql_type"], r["max_length"])
        for r in inp.table(spark, folder, inp.SERVING_COLUMNS).orderBy("table_name", "ordinal").collect()
    ]
    return serving.check_contract(spark, served, declared)


def orphan_driver_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct readings whose driver has no current version."""
    readings = star.distinct_readings(inp.silver(spark, folder))
    current = _driver_versions(spark, folder).where("is_current").select("driver_id")
    orphans = serving.orphan_rows(readings, current, "driver_id")
    return orphans.select("driver_id", "vehicle_id", "station_id", "timestamp")


def fact_export_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per event_date partition, counted from an export partitioned by date."""
    out = new_run_dir(spark, "fact-by-date")
    keys = scd2.current_rows(_driver_versions(spark, folder))
    fact = star.fact_readings(inp.silver(spark, folder), keys, inp.AS_OF)
    tables.export_parquet(fact, f"{out}/fact_trip", partition_by=["event_date"])
    back = tables.read_table(spark, f"{out}/fact_trip")
    return back.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


def station_dim_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Stations whose readings disagree on attributes."""
    return station_conflicts(inp.silver(spark, folder))


def readings_driver_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct reading with the driver name valid at its time, from the replayed history.

    The final history of the day-by-day replay is computed in one pass
    (``scd2.replay_closed_form``, equal to the sequential replay), since only
    the last day's dimension is needed here.
    """
    silver = inp.written_silver(spark, folder)
    members = scd2.daily_members(silver, REPLAY_FIRST_DAY, REPLAY_LAST_DAY)
    history = scd2.replay_closed_form(_driver_versions(spark, folder), members)
    readings = star.distinct_readings(silver).where(F.col("driver_id").isNotNull() & F.col("timestamp").isNotNull())
    named = scd2.name_as_of(readings.select("vehicle_id", "driver_id", "station_id", "timestamp"), scd2.version_histories(history))
    return named.select("vehicle_id", "driver_id", "station_id", "timestamp", "driver_name")


def driver_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every name each driver was seen with, and how many versions of the replayed history hold it."""
    silver = inp.written_silver(spark, folder)
    members = scd2.daily_members(silver, REPLAY_FIRST_DAY, REPLAY_LAST_DAY)
    return analytics.driver_name_history(silver, scd2.replay_closed_form(_driver_versions(spark, folder), members))


#: The two runs of the lakehouse job: up to which time of arrival each takes events (None: all), and its load time.
LAKEHOUSE_RUNS = {"2026-03-16 00:00:00": "2026-03-16 00:00:00", None: inp.AS_OF}


def refresh_lakehouse(spark: SparkSession, run_dir: str, drivers: DataFrame, out: str, as_of: str, prefix: str = "lakehouse_") -> DataFrame:
    """One run of the whole job: new Bronze rows into Silver, then the star schema from all of Silver, served by name.

    ``drivers`` is the driver dimension so far, and the new one is returned.  All tables are replaced under their names.
    """
    bronze = tables.stream_table(spark, f"{run_dir}/bronze", BRONZE_SCHEMA)
    run_silver(bronze, f"{run_dir}/silver", f"{run_dir}/_checkpoints/silver")
    written = refresh_star(spark, tables.read_table(spark, f"{run_dir}/silver"), drivers, f"{out}/gold", as_of)
    for name, df in written.items():
        served = df.drop("_hash") if name == "dim_driver" else df
        tables.replace_table(serving.serving_casts(served), f"{prefix}{SERVED_NAMES[name]}", f"{out}/{SERVED_NAMES[name]}")
    return written["dim_driver"]


def lakehouse_two_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The served facts with what their keys lead to, after two runs of the whole job from topic to served tables.

    The second run takes the events that arrived since the first, carries the driver history on and replaces all other tables.
    """
    run_dir = new_run_dir(spark, "lakehouse")
    drivers = spark.createDataFrame([], _driver_versions(spark, folder).schema)
    for as_of, _ in zip(LAKEHOUSE_RUNS.values(), inp.arrivals_until(spark, folder, list(LAKEHOUSE_RUNS), f"{run_dir}/bronze")):
        drivers = refresh_lakehouse(spark, run_dir, drivers, f"{run_dir}/{as_of[:10]}", as_of)
    return star.served_readings(*[spark.table(f"lakehouse_{name}") for name in SERVED_NAMES.values()])
