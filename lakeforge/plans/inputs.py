"""Input tables of the jobs, read by name from a folder of Parquet tables."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.telemetry import refine
from lakeforge.operators.lateness import MINUTE
from lakeforge.session import ensure_utc, new_run_dir, table_path
from lakeforge.sources.tables import read_table, spread, write_snapshot

FEED = "telemetry_feed"
MANUAL = "telemetry_manual"
DRIVER_VERSIONS = "driver_versions"
FORM_LISTING = "form_listing"
FORM_DETAILS = "form_details"
FORM_STORE = "form_store"
FORM_REQUESTS = "form_requests"
SERVING_COLUMNS = "serving_columns"

# Fixed load time of the Gold jobs, UTC.
AS_OF = "2026-03-31 00:00:00"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def bronze_with_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows (raw_json) with their arrival time: broker time, or added_at for hand-added events."""
    feed = table(spark, folder, FEED).select(
        F.col("value").cast("string").alias("raw_json"), F.col("timestamp").alias("_arrival")
    )
    manual = table(spark, folder, MANUAL).select("raw_json", F.col("added_at").alias("_arrival"))
    return feed.unionByName(manual)


def bronze(spark: SparkSession, folder: str) -> DataFrame:
    """The Bronze bag as a batch: every feed record's text and every hand-added event."""
    return spread(bronze_with_arrival(spark, folder).select("raw_json"))


def silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows computed in batch with the same expressions as the Silver stream."""
    return refine(bronze(spark, folder))


def stored(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` stored as a table, for jobs that read them more than once: they are computed a single time."""
    path = f"{new_run_dir(rows.sparkSession, job)}/rows"
    write_snapshot(rows, path)
    return read_table(rows.sparkSession, path)


def written_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver stored as a table: the events are parsed a single time."""
    return stored(silver(spark, folder), "silver")


def silver_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows with the minute they arrived in."""
    rows = refine(spread(bronze_with_arrival(spark, folder)), keep=["_arrival"])
    return rows.withColumn(MINUTE, F.date_trunc("minute", "_arrival")).drop("_arrival")


def arrivals_until(spark: SparkSession, folder: str, ends: list[str | None], bronze: str) -> Iterator[None]:
    """Add the events to the Bronze table ``bronze`` in order of arrival, one part after the other.

    A part reaches up to its end (exclusive); the end None stands for all that is left.  Events without
    a time of arrival come first.  The caller processes each part before the next one lands.
    """
    rows = spread(bronze_with_arrival(spark, folder).withColumnRenamed("_arrival", "arrived_at"))
    since = F.lit(True)
    for end in ends:
        earlier = F.lit(True) if end is None else F.coalesce(F.col("arrived_at") < F.to_timestamp(F.lit(end)), F.lit(True))
        rows.where(since & earlier).write.mode("append").parquet(bronze)
        since = ~earlier
        yield
