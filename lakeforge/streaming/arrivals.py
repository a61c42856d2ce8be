"""Silver streams that judge lateness by minute of arrival, however large their micro-batches are.

Each micro-batch holds whole arrival minutes.  What a stream must remember is in
its tables: the readings stored since the watermark, and the latest event time
after each batch.  Every write adds only rows that are not stored yet, so a batch that
is repeated after a failure, at whatever point, changes nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.telemetry import refine
from lakeforge.operators.lateness import DEFAULT_DELAY, MINUTE, delayed, first_readings, is_late, with_watermark
from lakeforge.schemas import ARRIVAL_SCHEMA
from lakeforge.sources.tables import append_missing, read_or_empty
from lakeforge.streaming.runner import start

PROGRESS = "batch long, latest timestamp"


def silver_arrivals(spark: SparkSession, bronze: str) -> DataFrame:
    """Silver rows with their arrival minute, as a stream over a Bronze table that keeps arrival times."""
    rows = refine(spark.readStream.schema(ARRIVAL_SCHEMA).parquet(bronze), keep=["arrived_at"])
    return rows.withColumn(MINUTE, F.date_trunc("minute", "arrived_at")).drop("arrived_at")


def latest_before(spark: SparkSession, progress: str, batch_id: int) -> Column:
    """The latest event time of all earlier batches; NULL for the first."""
    seen = read_or_empty(spark, progress, PROGRESS).where(F.col("batch") < batch_id).agg(F.unix_micros(F.max("latest"))).first()[0]
    return F.timestamp_micros(F.lit(seen).cast("long"))


def note_latest(rows: DataFrame, progress: str, batch_id: int) -> None:
    """Remember the latest event time of a batch; a repeated batch notes the same again."""
    rows.agg(F.lit(batch_id).cast("long").alias("batch"), F.max("timestamp").alias("latest")).write.mode("append").parquet(progress)


def store_first_readings(silver: str, progress: str, delay: str = DEFAULT_DELAY) -> Callable[[DataFrame, int], None]:
    """A batch writer that adds the first reading per vehicle and event time to the table ``silver``; late ones are dropped.

    The table is partitioned by event date, so a batch reads only the partitions that readings in time can repeat.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, rows = batch.sparkSession, batch.persist()
        seen = latest_before(spark, progress, batch_id)
        in_time = with_watermark(rows, delay, seen).where(~is_late(F.col("timestamp")))
        fresh = first_readings(in_time).withColumn("event_date", F.to_date("timestamp"))
        oldest = delayed(seen, delay)
        repeatable = F.col("event_date").isNull() | oldest.isNull() | (F.col("event_date") >= F.to_date(oldest))
        append_missing(fresh, silver, ["vehicle_id", "timestamp"], repeatable, partition_by=["event_date"])
        note_latest(rows, progress, batch_id)
        rows.unpersist()

    return write


def store_power_windows(windows: str, parts: str, progress: str, width: str = "10 minutes", delay: str = DEFAULT_DELAY) -> Callable[[DataFrame, int], None]:
    """A batch writer that adds charging power per station and time window to the table ``windows``, once, when the window closes.

    A window closes when the watermark reaches its end; rows that come later are dropped.  Until
    then the table ``parts`` holds what each batch adds to it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, rows = batch.sparkSession, batch.persist()
        seen = latest_before(spark, progress, batch_id)
        marked = with_watermark(rows, delay, seen).where("is_charging and timestamp is not null").withColumn("w", F.window("timestamp", width))
        added = marked.where(~is_late(F.col("w.end"))).groupBy("station_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")).agg(
            F.count(F.lit(1)).alias("readings"), F.count("power_kw").alias("measured"), F.sum("power_kw").alias("total_kw"), F.max("power_kw").alias("max_power_kw")
        ).withColumn("batch", F.lit(batch_id).cast("long"))
        append_missing(added, parts, ["station_id", "window_start", "batch"], F.col("batch") == batch_id)
        note_latest(rows, progress, batch_id)
        rows.unpersist()
        was, now = delayed(seen, delay), delayed(latest_before(spark, progress, batch_id + 1), delay)
        closing = (F.col("window_end") <= now) & (was.isNull() | (F.col("window_end") > was))
        closed = read_or_empty(spark, parts, added.schema).where(closing).groupBy("station_id", "window_start", "window_end").agg(
            F.sum("readings").alias("readings"), (F.sum("total_kw") / F.sum("measured")).alias("avg_power_kw"), F.max("max_power_kw").alias("max_power_kw")
        )
        append_missing(closed, windows, ["station_id", "window_start"], closing)

    return write


def run_arrivals(spark: SparkSession, bronze: str, checkpoint: str, write: Callable[[DataFrame, int], None]) -> None:
    """Process what has arrived in ``bronze`` since the last run on the same checkpoint."""
    start(silver_arrivals(spark, bronze), None, checkpoint, foreach_batch=write)
