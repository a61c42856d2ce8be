"""Bronze and Silver jobs: landing, parsing, repair, stream de-duplication and quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions import telemetry as tel
from lakeforge.operators import lateness, quality
from lakeforge.plans import inputs as inp
from lakeforge.schemas import BRONZE_SCHEMA, TELEMETRY_COLUMNS, TELEMETRY_FIELDS
from lakeforge.session import new_run_dir, table_path
from lakeforge.sources import tables, topic
from lakeforge.sources.tables import spread
from lakeforge.streaming import arrivals
from lakeforge.streaming.bronze import run_bronze
from lakeforge.streaming.silver import run_silver

RESTART_AT = "2026-03-16 00:00:00"
SCHEMA_UPGRADE_AT = "2026-03-16 00:00:00"
# Field that the upgraded Silver schema adds.
UPGRADE_FIELDS = [("firmware", "string")]


def land_bronze(spark: SparkSession, folder: str, run_dir: str) -> str:
    """Run the Bronze stream over the feed records and the landing folder; returns the Bronze path."""
    records = topic.read_topic_records(spark, table_path(folder, inp.FEED))
    landing = topic.read_landing(spark, table_path(folder, inp.MANUAL))
    path = f"{run_dir}/bronze"
    run_bronze(records, landing, path, f"{run_dir}/_checkpoints/bronze")
    return path


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The Bronze table after landing every topic record and hand-added event."""
    run_dir = new_run_dir(spark, "bronze")
    return tables.read_table(spark, land_bronze(spark, folder, run_dir))


def parse_events(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze text parsed into the 20 typed telemetry columns, before repair."""
    return tel.parse_events(inp.bronze(spark, folder))


def silver_refine(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze to Silver as two resumable streams (landing, then refinement), read back."""
    run_dir = new_run_dir(spark, "silver")
    bronze_path = land_bronze(spark, folder, run_dir)
    silver_path = f"{run_dir}/silver"
    stream = tables.stream_table(spark, bronze_path, BRONZE_SCHEMA)
    run_silver(stream, silver_path, f"{run_dir}/_checkpoints/silver")
    return tables.read_evolved(spark, silver_path).select(*TELEMETRY_COLUMNS)


def first_readings_table(spark: SparkSession, folder: str, run_dir: str, *runs: list[str | None]) -> DataFrame:
    """The Silver table of first readings, built by a stream in one run or several on the same checkpoint.

    Each run takes the events in parts that end at the given times of arrival, each part as one micro-batch.
    """
    bronze, silver = f"{run_dir}/bronze", f"{run_dir}/silver"
    landed = inp.arrivals_until(spark, folder, [end for ends in runs for end in ends], bronze)
    for ends in runs:
        write = arrivals.store_first_readings(silver, f"{run_dir}/progress")
        for _ in ends:
            next(landed)
            arrivals.run_arrivals(spark, bronze, f"{run_dir}/_checkpoints/silver", write)
    return tables.read_table(spark, silver)


def silver_refine_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The first reading per vehicle and event time, stored by a stream that drops late ones."""
    return first_readings_table(spark, folder, new_run_dir(spark, "silver-dedup"), [RESTART_AT, None]).select(*TELEMETRY_COLUMNS)


def silver_restart_resume(spark: SparkSession, folder: str) -> DataFrame:
    """The same table built by two runs of the stream with a stop at ``RESTART_AT``; it equals that of one run."""
    runs = [["2026-03-08 00:00:00", RESTART_AT], [None]]
    return first_readings_table(spark, folder, new_run_dir(spark, "silver-restart"), *runs).select(*TELEMETRY_COLUMNS)


def restore_late_readings(silver: DataFrame, path: str) -> DataFrame:
    """Add the readings that the table of first readings at ``path`` lacks, and read it back with what is ``restored``.

    ``silver`` holds all readings with their arrival minute; what the table lacks of them came too late
    for the stream.  Running this again adds nothing.
    """
    late = tables.missing_rows(silver, path, ["vehicle_id", "timestamp"])
    found = lateness.first_readings(late).withColumns({"event_date": F.to_date("timestamp"), "restored": F.lit(True)})
    found.write.mode("append").partitionBy("event_date").parquet(path)
    return tables.read_evolved(silver.sparkSession, path).select(*TELEMETRY_COLUMNS, F.coalesce("restored", F.lit(False)).alias("restored"))


def silver_late_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The table of first readings after the late readings that the stream dropped are restored."""
    run_dir = new_run_dir(spark, "silver-backfill")
    first_readings_table(spark, folder, run_dir, [None])
    return restore_late_readings(inp.silver_arrivals(spark, folder), f"{run_dir}/silver")


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Readings the de-duplicated Silver stream discards as late, with their minute's watermark and lateness."""
    # Stored, since the watermark and the rows it applies to both come from them.
    return lateness.late_rows(inp.stored(inp.silver_arrivals(spark, folder), "silver-arrivals"))


def malformed_payload_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct Bronze payloads that are not JSON objects, with copies."""
    return quality.malformed_payloads(inp.bronze(spark, folder))


def silver_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows changed by each Silver repair rule."""
    return quality.silver_quality(inp.bronze(spark, folder))


def duplicate_reading_report(spark: SparkSession, folder: str) -> DataFrame:
    """(vehicle_id, timestamp) pairs sent more than once, with copies and variants."""
    return quality.duplicate_readings(inp.silver(spark, folder))


def silver_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Silver appended in two loads, the later one parsed with an upgraded schema, read back merged.

    Rows arriving before ``SCHEMA_UPGRADE_AT`` are refined with the 20-column
    schema; later rows also carry ``firmware``.  Reading with schema merging
    gives older rows NULL there.
    """
    run_dir = new_run_dir(spark, "silver-evolution")
    out = f"{run_dir}/silver"
    rows = spread(inp.bronze_with_arrival(spark, folder))
    cut = F.to_timestamp(F.lit(SCHEMA_UPGRADE_AT))
    v1 = tel.refine(rows.where(F.col("_arrival") < cut))
    v2 = tel.refine(rows.where(F.col("_arrival") >= cut), fields=TELEMETRY_FIELDS + UPGRADE_FIELDS)
    tables.append_table(v1, out)
    tables.append_table(v2, out)
    return tables.read_evolved(spark, out).select(*TELEMETRY_COLUMNS, *[n for n, _ in UPGRADE_FIELDS])
