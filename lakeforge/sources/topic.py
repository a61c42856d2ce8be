"""Message-topic input for the Bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.schemas import MANUAL_EVENT_SCHEMA, TOPIC_RECORD_SCHEMA


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a Kafka-protocol topic as a stream, from its earliest record.

    Credentials (for example SASL_SSL with PLAIN) come in ``options`` as
    ``kafka.*`` settings; nothing is hard-coded.  Data loss on the broker
    (expired offsets) does not stop the stream.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def _file_stream(spark: SparkSession, schema, path: str, max_files_per_trigger: int | None) -> DataFrame:
    """Stream the Parquet files of a table, whether it is a folder of parts or a single file.

    Spark refuses to stream a path that names one file, but takes a pattern
    that only this path matches.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def read_topic_records(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records kept as a Parquet table with the topic reader's schema, read as a stream.

    This stands in for ``read_topic`` where the records were exported from the broker.
    """
    return _file_stream(spark, TOPIC_RECORD_SCHEMA, path, max_files_per_trigger)


def read_landing(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table of hand-added events (raw_json, added_at), read as a stream."""
    return _file_stream(spark, MANUAL_EVENT_SCHEMA, path, max_files_per_trigger)


def decode_payload(records: DataFrame) -> DataFrame:
    """The message value as UTF-8 text; key, topic, partition, offset and broker time are dropped."""
    return records.select(F.col("value").cast("string").alias("raw_json"))


def append_raw(spark: SparkSession, payloads: list[str], landing: str) -> None:
    """Add hand-written raw events to the landing folder that the Bronze stream tails."""
    df = spark.createDataFrame([(p,) for p in payloads], "raw_json string").withColumn(
        "added_at", F.current_timestamp()
    )
    df.write.mode("append").parquet(landing)
