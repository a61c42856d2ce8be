"""Helpers the text operators share: row keys, written intermediate tables, global numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeforge.session import new_run_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BROADCAST_ROWS = 2_000_000
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(text: Column) -> Column:
    """The text, with null read as an empty text."""
    return F.coalesce(text.cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    other_upper = r"[^\x00-\x7F&&[^\p{Ll}\p{Lo}]]"
    return F.when(text.rlike(other_upper), F.translate(text, UPPER, UPPER.lower())).otherwise(F.lower(text))


def keyed(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, text) of every document.

    A document is told apart by its id and a hash of its text, so two rows
    that share an id but not a text stay two documents, and rows that repeat
    both are one.
    """
    return docs.select("doc_id", F.xxhash64(F.col("text")).alias("text_key"), "text")


def as_rows(docs: DataFrame) -> DataFrame:
    """(row, doc_id, text_key) of every document, with all its columns in ``row``, where no name can clash."""
    return docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("doc_id"), F.xxhash64(F.col("text")).alias("text_key"))


def same_document(left: DataFrame, right: DataFrame) -> Column:
    """Whether two sides keyed by (doc_id, text_key) speak of the same document."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_key"] == right["text_key"])


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the session's shared work folder and read back.

    Cuts the lineage: what follows neither repeats the work nor depends on
    the executors that did it.  Its shuffle files are of no more use then, and Spark
    is told to remove them at once instead of when the driver next collects garbage.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, job)}/rows"
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A written table of narrow rows, marked for broadcast only if it has at most ``rows`` rows."""
    return F.broadcast(df) if df.count() <= rows else df


def numbered(df: DataFrame, order: list[str], job: str, name: str = "row_number") -> DataFrame:
    """Add each row's position (from 0) in the global order of the columns ``order``.

    Rows are range-partitioned and sorted once; each partition's rows are
    counted, and the running totals (one row per partition) give the offset.
    Wholly equal rows are told apart by their place in the input, so a hot
    value is spread over partitions too.
    """
    spark = df.sparkSession
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    keys = [*order, "_tie"]
    placed = written(
        tied.repartitionByRange(shuffle_partitions(spark), *keys)
        .sortWithinPartitions(*keys)
        .drop("_tie")
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_at", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))),
        job,
    )
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return placed.join(F.broadcast(starts), "_part").withColumn(name, F.col("_start") + F.col("_at")).drop("_part", "_at", "_start")
