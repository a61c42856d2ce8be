"""Batch table sources and sinks (Parquet by default; the format is an argument)."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Scan a table's current snapshot."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def stream_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read an append-only table incrementally, as a stream."""
    return spark.readStream.schema(schema).format(fmt).load(path)


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Write the whole content of a table as a new snapshot at ``path``.

    A table is replaced by writing its next snapshot to a new folder and
    pointing readers at it; nothing is deleted, and an existing ``path`` is
    an error.  The previous snapshot stays intact if the write fails.
    """
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def replace_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Replace the content of the table ``name``: write it to the new folder ``path``, then point the name there.

    Readers of the name see the old content until the new one is complete, and keep it if the write fails.
    """
    write_snapshot(df, path)
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    return df.sparkSession.table(name)


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> bool:
    """Append a batch only if it has rows; returns whether anything was written."""
    if df.isEmpty():
        return False
    df.write.format(fmt).mode("append").save(path)
    return True


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or no rows where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def missing_rows(rows: DataFrame, path: str, keys: list[str], among: Column | None = None) -> DataFrame:
    """The rows whose key the table at ``path`` does not hold; NULL equals NULL.

    ``among`` says which stored rows can hold such keys, so that the others are not read.
    """
    stored = read_or_empty(rows.sparkSession, path, rows.schema)
    stored = (stored if among is None else stored.where(among)).select(*[F.col(k).alias(f"_stored_{k}") for k in keys])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_stored_{k}")) for k in keys])
    return rows.join(stored, same, "left_anti")


def append_missing(rows: DataFrame, path: str, keys: list[str], among: Column | None = None, partition_by: list[str] | None = None) -> None:
    """Append the rows whose key the table does not hold yet, so that an append can be repeated safely.

    ``among`` is as for ``missing_rows``.  ``rows`` must hold each key once.
    """
    missing_rows(rows, path, keys, among).write.mode("append").partitionBy(*partition_by or []).parquet(path)


def read_evolved(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table whose later appends added columns; older rows read NULL there."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def export_parquet(df: DataFrame, path: str, compression: str | None = None, partition_by: list[str] | None = None) -> None:
    """Write a plain Parquet export to a new folder (default or given codec; an existing path is an error)."""
    writer = df.write.mode("errorifexists").option("compression", compression or "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def register_external(spark: SparkSession, name: str, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Drop and re-create a SQL table over a Parquet folder and return ``SELECT *`` of it."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if schema is not None:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet LOCATION '{path}'")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    return spark.table(name)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of named tables as (table_name, rows)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SMALL_SCAN_SPLITS = 16


def spread(df: DataFrame, transform=None, small_splits: int = SMALL_SCAN_SPLITS) -> DataFrame:
    """``transform(df)``, with a tiny scan first given as many splits as the cluster has cores.

    A scan with ``small_splits`` splits or more (or one per core already) is
    transformed as it is, so a large table is never copied.  A tiny table
    stored as one row group would be processed by a single task; it is
    repartitioned, transformed and written once to the session's work
    folder, then read back.  A plain ``repartition`` would not do: filters
    on transformed columns are pushed below it and evaluated before the
    shuffle, in that single task.
    """
    from lakeforge.session import new_run_dir

    transform = transform or (lambda d: d)
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits >= parallelism or splits >= small_splits:
        return transform(df)
    path = f"{new_run_dir(spark, 'spread')}/rows"
    transform(df.repartition(parallelism)).write.parquet(path)
    return spark.read.parquet(path)
