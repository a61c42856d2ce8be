"""Ordered per-key sequences that stay parallel when one key is hot.

A window partitioned by the key alone sends every row of a hot key (say a
vehicle with a tenth of all events) to one task.  Here each key's sequence
is cut into time buckets (event minutes, say): windows run per (key, bucket), and
the few values that cross a bucket boundary come from a per-bucket summary
with one row per (key, bucket), carried forward by a window over those
summaries.  The result equals an unsplit window over the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_struct(order: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def with_previous(df: DataFrame, key: str, bucket: Column, order: list[str], cols: list[str], prefix: str = "prev_") -> DataFrame:
    """Adds ``prev_<col>`` for each of ``cols``: the value on the previous row of the key.

    ``order`` must start with a column that ``bucket`` is monotone in (a
    timestamp and its minute); rows are ordered by ``order`` within the key.
    """
    df = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    inner = df.withColumns({f"{prefix}{c}": F.lag(c).over(w) for c in cols}).withColumn(
        "_first", F.row_number().over(w) == 1
    )
    last = df.groupBy(key, "_bucket").agg(F.max(F.struct(_order_struct(order).alias("o"), *[F.col(c) for c in cols])).alias("_last"))
    wb = Window.partitionBy(key).orderBy("_bucket")
    carried = last.select(key, "_bucket", F.lag("_last").over(wb).alias("_carry"))
    joined = inner.join(carried, [key, "_bucket"], "left")
    return joined.withColumns(
        {f"{prefix}{c}": F.when(F.col("_first"), F.col(f"_carry.{c}")).otherwise(F.col(f"{prefix}{c}")) for c in cols}
    ).drop("_carry", "_first", "_bucket")


def last_marker(df: DataFrame, key: str, bucket: Column, order: list[str], marker: str, out: str) -> DataFrame:
    """Adds ``out``: the last non-NULL ``marker`` at or before each row of the key.

    Markers must increase along the order (for example the order struct of
    the row that sets them).
    """
    df = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = df.withColumn(out, F.last(marker, ignorenulls=True).over(w))
    per_bucket = df.groupBy(key, "_bucket").agg(F.max(marker).alias("_m"))
    wb = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(key, "_bucket", F.max("_m").over(wb).alias("_carry"))
    joined = inner.join(carried, [key, "_bucket"], "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.col("_carry"))).drop("_carry", "_bucket")
