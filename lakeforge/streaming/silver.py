"""Silver: parse and repair Bronze as a stream, optionally de-duplicated under a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeforge.functions.telemetry import TELEMETRY_RULES, RepairRules, refine
from lakeforge.schemas import TELEMETRY_FIELDS
from lakeforge.streaming.runner import append_stream

DEDUPE_KEYS = ["vehicle_id"]
DEFAULT_DELAY = "10 minutes"


def dedupe_stream(stream: DataFrame, keys: list[str], time: str = "timestamp", delay: str = DEFAULT_DELAY) -> DataFrame:
    """Keep the first row per (keys, time) across micro-batches, with state bounded by a watermark.

    Rows at or before the watermark are dropped as late, without side output.
    The time column is part of the key, so distinct readings are never merged.
    """
    return stream.withWatermark(time, delay).dropDuplicates(keys + [time])


def silver_stream(
    bronze: DataFrame,
    dedupe: bool = False,
    delay: str = DEFAULT_DELAY,
    fields: list[tuple[str, str]] = TELEMETRY_FIELDS,
    rules: RepairRules = TELEMETRY_RULES,
) -> DataFrame:
    """The Silver transformation of a Bronze stream (the same expressions as the batch path).

    With ``dedupe`` the first row per (vehicle_id, timestamp) is kept across
    micro-batches; the event-time watermark bounds that state and drops rows
    at or before it, without side output.  The time column is part of the
    key, so distinct readings of one vehicle are never merged.
    """
    out = refine(bronze, fields=fields, rules=rules)
    if dedupe:
        out = dedupe_stream(out, DEDUPE_KEYS, "timestamp", delay)
    return out


def run_silver(
    bronze: DataFrame,
    silver_path: str,
    checkpoint: str,
    dedupe: bool = False,
    delay: str = DEFAULT_DELAY,
    fields: list[tuple[str, str]] = TELEMETRY_FIELDS,
    available_now: bool = True,
) -> StreamingQuery:
    """Bronze to Silver as a resumable stream appending to the Silver table.

    Changing ``dedupe`` needs a new checkpoint and output, since the state
    differs.
    """
    return append_stream(silver_stream(bronze, dedupe, delay, fields), silver_path, checkpoint, available_now)


def charging_only(rows: DataFrame) -> DataFrame:
    """Charging rows with a time, as one predicate on the time column.

    Written so that the optimizer cannot push it below the watermark: the
    watermark must see every row, not only charging ones.
    """
    keep = F.when(F.col("timestamp").isNotNull(), F.col("is_charging")).otherwise(F.lit(False))
    return rows.where(keep)
