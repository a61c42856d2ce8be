"""Bronze: land every topic record and hand-added event as raw JSON text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakeforge.sources.topic import decode_payload
from lakeforge.streaming.runner import append_stream


def bronze_stream(records: DataFrame, landing: DataFrame | None = None) -> DataFrame:
    """Topic records decoded to ``raw_json``, unioned with the landing folder's events.

    Nothing is parsed or trimmed; repeated records stay repeated.
    """
    out = decode_payload(records)
    if landing is not None:
        out = out.unionByName(landing.select("raw_json"))
    return out


def run_bronze(
    records: DataFrame,
    landing: DataFrame | None,
    bronze_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the Bronze stream to its table; restarting on the checkpoint loses and repeats nothing."""
    return append_stream(bronze_stream(records, landing), bronze_path, checkpoint, available_now)
