"""Start a streaming write with a checkpoint and, for bounded runs, wait for it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(
    stream: DataFrame,
    path: str | None,
    checkpoint: str,
    mode: str = "append",
    fmt: str = "parquet",
    available_now: bool = True,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Write ``stream`` to ``path`` (or through ``foreach_batch``), resumable from ``checkpoint``.

    ``available_now`` processes everything available, in as many
    micro-batches as the source limits allow, and then stops; a later start
    on the same checkpoint continues where it stopped.
    """
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    if foreach_batch is not None:
        query = writer.foreachBatch(foreach_batch).start()
    else:
        query = writer.format(fmt).start(path)
    if wait:
        query.awaitTermination()
    return query


def append_stream(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a table; a later start on the same checkpoint resumes where it stopped."""
    return start(stream, path, checkpoint, mode="append", available_now=available_now)
