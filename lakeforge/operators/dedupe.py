"""Keep one row per key.

``dedupe_by_key`` is an aggregation, not a window: the ``max`` of a struct is
computed partially on each map task before the shuffle, so a key that holds
a large share of the rows is reduced to one row per task before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_by_key(df: DataFrame, keys: list[str], order: list[str], payload: list[str] | None = None) -> DataFrame:
    """One whole row per key (NULL keys form one group).

    The kept row is the greatest by ``order`` (compared left to right, NULL
    lowest, text by code points); the remaining columns break any tie, so
    the choice is deterministic.  Output columns keep ``df``'s order.
    """
    rest = [c for c in (payload if payload is not None else df.columns) if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    cols = [F.col(k) for k in keys] + [F.col(f"_best.{c}").alias(c) for c in order + rest]
    wanted = [c for c in df.columns if c in set(keys) | set(order) | set(rest)]
    return out.select(*cols).select(*wanted)
