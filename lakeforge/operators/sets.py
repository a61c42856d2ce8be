"""Set operations on batches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; a batch lacking a column of the others reads NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
