"""A reproducible global shuffle of documents into numbered shards.

Every document has a row number in the order of its id.  A Feistel
permutation of those numbers decides its place in the shuffled order, and so
its shard and slot, by arithmetic alone: no shard list is kept, any place can
be computed from the row number, and the same seed gives the same shuffle on
any cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import numbered, text_or_empty

FEISTEL_ROUNDS = 4
WALK_STEPS = 24


def permuted(number: Column, rows: int, seed: int = 0) -> Column:
    """The place (0 to rows - 1) of row ``number`` in a pseudo-random order of ``rows`` rows.

    The Feistel network works on pairs (left of ``a`` values, right of ``b``)
    with a*b just above ``rows``.  A place beyond the last row is permuted
    again (cycle walking) until it falls inside, which keeps the mapping one
    to one.  Hardly any row needs a second step; one that needed more than
    ``WALK_STEPS`` would raise an error, not take a wrong place.
    """
    a = max(1, math.isqrt(max(rows - 1, 0)) + 1)
    b = max(1, -(-rows // a))

    def once(x: Column) -> Column:
        left, right = F.floor(x / F.lit(b)).cast("long"), F.pmod(x, F.lit(b))
        if rows >= 1 << 52:
            raise ValueError("too many rows to permute")
        for i in range(FEISTEL_ROUNDS):
            if i % 2:
                right = F.pmod(right + F.pmod(F.xxhash64(left, F.lit(seed), F.lit(i)), F.lit(b)), F.lit(b))
            else:
                left = F.pmod(left + F.pmod(F.xxhash64(right, F.lit(seed), F.lit(i)), F.lit(a)), F.lit(a))
        return left * F.lit(b) + right

    steps = F.array(*[F.lit(i) for i in range(WALK_STEPS)])
    walked = F.aggregate(steps, F.lit(rows).cast("long"), lambda at, i: F.when((i > 0) & (at < F.lit(rows)), at).otherwise(once(F.when(i == 0, number).otherwise(at))))
    return F.when(walked < F.lit(rows), walked).otherwise(F.raise_error(F.lit("no place found for a row")).cast("long"))


def shuffled_shards(docs: DataFrame, shards: int = 40, seed: int = 0) -> DataFrame:
    """Each document's shard and slot in a reproducible shuffle.

    Returns doc_id, size (UTF-8 bytes of the text plus 16 of overhead),
    text_crc32, row_number, shard and slot.  Shard sizes differ by one row at
    most, and slots run from 0 without gaps.  A null text counts as empty,
    null ids come first in the row order, repeated rows each take a place of
    their own, and an empty table gives no rows.  Other columns are ignored.
    """
    text = text_or_empty(F.col("text"))
    narrow = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = numbered(narrow, ["doc_id", "text_crc32", "size"], "shard-order")
    place = permuted(F.col("row_number"), rows.count(), seed)
    return rows.withColumn("_place", place).select(
        "doc_id", "size", "text_crc32", "row_number",
        F.pmod("_place", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("_place") / F.lit(shards)).cast("long").alias("slot"),
    )
