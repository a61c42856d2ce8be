"""Rewriting texts for fill-in-the-middle training.

A text is cut at two ends of units (lines, by default) into prefix, middle and
suffix, and put together again with the middle last.  The cuts are found on the
UTF-8 bytes, eight at a time: a text is an array of 64-bit words, arithmetic on
whole words sets the top bit of every byte that ends a unit, and the running
count of these bits leads to the word, and the byte in it, where a unit ends.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ship this module's helpers with its functions, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
EACH_BYTE = np.uint64(0x0101010101010101)
LOW_BITS = np.uint64(0x7F7F7F7F7F7F7F7F)
TOP_BITS = np.uint64(0x8080808080808080)

CUTS = "n long, first long, second long, prefix_chars long, middle_chars long"


def as_words(data: bytes) -> np.ndarray:
    return np.frombuffer(data + bytes(-len(data) % 8), "<u8")


def unit_ends(data: bytes, end: int) -> np.ndarray:
    """Words whose top bits mark the bytes equal to ``end``, and the last byte of a text that ends without one."""
    other = as_words(data) ^ (EACH_BYTE * np.uint64(end))
    marks = ~(((other & LOW_BITS) + LOW_BITS) | other | LOW_BITS)
    if data and data[-1] != end:
        marks[-1] |= np.uint64(0x80 << 8 * ((len(data) - 1) % 8))
    return marks


def inner_bytes(data: bytes) -> np.ndarray:
    """Words whose top bits mark the bytes that continue a character (10xxxxxx)."""
    words = as_words(data)
    return words & ~(words << np.uint64(1)) & TOP_BITS


def behind_mark(marks: np.ndarray, totals: np.ndarray, k: int) -> int:
    """The offset just behind the k-th mark; 0 for k = 0."""
    if k == 0:
        return 0
    word = int(np.searchsorted(totals, k))
    rest = int(marks[word])
    for _ in range(k - 1 - (int(totals[word - 1]) if word else 0)):
        rest &= rest - 1
    return 8 * word + (rest & -rest).bit_length() // 8


def marks_before(marks: np.ndarray, totals: np.ndarray, offset: int) -> int:
    """How many of the first ``offset`` bytes are marked."""
    word, rest = divmod(offset, 8)
    whole = int(totals[word - 1]) if word else 0
    return whole + (int(marks[word]) & ((1 << 8 * rest) - 1)).bit_count() if rest else whole


def cut(data: bytes, one: int, two: int, end: int) -> tuple[int, int, int, int, int]:
    """Number of units, both cuts in bytes, and the characters before and between them."""
    marks = unit_ends(data, end)
    totals = np.cumsum(np.bitwise_count(marks), dtype=np.int64)
    n = int(totals[-1]) if len(totals) else 0
    first, second = (behind_mark(marks, totals, k) for k in sorted((one % (n + 1), two % (n + 1))))
    inner = inner_bytes(data)
    inner_totals = np.cumsum(np.bitwise_count(inner), dtype=np.int64)
    before = first - marks_before(inner, inner_totals, first)
    return n, first, second, before, second - marks_before(inner, inner_totals, second) - before


def draw(key: Column, i: int) -> Column:
    """The i-th 32-bit number drawn from a hexadecimal digest."""
    return F.conv(F.substring(key, 1 + 8 * i, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50, unit_end: str = "\n") -> DataFrame:
    """Each document as a fill-in-the-middle example: (doc_id, n, form, prefix_chars, middle_chars, output).

    ``n`` counts units, which end with the ASCII character ``unit_end`` or with the
    text.  Of the texts, ``percent`` percent are rewritten, and of these
    ``suffix_first`` percent put the suffix before the prefix (form ``spm``, else ``psm``).
    All draws come from a digest of ``seed`` and doc_id, so a document always
    gets the same cuts.  Texts that are null, empty or hold one of the marks
    stay as they are (form ``plain``, no lengths; null as an empty text).  A null id draws
    like an empty one, repeated rows get equal results, other columns are ignored.
    """
    end = ord(unit_end)
    if end > 127:
        raise ValueError("unit_end must be an ASCII character")

    def cuts(texts: pd.Series, one: pd.Series, two: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut(*row, end) for row in zip(texts, one, two)], columns=["n", "first", "second", "prefix_chars", "middle_chars"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    read = docs.select("doc_id", text.alias("text"), key.alias("key"))
    read = read.select("doc_id", "text", "key", F.pandas_udf(cuts, CUTS)(F.col("text").cast("binary"), draw(F.col("key"), 0), draw(F.col("key"), 1)).alias("cut"))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("text") == "") | marked | (draw(F.col("key"), 2) % 100 >= percent)
    form = F.when(plain, "plain").when(draw(F.col("key"), 3) % 100 < suffix_first, "spm").otherwise("psm")
    data = F.col("text").cast("binary")
    part = lambda start, stop: F.substring(data, (start + 1).cast("int"), (stop - start).cast("int")).cast("string")
    first, second = F.col("cut.first"), F.col("cut.second")
    prefix, middle, suffix = part(F.lit(0), first), part(first, second), part(second, F.octet_length("text"))
    psm = F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)
    spm = F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)
    return read.withColumn("form", form).select(
        "doc_id", F.col("cut.n").alias("n"), "form",
        *[F.when(F.col("form") != "plain", F.col("cut")[c]).alias(c) for c in ("prefix_chars", "middle_chars")],
        F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "psm", psm).otherwise(spm).alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The original text of an example."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, second)).otherwise(F.concat(second, middle, first))
