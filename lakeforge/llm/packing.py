"""Packing tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full-length pieces; nothing
else is cut.  Pieces of equal length are interchangeable, so the packing is
planned on the histogram of lengths (at most one row per possible length, for
any number of documents) and pieces then take their places by rank.
"""

from __future__ import annotations

import bisect
import json
import os
import sys
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.common import numbered, text_or_empty, written

# Ship this module's helpers with its functions, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

END_OF_DOCUMENT = 0
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, text_key long"


#: How byte-level BPE vocabularies of this family cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Merge ranks and special tokens of a byte-level BPE ``tokenizers`` file."""
    with open(path, encoding="utf-8") as f:
        saved = json.load(f)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in saved["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in saved["model"]["vocab"].items() if token not in special}
    return ranks, special


def encoder(ranks: dict[bytes, int], special: dict[str, int]) -> Callable[[str], np.ndarray]:
    """Text -> its token ids, as unsigned 32-bit integers."""
    import tiktoken

    encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """One row per piece of each document: doc_id, piece, start, length, ids_crc32, text_key.

    ``text_key`` is a hash of the text, to find it again.  A document's ids are its tokens and one end mark.  The first piece of a
    long document takes the remainder, all others are ``capacity`` long.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(*model.value)
        for batch in batches:
            rows = []
            for doc_id, text, key in zip(batch["doc_id"].array, batch["text"].array, batch["text_key"].array):
                ids = np.append(encode(text), END_OF_DOCUMENT).astype("<u4")
                total = len(ids)
                stop = total % capacity or min(capacity, total)
                start = piece = 0
                while start < total:
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop]), key))
                    start, stop, piece = stop, stop + capacity, piece + 1
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "text_key"])
            yield out.assign(doc_id=pd.array(out["doc_id"].tolist(), dtype="Int64"))

    text = text_or_empty(F.col("text"))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("text_key")).mapInPandas(cut, PIECES)


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths of their pieces, how many such sequences), longest pieces first.

    Pieces above a third of the capacity fit at most two to a sequence: each,
    from the longest down, is matched with the longest such piece that still
    fits beside it.  Smaller pieces then fill the gaps best-fit, longest
    first.  Equal pieces and equal gaps are handled in one step, so the work
    depends on the capacity, not on the number of documents.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    bins: dict[int, dict[tuple[int, ...], int]] = {}
    gaps: list[int] = []

    def put(items: tuple[int, ...], times: int) -> None:
        gap = capacity - sum(items)
        if gap not in bins:
            bins[gap] = {}
            bisect.insort(gaps, gap)
        bins[gap][items] = bins[gap].get(items, 0) + times

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        n = large[-1]
        at = bisect.bisect_right(large, capacity - n) - 1
        if at < 0:
            put((n,), left.pop(n))
            large.pop()
            continue
        m = large[at]
        times = left[n] // 2 if m == n else min(left[n], left[m])
        if not times:
            # one piece is left over at its own length: match it with the next shorter one
            if at:
                put((n, large[at - 1]), 1)
                left[large[at - 1]] -= 1
            else:
                put((n,), 1)
            left[n] -= 1
        else:
            put((n, m), times)
            left[n] -= times
            left[m] -= times
        for x in {n, m, large[at - 1] if at else m}:
            if left.get(x) == 0:
                del left[x]
                large.pop(bisect.bisect_left(large, x))
    for n in sorted(left, reverse=True):
        need = left[n]
        while need:
            at = bisect.bisect_left(gaps, n)
            if at == len(gaps):
                each = capacity // n
                if need >= each:
                    put((n,) * each, need // each)
                    need %= each
                if need:
                    put((n,) * need, 1)
                break
            gap = gaps[at]
            items, times = bins[gap].popitem()
            if not bins[gap]:
                del bins[gap]
                gaps.pop(at)
            each = min(gap // n, need)
            used = min(times, need // each)
            put(items + (n,) * each, used)
            if times > used:
                put(items, times - used)
            need -= used * each
    return [(items, times) for gap in gaps for items, times in bins[gap].items()]


def _runs(plan: list[tuple[tuple[int, ...], int]]) -> Iterator[tuple[int, int, int, int, int, int, int]]:
    """Places by rank: (length, first rank, ranks, pieces per sequence, first sequence, offset, ...)."""
    rank: dict[int, int] = {}
    sequence = 0
    for items, times in plan:
        offset, at = 0, 0
        while at < len(items):
            n = items[at]
            each = 1
            while at + each < len(items) and items[at + each] == n:
                each += 1
            first = rank.get(n, 0)
            yield n, first, first + times * each, each, sequence, offset
            rank[n] = first + times * each
            offset += n * each
            at += each
        sequence += times


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset: where each piece lies in sequences of at most ``capacity`` tokens.

    Only the histogram of lengths reaches the driver.  Its plan comes back as
    a table of rank ranges, of a size bounded by the capacity, and each
    piece finds its range by its rank among pieces of the same length.
    """
    spark = pieces.sparkSession
    ranked = numbered(pieces.withColumn("_mix", F.xxhash64("doc_id", "piece")), ["length", "_mix"], "pack-order", "_place").drop("_mix")
    counts = {r["length"]: r["n"] for r in ranked.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    if any(n > capacity for n in counts):
        raise ValueError("a piece is longer than a sequence")
    before, shorter = {}, 0
    for n in sorted(counts):
        before[n] = shorter
        shorter += counts[n]
    ranges: dict[int, list[tuple]] = {}
    for n, first, stop, each, sequence, offset in _runs(plan_bins(counts, capacity)):
        ranges.setdefault(n, []).append((before[n] + first, before[n] + stop, each, sequence, offset))
    table = spark.createDataFrame(
        [(n, runs) for n, runs in ranges.items()],
        "length long, _runs array<struct<first:long,stop:long,each:int,sequence:long,offset:long>>",
    )
    run = F.filter("_runs", lambda r: (r["first"] <= F.col("_place")) & (F.col("_place") < r["stop"]))[0]
    placed = ranked.join(F.broadcast(table), "length").withColumn("_run", run)
    at = F.col("_place") - F.col("_run.first")
    return placed.select(
        *pieces.columns,
        (F.col("_run.sequence") + F.floor(at / F.col("_run.each"))).cast("long").alias("sequence_id"),
        (F.col("_run.offset") + F.pmod(at, F.col("_run.each").cast("long")) * F.col("length")).cast("long").alias("offset"),
    )


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """Tokenize documents and place every piece in a sequence.

    Returns doc_id, piece, start, length, ids_crc32, text_key, sequence_id and offset.
    A null or empty text is one piece holding only the end mark; repeated rows
    are packed as often as they occur; other columns are ignored; an empty
    table gives no rows.
    """
    return pack(written(token_pieces(docs, vocabulary, capacity), "pieces"), capacity)


def default_vocabulary() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sequence_ids(docs: DataFrame, placed: DataFrame, vocabulary: str) -> DataFrame:
    """The packed sequences themselves: sequence_id and its token ids, ready to train on.

    Tokenizes again instead of keeping every id on disk between planning and
    writing.  A sequence holds ``capacity`` ids at most, so each group is small.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(*model.value)
        for batch in texts:
            yield pd.Series([np.append(encode(t), END_OF_DOCUMENT).astype("int32") for t in batch])

    to_ids = F.pandas_udf(ids, "array<int>")
    text = text_or_empty(F.col("text"))
    texts = docs.select("doc_id", F.xxhash64(text).alias("text_key"), text.alias("text")).dropDuplicates(["doc_id", "text_key"])
    texts = texts.select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), to_ids("text").alias("_ids"))
    cut = placed.join(texts, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key"))).select("sequence_id", "offset", F.slice("_ids", (F.col("start") + 1).cast("int"), F.col("length").cast("int")).alias("_ids"))
    parts = F.array_sort(F.collect_list(F.struct("offset", "_ids")))
    return cut.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["_ids"])).alias("ids"))
