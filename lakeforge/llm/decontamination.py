"""Finding benchmark passages in documents by a prefix-filtered containment join.

Every benchmark item is cut into windows of ten words.  A window can only
occur where its rarest word occurs, so that word alone is joined with the
documents; its place in the window gives the place the window would start,
which must lie inside the text, and the words there are then compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import as_rows, keyed, lower_ascii, same_document, small_side, text_or_empty, written

WINDOW_WORDS = 10
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Windows joined at a time; a larger benchmark is joined in several passes.
BLOCK_WINDOWS = 200_000


def tokens(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all non-ASCII characters, with A-Z lower-cased."""
    return F.array_remove(F.split(lower_ascii(text_or_empty(text)), SEPARATORS), "")


def item_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, words) of every window; an item with fewer words is one window, one without words none."""
    items = benchmark.select("item_id", tokens(F.col("text")).alias("_words")).where(F.size("_words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - window + 1, F.lit(1)))
    return items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("_words", i, window))).alias("words"))


def word_counts(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """How often each word of ``vocabulary`` occurs in all texts."""
    return texts.select(F.explode_outer("_words").alias("word")).join(small_side(vocabulary), "word").groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Documents that hold benchmark windows: doc_id, text_key, n_hit words, n_items and item_ids.

    Documents without any are not returned.  Null texts and ids are allowed on
    both sides; an item without an id counts towards the hit words only.
    """
    texts = keyed(docs).select("doc_id", "text_key", tokens(F.col("text")).alias("_words"))
    items = written(item_windows(benchmark, window).withColumn("window_id", F.xxhash64("words")), "windows")
    distinct = items.dropDuplicates(["words"]).select("window_id", "words")
    vocabulary = written(distinct.select(F.explode("words").alias("word")).distinct(), "vocabulary")
    counts = written(word_counts(texts, vocabulary), "word-counts")
    every = distinct.select("window_id", "words", F.posexplode("words").alias("at", "word")).join(counts, "word", "left")
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "at"))
    anchors = every.groupBy("window_id", "words").agg(rarest.alias("rarest")).where("rarest.n > 0")
    blocks = -(-distinct.count() // BLOCK_WINDOWS)
    anchors = written(anchors.select("window_id", "words", "rarest.word", "rarest.at", F.pmod("window_id", F.lit(max(blocks, 1))).alias("block")), "anchors")

    spots = texts.select("doc_id", "text_key", "_words", F.posexplode_outer("_words").alias("spot", "word"))
    start = F.col("spot") - F.col("at")
    found = None
    for block in range(max(blocks, 1)):
        side = F.broadcast(anchors.where(F.col("block") == block))
        inside = (start >= 0) & (start + F.size("words") <= F.size("_words"))
        same = F.slice("_words", F.greatest(start, F.lit(0)) + 1, F.size("words")) == F.col("words")
        here = spots.join(side, "word").where(inside & same).select("doc_id", "text_key", "window_id", start.alias("start"), F.size("words").alias("length"))
        found = here if found is None else found.unionByName(here)
    found = written(found, "found-windows")

    step = lambda acc, s: F.struct(
        F.greatest(acc["end"], s["start"] + s["length"]).alias("end"),
        (acc["n"] + F.greatest(s["start"] + s["length"] - F.greatest(s["start"], acc["end"]), F.lit(0))).alias("n"),
    )
    spans = F.array_sort(F.collect_set(F.struct("start", "length")))
    covered = F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), step)["n"]
    hits = found.groupBy("doc_id", "text_key").agg(covered.cast("long").alias("n_hit"))
    ids = (
        found.select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), "window_id").distinct()
        .join(items.select("window_id", "item_id").distinct(), "window_id")
        .groupBy("_doc", "_key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    )
    same_doc = F.col("doc_id").eqNullSafe(F.col("_doc")) & F.col("text_key").eqNullSafe(F.col("_key"))
    return hits.join(ids, same_doc, "left").select("doc_id", "text_key", "n_hit", F.size("item_ids").cast("long").alias("n_items"), "item_ids")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document is benchmark text.

    Returns doc_id, n_words, n_hit (words inside any occurring window),
    n_items, item_ids (as sorted strings) and contaminated (n_hit > 0), one row
    per input row.  Null and empty texts have no words; other columns are
    ignored; an empty benchmark hits nothing.
    """
    hits = written(benchmark_hits(docs, benchmark, window), "hits").withColumnsRenamed({"doc_id": "_doc", "text_key": "_key"})
    sized = keyed(docs).select("doc_id", "text_key", F.size(tokens(F.col("text"))).cast("long").alias("n_words"))
    same_doc = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key"))
    none = F.lit(0).cast("long")
    return sized.join(small_side(hits), same_doc, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", none).alias("n_hit"), F.coalesce("n_items", none).alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        (F.coalesce("n_hit", none) > 0).alias("contaminated"),
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns."""
    rows, hits = as_rows(docs), small_side(written(benchmark_hits(docs, benchmark, window).select("doc_id", "text_key"), "hits"))
    return rows.join(hits, same_document(rows, hits), "left_anti").select("row.*")
