"""Jobs over the text tables: each applies one operator with production settings to whole tables.

``folder`` holds the input tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import decontamination, fill_in_middle, line_dedup, near_dedup, packing, personal_data, quality, secret_scan, sharding, spelling, toxicity
from lakeforge.session import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"), packing.default_vocabulary()).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with later repeats of passages of 50 words or more cut out."""
    return line_dedup.without_repeats(read(spark, folder, "documents")).select("doc_id", "n_runs", "text")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is text of benchmark items, and of which."""
    found = decontamination.contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the keep or reject verdict of every document."""
    return quality.judged(read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, linked at 85 percent overlap or more."""
    return near_dedup.near_duplicates(read(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id", "kept")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot in a reproducible shuffle over 40 shards of equal row counts."""
    return sharding.shuffled_shards(read(spark, folder, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def held_out(doc_id: Column) -> Column:
    """The third of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """The model learned from the labels outside the held-out third."""
    return toxicity.fit(docs, read(spark, folder, "labels").where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score and verdict of every document."""
    docs = read(spark, folder, "documents")
    found = toxicity.scored(docs, toxicity_model(spark, docs, folder))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"), "passages")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, as counts, a digest of the fixed kinds and all spans."""
    found = personal_data.personal_data(read(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("entities", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(k) for k in personal_data.KINDS],
        F.sha2(listed(F.col("entities")), 256).alias("base_sha256"), listed(F.concat("entities", "terms")).alias("spans"),
    )


def listed(spans: Column) -> Column:
    """Spans as text, kind:start:end each."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets: counts and a digest of passwords, access keys and hexadecimal keys, and all spans."""
    found = secret_scan.secrets(read(spark, folder, "documents"))
    kinds = ("assign", "access", "hex")
    of = lambda *names: F.filter("spans", lambda s: s["kind"].isin(*names))
    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds], F.sha2(listed(of(*kinds)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example cut at line ends, half of them suffix first, with digests of the example and of the text restored from it."""
    found = fill_in_middle.fill_in_middle(read(spark, folder, "documents"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def word_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """The usual spelling of every word of seven letters or more that occurs twice or more, with one in 31 words mistyped."""
    words = spelling.with_slips(spelling.document_words(read(spark, folder, "documents"), 7), 31).where(F.length("word") >= 7)
    return spelling.spelling_variants(spelling.frequent_words(words, 2))
