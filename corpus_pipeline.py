"""Preparing a training corpus: toxic documents, repeated passages, near-copies and
benchmark text go, and what is left is packed into training sequences.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with
the columns of ``documents``; the last returns the packing plan.  ``folder``
holds the tables ``labels`` and ``benchmark``.  Null or empty texts pass every
filter, and each stage treats rows that repeat id and text as one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import decontamination, line_dedup, near_dedup, packing, queries, toxicity
from lakeforge.llm.common import as_rows, same_document, small_side, written
from lakeforge.session import table_path

#: Documents that share so much of their shingles are copies of one another.
NEAR_COPY_PERCENT = 80


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without those named by (doc_id, text_key) in ``dropped``."""
    rows, keys = as_rows(docs), small_side(written(dropped.select("doc_id", "text_key"), "dropped"))
    return rows.join(keys, same_document(rows, keys), "left_anti").select("row.*")


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no significant toxic passage."""
    model = queries.toxicity_model(spark, docs, folder)
    return without(docs, toxicity.scored(docs, model).where("toxic"))


def remove_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that repeat earlier text; those that hold nothing else go."""
    left = line_dedup.without_repeats(docs).where("n_runs = 0 or trim(text) <> ''")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_runs") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
    return left.select(docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of every group of near-duplicates: the document with the smallest id, once if it repeats."""
    found = written(near_dedup.near_duplicates(docs, NEAR_COPY_PERCENT), "near-copies")
    left = without(docs, found.where("not first"))
    repeated = small_side(written(found.where("first").groupBy("doc_id", "text_key").count().where("count > 1").drop("count"), "repeated"))
    rows = as_rows(left)
    once = rows.join(repeated, same_document(rows, repeated), "left_semi").dropDuplicates(["doc_id", "text_key"])
    return rows.join(repeated, same_document(rows, repeated), "left_anti").unionByName(once).select("row.*")


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.without_benchmark(docs, spark.read.parquet(table_path(folder, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return packing.pack_documents(docs, packing.default_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeats),
    ("near dedup", remove_near_copies),
    ("decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``, each written and read again before the next."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
