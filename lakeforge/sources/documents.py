"""Raw dumps of document tables, and exports of documents as JSON Lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions import json_kinds as J

#: Ends each record of a dump.  Records may hold line breaks, but JSON text holds no raw control character.
RECORD_END = "\x1e\n"


def write_dump(records: Column, rows: DataFrame, path: str) -> None:
    """Write one raw text record per row, unchanged, to a new folder; a record that holds the end mark is an error."""
    clear = F.when(F.contains(records, F.lit(RECORD_END[0])), F.raise_error(F.lit("a record holds the end mark"))).otherwise(records)
    rows.select(clear.cast("string").alias("value")).write.mode("errorifexists").option("lineSep", RECORD_END).text(path)


def scan_documents(spark: SparkSession, path: str, quarantine: str, key: str = "code_synchronisations") -> DataFrame:
    """Every document of a raw dump as (code, doc); what is no keyed document goes to a new table at ``quarantine``.

    A keyed document is one JSON object whose attribute ``key`` is a text that is not
    empty.  The dump's files are split like any text, so large ones are read in parallel,
    and records may hold line breaks.  Nothing is merged: documents and quarantined records
    are as many as the dump's.
    """
    records = spark.read.option("lineSep", RECORD_END).text(path)
    value = F.when(J.object_text(F.col("value")), J.field(J.parse(F.col("value")), key))
    code = F.when(J.json_kind(value) == "string", F.variant_get(value, "$", "string"))
    read = records.select(F.when(code != "", code).alias("code"), F.col("value").alias("doc"))
    read.where("code is null").select("doc").write.mode("errorifexists").parquet(quarantine)
    return read.where("code is not null")


def export_matches(matches: DataFrame, path: str, doc: str = "doc") -> bool:
    """Write whole matching documents as JSON Lines, one line each; write nothing when there are none.

    Line breaks of a JSON document stand between its values, never inside them, and become spaces.
    """
    if matches.isEmpty():
        return False
    matches.select(F.translate(doc, "\r\n", "  ").alias("value")).write.mode("errorifexists").text(path)
    return True
