"""Data-quality reports over Bronze and Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.functions.json_kinds import object_text
from lakeforge.functions.telemetry import TELEMETRY_RULES, UNKNOWN_STATION, RepairRules, parse_events, rule_flags
from lakeforge.operators.star import STATION_COLUMNS
from lakeforge.schemas import TELEMETRY_COLUMNS


def malformed_payloads(bronze: DataFrame, column: str = "raw_json") -> DataFrame:
    """Distinct payload texts that are not one JSON object, with their number of copies."""
    bad = bronze.where(~object_text(F.col(column)))
    return bad.groupBy(F.col(column).alias("raw_json")).agg(F.count(F.lit(1)).alias("copies"))


def silver_quality(bronze: DataFrame, rules: RepairRules = TELEMETRY_RULES, column: str = "raw_json") -> DataFrame:
    """Rows each Silver repair rule applies to, one row per rule (zero counts included).

    One pass: every rule is a ``count_if`` in a single aggregation, and the
    one-row result is unpivoted.
    """
    tagged = bronze.withColumn("_is_object", object_text(F.col(column)))
    parsed = parse_events(tagged, column, keep=["_is_object"])
    flags = rule_flags(rules)
    counts = parsed.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in flags.items()])
    return counts.unpivot([], list(flags), "rule", "rows").select("rule", F.col("rows").cast("bigint"))


def duplicate_readings(silver: DataFrame) -> DataFrame:
    """(vehicle_id, timestamp) pairs held by several rows, with copies and distinct variants.

    Two aggregations, both combined map-side: rows are first counted per
    distinct whole row, then per pair.
    """
    rows = silver.where(F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull())
    per_variant = rows.groupBy(*TELEMETRY_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    out = per_variant.groupBy("vehicle_id", "timestamp").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("variants")
    )
    return out.where(F.col("copies") > 1)


def station_conflicts(silver: DataFrame, unknown: str = UNKNOWN_STATION) -> DataFrame:
    """Stations whose rows disagree on attributes: distinct attribute tuples and rows."""
    rows = silver.where(F.col("station_id") != unknown)
    per_tuple = rows.groupBy(*STATION_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    out = per_tuple.groupBy("station_id").agg(F.count(F.lit(1)).alias("variants"), F.sum("_n").alias("readings"))
    return out.where(F.col("variants") > 1)
