"""Gold and serving jobs: unique fact ids, served types and names, schema evolution read-back."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from lakeforge.operators import star
from lakeforge.plans import gold, silver
from lakeforge.plans import inputs as inp


def test_fact_ids_unique_and_keys_derived(spark, odd):
    fact = gold.fact_readings(spark, odd)
    assert fact.select("fact_id").distinct().count() == fact.count()
    assert fact.where(~F.col("time_sk").eqNullSafe(F.unix_micros("timestamp"))).count() == 0
    assert fact.where(~F.col("event_date").eqNullSafe(F.to_date("timestamp"))).count() == 0
    assert fact.select("event_ingestion_time").distinct().collect()[0][0].isoformat() == "2026-03-31T00:00:00"


def test_fact_keeps_the_greatest_measures_and_every_current_driver_key(spark, odd):
    best, keys = {}, defaultdict(list)
    filled = lambda values: tuple((v is not None, v) for v in values)
    for row in inp.silver(spark, odd).collect():
        key, measures = tuple(row[c] for c in star.READING_KEY), tuple(row[c] for c in star.READING_MEASURES)
        if key not in best or filled(measures) > filled(best[key]):
            best[key] = measures
    for row in inp.table(spark, odd, inp.DRIVER_VERSIONS).where("is_current and driver_id is not null").collect():
        keys[row["driver_id"]].append(row["surrogate_key"])
    driver = star.READING_KEY.index("driver_id")
    without_driver = lambda key: key[:driver] + key[driver + 1:]
    expected = Counter((*without_driver(key), *measures, sk) for key, measures in best.items() for sk in keys.get(key[driver]) or [None])
    fact = gold.fact_readings(spark, odd).select(*without_driver(star.READING_KEY), *star.READING_MEASURES, "driver_sk")
    assert Counter(tuple(r) for r in fact.collect()) == expected


def test_served_tables_have_sql_types(spark, small):
    served = gold.serving_export(spark, small)
    types = dict((f.name, f.dataType.simpleString()) for f in served.schema.fields)
    assert types["is_charging"] == "int" and types["timestamp"] == "timestamp"
    for name in ("dim_vehicle", "dim_station", "dim_driver", "dim_time", "fact_charging"):
        table = spark.table(name)
        assert "boolean" not in {f.dataType.simpleString() for f in table.schema.fields}
    assert "_hash" not in spark.table("dim_driver").columns
    assert spark.table("fact_charging").count() == served.count()


def test_schema_evolution_reads_older_rows_as_null(spark, small):
    out = silver.silver_schema_evolution(spark, small)
    assert "firmware" in out.columns
    early = out.where(F.col("firmware").isNotNull()).count()
    assert early > 0
    assert out.count() == silver.parse_events(spark, small).count()
