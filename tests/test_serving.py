"""Serving checks on hand-built tables: missing columns, wrong types, text wider than declared."""

from __future__ import annotations

from lakeforge.operators import serving


def test_contract_problems(spark):
    served = {
        "t": spark.createDataFrame([("abcdef", 1, True), ("ab", 2, None), (None, 3, False)], "name string, n bigint, flag boolean"),
    }
    declared = [
        ("t", "name", "VARCHAR", 3),
        ("t", "n", "INT", None),
        ("t", "gone", "DATE", None),
        ("t", "flag", "INT", None),
        ("u", "x", "INT", None),
    ]
    got = sorted(tuple(r) for r in serving.check_contract(spark, served, declared).collect())
    assert got == [("t", "flag", "type", None), ("t", "gone", "missing", None), ("t", "n", "type", None),
                   ("t", "name", "too_long", 1), ("u", "x", "missing", None)]
    casted = serving.serving_casts(served["t"])
    assert [f.dataType.simpleString() for f in casted.schema.fields] == ["string", "bigint", "int"]
    assert [r["flag"] for r in casted.collect()] == [1, None, 0]


def test_orphans_ignore_null_keys(spark):
    fact = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "driver_id string, v int")
    dim = spark.createDataFrame([("a",)], "driver_id string")
    assert [r["v"] for r in serving.orphan_rows(fact, dim, "driver_id").collect()] == [2]


def test_time_key_lookup_equals_direct_key(spark, small):
    from pyspark.sql import functions as F

    from lakeforge.operators import star
    from lakeforge.operators.sets import union_batches
    from lakeforge.plans import inputs as inp

    silver = inp.silver(spark, small)
    readings = star.distinct_readings(silver).select("timestamp", "vehicle_id")
    joined = star.lookup_time_key(readings, star.dim_time(silver))
    assert joined.where(~F.col("time_sk").eqNullSafe(F.unix_micros("timestamp"))).count() == 0
    both = union_batches(readings.limit(3), readings.limit(2).drop("vehicle_id"))
    assert both.count() == 5 and both.where(F.col("vehicle_id").isNull()).count() >= 2
