"""Day-split sequence helpers equal an unsplit window over the key."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeforge.operators import analytics
from lakeforge.operators.sequences import last_marker, with_previous
from lakeforge.plans import inputs as inp


def test_previous_row_equals_plain_lag(spark, small):
    r = analytics.vehicle_readings(inp.silver(spark, small)).select("vehicle_id", "timestamp", "odo_km", "soc")
    order = ["timestamp", "odo_km", "soc"]
    got = with_previous(r, "vehicle_id", F.date_trunc("minute", "timestamp"), order, ["odo_km", "soc"])
    w = Window.partitionBy("vehicle_id").orderBy(*order)
    want = r.withColumns({"prev_odo_km": F.lag("odo_km").over(w), "prev_soc": F.lag("soc").over(w)})
    cols = ["vehicle_id", "timestamp", "odo_km", "soc", "prev_odo_km", "prev_soc"]
    assert sorted(map(tuple, got.select(cols).collect()), key=str) == sorted(map(tuple, want.select(cols).collect()), key=str)


def test_last_marker_equals_plain_window(spark, small):
    r = analytics.vehicle_readings(inp.silver(spark, small)).select("vehicle_id", "timestamp", "soc", "is_charging")
    r = r.withColumn("m", F.when(F.col("is_charging"), F.struct("timestamp", "soc")))
    order = ["timestamp", "soc"]
    got = last_marker(r, "vehicle_id", F.date_trunc("minute", "timestamp"), order, "m", "last")
    w = Window.partitionBy("vehicle_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = r.withColumn("last", F.last("m", ignorenulls=True).over(w))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.select(got.columns).collect()), key=str)


# Made-up readings of two vehicles for the session rules.
def _reading(vehicle, ts, station="ST1", charging=True, soc=10, power=5.0):
    return (vehicle, ts, station, "D", soc, power, 0.0, 0.0, 0.0, charging)


def test_sessions_across_midnight_gaps_and_stations(spark):
    schema = ("vehicle_id string, timestamp timestamp, station_id string, driver_id string, soc int, power_kw double, "
              "odo_km double, speed_kmh double, distance_delta_km double, is_charging boolean")
    d = dt.datetime
    rows = [
        _reading("V", d(2026, 3, 1, 23, 50), soc=10),
        _reading("V", d(2026, 3, 2, 0, 10), soc=20, power=9.0),
        _reading("V", d(2026, 3, 2, 0, 35), soc=30),
        _reading("V", d(2026, 3, 2, 1, 30), soc=40),
        _reading("V", d(2026, 3, 2, 1, 40), station="ST2", soc=45),
        _reading("V", d(2026, 3, 2, 1, 50), station="ST2", charging=False),
        _reading("V", d(2026, 3, 2, 2, 0), station="ST2", soc=50),
        _reading("W", d(2026, 3, 2, 2, 0), soc=1),
    ]
    got = sorted(tuple(r) for r in analytics.charging_sessions(spark.createDataFrame(rows, schema)).collect())
    assert got == [
        ("V", "ST1", d(2026, 3, 1, 23, 50), d(2026, 3, 2, 0, 35), 3, 9.0, 10, 30),
        ("V", "ST1", d(2026, 3, 2, 1, 30), d(2026, 3, 2, 1, 30), 1, 5.0, 40, 40),
        ("V", "ST2", d(2026, 3, 2, 1, 40), d(2026, 3, 2, 1, 40), 1, 5.0, 45, 45),
        ("V", "ST2", d(2026, 3, 2, 2, 0), d(2026, 3, 2, 2, 0), 1, 5.0, 50, 50),
        ("W", "ST1", d(2026, 3, 2, 2, 0), d(2026, 3, 2, 2, 0), 1, 5.0, 1, 1),
    ]


def test_driver_names_count_history_versions(spark):
    """Rows made up for the test: a name that returns, one the history missed, and one only the history has."""
    at = lambda h: dt.datetime(2026, 3, 1, h)
    rows = [("d", "Ann", at(1)), ("d", "Ann ", at(2)), ("d", "Ann", at(3)), ("d", "Ann", None), (None, "Bob", at(1)), ("e", None, at(4))]
    silver = spark.createDataFrame(rows, "driver_id string, driver_name string, timestamp timestamp")
    history = spark.createDataFrame([("d", "Ann"), ("d", "Ann"), ("d", "Eve"), ("e", None)], "driver_id string, driver_name string")
    got = {tuple(r) for r in analytics.driver_name_history(silver, history).collect()}
    assert got == {("d", "Ann", at(1), at(3), 2, 2), ("d", "Ann ", at(2), at(2), 1, 0), ("e", None, at(4), at(4), 1, 1)}
