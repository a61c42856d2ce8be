"""Parsing and repair against a plain-Python statement of the rules, and the listed edge cases."""

from __future__ import annotations

import collections
import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import event_model as M
from lakeforge.functions.keys import calendar_attributes
from lakeforge.functions.telemetry import parse_events, refine
from lakeforge.plans import inputs as inp


def _texts(folder):
    feed = [v.decode() for v in pq.read_table(f"{folder}/telemetry_feed.parquet", columns=["value"]).column("value").to_pylist()]
    manual = pq.read_table(f"{folder}/telemetry_manual.parquet", columns=["raw_json"]).column("raw_json").to_pylist()
    return feed + manual


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_parse_and_refine_match_model(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    texts = _texts(folder)
    bronze = inp.bronze(spark, folder)
    names = [n for n, _ in M.FIELDS]
    want_parsed = collections.Counter(tuple(M.parse(t)[n] for n in names) for t in texts)
    want_silver = collections.Counter(tuple(M.repair(M.parse(t))[n] for n in names) for t in texts)
    assert collections.Counter(map(tuple, parse_events(bronze).collect())) == want_parsed
    assert collections.Counter(map(tuple, refine(bronze).collect())) == want_silver


# A made-up event for the tests; each test changes some of its fields.
BASE = {
    "vehicle_id": "V1", "vin": "VIN1", "make": "Mk", "model": "Md", "year": 2021, "battery_kwh": 60,
    "odo_km": 10.0, "driver_id": "D1", "driver_name": "Ann", "station_id": "ST1", "station_name": "S",
    "station_power_kw": 50, "station_lat": 1.0, "station_lon": 2.0, "timestamp": "2026-03-01T10:00:00.123456",
    "speed_kmh": 5.0, "soc": 40, "power_kw": 1.0, "distance_delta_km": 0.5, "is_charging": True,
}


def _event(**changes):
    e = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            e.pop(k)
        else:
            e[k] = v
    return json.dumps(e)


def _silver(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "raw_json string")
    return [r.asDict() for r in refine(df).collect()]


def test_text_that_is_not_json_gives_a_row_of_defaults(spark):
    # Truncated JSON, made up for the test.
    (row,) = _silver(spark, ['{"vehicle_id": "V1", "soc": 4'])
    assert row["vehicle_id"] is None and row["driver_id"] is None and row["timestamp"] is None
    assert row["vin"] is None and row["driver_name"] is None
    assert row["soc"] == 50 and row["station_id"] == "UNKNOWN_STATION" and row["is_charging"] is False


def test_mistyped_soc_defaults_and_siblings_survive(spark):
    rows = _silver(spark, [_event(soc="63"), _event(soc=63.5)])
    assert [r["soc"] for r in rows] == [50, 50]
    assert all(r["vehicle_id"] == "V1" and r["odo_km"] == 10.0 for r in rows)


def test_soc_cap_floor_and_default(spark):
    rows = _silver(spark, [_event(soc=150), _event(soc=100), _event(soc=-5), _event(soc=None), _event(soc=...)])
    assert [r["soc"] for r in rows] == [100, 100, -5, 50, 50]


def test_event_time_forms(spark):
    texts = ["2026-03-01T10:00:00", "2026-03-01 10:00:00.5", "2026-03-01T10:00:00.123Z", "N/A", "", "2026-02-30T10:00:00",
             "2026-03-01T24:00:00", "01/03/2026 10:00", " 2026-03-01T10:00:00", "2026-03-01T10:00:00.1234567"]
    got = [r["timestamp"] for r in _silver(spark, [_event(timestamp=t) for t in texts])]
    assert got[:3] == [dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 3, 1, 10, 0, 0, 500000), dt.datetime(2026, 3, 1, 10, 0, 0, 123000)]
    assert got[3:] == [None] * 7


def test_unknown_station_resets_all_attributes(spark):
    rows = _silver(spark, [_event(station_id=None), _event(station_id=""), _event(station_id="UNKNOWN_STATION"), _event(station_id=" ST1")])
    for r in rows[:3]:
        assert (r["station_id"], r["station_name"], r["station_power_kw"], r["station_lat"], r["station_lon"]) == (
            "UNKNOWN_STATION", "Unknown Station", 0, 0.0, 0.0)
    assert rows[3]["station_id"] == " ST1" and rows[3]["station_power_kw"] == 50


def test_blank_text_rules(spark):
    rows = _silver(spark, [_event(make=" ", vin="", driver_name=None), _event(vin=None, vehicle_id=None, driver_name="", driver_id=None)])
    assert rows[0]["make"] == " " and rows[0]["vin"] == "VIN_UNKNOWN_V1" and rows[0]["driver_name"] == "Unknown Driver D1"
    assert rows[1]["vin"] is None and rows[1]["driver_name"] is None


def test_numbers_for_text_fields_are_null(spark):
    (row,) = _silver(spark, [_event(vehicle_id=123, is_charging="true", year=2**40)])
    assert row["vehicle_id"] is None and row["is_charging"] is False and row["year"] == 2020


def test_calendar_of_a_sunday_and_of_null(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 10, 5, 7),), (None,)], "timestamp timestamp")
    rows = calendar_attributes(df).orderBy(F.col("timestamp").asc_nulls_last()).collect()
    assert rows[0]["day_of_week"] == "Sunday" and rows[0]["is_weekend"] is True and rows[0]["second"] == 7
    assert rows[1]["is_weekend"] is False and rows[1]["day_of_week"] is None and rows[1]["date"] is None


def test_rule_families_in_sequence_equal_one_projection(spark, odd):
    from lakeforge.functions import telemetry as tel

    parsed = tel.parse_events(inp.bronze(spark, odd))
    stepwise = tel.fill_nulls(tel.fill_derived(tel.fill_blank(tel.unknown_member(tel.clamp_ranges(parsed)))))
    assert collections.Counter(map(tuple, stepwise.collect())) == collections.Counter(map(tuple, tel.repair(parsed).collect()))
