"""Jobs parse an event's text once, however many filters and columns mention its fields."""

from __future__ import annotations

import contextlib
import io

import pytest

from lakeforge.functions.telemetry import refine
from lakeforge.operators import analytics, quality, scd2
from lakeforge.plans import inputs
from lakeforge.streaming import aggregates

#: What is computed from Silver rows, by the job it belongs to.
STEPS = {
    "dim_driver_daily_replay": lambda silver: scd2.daily_members(silver, "2026-03-01", "2026-03-30"),
    "vehicle_daily_distance": analytics.vehicle_daily_distance,
    "driver_vehicle_pairs": analytics.driver_vehicle_pairs,
    "latest_vehicle_state": analytics.latest_vehicle_state,
    "station_dim_conflicts": quality.station_conflicts,
    "duplicate_reading_report": quality.duplicate_readings,
    "daily_active_counts": analytics.daily_active_counts,
    "stream_vehicle_latest_state": aggregates.vehicle_latest_state,
}


def _plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain(mode="formatted")
    return text.getvalue()


@pytest.mark.parametrize("name", STEPS)
def test_text_is_parsed_once(spark, name):
    # Events made up for the test: one reading sent twice, with two names of its station.
    event = '{"vehicle_id": "V1", "driver_id": "D1", "station_id": "S1", "station_name": "%s", "timestamp": "2026-03-02T10:00:00"}'
    out = STEPS[name](refine(spark.createDataFrame([(event % "A",), (event % "B",), ("no json",)], "raw_json string")))
    assert _plan(out).count("parseJson") == 1
    assert out.count() == 1


@pytest.mark.parametrize("sequence", [analytics.odometer_regressions, analytics.charging_sessions])
def test_ordered_readings_are_computed_once(spark, sequence):
    # Events made up for the test.
    event = '{"vehicle_id": "V1", "station_id": "S1", "odo_km": %d, "is_charging": true, "timestamp": "2026-03-02T10:0%d:00"}'
    silver = refine(spark.createDataFrame([(event % (9 - i, i),) for i in range(3)], "raw_json string"))
    out = sequence(silver, store=lambda rows: inputs.stored(rows, "readings"))
    assert "parseJson" not in _plan(out)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, sequence(silver).collect())) != []


def test_total_readings_come_from_the_counts_per_vehicle(spark):
    # Events made up for the test.
    event = '{"vehicle_id": "V%d", "timestamp": "2026-03-02T10:00:0%d"}'
    silver = refine(spark.createDataFrame([(event % (i // 3, i),) for i in range(4)], "raw_json string"))
    out = analytics.top_vehicles_by_readings(silver)
    assert [tuple(r) for r in out.collect()] == [(1, "V0", 3, 0.75), (2, "V1", 1, 0.25)]
    assert "ReusedExchange" in _plan(out)
