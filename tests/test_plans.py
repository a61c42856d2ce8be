"""Plan shape: no cartesian products, no row-at-a-time Python, windows partitioned except where bounded."""

from __future__ import annotations

import contextlib
import io

import pytest

from queries_by_name import job

# Queries whose plans may hold an unpartitioned window: over one row per
# arrival minute (the watermark replay) or over an already capped top-k.
BOUNDED_GLOBAL_WINDOWS = {
    "silver_refine_dedup", "silver_restart_resume", "late_event_report", "stream_station_power_windows",
    "top_vehicles_by_readings", "top_matches",
}
# Queries that run the text-leaf codec (an Arrow-batched pandas UDF).
ARROW_UDF = {"normalise_documents", "form_sync"}

QUERIES = [
    "parse_events", "silver_refine_dedup", "late_event_report", "duplicate_reading_report", "dim_vehicle",
    "driver_new_or_changed", "orphan_driver_readings", "readings_driver_asof", "charging_sessions",
    "odometer_regressions", "top_vehicles_by_readings", "station_hourly_load", "stream_station_power_windows",
    "search_store_one_level", "top_matches", "batch_term_search", "attach_templates", "normalise_documents",
    "patch_documents", "store_snapshot_diff", "request_outcome_audit",
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_filters_reach_the_scan(spark, small):
    plan = _plan(job("current_driver_keys")(spark, small))
    assert "PushedFilters: [IsNotNull(is_current), EqualTo(is_current,true)]" in plan
    assert "ReadSchema: struct<driver_id:string,surrogate_key:bigint,is_current:boolean>" in plan
