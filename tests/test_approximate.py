"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq
import pytest

import event_model as M
from lakeforge.plans import fleet


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_approx_daily_active_within_five_percent(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    exact = {r["event_date"]: r for r in fleet.daily_active_counts(spark, folder).collect()}
    approx = {r["event_date"]: r for r in fleet.approx_daily_active(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for day, e in exact.items():
        a = approx[day]
        assert a["readings"] == e["readings"]
        for c in ("vehicles", "drivers", "stations"):
            assert abs(a[c] - e[c]) <= 0.05 * e[c], (day, c, a[c], e[c])


def test_lag_percentiles_within_rank_tolerance(spark, small):
    feed = pq.read_table(f"{small}/telemetry_feed.parquet", columns=["value", "timestamp"]).to_pylist()
    lags = collections.defaultdict(list)
    for r in feed:
        ts = M.parse(r["value"].decode())["timestamp"]
        if ts is not None:
            arrival = r["timestamp"].replace(tzinfo=None)
            lags[ts.date()].append((arrival - ts).total_seconds())
    got = {r["event_date"]: r for r in fleet.ingestion_lag_percentiles(spark, small).collect()}
    assert got.keys() == lags.keys()
    for day, values in lags.items():
        values.sort()
        n = len(values)
        row = got[day]
        assert row["records"] == n
        for p, col in ((0.5, "p50_seconds"), (0.95, "p95_seconds"), (0.99, "p99_seconds")):
            answer = row[col]
            below = sum(v < answer for v in values)
            at_or_below = sum(v <= answer for v in values)
            target = p * n
            assert below - 0.01 * n - 1 <= target <= at_or_below + 0.01 * n + 1, (day, p)
