"""Streaming jobs: restart without loss or repeats, whatever the batches are."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lakeforge.plans import inputs, silver
from lakeforge.schemas import BRONZE_SCHEMA
from lakeforge.session import new_run_dir
from lakeforge.sources import topic
from lakeforge.streaming import arrivals
from lakeforge.streaming.bronze import run_bronze
from lakeforge.streaming.silver import run_silver


def _write_batches(folder, batches, schema):
    """One Parquet file per batch, with increasing modification times, so each is one micro-batch."""
    os.makedirs(folder, exist_ok=True)
    base = 1_700_000_000
    for i, rows in enumerate(batches):
        path = f"{folder}/part-{i:05d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
        os.utime(path, (base + 10 * i, base + 10 * i))


RAW = pa.schema([("raw_json", pa.string())])


def _event(vehicle, ts, **extra):
    """A made-up telemetry event for the stream tests."""
    e = {"vehicle_id": vehicle, "timestamp": ts, "station_id": "ST1", "is_charging": True, "power_kw": 10.0}
    e.update(extra)
    return {"raw_json": json.dumps(e)}


def test_bronze_resumes_without_loss_or_repeats(spark, small):
    feed = pq.read_table(f"{small}/telemetry_feed.parquet")
    n = feed.num_rows
    run = new_run_dir(spark, "test-bronze")
    src, landing = f"{run}/feed", f"{run}/landing"
    os.makedirs(src)
    os.makedirs(landing)
    pq.write_table(feed.slice(0, n // 2), f"{src}/a.parquet")
    pq.write_table(pq.read_table(f"{small}/telemetry_manual.parquet"), f"{landing}/m.parquet")
    out, chk = f"{run}/bronze", f"{run}/chk"
    run_bronze(topic.read_topic_records(spark, src), topic.read_landing(spark, landing), out, chk)
    first = spark.read.parquet(out).count()
    pq.write_table(feed.slice(n // 2), f"{src}/b.parquet")
    run_bronze(topic.read_topic_records(spark, src), topic.read_landing(spark, landing), out, chk)
    got = collections.Counter(r[0] for r in spark.read.parquet(out).collect())
    want = collections.Counter(v.decode() for v in feed.column("value").to_pylist())
    want.update(pq.read_table(f"{small}/telemetry_manual.parquet").column("raw_json").to_pylist())
    assert first < sum(want.values())
    assert got == want


def test_late_rows_after_a_restart(spark):
    run = new_run_dir(spark, "test-late")
    src = f"{run}/bronze"
    day = "2026-03-01T"
    _write_batches(src, [[_event("V", day + "10:30:00")]], RAW)
    out, chk = f"{run}/silver", f"{run}/chk"
    stream = lambda: spark.readStream.schema(BRONZE_SCHEMA).option("maxFilesPerTrigger", "1").parquet(src)
    run_silver(stream(), out, chk, dedupe=True)
    first = {r["timestamp"] for r in spark.read.parquet(out).collect()}
    path = f"{src}/part-00001.parquet"
    rows = [_event("V", day + t) for t in ("10:30:00", "10:05:00", "10:20:00", "10:20:01")]
    pq.write_table(pa.Table.from_pylist(rows, schema=RAW), path)
    os.utime(path, (1_700_000_100, 1_700_000_100))
    run_silver(stream(), out, chk, dedupe=True)
    after = {r["timestamp"] for r in spark.read.parquet(out).collect()}
    assert first == {dt.datetime(2026, 3, 1, 10, 30)}
    assert after - first == {dt.datetime(2026, 3, 1, 10, 20, 1)}


def _pairs(df):
    return collections.Counter((r["vehicle_id"], r["timestamp"]) for r in df.select("vehicle_id", "timestamp").collect())


def test_first_readings_do_not_depend_on_the_batches(spark, small):
    whole = _pairs(silver.first_readings_table(spark, small, new_run_dir(spark, "test-dedup"), [None]))
    weekly = [f"2026-03-{day:02} 00:00:00" for day in (2, 9, 9, 16, 23)]
    assert max(whole.values()) == 1
    assert whole == _pairs(silver.first_readings_table(spark, small, new_run_dir(spark, "test-dedup"), weekly, [None]))


def test_a_batch_that_fails_at_any_point_is_stored_once(spark, small, monkeypatch):
    """The second batch fails after each of its writes in turn, and is repeated from the same checkpoint."""
    parts = ["2026-03-12 00:00:00", "2026-03-20 00:00:00", None]
    whole = _pairs(silver.first_readings_table(spark, small, new_run_dir(spark, "test-fail"), parts))
    run = new_run_dir(spark, "test-fail")
    write = arrivals.store_first_readings(f"{run}/silver", f"{run}/progress")

    def failing(name):
        original = getattr(arrivals, name)

        def step(*args, **settings):
            original(*args, **settings)
            raise RuntimeError("made-up failure")

        return step

    for i, _ in enumerate(inputs.arrivals_until(spark, small, parts, f"{run}/bronze")):
        for name in ("append_missing", "note_latest") if i == 1 else ():
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(arrivals, name, failing(name))
                arrivals.run_arrivals(spark, f"{run}/bronze", f"{run}/chk", write)
        arrivals.run_arrivals(spark, f"{run}/bronze", f"{run}/chk", write)
    assert _pairs(spark.read.parquet(f"{run}/silver")) == whole


def test_late_readings_are_restored_once(spark, small):
    run = new_run_dir(spark, "test-backfill")
    before = silver.first_readings_table(spark, small, run, [None]).count()
    readings = inputs.silver_arrivals(spark, small)
    first = silver.restore_late_readings(readings, f"{run}/silver")
    added = first.where("restored").count()
    assert added > 0 and first.count() == before + added == readings.select("vehicle_id", "timestamp").distinct().count()
    assert silver.restore_late_readings(readings, f"{run}/silver").count() == before + added
