"""Streaming jobs return the same rows however the input table is stored; only whole JSON texts count."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeforge.functions import json_kinds
from lakeforge.functions.telemetry import parse_event_time, parse_events
from lakeforge.plans import fleet, silver
from lakeforge.sources.topic import append_raw


@pytest.fixture(scope="module")
def in_parts(spark, small, tmp_path_factory) -> str:
    """The telemetry tables as folders of shuffled part files, with two hand-written events added."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("telemetry_feed", "telemetry_manual"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(12).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df) -> Counter:
    return Counter(map(str, df.collect()))


@pytest.mark.parametrize("job", [silver.bronze_ingest, silver.silver_refine, fleet.stream_charging_sessions])
def test_layout_does_not_change_the_result(spark, small, in_parts, job):
    whole = rows(job(spark, small))
    assert whole and whole == rows(job(spark, in_parts))


def test_every_vehicle_has_a_state_in_any_layout(spark, small, in_parts):
    ids = lambda folder: {r.vehicle_id for r in fleet.stream_vehicle_latest_state(spark, folder).select("vehicle_id").collect()}
    assert ids(small) == ids(in_parts)


def test_hand_written_events_reach_bronze(spark, in_parts):
    before = silver.bronze_ingest(spark, in_parts).count()
    append_raw(spark, ['{"vehicle_id": "made-up"}', "{}"], f"{in_parts}/telemetry_manual.parquet")
    assert silver.bronze_ingest(spark, in_parts).count() == before + 2


def test_only_whole_json_texts_parse(spark):
    """Deliberately corrupted texts, made up for the test."""
    good = ['{"vehicle_id":"a"}', ' {"vehicle_id":"a"}\n', '{"vehicle_id":"a","x":[1,{"y":null}]}']
    bad = ['{"vehicle_id":"a"} xyz', '{"vehicle_id":"a"}{"b":1}', '{"vehicle_id":"a"}]', '{"vehicle_id":"a"},1', "", None]
    df = spark.createDataFrame([(t,) for t in good + bad], "raw_json string")
    assert [r.vehicle_id for r in parse_events(df.coalesce(1)).collect()] == ["a"] * 3 + [None] * 6
    assert [r[0] for r in df.coalesce(1).select(json_kinds.object_text(F.col("raw_json"))).collect()] == [True] * 3 + [False] * 6


def test_times_are_exact(spark):
    df = spark.createDataFrame([("2026-03-01T00:00:00\n",), ("2026-03-01T00:00:00",)], "t string").coalesce(1)
    got = df.select(parse_event_time(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in got] == [False, True]
