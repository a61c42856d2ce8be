"""Tables replaced by name, the two-run lakehouse job, history repair, raw dumps and drift of the store."""

from __future__ import annotations

import collections
import datetime as dt
import json
import tracemalloc
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from compare import diff
from lakeforge.functions.json_values import json_values
from lakeforge.operators import scd2, store
from lakeforge.plans import documents, gold, inputs
from lakeforge.session import new_run_dir
from lakeforge.sources import tables
from lakeforge.sources.documents import export_matches, scan_documents, write_dump


def test_a_failed_write_leaves_the_old_content(spark):
    run = new_run_dir(spark, "test-replace")
    assert tables.replace_table(spark.range(3), "test_replaced", f"{run}/1").count() == 3
    with pytest.raises(Exception, match="made-up failure"):
        tables.replace_table(spark.range(5).select(F.raise_error(F.lit("made-up failure")).cast("long").alias("id")), "test_replaced", f"{run}/2")
    assert spark.table("test_replaced").count() == 3
    assert tables.replace_table(spark.range(7), "test_replaced", f"{run}/3").count() == spark.table("test_replaced").count() == 7


def test_two_runs_serve_the_second(spark, small):
    got = gold.lakehouse_two_runs(spark, small)
    served = spark.table("lakehouse_fact_charging")
    silver = inputs.silver_arrivals(spark, small)
    assert got.count() == served.count() == silver.select("timestamp", "station_id", "driver_id", "vehicle_id").distinct().count()
    first = {r.driver_id: r.driver_name for r in scd2.incoming_members(silver.where("arrival_minute < '2026-03-16'")).collect()}
    last = {r.driver_id: r.driver_name for r in scd2.incoming_members(silver).collect()}
    since = {d: dt.datetime(2026, 3, 16) if d in first and first[d] == n else dt.datetime(2026, 3, 31) for d, n in last.items()}
    current = spark.table("lakehouse_dim_driver").where("is_current = 1")
    assert {r.driver_id: (r.driver_name, r.effective_from) for r in current.collect()} == {d: (n, since[d]) for d, n in last.items()}
    want = [(r.timestamp, r.vehicle_id, last[r.driver_id], since[r.driver_id]) if r.driver_id is not None else (r.timestamp, r.vehicle_id, None, None)
            for r in silver.select("timestamp", "station_id", "driver_id", "vehicle_id").distinct().collect()]
    assert not diff([tuple(r) for r in got.select("timestamp", "vehicle_id", "driver_name", "driver_since").collect()], want)
    assert got.where("timestamp is not null and day_of_week is distinct from date_format(timestamp, 'EEEE')").isEmpty()
    assert got.where("vehicle_id is not null and make is null or station_name is null").isEmpty()


def repaired_by_hand(rows: list) -> list[tuple]:
    low = lambda text: (text is not None, text or "")
    drivers = collections.defaultdict(dict)
    for r in sorted(rows, key=lambda r: (bool(r.is_current), low(r.driver_name))):
        drivers[r.driver_id][r.effective_from] = r.driver_name
    out = []
    for driver, versions in drivers.items():
        begun = []
        for start in sorted(versions):
            if not begun or (versions[start] or "NA" if versions[start] is None else versions[start]) != ("NA" if begun[-1][1] is None else begun[-1][1]):
                begun.append((start, versions[start]))
        ends = [b[0] for b in begun[1:]] + [None]
        out += [(driver, name, start, end, end is None) for (start, name), end in zip(begun, ends)]
    return out


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_history_repair(spark, scale, request):
    folder = request.getfixturevalue(scale)
    versions = inputs.table(spark, folder, inputs.DRIVER_VERSIONS)
    got = gold.driver_history_repair(spark, folder)
    columns = ["driver_id", "driver_name", "effective_from", "effective_to", "is_current"]
    assert not diff([tuple(r) for r in got.select(columns).collect()], repaired_by_hand(versions.where("effective_from is not null").collect()))
    assert got.select("surrogate_key").distinct().count() == got.count()
    again = scd2.repaired(got)
    assert not diff([tuple(r) for r in again.drop("surrogate_key").collect()], [tuple(r) for r in got.drop("surrogate_key").collect()])


#: Deliberately corrupted and odd records, made up for the test.
RECORDS = [
    '{"code_synchronisations": "a b "}', '{\n "code_synchronisations":\r\n "é", "n": [1,\n2]}\n', '{"code_synchronisations": ""}', '{"code_synchronisations": 5}',
    '{"code_synchronisations": "a"} x', "", "[1]", "null", '{"code_synchronisations": "a b "}', "not json\n\n", '{"x": {"code_synchronisations": "a"}}',
]


def test_dump_is_read_whole(spark, small):
    run = new_run_dir(spark, "test-dump")
    rows = spark.createDataFrame([(r,) for r in RECORDS], "record string").repartition(4)
    write_dump(F.col("record"), rows, f"{run}/dump")
    got = [(r.code, r.doc) for r in scan_documents(spark, f"{run}/dump", f"{run}/rest").collect()]
    assert sorted(got) == sorted([("a b ", RECORDS[0]), ("é", RECORDS[1]), ("a b ", RECORDS[8])])
    rest = [r.doc for r in spark.read.parquet(f"{run}/rest").collect()]
    assert sorted(rest) == sorted(RECORDS[2:8] + RECORDS[9:])
    with pytest.raises(Exception, match="end mark"):
        write_dump(F.lit("a\x1eb"), rows, f"{run}/bad")
    assert documents.scan_document_dump(spark, small).count() > 0
    assert export_matches(spark.createDataFrame([(RECORDS[1],), (RECORDS[0],)], "doc string"), f"{run}/matches")
    assert sorted(json.loads(r.value)["code_synchronisations"] for r in spark.read.text(f"{run}/matches").collect()) == ["a b ", "é"]


def test_drift_compares_by_value(spark):
    stored = [("same", '{"a": 100, "b": [1.0, {"c": -0}]}'), ("text", '{"a": 1, "b": 2, "c": 3}'), ("gone", '{"a": 1}'), ("bad", "[1]")]
    wanted = [("same", '{"b":[1,{"c":0.0}],"a":1e2}'), ("text", '{"a": "1", "b": 2, "d": null}'), ("new", '{"a": 1, "b": 2}'), ("bad", '{"a": 1}')]
    frame = lambda rows: spark.createDataFrame(rows, "code string, doc string")
    got = {r.code: (r.status, r.attributes) for r in store.drift(frame(stored), frame(wanted)).collect()}
    assert got == {"same": ("current", 0), "text": ("outdated", 3), "gone": ("unlisted", 0), "new": ("missing", 2), "bad": ("outdated", 1)}
    changes = {r.code: r.change for r in store.snapshot_diff(frame(stored), frame(wanted)).collect()}
    assert changes == {"text": "changed", "gone": "removed", "new": "added", "bad": "changed"}


def test_documents_are_taken_apart_a_few_at_a_time():
    # Documents made up for the test.
    docs = pa.array(['{"n": %d, "fields": {%s}}' % (i, ", ".join(f'"f{k}": "{i * k}"' for k in range(50))) for i in range(5000)] + [None, "no json"])
    tracemalloc.start()
    got = json_values.func(docs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2_000_000
    assert len(got) == 5002 and got[4321]["value"].as_py().startswith('{"fields":{"f0":"0","f1":"4321",')
    assert [got[i].as_py() for i in (5000, 5001)] == [{"value": None, "attributes": None}, {"value": "no json", "attributes": None}]


def test_drift_report_matches_a_plain_comparison(spark, small):
    """The store against the store after a sync, one document at a time."""
    number = lambda text: ("number", Decimal(text))
    read = lambda rows: {r.code: json.loads(r.doc, parse_int=number, parse_float=number) for r in rows}
    before, after = read(inputs.table(spark, small, inputs.FORM_STORE).collect()), read(documents.form_sync(spark, small).collect())
    got = {r.code: (r.status, r.attributes) for r in documents.sync_drift_report(spark, small).collect()}
    assert got.keys() == before.keys() | after.keys()
    for code, (status, n) in got.items():
        old, new = before.get(code), after[code]
        changed = sum(k not in (old or {}) or k not in new or old[k] != new[k] for k in (old or {}).keys() | new.keys())
        assert n == changed and (status == "missing") == (old is None) and (status == "outdated") == (old is not None and changed > 0)
