"""Type-2 driver history: the transitions of one load and the day-by-day replay."""

from __future__ import annotations

import datetime as dt


from lakeforge.functions.keys import change_hash
from lakeforge.operators import scd2
from lakeforge.plans import gold
from lakeforge.plans import inputs as inp
from lakeforge.session import new_run_dir

DIM_SCHEMA = "driver_id string, driver_name string, effective_from timestamp, _hash string, surrogate_key bigint, effective_to timestamp, is_current boolean"
T0 = dt.datetime(2026, 2, 15)


def _dim(spark, rows):
    return spark.createDataFrame([(i, n, f, None, k, t, c) for i, n, f, k, t, c in rows], DIM_SCHEMA)


def _members(spark, rows):
    return spark.createDataFrame(rows, "driver_id string, driver_name string").withColumn("_hash", change_hash("driver_name"))


def test_one_load_transitions(spark):
    # Made-up driver versions and incoming names, one per transition.
    dim = _dim(spark, [
        ("same", "Ann", T0, 1, None, True),
        ("changed", "Bob", T0, 2, None, True),
        ("absent", "Cid", T0, 3, None, True),
        ("reverts", "Eve", T0, 4, dt.datetime(2026, 2, 20), False),
        ("reverts", "Eva", dt.datetime(2026, 2, 20), 5, None, True),
        (None, None, T0, 6, None, True),
    ])
    incoming = _members(spark, [("same", "Ann"), ("changed", "Rob"), ("new", "Dan"), ("reverts", "Eve"), (None, "NA")])
    out = scd2.scd2_apply(dim, incoming, "2026-03-31 00:00:00").collect()
    by_id = {}
    for r in out:
        by_id.setdefault(r["driver_id"], []).append(r)
    assert len(by_id["same"]) == 1 and by_id["same"][0]["is_current"]
    changed = sorted(by_id["changed"], key=lambda r: r["effective_from"])
    assert [r["driver_name"] for r in changed] == ["Bob", "Rob"]
    assert changed[0]["is_current"] is False and changed[0]["effective_to"] == dt.datetime(2026, 3, 31)
    assert changed[1]["is_current"] and changed[1]["effective_to"] is None
    assert len(by_id["absent"]) == 1 and by_id["absent"][0]["is_current"]
    assert len(by_id["new"]) == 1 and by_id["new"][0]["effective_from"] == dt.datetime(2026, 3, 31)
    reverts = sorted(by_id["reverts"], key=lambda r: r["effective_from"])
    assert [r["driver_name"] for r in reverts] == ["Eve", "Eva", "Eve"] and [r["is_current"] for r in reverts] == [False, False, True]
    assert len(by_id[None]) == 1 and by_id[None][0]["is_current"]
    keys = [r["surrogate_key"] for r in out]
    assert len(keys) == len(set(keys))
    assert all(r["_hash"] is not None for r in out)


def _silver_rows(spark, rows):
    schema = "driver_id string, driver_name string, timestamp timestamp"
    return spark.createDataFrame(rows, schema)


def test_name_changing_and_back_gives_three_versions(spark):
    silver = _silver_rows(spark, [
        ("d", "A", dt.datetime(2026, 3, 1, 9)),
        ("d", "B", dt.datetime(2026, 3, 2, 9)),
        ("d", "B", dt.datetime(2026, 3, 3, 9)),
        ("d", "A", dt.datetime(2026, 3, 4, 9)),
        ("d", None, None),
    ])
    empty = _dim(spark, [])
    out = new_run_dir(spark, "test-replay")
    got = gold.replay_driver_days(spark, empty, silver, out, "2026-03-01", "2026-03-30").orderBy("effective_from").collect()
    assert [r["driver_name"] for r in got] == ["A", "B", "A"]
    assert [r["is_current"] for r in got] == [False, False, True]
    assert [r["effective_from"].day for r in got] == [2, 3, 5]
    assert [r["effective_to"] and r["effective_to"].day for r in got] == [3, 5, None]
    assert len({r["surrogate_key"] for r in got}) == 3
    closed = scd2.replay_closed_form(empty, scd2.daily_members(silver, "2026-03-01", "2026-03-30")).orderBy("effective_from").collect()
    assert [tuple(r) for r in closed] == [tuple(r) for r in got]


def test_daily_replay_equals_its_closed_form(spark, odd, small):
    for folder in (small, odd):
        versions = inp.table(spark, folder, inp.DRIVER_VERSIONS).select("driver_id", "driver_name", "effective_from", "_hash", "surrogate_key", "effective_to", "is_current")
        silver = inp.silver(spark, folder)
        out = new_run_dir(spark, "test-replay")
        iterative = gold.replay_driver_days(spark, versions, silver, out, "2026-03-01", "2026-03-30")
        closed = scd2.replay_closed_form(versions, scd2.daily_members(silver, "2026-03-01", "2026-03-30"))
        rows = lambda df: sorted(map(tuple, df.drop("surrogate_key").collect()), key=str)
        assert rows(iterative) == rows(closed)
        added = closed.join(versions.select("surrogate_key"), "surrogate_key", "left_anti").select("surrogate_key")
        assert added.count() == added.distinct().count() == closed.count() - versions.count()
        old_keys = {r[0] for r in versions.select("surrogate_key").collect()}
        new_keys = [r[0] for r in iterative.join(versions.select("surrogate_key"), "surrogate_key", "left_anti").select("surrogate_key").collect()]
        assert len(new_keys) == len(set(new_keys)) and not (set(new_keys) & old_keys)


def test_initial_load_is_written_only_once(spark, small):
    silver = inp.silver(spark, small)
    path = f"{new_run_dir(spark, 'test-init')}/dim_driver"
    first = gold.load_driver_dimension(spark, silver, path, "2026-03-31 00:00:00").collect()
    again = gold.load_driver_dimension(spark, silver.limit(0), path, "2026-04-30 00:00:00").collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)
    assert all(r["is_current"] and r["effective_to"] is None for r in first)
    assert len({r["driver_id"] for r in first}) == len(first)


def _sha(name):
    import hashlib

    return hashlib.sha256(("NA" if name is None else name).encode()).hexdigest()


def _load(dim, members, as_of):
    """One incremental load, stated row by row: expire changed current versions, add new ones."""
    out = []
    for v in dim:
        v = dict(v, _hash=_sha(v["driver_name"]))
        m = members.get(v["driver_id"], ...)
        if v["is_current"] and m is not ... and _sha(m) != v["_hash"]:
            v.update(is_current=False, effective_to=as_of)
        out.append(v)
    for driver, name in members.items():
        if not any(v["is_current"] and v["driver_id"] == driver and v["_hash"] == _sha(name) for v in dim_current(dim)):
            out.append(dict(driver_id=driver, driver_name=name, effective_from=as_of, _hash=_sha(name), surrogate_key=None,
                            effective_to=None, is_current=True))
    return out


def dim_current(dim):
    return [dict(v, _hash=_sha(v["driver_name"])) for v in dim if v["is_current"]]


def test_daily_replay_matches_sequential_model(spark, small, odd):
    import event_model as M
    import pyarrow.parquet as pq

    for folder in (small, odd):
        dim = pq.read_table(f"{folder}/driver_versions.parquet").to_pylist()
        for v in dim:
            for c in ("effective_from", "effective_to"):
                if v[c] is not None:
                    v[c] = v[c].replace(tzinfo=None)
        texts = [x.decode() for x in pq.read_table(f"{folder}/telemetry_feed.parquet", columns=["value"]).column("value").to_pylist()]
        texts += pq.read_table(f"{folder}/telemetry_manual.parquet", columns=["raw_json"]).column("raw_json").to_pylist()
        rows = [M.repair(M.parse(t)) for t in texts]
        day = dt.date(2026, 3, 1)
        while day <= dt.date(2026, 3, 30):
            latest = {}
            for r in rows:
                if r["timestamp"] is not None and r["timestamp"].date() == day:
                    key = (r["timestamp"], r["driver_name"] is not None, r["driver_name"] or "")
                    if r["driver_id"] not in latest or key > latest[r["driver_id"]][0]:
                        latest[r["driver_id"]] = (key, r["driver_name"])
            dim = _load(dim, {k: v[1] for k, v in latest.items()}, dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))
            day += dt.timedelta(days=1)
        cols = ["driver_id", "driver_name", "effective_from", "_hash", "effective_to", "is_current"]
        want = sorted((tuple(v[c] for c in cols) for v in dim), key=str)
        got_df = gold.dim_driver_daily_replay(spark, folder)
        got = sorted((tuple(r[c] for c in cols) for r in got_df.collect()), key=str)
        assert got == want


def _model_inputs(folder):
    import event_model as M
    import pyarrow.parquet as pq

    dim = pq.read_table(f"{folder}/driver_versions.parquet").to_pylist()
    for v in dim:
        for c in ("effective_from", "effective_to"):
            if v[c] is not None:
                v[c] = v[c].replace(tzinfo=None)
    texts = [x.decode() for x in pq.read_table(f"{folder}/telemetry_feed.parquet", columns=["value"]).column("value").to_pylist()]
    texts += pq.read_table(f"{folder}/telemetry_manual.parquet", columns=["raw_json"]).column("raw_json").to_pylist()
    return dim, [M.repair(M.parse(t)) for t in texts]


def _latest_names(rows):
    latest = {}
    for r in rows:
        key = (r["timestamp"] is not None, r["timestamp"] or dt.datetime.min, r["driver_name"] is not None, r["driver_name"] or "")
        if r["driver_id"] not in latest or key > latest[r["driver_id"]][0]:
            latest[r["driver_id"]] = (key, r["driver_name"])
    return {k: v[1] for k, v in latest.items()}


COLS = ["driver_id", "driver_name", "effective_from", "_hash", "effective_to", "is_current"]


def test_incremental_load_matches_model(spark, small, odd):
    for folder in (small, odd):
        dim, rows = _model_inputs(folder)
        want = _load(dim, _latest_names(rows), dt.datetime(2026, 3, 31))
        got = gold.dim_driver_incremental(spark, folder).collect()
        assert sorted((tuple(r[c] for c in COLS) for r in got), key=str) == sorted((tuple(v[c] for c in COLS) for v in want), key=str)
        old = {v["surrogate_key"] for v in dim}
        assert {r["surrogate_key"] for r in got if r["effective_from"] != dt.datetime(2026, 3, 31)} <= old


def test_names_as_of_match_model(spark, small):
    dim, rows = _model_inputs(small)
    day = dt.date(2026, 3, 1)
    while day <= dt.date(2026, 3, 30):
        names = _latest_names([r for r in rows if r["timestamp"] is not None and r["timestamp"].date() == day])
        dim = _load(dim, names, dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))
        day += dt.timedelta(days=1)
    readings = {(r["timestamp"], r["station_id"], r["driver_id"], r["vehicle_id"]) for r in rows
                if r["driver_id"] is not None and r["timestamp"] is not None}
    want = []
    for ts, station, driver, vehicle in readings:
        started = [v for v in dim if v["driver_id"] == driver and v["effective_from"] <= ts]
        valid = [v for v in started if v["effective_to"] is None or v["effective_to"] > ts]
        if len(valid) == 1:
            name = valid[0]["driver_name"]
        elif started:
            best = max(started, key=lambda v: (v["effective_from"], v["driver_name"] is not None, v["driver_name"] or ""))
            name = best["driver_name"]
        else:
            name = None
        want.append((vehicle, driver, station, ts, name))
    got = [tuple(r) for r in gold.readings_driver_asof(spark, small).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
