"""Document jobs: edge cases from hand-built rows and brute-force checks over the tables."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import store_model as SM
from lakeforge.functions.text_leaves import normalise, normalise_text
from lakeforge.functions import json_kinds
from lakeforge.operators import forms, search, store
from lakeforge.plans import documents as jobs
from lakeforge.session import new_run_dir
from lakeforge.sources.documents import export_matches


def _docs(spark, docs):
    return spark.createDataFrame([(f"k{i}", d) for i, d in enumerate(docs)], "code string, doc string")


def test_search_tests_kinds_and_matches_literally(spark):
    docs = [
        {"decode_template": [{"field_value": "x12"}]},
        {"decode_template": [{"field_value": 123}]},
        {"decode_template": {"field_value": "12"}},
        {"decode_template": [{"sections": [{"field_value": "12"}]}]},
        {"template": [{"field_value": "12"}]},
        {"decode_template": ["12", {"field_value": ["12"]}, {"field_value": "a12", "x": 1}]},
    ]
    # Made-up documents, one of them deliberately not JSON.
    df = _docs(spark, [json.dumps(d) for d in docs] + ["not json"])
    assert sorted(r["code"] for r in search.search_documents(df, "12").collect()) == ["k0", "k5"]
    dots = _docs(spark, [json.dumps({"decode_template": [{"field_value": v}]}) for v in ("abc", "A.C", "xa.cx")])
    assert [r["code"] for r in search.search_documents(dots, "a.c").collect()] == ["k2"]
    two = _docs(spark, [json.dumps(d) for d in docs])
    hits = two.where(search.two_level_match(F.col("doc"), "12")).collect()
    assert [r["code"] for r in hits] == ["k3"]


def test_text_leaf_form():
    src = '{"a":1,"b":null,"c":[true,false,null,{"d":2}],"e":1.5,"f":2.0,"g":[],"h":{}}'
    out = json.loads(normalise_text(src))
    assert out == {"a": "1", "c": ["1", "", "null", {"d": "2"}], "e": "1.5", "f": "2", "g": [], "h": {}}
    assert normalise_text(normalise_text(src)) == normalise_text(src)
    assert normalise_text("[1, 2]") == "[1, 2]" and normalise_text("oops") == "oops"
    assert json.loads(normalise_text('{"a": 1e20, "b": 1e-7, "c": 2.50}')) == {"a": "1" + "0" * 20, "b": "0.0000001", "c": "2.5"}
    assert normalise_text('{"d":NaN}') == '{"d":NaN}'


def test_text_leaf_udf_matches_helper(spark, small):
    rows = spark.read.parquet(f"{small}/form_store.parquet").select("code", "doc", normalise(F.col("doc")).alias("n")).collect()
    assert all(r["n"] == normalise_text(r["doc"]) for r in rows)
    for r in rows:
        doc = SM.obj(r["doc"])
        if doc is not None:
            assert json.loads(r["n"]) == {k: SM.leaf_text(v) for k, v in doc.items() if v is not None}


def _store_and_requests(folder):
    s = pq.read_table(f"{folder}/form_store.parquet").to_pylist()
    r = pq.read_table(f"{folder}/form_requests.parquet").to_pylist()
    return {x["code"]: x["doc"] for x in s}, r


def _as_json(doc):
    v = SM.obj(doc)
    return v if v is not None else doc


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_request_batch_equals_one_at_a_time(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    before, reqs = _store_and_requests(folder)
    want_docs, want_outcomes = SM.apply_in_order(before, reqs)
    got = {r["code"]: _as_json(r["doc"]) for r in jobs.apply_form_requests(spark, folder).collect()}
    assert got == want_docs
    outcomes = sorted(tuple(r) for r in jobs.request_outcome_audit(spark, folder).collect())
    assert outcomes == sorted(want_outcomes)
    diff = {r["code"]: r["change"] for r in jobs.store_snapshot_diff(spark, folder).collect()}
    want_diff = {}
    for code in set(before) | set(want_docs):
        if code not in before:
            want_diff[code] = "added"
        elif code not in want_docs:
            want_diff[code] = "removed"
        elif _as_json(before[code]) != want_docs[code]:
            want_diff[code] = "changed"
    assert diff == want_diff


def test_put_patch_get_delete_single_kinds(spark):
    s = spark.createDataFrame([("a", '{"x": 1, "y": "old"}'), ("b", '{"x": 2}')], "code string, doc string")
    schema = "request_id bigint, requested_at timestamp, action string, code string, payload string"
    import datetime as dt

    t = dt.datetime(2026, 3, 1)
    # Made-up commands; request 6 carries a deliberately invalid payload.
    reqs = spark.createDataFrame([
        (1, t, "put", "a", '{"z": 3}'),
        (2, t, "patch", "b", '{"y": "new", "code_synchronisations": "no"}'),
        (3, t, "patch", "c", '{"w": 1.5}'),
        (4, t, "get", "zz", None),
        (5, t, "delete", "zz", None),
        (6, t, "put", "a", "not json"),
    ], schema)
    put = {r["code"]: json.loads(r["doc"]) for r in store.put_documents(s, store.requests_of(reqs, "put")).collect()}
    assert put == {"a": {"z": 3}, "b": {"x": 2}}
    patched = {r["code"]: json.loads(r["doc"]) for r in store.patch_documents(s, store.requests_of(reqs, "patch")).collect()}
    assert patched == {"a": {"x": 1, "y": "old"}, "b": {"x": 2, "y": "new"}, "c": {"w": 1.5}}
    assert store.get_documents(s, store.requests_of(reqs, "get")).count() == 0
    assert store.delete_documents(s, store.requests_of(reqs, "delete")).count() == 2


def test_no_matches_writes_nothing(spark):
    import os

    out = f"{new_run_dir(spark, 'test-export')}/matches"
    empty = _docs(spark, ['{"decode_template": []}'])
    assert export_matches(search.search_documents(empty, "zzz"), out) is False
    assert not os.path.exists(out)


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_listing_jobs_match_brute_force(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    listing = pq.read_table(f"{folder}/form_listing.parquet").to_pylist()
    elements = {}
    for resp in listing:
        arr = SM.listed(resp["body"])
        for i, e in enumerate(arr or []):
            elements[(resp["response_id"], i)] = e
    got = {(r["response_id"], r["position"]): json.loads(r["form"]) for r in jobs.listing_unwrap(spark, folder).collect()}
    assert got == elements
    valid = {k for k, e in elements.items() if isinstance(e, dict) and SM.truthy(e.get("id"), "id" in e)
             and SM.truthy(e.get("code_synchronisations"), "code_synchronisations" in e)}
    assert {(r["response_id"], r["position"]) for r in jobs.valid_forms(spark, folder).collect()} == valid
    rejected = {(r["response_id"], r["position"]) for r in jobs.rejected_forms(spark, folder).collect()}
    assert rejected == set(elements) - valid

    def two_level(e):
        items = e.get("decode_template") if isinstance(e, dict) else None
        return isinstance(items, list) and any(
            isinstance(i, dict) and isinstance(i.get("sections"), list)
            and any(isinstance(f, dict) and isinstance(f.get("field_value"), str) and jobs.SEARCH_TERM in f["field_value"] for f in i["sections"])
            for i in items
        )

    hits = {(r["response_id"], r["position"]) for r in jobs.search_listing_two_level(spark, folder).collect()}
    assert hits == {k for k, e in elements.items() if two_level(e)}


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_sync_matches_brute_force(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    listing = pq.read_table(f"{folder}/form_listing.parquet").to_pylist()
    details = pq.read_table(f"{folder}/form_details.parquet").to_pylist()
    store_rows = {r["code"]: r["doc"] for r in pq.read_table(f"{folder}/form_store.parquet").to_pylist()}
    latest = {}
    for d in details:
        key = (d["fetched_at"], d["body"])
        if d["form_id"] not in latest or key > latest[d["form_id"]][0]:
            latest[d["form_id"]] = (key, d["body"])
    written = {}
    order = []
    for resp in listing:
        for i, e in enumerate(SM.listed(resp["body"]) or []):
            if isinstance(e, dict) and SM.truthy(e.get("id"), "id" in e) and SM.truthy(e.get("code_synchronisations"), "code_synchronisations" in e):
                order.append(((resp["fetched_at"], resp["response_id"], i), e))
    for _, e in sorted(order, key=lambda x: x[0]):
        code = e["code_synchronisations"]
        code = code if isinstance(code, str) else ("1" if code is True else str(code))
        fid = e["id"] if isinstance(e["id"], int) and not isinstance(e["id"], bool) else (int(e["id"]) if isinstance(e["id"], str) and e["id"].isdigit() else None)
        tpl = []
        if fid in latest:
            body = SM.obj(latest[fid][1])
            if body is not None and isinstance(body.get("myform"), dict) and body["myform"].get("decode_template") is not None:
                tpl = body["myform"]["decode_template"]
        item = dict(e)
        item["template"] = tpl
        written[code] = {k: SM.leaf_text(v) for k, v in item.items() if v is not None}
    want = {k: _as_json(v) for k, v in store_rows.items()}
    want.update(written)
    got = {r["code"]: _as_json(r["doc"]) for r in jobs.form_sync(spark, folder).collect()}
    assert got == want


def test_number_codes_are_decimal_text(spark):
    codes = {"12": "12", "12.0": "12", "1e3": "1000", "12.5": "12.5", "12345678901234567890": "12345678901234567890"}
    rows = spark.createDataFrame([(c, f'{{"id": 1, "code_synchronisations": {c}}}') for c in codes], "source string, form string")
    found = forms.valid_forms(rows.withColumn("form_v", json_kinds.parse(F.col("form"))))
    assert {r["source"]: r["code"] for r in found.select("source", "code").collect()} == codes
