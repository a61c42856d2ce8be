"""Properties: the text-leaf rewrite is idempotent, results do not depend on partitioning,
and as-of name lookups pick the documented version."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from lakeforge.functions.text_leaves import normalise_text
from lakeforge.operators import scd2, star
from lakeforge.plans import inputs as inp

JSON = st.recursive(
    st.none() | st.booleans() | st.integers(-10**12, 10**12) | st.floats(allow_nan=False, allow_infinity=False) | st.text(max_size=8),
    lambda inner: st.lists(inner, max_size=4) | st.dictionaries(st.text(max_size=5), inner, max_size=4),
    max_leaves=20,
)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.text(max_size=5), JSON, max_size=5))
def test_text_leaf_rewrite_is_idempotent(doc):
    once = normalise_text(json.dumps(doc))
    assert normalise_text(once) == once
    out = json.loads(once)
    assert set(out) == {k for k, v in doc.items() if v is not None}


def test_results_do_not_depend_on_partitioning(spark, odd):
    silver = inp.silver(spark, odd)
    results = []
    for parts in (1, 7):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        results.append(sorted(map(tuple, star.dim_vehicle(silver.repartition(parts)).collect()), key=str))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_name_as_of_rules(spark):
    d = dt.datetime
    versions = spark.createDataFrame(
        [
            ("D", "A", d(2026, 3, 1), d(2026, 3, 5, 0, 0, 10)),
            ("D", "B", d(2026, 3, 5), None),
            ("E", "X", d(2026, 3, 1), d(2026, 3, 2)),
        ],
        "driver_id string, driver_name string, effective_from timestamp, effective_to timestamp",
    )
    readings = spark.createDataFrame(
        [
            ("D", d(2026, 2, 28)),
            ("D", d(2026, 3, 3)),
            ("D", d(2026, 3, 5, 0, 0, 5)),
            ("D", d(2026, 3, 9)),
            ("E", d(2026, 3, 4)),
            ("Z", d(2026, 3, 4)),
        ],
        "driver_id string, timestamp timestamp",
    )
    got = {(r["driver_id"], r["timestamp"]): r["driver_name"] for r in scd2.name_as_of(readings, scd2.version_histories(versions)).collect()}
    assert got == {
        ("D", d(2026, 2, 28)): None,
        ("D", d(2026, 3, 3)): "A",
        ("D", d(2026, 3, 5, 0, 0, 5)): "B",
        ("D", d(2026, 3, 9)): "B",
        ("E", d(2026, 3, 4)): "X",
        ("Z", d(2026, 3, 4)): None,
    }
