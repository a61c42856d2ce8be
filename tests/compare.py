"""Compare a Spark result with a DuckDB result as multisets of rows.

Text holding a JSON object or array compares as JSON: key order, white space and
number spelling do not matter.
"""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math

import json

import duckdb

TABLES = [
    "telemetry_feed", "telemetry_manual", "driver_versions", "form_listing",
    "form_details", "form_store", "form_requests", "serving_columns",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _json_value(text: str):
    """JSON text as a hashable canonical value, or None when it is not an object or array."""
    if not text or text.lstrip()[:1] not in ("{", "["):
        return None
    try:
        return json.dumps(json.loads(text, parse_int=float), sort_keys=True, ensure_ascii=False)
    except ValueError:
        return None


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, str):
        canonical = _json_value(v)
        return v if canonical is None else ("json", canonical)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, ref_rows, limit: int = 5) -> str:
    a, b = multiset(spark_rows), multiset(ref_rows)
    if a == b:
        return ""
    lines = [f"spark {sum(a.values())} rows, expected {sum(b.values())} rows"]
    lines += [f"  only spark: {r}" for r in list((a - b).elements())[:limit]]
    lines += [f"  only expected: {r}" for r in list((b - a).elements())[:limit]]
    return "\n".join(lines)
