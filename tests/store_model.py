"""Plain-Python statements of the document rules, used as brute-force checks."""

from __future__ import annotations

import json


def obj(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def apply_in_order(store: dict[str, str], requests: list[dict]):
    """Apply requests one at a time; returns the final store and per-request outcomes."""
    docs = {k: obj(v) if obj(v) is not None else v for k, v in store.items()}
    outcomes = []
    for r in sorted(requests, key=lambda r: (r["requested_at"], r["request_id"])):
        code, action = r["code"], r["action"]
        payload = obj(r["payload"])
        applied = code is not None and (action not in ("put", "patch") or payload is not None)
        before = code is not None and code in docs
        if applied and action == "put":
            docs[code] = payload
        elif applied and action == "patch":
            base = docs.get(code)
            base = dict(base) if isinstance(base, dict) else {}
            base.update({k: v for k, v in payload.items() if k != "code_synchronisations"})
            docs[code] = base
        elif applied and action == "delete":
            docs.pop(code, None)
        after = code is not None and code in docs
        outcomes.append((r["request_id"], action, before, after, applied))
    return docs, outcomes


def truthy(v, present=True):
    if not present or v is None or v is False:
        return False
    if v is True:
        return True
    if isinstance(v, (int, float)):
        return v != 0
    if isinstance(v, str):
        return v not in ("", "0")
    return len(v) > 0


def listed(body):
    try:
        v = json.loads(body)
    except ValueError:
        return None
    if isinstance(v, list):
        return v
    if isinstance(v, dict):
        if isinstance(v.get("data"), list):
            return v["data"]
        if isinstance(v.get("myforms"), list):
            return v["myforms"]
    return None


def leaf_text(value):
    if isinstance(value, dict):
        return {k: leaf_text(v) for k, v in value.items()}
    if isinstance(value, list):
        return [leaf_text(v) for v in value]
    if value is True:
        return "1"
    if value is False:
        return ""
    if value is None:
        return "null"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return str(int(value)) if value.is_integer() else repr(value)
    return value
