"""A plain-Python statement of the event parsing and repair rules, used as a brute-force check."""

from __future__ import annotations

import json
import re
from datetime import datetime

FIELDS = [
    ("vehicle_id", "string"), ("vin", "string"), ("make", "string"), ("model", "string"),
    ("year", "int"), ("battery_kwh", "int"), ("odo_km", "double"), ("driver_id", "string"),
    ("driver_name", "string"), ("station_id", "string"), ("station_name", "string"),
    ("station_power_kw", "int"), ("station_lat", "double"), ("station_lon", "double"),
    ("timestamp", "timestamp"), ("speed_kmh", "double"), ("soc", "int"), ("power_kw", "double"),
    ("distance_delta_km", "double"), ("is_charging", "boolean"),
]
TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?Z?$")


def _reject_constant(name):
    raise ValueError(name)


def load_object(text):
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _time(text):
    m = TIME.match(text) if isinstance(text, str) and text.isascii() else None
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "").ljust(6, "0")))
    except ValueError:
        return None


def _value(v, kind):
    if kind == "string":
        return v if isinstance(v, str) else None
    if kind == "int":
        return v if type(v) is int and -(2**31) <= v < 2**31 else None
    if kind == "double":
        return float(v) if type(v) in (int, float) else None
    if kind == "boolean":
        return v if isinstance(v, bool) else None
    return _time(v)


def parse(text):
    obj = load_object(text) or {}
    return {name: _value(obj.get(name), kind) for name, kind in FIELDS}


def _blank(v):
    return v is None or v == ""


def repair(r):
    r = dict(r)
    soc = r["soc"]
    r["soc"] = 50 if soc is None else (100 if soc > 100 else soc)
    for c in ("odo_km", "speed_kmh"):
        r[c] = 0.0 if r[c] is None or r[c] < 0 else r[c]
    for c in ("power_kw", "distance_delta_km"):
        r[c] = 0.0 if r[c] is None else r[c]
    r["year"] = 2020 if r["year"] is None else r["year"]
    r["battery_kwh"] = 50 if r["battery_kwh"] is None else r["battery_kwh"]
    r["is_charging"] = False if r["is_charging"] is None else r["is_charging"]
    if _blank(r["station_id"]):
        r["station_id"] = "UNKNOWN_STATION"
    if r["station_id"] == "UNKNOWN_STATION":
        r.update(station_name="Unknown Station", station_power_kw=0, station_lat=0.0, station_lon=0.0)
    else:
        if _blank(r["station_name"]):
            r["station_name"] = "Unknown Station"
        for c, d in (("station_power_kw", 0), ("station_lat", 0.0), ("station_lon", 0.0)):
            r[c] = d if r[c] is None else r[c]
    if _blank(r["vin"]):
        r["vin"] = None if r["vehicle_id"] is None else "VIN_UNKNOWN_" + r["vehicle_id"]
    if _blank(r["make"]):
        r["make"] = "Unknown Make"
    if _blank(r["model"]):
        r["model"] = "Unknown Model"
    if _blank(r["driver_name"]):
        r["driver_name"] = None if r["driver_id"] is None else "Unknown Driver " + r["driver_id"]
    return r
