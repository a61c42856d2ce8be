"""Parsing and repair of telemetry events (Bronze text to Silver rows).

The same expressions serve the batch and the streaming Silver job: each
function maps a DataFrame to a DataFrame with no action and no shuffle, so
the whole chain runs in the tasks that scan the events.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.functions import json_kinds as J
from lakeforge.schemas import TELEMETRY_FIELDS, spark_type

# Event time text: date, 'T' or one space, time, optional 1-6 fraction digits, optional Z.
EVENT_TIME_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]{1,6}))?Z?\z"

UNKNOWN_STATION = "UNKNOWN_STATION"


def parse_event_time(text: Column) -> Column:
    """ISO-like UTC text to a timestamp; anything else, or an impossible instant, is NULL.

    The shape is checked by one regular expression; the cast then rejects
    impossible dates and times and reads an optional trailing Z as UTC.
    """
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp"))


def _typed(v: Column, t: Column, kind: str) -> Column:
    """Value ``v`` (a variant) whose variant type is ``t``, when its JSON kind fits ``kind``."""
    if kind == "string":
        return F.when(t == "STRING", F.variant_get(v, "$", "string"))
    if kind == "int":
        return F.when(t == "BIGINT", F.try_variant_get(v, "$", "int"))
    if kind == "double":
        number = (t == "BIGINT") | (t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL")
        return F.when(number, F.try_variant_get(v, "$", "double"))
    if kind == "boolean":
        return F.when(t == "BOOLEAN", F.variant_get(v, "$", "boolean"))
    if kind == "timestamp":
        return parse_event_time(F.when(t == "STRING", F.variant_get(v, "$", "string")))
    raise ValueError(kind)


def parse_events(
    df: DataFrame,
    column: str = "raw_json",
    fields: list[tuple[str, str]] = TELEMETRY_FIELDS,
    keep: list[str] | None = None,
) -> DataFrame:
    """Parse event text into typed columns, one output row per input row.

    A field takes its value only when its JSON kind fits the declared type;
    absent, null or mistyped values (a quoted number, a fraction for an
    integer, the text "true") are NULL.  Text that is not a JSON object gives
    a row of NULLs.  Unknown fields are ignored.  ``keep`` lists input
    columns carried through unchanged (for example an arrival time).

    The text is parsed once; each field's value and variant type are
    projected once and then converted, so no field is looked up twice.  The
    parsed value passes through ``explode`` as a list of one: Spark would
    otherwise move later filters on the fields below the parsing, and parse
    the text again for every mention of a field.
    """
    keep = keep or []
    read = df.select(*keep, J.listed(F.col(column)).alias("_l")).select(*keep, J.listed_value(F.col("_l")).alias("_v"))
    parsed = read.select(*keep, F.explode(F.array("_v")).alias("_v"))
    values = parsed.select(
        *keep, *[J.field(F.col("_v"), name).alias(f"_f{i}") for i, (name, _) in enumerate(fields)]
    )
    typed = values.select(
        *keep, *[F.col(f"_f{i}") for i in range(len(fields))],
        *[F.schema_of_variant(F.col(f"_f{i}")).alias(f"_t{i}") for i in range(len(fields))],
    )
    return typed.select(
        *keep,
        *[
            _typed(F.col(f"_f{i}"), F.col(f"_t{i}"), kind).cast(spark_type(kind)).alias(name)
            for i, (name, kind) in enumerate(fields)
        ],
    )


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


@dataclass(frozen=True)
class RepairRules:
    """Fixed Silver repair rules; the defaults are the telemetry preset."""

    soc_max: int = 100
    soc_default: int = 50
    floor_zero: tuple[str, ...] = ("odo_km", "speed_kmh")
    zero_default: tuple[str, ...] = ("power_kw", "distance_delta_km")
    year_default: int = 2020
    battery_default: int = 50
    unknown_station: str = UNKNOWN_STATION
    unknown_station_name: str = "Unknown Station"
    make_default: str = "Unknown Make"
    model_default: str = "Unknown Model"
    vin_prefix: str = "VIN_UNKNOWN_"
    driver_prefix: str = "Unknown Driver "


TELEMETRY_RULES = RepairRules()


def clamp_columns(r: RepairRules = TELEMETRY_RULES) -> dict[str, Column]:
    """Caps ``soc`` at its maximum (NULL to its default) and floors odometer and speed at 0.

    ``when``/``otherwise`` is used rather than ``least``/``greatest``: those
    skip NULL, which would turn a missing charge into the cap.
    """
    c = F.col
    out = {
        "soc": F.when(c("soc").isNull(), F.lit(r.soc_default))
        .when(c("soc") > r.soc_max, F.lit(r.soc_max))
        .otherwise(c("soc")),
    }
    for name in r.floor_zero:
        out[name] = F.when(c(name).isNull() | (c(name) < 0), F.lit(0.0)).otherwise(c(name))
    return out


def unknown_member_columns(r: RepairRules = TELEMETRY_RULES) -> dict[str, Column]:
    """A blank station becomes the unknown member, whose attributes are all reset.

    The test reads the id after replacement, so an input that already names
    the unknown member is reset too; known stations get defaults only where
    values are missing.
    """
    c = F.col
    station_id = F.when(_blank(c("station_id")), F.lit(r.unknown_station)).otherwise(c("station_id"))
    unknown = station_id == r.unknown_station
    return {
        "station_id": station_id,
        "station_name": F.when(unknown | _blank(c("station_name")), F.lit(r.unknown_station_name)).otherwise(
            c("station_name")
        ),
        "station_power_kw": F.when(unknown, F.lit(0)).otherwise(F.coalesce(c("station_power_kw"), F.lit(0))),
        "station_lat": F.when(unknown, F.lit(0.0)).otherwise(F.coalesce(c("station_lat"), F.lit(0.0))),
        "station_lon": F.when(unknown, F.lit(0.0)).otherwise(F.coalesce(c("station_lon"), F.lit(0.0))),
    }


def fill_blank_columns(r: RepairRules = TELEMETRY_RULES) -> dict[str, Column]:
    """Blank (NULL or empty, not white space) make and model become constants."""
    c = F.col
    return {
        "make": F.when(_blank(c("make")), F.lit(r.make_default)).otherwise(c("make")),
        "model": F.when(_blank(c("model")), F.lit(r.model_default)).otherwise(c("model")),
    }


def fill_derived_columns(r: RepairRules = TELEMETRY_RULES) -> dict[str, Column]:
    """Blank vin and driver name become a prefix plus the row's id (NULL when the id is NULL)."""
    c = F.col
    return {
        "vin": F.when(_blank(c("vin")), F.concat(F.lit(r.vin_prefix), c("vehicle_id"))).otherwise(c("vin")),
        "driver_name": F.when(_blank(c("driver_name")), F.concat(F.lit(r.driver_prefix), c("driver_id"))).otherwise(
            c("driver_name")
        ),
    }


def fill_null_columns(r: RepairRules = TELEMETRY_RULES) -> dict[str, Column]:
    """Typed defaults for missing numbers and the charging flag (``coalesce``, which keeps NaN)."""
    c = F.col
    out = {
        "year": F.coalesce(c("year"), F.lit(r.year_default)),
        "battery_kwh": F.coalesce(c("battery_kwh"), F.lit(r.battery_default)),
        "is_charging": F.coalesce(c("is_charging"), F.lit(False)),
    }
    for name in r.zero_default:
        out[name] = F.coalesce(c(name), F.lit(0.0))
    return out


def clamp_ranges(df: DataFrame, rules: RepairRules = TELEMETRY_RULES) -> DataFrame:
    return df.withColumns(clamp_columns(rules))


def unknown_member(df: DataFrame, rules: RepairRules = TELEMETRY_RULES) -> DataFrame:
    return df.withColumns(unknown_member_columns(rules))


def fill_blank(df: DataFrame, rules: RepairRules = TELEMETRY_RULES) -> DataFrame:
    return df.withColumns(fill_blank_columns(rules))


def fill_derived(df: DataFrame, rules: RepairRules = TELEMETRY_RULES) -> DataFrame:
    return df.withColumns(fill_derived_columns(rules))


def fill_nulls(df: DataFrame, rules: RepairRules = TELEMETRY_RULES) -> DataFrame:
    return df.withColumns(fill_null_columns(rules))


def repair_columns(r: RepairRules = TELEMETRY_RULES) -> dict[str, Column]:
    """Every repaired column as an expression over the parsed columns.

    The rule families touch disjoint columns and read only parsed values, so
    applying them in one projection equals applying them one after another.
    """
    out: dict[str, Column] = {}
    for family in (clamp_columns, unknown_member_columns, fill_blank_columns, fill_derived_columns, fill_null_columns):
        out.update(family(r))
    return out


def conform_schema(df: DataFrame, fields: list[tuple[str, str]] = TELEMETRY_FIELDS, keep: list[str] | None = None) -> DataFrame:
    """Select the expected columns in order, adding any missing one as a typed NULL."""
    present = set(df.columns)
    cols = [F.col(k) for k in (keep or [])]
    for name, kind in fields:
        if name in present:
            cols.append(F.col(name).cast(spark_type(kind)).alias(name))
        else:
            cols.append(F.lit(None).cast(spark_type(kind)).alias(name))
    return df.select(*cols)


def repair(parsed: DataFrame, rules: RepairRules = TELEMETRY_RULES) -> DataFrame:
    """Apply the Silver repair rules; every row is kept."""
    return parsed.withColumns(repair_columns(rules))


def refine(
    bronze: DataFrame,
    column: str = "raw_json",
    fields: list[tuple[str, str]] = TELEMETRY_FIELDS,
    rules: RepairRules = TELEMETRY_RULES,
    keep: list[str] | None = None,
) -> DataFrame:
    """Bronze text to Silver rows: parse, repair and conform, one row per input row."""
    parsed = parse_events(bronze, column, fields, keep)
    return conform_schema(repair(parsed, rules), fields, keep)


def rule_flags(r: RepairRules = TELEMETRY_RULES) -> dict[str, Column]:
    """For each repair rule, whether it applies to a parsed row (see ``silver_quality``)."""
    c = F.col
    station_after = F.when(_blank(c("station_id")), F.lit(r.unknown_station)).otherwise(c("station_id"))
    return {
        "soc_capped": c("soc") > r.soc_max,
        "soc_defaulted": c("soc").isNull(),
        "odo_floored": c("odo_km") < 0,
        "odo_defaulted": c("odo_km").isNull(),
        "speed_floored": c("speed_kmh") < 0,
        "speed_defaulted": c("speed_kmh").isNull(),
        "power_defaulted": c("power_kw").isNull(),
        "distance_defaulted": c("distance_delta_km").isNull(),
        "year_defaulted": c("year").isNull(),
        "battery_defaulted": c("battery_kwh").isNull(),
        "charging_defaulted": c("is_charging").isNull(),
        "station_unknown": _blank(c("station_id")),
        "station_reset": station_after == r.unknown_station,
        "vin_filled": _blank(c("vin")),
        "make_filled": _blank(c("make")),
        "model_filled": _blank(c("model")),
        "driver_name_filled": _blank(c("driver_name")),
        "timestamp_null": c("timestamp").isNull(),
        "unparsed": ~c("_is_object"),
    }
