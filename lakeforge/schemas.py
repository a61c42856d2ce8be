"""Declared schemas of the telemetry event and the topic record."""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 telemetry fields of one event, in Silver column order, with their types.
TELEMETRY_FIELDS: list[tuple[str, str]] = [
    ("vehicle_id", "string"),
    ("vin", "string"),
    ("make", "string"),
    ("model", "string"),
    ("year", "int"),
    ("battery_kwh", "int"),
    ("odo_km", "double"),
    ("driver_id", "string"),
    ("driver_name", "string"),
    ("station_id", "string"),
    ("station_name", "string"),
    ("station_power_kw", "int"),
    ("station_lat", "double"),
    ("station_lon", "double"),
    ("timestamp", "timestamp"),
    ("speed_kmh", "double"),
    ("soc", "int"),
    ("power_kw", "double"),
    ("distance_delta_km", "double"),
    ("is_charging", "boolean"),
]

TELEMETRY_COLUMNS = [name for name, _ in TELEMETRY_FIELDS]

_SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
}


def spark_type(name: str) -> T.DataType:
    return _SPARK_TYPES[name]


def struct_of(fields: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, spark_type(t), True) for n, t in fields])


TELEMETRY_SCHEMA = struct_of(TELEMETRY_FIELDS)

# A record as a Kafka-protocol topic reader delivers it.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Hand-added events in the Bronze landing folder.
MANUAL_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("raw_json", T.StringType(), True),
        T.StructField("added_at", T.TimestampType(), True),
    ]
)

BRONZE_SCHEMA = T.StructType([T.StructField("raw_json", T.StringType(), True)])
# Bronze rows that keep their time of arrival.
ARRIVAL_SCHEMA = "raw_json string, arrived_at timestamp"

# Type-2 driver dimension columns, in order.
DRIVER_DIM_COLUMNS = [
    "driver_id",
    "driver_name",
    "effective_from",
    "_hash",
    "surrogate_key",
    "effective_to",
    "is_current",
]
