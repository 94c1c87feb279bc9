"""The trip record: 18 positional fields, their names and Spark types."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 fields of a trip line, in line order, with their kinds.
# "int" = 32-bit integer, "ts" = timestamp, "float" = 32-bit float, "text" = free text.
TRIP_FIELDS: tuple[tuple[str, str], ...] = (
    ("vendor_id", "int"),
    ("pickup_ts", "ts"),
    ("dropoff_ts", "ts"),
    ("passenger_count", "int"),
    ("trip_distance", "float"),
    ("rate_code_id", "int"),
    ("store_and_fwd_flag", "text"),
    ("pu_location_id", "int"),
    ("do_location_id", "int"),
    ("payment_type", "int"),
    ("fare_amount", "float"),
    ("extra", "float"),
    ("mta_tax", "float"),
    ("tip_amount", "float"),
    ("tolls_amount", "float"),
    ("improvement_surcharge", "float"),
    ("total_amount", "float"),
    ("congestion_surcharge", "float"),
)

TRIP_COLUMNS: tuple[str, ...] = tuple(name for name, _ in TRIP_FIELDS)

_SPARK_TYPES = {
    "int": T.IntegerType(),
    "ts": T.TimestampType(),
    "float": T.FloatType(),
    "text": T.StringType(),
}

TRIP_SCHEMA = T.StructType([T.StructField(n, _SPARK_TYPES[k], True) for n, k in TRIP_FIELDS])

# Provenance columns carried by a line table (one row per raw line).
LINE_KEY_COLUMNS: tuple[str, ...] = ("line_id", "file_name", "line_no")

LINE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("file_mtime", T.TimestampType(), True),
    ]
)

# Columns of a parsed trip table: the line's provenance, then the 18 fields.
PARSED_TRIP_COLUMNS: tuple[str, ...] = LINE_KEY_COLUMNS + TRIP_COLUMNS

# Typed taxi_trips table as delivered by the platform.
TAXI_TRIPS_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType(), True)]
    + list(TRIP_SCHEMA.fields)
    + [T.StructField("arrival_ts", T.TimestampType(), True)]
)
