"""Declared schemas of every table the pipeline reads or writes.

Inputs are never schema-inferred: raw envelopes keep the response body as
JSON text (schema-on-read), and the payload schemas below say which fields
staging reads from it. Unknown payload fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One stored API response, as kept in both raw tables.
ENVELOPE = T.StructType(
    [
        T.StructField("ingested_at", T.TimestampType(), False),
        T.StructField("endpoint", T.StringType(), False),
        T.StructField("http_status", T.StringType(), True),
        T.StructField("raw_json", T.StringType(), False),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# One captured response that has not been landed yet.
CAPTURE = T.StructType(
    [
        T.StructField("captured_at", T.TimestampType(), False),
        T.StructField("endpoint", T.StringType(), False),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)

# Elements of bustime-response.vehicle. Coordinates and heading arrive as
# text and are cast after parsing; spd and pdist are JSON numbers and dly a
# JSON boolean, so a quoted value nulls just that field.
VEHICLE_ELEMENT = T.StructType(
    [
        T.StructField("vid", T.StringType()),
        T.StructField("tmstmp", T.StringType()),
        T.StructField("lat", T.StringType()),
        T.StructField("lon", T.StringType()),
        T.StructField("hdg", T.StringType()),
        T.StructField("rt", T.StringType()),
        T.StructField("des", T.StringType()),
        T.StructField("spd", T.DoubleType()),
        T.StructField("pdist", T.DoubleType()),
        T.StructField("dly", T.BooleanType()),
        T.StructField("tatripid", T.StringType()),
        T.StructField("tablockid", T.StringType()),
        T.StructField("zone", T.StringType()),
    ]
)
# The same elements with each field's JSON value as it was sent, to tell an absent, a null and an unreadable one apart.
SENT_ELEMENT = T.StructType([T.StructField(f.name, T.VariantType()) for f in VEHICLE_ELEMENT.fields])


def lone_vehicle(element: T.StructType) -> T.StructType:
    """A body whose vehicle is one object instead of an array."""
    return T.StructType([T.StructField("bustime-response", T.StructType([T.StructField("vehicle", element)]))])



# Elements of bustime-response.routes.
ROUTE_ELEMENT = T.StructType(
    [
        T.StructField("rt", T.StringType()),
        T.StructField("rtnm", T.StringType()),
        T.StructField("rtclr", T.StringType()),
        T.StructField("rtdd", T.StringType()),
    ]
)
ROUTE_ARRAY = T.ArrayType(ROUTE_ELEMENT)

# Typed vehicle positions, one per vehicle and reported minute once staged.
POSITION = T.StructType(
    [
        T.StructField("ingested_at", T.TimestampType(), False),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("vehicle_timestamp", T.TimestampType()),
        T.StructField("route", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("heading_degrees", T.IntegerType()),
        T.StructField("speed_mph", T.DoubleType()),
        T.StructField("pattern_dist_ft", T.DoubleType()),
        T.StructField("is_delayed", T.BooleanType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("block_id", T.StringType()),
        T.StructField("zone", T.StringType()),
    ]
)
POSITION_COLUMNS = [f.name for f in POSITION.fields]
POSITION_KEY = ["vehicle_id", "vehicle_timestamp"]

# Route dimension: the newest route list, one row per listed route.
ROUTE_DIMENSION = T.StructType(
    [
        T.StructField("snapshot_at", T.TimestampType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("route_name", T.StringType()),
        T.StructField("route_color", T.StringType()),
        T.StructField("route_display", T.StringType()),
    ]
)
ROUTE_DIMENSION_COLUMNS = [f.name for f in ROUTE_DIMENSION.fields]

# Per-reading speed derivation.
SPEED_COLUMNS = [
    "vehicle_id",
    "vehicle_timestamp",
    "ingested_at",
    "route",
    "pattern_dist_ft",
    "previous_dist_ft",
    "previous_timestamp",
    "forward_dist_ft",
    "elapsed_seconds",
    "derived_speed_mph",
]

# Hourly route KPIs before and after the route names are attached.
ROUTE_HOUR_COLUMNS = [
    "hour",
    "route",
    "observation_count",
    "unique_vehicles",
    "avg_speed_mph",
    "median_speed_mph",
    "delay_rate_pct",
    "delayed_obs_count",
]
KPI = T.StructType(
    [
        T.StructField("hour", T.TimestampType()),
        T.StructField("route", T.StringType()),
        T.StructField("route_name", T.StringType()),
        T.StructField("route_color", T.StringType()),
        T.StructField("observation_count", T.LongType()),
        T.StructField("unique_vehicles", T.LongType()),
        T.StructField("avg_speed_mph", T.DoubleType()),
        T.StructField("median_speed_mph", T.DoubleType()),
        T.StructField("delay_rate_pct", T.DoubleType()),
        T.StructField("delayed_obs_count", T.LongType()),
    ]
)
KPI_COLUMNS = [f.name for f in KPI.fields]
