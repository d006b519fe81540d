"""Captured API responses to raw envelopes.

A capture is one response as received: its time, endpoint, HTTP status (NULL
when no response came), body and failure message. Successful responses are
stored byte for byte; failures still land, as a JSON error object whose key
values are masked, so a stalled feed stays visible in the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import error_body

VEHICLES_ENDPOINT = "getvehicles"
ROUTES_ENDPOINT = "getroutes"


def envelopes_from_captures(captures: DataFrame, endpoint: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """One envelope per capture of the endpoint, repeats kept.

    ingested_at is the capture time; http_status is the status as text, or
    'unknown' when there was none; raw_json is the body for a 200 with a
    body, otherwise {"error": <masked failure text>}. Capture columns named in
    extra are kept beside them.
    """
    ok = (F.col("status") == 200) & F.col("body").isNotNull()
    return captures.filter(F.col("endpoint") == endpoint).select(
        F.col("captured_at").alias("ingested_at"),
        F.lit(endpoint).alias("endpoint"),
        F.coalesce(F.col("status").cast("string"), F.lit("unknown")).alias("http_status"),
        F.when(ok, F.col("body")).otherwise(error_body(F.col("error"))).alias("raw_json"),
        *extra,
    )
