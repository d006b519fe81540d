"""Builders of small made-up raw tables for tests.

Every vehicle, route and reading produced here is invented for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.schemas import CAPTURE, ENVELOPE, POSITION


def feed_time(ts: datetime) -> str:
    return ts.strftime("%Y%m%d %H:%M")


# Marks a field left out of a made-up vehicle element.
ABSENT = object()


def vehicle(vid, ts, rt, pdist, dly, **extra) -> dict:
    """One made-up vehicle element as the feed sends it."""
    element = {"vid": vid, "tmstmp": feed_time(ts) if isinstance(ts, datetime) else ts, "lat": "41.88",
               "lon": "-87.63", "hdg": "90", "rt": rt, "des": f"To {rt}", "pdist": pdist, "dly": dly,
               "tatripid": "T1", "tablockid": "B1", "zone": ""}
    element.update(extra)
    return {k: v for k, v in element.items() if v is not ABSENT}


def vehicles_body(*elements) -> str:
    return json.dumps({"bustime-response": {"vehicle": list(elements)}})


def routes_body(*routes) -> str:
    return json.dumps({"bustime-response": {"routes": [
        {"rt": rt, "rtnm": name, "rtclr": "#336699", "rtdd": rt} for rt, name in routes]}})


def envelopes(spark: SparkSession, rows, endpoint: str = "getvehicles") -> DataFrame:
    """rows: (ingested_at, http_status, raw_json)."""
    return spark.createDataFrame([(t, endpoint, s, j) for t, s, j in rows], ENVELOPE)


def captures(spark: SparkSession, rows) -> DataFrame:
    """rows: (captured_at, endpoint, status, body, error)."""
    return spark.createDataFrame(rows, CAPTURE)


def positions(spark: SparkSession, rows) -> DataFrame:
    """rows: dicts of position columns; missing columns are NULL."""
    names = [f.name for f in POSITION.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], POSITION)


DAY = datetime(2024, 1, 15)


def at(hhmm: str, day: datetime = DAY) -> datetime:
    h, m = hhmm.split(":")
    return day + timedelta(hours=int(h), minutes=int(m))


def hand_worked_vehicle_envelopes(spark: SparkSession) -> DataFrame:
    """Ten readings, each ingested a minute after its time, plus a late repeat."""
    readings = [
        ("V1", "08:00", "10", 0, False), ("V1", "08:05", "10", 4400, False),
        ("V1", "08:10", "10", 13200, True), ("V1", "08:15", "10", 13200, True),
        ("V1", "08:20", "10", 500, None), ("V1", "08:25", "10", 3140, False),
        ("V2", "08:50", "10", 1000, False), ("V2", "08:55", "10", 2320, False),
        ("V2", "09:00", "20", 4520, True), ("V3", "09:00", "99", 100, False),
    ]
    rows = []
    for vid, hhmm, rt, pdist, dly in readings:
        el = vehicle(vid, at(hhmm), rt, pdist, ABSENT if dly is None else dly)
        rows.append((at(hhmm) + timedelta(minutes=1), "200", vehicles_body(el)))
    rows.append((at("08:11"), "200", vehicles_body(vehicle("V1", at("08:05"), "10", 9999, False))))
    return envelopes(spark, rows)


def hand_worked_route_envelopes(spark: SparkSession) -> DataFrame:
    return envelopes(spark, [
        (at("07:55"), "200", routes_body(("10", "Old Name"))),
        (at("09:05"), "200", routes_body(("10", "Harbor"), ("20", "Summit"))),
    ], endpoint="getroutes")
