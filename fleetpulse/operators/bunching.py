"""Bunched service: buses that run close behind another one of the same route and direction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import half_up_ratio_tenths, hour_start

GAP_FT = 1000.0
# The feed is polled every five minutes: each bus is seen about once in that time.
SLOT_SECONDS = 300


def bus_bunching(positions: DataFrame, gap_ft: float = GAP_FT, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Per route and hour, the sightings of buses and how many of them were bunched.

    A bus counts once in each slot, where it was seen last. Sorted by their distance
    along the route, a bus's nearest one stands right before or after it, so no bus is
    paired with all others. Slots bound the size of a group by the buses on a route.
    Readings lacking a vehicle, time, route, destination or distance don't count.
    """
    names = ["vehicle_id", "vehicle_timestamp", "route", "destination", "pattern_dist_ft"]
    slot = F.floor(F.unix_seconds("vehicle_timestamp") / slot_seconds).alias("slot")
    seen = positions.select("ingested_at", *names, slot).dropna(subset=names)
    last = Window.partitionBy("vehicle_id", "slot").orderBy(
        F.desc("vehicle_timestamp"), "ingested_at", "route", "destination", "pattern_dist_ft")
    sightings = seen.select("*", F.row_number().over(last).alias("_place")).filter("_place = 1")
    along = Window.partitionBy("slot", "route", "destination").orderBy("pattern_dist_ft")
    here = F.col("pattern_dist_ft")
    gap = F.least(here - F.lag(here).over(along), F.lead(here).over(along) - here)
    return (
        sightings.select("vehicle_timestamp", "route", gap.alias("gap"))
        .groupBy(hour_start(F.col("vehicle_timestamp")).alias("hour"), "route")
        .agg(F.count(F.lit(1)).alias("sightings"), F.count_if(F.col("gap") <= gap_ft).alias("bunched_sightings"),
             F.min("gap").alias("closest_gap_ft"))
        .select("hour", "route", "sightings", "bunched_sightings",
                half_up_ratio_tenths(F.col("bunched_sightings"), F.col("sightings")).alias("bunched_pct"), "closest_gap_ft")
    )


# States the gap by comparing all pairs of buses.
BUS_BUNCHING_SQL = """
WITH seen AS (
    SELECT *, floor(epoch(vehicle_timestamp) / 300) AS slot FROM vehicle_positions
    WHERE vehicle_id IS NOT NULL AND vehicle_timestamp IS NOT NULL AND route IS NOT NULL
      AND destination IS NOT NULL AND pattern_dist_ft IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, slot
        ORDER BY vehicle_timestamp DESC, ingested_at, route, destination, pattern_dist_ft) = 1
),
gaps AS (
    SELECT a.vehicle_timestamp, a.route, min(abs(a.pattern_dist_ft - b.pattern_dist_ft)) AS gap
    FROM seen a LEFT JOIN seen b
      ON a.slot = b.slot AND a.route = b.route AND a.destination = b.destination AND a.vehicle_id <> b.vehicle_id
    GROUP BY a.vehicle_id, a.slot, a.vehicle_timestamp, a.route
)
SELECT to_timestamp(floor(epoch(vehicle_timestamp) / 3600) * 3600) AS hour, route, count(*) AS sightings,
       count(*) FILTER (WHERE gap <= 1000) AS bunched_sightings,
       CAST((2000 * count(*) FILTER (WHERE gap <= 1000) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS bunched_pct,
       min(gap) AS closest_gap_ft
FROM gaps GROUP BY ALL
"""
