"""Changes between routes: which other buses come by within a short walk and wait."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import epoch_seconds

EARTH_RADIUS_M = 6371000.0
MAX_WALK_M = 400.0
MAX_WAIT_SECONDS = 600


def _cells(value: Column, reach_down: float, reach_up: float, size: float) -> Column:
    """The numbers of all cells of a size that a stretch around a value touches."""
    return F.sequence(F.floor((value - reach_down) / size), F.floor((value + reach_up) / size))


def transfer_chances(positions: DataFrame, max_walk_m: float = MAX_WALK_M, max_wait_seconds: int = MAX_WAIT_SECONDS) -> DataFrame:
    """Per pair of routes, how often the other route's bus comes within the wait and walk, and how soon.

    A reading connects to another route if another vehicle of it reports at the same time
    or up to the wait later, at most the walk away along the Earth's surface. Each reading
    counts once for each other route, with the first bus that comes. Readings lacking a
    vehicle, time, route or place don't count, repeated ones count once.

    Readings meet in cells of space and time a few walks and waits wide, so a join key
    holds the buses around one place for some minutes, however long the history or large the
    network. Places are points in space rather than degrees: the same straight distance is
    the same walk everywhere, and cells have no seam at a pole or the date line.
    """
    names = ["vehicle_id", "vehicle_timestamp", "route", "latitude", "longitude"]
    readings = positions.select(*names).dropna(subset=["vehicle_id", "vehicle_timestamp", "route"]).filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).distinct()
    # The straight line below the longest walk; rounding errors are below a micrometre.
    reach = 2 * EARTH_RADIUS_M * math.sin(min(max_walk_m / (2 * EARTH_RADIUS_M), math.pi / 2))
    side, slot = 4 * max_walk_m, 2 * max_wait_seconds
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = readings.select(
        *names, epoch_seconds(F.col("vehicle_timestamp")).alias("at"), (EARTH_RADIUS_M * F.cos(lat) * F.cos(lon)).alias("x"),
        (EARTH_RADIUS_M * F.cos(lat) * F.sin(lon)).alias("y"), (EARTH_RADIUS_M * F.sin(lat)).alias("z"),
    ).filter(~F.isnan(F.col("x") + F.col("y") + F.col("z")))
    cell = ["cell_t", "cell_x", "cell_y", "cell_z"]
    here = points.select("*", F.floor(F.col("at") / slot).alias("cell_t"), *[F.floor(F.col(c) / side).alias(f"cell_{c}") for c in "xyz"])
    # A coming bus stands in every cell from which it can be reached.
    coming = points.select(
        F.col("vehicle_id").alias("other_vehicle"), F.col("route").alias("other_route"), F.col("at").alias("comes_at"),
        *[F.col(c).alias(f"to_{c}") for c in "xyz"], F.explode(_cells(F.col("at"), max_wait_seconds, 0, slot)).alias("cell_t"))
    for c in "xyz":
        coming = coming.select("*", F.explode(_cells(F.col(f"to_{c}"), reach, reach, side)).alias(f"cell_{c}"))
    wait = F.col("comes_at") - F.col("at")
    apart = sum((F.col(c) - F.col(f"to_{c}")) * (F.col(c) - F.col(f"to_{c}")) for c in "xyz")
    same = [here[c] == coming[c] for c in cell]
    near = (F.col("route") != F.col("other_route")) & (F.col("vehicle_id") != F.col("other_vehicle")) & wait.between(0, max_wait_seconds)
    met = here.join(coming, [*same, near, apart <= reach * reach])
    first = met.groupBy(*names, "other_route").agg(F.min(wait).alias("wait"))
    pairs = first.groupBy("route", "other_route").agg(F.count(F.lit(1)).alias("connected_readings"), F.avg("wait").alias("mean_wait_seconds"))
    totals = readings.groupBy("route").agg(F.count(F.lit(1)).alias("readings"))
    return pairs.join(totals, "route").select(
        "route", "other_route", "connected_readings", (100 * F.col("connected_readings") / F.col("readings")).alias("connected_pct"), "mean_wait_seconds")


# States the distance by the haversine formula, over all pairs of readings within the wait.
TRANSFER_CHANCES_SQL = """
WITH seen AS (
    SELECT DISTINCT vehicle_id, vehicle_timestamp, route, latitude, longitude, CAST(epoch(vehicle_timestamp) AS BIGINT) AS at
    FROM vehicle_positions
    WHERE vehicle_id IS NOT NULL AND vehicle_timestamp IS NOT NULL AND route IS NOT NULL
      AND latitude IS NOT NULL AND longitude IS NOT NULL
),
firsts AS (
    SELECT a.vehicle_id, a.at, a.route, a.latitude, a.longitude, b.route AS other_route, min(b.at - a.at) AS wait
    FROM seen a JOIN seen b ON b.at >= a.at AND b.at <= a.at + 600 AND a.route <> b.route AND a.vehicle_id <> b.vehicle_id
    WHERE 2 * 6371000 * asin(least(1, sqrt(
              pow(sin(radians(b.latitude - a.latitude) / 2), 2)
              + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 400
    GROUP BY ALL
),
totals AS (SELECT route, count(*) AS readings FROM seen GROUP BY route)
SELECT route, other_route, count(*) AS connected_readings, 100 * count(*) / any_value(readings) AS connected_pct,
       avg(wait) AS mean_wait_seconds
FROM firsts JOIN totals USING (route) GROUP BY route, other_route
"""
