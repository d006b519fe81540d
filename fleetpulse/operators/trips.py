"""Trips driven: runs of one vehicle on one trip id, and the legs between readings.

A vehicle's readings are bounded by the minutes in the data's span, so each
derivation shuffles the positions once, by vehicle, and sorts them there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import epoch_seconds, hour_start
from fleetpulse.operators.speeds import FEET_PER_MILE, SECONDS_PER_HOUR

# A longer silence ends a run, and a longer gap between buses is a break in service.
MAX_GAP_SECONDS = 2 * 3600


def _complete(positions: DataFrame, *names: str) -> DataFrame:
    """The rows in which no named column is NULL."""
    return positions.dropna(subset=list(names))


def _mph(feet: Column, seconds: Column) -> Column:
    """Miles an hour, not rounded; NULL without elapsed time."""
    return F.when(seconds > 0, (feet / FEET_PER_MILE) / (seconds / SECONDS_PER_HOUR))


def with_run(positions: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """The readings with a vehicle, time and trip, and the number of the run each belongs to.

    A run ends where the vehicle is silent on that trip for more than the gap, so a
    trip id used again the next day starts a new one. Readings of another trip
    in between cut nothing. is_new is 1 on one row of each distinct time.
    """
    trip = Window.partitionBy("vehicle_id", "trip_id").orderBy("vehicle_timestamp")
    gap = epoch_seconds(F.col("vehicle_timestamp")) - epoch_seconds(F.lag("vehicle_timestamp").over(trip))
    rows = _complete(positions, "vehicle_id", "vehicle_timestamp", "trip_id").repartition("vehicle_id", "trip_id")
    return rows.select("*", gap.alias("_gap")).select(
        "*", F.sum((F.coalesce("_gap", F.lit(0)) > max_gap_seconds).cast("int")).over(trip).alias("run")).drop("_gap")


def trip_runs(positions: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """One row per run: when it started and ended, how far and how fast the bus went, stops included.

    Repeated rows count once. The distance is the span of pattern distances, NULL
    if none is known; route and destination are the least names given.
    """
    key = ["vehicle_id", "trip_id", "run"]
    minutes = with_run(positions, max_gap_seconds).groupBy(*key, "vehicle_timestamp").agg(
        F.min("route").alias("route"), F.min("destination").alias("destination"),
        F.max(F.coalesce("is_delayed", F.lit(False))).alias("delayed"),
        F.min("pattern_dist_ft").alias("least"), F.max("pattern_dist_ft").alias("most"))
    runs = minutes.groupBy(*key).agg(
        F.min("vehicle_timestamp").alias("started_at"), F.max("vehicle_timestamp").alias("ended_at"),
        F.min("route").alias("route"), F.min("destination").alias("destination"),
        F.count(F.lit(1)).alias("readings"), F.count_if("delayed").alias("delayed_readings"),
        (F.max("most") - F.min("least")).alias("distance_ft"))
    seconds = epoch_seconds(F.col("ended_at")) - epoch_seconds(F.col("started_at"))
    return runs.select(
        "vehicle_id", "trip_id", "started_at", "ended_at", "route", "destination", "readings", "delayed_readings",
        "distance_ft", seconds.alias("run_seconds"), _mph(F.col("distance_ft"), seconds).alias("trip_speed_mph"))


def legs(positions: DataFrame) -> DataFrame:
    """The way of each vehicle from one reading to its next on the same trip, if it didn't go back.

    Returns (route, destination, left_at, left_ft, reached_at, reached_ft), named as the
    later reading is. Readings lacking a vehicle, time, route, destination, trip or distance
    don't count. Of several at one time, the earliest ingested one does, then the least
    trip, route, destination and distance.
    """
    names = ["vehicle_id", "vehicle_timestamp", "route", "destination", "trip_id", "pattern_dist_ft"]
    in_time = Window.partitionBy("vehicle_id").orderBy(
        "vehicle_timestamp", "ingested_at", "trip_id", "route", "destination", "pattern_dist_ft")
    before = lambda name: F.lag(name).over(in_time)
    rows = _complete(positions.select("ingested_at", *names), *names).repartition("vehicle_id")
    first = rows.select("*", before("vehicle_timestamp").eqNullSafe(F.col("vehicle_timestamp")).alias("_again")).filter("not _again")
    # The window is computed before the filter on it, over the kept readings.
    found = first.select("route", "destination", "trip_id", before("trip_id").alias("left_trip"),
                         before("vehicle_timestamp").alias("left_at"), before("pattern_dist_ft").alias("left_ft"),
                         F.col("vehicle_timestamp").alias("reached_at"), F.col("pattern_dist_ft").alias("reached_ft"))
    return found.filter((F.col("trip_id") == F.col("left_trip")) & (F.col("reached_ft") >= F.col("left_ft"))).drop("trip_id", "left_trip")


def _mile(feet: Column) -> Column:
    return F.floor(feet / FEET_PER_MILE).cast("long")


def slow_route_miles(positions: DataFrame) -> DataFrame:
    """Mean speed on each mile of a route and direction, stops included.

    A leg's feet and seconds are split over the miles it crosses, in proportion to
    its feet in each; a bus that stood still counts wholly in its mile. A leg gives
    one row per mile, and miles are summed before the shuffle.
    """
    start, end = F.col("left_ft"), F.col("reached_ft")
    last = F.greatest(_mile(start), F.ceil(end / FEET_PER_MILE).cast("long") - 1)
    split = legs(positions).select(
        "route", "destination", "left_ft", "reached_ft",
        (epoch_seconds(F.col("reached_at")) - epoch_seconds(F.col("left_at"))).alias("leg_seconds"),
        F.explode(F.sequence(_mile(start), last)).alias("mile"))
    feet = F.least(end, (F.col("mile") + 1) * F.lit(float(FEET_PER_MILE))) - F.greatest(start, F.col("mile") * F.lit(float(FEET_PER_MILE)))
    seconds = F.when(end > start, F.col("leg_seconds") * feet / (end - start)).otherwise(F.col("leg_seconds"))
    return split.groupBy("route", "destination", "mile").agg(
        F.count(F.lit(1)).alias("legs"), F.sum(feet).alias("feet"), F.sum(seconds.cast("double")).alias("seconds"),
    ).select("*", _mph(F.col("feet"), F.col("seconds")).alias("speed_mph"))


def rider_waits(positions: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """How long riders wait for the next bus, per route, direction and hour.

    Buses are timed as they pass a post at every mile of the route. A gap is the time
    between two that pass one post in a row; one over the limit is a break in service.
    Someone arriving at random falls into a long gap more often, which the mean wait,
    half the sum of squared gaps over their sum, accounts for.
    """
    start, end = F.col("left_ft"), F.col("reached_ft")
    first, last = F.greatest(_mile(start) + 1, F.lit(1)), _mile(end)
    seconds = epoch_seconds(F.col("reached_at")) - epoch_seconds(F.col("left_at"))
    passes = legs(positions).filter(last >= first).select(
        "route", "destination", "left_at", "left_ft", "reached_ft", seconds.alias("leg_seconds"),
        F.explode(F.sequence(first, last)).alias("post"),
    ).select("route", "destination", "post", (epoch_seconds(F.col("left_at")) + F.floor(
        F.col("leg_seconds") * (F.col("post") * FEET_PER_MILE - start) / (end - start)).cast("long")).alias("passed"))
    at_post = Window.partitionBy("route", "destination", "post").orderBy("passed")
    gaps = passes.select("route", "destination", "passed", (F.col("passed") - F.lag("passed").over(at_post)).alias("gap"))
    return gaps.filter(F.col("gap") <= max_gap_seconds).groupBy(
        hour_start(F.timestamp_seconds("passed")).alias("hour"), "route", "destination").agg(
        F.count(F.lit(1)).alias("gaps"), F.avg("gap").alias("mean_gap_seconds"), F.max("gap").alias("longest_gap_seconds"),
        F.sum(F.col("gap") * F.col("gap")).alias("_squares"), F.sum("gap").alias("_sum"),
    ).select("hour", "route", "destination", "gaps", "mean_gap_seconds", "longest_gap_seconds",
             F.when(F.col("_sum") > 0, F.col("_squares") / (F.col("_sum") * 2)).alias("mean_wait_seconds"))


TRIP_RUNS_SQL = """
WITH used AS (
    SELECT *, lag(vehicle_timestamp) OVER w AS before FROM vehicle_positions
    WHERE vehicle_id IS NOT NULL AND vehicle_timestamp IS NOT NULL AND trip_id IS NOT NULL
    WINDOW w AS (PARTITION BY vehicle_id, trip_id ORDER BY vehicle_timestamp)
),
runs AS (
    SELECT *, count(*) FILTER (WHERE epoch(vehicle_timestamp) - epoch(before) > 7200)
                  OVER (PARTITION BY vehicle_id, trip_id ORDER BY vehicle_timestamp) AS run
    FROM used
),
grouped AS (
    SELECT vehicle_id, trip_id, min(vehicle_timestamp) AS started_at, max(vehicle_timestamp) AS ended_at,
           min(route) AS route, min(destination) AS destination, count(DISTINCT vehicle_timestamp) AS readings,
           count(DISTINCT vehicle_timestamp) FILTER (WHERE is_delayed) AS delayed_readings,
           max(pattern_dist_ft) - min(pattern_dist_ft) AS distance_ft
    FROM runs GROUP BY vehicle_id, trip_id, run
),
timed AS (SELECT *, CAST(epoch(ended_at) - epoch(started_at) AS BIGINT) AS run_seconds FROM grouped)
SELECT *, CASE WHEN run_seconds > 0 THEN (distance_ft / 5280) / (run_seconds / 3600) END AS trip_speed_mph FROM timed
"""

_LEGS = """
kept AS (
    SELECT * FROM vehicle_positions
    WHERE vehicle_id IS NOT NULL AND vehicle_timestamp IS NOT NULL AND route IS NOT NULL
      AND destination IS NOT NULL AND trip_id IS NOT NULL AND pattern_dist_ft IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, vehicle_timestamp
                               ORDER BY ingested_at, trip_id, route, destination, pattern_dist_ft) = 1
),
steps AS (
    SELECT route, destination, trip_id, pattern_dist_ft AS b, epoch(vehicle_timestamp) AS t,
           lag(trip_id) OVER w AS before, lag(pattern_dist_ft) OVER w AS a, epoch(lag(vehicle_timestamp) OVER w) AS s
    FROM kept WINDOW w AS (PARTITION BY vehicle_id ORDER BY vehicle_timestamp)
),
legs AS (SELECT * FROM steps WHERE trip_id = before AND b >= a)"""

SLOW_ROUTE_MILES_SQL = f"""
WITH {_LEGS},
miles AS (
    SELECT *, unnest(range(CAST(floor(a / 5280) AS BIGINT),
                           greatest(CAST(floor(a / 5280) AS BIGINT) + 1, CAST(ceil(b / 5280) AS BIGINT)))) AS mile
    FROM legs
),
shares AS (SELECT *, least(b, 5280 * (mile + 1)) - greatest(a, 5280 * mile) AS part FROM miles),
summed AS (
    SELECT route, destination, mile, count(*) AS legs, sum(part) AS feet,
           sum(CASE WHEN b > a THEN (t - s) * part / (b - a) ELSE t - s END) AS seconds
    FROM shares GROUP BY ALL
)
SELECT *, CASE WHEN seconds > 0 THEN (feet / 5280) / (seconds / 3600) END AS speed_mph FROM summed
"""

RIDER_WAITS_SQL = f"""
WITH {_LEGS},
posts AS (
    SELECT *, unnest(range(CAST(floor(a / 5280) AS BIGINT) + 1, CAST(floor(b / 5280) AS BIGINT) + 1)) AS post FROM legs
),
passes AS (
    SELECT route, destination, post, CAST(s AS BIGINT) + CAST(floor((t - s) * (5280 * post - a) / (b - a)) AS BIGINT) AS passed
    FROM posts
),
gaps AS (
    SELECT *, passed - lag(passed) OVER (PARTITION BY route, destination, post ORDER BY passed) AS gap FROM passes
)
SELECT to_timestamp(passed // 3600 * 3600) AS hour, route, destination, count(*) AS gaps, avg(gap) AS mean_gap_seconds,
       max(gap) AS longest_gap_seconds,
       CASE WHEN sum(gap) > 0 THEN CAST(sum(gap * gap) AS DOUBLE) / (2 * sum(gap)) END AS mean_wait_seconds
FROM gaps WHERE gap <= 7200 GROUP BY ALL
"""
