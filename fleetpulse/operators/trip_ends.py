"""Forecasts of how long a bus still needs to the end of its trip, learnt from past trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import epoch_seconds
from fleetpulse.operators.speeds import FEET_PER_MILE
from fleetpulse.operators.trips import MAX_GAP_SECONDS, trip_runs, with_run

DAY_SECONDS = 86400
# Places this close together share a forecast.
STRETCH_FT = FEET_PER_MILE / 4
# Earlier trips of a bus tell how far it goes for this long; later it may be on another shift.
SHIFT_SECONDS = 3 * 3600
# Where past readings are looked up, the closest match first.
LEVELS = ("left", "driven")


def _run_readings(positions: DataFrame, max_gap_seconds: int) -> DataFrame:
    """One row per run and distinct time in it, with the run's first and last time.

    `driven` is the bus's distance along its route. `left` is how far it still is from
    where it turned on earlier trips of the shift, NULL on the first one. Both count
    stretches, and neither depends on later readings.
    """
    run = ["vehicle_id", "trip_id", "run"]
    readings = with_run(positions, max_gap_seconds).groupBy(*run, "vehicle_timestamp").agg(
        F.min("route").alias("route"), F.min("pattern_dist_ft").alias("feet"))
    whole = Window.partitionBy(*run)
    in_time = Window.partitionBy("vehicle_id", "route").orderBy("vehicle_timestamp", "trip_id")
    shift = Window.partitionBy("vehicle_id", "route").orderBy(epoch_seconds(F.col("vehicle_timestamp"))).rangeBetween(-SHIFT_SECONDS, 0)
    turned = F.when(F.lag("trip_id").over(in_time) != F.col("trip_id"), F.lag("feet").over(in_time))
    stretches = lambda feet: F.floor(feet / STRETCH_FT)
    return readings.select(
        "*", F.min("vehicle_timestamp").over(whole).alias("started_at"), F.max("vehicle_timestamp").over(whole).alias("ended_at"),
        turned.alias("turned"),
    ).select(*run, "vehicle_timestamp", "started_at", "ended_at", stretches(F.col("feet")).alias("driven"),
             stretches(F.max("turned").over(shift) - F.col("feet")).alias("left"))


def predict_trip_ends(positions: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """For each reading of the trips begun on the latest day, the seconds to the trip's end: true ones and a forecast.

    Buses of one route turn at different places, but each keeps to its own during a shift.
    The forecast is the median time that buses of earlier days still needed when they were
    as far from their last turns; on the first trip of a shift, when they had driven as
    far; and without a distance, over all readings. It uses readings up to the one it is
    for, nothing later. So a trip that may still have gone on at midnight teaches nothing,
    unless it is needed for the median over all. Without a trip that ended before the latest
    day there are no rows.

    The model has one row per stretch of road, however long the history.
    """
    bounds = trip_runs(positions, max_gap_seconds).agg(
        F.max(epoch_seconds(F.col("started_at"))).alias("last_start"), F.min(epoch_seconds(F.col("ended_at"))).alias("first_end")).first()
    midnight = (bounds.last_start or 0) // DAY_SECONDS * DAY_SECONDS
    instant = lambda seconds: F.timestamp_seconds(F.lit(seconds))
    taught = bounds.first_end is not None and bounds.first_end < midnight

    remaining = epoch_seconds(F.col("ended_at")) - epoch_seconds(F.col("vehicle_timestamp"))
    past = _run_readings(positions.filter(F.col("vehicle_timestamp") < instant(midnight)), max_gap_seconds).select("*", remaining.alias("remaining"))
    over = past.filter(F.col("ended_at") < instant(midnight - max_gap_seconds))
    # Reaches back far enough to tell yesterday's runs from today's and to know the last turns.
    recent = positions.filter(F.col("vehicle_timestamp") >= instant(midnight - max_gap_seconds - SHIFT_SECONDS))
    found = _run_readings(recent, max_gap_seconds).filter((F.col("started_at") >= instant(midnight)) & F.lit(taught))
    for level in LEVELS:
        known = over.groupBy(level).agg(F.median("remaining").alias(f"by_{level}"))
        found = found.join(known, level, "left")
    usual = past.agg(F.median("remaining")).first()[0]
    return found.select("vehicle_id", "trip_id", "vehicle_timestamp", "started_at", remaining.alias("actual_seconds"),
                        F.coalesce(*[f"by_{level}" for level in LEVELS], F.lit(usual).cast("double")).alias("predicted_seconds"))
