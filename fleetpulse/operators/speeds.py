"""Moving speed of each reading from the same vehicle's previous reading.

Readings of a vehicle (all NULL ids form one vehicle) are ordered by
vehicle_timestamp (NULL first), ingested_at, then pattern_dist_ft (NULL
first). Route, trip, hour and gap are ignored: the previous reading may be
on another route or days earlier.

A plain window partitioned by vehicle puts all readings of one vehicle into
one task. For an identified reading with a time that is safe: staged
positions hold one row per (vehicle, minute), so such a vehicle has at most
as many readings as the data spans minutes. Readings without an id or a
time have no such bound: every unidentified reading of the fleet falls into
the NULL vehicle, and a key with a NULL part may be stored many times.

Those readings are therefore cut into time segments (by reading time, or by
ingestion time when there is none), and the window runs per (vehicle,
segment). Each segment also receives one carried row holding the last
reading of the vehicle's previous segment, so its first reading still sees
its true predecessor. The carried rows come from a grouped maximum over the
readings with a NULL id or time only (a filter pushed into the scan),
lagged per vehicle over one row per segment. Identified, timed readings
form a single segment per vehicle, so in clean data the plan is one shuffle
and one sorted window, as for a plain lag. The result equals the plain
per-vehicle lag in every case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import epoch_seconds
from fleetpulse.schemas import SPEED_COLUMNS

FEET_PER_MILE = 5280
SECONDS_PER_HOUR = 3600
DEFAULT_SEGMENT_SECONDS = 3600
_FIRST_SEGMENT = -(2 ** 63)

_TS, _ING, _DIST, _VID = "vehicle_timestamp", "ingested_at", "pattern_dist_ft", "vehicle_id"


def _order_columns(extra: tuple[str, ...] = ()) -> list[str]:
    """Reading order within a vehicle; extra columns only break exact ties."""
    return [_TS, _ING, _DIST, *extra]


def _reading_order(extra: tuple[str, ...] = ()) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in _order_columns(extra)]


def _with_segment(df: DataFrame, segment_seconds: int) -> DataFrame:
    """Adds the segment key (tier, segment) of each reading.

    Tier 0 holds readings without a timestamp, ordered by ingestion; tier 1
    the others. Identified, timed readings share segment 0 of tier 1; the
    rest are cut into fixed time spans, so segment order agrees with
    reading order within a vehicle.
    """
    has_ts = F.col(_TS).isNotNull()
    anchor = F.when(has_ts, epoch_seconds(F.col(_TS))).otherwise(epoch_seconds(F.col(_ING)))
    span = F.coalesce(F.floor(anchor / F.lit(segment_seconds)).cast("long"), F.lit(_FIRST_SEGMENT))
    bounded = F.col(_VID).isNotNull() & has_ts
    return df.select("*", has_ts.cast("int").alias("_tier"),
                     F.when(bounded, F.lit(0).cast("long")).otherwise(span).alias("_seg"))


def _carried_rows(positions: DataFrame, segment_seconds: int, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per segment that follows a cut segment, holding the last
    reading (its order columns) before it."""
    order = _order_columns(extra)
    unbounded = positions.filter(F.col(_VID).isNull() | F.col(_TS).isNull()).select(_VID, *order)
    fields = []
    for i, name in enumerate(order):
        fields += [F.col(name).isNotNull().alias(f"h{i}"), F.col(name).alias(f"v{i}")]
    last = F.max(F.struct(*fields))
    tails = _with_segment(unbounded, segment_seconds).groupBy(_VID, "_tier", "_seg").agg(last.alias("last"))
    by_vehicle = Window.partitionBy(_VID).orderBy(F.col("_tier").asc(), F.col("_seg").asc())
    next_tier = F.lead("_tier").over(by_vehicle)
    next_seg = F.lead("_seg").over(by_vehicle)
    # After an identified vehicle's last untimed segment come its timed readings, segment 0 of tier 1.
    to_timed = F.col(_VID).isNotNull() & (F.col("_tier") == 0)
    carried = [F.col("last")[f"v{i}"].alias(name) for i, name in enumerate(order) if name != _ING]
    return (
        tails.select(_VID, "_tier", "_seg", "last", next_tier.alias("_next_tier"), next_seg.alias("_next_seg"))
        .select(
            _VID,
            F.when(F.col("_next_tier").isNotNull(), F.col("_next_tier")).when(to_timed, F.lit(1)).alias("_tier"),
            F.when(F.col("_next_tier").isNotNull(), F.col("_next_seg")).when(to_timed, F.lit(0).cast("long"))
            .alias("_seg"),
            *carried,
            F.lit(True).alias("_carried"),
        )
        .filter(F.col("_tier").isNotNull())
    )


def with_previous_reading(positions: DataFrame, segment_seconds: int | None = DEFAULT_SEGMENT_SECONDS,
                          extra: tuple[str, ...] = ()) -> DataFrame:
    """positions plus previous_dist_ft and previous_timestamp of the same vehicle.

    Each column named in extra also orders exact ties and is lagged as
    previous_<column>. segment_seconds=None takes one window per vehicle,
    for deduplicated positions, which have one reading per vehicle and
    minute at most, unidentified vehicles included.
    """
    if segment_seconds is None:
        return with_previous_reading_plain(positions, extra)
    data = _with_segment(positions, segment_seconds).select("*", F.lit(False).alias("_carried"))
    rows = data.unionByName(_carried_rows(positions, segment_seconds, extra), allowMissingColumns=True)
    in_segment = Window.partitionBy(_VID, "_tier", "_seg").orderBy(F.col("_carried").desc(), *_reading_order(extra))
    lags = [F.lag(_DIST).over(in_segment).alias("previous_dist_ft"),
            F.lag(_TS).over(in_segment).alias("previous_timestamp"),
            *[F.lag(name).over(in_segment).alias(f"previous_{name}") for name in extra]]
    return (
        rows.select(*positions.columns, "_carried", *lags)
        .filter(~F.col("_carried"))
        .drop("_carried")
    )


def with_previous_reading_plain(positions: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The same lag as one window per vehicle."""
    w = Window.partitionBy(_VID).orderBy(*_reading_order(extra))
    rows = positions.withColumn("previous_dist_ft", F.lag(_DIST).over(w)).withColumn(
        "previous_timestamp", F.lag(_TS).over(w))
    for name in extra:
        rows = rows.withColumn(f"previous_{name}", F.lag(name).over(w))
    return rows


def with_last_reading_before(positions: DataFrame, start: Column) -> DataFrame:
    """The readings from start on, and each vehicle's last timed reading before it.

    Earlier readings keep only the columns that order and measure them; the
    others are NULL. Readings without a time are left out: as predecessors
    they give no speed, like a missing one.
    """
    order = F.struct(*_order_columns())  # compares field by field, NULL first
    last = positions.filter(F.col(_TS) < start).groupBy(_VID).agg(F.max(order).alias("last"))
    return positions.filter(F.col(_TS) >= start).unionByName(last.select(_VID, "last.*"), allowMissingColumns=True)


def with_speed(df: DataFrame) -> DataFrame:
    """Adds forward_dist_ft, elapsed_seconds and derived_speed_mph.

    Forward distance is NULL unless the bus moved forward (a stop, a new
    trip or a distance that is no number gives NULL). The speed is (feet / 5280) / (seconds / 3600), rounded
    half up to one decimal from its shortest decimal form, or NULL without
    forward movement or elapsed time.
    """
    moved = F.col(_DIST) - F.col("previous_dist_ft")
    forward = F.when((moved > 0) & ~F.isnan(moved) & (moved < float("inf")), moved)
    elapsed = epoch_seconds(F.col(_TS)) - epoch_seconds(F.col("previous_timestamp"))
    speed = (forward / F.lit(FEET_PER_MILE)) / (elapsed / F.lit(SECONDS_PER_HOUR))
    return df.select(
        "*",
        forward.alias("forward_dist_ft"),
        elapsed.alias("elapsed_seconds"),
        F.when((elapsed > 0) & forward.isNotNull(), F.round(speed, 1)).alias("derived_speed_mph"),
    )


def derive_speeds(positions: DataFrame, segment_seconds: int | None = DEFAULT_SEGMENT_SECONDS) -> DataFrame:
    """Every input row, repeats included, with its derived speed columns."""
    return with_speed(with_previous_reading(positions, segment_seconds))


def vehicle_speeds(positions: DataFrame, segment_seconds: int = DEFAULT_SEGMENT_SECONDS) -> DataFrame:
    """One row per position with the previous reading and the derived speed."""
    base = positions.select(_VID, _TS, _ING, "route", _DIST)
    return derive_speeds(base, segment_seconds).select(*SPEED_COLUMNS)
