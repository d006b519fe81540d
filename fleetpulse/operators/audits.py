"""Feed-health audits: how late readings arrive, how often calls fail, and
how often buses change route between readings.

All read the stored tables only and aggregate per hour with partial
(map-side) aggregation, so their cost grows with the data but a busy hour,
endpoint or route never piles up in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import (
    epoch_seconds, half_up_ratio_tenths, hour_start, null_safe_key_columns, route_count, vehicle_elements, with_null_safe_key,
)
from fleetpulse.operators.speeds import DEFAULT_SEGMENT_SECONDS, with_previous_reading
from fleetpulse.operators.staging import dedupe_keyed, parse_vehicle_positions, spread_for_parsing
from fleetpulse.schemas import POSITION_COLUMNS, POSITION_KEY

# The feed reports vehicle times as its local wall-clock time (US Central).
FEED_ZONE = "US/Central"
LATE_AFTER_SECONDS = 3600
LATENCY_ACCURACY = 10000


def reading_instant(wall_clock: Column, feed_zone: str = FEED_ZONE) -> Column:
    """The true instant of a feed wall-clock time that is stored labelled UTC.

    to_utc_timestamp reads the stored value's UTC fields as a wall-clock time
    in feed_zone, independent of the session time zone.
    """
    return F.to_utc_timestamp(wall_clock, feed_zone)


def ingest_latency(positions: DataFrame, feed_zone: str = FEED_ZONE,
                   late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per hour of vehicle time: how long readings took to be ingested.

    latency = ingested_at minus the reading's true instant. A reading
    delivered by a poll long after its time (a replayed or late feed) shows
    up as a large latency; late_readings counts those over the threshold.
    The median is percentile_approx, exact below 10,000 readings an hour.
    Readings without a time have no latency and are left out.
    """
    latency = epoch_seconds(F.col("ingested_at")) - epoch_seconds(reading_instant(F.col("vehicle_timestamp"), feed_zone))
    timed = positions.filter(F.col("vehicle_timestamp").isNotNull()).select(
        hour_start(F.col("vehicle_timestamp")).alias("hour"), latency.alias("latency_seconds")
    )
    return (
        timed.groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.percentile_approx("latency_seconds", 0.5, LATENCY_ACCURACY).alias("median_latency_seconds"),
            F.max("latency_seconds").alias("max_latency_seconds"),
            F.count_if(F.col("latency_seconds") > late_after_seconds).alias("late_readings"),
        )
        .orderBy("hour")
    )


def _has_data(endpoint: Column, raw_json: Column) -> Column:
    """True when a body holds at least one vehicle or route element."""
    found = F.when(endpoint == "getroutes", route_count(raw_json)).otherwise(F.size(vehicle_elements(raw_json)))
    return F.coalesce(found > 0, F.lit(False))


def feed_failure_rate(*envelope_tables: DataFrame) -> DataFrame:
    """Failed and data-less responses per endpoint and hour of ingestion.

    failed_calls: envelopes whose status is not "200". no_data_calls:
    successful envelopes without a single vehicle or route (error lists,
    empty arrays, malformed bodies). failure_rate_pct: failed share of all
    envelopes, half up to one decimal.
    """
    envelopes = envelope_tables[0]
    for more in envelope_tables[1:]:
        envelopes = envelopes.unionByName(more)
    envelopes = spread_for_parsing(envelopes.select("endpoint", "ingested_at", "http_status", "raw_json"))
    ok = F.coalesce(F.col("http_status") == "200", F.lit(False))
    flagged = envelopes.select(
        "endpoint",
        hour_start(F.col("ingested_at")).alias("hour"),
        (~ok).alias("failed"),
        (ok & ~_has_data(F.col("endpoint"), F.col("raw_json"))).alias("no_data"),
    )
    grouped = flagged.groupBy("endpoint", "hour").agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.count_if("failed").alias("failed_calls"),
        F.count_if("no_data").alias("no_data_calls"),
    )
    return grouped.select(
        "endpoint", "hour", "envelopes", "failed_calls", "no_data_calls",
        half_up_ratio_tenths(F.col("failed_calls"), F.col("envelopes")).alias("failure_rate_pct"),
    ).orderBy("endpoint", "hour")


def audit_stored_positions(envelopes: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys whose stored positions differ from what the raw envelopes give today.

    'missing' keys are only in the envelopes, 'unbacked' ones only in the table; of a
    'different' key, no stored row equals the rebuilt one, and differing_columns names the
    columns in which none even has its value. Repeated stored rows are counted before the
    join, so a key that was stored many times is one row there.
    """
    keys = null_safe_key_columns(POSITION_KEY)
    rebuilt = dedupe_keyed(parse_vehicle_positions(envelopes)).select(*keys, F.struct(*POSITION_COLUMNS).alias("rebuilt"))
    counted = stored.groupBy(*POSITION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    held = with_null_safe_key(counted, POSITION_KEY).select(*keys, F.struct(*POSITION_COLUMNS).alias("stored"), "n")
    names = [c for c in POSITION_COLUMNS if c not in POSITION_KEY]
    same = {c: F.col("stored")[c].eqNullSafe(F.col("rebuilt")[c]) for c in names}
    found = rebuilt.join(held, keys, "full_outer").groupBy(*keys).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("stored_rows"), F.max(F.col("rebuilt").isNotNull()).alias("rebuilt"),
        F.max(reduce(Column.__and__, same.values())).alias("equal"), *[F.max(s).alias(f"same_{c}") for c, s in same.items()])
    differing = F.array_compact(F.array(*[F.when(~F.col(f"same_{c}"), c) for c in names]))
    finding = F.when(F.col("stored_rows") == 0, "missing").when(~F.col("rebuilt"), "unbacked").when(~F.col("equal"), "different")
    return found.select(
        *[F.when(~F.col(f"_n_{k}"), F.col(f"_k_{k}")).alias(k) for k in POSITION_KEY], finding.alias("finding"), "stored_rows",
        F.when(finding == "different", differing).alias("differing_columns")).filter("finding is not null")


def vehicle_route_changes(positions: DataFrame, segment_seconds: int = DEFAULT_SEGMENT_SECONDS) -> DataFrame:
    """Route changes between a vehicle's consecutive readings, per hour.

    The speed derivation deliberately lags across routes (a bus changing
    route between shifts keeps its distance history); this audit shows how
    often that happens. One row per (hour of the later reading, from_route,
    to_route) with changes (readings whose previous reading of the same
    vehicle was on another route) and vehicles (distinct vehicles making
    that change). Only identified vehicles count: NULL ids stand for many
    different buses. The lag is the segmented one of the speed derivation,
    with the route as the final tie-breaker.
    """
    identified = positions.filter(F.col("vehicle_id").isNotNull()).select(
        "vehicle_id", "vehicle_timestamp", "ingested_at", "pattern_dist_ft", "route")
    lagged = with_previous_reading(identified, segment_seconds, extra=("route",))
    changed = lagged.filter(
        F.col("route").isNotNull() & F.col("previous_route").isNotNull() & (F.col("route") != F.col("previous_route")))
    return (
        changed.groupBy(hour_start(F.col("vehicle_timestamp")).alias("hour"),
                        F.col("previous_route").alias("from_route"), F.col("route").alias("to_route"))
        .agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("vehicle_id").alias("vehicles"))
        .orderBy(F.col("hour").asc_nulls_first(), "from_route", "to_route")
    )
