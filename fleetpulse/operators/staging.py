"""Raw vehicle envelopes to typed, deduplicated positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import null_safe_key_columns, parse_feed_time, vehicle_elements, with_null_safe_key
from fleetpulse.functions.payload import finite, number_text
from fleetpulse.schemas import POSITION_COLUMNS, POSITION_KEY


def spread_for_parsing(envelopes: DataFrame) -> DataFrame:
    """Spread a raw table over the cluster's cores if its scan is narrower.

    Parsing JSON is the costly step of staging. A raw table stored in a few
    large row groups scans as a few tasks, which would parse serially; such
    an input is redistributed round-robin first. A wide scan, the normal
    case for a large table, is left as it is and costs no extra shuffle.
    """
    cores = envelopes.sparkSession.sparkContext.defaultParallelism
    if envelopes.rdd.getNumPartitions() < cores:
        return envelopes.repartition(cores)
    return envelopes


def parse_vehicle_positions(envelopes: DataFrame) -> DataFrame:
    """One typed reading per vehicle element of every envelope.

    http_status is not consulted: error, malformed and empty bodies simply
    hold no readings. A repeated envelope repeats its readings. Text fields
    are kept as sent; coordinates and heading are cast from their text and a
    bad value nulls only that column.
    """
    envelopes = spread_for_parsing(envelopes.select("ingested_at", "raw_json"))
    return envelopes.select("ingested_at", F.explode(vehicle_elements(F.col("raw_json"))).alias("v")).select(
        "ingested_at", *typed_fields(F.col("v")))


def typed_fields(v: Column) -> list[Column]:
    """The position columns of a vehicle element, all but ingested_at."""
    return [
        v["vid"].alias("vehicle_id"),
        parse_feed_time(v["tmstmp"]).alias("vehicle_timestamp"),
        v["rt"].alias("route"),
        v["des"].alias("destination"),
        number_text(v["lat"], "double").alias("latitude"),
        number_text(v["lon"], "double").alias("longitude"),
        number_text(v["hdg"], "int").alias("heading_degrees"),
        finite(v["spd"]).alias("speed_mph"),
        finite(v["pdist"]).alias("pattern_dist_ft"),
        v["dly"].alias("is_delayed"),
        v["tatripid"].alias("trip_id"),
        v["tablockid"].alias("block_id"),
        v["zone"].alias("zone"),
    ]


def _survivor_order() -> list[Column]:
    """Order that puts the surviving copy of a key first.

    Earliest ingested_at first, then the other columns in table order, each
    ascending with NULLs last.
    """
    return [F.col(c).asc_nulls_last() for c in POSITION_COLUMNS if c not in POSITION_KEY]


def dedupe_keyed(parsed: DataFrame) -> DataFrame:
    """One row per null-safe key, keeping the materialised key columns.

    The first row per key in survivor order, a whole input row. Spark plans
    the row_number = 1 filter with a per-group limit on both sides of the
    shuffle, so copies of a key (a reading repeated across envelopes, or a
    hot NULL key) are cut to one per map task before they are shuffled.
    """
    keys = null_safe_key_columns(POSITION_KEY)
    first = Window.partitionBy(*keys).orderBy(*_survivor_order())
    return (
        with_null_safe_key(parsed, POSITION_KEY)
        .withColumn("_survivor", F.row_number().over(first))
        .filter(F.col("_survivor") == 1)
        .select(*keys, *POSITION_COLUMNS)
    )


def dedupe_vehicle_positions(parsed: DataFrame) -> DataFrame:
    """One row per (vehicle_id, vehicle_timestamp), NULL equal to NULL.

    The survivor has the earliest ingested_at; remaining ties go to the
    smallest values of the other columns in table order, NULLs last.
    """
    return dedupe_keyed(parsed).select(*POSITION_COLUMNS)


def newest_positions(positions: DataFrame) -> DataFrame:
    """One whole row per identified vehicle: its newest timed position.

    Among copies of that reading the survivor is the same as in deduplication, so the rows may
    come in any order and number of parts: the newest of the parts' newest is the newest of all.
    """
    newest = Window.partitionBy("vehicle_id").orderBy(F.desc("vehicle_timestamp"), *_survivor_order())
    timed = positions.select(*POSITION_COLUMNS).dropna(subset=POSITION_KEY)
    return timed.select("*", F.row_number().over(newest).alias("_place")).filter("_place = 1").select(*POSITION_COLUMNS)


def stage_positions(envelopes: DataFrame) -> DataFrame:
    """Parse and deduplicate raw vehicle envelopes: the staged positions."""
    return dedupe_vehicle_positions(parse_vehicle_positions(envelopes))


def new_vehicle_positions(staged_keyed: DataFrame, stored: DataFrame) -> DataFrame:
    """Staged rows whose key matches no stored row (NULL matches NULL).

    staged_keyed comes from dedupe_keyed. The stored keys are reduced to
    distinct values first, so repeated stored rows neither grow the shuffle
    nor skew the join, and the join hashes on the same materialised key
    columns as the deduplicating aggregate, reusing its partitioning.
    """
    keys = null_safe_key_columns(POSITION_KEY)
    stored_keys = with_null_safe_key(stored.select(*POSITION_KEY), POSITION_KEY).select(*keys).distinct()
    return staged_keyed.join(stored_keys, on=keys, how="left_anti").select(*POSITION_COLUMNS)


def parse_route_list(routes_csv: str | None) -> list[str]:
    """Route ids from a comma-separated parameter, trimmed, blanks dropped."""
    items = [item.strip(" \t") for item in (routes_csv or "").split(",")]
    return sorted({item for item in items if item})


def select_route_positions(positions: DataFrame, routes_csv: str = "") -> DataFrame:
    """Positions on the listed routes; an empty list keeps every route.

    Items match the stored route exactly; a NULL route never matches. The
    filter is an IN list, which Spark pushes into the Parquet scan.
    """
    routes = parse_route_list(routes_csv)
    if not routes:
        return positions
    return positions.filter(F.col("route").isin(routes))
