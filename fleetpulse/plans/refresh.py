"""The scheduled refresh as four loads over everything stored.

land -> stage positions -> rebuild routes -> rebuild KPIs. Each load reads
the tables the previous one wrote, so every step starts from stored data
and a lost executor only ever repeats the current step's tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import day_of
from fleetpulse.operators.kpis import attach_route_names, changed_days, route_hour_aggregates, route_hours_of_days
from fleetpulse.operators.landing import ROUTES_ENDPOINT, VEHICLES_ENDPOINT, envelopes_from_captures
from fleetpulse.operators.routes import route_dimension_skip_failed, stage_route_dimension
from fleetpulse.operators.staging import dedupe_keyed, new_vehicle_positions, parse_vehicle_positions
from fleetpulse.plans.warehouse import (
    DAY_COLUMN, LOAD_COLUMN, Warehouse, append, attach_if_stored, ensure_layers, landed_loads, loads_of, new_load_id,
    open_table, read_envelopes, record_loads, replace, shared_scratch, write_load,
)
from fleetpulse.schemas import ENVELOPE_COLUMNS


@dataclass
class LoadCounts:
    """Rows written per table by one refresh; 0 when a step wrote nothing."""

    vehicle_responses: int = 0
    route_responses: int = 0
    vehicle_positions: int = 0
    route_dimension: int = 0
    route_performance: int = 0

    def as_rows(self) -> list[tuple[str, int]]:
        return [(name, int(getattr(self, name))) for name in (
            "vehicle_responses", "route_responses", "vehicle_positions", "route_dimension", "route_performance")]


def land_captures(spark: SparkSession, warehouse: Warehouse, captures: DataFrame,
                  counts: LoadCounts | None = None, load_id: str | None = None,
                  extra: tuple[str, ...] = ()) -> LoadCounts:
    """Append one envelope per capture to the matching raw table.

    All envelopes of one landing share a load id; landing again under the
    same id replaces that load instead of duplicating it. Capture columns
    named in extra are stored too: the raw tables gain them, earlier loads and
    later ones without them hold NULL there.
    """
    counts = counts or LoadCounts()
    ensure_layers(spark, warehouse)
    load_id = load_id or new_load_id("land")
    counts.vehicle_responses += write_load(
        spark, envelopes_from_captures(captures, VEHICLES_ENDPOINT, extra), warehouse.vehicle_responses, load_id)
    counts.route_responses += write_load(
        spark, envelopes_from_captures(captures, ROUTES_ENDPOINT, extra), warehouse.route_responses, load_id)
    return counts


def stored_positions_near(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """The stored positions on the days of the staged ones: a filter on the partitions.

    Only the distinct days reach the driver, NULL among them.
    """
    days = [r[0] for r in staged.select(day_of(F.col("vehicle_timestamp"))).distinct().collect()]
    same_day = F.col(DAY_COLUMN).isin([d for d in days if d is not None])
    return stored.filter(same_day | F.col(DAY_COLUMN).isNull() if None in days else same_day)


def insert_new_positions(spark: SparkSession, warehouse: Warehouse, envelopes: DataFrame, whole_history: bool = False) -> int:
    """Insert-only merge of the envelopes' staged positions; rows inserted.

    The positions table is created with its declared schema on the first
    run (or re-attached from its folder). Keys already stored (NULL matching
    NULL) are never updated, so a second run over the same envelopes
    inserts nothing; against an empty table the anti join is trivial.

    The staged rows are written to the checkpoint folder first, to learn their
    days: of the stored table, only those are read. The whole raw history
    touches every day, so it is merged without that step.
    """
    ensure_layers(spark, warehouse)
    staged = dedupe_keyed(parse_vehicle_positions(envelopes.select(*ENVELOPE_COLUMNS)))
    stored = spark.table(warehouse.vehicle_positions)
    if not whole_history and DAY_COLUMN in stored.columns:
        shared_scratch(spark)
        staged = staged.checkpoint()
        stored = stored_positions_near(stored, staged)
    rows = new_vehicle_positions(staged, stored)
    return append(spark, rows, warehouse.vehicle_positions)


def stage_vehicle_positions(spark: SparkSession, warehouse: Warehouse, full: bool = False) -> int:
    """Stage the raw vehicle history into the positions table; rows inserted.

    The result is that of staging the whole history, but only the loads not
    yet staged are read: a load staged before has each of its keys stored
    already, so staging it again would insert nothing. The loads to stage
    are the raw table's partitions without those in a small ledger, and the
    filter on the load partition column prunes the scan to them. With
    full=True, or on a first run, every load is staged.
    """
    ensure_layers(spark, warehouse)
    raw = warehouse.vehicle_responses
    landed = landed_loads(spark, raw)
    staged_before = loads_of(spark, warehouse.staged_loads, raw)
    whole_history = full or staged_before.limit(1).count() == 0
    if not whole_history:
        pending = landed.join(staged_before, LOAD_COLUMN, "left_anti")
        # Bounded: one id per load landed since the last staging.
        load_ids = sorted(r[0] for r in pending.collect())
        if not load_ids:
            return 0
        envelopes = spark.table(raw).filter(F.col(LOAD_COLUMN).isin(load_ids)).select(*ENVELOPE_COLUMNS)
    else:
        load_ids = sorted(r[0] for r in landed.collect())
        envelopes = read_envelopes(spark, raw)
    rows = insert_new_positions(spark, warehouse, envelopes, whole_history)
    if load_ids:
        record_loads(spark, warehouse.staged_loads, raw, [(load_id, 0) for load_id in load_ids])
    return rows


def stage_routes(spark: SparkSession, warehouse: Warehouse, skip_failed: bool = False) -> int:
    """Replace the route dimension from the raw route history."""
    ensure_layers(spark, warehouse)
    envelopes = read_envelopes(spark, warehouse.route_responses)
    dimension = route_dimension_skip_failed(envelopes) if skip_failed else stage_route_dimension(envelopes)
    return replace(dimension, warehouse.route_dimension, warehouse.location_of(warehouse.route_dimension))


def build_route_hours(spark: SparkSession, warehouse: Warehouse, full: bool = False) -> None:
    """Bring the hourly route KPIs in line with the stored positions.

    Only the days that new readings affect are computed; the rows of all others
    are carried over into the new version of the table. The result is that of
    computing everything, as on a first run or with full=True.
    """
    ensure_layers(spark, warehouse)
    table, location = warehouse.route_hours, warehouse.location_of(warehouse.route_hours)
    positions, day = spark.table(warehouse.vehicle_positions), F.col(DAY_COLUMN)
    if full or DAY_COLUMN not in positions.columns or not attach_if_stored(spark, table, location):
        replace(route_hour_aggregates(positions), table, location)
        return
    stored = spark.table(table)
    days = changed_days(positions, day, stored)
    if days:
        changed = F.when(F.col("hour").isNull(), None in days).otherwise(
            day_of(F.col("hour")).isin([d for d in days if d is not None]))
        replace(stored.filter(~changed).unionByName(route_hours_of_days(positions, day, days)), table, location)


def build_route_performance(spark: SparkSession, warehouse: Warehouse, full: bool = False) -> int:
    """Replace the KPI table from the stored positions and dimension.

    Current route names apply to all hours, so they are attached anew each time.
    """
    build_route_hours(spark, warehouse, full)
    dimension = open_table(spark, warehouse.route_dimension, warehouse.location_of(warehouse.route_dimension))
    kpis = attach_route_names(spark.table(warehouse.route_hours), dimension)
    return replace(kpis, warehouse.route_performance, warehouse.location_of(warehouse.route_performance))


def refresh_batch(spark: SparkSession, warehouse: Warehouse, captures: DataFrame,
                  skip_failed_routes: bool = False) -> LoadCounts:
    """Land captures, stage positions, rebuild routes and KPIs, in order."""
    counts = land_captures(spark, warehouse, captures)
    counts.vehicle_positions = stage_vehicle_positions(spark, warehouse)
    counts.route_dimension = stage_routes(spark, warehouse, skip_failed_routes)
    counts.route_performance = build_route_performance(spark, warehouse)
    return counts
