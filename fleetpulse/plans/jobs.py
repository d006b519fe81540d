"""Runnable jobs over a folder of input tables.

Each function takes a SparkSession and a folder holding the input tables
(vehicle_responses, route_responses, vehicle_positions, response_captures)
and returns a DataFrame. Read-only jobs compute straight from the folder.
Jobs that load tables do so in a fresh warehouse under the shared
checkpoint folder, so the folder itself is never written. Stored tables that
a load only reads are read in place, and rows that it adds are returned
together with the stored ones; only a whole refresh copies its tables first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators import kpis as kpi_ops
from fleetpulse.operators import audits, bunching, reports, routes, speeds, staging, trips
from fleetpulse.operators.faults import feed_faults
from fleetpulse.operators.route_history import route_history
from fleetpulse.operators.transfers import transfer_chances as connections
from fleetpulse.operators.trip_ends import predict_trip_ends as forecasts
from fleetpulse.plans import refresh, scrubbing
from fleetpulse.plans.dashboard import dashboard_panel_rows
from fleetpulse.plans.warehouse import (
    LOAD_COLUMN, Warehouse, append, create_if_absent, current_version, ensure_layers, ensure_namespace, read_envelopes,
    read_positions, replace, write_load,
)
from fleetpulse.sources import CAPTURES, POSITIONS, ROUTE_RESPONSES, VEHICLE_RESPONSES, read_input, table_path


def _kpis(spark: SparkSession, folder: str) -> DataFrame:
    positions = read_input(spark, folder, POSITIONS)
    dimension = routes.stage_route_dimension(read_input(spark, folder, ROUTE_RESPONSES))
    return kpi_ops.route_performance(positions, dimension)


def _latest_kpis(spark: SparkSession, folder: str) -> DataFrame:
    positions = read_input(spark, folder, POSITIONS)
    dimension = routes.stage_route_dimension(read_input(spark, folder, ROUTE_RESPONSES))
    return kpi_ops.latest_hour_performance(positions, dimension)


def seeded_warehouse(spark: SparkSession, folder: str, label: str, copied: tuple[str, ...] = (),
                     attached: tuple[str, ...] = ()) -> Warehouse:
    """A fresh warehouse holding copies of some stored tables, and others in place.

    Attached tables are the folder's own files: loads may read but not write them.
    """
    wh = Warehouse.fresh(spark, label)
    targets = {VEHICLE_RESPONSES: wh.vehicle_responses, ROUTE_RESPONSES: wh.route_responses,
               POSITIONS: wh.vehicle_positions}
    for name in attached:
        ensure_namespace(spark, wh, targets[name].split(".")[0])
        create_if_absent(spark, targets[name], read_input(spark, folder, name).schema, table_path(folder, name))
    ensure_layers(spark, wh)
    for name in copied:
        if name == POSITIONS:
            append(spark, read_input(spark, folder, name), targets[name])
        else:
            write_load(spark, read_input(spark, folder, name), targets[name], "stored")
    return wh


# Landing and loads ---------------------------------------------------------

def land_vehicle_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The raw vehicle table after appending the vehicle-feed captures."""
    wh = seeded_warehouse(spark, folder, "land-vehicles")
    refresh.land_captures(spark, wh, read_input(spark, folder, CAPTURES).filter(F.col("endpoint") == "getvehicles"))
    return read_input(spark, folder, VEHICLE_RESPONSES).unionByName(read_envelopes(spark, wh.vehicle_responses))


def land_route_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The raw route table after appending the route-list captures."""
    wh = seeded_warehouse(spark, folder, "land-routes")
    refresh.land_captures(spark, wh, read_input(spark, folder, CAPTURES).filter(F.col("endpoint") == "getroutes"))
    return read_input(spark, folder, ROUTE_RESPONSES).unionByName(read_envelopes(spark, wh.route_responses))


def stage_vehicle_positions(spark: SparkSession, folder: str) -> DataFrame:
    """The positions table after an insert-only merge of the raw history."""
    wh = seeded_warehouse(spark, folder, "stage-positions")
    append(spark, new_vehicle_positions(spark, folder), wh.vehicle_positions)
    return read_input(spark, folder, POSITIONS).unionByName(read_positions(spark, wh.vehicle_positions))


def rebuild_vehicle_positions(spark: SparkSession, folder: str) -> DataFrame:
    """The positions table built on a first run from the raw history alone."""
    wh = seeded_warehouse(spark, folder, "rebuild-positions")
    refresh.insert_new_positions(spark, wh, read_input(spark, folder, VEHICLE_RESPONSES), whole_history=True)
    return read_positions(spark, wh.vehicle_positions)


def stage_route_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The route dimension table replaced from the newest route envelope."""
    wh = seeded_warehouse(spark, folder, "stage-routes", attached=(ROUTE_RESPONSES,))
    refresh.stage_routes(spark, wh)
    return spark.table(wh.route_dimension)


def build_route_performance(spark: SparkSession, folder: str) -> DataFrame:
    """The KPI table replaced from the stored positions and route dimension."""
    wh = seeded_warehouse(spark, folder, "route-performance", attached=(ROUTE_RESPONSES, POSITIONS))
    refresh.stage_routes(spark, wh)
    refresh.build_route_performance(spark, wh)
    return spark.table(wh.route_performance)


def _refreshed(spark: SparkSession, folder: str, label: str) -> tuple[Warehouse, refresh.LoadCounts]:
    wh = seeded_warehouse(spark, folder, label, (VEHICLE_RESPONSES, ROUTE_RESPONSES, POSITIONS))
    counts = refresh.refresh_batch(spark, wh, read_input(spark, folder, CAPTURES))
    return wh, counts


def refresh_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The KPI table after one scheduled refresh over the stored tables and captures."""
    wh, _ = _refreshed(spark, folder, "refresh-batch")
    return spark.table(wh.route_performance)


def load_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written to each table by one batch refresh."""
    _, counts = _refreshed(spark, folder, "load-counts")
    return spark.createDataFrame(counts.as_rows(), "table_name string, rows_written bigint")


def dashboard_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Every dashboard panel, read from one stored KPI table, in long form."""
    return dashboard_panel_rows(build_route_performance(spark, folder))


# Staging without writes ----------------------------------------------------

def parse_vehicle_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings of every raw vehicle envelope, before deduplication."""
    return staging.parse_vehicle_positions(read_input(spark, folder, VEHICLE_RESPONSES))


def dedupe_vehicle_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed readings reduced to one row per vehicle and minute."""
    return staging.stage_positions(read_input(spark, folder, VEHICLE_RESPONSES))


def new_vehicle_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Staged readings whose key is not stored yet."""
    staged = staging.dedupe_keyed(staging.parse_vehicle_positions(read_input(spark, folder, VEHICLE_RESPONSES)))
    return staging.new_vehicle_positions(staged, read_input(spark, folder, POSITIONS))


def select_route_positions(spark: SparkSession, folder: str, routes_csv: str = "") -> DataFrame:
    """Stored positions on a comma-separated list of routes ("" keeps all)."""
    return staging.select_route_positions(read_input(spark, folder, POSITIONS), routes_csv)


def latest_route_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The newest raw route-list envelope."""
    return routes.latest_route_snapshot(read_input(spark, folder, ROUTE_RESPONSES))


def route_dimension_skip_failed(spark: SparkSession, folder: str) -> DataFrame:
    """The route dimension from the newest successful route list."""
    return routes.route_dimension_skip_failed(read_input(spark, folder, ROUTE_RESPONSES))


# Derived tables ------------------------------------------------------------

def _replaced(spark: SparkSession, folder: str, label: str, table: str, rows: DataFrame) -> DataFrame:
    """A derived table after replacing it with rows, in a fresh warehouse."""
    wh = seeded_warehouse(spark, folder, label)
    name = getattr(wh, table)
    replace(rows, name, wh.location_of(name))
    return spark.table(name)


def build_trip_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The table of trips driven, from the stored positions."""
    return _replaced(spark, folder, "trip-runs", "trip_runs", trips.trip_runs(read_input(spark, folder, POSITIONS)))


def build_route_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history of names, colours and displays, from all stored route lists."""
    history = route_history(read_input(spark, folder, ROUTE_RESPONSES))
    return _replaced(spark, folder, "route-history", "route_history", history)


def quarantine_feed_faults(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table of faults in the raw vehicle envelopes; staging is not touched."""
    return _replaced(spark, folder, "feed-faults", "feed_faults", feed_faults(read_input(spark, folder, VEHICLE_RESPONSES)))


def scrub_stored_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Both raw tables after masking the API keys stored in them."""
    wh = seeded_warehouse(spark, folder, "scrub", (VEHICLE_RESPONSES, ROUTE_RESPONSES))
    scrubbing.scrub_stored_keys(spark, wh)
    return read_envelopes(spark, wh.vehicle_responses).unionByName(read_envelopes(spark, wh.route_responses))


def land_with_new_column(spark: SparkSession, folder: str) -> DataFrame:
    """Both raw tables after landing captures whose envelopes also carry the numeric status."""
    wh = seeded_warehouse(spark, folder, "new-column")
    refresh.land_captures(spark, wh, read_input(spark, folder, CAPTURES), extra=("status",))
    landed = [spark.table(t).drop(LOAD_COLUMN) for t in (wh.vehicle_responses, wh.route_responses)]
    stored = [read_input(spark, folder, name) for name in (VEHICLE_RESPONSES, ROUTE_RESPONSES)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [*landed, *stored])


def refresh_kpi_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The route hours that one refresh added or corrected, with old and new values."""
    wh = seeded_warehouse(spark, folder, "kpi-changes", (VEHICLE_RESPONSES, ROUTE_RESPONSES, POSITIONS))
    refresh.build_route_hours(spark, wh)
    before = spark.read.parquet(current_version(spark, wh.location_of(wh.route_hours)))
    refresh.refresh_batch(spark, wh, read_input(spark, folder, CAPTURES))
    return kpi_ops.changed_route_hours(before, spark.table(wh.route_hours))


# Service quality -----------------------------------------------------------

def slow_route_miles(spark: SparkSession, folder: str) -> DataFrame:
    """Mean speed on each mile of a route and direction, stops included."""
    return trips.slow_route_miles(read_input(spark, folder, POSITIONS))


def rider_waits(spark: SparkSession, folder: str) -> DataFrame:
    """How long riders wait for the next bus, per route, direction and hour."""
    return trips.rider_waits(read_input(spark, folder, POSITIONS))


def bus_bunching(spark: SparkSession, folder: str) -> DataFrame:
    """How often buses run close behind another, per route and hour."""
    return bunching.bus_bunching(read_input(spark, folder, POSITIONS))


def transfer_chances(spark: SparkSession, folder: str) -> DataFrame:
    """Which routes a rider can change between on foot, how often in time, and how long the wait is."""
    return connections(read_input(spark, folder, POSITIONS))


def predict_trip_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts of the time to the trip's end for the latest day's readings, beside the true times."""
    return forecasts(read_input(spark, folder, POSITIONS))


def route_hours_vs_usual(spark: SparkSession, folder: str) -> DataFrame:
    """Every route hour beside the same hour of earlier days."""
    return kpi_ops.route_hours_vs_usual(route_hour_aggregates(spark, folder))


# Speeds and KPIs -----------------------------------------------------------

def vehicle_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored position with its previous reading and derived speed."""
    return speeds.vehicle_speeds(read_input(spark, folder, POSITIONS))


def route_hour_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly route KPIs of the stored positions, before names."""
    return kpi_ops.route_hour_aggregates(read_input(spark, folder, POSITIONS))


def route_performance_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly route KPIs straight from the raw envelopes, writing nothing.

    Staged positions are deduplicated, so one window per vehicle is safe and
    reads them once.
    """
    positions = staging.stage_positions(read_input(spark, folder, VEHICLE_RESPONSES))
    dimension = routes.stage_route_dimension(read_input(spark, folder, ROUTE_RESPONSES))
    return kpi_ops.route_performance(positions, dimension, segment_seconds=None)


def route_performance_skip_failed(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly route KPIs named from the newest successful route list."""
    dimension = routes.route_dimension_skip_failed(read_input(spark, folder, ROUTE_RESPONSES))
    return kpi_ops.route_performance(read_input(spark, folder, POSITIONS), dimension)


def latest_hour_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """KPI rows of the latest hour."""
    return _latest_kpis(spark, folder)


# Reports -------------------------------------------------------------------

def slowest_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten slowest routes of the latest hour."""
    return reports.slowest_routes(_latest_kpis(spark, folder), latest_only=True)


def slowest_routes_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The ten slowest routes of the latest hour, end to end from the raw envelopes."""
    return reports.slowest_routes(route_performance_from_raw(spark, folder))


def most_delayed_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most delayed routes of the latest hour with at least five observations."""
    return reports.most_delayed_routes(_latest_kpis(spark, folder), k=10, latest_only=True)


def most_delayed_routes_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's fifteen most delayed routes of the latest hour."""
    return reports.most_delayed_routes(_latest_kpis(spark, folder), k=15, latest_only=True)


def network_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Network speed, delay rate and active buses per hour."""
    return reports.network_trend(_kpis(spark, folder))


def network_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One-row network snapshot of the latest hour."""
    return reports.network_overview(_latest_kpis(spark, folder), latest_only=True)


def speed_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Routes of the latest hour with at least five observations, slowest first."""
    return reports.speed_ranking(_latest_kpis(spark, folder), latest_only=True)


def busiest_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten routes with the most active vehicles in the latest hour."""
    return reports.busiest_routes(_latest_kpis(spark, folder), latest_only=True)


def route_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Speed and delay per named route and hour."""
    return reports.route_heatmap(_kpis(spark, folder))


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope count and freshness of the raw vehicle table per endpoint."""
    return reports.ingest_summary(read_input(spark, folder, VEHICLE_RESPONSES))


def route_snapshot_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Route counts of the five newest route-list envelopes."""
    return reports.route_snapshot_audit(read_input(spark, folder, ROUTE_RESPONSES))


def route_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the twenty routes with most stored positions."""
    return reports.route_profile(read_input(spark, folder, POSITIONS))


def route_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The first twenty routes of the current dimension in text order."""
    return reports.route_listing(routes.stage_route_dimension(read_input(spark, folder, ROUTE_RESPONSES)))


# Feed-health audits --------------------------------------------------------

def ingest_latency(spark: SparkSession, folder: str) -> DataFrame:
    """How late stored readings reached the raw tables, per hour."""
    return audits.ingest_latency(read_input(spark, folder, POSITIONS))


def feed_failure_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Failed and data-less responses per endpoint and hour, across both raw tables."""
    return audits.feed_failure_rate(read_input(spark, folder, VEHICLE_RESPONSES),
                                    read_input(spark, folder, ROUTE_RESPONSES))


def audit_stored_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored positions that are missing, unbacked or different, against the raw history."""
    return audits.audit_stored_positions(read_input(spark, folder, VEHICLE_RESPONSES), read_input(spark, folder, POSITIONS))


def vehicle_route_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Route changes between consecutive readings of stored positions, per hour."""
    return audits.vehicle_route_changes(read_input(spark, folder, POSITIONS))
