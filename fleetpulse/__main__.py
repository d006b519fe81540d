"""Command line for spark-submit: the scheduled refresh, the stream, reports.

    spark-submit fleetpulse/__main__.py --root s3a://bucket/transit refresh --captures s3a://bucket/captures/
    spark-submit fleetpulse/__main__.py --root s3a://bucket/transit stream \
        --captures s3a://bucket/captures/ --checkpoint s3a://bucket/checkpoints/refresh
    spark-submit fleetpulse/__main__.py --root s3a://bucket/transit report slowest_routes

The package must be importable (installed, or shipped with --py-files);
`python -m fleetpulse ...` takes the same arguments. The warehouse
namespaces default to transit_raw, transit_stage and transit_gold.
On a cluster, spark.checkpoint.dir must name a folder that all executors share.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators import audits, reports
from fleetpulse.plans import refresh
from fleetpulse.plans.dashboard import dashboard_panel_rows
from fleetpulse.plans.warehouse import Warehouse, ensure_layers, open_table, read_envelopes
from fleetpulse.sources import read_captures
from fleetpulse.streaming.incremental import start_incremental_refresh

KPI_REPORTS = {
    "slowest_routes": reports.slowest_routes,
    "most_delayed_routes": reports.most_delayed_routes,
    "network_trend": reports.network_trend,
    "network_overview": reports.network_overview,
    "speed_ranking": reports.speed_ranking,
    "busiest_routes": reports.busiest_routes,
    "route_heatmap": reports.route_heatmap,
    "latest_hour_kpis": reports.latest_hour_kpis,
    "dashboard_panels": dashboard_panel_rows,
}


def _warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(root=args.root, raw=args.raw, stage=args.stage, gold=args.gold)


def _report(spark: SparkSession, wh: Warehouse, name: str):
    ensure_layers(spark, wh)
    if name in KPI_REPORTS:
        return KPI_REPORTS[name](open_table(spark, wh.route_performance, wh.location_of(wh.route_performance)))
    if name == "ingest_summary":
        return reports.ingest_summary(read_envelopes(spark, wh.vehicle_responses))
    if name == "route_snapshot_audit":
        return reports.route_snapshot_audit(read_envelopes(spark, wh.route_responses))
    if name == "route_profile":
        return reports.route_profile(spark.table(wh.vehicle_positions))
    if name == "route_listing":
        return reports.route_listing(open_table(spark, wh.route_dimension, wh.location_of(wh.route_dimension)))
    if name == "ingest_latency":
        return audits.ingest_latency(spark.table(wh.vehicle_positions))
    if name == "vehicle_route_changes":
        return audits.vehicle_route_changes(spark.table(wh.vehicle_positions))
    if name == "feed_failure_rate":
        return audits.feed_failure_rate(read_envelopes(spark, wh.vehicle_responses),
                                        read_envelopes(spark, wh.route_responses))
    raise SystemExit(f"unknown report {name}")


REPORTS = sorted([*KPI_REPORTS, "ingest_summary", "route_snapshot_audit", "route_profile", "route_listing",
                  "ingest_latency", "feed_failure_rate", "vehicle_route_changes"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetpulse", description=__doc__.split("\n")[0])
    parser.add_argument("--root", required=True, help="storage root of the warehouse")
    parser.add_argument("--raw", default="transit_raw")
    parser.add_argument("--stage", default="transit_stage")
    parser.add_argument("--gold", default="transit_gold")
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("refresh", help="land captures, stage, rebuild routes and KPIs")
    run.add_argument("--captures", required=True,
                     help="capture files of this run; every capture given is landed (use the stream to track files)")
    run.add_argument("--format", default="parquet", help="capture file format (parquet or json)")
    run.add_argument("--skip-failed-routes", action="store_true")
    run.add_argument("--full", action="store_true", help="restage the whole raw history")

    stream = sub.add_parser("stream", help="the incremental refresh as a stream")
    stream.add_argument("--captures", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--available-now", action="store_true", help="drain and stop")
    stream.add_argument("--skip-failed-routes", action="store_true")

    rep = sub.add_parser("report", help="print a report as JSON lines")
    rep.add_argument("name", choices=REPORTS)
    rep.add_argument("--limit", type=int, help="rows to print; all if not given")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"fleetpulse-{args.command}").getOrCreate()
    wh = _warehouse(args)
    if args.command == "refresh":
        captures = read_captures(spark, args.captures, args.format)
        counts = refresh.land_captures(spark, wh, captures)
        counts.vehicle_positions = refresh.stage_vehicle_positions(spark, wh, full=args.full)
        counts.route_dimension = refresh.stage_routes(spark, wh, args.skip_failed_routes)
        counts.route_performance = refresh.build_route_performance(spark, wh)
        print(json.dumps(dict(counts.as_rows())))
    elif args.command == "stream":
        query = start_incremental_refresh(spark, wh, args.captures, args.checkpoint,
                                          skip_failed_routes=args.skip_failed_routes,
                                          available_now=args.available_now)
        query.awaitTermination()
    else:
        found = _report(spark, wh, args.name)
        found = found if args.limit is None else found.limit(args.limit)
        for row in found.select(F.to_json(F.struct("*"))).toLocalIterator():
            print(row[0])


if __name__ == "__main__":
    main()
