"""Dirty payloads, NULL handling and the decisions behind them."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import kpis, landing, reports, routes, staging
from fleetpulse.operators.speeds import vehicle_speeds
from tests.builders import (
    at, captures, envelopes, positions, routes_body, vehicle, vehicles_body,
)


def staged_from(spark, *bodies):
    rows = [(at("08:00") + timedelta(minutes=i), "200", b) for i, b in enumerate(bodies)]
    return staging.stage_positions(envelopes(spark, rows))


def test_bodies_without_readings(spark):
    bodies = [
        '{"error":"500 Server Error for url: https://feed.example/api?key=***"}',
        '{"bustime-response":{"vehicle":[{"vid":"1","tmstmp":"20240115 08:00"}',
        '{"bustime-response":{"error":[{"msg":"No data found"}]}}',
        '{"bustime-response":{"vehicle":[]}}',
    ]
    env = envelopes(spark, [(at("08:00"), "200", b) for b in bodies])
    assert staging.parse_vehicle_positions(env).count() == 0
    assert reports.ingest_summary(env).first().batch_rows == 4


def test_lone_object_and_unknown_fields(spark):
    body = '{"bustime-response":{"vehicle":{"vid":"7","tmstmp":"20240115 08:00","psgld":"FULL","pdist":5}}}'
    rows = staged_from(spark, body).collect()
    assert [(r.vehicle_id, r.pattern_dist_ft) for r in rows] == [("7", 5.0)]


def test_wrong_types_null_only_their_field(spark):
    el = vehicle("8", "20240115 08:00:30", "4", "12", "true", hdg="", spd=25)
    row = staged_from(spark, vehicles_body(el)).first()
    assert row.vehicle_id == "8" and row.route == "4"
    assert row.vehicle_timestamp is None and row.pattern_dist_ft is None and row.is_delayed is None
    assert row.heading_degrees is None and row.speed_mph == 25.0


def test_error_list_beside_vehicles(spark):
    body = ('{"bustime-response":{"vehicle":[{"vid":"9","tmstmp":"20240115 08:00"}],'
            '"error":[{"vid":"10","msg":"No data found"}]}}')
    assert [r.vehicle_id for r in staged_from(spark, body).collect()] == ["9"]


def test_text_kept_byte_for_byte(spark):
    el = vehicle(" V 1 ", at("08:00"), "10 ", 1, False, des="São Bento  Plaza ")
    row = staged_from(spark, vehicles_body(el)).first()
    assert (row.vehicle_id, row.route, row.destination) == (" V 1 ", "10 ", "São Bento  Plaza ")


def test_null_distance_breaks_two_speeds(spark):
    pos = positions(spark, [
        {"ingested_at": at("08:01"), "vehicle_id": "A", "vehicle_timestamp": at("08:00"), "pattern_dist_ft": 100.0},
        {"ingested_at": at("08:06"), "vehicle_id": "A", "vehicle_timestamp": at("08:05"), "pattern_dist_ft": None},
        {"ingested_at": at("08:11"), "vehicle_id": "A", "vehicle_timestamp": at("08:10"), "pattern_dist_ft": 900.0},
        {"ingested_at": at("08:16"), "vehicle_id": "A", "vehicle_timestamp": at("08:15"), "pattern_dist_ft": 2418.0},
    ])
    got = [r.derived_speed_mph for r in vehicle_speeds(pos).orderBy("vehicle_timestamp").collect()]
    assert got == [None, None, None, 3.4]


def test_overnight_gap_gives_low_speed(spark):
    night = datetime(2024, 1, 16, 5, 0)
    pos = positions(spark, [
        {"ingested_at": at("23:01"), "vehicle_id": "A", "vehicle_timestamp": at("23:00"), "pattern_dist_ft": 100.0},
        {"ingested_at": night, "vehicle_id": "A", "vehicle_timestamp": night, "pattern_dist_ft": 5380.0},
    ])
    got = [r.derived_speed_mph for r in vehicle_speeds(pos).orderBy("vehicle_timestamp").collect()]
    assert got == [None, 0.2]


def test_all_null_delay_flags(spark):
    pos = positions(spark, [
        {"ingested_at": at("08:01"), "vehicle_id": "A", "vehicle_timestamp": at("08:00"), "route": "5"},
        {"ingested_at": at("08:06"), "vehicle_id": "A", "vehicle_timestamp": at("08:05"), "route": "5"},
    ])
    agg = kpis.route_hour_aggregates(pos).first()
    assert (agg.delayed_obs_count, agg.delay_rate_pct) == (0, 0.0)
    assert reports.route_profile(pos).first().delayed_count is None


def test_observation_thresholds(spark):
    rows = []
    for route, n in (("r2", 2), ("r3", 3), ("r4", 4), ("r5", 5)):
        for i in range(n):
            t = at("08:00") + timedelta(minutes=5 * i)
            rows.append({"ingested_at": t, "vehicle_id": f"{route}-{i}", "vehicle_timestamp": t, "route": route})
    pos = positions(spark, rows)
    dim = spark.createDataFrame([(at("07:00"), r, f"Name {r}", "#000000", r) for r in ("r2", "r3", "r4", "r5")],
                                "snapshot_at timestamp, route_id string, route_name string, route_color string, "
                                "route_display string")
    gold = kpis.route_performance(pos, dim)
    assert sorted(r.route_name for r in reports.route_heatmap(gold).collect()) == ["Name r3", "Name r4", "Name r5"]
    assert [r.route for r in reports.speed_ranking(gold).collect()] == ["r5"]
    assert [r.route for r in reports.most_delayed_routes(gold).collect()] == ["r5"]


def test_failed_newest_snapshot(spark):
    raw = envelopes(spark, [
        (at("08:00"), "200", routes_body(("1", "One"))),
        (at("09:00"), "unknown", '{"error":"503 for url: https://feed.example/api?key=***"}'),
    ], endpoint="getroutes")
    assert routes.stage_route_dimension(raw).count() == 0
    assert [r.route_id for r in routes.route_dimension_skip_failed(raw).collect()] == ["1"]


def test_route_listed_twice_doubles_gold_rows(spark):
    raw = envelopes(spark, [(at("08:00"), "200", routes_body(("1", "One"), ("1", "Uno")))], endpoint="getroutes")
    pos = positions(spark, [{"ingested_at": at("08:01"), "vehicle_id": "A", "vehicle_timestamp": at("08:00"),
                             "route": "1"}])
    gold = kpis.route_performance(pos, routes.stage_route_dimension(raw))
    assert sorted(r.route_name for r in gold.collect()) == ["One", "Uno"]


def test_failed_capture_is_masked(spark):
    # Made-up API key and URL.
    cap = captures(spark, [
        (at("08:00"), "getvehicles", 503, None,
         "503 Server Error for url: https://feed.example/api?key=abc123&rt=4 and key=zz9"),
        (at("08:05"), "getvehicles", None, None, None),
        (at("08:10"), "getvehicles", 200, '{"bustime-response":{"vehicle":[]}}', None),
    ])
    rows = landing.envelopes_from_captures(cap, "getvehicles").orderBy("ingested_at").collect()
    assert [r.http_status for r in rows] == ["503", "unknown", "200"]
    assert "abc123" not in rows[0].raw_json and "zz9" not in rows[0].raw_json
    assert rows[0].raw_json == ('{"error":"503 Server Error for url: https://feed.example/api?key=***&rt=4 '
                                'and key=***"}')
    assert rows[1].raw_json == '{"error":""}'
    assert rows[2].raw_json == '{"bustime-response":{"vehicle":[]}}'


def test_time_is_wall_clock_whatever_the_session_zone(spark):
    body = vehicles_body(vehicle("A", "20241103 01:55", "1", 100, False), vehicle("A", "20241103 02:00", "1", 600, False))
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "US/Central")
    try:
        staged = staged_from(spark, body)
        rows = vehicle_speeds(staged).orderBy(F.unix_seconds("vehicle_timestamp")).collect()
        secs = [r.elapsed_seconds for r in rows]
        hours = kpis.route_hour_aggregates(staged).select(F.unix_seconds("hour")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert secs == [None, 300]
    start = int(datetime(2024, 11, 3, 1, 0).replace(tzinfo=timezone.utc).timestamp())
    assert sorted(h[0] for h in hours) == [start, start + 3600]


def test_route_filter(spark):
    pos = positions(spark, [{"ingested_at": at("08:00"), "route": r} for r in ("10", "20", "30", "10 ", None)])
    assert staging.parse_route_list(" 10, ,20\t,10") == ["10", "20"]
    assert sorted(r.route for r in staging.select_route_positions(pos, " 10, ,20").collect()) == ["10", "20"]
    assert staging.select_route_positions(pos, "").count() == 5
    assert staging.select_route_positions(pos, " , ").count() == 5


def test_empty_kpis_overview(spark):
    pos = positions(spark, [])
    dim = routes.stage_route_dimension(envelopes(spark, [], endpoint="getroutes"))
    gold = kpis.route_performance(pos, dim)
    assert [tuple(r) for r in reports.network_overview(gold).collect()] == [(None, 0, None, None, None)]
    assert reports.slowest_routes(gold).count() == 0


@pytest.mark.parametrize("text", ["20240115 8:05", "2024011508:05", "20240230 08:00", "20240115 24:00", ""])
def test_bad_times_are_null(spark, text):
    row = staged_from(spark, vehicles_body(vehicle("A", text, "1", 1, False))).first()
    assert row.vehicle_timestamp is None


def test_ingest_latency_ignores_session_zone(spark):
    from fleetpulse.operators import audits
    pos = positions(spark, [
        # Made-up readings: 08:00 Central wall-clock in winter is 14:00 UTC.
        {"ingested_at": datetime(2024, 1, 15, 14, 2), "vehicle_id": "A", "vehicle_timestamp": at("08:00")},
        {"ingested_at": datetime(2024, 1, 15, 16, 0), "vehicle_id": "B", "vehicle_timestamp": at("08:30")},
    ])
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = audits.ingest_latency(pos).first()
            results.append((r.readings, r.median_latency_seconds, r.max_latency_seconds, r.late_readings))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert results == [(2, 120, 5400, 1), (2, 120, 5400, 1)]


def test_json_lines_captures(spark, tmp_path):
    import json as _json
    from fleetpulse.sources import read_captures
    # Made-up captures as a capture process would write them, one JSON object per line.
    lines = [
        {"captured_at": "2024-01-15T08:00:00Z", "endpoint": "getvehicles", "status": 200,
         "body": vehicles_body(vehicle("A", at("08:00"), "1", 10, False)), "error": None},
        {"captured_at": "2024-01-15T08:05:00Z", "endpoint": "getvehicles", "status": None, "body": None,
         "error": "timeout for url: https://feed.example/api?key=made-up-key&rt=1"},
    ]
    (tmp_path / "captures.jsonl").write_text("\n".join(_json.dumps(x) for x in lines))
    cap = read_captures(spark, str(tmp_path), "json")
    rows = landing.envelopes_from_captures(cap, "getvehicles").orderBy("ingested_at").collect()
    assert [r.ingested_at for r in rows] == [at("08:00"), at("08:05")]
    assert [r.http_status for r in rows] == ["200", "unknown"]
    assert "made-up-key" not in rows[1].raw_json
    assert staging.parse_vehicle_positions(landing.envelopes_from_captures(cap, "getvehicles")).count() == 1
