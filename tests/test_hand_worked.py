"""A small case whose every number was worked out by hand."""

from datetime import datetime

import pytest

from fleetpulse.operators import kpis, reports, routes, staging
from tests.builders import at, hand_worked_route_envelopes, hand_worked_vehicle_envelopes


@pytest.fixture(scope="module")
def gold(spark):
    positions = staging.stage_positions(hand_worked_vehicle_envelopes(spark))
    dimension = routes.stage_route_dimension(hand_worked_route_envelopes(spark))
    return kpis.route_performance(positions, dimension).cache()


def test_late_repeat_is_dropped(spark):
    staged = staging.stage_positions(hand_worked_vehicle_envelopes(spark))
    assert staged.count() == 10
    v1 = staged.filter("vehicle_id = 'V1' AND pattern_dist_ft = 9999").count()
    assert v1 == 0


def test_speeds(spark):
    from fleetpulse.operators.speeds import vehicle_speeds
    staged = staging.stage_positions(hand_worked_vehicle_envelopes(spark))
    got = {(r.vehicle_id, r.vehicle_timestamp.strftime("%H:%M")): r.derived_speed_mph
           for r in vehicle_speeds(staged).collect()}
    assert got == {
        ("V1", "08:00"): None, ("V1", "08:05"): 10.0, ("V1", "08:10"): 20.0, ("V1", "08:15"): None,
        ("V1", "08:20"): None, ("V1", "08:25"): 6.0, ("V2", "08:50"): None, ("V2", "08:55"): 3.0,
        ("V2", "09:00"): 5.0, ("V3", "09:00"): None,
    }


def test_kpi_rows(gold):
    got = sorted(tuple(r) for r in gold.collect())
    assert got == sorted([
        (at("08:00"), "10", "Harbor", "#336699", 8, 2, 9.8, 6.0, 25.0, 2),
        (at("09:00"), "20", "Summit", "#336699", 1, 1, 5.0, 5.0, 100.0, 1),
        (at("09:00"), "99", None, None, 1, 1, None, None, 0.0, 0),
    ])


def test_current_hour_reports(gold):
    assert [r.route for r in reports.slowest_routes(gold).collect()] == ["99", "20"]
    assert reports.most_delayed_routes(gold).count() == 0
    assert reports.speed_ranking(gold).count() == 0
    assert reports.most_delayed_routes(gold, k=15).count() == 0
    assert [r.route for r in reports.busiest_routes(gold).collect()] == ["20", "99"]
    assert [tuple(r) for r in reports.network_overview(gold).collect()] == [(at("09:00"), 2, 2, 5.0, 50.0)]


def test_trend_and_heatmap(gold):
    assert [tuple(r) for r in reports.network_trend(gold).collect()] == [
        (at("08:00"), 9.8, 25.0, 2), (at("09:00"), 5.0, 50.0, 2)]
    assert [tuple(r) for r in reports.route_heatmap(gold).collect()] == [(at("08:00"), "Harbor", 9.8, 25.0, 2)]


def test_audits(spark):
    raw_routes = hand_worked_route_envelopes(spark)
    assert [r.route_count for r in reports.route_snapshot_audit(raw_routes).collect()] == [2, 1]
    dim = routes.stage_route_dimension(raw_routes)
    assert [r.route_id for r in reports.route_listing(dim).collect()] == ["10", "20"]
    staged = staging.stage_positions(hand_worked_vehicle_envelopes(spark))
    profile = [(r.route, r.position_records, r.delayed_count, r.avg_speed_mph)
               for r in reports.route_profile(staged).collect()]
    assert profile == [("10", 8, 2, None), ("20", 1, 1, None), ("99", 1, 0, None)]
    assert isinstance(reports.route_profile(staged).first().earliest, datetime)
