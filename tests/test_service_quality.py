"""Trips, miles, waits and bunching on made-up readings, with results worked out by hand."""

from datetime import timedelta

from fleetpulse.operators.bunching import bus_bunching
from fleetpulse.operators.kpis import route_hours_vs_usual
from fleetpulse.operators.trips import rider_waits, slow_route_miles, trip_runs
from tests.builders import DAY, at, positions


def reading(vehicle, hhmm, feet, trip="T1", route="10", destination="North", day=DAY, **more):
    return {"ingested_at": at(hhmm, day), "vehicle_id": vehicle, "vehicle_timestamp": at(hhmm, day), "route": route,
            "destination": destination, "pattern_dist_ft": feet, "trip_id": trip, **more}


def test_a_trip_id_used_the_next_day_gives_a_second_run(spark):
    tomorrow = DAY + timedelta(days=1)
    rows = [reading("V1", "08:00", 0.0), reading("V1", "08:00", 0.0), reading("V1", "08:30", 5280.0, is_delayed=True),
            reading("V1", "08:10", 100.0, trip="T2"),  # another trip in between cuts nothing
            reading("V1", "10:30", 10560.0),  # exactly the greatest gap
            reading("V1", "08:00", 7.0, day=tomorrow), reading(None, "08:00", 1.0), reading("V1", "09:00", 1.0, trip=None)]
    found = trip_runs(positions(spark, rows)).orderBy("trip_id", "started_at").collect()
    assert [(r.trip_id, r.started_at, r.ended_at, r.readings, r.delayed_readings, r.distance_ft, r.run_seconds, r.trip_speed_mph) for r in found] == [
        ("T1", at("08:00"), at("10:30"), 3, 1, 10560.0, 9000, 0.8),
        ("T1", at("08:00", tomorrow), at("08:00", tomorrow), 1, 0, 0.0, 0, None),
        ("T2", at("08:10"), at("08:10"), 1, 0, 0.0, 0, None)]


def test_a_leg_over_three_miles_is_shared_exactly(spark):
    rows = [reading("V1", "08:00", 2640.0), reading("V1", "08:04", 2640.0 + 4 * 2640), reading("V1", "08:05", 13200.0),
            reading("V1", "08:06", 50.0)]  # driving back is no leg
    found = slow_route_miles(positions(spark, rows)).orderBy("mile").collect()
    assert [(r.mile, r.legs, r.feet, r.seconds, r.speed_mph) for r in found] == [
        (0, 1, 2640.0, 60.0, 30.0), (1, 1, 5280.0, 120.0, 30.0), (2, 2, 2640.0, 120.0, 15.0)]


def test_a_leg_belongs_to_the_later_readings_route_and_not_to_another_trip(spark):
    rows = [reading("V1", "08:00", 0.0), reading("V1", "08:01", 528.0, destination="Depot"), reading("V1", "08:02", 600.0, trip="T2")]
    assert [(r.destination, r.mile, r.feet) for r in slow_route_miles(positions(spark, rows)).collect()] == [("Depot", 0, 528.0)]


def test_waits_between_buses_at_a_post(spark):
    rows = []
    for i, start in enumerate(["08:00", "08:10", "08:40", "11:00"]):  # the last comes after a break in service
        rows += [reading(f"V{i}", start, 0.0), reading(f"V{i}", start[:-1] + "2", 10560.0)]
    found = rider_waits(positions(spark, rows)).collect()
    # Two posts, each with gaps of 600 and 1,800 seconds.
    assert [tuple(r) for r in found] == [(at("08:00"), "10", "North", 4, 1200.0, 1800, 7200000 / 9600)]


def test_bunching_equals_all_pairs(spark):
    feet = {"A": 0.0, "B": 900.0, "C": 2500.0, "D": 2500.0}
    rows = [reading(v, "08:01", f) for v, f in feet.items()] + [reading("A", "08:00", 2400.0), reading("E", "08:02", 2500.0, destination="South")]
    found = bus_bunching(positions(spark, rows)).collect()
    near = [min(abs(f - g) for w, g in feet.items() if w != v) for v, f in feet.items()]
    assert [tuple(r) for r in found] == [(at("08:00"), "10", 5, sum(n <= 1000 for n in near), 80.0, min(near))]


def test_no_bus_is_compared_with_all_others(spark):
    plan = bus_bunching(positions(spark, [reading("A", "08:00", 1.0)]))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan


def test_usual_hours_use_earlier_days_only(spark):
    days = [DAY + timedelta(days=d) for d in (0, 1, 3)]
    rows = [(at("08:00", d), "10", s, 10.0 * i) for i, (d, s) in enumerate(zip(days, (10.0, None, 15.0)))] + [(None, "10", 1.0, 1.0), (at("09:00"), "10", 9.0, 0.0)]
    found = route_hours_vs_usual(spark.createDataFrame(rows, "hour timestamp, route string, avg_speed_mph double, delay_rate_pct double"))
    assert [tuple(r)[4:] for r in found.orderBy("hour").collect()] == [
        (0, None, None, None), (0, None, None, None), (1, 10.0, 0.0, None), (2, 10.0, 5.0, 1.5)]


def test_empty_positions(spark):
    for derive in (trip_runs, slow_route_miles, rider_waits, bus_bunching):
        assert derive(positions(spark, [])).collect() == []
