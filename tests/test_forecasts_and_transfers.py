"""Trip-end forecasts and changes between routes, on made-up readings with results worked out by hand."""

from datetime import timedelta

from fleetpulse.operators.transfers import transfer_chances
from fleetpulse.operators.trip_ends import predict_trip_ends
from tests.builders import DAY, at, positions

TOMORROW = DAY + timedelta(days=1)


def trip(vehicle, name, start, feet, day=DAY, step=5, **more):
    """Readings of one trip, five minutes apart."""
    return [{"ingested_at": at(start, day), "vehicle_id": vehicle, "trip_id": name, "route": "10", "pattern_dist_ft": f,
             "vehicle_timestamp": at(start, day) + timedelta(minutes=step * i), **more} for i, f in enumerate(feet)]


def forecasts(spark, rows):
    found = predict_trip_ends(positions(spark, rows)).orderBy("vehicle_id", "vehicle_timestamp").collect()
    return [(r.vehicle_id, r.trip_id, r.vehicle_timestamp.strftime("%H:%M"), r.actual_seconds, r.predicted_seconds) for r in found]


SHORT, LONG = [0.0, 5280.0, 10560.0], [0.0, 5280.0, 10560.0, 15840.0, 21120.0]
# Two buses on one route, which turn at different places.
PAST = [*trip("A", "A1", "08:00", SHORT), *trip("A", "A2", "08:20", SHORT), *trip("B", "B1", "08:00", LONG), *trip("B", "B2", "08:30", LONG)]


def test_a_bus_is_expected_to_turn_where_it_turned_before(spark):
    today = [*trip("C", "C1", "09:00", LONG, TOMORROW), *trip("C", "C2", "09:30", LONG, TOMORROW)]
    found = forecasts(spark, PAST + today + today[:3])  # repeated rows add nothing
    # The first trip is judged by the distance driven, as past buses of both kinds were.
    assert [f[4] for f in found[:5]] == [900.0, 600.0, 300.0, 300.0, 0.0]
    assert found[5:] == [("C", "C2", f"09:{30 + 5 * i}", 1200 - 300 * i, 1200.0 - 300 * i) for i in range(5)]


def test_later_readings_change_no_forecast(spark):
    today = [*trip("C", "C1", "00:05", LONG, TOMORROW), *trip("C", "C2", "00:35", LONG, TOMORROW)]
    overnight = trip("D", "D1", "23:50", LONG)  # still going at midnight
    rows = PAST + overnight + today
    whole = {f[:3]: f[4] for f in forecasts(spark, rows)}
    assert not any(vehicle == "D" for vehicle, _, _ in whole)
    for end in ("00:05", "00:40"):
        known = [r for r in rows if r["vehicle_timestamp"] <= at(end, TOMORROW)]
        partly = {f[:3]: f[4] for f in forecasts(spark, known)}
        assert partly == {k: v for k, v in whole.items() if k[2] <= end}


def test_readings_without_a_distance_or_route_get_the_usual_time(spark):
    today = trip("C", "C1", "09:00", [None, None], TOMORROW, route=None)
    assert [f[4] for f in forecasts(spark, PAST + today)] == [450.0, 450.0]


def test_no_forecast_without_past_trips(spark):
    assert forecasts(spark, []) == [] and forecasts(spark, PAST) == []
    assert forecasts(spark, trip("A", "A1", "23:55", SHORT) + trip("B", "B1", "08:00", SHORT, TOMORROW)) == []


def stop(vehicle, hhmm, route, latitude, longitude=0.0):
    return {"ingested_at": at(hhmm), "vehicle_id": vehicle, "vehicle_timestamp": at(hhmm), "route": route, "latitude": latitude, "longitude": longitude}


def test_a_change_takes_the_first_bus_within_walk_and_wait(spark):
    near, far = 0.003597, 0.003598  # 399.97 and 400.08 metres
    rows = [stop("A", "08:00", "10", 0.0), stop("A", "08:00", "10", 0.0), stop("A", "09:00", "10", 0.0),
            stop("B", "08:04", "20", near), stop("B", "08:10", "20", 0.0), stop("B", "09:11", "20", 0.0), stop("C", "08:01", "20", far),
            stop("A", "08:02", "30", 0.0), stop("D", "08:00", None, 0.0), stop("E", "08:00", "40", None), stop("F", "08:00", "50", float("nan"))]
    found = {(r.route, r.other_route): tuple(r)[2:] for r in transfer_chances(positions(spark, rows)).collect()}
    # The same vehicle on another route is no connection, nor is a bus that came before.
    assert found == {("10", "20"): (1, 50.0, 240.0), ("30", "20"): (1, 100.0, 120.0)}


def test_places_beside_the_date_line_and_a_pole_are_near(spark):
    rows = [stop("A", "08:00", "10", 10.0, 179.999), stop("B", "08:00", "20", 10.0, -179.999),
            stop("C", "12:00", "30", 89.999, 0.0), stop("D", "12:00", "40", 89.999, 180.0)]
    found = transfer_chances(positions(spark, rows)).select("route", "other_route").collect()
    assert sorted(map(tuple, found)) == [("10", "20"), ("20", "10"), ("30", "40"), ("40", "30")]


def test_no_transfers_without_positions(spark):
    assert transfer_chances(positions(spark, [])).collect() == []
