"""Bodies made up to be malformed, each with the readings that staging must take from it."""

import pytest

from fleetpulse.operators.kpis import route_hour_aggregates
from fleetpulse.operators.staging import parse_vehicle_positions
from tests.builders import at

READING = '{"vid":"1","tmstmp":"20260302 10:00","pdist":5}'


@pytest.mark.parametrize("body, vehicles", [
    ('{"bustime-response":{"vehicle":[%s,%s]}}' % (READING, READING), 2),
    ('{"bustime-response":{"vehicle":%s}}' % READING, 1),
    ('{"bustime-response":{"vehicle":[]}}', 0),
    ('{"bustime-response":{"vehicle":[%s]}} stray' % READING, 0),
    ('{"bustime-response":{"vehicle":[%s]' % READING, 0),
    ('{"bustime-response":{"vehicle":"[{\\"vid\\":\\"1\\"}]"}}', 0),
    ('{"bustime-response":{"vehicle":"{\\"vid\\":\\"1\\"}"}}', 0),
    ('{"error":"timeout"}', 0),
])
def test_readings_of_a_body(spark, body, vehicles):
    assert parse_vehicle_positions(spark.createDataFrame([(at("10:00"), body)], "ingested_at timestamp, raw_json string")).count() == vehicles


def test_fields_that_are_no_numbers_or_times_are_null(spark):
    fields = ['"pdist":"NaN","spd":"Infinity"', '"lat":"41.5d","lon":"NaN","hdg":"12x"', '"tmstmp":"20260302 10:00\\n"', '"lat":"41.5","lon":"-87","hdg":"12","spd":3,"pdist":4.5,"tmstmp":"20260302 10:00"']
    body = '{"bustime-response":{"vehicle":[%s]}}' % ",".join('{"vid":"%d",%s}' % (i, f) for i, f in enumerate(fields))
    rows = parse_vehicle_positions(spark.createDataFrame([(at("10:00"), body)], "ingested_at timestamp, raw_json string")).orderBy("vehicle_id").collect()
    values = [(r.latitude, r.longitude, r.heading_degrees, r.speed_mph, r.pattern_dist_ft, r.vehicle_timestamp is not None) for r in rows]
    assert values == [(None,) * 5 + (False,)] * 3 + [(41.5, -87.0, 12, 3.0, 4.5, True)]


def test_stored_distances_that_are_no_numbers_count_as_missing(spark):
    rows = [("1", at(f"10:0{i}"), at("11:00"), "7", d, False) for i, d in enumerate([0.0, float("nan"), 5280.0, 10560.0])]
    positions = spark.createDataFrame(rows, "vehicle_id string, vehicle_timestamp timestamp, ingested_at timestamp, route string, pattern_dist_ft double, is_delayed boolean")
    found = route_hour_aggregates(positions).first()
    assert (found.observation_count, found.avg_speed_mph) == (4, 60.0)
