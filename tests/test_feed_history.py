"""Faults, route history, key scrubbing and the audit of stored positions, on made-up envelopes."""

import json

import pytest

from fleetpulse.operators.audits import audit_stored_positions, feed_failure_rate
from fleetpulse.operators.route_history import route_history
from fleetpulse.operators.staging import parse_vehicle_positions
from fleetpulse.plans import scrubbing
from fleetpulse.plans.warehouse import Warehouse, ensure_layers, read_envelopes, write_load
from tests.builders import at, envelopes, positions, routes_body, vehicle, vehicles_body


def test_bodies_with_a_stray_bracket_hold_no_readings_and_no_data(spark):
    body = vehicles_body(vehicle("1", at("08:00"), "10", 5, True))
    table = envelopes(spark, [(at("08:00"), "200", body), (at("08:01"), "200", body + "] x"), (at("08:02"), "200", body + ",1")])
    assert parse_vehicle_positions(table).count() == 1
    assert [(r.envelopes, r.failed_calls, r.no_data_calls) for r in feed_failure_rate(table).collect()] == [(3, 0, 2)]


def test_history_of_renamed_returning_and_doubled_routes(spark):
    lists = [(("1", "Old"), ("2", "Two")), (("1", "New"),), (("1", "New"), ("1", "Other"), ("2", "Two"), ("2", "Two"))]
    rows = [(at(f"0{i}:00"), "200", routes_body(*routes)) for i, routes in enumerate(lists)]
    failed = [(at("01:30"), "unknown", '{"error":"timeout"}'), (at("01:40"), "503", routes_body(("9", "Nine")))]
    found = route_history(envelopes(spark, rows + rows[:1] + failed, "getroutes")).orderBy("route_id", "valid_from", "route_name").collect()
    assert [(r.route_id, r.route_name, r.valid_from, r.valid_to) for r in found] == [
        ("1", "Old", at("00:00"), at("01:00")), ("1", "New", at("01:00"), None), ("1", "Other", at("02:00"), None),
        ("2", "Two", at("00:00"), at("01:00")), ("2", "Two", at("02:00"), None)]


# Made-up keys in made-up failure texts.
LEAKED = [('{"error":"GET /v3?key=abc123&rt=1 failed"}', '{"error":"GET /v3?key=***&rt=1 failed"}'),
          ('{"error":"key=abc123"}', '{"error":"key=***"}'), ('{"error":"key=a\\nKEY=b"}', '{"error":"key=***\\nKEY=b"}'),
          ('{"bustime-response":{}}', '{"bustime-response":{}}')]


@pytest.fixture()
def leaky(spark):
    wh = Warehouse.fresh(spark, "scrub-test")
    ensure_layers(spark, wh)
    write_load(spark, envelopes(spark, [(at("08:00"), "unknown", body) for body, _ in LEAKED * 2]), wh.vehicle_responses, "leaky")
    write_load(spark, envelopes(spark, [(at("09:00"), "200", LEAKED[3][0])]), wh.vehicle_responses, "clean")
    return wh


def bodies(spark, wh):
    return sorted(r.raw_json for r in read_envelopes(spark, wh.vehicle_responses).collect())


CLEAN = sorted([masked for _, masked in LEAKED] * 2 + [LEAKED[3][1]])


def test_keys_are_scrubbed_once_and_only_where_they_are(spark, leaky):
    assert scrubbing.scrub_stored_keys(spark, leaky) == ["leaky"]
    assert bodies(spark, leaky) == CLEAN
    assert scrubbing.scrub_stored_keys(spark, leaky) == []
    # A session that knows nothing of the table finds the masked rows in its folder too.
    spark.sql(f"DROP TABLE {leaky.vehicle_responses}")
    ensure_layers(spark, leaky)
    assert bodies(spark, leaky) == CLEAN


def test_a_scrub_stopped_halfway_loses_no_row_and_is_finished_by_the_next(spark, leaky, monkeypatch):
    put_back = scrubbing._put_back

    def stopped(spark, table, location, load_id, copy):
        spark.sql(f"ALTER TABLE {table} PARTITION (load_id = '{load_id}') SET LOCATION '{copy}'")
        spark.read.parquet(copy).limit(0).write.mode("overwrite").parquet(f"{location}/load_id={load_id}")
        raise RuntimeError("stopped halfway")

    monkeypatch.setattr(scrubbing, "_put_back", stopped)
    with pytest.raises(RuntimeError, match="stopped halfway"):
        scrubbing.scrub_stored_keys(spark, leaky)
    assert bodies(spark, leaky) == CLEAN
    monkeypatch.setattr(scrubbing, "_put_back", put_back)
    assert scrubbing.scrub_stored_keys(spark, leaky) == ["leaky"]
    assert bodies(spark, leaky) == CLEAN and scrubbing.scrub_stored_keys(spark, leaky) == []


def test_audit_names_missing_unbacked_and_different_keys(spark):
    sent = [vehicle(v, at("08:00"), "10", 5, True) for v in ("same", "wrong", "new", None)]
    raw = envelopes(spark, [(at("08:01"), "200", vehicles_body(*sent))])
    rebuilt = {r.vehicle_id: r.asDict() for r in parse_vehicle_positions(raw).collect()}
    wrong = [rebuilt["wrong"] | {"route": "11", "zone": None}, rebuilt["wrong"] | {"route": "12"}]
    stored = positions(spark, [rebuilt["same"], rebuilt["same"], *wrong, rebuilt[None], rebuilt["same"] | {"vehicle_id": "old"}])
    found = audit_stored_positions(raw, stored).orderBy("vehicle_id").collect()
    assert [(r.vehicle_id, r.finding, r.stored_rows, r.differing_columns) for r in found] == [
        ("new", "missing", 0, None), ("old", "unbacked", 1, None), ("wrong", "different", 2, ["route"])]
