"""Loads into the layered warehouse: idempotence, first runs and row counts."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators.kpis import changed_days, changed_route_hours, route_hour_aggregates
from fleetpulse.plans import refresh
from fleetpulse.plans.warehouse import Warehouse, append, attach_if_stored, ensure_layers, read_envelopes, replace, write_load
from tests.builders import (
    DAY, at, captures, envelopes, hand_worked_route_envelopes, hand_worked_vehicle_envelopes, positions, vehicle,
    vehicles_body,
)


@pytest.fixture()
def warehouse(spark):
    wh = Warehouse.fresh(spark, "test")
    ensure_layers(spark, wh)
    return wh


def test_first_run_then_idempotent(spark, warehouse):
    write_load(spark, hand_worked_vehicle_envelopes(spark), warehouse.vehicle_responses, "stored")
    assert refresh.stage_vehicle_positions(spark, warehouse) == 10
    assert refresh.stage_vehicle_positions(spark, warehouse) == 0
    assert spark.table(warehouse.vehicle_positions).count() == 10


def test_null_keys_stored_once(spark, warehouse):
    body = vehicles_body(vehicle(None, "bad time", "1", 1, False))
    write_load(spark, envelopes(spark, [(at("08:00"), "200", body), (at("08:05"), "200", body)]),
               warehouse.vehicle_responses, "stored")
    refresh.stage_vehicle_positions(spark, warehouse)
    refresh.stage_vehicle_positions(spark, warehouse)
    assert spark.table(warehouse.vehicle_positions).count() == 1


def test_stored_key_keeps_its_values(spark, warehouse):
    append(spark, positions(spark, [{"ingested_at": at("07:00"), "vehicle_id": "V1",
                                     "vehicle_timestamp": at("08:05"), "pattern_dist_ft": 1.0}]),
           warehouse.vehicle_positions)
    write_load(spark, hand_worked_vehicle_envelopes(spark), warehouse.vehicle_responses, "stored")
    assert refresh.stage_vehicle_positions(spark, warehouse) == 9
    kept = spark.table(warehouse.vehicle_positions).filter(
        (F.col("vehicle_id") == "V1") & (F.col("vehicle_timestamp") == at("08:05"))).collect()
    assert [r.pattern_dist_ft for r in kept] == [1.0]


def test_replayed_load_adds_nothing(spark, warehouse):
    env = hand_worked_route_envelopes(spark)
    assert write_load(spark, env, warehouse.route_responses, "load-1") == 2
    assert write_load(spark, env, warehouse.route_responses, "load-1") == 2
    assert read_envelopes(spark, warehouse.route_responses).count() == 2


def test_refresh_counts(spark, warehouse):
    write_load(spark, hand_worked_vehicle_envelopes(spark), warehouse.vehicle_responses, "stored")
    write_load(spark, hand_worked_route_envelopes(spark), warehouse.route_responses, "stored")
    late = vehicles_body(vehicle("V1", at("08:12"), "10", 13000, False))
    cap = captures(spark, [(at("09:10"), "getvehicles", 200, late, None),
                           (at("09:10"), "getroutes", 503, None, "503 for url: https://feed.example/?key=x")])
    counts = refresh.refresh_batch(spark, warehouse, cap)
    assert counts.as_rows() == [("vehicle_responses", 1), ("route_responses", 1), ("vehicle_positions", 11),
                                ("route_dimension", 0), ("route_performance", 3)]
    gold = spark.table(warehouse.route_performance)
    # The failed newest route poll empties the dimension, as the scheduled job does.
    assert gold.filter(F.col("route_name").isNotNull()).count() == 0
    # The late reading joins 08:00 and changes the next reading's speed.
    row = gold.filter(F.col("route") == "10").first()
    assert row.observation_count == 9
    before = sorted(map(tuple, gold.collect()))
    counts = refresh.refresh_batch(spark, warehouse, cap.limit(0))
    assert counts.vehicle_positions == 0
    assert sorted(map(tuple, spark.table(warehouse.route_performance).collect())) == before


def test_append_accepts_new_columns(spark, warehouse):
    extra = positions(spark, [{"ingested_at": at("08:00"), "vehicle_id": "Z"}]).withColumn("note", F.lit("x"))
    assert append(spark, extra, warehouse.vehicle_positions) == 1
    assert "note" in spark.table(warehouse.vehicle_positions).columns


def test_incremental_staging_equals_full_restaging(spark, warehouse):
    envelopes = hand_worked_vehicle_envelopes(spark)
    write_load(spark, envelopes.filter(F.col("ingested_at") < at("08:30")), warehouse.vehicle_responses, "first")
    refresh.stage_vehicle_positions(spark, warehouse)
    write_load(spark, envelopes.filter(F.col("ingested_at") >= at("08:30")), warehouse.vehicle_responses, "second")
    inserted = refresh.stage_vehicle_positions(spark, warehouse)
    assert inserted == 4
    assert refresh.stage_vehicle_positions(spark, warehouse) == 0
    assert refresh.stage_vehicle_positions(spark, warehouse, full=True) == 0
    got = sorted(map(tuple, spark.table(warehouse.vehicle_positions).collect()))

    fresh = Warehouse.fresh(spark, "test-full")
    ensure_layers(spark, fresh)
    write_load(spark, envelopes, fresh.vehicle_responses, "all")
    refresh.stage_vehicle_positions(spark, fresh)
    assert got == sorted(map(tuple, spark.table(fresh.vehicle_positions).collect()))


def test_incremental_staging_prunes_to_new_loads(spark, warehouse):
    from fleetpulse.plans.warehouse import LOAD_COLUMN
    write_load(spark, hand_worked_vehicle_envelopes(spark), warehouse.vehicle_responses, "old")
    refresh.stage_vehicle_positions(spark, warehouse)
    import contextlib
    import io
    pruned = spark.table(warehouse.vehicle_responses).filter(F.col(LOAD_COLUMN).isin(["new"]))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        pruned.explain("formatted")
    partition_filters = [line for line in out.getvalue().splitlines() if "PartitionFilters" in line]
    assert partition_filters and all("load_id" in line and "new" in line for line in partition_filters)


def test_tables_survive_a_forgetful_catalog(spark, warehouse):
    """A later session without the catalog entries re-attaches the stored data."""
    write_load(spark, hand_worked_vehicle_envelopes(spark), warehouse.vehicle_responses, "stored")
    write_load(spark, hand_worked_route_envelopes(spark), warehouse.route_responses, "stored")
    first = refresh.refresh_batch(spark, warehouse, captures(spark, []))
    before = sorted(map(tuple, spark.table(warehouse.route_performance).collect()))
    for table in (warehouse.vehicle_responses, warehouse.route_responses,
                  warehouse.vehicle_positions, warehouse.staged_loads, warehouse.route_dimension,
                  warehouse.route_performance):
        spark.sql(f"DROP TABLE {table}")
    again = refresh.refresh_batch(spark, warehouse, captures(spark, []))
    assert first.vehicle_positions == 10 and again.vehicle_positions == 0
    assert spark.table(warehouse.vehicle_positions).count() == 10
    assert sorted(map(tuple, spark.table(warehouse.route_performance).collect())) == before


def test_interrupted_batch_is_staged_on_the_next_run(spark, warehouse):
    """A load landed by a step that stopped before staging is staged next time."""
    write_load(spark, hand_worked_vehicle_envelopes(spark), warehouse.vehicle_responses, "stored")
    assert refresh.stage_vehicle_positions(spark, warehouse) == 10
    late = vehicles_body(vehicle("V9", at("10:00"), "10", 500, False))
    refresh.land_captures(spark, warehouse, captures(spark, [(at("10:01"), "getvehicles", 200, late, None)]),
                          load_id="stopped-before-staging")
    assert refresh.stage_vehicle_positions(spark, warehouse) == 1
    assert spark.table(warehouse.vehicle_positions).filter(F.col("vehicle_id") == "V9").count() == 1
    assert refresh.stage_vehicle_positions(spark, warehouse) == 0


def test_raw_load_accepts_new_columns(spark, warehouse):
    env = hand_worked_route_envelopes(spark)
    write_load(spark, env, warehouse.route_responses, "first")
    assert write_load(spark, env.withColumn("region", F.lit("north")), warehouse.route_responses, "second") == 2
    assert write_load(spark, env, warehouse.route_responses, "third") == 2
    found = spark.table(warehouse.route_responses).groupBy("load_id", "region").count().collect()
    assert sorted(map(tuple, found)) == [("first", None, 2), ("second", "north", 2), ("third", None, 2)]
    assert read_envelopes(spark, warehouse.route_responses).count() == 6


def test_failed_replace_keeps_the_old_rows(spark, warehouse):
    table, location = warehouse.route_dimension, warehouse.location_of(warehouse.route_dimension)
    assert replace(spark.range(3), table, location) == 3
    with pytest.raises(Exception, match="stopped halfway"):
        replace(spark.range(5).withColumn("id", F.when(F.col("id") < 4, F.col("id")).otherwise(
            F.raise_error(F.lit("stopped halfway")).cast("long"))), table, location)
    assert sorted(r.id for r in spark.table(table).collect()) == [0, 1, 2]


def test_a_replace_stopped_in_its_last_step_leaves_a_whole_table(spark, warehouse, monkeypatch):
    table, location = warehouse.route_dimension, warehouse.location_of(warehouse.route_dimension)
    replace(spark.range(3), table, location)
    reader = spark.table(table)

    def stopped(*_):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as patch:
        patch.setattr("fleetpulse.plans.warehouse._switch", stopped)
        with pytest.raises(RuntimeError):
            replace(spark.range(10), table, location)
    assert spark.table(table).count() == 3
    # A catalog that lost the table attaches the newest finished version; a running reader keeps its own.
    spark.sql(f"DROP TABLE {table}")
    assert attach_if_stored(spark, table, location) and spark.table(table).count() == 10
    assert reader.count() == 3
    replace(spark.table(table).selectExpr("id", "id * 2 AS twice"), table, location)
    assert spark.table(table).agg({"twice": "sum"}).first()[0] == 90


def test_a_merge_reads_only_the_days_it_touches(spark, warehouse):
    append(spark, positions(spark, [{"ingested_at": at("07:00"), "vehicle_id": "V1", "vehicle_timestamp": at("08:05", day)}
                                    for day in (DAY, DAY + timedelta(days=1))]), warehouse.vehicle_positions)
    staged = positions(spark, [{"ingested_at": at("07:00"), "vehicle_id": "V1", "vehicle_timestamp": at("09:00")}])
    near = refresh.stored_positions_near(spark.table(warehouse.vehicle_positions), staged)
    plan = near._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters"):]
    assert "reading_day" in filters.split("]")[0] and near.count() == 1


def _reading(vehicle_id, hhmm, feet, day=DAY, route="10"):
    return {"ingested_at": at("00:00"), "vehicle_id": vehicle_id, "vehicle_timestamp": hhmm and at(hhmm, day), "route": route, "pattern_dist_ft": feet}


def test_kpis_of_changed_days_equal_a_full_rebuild(spark, warehouse):
    """In-order, late and untimed readings, each followed by a refresh of the days they affect."""
    days = [DAY + timedelta(days=d) for d in range(6)]
    steps = [
        ([_reading("V1", "23:50", 0.0), _reading("V2", "08:00", 0.0)], None),
        ([_reading("V1", "00:10", 5280.0, days[1]), _reading("V1", "08:00", 9000.0, days[4]), _reading("V2", "09:00", 500.0, days[5])], [1, 4, 5]),
        ([_reading("V1", "00:00", 2640.0, days[2])], [2, 4]),  # late: the vehicle's next reading is two days on
        ([_reading(None, None, 1.0), _reading("V2", None, 1.0)], [None]),
        ([], []),
    ]
    for rows, expected in steps:
        append(spark, positions(spark, rows), warehouse.vehicle_positions)
        if expected is not None:
            stored = spark.table(warehouse.vehicle_positions)
            changed = changed_days(stored, F.col("reading_day"), spark.table(warehouse.route_hours))
            assert changed == [d if d is None else days[d].date() for d in expected]
        refresh.build_route_hours(spark, warehouse)
        whole = route_hour_aggregates(spark.table(warehouse.vehicle_positions))
        assert sorted(map(str, spark.table(warehouse.route_hours).collect())) == sorted(map(str, whole.collect()))


def test_a_refresh_reports_added_and_corrected_hours(spark, warehouse):
    table = "hour timestamp, route string, observation_count long, unique_vehicles long, avg_speed_mph double, delay_rate_pct double, delayed_obs_count long"
    before = spark.createDataFrame([(at("08:00"), "1", 2, 1, None, 0.0, 0), (None, None, 1, 1, None, 0.0, 0), (at("08:00"), "2", 1, 1, 5.0, 0.0, 0)], table)
    after = spark.createDataFrame([(at("08:00"), "1", 2, 1, 9.5, 0.0, 0), (None, None, 1, 1, None, 0.0, 0), (at("08:00"), "2", 1, 1, 5.0, 0.0, 0), (at("09:00"), "2", 1, 1, None, 0.0, 0)], table)
    found = changed_route_hours(before, after).orderBy("hour").collect()
    assert [(r.hour, r.route, r.change, r.avg_speed_mph, r.old_avg_speed_mph, r.old_observation_count) for r in found] == [
        (at("08:00"), "1", "changed", 9.5, None, 2), (at("09:00"), "2", "added", None, None, None)]
