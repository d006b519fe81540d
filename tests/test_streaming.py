"""Streams: exactly-once landing across restarts and replays."""

from pyspark.sql import functions as F

from fleetpulse.plans.warehouse import Warehouse, ensure_layers, read_envelopes, refresh_tables
from fleetpulse.schemas import CAPTURE
from fleetpulse.streaming.landing import batch_load_id, land_capture_batch, start_capture_landing
from fleetpulse.streaming.staging import start_position_staging
from fleetpulse.plans.warehouse import write_load
from fleetpulse.streaming.current import update_current_positions
from fleetpulse.streaming.incremental import start_incremental_refresh
from tests.builders import at, captures, envelopes, hand_worked_vehicle_envelopes, routes_body, vehicle, vehicles_body


def _captures(spark, minute):
    # Made-up captures, one vehicle poll and one route poll.
    return captures(spark, [
        (at(f"10:{minute:02d}"), "getvehicles", 200, '{"bustime-response":{"vehicle":[]}}', None),
        (at(f"10:{minute:02d}"), "getroutes", 200, routes_body(("1", "One")), None),
    ])


def test_landing_stream_restarts_without_loss_or_copies(spark):
    wh = Warehouse.fresh(spark, "stream-test")
    ensure_layers(spark, wh)
    feed, checkpoint = wh.path("feed"), wh.path("checkpoint")
    spark.createDataFrame([], CAPTURE).write.mode("append").parquet(feed)
    _captures(spark, 0).write.mode("append").parquet(feed)
    start_capture_landing(spark, wh, feed, checkpoint).awaitTermination()
    start_capture_landing(spark, wh, feed, checkpoint).awaitTermination()
    refresh_tables(spark, wh)
    assert read_envelopes(spark, wh.vehicle_responses).count() == 1
    _captures(spark, 5).write.mode("append").parquet(feed)
    _captures(spark, 10).write.mode("append").parquet(feed)
    start_capture_landing(spark, wh, feed, checkpoint).awaitTermination()
    refresh_tables(spark, wh)
    assert read_envelopes(spark, wh.vehicle_responses).count() == 3
    assert read_envelopes(spark, wh.route_responses).count() == 3


def test_replayed_batch_adds_nothing(spark):
    wh = Warehouse.fresh(spark, "replay-test")
    ensure_layers(spark, wh)
    batch = _captures(spark, 0)
    assert land_capture_batch(batch, batch_load_id("s", "id", 7), wh) == (1, 1)
    assert land_capture_batch(batch, batch_load_id("s", "id", 7), wh) == (1, 1)
    assert read_envelopes(spark, wh.vehicle_responses).count() == 1


def test_staging_stream_matches_batch_and_ignores_replays(spark):
    wh = Warehouse.fresh(spark, "stage-stream-test")
    ensure_layers(spark, wh)
    checkpoint = wh.path("checkpoint")
    envelopes = hand_worked_vehicle_envelopes(spark)
    write_load(spark, envelopes.filter(F.col("ingested_at") < at("08:30")), wh.vehicle_responses, "a")
    start_position_staging(spark, wh, checkpoint).awaitTermination()
    write_load(spark, envelopes.filter(F.col("ingested_at") >= at("08:30")), wh.vehicle_responses, "b")
    start_position_staging(spark, wh, checkpoint).awaitTermination()
    start_position_staging(spark, wh, checkpoint).awaitTermination()
    refresh_tables(spark, wh)
    stored = spark.table(wh.vehicle_positions)
    assert stored.count() == 10
    assert stored.filter("pattern_dist_ft = 9999").count() == 0


def test_new_checkpoint_keeps_landed_captures(spark):
    wh = Warehouse.fresh(spark, "new-checkpoint-test")
    ensure_layers(spark, wh)
    feed = wh.path("feed")
    _captures(spark, 0).write.mode("append").parquet(feed)
    start_capture_landing(spark, wh, feed, wh.path("first")).awaitTermination()
    start_capture_landing(spark, wh, feed, wh.path("second")).awaitTermination()
    refresh_tables(spark, wh)
    assert read_envelopes(spark, wh.vehicle_responses).count() == 2


def test_current_positions_do_not_depend_on_the_order_of_batches(spark):
    body = lambda *readings: vehicles_body(*[vehicle(v, at(t), "10", feet, False) for v, t, feet in readings])
    batches = [envelopes(spark, [(at(ingested), "200", body(*readings))]) for ingested, *readings in (
        ("08:06", ("V1", "08:05", 1), ("V2", "08:05", 1)),
        ("08:11", ("V1", "08:10", 7), ("V2", "08:04", 9)),  # V2's reading comes late
        ("08:16", ("V1", "08:10", 3), ("V3", "08:00", 1)),  # a later copy of V1's newest
    )]
    for order in ([0, 1, 2], [2, 1, 0], [1, 1, 0, 2, 0]):
        wh = Warehouse.fresh(spark, "current-test")
        ensure_layers(spark, wh)
        for i in order:
            update_current_positions(batches[i], wh)
        found = spark.table(wh.current_positions).orderBy("vehicle_id").collect()
        assert [(r.vehicle_id, r.vehicle_timestamp, r.ingested_at, r.pattern_dist_ft) for r in found] == [
            ("V1", at("08:10"), at("08:11"), 7.0), ("V2", at("08:05"), at("08:06"), 1.0), ("V3", at("08:00"), at("08:16"), 1.0)]


def test_a_late_capture_corrects_its_hour_in_the_incremental_refresh(spark):
    wh = Warehouse.fresh(spark, "late-test")
    ensure_layers(spark, wh)
    feed = wh.path("feed")
    sent = lambda t, feet: vehicles_body(vehicle("V1", at(t), "10", feet, False))
    deliveries = [[("08:00", 0), ("08:10", 5280)], [("08:30", 10560)], [("08:20", 5280)]]  # the last one arrives late
    expected = [(2, 6.0), (3, 4.5), (4, 6.0)]
    for delivery, (count, speed) in zip(deliveries, expected):
        captures(spark, [(at("09:00"), "getvehicles", 200, sent(*d), None) for d in delivery]).write.mode("append").parquet(feed)
        start_incremental_refresh(spark, wh, feed, wh.path("checkpoint")).awaitTermination()
        refresh_tables(spark, wh)
        assert [(r.observation_count, r.avg_speed_mph) for r in spark.table(wh.route_performance).collect()] == [(count, speed)]
