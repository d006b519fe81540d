"""Streaming jobs over a folder of input tables.

Each job lays its input out as files delivered day by day into a fresh
warehouse, runs its stream until drained, delivers the remaining days and
restarts the stream from its checkpoint, then returns the resulting table.
The restart is part of every run: results must not depend on where a stream
was stopped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.plans.jobs import seeded_warehouse
from fleetpulse.plans.warehouse import Warehouse, ensure_layers, read_envelopes, read_positions, refresh_tables, write_load
from fleetpulse.schemas import CAPTURE
from fleetpulse.sources import CAPTURES, POSITIONS, ROUTE_RESPONSES, VEHICLE_RESPONSES, read_input
from fleetpulse.streaming.current import start_current_positions
from fleetpulse.streaming.feed import deliver, spans_by_day
from fleetpulse.streaming.incremental import start_incremental_refresh
from fleetpulse.streaming.landing import start_capture_landing
from fleetpulse.streaming.staging import start_position_staging


def _in_two_waves(spans: list[DataFrame], write, run) -> None:
    """Deliver the first half of the spans, run, deliver the rest, run again."""
    half = (len(spans) + 1) // 2
    deliver(spans[:half], write)
    run()
    deliver(spans[half:], lambda span, i: write(span, half + i))
    run()


def _capture_writer(spark: SparkSession, folder: str):
    # An empty file first, so the stream's folder exists before any delivery.
    spark.createDataFrame([], CAPTURE).write.mode("append").parquet(folder)

    def write(span: DataFrame, i: int) -> None:
        span.write.mode("append").parquet(folder)
    return write


def stream_land_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Envelopes landed across both raw tables by the capture stream."""
    wh = Warehouse.fresh(spark, "stream-land")
    ensure_layers(spark, wh)
    feed, checkpoint = wh.path("feed", "captures"), wh.path("checkpoints", "landing")
    spans = spans_by_day(read_input(spark, folder, CAPTURES), "captured_at")
    _in_two_waves(spans, _capture_writer(spark, feed),
                  lambda: start_capture_landing(spark, wh, feed, checkpoint).awaitTermination())
    refresh_tables(spark, wh)
    return reduce(DataFrame.unionByName, [read_envelopes(spark, wh.vehicle_responses),
                                          read_envelopes(spark, wh.route_responses)])


def stream_stage_positions(spark: SparkSession, folder: str) -> DataFrame:
    """The positions table after streaming the raw vehicle table into it."""
    wh = seeded_warehouse(spark, folder, "stream-stage", (POSITIONS,))
    checkpoint = wh.path("checkpoints", "staging")
    spans = spans_by_day(read_input(spark, folder, VEHICLE_RESPONSES), "ingested_at")

    def write(span: DataFrame, i: int) -> None:
        write_load(spark, span, wh.vehicle_responses, f"day-{i:05d}")

    _in_two_waves(spans, write, lambda: start_position_staging(spark, wh, checkpoint).awaitTermination())
    refresh_tables(spark, wh)
    return read_positions(spark, wh.vehicle_positions)


def stream_current_positions(spark: SparkSession, folder: str) -> DataFrame:
    """The table of newest positions after the raw vehicle table has streamed in."""
    wh = Warehouse.fresh(spark, "stream-current")
    ensure_layers(spark, wh)
    checkpoint = wh.path("checkpoints", "current")
    spans = spans_by_day(read_input(spark, folder, VEHICLE_RESPONSES), "ingested_at")

    def write(span: DataFrame, i: int) -> None:
        write_load(spark, span, wh.vehicle_responses, f"day-{i:05d}")

    _in_two_waves(spans, write, lambda: start_current_positions(spark, wh, checkpoint).awaitTermination())
    refresh_tables(spark, wh)
    return spark.table(wh.current_positions)


def refresh_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The KPI table after the incremental refresh has drained the captures."""
    wh = seeded_warehouse(spark, folder, "incremental", (VEHICLE_RESPONSES, ROUTE_RESPONSES, POSITIONS))
    feed, checkpoint = wh.path("feed", "captures"), wh.path("checkpoints", "incremental")
    spans = spans_by_day(read_input(spark, folder, CAPTURES), "captured_at")
    _in_two_waves(spans, _capture_writer(spark, feed),
                  lambda: start_incremental_refresh(spark, wh, feed, checkpoint).awaitTermination())
    refresh_tables(spark, wh)
    return spark.table(wh.route_performance)
