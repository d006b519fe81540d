"""The incremental refresh: captures streamed in, batch by batch.

Each micro-batch lands its captures as its own load of the raw tables,
inserts the new position keys of the vehicle envelopes it landed, then
rebuilds the route dimension and the KPI table. Every step is idempotent
(a load overwrites itself, the merge is insert-only, the rebuilds replace),
so a replayed batch changes nothing. No watermark is used: a late capture
is landed and counted in full, and because the KPI table is rebuilt, a late
reading also corrects the speed of the vehicle's next reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.plans.refresh import (
    LoadCounts, build_route_performance, insert_new_positions, land_captures, stage_routes,
    stage_vehicle_positions,
)
from fleetpulse.plans.warehouse import Warehouse, ensure_layers, read_envelopes, record_loads
from fleetpulse.streaming.landing import batch_load_id, query_id_of, read_capture_stream


def refresh_from_captures(batch: DataFrame, load_id: str, warehouse: Warehouse,
                          skip_failed_routes: bool = False) -> LoadCounts:
    """One incremental step: land, stage the landed envelopes, rebuild."""
    spark = batch.sparkSession
    counts = land_captures(spark, warehouse, batch, load_id=load_id)
    landed = read_envelopes(spark, warehouse.vehicle_responses, load_id)
    counts.vehicle_positions = insert_new_positions(spark, warehouse, landed)
    record_loads(spark, warehouse.staged_loads, warehouse.vehicle_responses, [(load_id, 0)])
    counts.route_dimension = stage_routes(spark, warehouse, skip_failed_routes)
    counts.route_performance = build_route_performance(spark, warehouse)
    return counts


def start_incremental_refresh(spark: SparkSession, warehouse: Warehouse, capture_folder: str, checkpoint: str,
                              stream_name: str = "incremental-refresh",
                              skip_failed_routes: bool = False, available_now: bool = True) -> StreamingQuery:
    """Stage the stored raw history, then stream captures through the refresh.

    The history is staged through the load ledgers: the first run stages
    every stored load, a restart only loads that were landed but not staged
    (as after a stop between the two steps of a batch).
    """
    ensure_layers(spark, warehouse)
    stage_vehicle_positions(spark, warehouse)

    def process(batch: DataFrame, batch_id: int) -> None:
        refresh_from_captures(batch, batch_load_id(stream_name, query_id_of(batch), batch_id), warehouse, skip_failed_routes)

    writer = read_capture_stream(spark, capture_folder).writeStream.foreachBatch(process)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()
