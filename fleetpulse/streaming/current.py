"""A live table of every vehicle's newest position, kept by a stream of raw envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.operators.staging import newest_positions, parse_vehicle_positions
from fleetpulse.plans.warehouse import Warehouse, attach_if_stored, ensure_layers, replace
from fleetpulse.schemas import POSITION
from fleetpulse.streaming.staging import read_envelope_stream


def update_current_positions(envelopes: DataFrame, warehouse: Warehouse) -> int:
    """Merge a batch of envelopes into the table of newest positions; its rows afterwards.

    Each vehicle keeps the newest of its stored row and the batch's, so late,
    repeated and reordered batches lead to the same table. The table has one row
    per vehicle and is replaced as a whole: a reader of the fleet map sees the
    state before the batch or after it.
    """
    spark = envelopes.sparkSession
    table, location = warehouse.current_positions, warehouse.location_of(warehouse.current_positions)
    rows = newest_positions(parse_vehicle_positions(envelopes))
    if attach_if_stored(spark, table, location):
        spark.catalog.refreshTable(table)
        rows = newest_positions(spark.table(table).unionByName(rows))
    return replace(rows, table, location)


def start_current_positions(spark: SparkSession, warehouse: Warehouse, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Start keeping the newest positions from the raw vehicle table's files."""
    ensure_layers(spark, warehouse)
    table, location = warehouse.current_positions, warehouse.location_of(warehouse.current_positions)
    if not attach_if_stored(spark, table, location):
        replace(spark.createDataFrame([], POSITION), table, location)

    def process(batch: DataFrame, batch_id: int) -> None:
        update_current_positions(batch, warehouse)

    stream = read_envelope_stream(spark, warehouse.location_of(warehouse.vehicle_responses))
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
