"""Continuous landing of capture files into both raw tables.

Capture files are read as a file stream with the declared capture schema.
Every micro-batch is written as its own load of each raw table, named by the
stream, the id that Spark keeps in its checkpoint, and the batch id. A stream
that starts over with a new checkpoint therefore adds loads and replaces none. The checkpoint records which files each batch
holds, and a replayed batch overwrites its own load, so every capture lands
exactly once across stops, restarts and replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.operators.landing import ROUTES_ENDPOINT, VEHICLES_ENDPOINT, envelopes_from_captures
from fleetpulse.plans.warehouse import Warehouse, ensure_layers, write_load
from fleetpulse.schemas import CAPTURE


def batch_load_id(stream_name: str, query_id: str, batch_id: int) -> str:
    """The raw-table load written by one micro-batch of a stream with one checkpoint."""
    return f"{stream_name}-{query_id}-{batch_id:010d}"


def query_id_of(batch: DataFrame) -> str:
    """The id of the running stream that a micro-batch belongs to, the same as long as its checkpoint."""
    found = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not found:
        raise RuntimeError("not called from a running stream")
    return found


def read_capture_stream(spark: SparkSession, capture_folder: str) -> DataFrame:
    """Capture files as a stream, oldest files first.

    A micro-batch takes every file that has arrived, so the files of one
    delivery are never split across batches.
    """
    return spark.readStream.schema(CAPTURE).parquet(capture_folder)


def land_capture_batch(batch: DataFrame, load_id: str, warehouse: Warehouse) -> tuple[int, int]:
    """Land one batch of captures as load load_id of both raw tables."""
    spark = batch.sparkSession
    vehicles = write_load(spark, envelopes_from_captures(batch, VEHICLES_ENDPOINT),
                          warehouse.vehicle_responses, load_id)
    route_lists = write_load(spark, envelopes_from_captures(batch, ROUTES_ENDPOINT),
                             warehouse.route_responses, load_id)
    return vehicles, route_lists


def start_capture_landing(spark: SparkSession, warehouse: Warehouse, capture_folder: str, checkpoint: str,
                          stream_name: str = "capture-landing",
                          available_now: bool = True) -> StreamingQuery:
    """Start landing capture files; with available_now it stops once drained."""
    ensure_layers(spark, warehouse)

    def process(batch: DataFrame, batch_id: int) -> None:
        land_capture_batch(batch, batch_load_id(stream_name, query_id_of(batch), batch_id), warehouse)

    writer = read_capture_stream(spark, capture_folder).writeStream.foreachBatch(process)
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="5 minutes")
    return writer.start()
