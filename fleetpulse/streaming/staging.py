"""Continuous staging of raw vehicle envelopes into the positions table.

The raw vehicle table's files are read as a stream; each micro-batch is
parsed, deduplicated and inserted with the insert-only merge on the
null-safe key. A replayed batch finds its keys stored and inserts nothing.
Envelopes arrive in ingestion order, so the first stored copy of a key is
also its earliest one, as in batch staging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.plans.refresh import insert_new_positions
from fleetpulse.plans.warehouse import LOAD_COLUMN, Warehouse, ensure_layers
from fleetpulse.schemas import ENVELOPE, ENVELOPE_COLUMNS

RAW_STREAM_SCHEMA = T.StructType([*ENVELOPE.fields, T.StructField(LOAD_COLUMN, T.StringType())])


def read_envelope_stream(spark: SparkSession, raw_location: str) -> DataFrame:
    """The files of a raw envelope table as a stream of envelopes.

    A micro-batch takes every file that has arrived, so a load is
    never split across batches and loads are staged in the order they were
    written, which is ingestion order.
    """
    reader = spark.readStream.schema(RAW_STREAM_SCHEMA).option("basePath", raw_location)
    return reader.parquet(raw_location).select(*ENVELOPE_COLUMNS)


def start_position_staging(spark: SparkSession, warehouse: Warehouse, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Start staging new raw vehicle envelopes into the positions table."""
    ensure_layers(spark, warehouse)

    def process(batch: DataFrame, batch_id: int) -> None:
        insert_new_positions(batch.sparkSession, warehouse, batch)

    location = warehouse.location_of(warehouse.vehicle_responses)
    writer = read_envelope_stream(spark, location).writeStream.foreachBatch(process)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()

