"""Removing API keys that earlier landings left in the stored raw tables.

Only loads that hold a key are rewritten, and each of them without a moment
in which its rows are missing:

1. The masked rows are written beside the table, and the copy is noted.
2. The load's partition is switched to the copy, in one catalog change.
3. The original folder, no longer read, is overwritten with the masked rows,
   and the partition is switched back to it.

A run that stopped after step 1 is taken up by the next one, from the noted
copy. Masking is stable, so a run over clean tables changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import mask_stored_keys
from fleetpulse.plans.warehouse import LOAD_COLUMN, Warehouse, ensure_layers, path_exists

_NOTE = "load_id string, copy string, done boolean"


def _notes(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_NOTE).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], _NOTE)


def loads_with_keys(spark: SparkSession, table: str) -> list[str]:
    """The loads of a raw table in which masking would change a body: one id per load."""
    raw = F.col("raw_json")
    found = spark.table(table).filter(raw.contains("key=") & (mask_stored_keys(raw) != raw))
    return sorted(r[0] for r in found.select(LOAD_COLUMN).distinct().collect())


def _put_back(spark: SparkSession, table: str, location: str, load_id: str, copy: str) -> None:
    """Steps 2 and 3: the table reads the copy while the load's own folder is overwritten from it."""
    partition, original = f"PARTITION ({LOAD_COLUMN} = '{load_id}')", f"{location}/{LOAD_COLUMN}={load_id}"
    spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{copy}'")
    spark.read.parquet(copy).write.mode("overwrite").parquet(original)
    spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{original}'")
    spark.catalog.refreshTable(table)


def scrub_stored_keys(spark: SparkSession, warehouse: Warehouse) -> list[str]:
    """Mask every key in both raw tables; the loads rewritten. All other text stays byte for byte."""
    ensure_layers(spark, warehouse)
    rewritten = []
    for table in (warehouse.vehicle_responses, warehouse.route_responses):
        location = warehouse.location_of(table)
        notes = f"{location}-scrubbed/notes"
        note = lambda load_id, copy, done: spark.createDataFrame([(load_id, copy, done)], _NOTE).coalesce(1).write.mode("append").parquet(notes)
        # Copies that a stopped run had finished but not put back.
        for left in _notes(spark, notes).groupBy("load_id", "copy").agg(F.max("done").alias("done")).filter("not done").collect():
            _put_back(spark, table, location, left.load_id, left.copy)
            note(left.load_id, left.copy, True)
            rewritten.append(left.load_id)
        for load_id in loads_with_keys(spark, table):
            copy = f"{location}-scrubbed/{uuid.uuid4().hex}"
            rows = spark.table(table).filter(F.col(LOAD_COLUMN) == load_id).drop(LOAD_COLUMN)
            rows.withColumn("raw_json", mask_stored_keys(F.col("raw_json"))).write.parquet(copy)
            note(load_id, copy, False)
            _put_back(spark, table, location, load_id, copy)
            note(load_id, copy, True)
            rewritten.append(load_id)
    return rewritten


SCRUB_STORED_KEYS_SQL = r"""
SELECT ingested_at, endpoint, http_status, regexp_replace(raw_json, 'key=[^&"\\\s]*', 'key=***', 'g') AS raw_json
FROM (SELECT * FROM vehicle_responses UNION ALL SELECT * FROM route_responses)
"""
