"""Input tables kept as Parquet files in one folder, one file or folder per table.

Schemas are declared, never inferred; Spark prunes columns and pushes
filters into the Parquet scan, so a report that needs five of fourteen
position columns reads only those.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.schemas import CAPTURE, ENVELOPE, POSITION

VEHICLE_RESPONSES = "vehicle_responses"
ROUTE_RESPONSES = "route_responses"
POSITIONS = "vehicle_positions"
CAPTURES = "response_captures"

_SCHEMAS = {VEHICLE_RESPONSES: ENVELOPE, ROUTE_RESPONSES: ENVELOPE, POSITIONS: POSITION, CAPTURES: CAPTURE}


def table_path(folder: str, name: str) -> str:
    """Path of table name under folder: name.parquet if present, else name."""
    candidate = f"{folder.rstrip('/')}/{name}.parquet"
    if "://" in folder or os.path.exists(candidate):
        return candidate
    return f"{folder.rstrip('/')}/{name}"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the four input tables with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(folder, name))


def read_captures(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Captured responses at path (Parquet or JSON Lines) with the declared schema."""
    return spark.read.schema(CAPTURE).format(fmt).load(path)
