"""Readers for the pipeline's inputs, always with a declared schema."""

from fleetpulse.sources.tables import (
    CAPTURES, POSITIONS, ROUTE_RESPONSES, VEHICLE_RESPONSES, read_captures, read_input, table_path,
)

__all__ = [
    "CAPTURES", "POSITIONS", "ROUTE_RESPONSES", "VEHICLE_RESPONSES", "read_captures", "read_input", "table_path",
]
