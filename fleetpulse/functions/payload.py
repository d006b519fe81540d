"""Access to the JSON bodies kept in the raw envelopes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.schemas import ROUTE_ARRAY, VEHICLE_ELEMENT, lone_vehicle

VEHICLE_PATH = "$.bustime-response.vehicle"
ROUTE_PATH = "$.bustime-response.routes"


def vehicle_elements(raw_json: Column, element: T.StructType = VEHICLE_ELEMENT) -> Column:
    """Vehicle readings of a body as an array of structs, by default with the typed fields that staging reads.

    The path is extracted first and parsed against the declared element
    schema second: a malformed or truncated body, an error body, a body
    without the path and one with text there all give NULL; a lone object
    becomes a one-element array. A field of the wrong JSON type is NULL on
    its own, the reading stays.
    """
    several = F.from_json(F.get_json_object(raw_json, VEHICLE_PATH), T.ArrayType(element))
    # The path's text looks alike for an object and for a string that holds one; a typed parse tells them apart.
    lone = F.from_json(raw_json, lone_vehicle(element))["bustime-response"]["vehicle"]
    elements = F.when(F.get_json_object(raw_json, f"{VEHICLE_PATH}[0]").isNotNull(), several).when(lone.isNotNull(), F.array(lone))
    return F.when(is_one_document(raw_json), elements)


def is_one_document(raw_json: Column) -> Column:
    """Whether a body is one well-formed JSON value with nothing after it.

    A stray bracket in the body would end the array around it early; the second array then misses its last member.
    """
    members = lambda after: F.json_array_length(F.concat(F.lit("["), raw_json, F.lit(after)))
    return (members("]") == 1) & (members(",0]") == 2)


def finite(number: Column) -> Column:
    """A number that JSON can hold; NULL for the NaN and infinities that a parser reads from text."""
    return F.when(~F.isnan(number) & (F.abs(number) < float("inf")), number)


def number_text(text: Column, kind: str) -> Column:
    """Text that is a plain decimal number as a double or int, else NULL, as for one beyond the type's range."""
    pattern = r"^\s*[+-]?[0-9]+\s*$" if kind == "int" else r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
    number = F.when(text.rlike(pattern), text.try_cast(kind))
    return number if kind == "int" else finite(number)


def route_array_text(raw_json: Column) -> Column:
    """JSON text at bustime-response.routes, NULL if missing or malformed."""
    return F.when(is_one_document(raw_json), F.get_json_object(raw_json, ROUTE_PATH))


def route_count(raw_json: Column) -> Column:
    """Number of elements of the route array; NULL unless it is an array."""
    return F.json_array_length(route_array_text(raw_json))


def route_elements(raw_json: Column) -> Column:
    """Route-list elements as structs; NULL unless the path holds an array."""
    text = route_array_text(raw_json)
    return F.when(F.json_array_length(text).isNotNull(), F.from_json(text, ROUTE_ARRAY))
