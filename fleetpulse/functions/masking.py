"""Failure bodies for responses that did not succeed.

A failed call keeps its error text, but that text holds the request URL and
with it the API key. Every value after key= is masked before it is stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A key value runs from key= to the next '&', white space or the end; in JSON text also to a quote or backslash.
KEY_VALUE_PATTERN = r"key=[^&\s]*"
STORED_KEY_PATTERN = r'key=[^&"\\\s]*'
KEY_MASK = "key=***"


def mask_api_keys(text: Column) -> Column:
    """The text with every key=value replaced by key=***."""
    return F.regexp_replace(text, KEY_VALUE_PATTERN, KEY_MASK)


def mask_stored_keys(raw_json: Column) -> Column:
    """A stored JSON body with every key value replaced by the mask; all else stays byte for byte.

    Masking a body again changes nothing.
    """
    return F.regexp_replace(raw_json, STORED_KEY_PATTERN, KEY_MASK)


def error_body(error_text: Column) -> Column:
    """A JSON object whose only field, error, holds the masked text ("" if NULL)."""
    return F.to_json(F.struct(mask_api_keys(F.coalesce(error_text, F.lit(""))).alias("error")))
