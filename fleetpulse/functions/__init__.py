"""Column expressions shared by the operators: JSON payload access, feed-time
parsing, exact half-up rounding, key masking and null-safe join keys.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from fleetpulse.functions.keys import null_safe_key_columns, with_null_safe_key
from fleetpulse.functions.masking import error_body, mask_api_keys, mask_stored_keys
from fleetpulse.functions.payload import route_array_text, route_count, route_elements, vehicle_elements
from fleetpulse.functions.rounding import half_up_ratio_tenths, mean_of_tenths, tenths
from fleetpulse.functions.timefmt import day_of, epoch_seconds, hour_start, parse_feed_time

__all__ = [
    "day_of",
    "epoch_seconds",
    "error_body",
    "half_up_ratio_tenths",
    "hour_start",
    "mask_api_keys",
    "mask_stored_keys",
    "mean_of_tenths",
    "null_safe_key_columns",
    "parse_feed_time",
    "route_array_text",
    "route_count",
    "route_elements",
    "tenths",
    "vehicle_elements",
    "with_null_safe_key",
]
