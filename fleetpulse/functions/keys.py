"""Null-safe join and grouping keys.

The position key (vehicle_id, vehicle_timestamp) treats NULL as equal to
NULL. Spark already groups NULLs together, and rewrites a <=> join into
coalesced keys, but the two then hash differently and the join shuffles the
deduplicated side again. Materialising the coalesced value and a NULL flag
per key column gives both operators the same columns to hash on, so the anti
join reuses the partitioning of the deduplicating aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _placeholder(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.TimestampType):
        return F.timestamp_seconds(F.lit(0))
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    return F.lit(0).cast(dtype)


def null_safe_key_columns(keys: list[str]) -> list[str]:
    """Names of the materialised key columns for the given key."""
    out = []
    for k in keys:
        out += [f"_k_{k}", f"_n_{k}"]
    return out


def with_null_safe_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """df plus, per key column, its value with NULL replaced and a NULL flag."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for k in keys:
        c = F.col(k)
        cols += [F.coalesce(c, _placeholder(types[k])).alias(f"_k_{k}"), c.isNull().alias(f"_n_{k}")]
    return df.select("*", *cols)
