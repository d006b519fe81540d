"""Laying out a table as a sequence of files for a file stream.

A file stream picks files up oldest first. Writing a table one time span
after another, each span as its own write, gives a stream that sees the
rows in that order, span by span, as a capture process would deliver them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spans_by_day(df: DataFrame, time_col: str) -> list[DataFrame]:
    """df cut into one DataFrame per calendar day (UTC) of time_col, in order.

    Each day is a plain range of times, which the scan checks against the
    statistics of files and row groups: in a table stored in time order, a
    day reads only its own part. Only the distinct days reach the driver: a
    bounded list, one entry per day of the data's time span.
    """
    time = F.col(time_col)
    day = F.floor(F.unix_seconds(time) / F.lit(86400))
    days = [r[0] for r in df.select(day.alias("d")).distinct().orderBy(F.col("d").asc_nulls_first()).collect()]
    midnight = lambda d: F.timestamp_seconds(F.lit(d * 86400))
    return [df.filter(time.isNull() if d is None else (time >= midnight(d)) & (time < midnight(d + 1))) for d in days]


def deliver(spans: list[DataFrame], write: Callable[[DataFrame, int], None]) -> None:
    """Write each span in order, one write per span."""
    for i, span in enumerate(spans):
        write(span, i)
