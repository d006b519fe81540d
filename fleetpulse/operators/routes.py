"""The route dimension: the newest route list, one row per listed route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import route_count, route_elements
from fleetpulse.schemas import ENVELOPE_COLUMNS, ROUTE_DIMENSION_COLUMNS


def newest_envelopes(envelopes: DataFrame, k: int) -> DataFrame:
    """The k newest envelopes, ties at one time to the smaller raw_json.

    A sort with a limit plans as a per-partition top-k followed by a merge of
    k rows per partition, so it never sorts the whole table.
    """
    return envelopes.orderBy(F.col("ingested_at").desc_nulls_last(), F.col("raw_json").asc_nulls_last()).limit(k)


def latest_route_snapshot(route_envelopes: DataFrame) -> DataFrame:
    """The newest route-list envelope, whatever its status; no row if empty."""
    return newest_envelopes(route_envelopes, 1).select(*ENVELOPE_COLUMNS)


def routes_of_snapshot(snapshot: DataFrame) -> DataFrame:
    """One dimension row per element of the snapshot's route array.

    Values are kept byte for byte; an error or malformed body, or one with
    no route array, gives no rows. A route listed twice gives two rows.
    """
    r = F.col("r")
    return snapshot.select(
        F.col("ingested_at").alias("snapshot_at"), F.explode(route_elements(F.col("raw_json"))).alias("r")
    ).select(
        "snapshot_at",
        r["rt"].alias("route_id"),
        r["rtnm"].alias("route_name"),
        r["rtclr"].alias("route_color"),
        r["rtdd"].alias("route_display"),
    )


def stage_route_dimension(route_envelopes: DataFrame) -> DataFrame:
    """The dimension from the newest route envelope.

    If that envelope is a failure the dimension is empty, as in the
    scheduled job; route_dimension_skip_failed keeps the last good list.
    """
    return routes_of_snapshot(latest_route_snapshot(route_envelopes)).select(*ROUTE_DIMENSION_COLUMNS)


def route_dimension_skip_failed(route_envelopes: DataFrame) -> DataFrame:
    """The dimension from the newest successful route list.

    Candidates have status "200" and a JSON array of routes; failed polls
    cannot empty the dimension.
    """
    ok = (F.col("http_status") == "200") & route_count(F.col("raw_json")).isNotNull()
    return stage_route_dimension(route_envelopes.filter(ok))
