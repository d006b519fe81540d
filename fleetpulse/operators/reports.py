"""Report queries over the KPI table, the raw tables and the dimension.

Current-hour reports start from latest_hour_kpis: the greatest hour in the
KPI rows, taken before any threshold, with no fallback to an earlier hour.
Callers that built the KPI rows of that hour alone pass latest_only=True.
Every ranking breaks ties by route and then route name, NULLs first, so the
output is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import mean_of_tenths, route_count, tenths
from fleetpulse.operators.routes import newest_envelopes

MIN_OBS_RANKING = 5
MIN_OBS_HEATMAP = 3


def latest_hour_kpis(kpis: DataFrame, latest_only: bool = False) -> DataFrame:
    """KPI rows of the greatest non-NULL hour; none if no row has an hour.

    The one-row maximum is joined back on equality, which plans as a
    broadcast of exactly one row. With latest_only, kpis holds no other hour
    and is returned as it is.
    """
    if latest_only:
        return kpis
    latest = kpis.agg(F.max("hour").alias("_latest_hour"))
    return kpis.join(latest, kpis["hour"] == latest["_latest_hour"], "inner").drop("_latest_hour")


def _route_ties() -> list:
    return [F.col("route").asc_nulls_first(), F.col("route_name").asc_nulls_first()]


def slowest_routes(kpis: DataFrame, k: int = 10, latest_only: bool = False) -> DataFrame:
    """The k slowest routes of the latest hour; routes without a speed first."""
    return (
        latest_hour_kpis(kpis, latest_only)
        .orderBy(F.col("avg_speed_mph").asc_nulls_first(), *_route_ties())
        .limit(k)
        .select("route", "route_name", "avg_speed_mph", "median_speed_mph", "delay_rate_pct",
                "unique_vehicles", "observation_count")
    )


def most_delayed_routes(kpis: DataFrame, k: int = 10, min_obs: int = MIN_OBS_RANKING,
                        latest_only: bool = False) -> DataFrame:
    """The k routes of the latest hour with the highest delay rate."""
    return (
        latest_hour_kpis(kpis, latest_only)
        .filter(F.col("observation_count") >= min_obs)
        .orderBy(F.col("delay_rate_pct").desc_nulls_last(), *_route_ties())
        .limit(k)
        .select("route", "route_name", "delay_rate_pct", "delayed_obs_count", "observation_count", "avg_speed_mph")
    )


def speed_ranking(kpis: DataFrame, min_obs: int = MIN_OBS_RANKING, latest_only: bool = False) -> DataFrame:
    """Every route of the latest hour with enough observations, slowest first.

    The rank window has no partition: it runs over one hour's routes only.
    """
    order = [F.col("avg_speed_mph").asc_nulls_first(), *_route_ties()]
    ranked = latest_hour_kpis(kpis, latest_only).filter(F.col("observation_count") >= min_obs)
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "route", "route_name", "route_color", "avg_speed_mph", "median_speed_mph", "delay_rate_pct",
        "unique_vehicles", "observation_count",
    ).orderBy("rank")


def busiest_routes(kpis: DataFrame, k: int = 10, latest_only: bool = False) -> DataFrame:
    """The k routes of the latest hour with the most active vehicles."""
    return (
        latest_hour_kpis(kpis, latest_only)
        .orderBy(F.col("unique_vehicles").desc_nulls_last(), *_route_ties())
        .limit(k)
        .select("route", "route_name", "unique_vehicles", "avg_speed_mph", "delay_rate_pct")
    )


def _network_means(rows: DataFrame, keys: list) -> DataFrame:
    """Unweighted, exactly rounded means of route KPIs and a bus count sum."""
    speed, delay = F.col("avg_speed_mph"), F.col("delay_rate_pct")
    return rows.groupBy(*keys).agg(
        mean_of_tenths(F.sum(tenths(speed)), F.count(speed)).alias("network_avg_speed_mph"),
        mean_of_tenths(F.sum(tenths(delay)), F.count(delay)).alias("network_delay_rate_pct"),
        F.sum("unique_vehicles").alias("total_buses"),
        F.count_distinct("route").alias("routes_active"),
        F.max("hour").alias("as_of_hour"),
    )


def network_trend(kpis: DataFrame) -> DataFrame:
    """Network speed, delay rate and active buses per hour, all hours.

    A bus on two routes in an hour counts twice, as does a route listed
    twice in the dimension.
    """
    return (
        _network_means(kpis, ["hour"])
        .select("hour", "network_avg_speed_mph", "network_delay_rate_pct",
                F.col("total_buses").alias("total_active_buses"))
        .orderBy(F.col("hour").asc_nulls_first())
    )


def network_overview(kpis: DataFrame, latest_only: bool = False) -> DataFrame:
    """Exactly one row for the latest hour; with no KPI rows, count 0 and NULLs."""
    return _network_means(latest_hour_kpis(kpis, latest_only), []).select(
        "as_of_hour", "routes_active", "total_buses", "network_avg_speed_mph", "network_delay_rate_pct"
    )


def route_heatmap(kpis: DataFrame, min_obs: int = MIN_OBS_HEATMAP) -> DataFrame:
    """Speed and delay per named route and hour, in long form.

    Routes sharing a name stay separate rows; names are not normalised.
    """
    return (
        kpis.filter(F.col("route_name").isNotNull() & (F.col("observation_count") >= min_obs))
        .select("hour", "route_name", "avg_speed_mph", "delay_rate_pct", "unique_vehicles")
        .orderBy(F.col("hour").asc_nulls_first(), F.col("route_name").asc_nulls_first())
    )


def ingest_summary(envelopes: DataFrame) -> DataFrame:
    """Envelope count and newest ingestion time per endpoint."""
    return envelopes.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("batch_rows"), F.max("ingested_at").alias("latest_ingestion")
    )


def route_snapshot_audit(route_envelopes: DataFrame, k: int = 5) -> DataFrame:
    """Route count of the k newest route-list envelopes; NULL for failures."""
    return newest_envelopes(route_envelopes, k).select(
        "ingested_at", "http_status", route_count(F.col("raw_json")).cast("int").alias("route_count")
    )


def route_profile(positions: DataFrame, k: int = 20) -> DataFrame:
    """Records, time span, mean reported speed and delays of the k busiest routes.

    The mean is taken in decimal arithmetic, so it is exact before the
    half-up rounding. The delayed count is NULL when every flag is NULL.
    """
    reported = F.col("speed_mph").try_cast("decimal(38,10)")
    return (
        positions.groupBy("route")
        .agg(
            F.count(F.lit(1)).alias("position_records"),
            F.min("vehicle_timestamp").alias("earliest"),
            F.max("vehicle_timestamp").alias("latest"),
            F.round(F.avg(reported), 1).cast("double").alias("avg_speed_mph"),
            F.sum(F.col("is_delayed").cast("long")).alias("delayed_count"),
        )
        .orderBy(F.col("position_records").desc(), F.col("route").asc_nulls_first())
        .limit(k)
    )


def route_listing(dimension: DataFrame, k: int = 20) -> DataFrame:
    """The first k routes of the dimension in text order ('10' before '2')."""
    return (
        dimension.orderBy(
            F.col("route_id").asc_nulls_first(), F.col("route_name").asc_nulls_first(),
            F.col("route_color").asc_nulls_first(),
        )
        .limit(k)
        .select("route_id", "route_name", "route_color")
    )
