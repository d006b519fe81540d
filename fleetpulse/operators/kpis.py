"""Hourly route KPIs: the gold table behind every report."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import day_of, half_up_ratio_tenths, hour_start, mean_of_tenths, tenths
from fleetpulse.operators.speeds import DEFAULT_SEGMENT_SECONDS, derive_speeds, with_last_reading_before
from fleetpulse.schemas import KPI_COLUMNS, ROUTE_HOUR_COLUMNS

# percentile_approx accuracy: the returned median's rank is within n / 10000
# of the lower median's, and exact below 10,000 speeds per group.
MEDIAN_ACCURACY = 10000
_READING = ["vehicle_id", "vehicle_timestamp", "ingested_at", "route", "pattern_dist_ft", "is_delayed"]


def route_hour_aggregates(positions: DataFrame, segment_seconds: int | None = DEFAULT_SEGMENT_SECONDS) -> DataFrame:
    """One KPI row per (hour, route) group of positions, before names.

    Every position counts, repeats included; NULL hour and NULL route are
    groups of their own. Counts are exact; the mean speed and the delay
    rate are exact half-up roundings (means on integer tenths); the median
    is percentile_approx, whose sketches merge map-side, so a busy route is
    pre-aggregated before it is shuffled.
    """
    return _aggregated(derive_speeds(positions.select(*_READING), segment_seconds))


def _aggregated(speeds: DataFrame) -> DataFrame:
    speed = F.col("derived_speed_mph")
    grouped = speeds.groupBy(hour_start(F.col("vehicle_timestamp")).alias("hour"), F.col("route")).agg(
        F.count(F.lit(1)).alias("observation_count"),
        F.count_distinct("vehicle_id").alias("unique_vehicles"),
        F.sum(tenths(speed)).alias("_speed_tenths"),
        F.count(speed).alias("_speeds"),
        F.percentile_approx(speed, 0.5, MEDIAN_ACCURACY).alias("median_speed_mph"),
        F.count_if(F.col("is_delayed")).alias("delayed_obs_count"),
    )
    return grouped.select(
        "hour",
        "route",
        "observation_count",
        "unique_vehicles",
        mean_of_tenths(F.col("_speed_tenths"), F.col("_speeds")).alias("avg_speed_mph"),
        "median_speed_mph",
        half_up_ratio_tenths(F.col("delayed_obs_count"), F.col("observation_count")).alias("delay_rate_pct"),
        "delayed_obs_count",
    ).select(*ROUTE_HOUR_COLUMNS)


def changed_days(positions: DataFrame, day: Column, route_hours: DataFrame) -> list[date | None]:
    """The days whose rows in route_hours no longer match the positions, as a sorted list, None first.

    Positions are only ever added, so a day has new readings when it holds more
    than its hours count. A new reading also gives the vehicle's next one another
    predecessor, so the next day on which a vehicle of such a day reports counts
    as changed too. `day` is the day of a reading: if the positions are stored by
    it, counting reads no column, and the search for next readings starts at the
    earliest day with new ones. Only days reach the driver.
    """
    stored = positions.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    built = route_hours.groupBy(day_of(F.col("hour")).alias("day")).agg((-F.sum("observation_count")).alias("n"))
    new = [r.day for r in stored.unionByName(built).groupBy("day").agg(F.sum("n").alias("n")).filter("n <> 0").collect()]
    timed = [d for d in new if d is not None]
    if not timed:
        return new
    seen = positions.filter(day >= min(timed)).select("vehicle_id", day.alias("day")).distinct()
    after = F.lead("day").over(Window.partitionBy("vehicle_id").orderBy("day"))
    following = seen.select("day", after.alias("next")).filter(F.col("day").isin(timed) & F.col("next").isNotNull())
    days = {*timed, *[r.next for r in following.select("next").distinct().collect()]}
    return [None] * (None in new) + sorted(days)


def route_hours_of_days(positions: DataFrame, day: Column, days: list[date | None]) -> DataFrame:
    """The rows of route_hour_aggregates whose hour lies in one of the days, from those days' readings.

    Of earlier days, only each vehicle's last reading before a stretch of
    consecutive days is used; it is a map-side aggregate, so they aren't shuffled.
    Readings without a time have no speed, whatever came before them.
    """
    parts, timed = [], [d for d in days if d is not None]
    if None in days:
        parts.append(derive_speeds(positions.filter(day.isNull()).select(*_READING)))
    for first in [d for d in timed if d - timedelta(1) not in timed]:
        end = first
        while end in timed:
            end += timedelta(1)
        start = F.timestamp_seconds(F.lit((first - date(1970, 1, 1)).days * 86400))
        until = positions.filter(day < end).select(*_READING)
        parts.append(derive_speeds(with_last_reading_before(until, start)).filter(F.col("vehicle_timestamp") >= start))
    return _aggregated(reduce(DataFrame.unionByName, parts))


def changed_route_hours(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows that a refresh added to the hourly route KPIs or corrected in them, with new and old values.

    Rows match on hour and route, NULL equal to NULL. The approximate median is
    not compared. Both tables are grouped by the pair, so a plain union and one
    aggregation hold them side by side.
    """
    values = ["observation_count", "unique_vehicles", "avg_speed_mph", "delay_rate_pct", "delayed_obs_count"]
    side = lambda df, new: df.select("hour", "route", F.lit(new).alias("new"), F.struct(*values).alias("row"))
    both = side(before, False).unionByName(side(after, True)).groupBy("hour", "route").agg(
        F.max(F.when(F.col("new"), F.col("row"))).alias("now"), F.max(F.when(~F.col("new"), F.col("row"))).alias("old"))
    return both.filter(F.col("now").isNotNull() & ~F.col("now").eqNullSafe(F.col("old"))).select(
        "hour", "route", F.when(F.col("old").isNull(), "added").otherwise("changed").alias("change"),
        *[F.col("now")[v].alias(v) for v in values], *[F.col("old")[v].alias(f"old_{v}") for v in values])


def route_hours_vs_usual(route_hours: DataFrame) -> DataFrame:
    """Each route's speed and delay rate in an hour, beside the means of that hour on earlier days.

    Days count alike, and days without readings in the hour are skipped. Later days never
    change a row, so a report can be kept.
    """
    same_hour = Window.partitionBy("route", F.pmod(F.unix_seconds("hour"), F.lit(86400))).orderBy("hour")
    earlier = same_hour.rowsBetween(Window.unboundedPreceding, -1)
    usual = F.col("usual_speed_mph")
    return route_hours.filter(F.col("hour").isNotNull()).select(
        "hour", "route", "avg_speed_mph", "delay_rate_pct", F.count(F.lit(1)).over(earlier).alias("earlier_days"),
        F.avg("avg_speed_mph").over(earlier).alias("usual_speed_mph"),
        F.avg("delay_rate_pct").over(earlier).alias("usual_delay_rate_pct"),
    ).select("*", F.when(usual != 0, F.col("avg_speed_mph") / usual).alias("speed_ratio"))


def attach_route_names(aggregates: DataFrame, dimension: DataFrame) -> DataFrame:
    """Left join of the hourly aggregates with the route dimension.

    Joined after aggregation, so both sides are small (hours x routes and one
    route list); adaptive execution broadcasts the dimension by its measured
    size. A route listed twice yields two rows; unknown routes keep NULL
    names.
    """
    names = dimension.select(
        F.col("route_id").alias("_route_id"), F.col("route_name"), F.col("route_color")
    )
    return aggregates.join(names, aggregates["route"] == names["_route_id"], "left").select(*KPI_COLUMNS)


def route_performance(positions: DataFrame, dimension: DataFrame,
                      segment_seconds: int | None = DEFAULT_SEGMENT_SECONDS) -> DataFrame:
    """Hourly route KPIs with route names: the rows of the KPI table."""
    return attach_route_names(route_hour_aggregates(positions, segment_seconds), dimension)


def latest_hour_performance(positions: DataFrame, dimension: DataFrame) -> DataFrame:
    """The rows of route_performance for the greatest hour, from that hour's readings.

    Of the history, only each vehicle's last reading before the hour is
    needed, for the speed of its first reading in it. Those are a map-side
    aggregate, so no older reading is shuffled. Without any timed reading
    there are no rows.
    """
    readings = positions.select(*_READING)
    start = readings.agg(hour_start(F.max("vehicle_timestamp"))).scalar()
    speeds = derive_speeds(with_last_reading_before(readings, start), segment_seconds=None)
    return attach_route_names(_aggregated(speeds.filter(F.col("vehicle_timestamp") >= start)), dimension)
