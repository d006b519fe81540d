"""The history of the route list: which name, colour and display each route had, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import route_count
from fleetpulse.operators.routes import routes_of_snapshot


def route_history(route_envelopes: DataFrame) -> DataFrame:
    """One row per entry of the route list and stretch of consecutive lists that hold it.

    valid_from is the time of the stretch's first list, valid_to that of the first list after it, NULL
    while the newest list still holds the entry. A rename closes one row and opens another, a route that
    returns gets a new row. Failed calls aren't lists and end nothing; of several lists at one time, the
    one with the smallest body counts.
    The order of lists comes from a window over their times only, one row per poll.
    """
    ok = (F.col("http_status") == "200") & route_count(F.col("raw_json")).isNotNull()
    lists = route_envelopes.filter(ok).groupBy("ingested_at").agg(F.min("raw_json").alias("raw_json"))
    times = lists.select("ingested_at", F.lead("ingested_at").over(Window.orderBy("ingested_at")).alias("next_at"))
    entry = ["route_id", "route_name", "route_color", "route_display"]
    held = routes_of_snapshot(lists).distinct().join(times, F.col("snapshot_at") == F.col("ingested_at")).drop("ingested_at")
    in_order = Window.partitionBy(*entry).orderBy("snapshot_at")
    opens = ~F.lag("next_at").over(in_order).eqNullSafe(F.col("snapshot_at"))
    stretches = held.select("*", opens.cast("int").alias("opens")).select("*", F.sum("opens").over(in_order).alias("stretch"))
    return stretches.groupBy(*entry, "stretch").agg(
        F.min("snapshot_at").alias("valid_from"), F.max_by("next_at", "snapshot_at").alias("valid_to")).drop("stretch")


ROUTE_HISTORY_SQL = """
WITH lists AS (
    SELECT ingested_at, min(raw_json) AS raw_json FROM route_responses
    WHERE http_status = '200' AND json_valid(raw_json) AND json_type(raw_json, '$."bustime-response".routes') = 'ARRAY'
    GROUP BY ingested_at
),
numbered AS (SELECT *, row_number() OVER (ORDER BY ingested_at) AS n FROM lists),
entries AS (
    SELECT DISTINCT n, json_extract_string(r, '$.rt') AS route_id, json_extract_string(r, '$.rtnm') AS route_name,
           json_extract_string(r, '$.rtclr') AS route_color, json_extract_string(r, '$.rtdd') AS route_display
    FROM (SELECT n, unnest(json_extract(raw_json, '$."bustime-response".routes[*]')) AS r FROM numbered)
),
islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY route_id, route_name, route_color, route_display ORDER BY n) AS island
    FROM entries
),
stretches AS (
    SELECT route_id, route_name, route_color, route_display, min(n) AS first, max(n) AS last FROM islands
    GROUP BY route_id, route_name, route_color, route_display, island
)
SELECT route_id, route_name, route_color, route_display, f.ingested_at AS valid_from, t.ingested_at AS valid_to
FROM stretches JOIN numbered f ON f.n = first LEFT JOIN numbered t ON t.n = last + 1
"""
