"""Reference SQL for DuckDB, stating what each query returns.

Used as an independent check of the Spark plans: DuckDB parses the JSON
bodies with its own parser and computes every result from the same input
tables, registered as views under their table names. Means and rates are
computed on integer tenths and speeds are rounded from their shortest
decimal text, which matches the exact half-up rules of the Spark side;
medians use quantile_disc, the lower median.
"""

from __future__ import annotations

# Parsed readings of every raw vehicle envelope.
_PARSED = """
bodies AS (
    SELECT ingested_at,
           CASE WHEN json_valid(raw_json) THEN json_extract(raw_json, '$."bustime-response".vehicle') END AS v
    FROM {raw}
),
elements AS (
    SELECT ingested_at,
           unnest(CASE json_type(v) WHEN 'ARRAY' THEN json_extract(v, '$[*]') WHEN 'OBJECT' THEN [v] END) AS e
    FROM bodies
),
parsed AS (
    SELECT ingested_at,
           json_extract_string(e, '$.vid') AS vehicle_id,
           CASE WHEN regexp_full_match(json_extract_string(e, '$.tmstmp'), '[0-9]{{8}} [0-9]{{2}}:[0-9]{{2}}')
                THEN timezone('UTC', try_strptime(json_extract_string(e, '$.tmstmp'), '%Y%m%d %H:%M')) END
               AS vehicle_timestamp,
           json_extract_string(e, '$.rt') AS route,
           json_extract_string(e, '$.des') AS destination,
           TRY_CAST(json_extract_string(e, '$.lat') AS DOUBLE) AS latitude,
           TRY_CAST(json_extract_string(e, '$.lon') AS DOUBLE) AS longitude,
           CASE WHEN regexp_full_match(trim(json_extract_string(e, '$.hdg')), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(json_extract_string(e, '$.hdg')) AS INTEGER) END AS heading_degrees,
           CASE WHEN json_type(e, '$.spd') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN CAST(json_extract(e, '$.spd') AS DOUBLE) END AS speed_mph,
           CASE WHEN json_type(e, '$.pdist') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN CAST(json_extract(e, '$.pdist') AS DOUBLE) END AS pattern_dist_ft,
           CASE WHEN json_type(e, '$.dly') = 'BOOLEAN' THEN CAST(json_extract(e, '$.dly') AS BOOLEAN) END
               AS is_delayed,
           json_extract_string(e, '$.tatripid') AS trip_id,
           json_extract_string(e, '$.tablockid') AS block_id,
           json_extract_string(e, '$.zone') AS zone
    FROM elements
)"""

_POSITION_COLS = (
    "ingested_at, vehicle_id, vehicle_timestamp, route, destination, latitude, longitude, heading_degrees, "
    "speed_mph, pattern_dist_ft, is_delayed, trip_id, block_id, zone"
)

# One row per null-safe key: earliest ingested_at, then the other columns, NULLs last.
_DEDUPED = """
deduped AS (
    SELECT {cols} FROM parsed
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, vehicle_timestamp
        ORDER BY ingested_at, route NULLS LAST, destination NULLS LAST, latitude NULLS LAST, longitude NULLS LAST,
                 heading_degrees NULLS LAST, speed_mph NULLS LAST, pattern_dist_ft NULLS LAST,
                 is_delayed NULLS LAST, trip_id NULLS LAST, block_id NULLS LAST, zone NULLS LAST) = 1
)""".format(cols=_POSITION_COLS)


def _staged(raw: str) -> str:
    return _PARSED.format(raw=raw) + "," + _DEDUPED


# Speeds, hourly aggregates and KPIs over a positions relation named pos.
_SPEEDS = """
lagged AS (
    SELECT *,
           lag(pattern_dist_ft) OVER w AS previous_dist_ft,
           lag(vehicle_timestamp) OVER w AS previous_timestamp
    FROM pos
    WINDOW w AS (PARTITION BY vehicle_id
                 ORDER BY vehicle_timestamp NULLS FIRST, ingested_at NULLS FIRST, pattern_dist_ft NULLS FIRST)
),
speeds AS (
    SELECT *,
           CASE WHEN pattern_dist_ft - previous_dist_ft > 0 THEN pattern_dist_ft - previous_dist_ft END
               AS forward_dist_ft,
           CAST(floor(epoch(vehicle_timestamp)) - floor(epoch(previous_timestamp)) AS BIGINT) AS elapsed_seconds
    FROM lagged
),
derived AS (
    SELECT *,
           CASE WHEN elapsed_seconds > 0 AND forward_dist_ft IS NOT NULL
                THEN CAST(round(CAST(CAST((forward_dist_ft / 5280) / (elapsed_seconds / 3600) AS VARCHAR)
                                     AS DECIMAL(38, 20)), 1) AS DOUBLE) END AS derived_speed_mph
    FROM speeds
)"""

_AGGREGATES = """
aggregates AS (
    SELECT to_timestamp(floor(epoch(vehicle_timestamp) / 3600) * 3600) AS hour,
           route,
           count(*) AS observation_count,
           count(DISTINCT vehicle_id) AS unique_vehicles,
           CASE WHEN count(derived_speed_mph) > 0 THEN
               CAST((2 * sum(CAST(round(derived_speed_mph * 10) AS BIGINT)) + count(derived_speed_mph))
                    // (2 * count(derived_speed_mph)) AS DOUBLE) / 10 END AS avg_speed_mph,
           quantile_disc(derived_speed_mph, 0.5) AS median_speed_mph,
           CAST((2000 * count(*) FILTER (WHERE is_delayed) + count(*)) // (2 * count(*)) AS DOUBLE) / 10
               AS delay_rate_pct,
           count(*) FILTER (WHERE is_delayed) AS delayed_obs_count
    FROM derived
    GROUP BY ALL
)"""


def _dimension(raw_routes: str, skip_failed: bool = False) -> str:
    where = ""
    if skip_failed:
        where = (
            "WHERE http_status = '200' AND json_valid(raw_json) "
            "AND json_type(raw_json, '$.\"bustime-response\".routes') = 'ARRAY'"
        )
    return f"""
newest_routes AS (
    SELECT * FROM {raw_routes} {where}
    ORDER BY ingested_at DESC, raw_json ASC LIMIT 1
),
route_elements AS (
    SELECT ingested_at,
           unnest(CASE WHEN json_valid(raw_json)
                            AND json_type(raw_json, '$."bustime-response".routes') = 'ARRAY'
                       THEN json_extract(raw_json, '$."bustime-response".routes[*]') END) AS r
    FROM newest_routes
),
dim AS (
    SELECT ingested_at AS snapshot_at,
           json_extract_string(r, '$.rt') AS route_id,
           json_extract_string(r, '$.rtnm') AS route_name,
           json_extract_string(r, '$.rtclr') AS route_color,
           json_extract_string(r, '$.rtdd') AS route_display
    FROM route_elements
)"""


_KPIS = """
kpis AS (
    SELECT a.hour, a.route, d.route_name, d.route_color, a.observation_count, a.unique_vehicles,
           a.avg_speed_mph, a.median_speed_mph, a.delay_rate_pct, a.delayed_obs_count
    FROM aggregates a LEFT JOIN dim d ON a.route = d.route_id
)"""

_KPI_SELECT = (
    "SELECT hour, route, route_name, route_color, observation_count, unique_vehicles, avg_speed_mph, "
    "median_speed_mph, delay_rate_pct, delayed_obs_count FROM kpis"
)


def _kpi_sql(positions_ctes: str, skip_failed: bool = False) -> str:
    """WITH clause ending in kpis, from CTEs that end in a relation named pos."""
    return f"WITH {positions_ctes}, {_SPEEDS}, {_AGGREGATES}, {_dimension('route_responses', skip_failed)}, {_KPIS}"


_STORED_POS = "pos AS (SELECT * FROM vehicle_positions)"
_STORED_KPIS = _kpi_sql(_STORED_POS)

# Landing: envelopes from captures, with masked failure text.
_LANDED = """
landed AS (
    SELECT captured_at AS ingested_at, endpoint,
           coalesce(CAST(status AS VARCHAR), 'unknown') AS http_status,
           CASE WHEN status = 200 AND body IS NOT NULL THEN body
                ELSE CAST(json_object('error',
                        regexp_replace(coalesce(error, ''), 'key=[^&\\s]*', 'key=***', 'g')) AS VARCHAR)
           END AS raw_json
    FROM response_captures
)"""

PARSE_VEHICLE_POSITIONS_SQL = f"WITH {_PARSED.format(raw='vehicle_responses')} SELECT * FROM parsed"

DEDUPE_VEHICLE_POSITIONS_SQL = f"WITH {_staged('vehicle_responses')} SELECT * FROM deduped"

REBUILD_VEHICLE_POSITIONS_SQL = DEDUPE_VEHICLE_POSITIONS_SQL

NEW_VEHICLE_POSITIONS_SQL = f"""
WITH {_staged('vehicle_responses')}
SELECT * FROM deduped s
WHERE NOT EXISTS (SELECT 1 FROM vehicle_positions p
                  WHERE p.vehicle_id IS NOT DISTINCT FROM s.vehicle_id
                    AND p.vehicle_timestamp IS NOT DISTINCT FROM s.vehicle_timestamp)
"""

STAGE_VEHICLE_POSITIONS_SQL = f"""
WITH {_staged('vehicle_responses')}
SELECT {_POSITION_COLS} FROM vehicle_positions
UNION ALL
SELECT * FROM deduped s
WHERE NOT EXISTS (SELECT 1 FROM vehicle_positions p
                  WHERE p.vehicle_id IS NOT DISTINCT FROM s.vehicle_id
                    AND p.vehicle_timestamp IS NOT DISTINCT FROM s.vehicle_timestamp)
"""

SELECT_ROUTE_POSITIONS_SQL = f"SELECT {_POSITION_COLS} FROM vehicle_positions"

VEHICLE_SPEEDS_SQL = f"""
WITH {_STORED_POS}, {_SPEEDS}
SELECT vehicle_id, vehicle_timestamp, ingested_at, route, pattern_dist_ft, previous_dist_ft, previous_timestamp,
       forward_dist_ft, elapsed_seconds, derived_speed_mph
FROM derived
"""

ROUTE_HOUR_AGGREGATES_SQL = f"WITH {_STORED_POS}, {_SPEEDS}, {_AGGREGATES} SELECT * FROM aggregates"

BUILD_ROUTE_PERFORMANCE_SQL = f"{_STORED_KPIS} {_KPI_SELECT}"

ROUTE_PERFORMANCE_SKIP_FAILED_SQL = f"{_kpi_sql(_STORED_POS, skip_failed=True)} {_KPI_SELECT}"

ROUTE_PERFORMANCE_FROM_RAW_SQL = f"""
{_kpi_sql(_staged('vehicle_responses') + ', pos AS (SELECT * FROM deduped)')} {_KPI_SELECT}
"""

STAGE_ROUTE_DIMENSION_SQL = f"WITH {_dimension('route_responses')} SELECT * FROM dim"

ROUTE_DIMENSION_SKIP_FAILED_SQL = f"WITH {_dimension('route_responses', skip_failed=True)} SELECT * FROM dim"

LATEST_ROUTE_SNAPSHOT_SQL = """
SELECT ingested_at, endpoint, http_status, raw_json FROM route_responses
ORDER BY ingested_at DESC, raw_json ASC LIMIT 1
"""

_LATEST = "latest AS (SELECT * FROM kpis WHERE hour = (SELECT max(hour) FROM kpis))"


def _on_latest(kpis_with: str, body: str) -> str:
    return f"{kpis_with}, {_LATEST} {body}"


LATEST_HOUR_KPIS_SQL = _on_latest(_STORED_KPIS, "SELECT * FROM latest")

SLOWEST_ROUTES_SQL = _on_latest(_STORED_KPIS, """
SELECT route, route_name, avg_speed_mph, median_speed_mph, delay_rate_pct, unique_vehicles, observation_count
FROM latest ORDER BY avg_speed_mph ASC NULLS FIRST, route ASC NULLS FIRST, route_name ASC NULLS FIRST LIMIT 10
""")

SLOWEST_ROUTES_FROM_RAW_SQL = _on_latest(
    _kpi_sql(_staged('vehicle_responses') + ', pos AS (SELECT * FROM deduped)'), """
SELECT route, route_name, avg_speed_mph, median_speed_mph, delay_rate_pct, unique_vehicles, observation_count
FROM latest ORDER BY avg_speed_mph ASC NULLS FIRST, route ASC NULLS FIRST, route_name ASC NULLS FIRST LIMIT 10
""")


def _most_delayed(k: int) -> str:
    return _on_latest(_STORED_KPIS, f"""
SELECT route, route_name, delay_rate_pct, delayed_obs_count, observation_count, avg_speed_mph
FROM latest WHERE observation_count >= 5
ORDER BY delay_rate_pct DESC NULLS LAST, route ASC NULLS FIRST, route_name ASC NULLS FIRST LIMIT {k}
""")


MOST_DELAYED_ROUTES_SQL = _most_delayed(10)
MOST_DELAYED_ROUTES_PANEL_SQL = _most_delayed(15)

SPEED_RANKING_SQL = _on_latest(_STORED_KPIS, """
SELECT CAST(row_number() OVER (ORDER BY avg_speed_mph ASC NULLS FIRST, route ASC NULLS FIRST,
                                        route_name ASC NULLS FIRST) AS INTEGER) AS rank,
       route, route_name, route_color, avg_speed_mph, median_speed_mph, delay_rate_pct, unique_vehicles,
       observation_count
FROM latest WHERE observation_count >= 5
ORDER BY rank
""")

BUSIEST_ROUTES_SQL = _on_latest(_STORED_KPIS, """
SELECT route, route_name, unique_vehicles, avg_speed_mph, delay_rate_pct
FROM latest ORDER BY unique_vehicles DESC NULLS LAST, route ASC NULLS FIRST, route_name ASC NULLS FIRST LIMIT 10
""")

_NETWORK_MEANS = """
CASE WHEN count(avg_speed_mph) > 0 THEN
    CAST((2 * sum(CAST(round(avg_speed_mph * 10) AS BIGINT)) + count(avg_speed_mph))
         // (2 * count(avg_speed_mph)) AS DOUBLE) / 10 END AS network_avg_speed_mph,
CASE WHEN count(delay_rate_pct) > 0 THEN
    CAST((2 * sum(CAST(round(delay_rate_pct * 10) AS BIGINT)) + count(delay_rate_pct))
         // (2 * count(delay_rate_pct)) AS DOUBLE) / 10 END AS network_delay_rate_pct"""

NETWORK_TREND_SQL = f"""{_STORED_KPIS}
SELECT hour, {_NETWORK_MEANS}, CAST(sum(unique_vehicles) AS BIGINT) AS total_active_buses
FROM kpis GROUP BY hour ORDER BY hour ASC NULLS FIRST
"""

NETWORK_OVERVIEW_SQL = _on_latest(_STORED_KPIS, f"""
SELECT max(hour) AS as_of_hour, count(DISTINCT route) AS routes_active,
       CAST(sum(unique_vehicles) AS BIGINT) AS total_buses, {_NETWORK_MEANS}
FROM latest
""")

ROUTE_HEATMAP_SQL = f"""{_STORED_KPIS}
SELECT hour, route_name, avg_speed_mph, delay_rate_pct, unique_vehicles
FROM kpis WHERE route_name IS NOT NULL AND observation_count >= 3
ORDER BY hour ASC NULLS FIRST, route_name ASC NULLS FIRST
"""

INGEST_SUMMARY_SQL = """
SELECT endpoint, count(*) AS batch_rows, max(ingested_at) AS latest_ingestion
FROM vehicle_responses GROUP BY endpoint
"""

ROUTE_SNAPSHOT_AUDIT_SQL = """
SELECT ingested_at, http_status,
       CAST(CASE WHEN json_valid(raw_json) AND json_type(raw_json, '$."bustime-response".routes') = 'ARRAY'
                 THEN json_array_length(raw_json, '$."bustime-response".routes') END AS INTEGER) AS route_count
FROM route_responses ORDER BY ingested_at DESC, raw_json ASC LIMIT 5
"""

ROUTE_PROFILE_SQL = """
SELECT route, count(*) AS position_records, min(vehicle_timestamp) AS earliest, max(vehicle_timestamp) AS latest,
       CAST(round(avg(CAST(CAST(speed_mph AS VARCHAR) AS DECIMAL(38, 10))), 1) AS DOUBLE) AS avg_speed_mph,
       CAST(sum(CAST(is_delayed AS INTEGER)) AS BIGINT) AS delayed_count
FROM vehicle_positions GROUP BY route
ORDER BY position_records DESC, route ASC NULLS FIRST LIMIT 20
"""

ROUTE_LISTING_SQL = f"""WITH {_dimension('route_responses')}
SELECT route_id, route_name, route_color FROM dim
ORDER BY route_id ASC NULLS FIRST, route_name ASC NULLS FIRST, route_color ASC NULLS FIRST LIMIT 20
"""

LAND_VEHICLE_RESPONSES_SQL = f"""WITH {_LANDED}
SELECT ingested_at, endpoint, http_status, raw_json FROM vehicle_responses
UNION ALL SELECT * FROM landed WHERE endpoint = 'getvehicles'
"""

LAND_ROUTE_RESPONSES_SQL = f"""WITH {_LANDED}
SELECT ingested_at, endpoint, http_status, raw_json FROM route_responses
UNION ALL SELECT * FROM landed WHERE endpoint = 'getroutes'
"""

STREAM_LAND_RESPONSES_SQL = f"WITH {_LANDED} SELECT * FROM landed WHERE endpoint IN ('getvehicles', 'getroutes')"

# The refresh: raw tables after landing, staged positions inserted, then KPIs.
_REFRESHED_RAW = f"""{_LANDED},
raw_vehicles AS (
    SELECT ingested_at, endpoint, http_status, raw_json FROM vehicle_responses
    UNION ALL SELECT * FROM landed WHERE endpoint = 'getvehicles'
),
raw_routes AS (
    SELECT ingested_at, endpoint, http_status, raw_json FROM route_responses
    UNION ALL SELECT * FROM landed WHERE endpoint = 'getroutes'
),
{_staged('raw_vehicles')},
inserted AS (
    SELECT * FROM deduped s
    WHERE NOT EXISTS (SELECT 1 FROM vehicle_positions p
                      WHERE p.vehicle_id IS NOT DISTINCT FROM s.vehicle_id
                        AND p.vehicle_timestamp IS NOT DISTINCT FROM s.vehicle_timestamp)
),
pos AS (SELECT {_POSITION_COLS} FROM vehicle_positions UNION ALL SELECT * FROM inserted)"""

REFRESH_BATCH_SQL = (
    f"WITH {_REFRESHED_RAW}, {_SPEEDS}, {_AGGREGATES}, {_dimension('raw_routes')}, {_KPIS} {_KPI_SELECT}"
)

_COMPARED = "observation_count, unique_vehicles, avg_speed_mph, delay_rate_pct, delayed_obs_count"
REFRESH_KPI_CHANGES_SQL = f"""
WITH old AS (WITH {_STORED_POS}, {_SPEEDS}, {_AGGREGATES} SELECT * FROM aggregates),
now AS (WITH {_REFRESHED_RAW}, {_SPEEDS}, {_AGGREGATES} SELECT * FROM aggregates)
SELECT n.hour, n.route, CASE WHEN o.observation_count IS NULL THEN 'added' ELSE 'changed' END AS change,
       {", ".join(f"n.{c}" for c in _COMPARED.split(", "))}, {", ".join(f"o.{c} AS old_{c}" for c in _COMPARED.split(", "))}
FROM now n LEFT JOIN old o ON n.hour IS NOT DISTINCT FROM o.hour AND n.route IS NOT DISTINCT FROM o.route
WHERE {" OR ".join(f"n.{c} IS DISTINCT FROM o.{c}" for c in _COMPARED.split(", "))}
"""

LOAD_ROW_COUNTS_SQL = f"""WITH {_REFRESHED_RAW}, {_SPEEDS}, {_AGGREGATES}, {_dimension('raw_routes')}, {_KPIS}
SELECT 'vehicle_responses' AS table_name, count(*) AS rows_written FROM landed WHERE endpoint = 'getvehicles'
UNION ALL SELECT 'route_responses', count(*) FROM landed WHERE endpoint = 'getroutes'
UNION ALL SELECT 'vehicle_positions', count(*) FROM inserted
UNION ALL SELECT 'route_dimension', count(*) FROM dim
UNION ALL SELECT 'route_performance', count(*) FROM kpis
"""

# The incremental refresh stages the stored raw history first, then the captures.
_INCREMENTAL_POS = f"""{_LANDED},
raw_routes AS (
    SELECT ingested_at, endpoint, http_status, raw_json FROM route_responses
    UNION ALL SELECT * FROM landed WHERE endpoint = 'getroutes'
),
landed_vehicles AS (SELECT * FROM landed WHERE endpoint = 'getvehicles'),
{_staged('vehicle_responses')},
first_insert AS (
    SELECT * FROM deduped s
    WHERE NOT EXISTS (SELECT 1 FROM vehicle_positions p
                      WHERE p.vehicle_id IS NOT DISTINCT FROM s.vehicle_id
                        AND p.vehicle_timestamp IS NOT DISTINCT FROM s.vehicle_timestamp)
),
after_history AS (SELECT {_POSITION_COLS} FROM vehicle_positions UNION ALL SELECT * FROM first_insert),
{_PARSED.format(raw='landed_vehicles').replace('bodies AS', 'c_bodies AS').replace('FROM bodies', 'FROM c_bodies')
 .replace('elements AS', 'c_elements AS').replace('FROM elements', 'FROM c_elements')
 .replace('parsed AS', 'c_parsed AS')},
c_deduped AS (
    SELECT * FROM c_parsed
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, vehicle_timestamp
        ORDER BY ingested_at, route NULLS LAST, destination NULLS LAST, latitude NULLS LAST, longitude NULLS LAST,
                 heading_degrees NULLS LAST, speed_mph NULLS LAST, pattern_dist_ft NULLS LAST,
                 is_delayed NULLS LAST, trip_id NULLS LAST, block_id NULLS LAST, zone NULLS LAST) = 1
),
pos AS (
    SELECT * FROM after_history
    UNION ALL
    SELECT * FROM c_deduped s
    WHERE NOT EXISTS (SELECT 1 FROM after_history p
                      WHERE p.vehicle_id IS NOT DISTINCT FROM s.vehicle_id
                        AND p.vehicle_timestamp IS NOT DISTINCT FROM s.vehicle_timestamp)
)"""

REFRESH_INCREMENTAL_SQL = (
    f"WITH {_INCREMENTAL_POS}, {_SPEEDS}, {_AGGREGATES}, {_dimension('raw_routes')}, {_KPIS} {_KPI_SELECT}"
)

STREAM_STAGE_POSITIONS_SQL = STAGE_VEHICLE_POSITIONS_SQL

STREAM_CURRENT_POSITIONS_SQL = f"""
WITH {_staged('vehicle_responses')}
SELECT {_POSITION_COLS} FROM deduped WHERE vehicle_id IS NOT NULL AND vehicle_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY vehicle_timestamp DESC) = 1
"""

LAND_WITH_NEW_COLUMN_SQL = f"""
WITH {_LANDED.replace("SELECT captured_at", "SELECT status, captured_at")}
SELECT ingested_at, endpoint, http_status, raw_json, status FROM landed WHERE endpoint IN ('getvehicles', 'getroutes')
UNION ALL SELECT ingested_at, endpoint, http_status, raw_json, NULL FROM vehicle_responses
UNION ALL SELECT ingested_at, endpoint, http_status, raw_json, NULL FROM route_responses
"""

_AUDITED = [c for c in _POSITION_COLS.split(", ") if c not in ("vehicle_id", "vehicle_timestamp")]
AUDIT_STORED_POSITIONS_SQL = f"""
WITH {_staged('vehicle_responses')},
pairs AS (
    SELECT coalesce(d.vehicle_id, p.vehicle_id) AS vehicle_id,
           coalesce(d.vehicle_timestamp, p.vehicle_timestamp) AS vehicle_timestamp,
           d.ingested_at IS NOT NULL AS rebuilt, p.ingested_at IS NOT NULL AS stored,
           {", ".join(f"p.{c} IS NOT DISTINCT FROM d.{c} AS same_{c}" for c in _AUDITED)}
    FROM deduped d FULL JOIN vehicle_positions p
      ON coalesce(d.vehicle_id, '~none') = coalesce(p.vehicle_id, '~none')
     AND coalesce(d.vehicle_timestamp, TIMESTAMPTZ '1970-01-01') = coalesce(p.vehicle_timestamp, TIMESTAMPTZ '1970-01-01')
),
keys AS (
    SELECT vehicle_id, vehicle_timestamp, bool_or(rebuilt) AS rebuilt, count(*) FILTER (WHERE stored) AS stored_rows,
           bool_or({" AND ".join(f"same_{c}" for c in _AUDITED)}) AS equal,
           list_filter([{", ".join(f"CASE WHEN NOT bool_or(same_{c}) THEN '{c}' END" for c in _AUDITED)}], lambda x: x IS NOT NULL) AS cols
    FROM pairs GROUP BY vehicle_id, vehicle_timestamp
)
SELECT vehicle_id, vehicle_timestamp,
       CASE WHEN stored_rows = 0 THEN 'missing' WHEN NOT rebuilt THEN 'unbacked' ELSE 'different' END AS finding, stored_rows,
       CASE WHEN stored_rows > 0 AND rebuilt THEN cols END AS differing_columns
FROM keys WHERE stored_rows = 0 OR NOT rebuilt OR NOT equal
"""

ROUTE_HOURS_VS_USUAL_SQL = f"""
WITH hours AS ({ROUTE_HOUR_AGGREGATES_SQL})
SELECT a.hour, a.route, a.avg_speed_mph, a.delay_rate_pct, count(b.hour) AS earlier_days, avg(b.avg_speed_mph) AS usual_speed_mph,
       avg(b.delay_rate_pct) AS usual_delay_rate_pct,
       CASE WHEN avg(b.avg_speed_mph) <> 0 THEN a.avg_speed_mph / avg(b.avg_speed_mph) END AS speed_ratio
FROM hours a LEFT JOIN hours b
  ON b.route IS NOT DISTINCT FROM a.route AND b.hour < a.hour AND (epoch(a.hour) - epoch(b.hour)) % 86400 = 0
WHERE a.hour IS NOT NULL GROUP BY a.hour, a.route, a.avg_speed_mph, a.delay_rate_pct
"""

INGEST_LATENCY_SQL = """
WITH timed AS (
    SELECT to_timestamp(floor(epoch(vehicle_timestamp) / 3600) * 3600) AS hour,
           CAST(floor(epoch(ingested_at)) - floor(epoch(
               timezone('US/Central', vehicle_timestamp AT TIME ZONE 'UTC'))) AS BIGINT) AS latency_seconds
    FROM vehicle_positions WHERE vehicle_timestamp IS NOT NULL
)
SELECT hour, count(*) AS readings, quantile_disc(latency_seconds, 0.5) AS median_latency_seconds,
       max(latency_seconds) AS max_latency_seconds, count(*) FILTER (WHERE latency_seconds > 3600) AS late_readings
FROM timed GROUP BY hour ORDER BY hour
"""

FEED_FAILURE_RATE_SQL = """
WITH envelopes AS (
    SELECT * FROM vehicle_responses UNION ALL SELECT * FROM route_responses
),
flagged AS (
    SELECT endpoint, to_timestamp(floor(epoch(ingested_at) / 3600) * 3600) AS hour,
           coalesce(http_status = '200', false) AS ok,
           CASE WHEN NOT json_valid(raw_json) THEN false
                WHEN endpoint = 'getroutes' THEN
                    coalesce(json_type(raw_json, '$."bustime-response".routes') = 'ARRAY'
                             AND json_array_length(raw_json, '$."bustime-response".routes') > 0, false)
                ELSE coalesce(json_type(raw_json, '$."bustime-response".vehicle') = 'OBJECT'
                              OR (json_type(raw_json, '$."bustime-response".vehicle') = 'ARRAY'
                                  AND json_array_length(raw_json, '$."bustime-response".vehicle') > 0), false)
           END AS has_data
    FROM envelopes
)
SELECT endpoint, hour, count(*) AS envelopes, count(*) FILTER (WHERE NOT ok) AS failed_calls,
       count(*) FILTER (WHERE ok AND NOT has_data) AS no_data_calls,
       CAST((2000 * count(*) FILTER (WHERE NOT ok) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS failure_rate_pct
FROM flagged GROUP BY endpoint, hour ORDER BY endpoint, hour
"""

VEHICLE_ROUTE_CHANGES_SQL = """
WITH lagged AS (
    SELECT *, lag(route) OVER (PARTITION BY vehicle_id
                               ORDER BY vehicle_timestamp NULLS FIRST, ingested_at NULLS FIRST,
                                        pattern_dist_ft NULLS FIRST, route NULLS FIRST) AS previous_route
    FROM vehicle_positions WHERE vehicle_id IS NOT NULL
)
SELECT to_timestamp(floor(epoch(vehicle_timestamp) / 3600) * 3600) AS hour, previous_route AS from_route,
       route AS to_route, count(*) AS changes, count(DISTINCT vehicle_id) AS vehicles
FROM lagged
WHERE route IS NOT NULL AND previous_route IS NOT NULL AND route <> previous_route
GROUP BY ALL ORDER BY hour NULLS FIRST, from_route, to_route
"""
