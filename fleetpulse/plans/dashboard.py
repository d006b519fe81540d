"""The dashboard refresh: every panel read from one KPI table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators import reports


def dashboard_panels(kpis: DataFrame) -> dict[str, DataFrame]:
    """The panels by name: counters, ranking, delays, trend, busiest, heatmap."""
    return {
        "network_overview": reports.network_overview(kpis),
        "speed_ranking": reports.speed_ranking(kpis),
        "most_delayed_routes": reports.most_delayed_routes(kpis, k=15),
        "network_trend": reports.network_trend(kpis),
        "busiest_routes": reports.busiest_routes(kpis, k=10),
        "route_heatmap": reports.route_heatmap(kpis),
    }


def dashboard_panel_rows(kpis: DataFrame) -> DataFrame:
    """All panels in one long table: panel, position, row as JSON.

    position increases with the panel's own order (it is assigned after the
    panel's distributed sort, without gathering the panel into one task), so
    sorting by it restores that order; it need not be contiguous. kpis should
    be the stored KPI table: every panel scans it.
    """
    parts = []
    for name, panel in dashboard_panels(kpis).items():
        cols = panel.columns
        parts.append(
            panel.select(
                F.lit(name).alias("panel"),
                F.monotonically_increasing_id().alias("position"),
                F.to_json(F.struct(*cols)).alias("row_json"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
