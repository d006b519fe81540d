"""The dashboard refresh: every panel from one KPI table, order kept."""

import json

from fleetpulse.operators import kpis, routes
from fleetpulse.plans.dashboard import dashboard_panel_rows, dashboard_panels
from fleetpulse.sources import POSITIONS, ROUTE_RESPONSES, read_input
from tests.compare import data_dir


def test_panels_keep_their_order(spark):
    folder = f"{data_dir()}/sf0.001"
    gold = kpis.route_performance(read_input(spark, folder, POSITIONS),
                                  routes.stage_route_dimension(read_input(spark, folder, ROUTE_RESPONSES))).cache()
    rows = dashboard_panel_rows(gold).collect()
    by_panel = {}
    for r in sorted(rows, key=lambda r: (r.panel, r.position)):
        by_panel.setdefault(r.panel, []).append(json.loads(r.row_json))
    panels = dashboard_panels(gold)
    assert set(by_panel) == set(panels)
    for name, panel in panels.items():
        expected = [json.loads(j) for j in panel.toJSON().collect()]
        assert by_panel[name] == expected, name
    assert len(by_panel["network_overview"]) == 1
