"""The spark-submit command line, run as separate processes over one warehouse."""

import json
import os
import subprocess
import sys
import tempfile

from tests.compare import data_dir

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    env = dict(os.environ, PYTHONPATH=REPO,
               PYSPARK_SUBMIT_ARGS="--master local[2] --conf spark.ui.enabled=false pyspark-shell")
    out = subprocess.run([sys.executable, "-m", "fleetpulse", *args], cwd=tempfile.mkdtemp(prefix="fleetpulse-cwd-"),
                         env=env, check=True, capture_output=True, text=True, timeout=600).stdout
    return [json.loads(line) for line in out.splitlines() if line.startswith("{")]


def test_refresh_twice_then_report():
    root = tempfile.mkdtemp(prefix="fleetpulse-cli-")
    captures = f"{data_dir()}/sf0.001/response_captures.parquet"
    first = _run("--root", root, "refresh", "--captures", captures)[-1]
    second = _run("--root", root, "refresh", "--captures", captures)[-1]
    assert first["vehicle_positions"] > 0 and second["vehicle_positions"] == 0
    assert first["route_performance"] == second["route_performance"]
    summary = _run("--root", root, "report", "ingest_summary")
    assert summary[0]["batch_rows"] == 2 * first["vehicle_responses"]


def test_stream_drains_captures():
    import shutil
    root = tempfile.mkdtemp(prefix="fleetpulse-cli-")
    feed = os.path.join(root, "feed")
    os.makedirs(feed)
    shutil.copy(f"{data_dir()}/sf0.001/response_captures.parquet", os.path.join(feed, "captures-0001.parquet"))
    _run("--root", f"{root}/wh", "stream", "--captures", feed, "--checkpoint", f"{root}/checkpoint", "--available-now")
    overview = _run("--root", f"{root}/wh", "report", "network_overview")
    assert len(overview) == 1 and overview[0]["routes_active"] >= 1
