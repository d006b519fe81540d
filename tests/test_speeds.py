"""The segmented lag against the plain per-vehicle window."""

import random
from datetime import timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetpulse.operators import kpis
from fleetpulse.operators.speeds import vehicle_speeds, with_previous_reading, with_previous_reading_plain, with_speed
from fleetpulse.sources import POSITIONS, read_input
from tests.builders import at, positions
from tests.compare import data_dir

COLS = ["vehicle_id", "vehicle_timestamp", "ingested_at", "pattern_dist_ft", "previous_dist_ft", "previous_timestamp"]


def _rows(df):
    return sorted((tuple(r) for r in df.select(*COLS).collect()), key=repr)


def _hot_positions(spark, seed=7, n=3000):
    """Made-up readings: a third without a vehicle id, some without a time,
    repeated keys and distance resets, spread over two days."""
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        vid = None if rnd.random() < 0.34 else f"V{rnd.randint(1, 12)}"
        minute = rnd.randint(0, 2 * 24 * 60)
        ts = None if rnd.random() < 0.1 else at("00:00") + timedelta(minutes=minute)
        ing = at("00:00") + timedelta(minutes=minute + rnd.randint(0, 3000))
        dist = None if rnd.random() < 0.05 else float(rnd.choice([0, 1000, 1000, rnd.randint(0, 60000)]))
        rows.append({"ingested_at": ing, "vehicle_id": vid, "vehicle_timestamp": ts, "route": str(rnd.randint(1, 5)),
                     "pattern_dist_ft": dist})
    rows += rows[:200]
    return positions(spark, rows)


@pytest.mark.parametrize("segment_seconds", [60, 900, 3600, 86400])
def test_segmented_equals_plain_on_hot_data(spark, segment_seconds):
    pos = _hot_positions(spark)
    assert _rows(with_previous_reading(pos, segment_seconds)) == _rows(with_previous_reading_plain(pos))


def test_segmented_equals_plain_on_odd_tables(spark):
    pos = read_input(spark, f"{data_dir()}/odd", POSITIONS)
    assert _rows(with_previous_reading(pos)) == _rows(with_previous_reading_plain(pos))


def test_one_row_per_position(spark):
    pos = _hot_positions(spark, seed=3, n=500)
    assert vehicle_speeds(pos).count() == pos.count()


def test_rounding_from_shortest_decimal(spark):
    pos = positions(spark, [
        {"ingested_at": at("08:01"), "vehicle_id": "A", "vehicle_timestamp": at("08:00"), "pattern_dist_ft": 0.0},
        {"ingested_at": at("08:06"), "vehicle_id": "A", "vehicle_timestamp": at("08:05"), "pattern_dist_ft": 1518.0},
    ])
    speeds = with_speed(with_previous_reading(pos)).orderBy("vehicle_timestamp")
    assert [r.derived_speed_mph for r in speeds.collect()] == [None, 3.4]


def test_plan_shape(spark):
    plan = vehicle_speeds(read_input(spark, f"{data_dir()}/sf0.001", POSITIONS))._jdf.queryExecution() \
        .executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 2
    # The carried rows read only readings without an id or a time.
    assert sum("Or(IsNull(vehicle_id),IsNull(vehicle_timestamp))" in s for s in scans) == 1
    assert "PythonUDF" not in plan and "EvalPython" not in plan


_reading = st.fixed_dictionaries({
    "vehicle_id": st.sampled_from([None, "A", "B"]),
    "minute": st.one_of(st.none(), st.integers(0, 400)),
    "ingest_offset": st.integers(0, 600),
    "pattern_dist_ft": st.one_of(st.none(), st.sampled_from([0.0, 100.0, 100.0, 2500.0, 7000.0])),
})


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(readings=st.lists(_reading, min_size=1, max_size=40), segment_seconds=st.sampled_from([60, 1800, 3600]))
def test_segmented_lag_property(spark, readings, segment_seconds):
    rows = []
    for r in readings:
        minute = r["minute"]
        ts = None if minute is None else at("00:00") + timedelta(minutes=minute)
        ingested = at("00:00") + timedelta(minutes=(minute or 0) + r["ingest_offset"])
        rows.append({"ingested_at": ingested, "vehicle_id": r["vehicle_id"], "vehicle_timestamp": ts,
                     "pattern_dist_ft": r["pattern_dist_ft"]})
    pos = positions(spark, rows)
    assert _rows(with_previous_reading(pos, segment_seconds)) == _rows(with_previous_reading_plain(pos))


def test_carried_extra_column_equals_plain(spark):
    pos = _hot_positions(spark, seed=11, n=1500)
    cols = [*COLS, "route", "previous_route"]
    got = sorted(map(tuple, with_previous_reading(pos, 900, extra=("route",)).select(*cols).collect()), key=repr)
    want = sorted(map(tuple, with_previous_reading_plain(pos, extra=("route",)).select(*cols).collect()), key=repr)
    assert got == want


def test_latest_hour_needs_each_vehicles_last_earlier_reading(spark):
    """Five miles in ten hours since a reading of the day before; ties go to the later ingestion."""
    def row(vid, ts, dist, ingested=None, route="1"):
        return {"vehicle_id": vid, "vehicle_timestamp": ts, "ingested_at": ingested or ts or at("09:59"), "route": route,
                "pattern_dist_ft": dist, "is_delayed": False}
    day_before = at("23:30") - timedelta(days=1)
    pos = positions(spark, [
        row("A", day_before, 1000.0, ingested=at("01:00")), row("A", day_before, 9000.0, ingested=at("00:30")),
        row("A", at("09:30"), 1000.0 + 5 * 5280),
        row(None, at("08:50"), 0.0), row(None, at("09:20"), 5280.0, route="2"), row(None, None, 10.0),
        row("B", None, 0.0), row("B", at("09:00"), 5280.0, route="3"),
        row("C", at("08:00"), 0.0), row("C", at("08:30"), 5280.0),
    ])
    dimension = spark.createDataFrame([("1", "Harbor", "#336699")], "route_id string, route_name string, route_color string")
    found = kpis.latest_hour_performance(pos, dimension)
    rows = sorted((r.hour, r.route, r.route_name, r.observation_count, r.unique_vehicles, r.avg_speed_mph) for r in found.collect())
    assert rows == [(at("09:00"), "1", "Harbor", 1, 1, 0.5), (at("09:00"), "2", None, 1, 0, 2.0),
                    (at("09:00"), "3", None, 1, 1, None)]
    assert kpis.latest_hour_performance(pos.limit(0), dimension).count() == 0
