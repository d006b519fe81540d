"""Helpers that run reference SQL in DuckDB and compare it with Spark results."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("vehicle_responses", "route_responses", "vehicle_positions", "response_captures")


def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (required setting)."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(folder: str, sql: str):
    """The result of a query as an Arrow table, which tells NULL and NaN apart."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).to_arrow_table()


def _rows(table) -> list[tuple]:
    plain = lambda v: v.replace(tzinfo=None) if hasattr(v, "tzinfo") else float(v) if type(v).__name__ == "Decimal" else v
    return [tuple(map(plain, row.values())) for row in table.to_pylist()]


def _alike(a: tuple, b: tuple) -> bool:
    """Equal but for the last digits of floating-point sums; NaN equals only NaN."""
    near = lambda x, y: math.isclose(x, y, rel_tol=1e-9) or (math.isnan(x) and math.isnan(y))
    return all(near(x, y) if isinstance(x, float) and isinstance(y, (int, float)) else x == y for x, y in zip(a, b, strict=True))


def differences(spark_df, expected, ordered: bool = False) -> str:
    """Empty when both hold the same rows, in the same order if asked for; else a short report."""
    got = spark_df.toArrow()
    if got.column_names != expected.column_names:
        return f"columns differ: {got.column_names} vs {expected.column_names}"
    a, b = _rows(got), _rows(expected)
    if not ordered:
        # Sums are left out of the order to the last digits, where both sides may differ.
        key = lambda row: [(v is None, f"{v:.6g}" if isinstance(v, float) else str(v)) for v in row]
        a, b = sorted(a, key=key), sorted(b, key=key)
    wrong = [(x, y) for x, y in zip(a, b) if not _alike(x, y)][:5]
    return f"{len(a)} vs {len(b)} rows; (spark, reference): {wrong}" if wrong or len(a) != len(b) else ""
