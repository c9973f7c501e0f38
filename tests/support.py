"""Helpers to compare a Spark result with the same query stated in SQL over DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("countries", "locations", "plants", "botanists", "readings", "plant_payloads",
          "daily_summaries", "retained_readings")


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with one view per table of ``root``; return column names and rows."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{root}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row, float_places):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, float_places)))
        elif isinstance(v, bool):
            out.append((2, int(v)))
        elif isinstance(v, (int, float)):
            out.append((1, v))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual_df, expected: tuple[list[str], list[tuple]], *,
                     tol: float = 1e-6, key: tuple[str, ...] | None = None,
                     float_places: int = 1) -> None:
    """Rows of ``actual_df`` equal ``expected`` as multisets, floats within ``tol``.

    Columns are matched by name, so the SQL's column order does not matter.
    """
    names, rows = expected
    columns = actual_df.columns
    assert sorted(columns) == sorted(names), (columns, names)
    order = [names.index(c) for c in columns]
    want = [tuple(_norm(r[i]) for i in order) for r in rows]
    got = [tuple(_norm(v) for v in r) for r in actual_df.collect()]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if key:
        idx = [columns.index(k) for k in key]
        def sort_by(r):
            return _sort_key([r[i] for i in idx], 9) + _sort_key(r, float_places)
    else:
        def sort_by(r):
            return _sort_key(r, float_places)
    got.sort(key=sort_by)
    want.sort(key=sort_by)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, tol)]
    assert not bad, (
        f"{len(bad)} of {len(want)} rows differ; first: {bad[:3]}")
