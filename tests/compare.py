"""Helpers that compare a Spark result with DuckDB over the same parquet tables."""

from __future__ import annotations

import json
import math
import os

import duckdb
from pyspark.sql import Row

from trellis.plans import expected as expected_sql

TABLES = ["patent_records", "citation_edges", "kv_lines", "kv_cache", "photo_uploads", "plate_reads",
          "stored_lists", "lookup_requests"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, Row):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.4f}")
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (1, repr(v))
    return tuple(k(v) for v in row)


def close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def rows_equal(left: list, right: list, bag_columns: tuple = ()) -> None:
    """Assert two row lists are equal as bags, floats compared with a tolerance.

    ``bag_columns`` are positions of array columns that compare as bags.
    """
    def prep(rows):
        out = []
        for r in rows:
            t = list(norm(r))
            for i in bag_columns:
                if t[i] is not None:
                    t[i] = tuple(sorted(t[i], key=lambda v: _sort_key((v,))))
            out.append(tuple(t))
        return sorted(out, key=_sort_key)
    a, b = prep(left), prep(right)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert close(x, y), f"rows differ:\n  spark:  {x}\n  duckdb: {y}"


def _parse_json_columns(rows, positions):
    out = []
    for r in rows:
        t = list(r)
        for i in positions:
            if t[i] is not None:
                t[i] = _freeze(json.loads(t[i]))
        out.append(tuple(t))
    return out


def _freeze(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _freeze(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_freeze(x) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def assert_matches_sql(df, folder: str, name: str, bag_columns: tuple = (), json_columns: tuple = ()) -> int:
    """Compare a Spark DataFrame with the expected SQL of ``name``; return the row count.

    ``json_columns`` hold JSON text and compare as parsed values.
    """
    con = duck(folder)
    rel = con.execute(expected_sql.load(name))
    expected = rel.fetchall()
    columns = [d[0] for d in rel.description]
    assert df.columns == columns, f"columns differ: {df.columns} vs {columns}"
    got = df.collect()
    if json_columns:
        got = _parse_json_columns(got, json_columns)
        expected = _parse_json_columns(expected, json_columns)
    rows_equal(got, expected, bag_columns)
    return len(got)
