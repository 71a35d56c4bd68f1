"""Comparison helpers: run reference SQL in DuckDB and compare row multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["courses", "assessments", "vle", "student_info", "student_registration",
          "student_assessment", "student_vle", "prediction_requests", "ingestion_log",
          "source_listings"]


def duck_rows(base_dir: str, sql: str, tables=TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_df, expected_rows, expected_cols=None, tol=1e-6):
    got_cols = spark_df.columns
    if expected_cols is not None:
        assert got_cols == list(expected_cols), (got_cols, expected_cols)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert math.isclose(a, b, rel_tol=tol, abs_tol=tol), (g, e)
            else:
                assert a == b, (g, e)
