"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("patients", "encounters", "conditions", "medications", "procedures", "observations",
          "organizations", "providers", "concept", "concept_relationship", "concept_ancestor",
          "drug_strength", "devices", "outside_results", "payers", "concept_additions")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def sql_rows(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duck(folder)
    rel = con.sql(sql)
    got = rel.fetchall()
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return normalise([tuple(r[i] for i in idx) for r in got])


def spark_rows(df, columns: list[str] | None = None) -> list[tuple]:
    cols = columns or df.columns
    return normalise([tuple(r[c] for c in cols) for r in df.select(*cols).collect()])


def assert_same(spark_df, folder: str, sql: str, ignore: tuple[str, ...] = ()) -> None:
    cols = [c for c in spark_df.columns if c not in ignore]
    a = spark_rows(spark_df, cols)
    b = sql_rows(folder, sql, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y), f"rows differ: spark {x} vs sql {y}"


def _close(x, y) -> bool:
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, (float, int)):
            if not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif isinstance(v, float) and isinstance(u, int):
            if not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif u != v:
            return False
    return True
