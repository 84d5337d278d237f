"""Multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from recurring_analytics import schemas

TABLES = tuple(schemas.RAW_SCHEMAS)


def duckdb_rows(tables_dir: str, sql: str):
    """Run ``sql`` in DuckDB with the seven tables registered as views."""
    con = duckdb.connect()
    try:
        for name in TABLES:
            con.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')"
            )
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if v is None:
        return ("0", "")
    return ("s", str(v))


def _close(a, b, rel: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        x, y = a[1], b[1]
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    return a == b


def _key(row):
    # Rounded numbers in the sort key keep near-equal floats next to each other.
    return tuple((k, round(v, 4) if k == "n" else v) for k, v in row)


def assert_same_rows(spark_rows, oracle_rows, rel: float = 1e-9, columns=None):
    """Assert two row collections are equal as multisets."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in oracle_rows), key=_key)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"column count differs: {a} vs {b}"
        for j, (x, y) in enumerate(zip(a, b)):
            name = columns[j] if columns else j
            assert _close(x, y, rel), f"row {i} column {name}: {x} != {y}\n{a}\n{b}"
