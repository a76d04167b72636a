"""Multiset comparison of a Spark result with a DuckDB reference query."""

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("device_readings", "probe_readings", "aggregated_data")


def data_dir(name: str) -> str:
    """A table folder under TEST_DATA_DIR (which holds sf0.001, sf0.01, sf0.1 and odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, "nan" if math.isnan(v) else f"{round(v, 6):.6f}"))
        elif isinstance(v, (list, tuple)):
            key.append((2, repr(v)))
        else:
            key.append((3, repr(v)))
    return key


def _same(a, b, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, decimal.Decimal):
        a = float(a)
    if isinstance(b, decimal.Decimal):
        b = float(b)
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=abs_tol)
    if isinstance(a, datetime.datetime) and isinstance(b, datetime.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_df, tables_dir: str, sql: str, abs_tol: float = 1e-6, ordered: bool = False):
    """The Spark result equals the reference result as a multiset (or a list when ``ordered``)."""
    columns, expected = duckdb_rows(tables_dir, sql)
    assert spark_df.columns == columns, (spark_df.columns, columns)
    actual = [tuple(r) for r in spark_df.collect()]
    expected = [tuple(r) for r in expected]
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    bad = []
    for a, e in zip(actual, expected):
        if len(a) != len(e) or not all(_same(x, y, abs_tol) for x, y in zip(a, e)):
            bad.append((a, e))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
