"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb
import pyarrow as pa

from chatlake.constants import CHAT_TABLES

EXTRA_TABLES = ("customer", "events")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of the folder as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in CHAT_TABLES + EXTRA_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if isinstance(v, _dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=_dt.timezone.utc)
        epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
        return ("ts", (v - epoch) // _dt.timedelta(microseconds=1))
    if isinstance(v, _dt.date):
        return ("date", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 9))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm_value(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm_value(x)) for k, x in v.items())))
    return v


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of_arrow(table: pa.Table) -> list[tuple]:
    cols = table.column_names
    out = []
    for rec in table.to_pylist():
        out.append(tuple(_norm_value(rec[c]) for c in cols))
    return out


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    table = df.toArrow()
    return table.column_names, rows_of_arrow(table)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    table = con.execute(sql).to_arrow_table()
    return table.column_names, rows_of_arrow(table)


def assert_same(df, con, sql: str, ordered: bool = False) -> int:
    """Assert the Spark result equals the SQL result (as multisets unless ordered)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    if not ordered:
        s_rows = sorted(s_rows, key=_sort_key)
        d_rows = sorted(d_rows, key=_sort_key)
    for i, (a, b) in enumerate(zip(s_rows, d_rows)):
        assert a == b, f"row {i}: spark={a} duckdb={b}"
    return len(s_rows)
