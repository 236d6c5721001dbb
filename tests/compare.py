"""Helpers that compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

from clientele.sources.schemas import SOURCE_SCHEMAS


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return f"{v:.6f}"
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time() else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int | bool):
        return f"{float(v):.6f}"
    return repr(v)


def canonical(rows) -> Counter:
    return Counter(tuple(_canon(v) for v in r) for r in rows)


def assert_same_rows(df: DataFrame, source_dir: str, sql: str, check_columns: bool = True) -> int:
    """The Spark result and the reference query hold the same rows (as multisets);
    returns the row count."""
    cols, expected = duckdb_rows(source_dir, sql)
    if check_columns:
        assert df.columns == cols, (df.columns, cols)
    got = canonical(tuple(r) for r in df.collect())
    want = canonical(expected)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum((got - want).values())} extra {extra}; "
                             f"{sum((want - got).values())} missing {missing}")
    return sum(got.values())
