"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

SOURCE_TABLES = ("emr_sites", "patient_register", "who_baselines", "patient_visits",
                 "upload_manifests", "patient_exits")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source_dir, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, source_dir: str, sql: str, ordered: bool = False):
    """The Spark DataFrame and the SQL give the same columns and rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(source_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    a = [tuple(_norm(v) for v in r) for r in s_rows]
    b = [tuple(_norm(v) for v in r) for r in d_rows]
    if ordered:
        assert a == b
    else:
        ca, cb = Counter(a), Counter(b)
        only_spark = list((ca - cb).items())[:5]
        only_sql = list((cb - ca).items())[:5]
        assert ca == cb, f"only in Spark: {only_spark}; only in SQL: {only_sql}"
