"""Run a Spark job and its DuckDB reference statement over one data folder and
compare the rows as multisets (floats to 9 significant digits)."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import duckdb


def _norm(v):
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    return cols, Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(v) for v in row) for row in df.collect())


def compare(spark_df, data_dir: str, sql: str) -> str | None:
    """None when equal, else a short description of the difference."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    if s_cols != d_cols:
        return f"columns differ: spark={s_cols} duckdb={d_cols}"
    if s_rows == d_rows:
        return None
    only_s = list((s_rows - d_rows).elements())[:3]
    only_d = list((d_rows - s_rows).elements())[:3]
    return (
        f"rows differ: spark={sum(s_rows.values())} duckdb={sum(d_rows.values())}; "
        f"only in spark {only_s}; only in duckdb {only_d}"
    )
