"""Compare a Spark result with DuckDB reference SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("activity_messages", "click_events", "click_csv_lines", "feed_lines", "alert_store")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records, columns) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def _temporal(df) -> dict[str, str]:
    kinds = {}
    for f in df.schema.fields:
        name = f.dataType.typeName()
        if name in ("timestamp", "timestamp_ntz", "date"):
            kinds[f.name] = name
    return kinds


def spark_rows(df) -> tuple[list[str], list[tuple], dict[str, str]]:
    """Rows with times as epoch microseconds and dates as epoch days, so values beyond
    year 9999 compare too."""
    from pyspark.sql import functions as F
    kinds = _temporal(df)
    cols = df.columns
    exprs = []
    for c in cols:
        if kinds.get(c) == "date":
            exprs.append(F.unix_date(F.col(c)).alias(c))
        elif c in kinds:
            exprs.append(F.unix_micros(F.col(c).cast("timestamp")).alias(c))
        else:
            exprs.append(F.col(c))
    return cols, rows_of([r.asDict() for r in df.select(*exprs).collect()], cols), kinds


def duck_rows(con, sql: str, columns: list[str], kinds: dict[str, str] | None = None) -> list[tuple]:
    kinds = kinds or {}
    outer = []
    for c in columns:
        q = f'"{c}"'
        if kinds.get(c) == "date":
            outer.append(f"CAST(date_diff('day', DATE '1970-01-01', {q}) AS BIGINT) AS {q}")
        elif c in kinds:
            outer.append(f"epoch_us({q}) AS {q}")
        else:
            outer.append(q)
    res = con.execute(f"SELECT {', '.join(outer)} FROM ({sql})")
    names = [d[0] for d in res.description]
    recs = [dict(zip(names, r)) for r in res.fetchall()]
    return rows_of(recs, columns)


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets of rows; else a short description."""
    cols, got, kinds = spark_rows(spark_df)
    exp = duck_rows(con, sql, cols, kinds)
    if got == exp:
        return None
    from collections import Counter
    cg, ce = Counter(got), Counter(exp)
    extra = list((cg - ce).elements())[:limit]
    missing = list((ce - cg).elements())[:limit]
    return f"spark {len(got)} rows, sql {len(exp)} rows; only spark: {extra}; only sql: {missing}"
