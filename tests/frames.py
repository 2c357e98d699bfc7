"""Order-insensitive comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb


def _canon(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_canon(x, digits) for x in v)
    return v


def canonical_rows(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_canon(v, digits) for v in r) for r in rows)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ["tag_readings", "xml_documents", "sensor_messages", "history_snapshots", "model_checkpoints"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(spark_df, tables_dir: str, sql: str, digits: int = 9) -> None:
    cols, expected = duckdb_rows(tables_dir, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    a, b = canonical_rows(got, digits), canonical_rows(expected, digits)
    if a != b:
        missing = list((b - a).elements())[:5]
        extra = list((a - b).elements())[:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; missing {missing}; unexpected {extra}")
