"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["eth_transactions", "eth_blocks", "eth_contracts", "scam_registry",
          "scam_registry_docs", "dump_lines", "eth_prices"]

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return [tuple(_norm_duck(v) for v in r) for r in rows]


def _norm_duck(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (v - _EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(v, list):
        return tuple(_norm_duck(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    """Collect with timestamps as epoch microseconds, independent of the session zone."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(tuple(v) if isinstance(v, list) else v for v in r)
            for r in df.select(*cols).collect()]


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b))
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(a) == decimal.Decimal(b)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-12) -> None:
    """Multiset equality; floats compare within a relative tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"

    def key(r):
        return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v))
                     for v in r)

    a_sorted = sorted(actual, key=key)
    e_sorted = sorted(expected, key=key)
    if all(isinstance(v, (int, str, type(None), decimal.Decimal, dt.date, tuple, bool))
           for r in actual for v in r):
        assert Counter(a_sorted) == Counter(e_sorted) or a_sorted == e_sorted, \
            _diff(a_sorted, e_sorted)
        return
    for ra, re_ in zip(a_sorted, e_sorted):
        assert len(ra) == len(re_)
        assert all(_close(x, y, rel) for x, y in zip(ra, re_)), f"{ra} != {re_}"


def _diff(a, e) -> str:
    ca, ce = Counter(a), Counter(e)
    extra = list((ca - ce).elements())[:5]
    missing = list((ce - ca).elements())[:5]
    return f"unexpected {extra}; missing {missing}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str, rel: float = 1e-12) -> None:
    assert_same_rows(spark_rows(df), duckdb_rows(sql, data_dir), rel)
