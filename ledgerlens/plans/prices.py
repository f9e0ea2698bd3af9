"""Queries that relate the ledger to the price of Ether."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import tables
from ledgerlens.operators import prices as ops
from ledgerlens.plans.sqlparts import POSITIVE_TRANSFER, utc_day_sql

FORK_DAY = dt.date(2017, 10, 16)


def fork_price_effect(spark: SparkSession, data_dir: str, fork: dt.date = FORK_DAY, days: int = 92) -> DataFrame:
    """Price, transactions and value moved on each day around the fork."""
    return ops.fork_price_effect(tables.transactions(spark, data_dir), tables.prices(spark, data_dir), fork, days)


def top_fork_profits(spark: SparkSession, data_dir: str, start: dt.date = FORK_DAY,
                     end: dt.date = dt.date(2018, 1, 16), k: int = 10) -> DataFrame:
    """The ten addresses that profited most from the price change after the fork."""
    return ops.top_price_gains(tables.transactions(spark, data_dir), tables.prices(spark, data_dir), start, end, k)


def _prices_sql(first: str, last: str) -> str:
    return f"""SELECT d.day, (SELECT arg_max(q.price, {utc_day_sql('q.day')}) FROM eth_prices q
                              WHERE q.price IS NOT NULL AND {utc_day_sql('q.day')} <= d.day) AS price
      FROM (SELECT CAST(unnest(generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY)) AS DATE) AS day) d"""


FORK_PRICE_EFFECT_SQL = f"""
WITH p AS ({_prices_sql('2017-07-16', '2018-01-15')}),
base AS (SELECT price AS base FROM p WHERE day = DATE '2017-10-15'),
t AS (SELECT {utc_day_sql('block_timestamp')} AS day, COUNT(*) AS n,
             SUM(value) FILTER (WHERE to_address IS NOT NULL AND to_address <> '') AS wei
      FROM eth_transactions WHERE block_timestamp IS NOT NULL GROUP BY 1)
SELECT p.day, CASE WHEN p.day < DATE '2017-10-16' THEN 'before' ELSE 'after' END AS period, p.price,
       CASE WHEN base <> 0 THEN 100 * (CAST(p.price AS DOUBLE) / CAST(base AS DOUBLE) - 1) END AS change_pct,
       coalesce(t.n, 0) AS tx_count,
       coalesce(CAST(t.wei AS DOUBLE), 0) / 1e18 * CAST(p.price AS DOUBLE) AS value_usd
FROM p CROSS JOIN base LEFT JOIN t ON t.day = p.day
"""

TOP_FORK_PROFITS_SQL = f"""
WITH p AS ({_prices_sql('2017-10-16', '2018-01-15')}),
gain AS (SELECT day, CAST(100 * ((SELECT price FROM p WHERE day = DATE '2018-01-15') - price) AS BIGINT) AS cents
         FROM p WHERE price IS NOT NULL),
t AS (SELECT from_address, to_address, CAST(value AS HUGEINT) * cents AS profit
      FROM eth_transactions JOIN gain ON gain.day = greatest({utc_day_sql('block_timestamp')}, DATE '2017-10-16')
      WHERE {POSITIVE_TRANSFER} AND block_timestamp < TIMESTAMPTZ '2018-01-16 00:00:00+00'),
s AS (SELECT address, SUM(CAST(profit AS DECIMAL(38,0))) AS profit
      FROM (SELECT to_address AS address, profit FROM t UNION ALL SELECT from_address, -profit FROM t) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY profit DESC, address) AS INTEGER) AS rank, address,
       CAST(profit AS DOUBLE) / 1e20 AS profit_usd
FROM s ORDER BY profit DESC, address LIMIT 10
"""
