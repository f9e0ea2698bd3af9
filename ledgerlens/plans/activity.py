"""Queries about activity over time, transfers and the October 2017 fork."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import tables
from ledgerlens.operators import activity as act
from ledgerlens.operators import transfers as tr
from ledgerlens.plans.sqlparts import TRANSFER, utc_day_sql, utc_month_sql


def value_transfers(spark: SparkSession, data_dir: str, positive: bool = False) -> DataFrame:
    """Transactions that move a non-zero (or positive) value to a recipient."""
    return tr.value_transfers(tables.transactions(spark, data_dir), positive)


def in_time_range(spark: SparkSession, data_dir: str, start=tr.FORK_START, end=tr.FORK_END) -> DataFrame:
    """Transactions with block time in ``[start, end)``, by default the fork window."""
    return tr.in_time_range(tables.transactions(spark, data_dir), start, end)


def received_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Wei received through non-zero transfers by every recipient."""
    return tr.received_totals(tables.transactions(spark, data_dir))


def daily_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Wei moved by non-zero transfers per UTC day."""
    return tr.daily_value(tables.transactions(spark, data_dir))


def address_daily_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Wei received per recipient and UTC day."""
    return tr.address_daily_received(tables.transactions(spark, data_dir))


def top_fork_gainers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten largest (address, day) inflows in the three months after the fork."""
    return tr.top_fork_gainers(tables.transactions(spark, data_dir), k=k)


def fork_window_daily_value(spark: SparkSession, data_dir: str,
                            start=tr.FORK_START, end=tr.FORK_END) -> DataFrame:
    """Daily transfers and value inside the fork window."""
    return tr.fork_window_daily_value(tables.transactions(spark, data_dir), start, end)


def fork_period_comparison(spark: SparkSession, data_dir: str, fork=tr.FORK_START,
                           days: int = 92) -> DataFrame:
    """Activity in equal periods before and after the fork."""
    return act.fork_period_comparison(tables.transactions(spark, data_dir), fork, days)


def monthly_tx_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per UTC month."""
    return act.monthly_tx_count(tables.transactions(spark, data_dir))


def monthly_avg_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean transaction value per UTC month."""
    return act.monthly_avg_value(tables.transactions(spark, data_dir))


def monthly_avg_gas_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean gas price of non-zero transfers per UTC month."""
    return act.monthly_avg_gas_price(tables.transactions(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly count, mean value and mean transfer gas price in one job."""
    return act.monthly_summary(tables.transactions(spark, data_dir))


def address_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the addresses that began in a month, how many are active in each later one."""
    return act.address_retention(tables.transactions(spark, data_dir))


_TX_COLUMNS = "block_number, from_address, to_address, value, gas, gas_price, block_timestamp"
_FORK = "block_timestamp >= TIMESTAMPTZ '2017-10-16 00:00:00+00' AND block_timestamp < TIMESTAMPTZ '2018-01-16 00:00:00+00'"

VALUE_TRANSFERS_SQL = f"SELECT {_TX_COLUMNS} FROM eth_transactions WHERE {TRANSFER}"

IN_TIME_RANGE_SQL = f"SELECT {_TX_COLUMNS} FROM eth_transactions WHERE {_FORK}"

RECEIVED_TOTALS_SQL = f"""
SELECT to_address AS address, SUM(value) AS total_value
FROM eth_transactions WHERE {TRANSFER} GROUP BY to_address
"""

DAILY_VALUE_SQL = f"""
SELECT {utc_day_sql('block_timestamp')} AS day, SUM(value) AS total_value
FROM eth_transactions WHERE {TRANSFER} AND block_timestamp IS NOT NULL GROUP BY 1
"""

ADDRESS_DAILY_RECEIVED_SQL = f"""
SELECT to_address AS address, {utc_day_sql('block_timestamp')} AS day, SUM(value) AS total_value
FROM eth_transactions WHERE {TRANSFER} AND block_timestamp IS NOT NULL GROUP BY 1, 2
"""

TOP_FORK_GAINERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, address, day) AS INTEGER) AS rank,
       address, day, total_value
FROM (SELECT to_address AS address, {utc_day_sql('block_timestamp')} AS day, SUM(value) AS total_value
      FROM eth_transactions WHERE {TRANSFER} AND {_FORK} GROUP BY 1, 2)
ORDER BY total_value DESC, address, day LIMIT 10
"""

FORK_WINDOW_DAILY_VALUE_SQL = f"""
SELECT {utc_day_sql('block_timestamp')} AS day, COUNT(*) AS transfers, SUM(value) AS total_value
FROM eth_transactions WHERE {TRANSFER} AND {_FORK} GROUP BY 1
"""

FORK_PERIOD_COMPARISON_SQL = f"""
WITH p AS (
  SELECT CASE WHEN block_timestamp < TIMESTAMPTZ '2017-10-16 00:00:00+00' THEN 'before' ELSE 'after' END AS period, *
  FROM eth_transactions
  WHERE block_timestamp >= TIMESTAMPTZ '2017-10-16 00:00:00+00' - INTERVAL 92 DAY
    AND block_timestamp < TIMESTAMPTZ '2017-10-16 00:00:00+00' + INTERVAL 92 DAY),
labels AS (SELECT * FROM (VALUES ('before'), ('after')) v(period))
SELECT labels.period,
       COUNT(p.period) AS tx_count,
       COUNT(*) FILTER (WHERE {TRANSFER.replace('to_address', 'p.to_address').replace('value', 'p.value')}) AS transfers,
       CAST(coalesce(SUM(p.value) FILTER (WHERE {TRANSFER.replace('to_address', 'p.to_address').replace('value', 'p.value')}), 0) AS DECIMAL(38,0)) AS total_value,
       CAST(SUM(CAST(p.gas_price AS DECIMAL(38,0))) FILTER (WHERE {TRANSFER.replace('to_address', 'p.to_address').replace('value', 'p.value')}) AS DOUBLE)
         / nullif(COUNT(*) FILTER (WHERE {TRANSFER.replace('to_address', 'p.to_address').replace('value', 'p.value')}), 0) AS avg_gas_price,
       COUNT(DISTINCT p.from_address) AS senders
FROM labels LEFT JOIN p ON p.period = labels.period
GROUP BY labels.period
"""

MONTHLY_TX_COUNT_SQL = f"""
SELECT {utc_month_sql('block_timestamp')} AS month, COUNT(*) AS tx_count
FROM eth_transactions WHERE block_timestamp IS NOT NULL GROUP BY 1
"""

MONTHLY_AVG_VALUE_SQL = f"""
SELECT {utc_month_sql('block_timestamp')} AS month,
       CAST(SUM(value) AS DOUBLE) / COUNT(value) AS avg_value
FROM eth_transactions WHERE block_timestamp IS NOT NULL AND value IS NOT NULL GROUP BY 1
"""

MONTHLY_AVG_GAS_PRICE_SQL = f"""
SELECT {utc_month_sql('block_timestamp')} AS month,
       CAST(SUM(CAST(gas_price AS DECIMAL(38,0))) AS DOUBLE) / COUNT(*) AS avg_gas_price
FROM eth_transactions WHERE {TRANSFER} AND block_timestamp IS NOT NULL GROUP BY 1
"""

MONTHLY_SUMMARY_SQL = f"""
SELECT {utc_month_sql('block_timestamp')} AS month, COUNT(*) AS tx_count,
       CAST(SUM(value) AS DOUBLE) / nullif(COUNT(value), 0) AS avg_value,
       CAST(SUM(CAST(gas_price AS DECIMAL(38,0))) FILTER (WHERE {TRANSFER}) AS DOUBLE)
         / nullif(COUNT(*) FILTER (WHERE {TRANSFER}), 0) AS avg_gas_price
FROM eth_transactions WHERE block_timestamp IS NOT NULL GROUP BY 1
"""

ADDRESS_RETENTION_SQL = f"""
WITH sent AS (SELECT DISTINCT from_address, {utc_month_sql('block_timestamp')} AS month
              FROM eth_transactions WHERE block_timestamp IS NOT NULL AND from_address IS NOT NULL),
begun AS (SELECT from_address, MIN(month) AS cohort FROM sent GROUP BY 1),
sizes AS (SELECT cohort, COUNT(*) AS addresses FROM begun GROUP BY 1),
months AS (SELECT cohort, addresses, CAST(unnest(generate_series(cohort, (SELECT MAX(month) FROM sent), INTERVAL 1 MONTH)) AS DATE) AS month
           FROM sizes),
seen AS (SELECT cohort, month, COUNT(*) AS active FROM sent JOIN begun USING (from_address) GROUP BY 1, 2)
SELECT m.cohort, m.month, m.addresses, coalesce(s.active, 0) AS active, coalesce(s.active, 0) / m.addresses AS share
FROM months m LEFT JOIN seen s ON s.cohort = m.cohort AND s.month = m.month
"""
