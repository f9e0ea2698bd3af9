"""Queries about wash trading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import tables
from ledgerlens.operators import wash as ops
from ledgerlens.plans.sqlparts import POSITIVE_TRANSFER, utc_month_sql


def ledger_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound and outbound legs of every positive transfer."""
    return ops.ledger_legs(tables.transactions(spark, data_dir))


def address_flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inflow and outflow of positive transfers per address."""
    return ops.address_flow_totals(ops.ledger_legs(tables.transactions(spark, data_dir)))


def round_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip cycles in each address's time-ordered legs."""
    return ops.round_trip_counts(ops.ledger_legs(tables.transactions(spark, data_dir)))


def wash_trade_suspects(spark: SparkSession, data_dir: str, min_cycles: int = 11,
                        tolerance_pct: int = 5) -> DataFrame:
    """Addresses with many round trips and near-equal inflow and outflow."""
    return ops.wash_trade_suspects(tables.transactions(spark, data_dir), min_cycles, tolerance_pct)


def top_wash_traders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten suspects with the most cycles."""
    return ops.top_wash_traders(tables.transactions(spark, data_dir), k)


def address_monthly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wei received, sent and running net balance per address and UTC month."""
    return ops.address_monthly_balance(tables.transactions(spark, data_dir))


def wash_trade_volume(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten suspects that moved the most Wei."""
    return ops.wash_trade_volume(tables.transactions(spark, data_dir), k)


def wash_trade_certainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each suspect's volume that flowed back between the same two parties."""
    tx = tables.transactions(spark, data_dir)
    return ops.wash_trade_certainty(tx, ops.wash_trade_suspects(tx))


LEDGER_LEGS_SQL = f"""
SELECT to_address AS address, 'in' AS direction, value, block_timestamp, block_number
FROM eth_transactions WHERE {POSITIVE_TRANSFER}
UNION ALL
SELECT from_address, 'out', value, block_timestamp, block_number
FROM eth_transactions WHERE {POSITIVE_TRANSFER}
"""

ADDRESS_FLOW_TOTALS_SQL = f"""
SELECT address,
       CAST(coalesce(SUM(value) FILTER (WHERE direction = 'in'), 0) AS DECIMAL(38,0)) AS total_in,
       CAST(coalesce(SUM(value) FILTER (WHERE direction = 'out'), 0) AS DECIMAL(38,0)) AS total_out
FROM ({LEDGER_LEGS_SQL}) GROUP BY address
"""

ROUND_TRIP_COUNTS_SQL = f"""
WITH seq AS (
  SELECT address,
         string_agg(CASE direction WHEN 'in' THEN 'I' ELSE 'O' END, ''
                    ORDER BY block_timestamp, block_number, direction) AS s
  FROM ({LEDGER_LEGS_SQL}) WHERE block_timestamp IS NOT NULL GROUP BY address)
SELECT address, CAST(len(regexp_extract_all(substr(s, 1, len(s) - 1), 'I+O|O+I')) AS BIGINT) AS cycles
FROM seq
"""

WASH_TRADE_SUSPECTS_SQL = f"""
SELECT c.address, c.cycles, f.total_in, f.total_out
FROM ({ROUND_TRIP_COUNTS_SQL}) c JOIN ({ADDRESS_FLOW_TOTALS_SQL}) f ON f.address = c.address
WHERE c.cycles >= 11
  AND f.total_out * 95 < f.total_in * 100 AND f.total_in * 100 < f.total_out * 105
"""

TOP_WASH_TRADERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cycles DESC, address) AS INTEGER) AS rank, address, cycles
FROM ({WASH_TRADE_SUSPECTS_SQL}) ORDER BY cycles DESC, address LIMIT 10
"""

WASH_TRADE_VOLUME_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY volume DESC, address) AS INTEGER) AS rank, address, cycles, volume
FROM (SELECT address, cycles, CAST(total_in + total_out AS DECIMAL(38,0)) AS volume
      FROM ({WASH_TRADE_SUSPECTS_SQL}))
ORDER BY volume DESC, address LIMIT 10
"""

ADDRESS_MONTHLY_BALANCE_SQL = f"""
SELECT address, month, received, sent, CAST(received - sent AS DECIMAL(38,0)) AS net,
       CAST(SUM(received - sent) OVER (PARTITION BY address ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,0)) AS balance
FROM (SELECT address, {utc_month_sql('block_timestamp')} AS month,
             CAST(coalesce(SUM(value) FILTER (WHERE direction = 'in'), 0) AS DECIMAL(38,0)) AS received,
             CAST(coalesce(SUM(value) FILTER (WHERE direction = 'out'), 0) AS DECIMAL(38,0)) AS sent
      FROM ({LEDGER_LEGS_SQL}) WHERE block_timestamp IS NOT NULL GROUP BY 1, 2)
"""

WASH_TRADE_CERTAINTY_SQL = f"""
WITH legs AS (
  SELECT to_address AS address, from_address AS other, value AS received, 0 AS sent
  FROM eth_transactions WHERE {POSITIVE_TRANSFER}
  UNION ALL
  SELECT from_address, to_address, 0, value FROM eth_transactions WHERE {POSITIVE_TRANSFER}),
flows AS (SELECT address, other, SUM(received) AS received, SUM(sent) AS sent FROM legs
          WHERE address IN (SELECT address FROM ({WASH_TRADE_SUSPECTS_SQL})) GROUP BY 1, 2)
SELECT address, COUNT(*) AS counterparties, CAST(SUM(received) + SUM(sent) AS DECIMAL(38,0)) AS volume,
       CAST(2 * SUM(least(received, sent)) AS DECIMAL(38,0)) AS matched,
       CAST(2 * SUM(least(received, sent)) AS DOUBLE) / CAST(SUM(received) + SUM(sent) AS DOUBLE) AS certainty
FROM flows GROUP BY address
"""
