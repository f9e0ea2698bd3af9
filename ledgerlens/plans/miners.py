"""Queries about miners, blocks and the gas market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import tables
from ledgerlens.operators import activity as act
from ledgerlens.operators import miners as ops
from ledgerlens.plans.sqlparts import utc_month_sql


def miner_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and blocks mined per miner."""
    return ops.miner_totals(tables.blocks(spark, data_dir))


def top_miners(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten miners with the most bytes mined."""
    return ops.top_miners(tables.blocks(spark, data_dir), k)


MINER_TOTALS_SQL = """
SELECT miner, SUM(size) AS total_size, COUNT(*) AS blocks
FROM eth_blocks WHERE size IS NOT NULL GROUP BY miner
"""

TOP_MINERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_size DESC, miner) AS INTEGER) AS rank, miner, total_size
FROM (SELECT miner, CAST(SUM(size) AS BIGINT) AS total_size FROM eth_blocks WHERE size IS NOT NULL GROUP BY miner)
ORDER BY total_size DESC, miner LIMIT 10
"""


def monthly_gas_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gas used over gas allowed, blocks and transactions per UTC month."""
    return ops.monthly_gas_utilisation(tables.blocks(spark, data_dir))


def miner_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks and share of blocks per miner and UTC month."""
    return ops.miner_monthly_share(tables.blocks(spark, data_dir))


MONTHLY_GAS_UTILISATION_SQL = f"""
SELECT {utc_month_sql('timestamp')} AS month, COUNT(*) AS blocks,
       SUM(transaction_count) AS transactions,
       CAST(SUM(CAST(gas_used AS DECIMAL(38,0))) AS DOUBLE) / CAST(SUM(CAST(gas_limit AS DECIMAL(38,0))) AS DOUBLE) AS utilisation,
       AVG(size) AS avg_size
FROM eth_blocks WHERE timestamp IS NOT NULL GROUP BY 1
"""

MINER_MONTHLY_SHARE_SQL = f"""
SELECT month, miner, blocks, CAST(blocks AS DOUBLE) / SUM(blocks) OVER (PARTITION BY month) AS share
FROM (SELECT {utc_month_sql('timestamp')} AS month, miner, COUNT(*) AS blocks
      FROM eth_blocks WHERE timestamp IS NOT NULL GROUP BY 1, 2)
"""


def monthly_gas_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean transfer gas price beside block utilisation, per UTC month.

    Both sides are monthly aggregates (one row per month), so the full outer
    join is between two small tables; a month present on one side only keeps
    NULLs for the other.
    """
    prices = act.monthly_avg_gas_price(tables.transactions(spark, data_dir))
    blocks = ops.monthly_gas_utilisation(tables.blocks(spark, data_dir)).select(
        "month", "blocks", "utilisation")
    return prices.join(blocks, "month", "full_outer").select(
        "month", "avg_gas_price", "blocks", "utilisation")


MONTHLY_GAS_MARKET_SQL = f"""
SELECT coalesce(p.month, b.month) AS month, p.avg_gas_price, b.blocks, b.utilisation
FROM (SELECT {utc_month_sql('block_timestamp')} AS month,
             CAST(SUM(CAST(gas_price AS DECIMAL(38,0))) AS DOUBLE) / COUNT(*) AS avg_gas_price
      FROM eth_transactions
      WHERE to_address IS NOT NULL AND to_address <> '' AND value IS NOT NULL AND value <> 0
        AND block_timestamp IS NOT NULL
      GROUP BY 1) p
FULL OUTER JOIN (SELECT month, blocks, utilisation FROM ({MONTHLY_GAS_UTILISATION_SQL})) b
  ON b.month = p.month
"""


def ledger_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions that blocks declare against those found, per UTC month."""
    return ops.ledger_completeness(tables.transactions(spark, data_dir), tables.blocks(spark, data_dir))


LEDGER_COMPLETENESS_SQL = f"""
WITH t AS (SELECT block_number, COUNT(*) AS n FROM eth_transactions GROUP BY 1),
b AS (SELECT {utc_month_sql('timestamp')} AS month, transaction_count AS declared, coalesce(t.n, 0) AS found
      FROM eth_blocks LEFT JOIN t ON t.block_number = number),
o AS (SELECT {utc_month_sql('block_timestamp')} AS month, COUNT(*) AS orphans FROM eth_transactions
      WHERE block_number NOT IN (SELECT number FROM eth_blocks) GROUP BY 1),
m AS (SELECT month, COUNT(*) AS blocks, SUM(declared) AS declared, SUM(found) AS found,
             COUNT(*) FILTER (WHERE found < declared) AS short_blocks,
             COUNT(*) FILTER (WHERE found > declared) AS excess_blocks, 0 AS orphans FROM b GROUP BY 1
      UNION ALL SELECT month, 0, 0, 0, 0, 0, orphans FROM o)
SELECT month, CAST(SUM(blocks) AS BIGINT), CAST(SUM(declared) AS BIGINT), CAST(SUM(found) AS BIGINT),
       CAST(SUM(short_blocks) AS BIGINT), CAST(SUM(excess_blocks) AS BIGINT), CAST(SUM(orphans) AS BIGINT)
FROM m GROUP BY month
"""
