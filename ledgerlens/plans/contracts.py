"""Queries about contracts: value received, rankings, gas and standards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import tables
from ledgerlens.operators import contract_patterns as patterns
from ledgerlens.operators import contracts as ops
from ledgerlens.plans.sqlparts import TRANSFER, utc_day_sql, utc_month_sql


def _tx_and_contracts(spark: SparkSession, data_dir: str):
    return tables.transactions(spark, data_dir), tables.contracts(spark, data_dir)


def top_contracts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k contracts that received the most Wei through non-zero transfers."""
    return ops.top_contracts(*_tx_and_contracts(spark, data_dir), k=k)


def contract_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received totals of listed contracts; each contract once, zero totals dropped."""
    return ops.contract_totals(*_tx_and_contracts(spark, data_dir))


def contract_totals_inner(spark: SparkSession, data_dir: str, regroup: bool = False) -> DataFrame:
    """Received totals repeated once per listing row, or regrouped."""
    return ops.contract_totals_inner(*_tx_and_contracts(spark, data_dir), regroup=regroup)


def contract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clustering features of every contract that received a non-zero total."""
    return ops.contract_features(*_tx_and_contracts(spark, data_dir))


def contract_features_csv_oracle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract features as CSV lines with six fixed decimals, the same digits on every engine."""
    return ops.contract_feature_lines(*_tx_and_contracts(spark, data_dir))


def contract_gas_history(spark: SparkSession, data_dir: str, n_contracts: int | None = 10) -> DataFrame:
    """Daily gas supplied to the first n receiving contracts."""
    return ops.contract_gas_history(*_tx_and_contracts(spark, data_dir), n_contracts=n_contracts)


def monthly_contract_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean gas supplied per transfer to contracts, per UTC month."""
    return ops.monthly_contract_gas(*_tx_and_contracts(spark, data_dir))


def top_contracts_gas_trend(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Monthly gas price and gas supplied on transfers to the top contracts."""
    return ops.top_contracts_gas_trend(*_tx_and_contracts(spark, data_dir), k=k)


def contract_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers and Wei received by contract standard."""
    return ops.contract_type_totals(*_tx_and_contracts(spark, data_dir))


def contract_gas_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a contract began to need clearly more or less gas."""
    return patterns.contract_gas_breaks(tables.transactions(spark, data_dir), tables.contracts(spark, data_dir))


def contract_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of contracts with largely the same callers."""
    return patterns.contract_lookalikes(tables.transactions(spark, data_dir), tables.contracts(spark, data_dir))


_RECEIVED = f"""
    SELECT to_address AS address, SUM(value) AS total_value
    FROM eth_transactions WHERE {TRANSFER} GROUP BY to_address"""

CONTRACT_TOTALS_SQL = f"""
SELECT r.address, r.total_value
FROM ({_RECEIVED}) r
WHERE r.address IN (SELECT address FROM eth_contracts) AND r.total_value <> 0
"""

TOP_CONTRACTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, address) AS INTEGER) AS rank,
       address, total_value
FROM ({CONTRACT_TOTALS_SQL}) t
ORDER BY total_value DESC, address
LIMIT 10
"""

CONTRACT_TOTALS_INNER_SQL = f"""
SELECT r.address, r.total_value
FROM ({_RECEIVED}) r JOIN eth_contracts c ON c.address = r.address
"""

CONTRACT_FEATURES_SQL = f"""
SELECT r.address, r.avg_gas_price, r.avg_gas, c.block_number, r.total_value
FROM (SELECT to_address AS address,
             CAST(SUM(CAST(gas_price AS DECIMAL(38,0))) AS DOUBLE) / COUNT(*) AS avg_gas_price,
             CAST(SUM(CAST(gas AS DECIMAL(38,0))) AS DOUBLE) / COUNT(*) AS avg_gas,
             SUM(value) AS total_value
      FROM eth_transactions WHERE {TRANSFER} GROUP BY to_address) r
JOIN (SELECT address, MAX(block_number) AS block_number FROM eth_contracts GROUP BY address) c
  ON c.address = r.address
WHERE r.total_value <> 0
"""

CONTRACT_GAS_HISTORY_SQL = f"""
WITH t AS (SELECT * FROM eth_transactions WHERE {TRANSFER} AND block_timestamp IS NOT NULL),
kept AS (SELECT address FROM (SELECT DISTINCT to_address AS address FROM t)
         WHERE address IN (SELECT address FROM eth_contracts)
         ORDER BY address LIMIT 10)
SELECT to_address AS address, {utc_day_sql('block_timestamp')} AS day, SUM(gas) AS gas
FROM t WHERE to_address IN (SELECT address FROM kept)
GROUP BY 1, 2
"""

MONTHLY_CONTRACT_GAS_SQL = f"""
SELECT {utc_month_sql('block_timestamp')} AS month, COUNT(*) AS transfers,
       CAST(SUM(CAST(gas AS DECIMAL(38,0))) AS DOUBLE) / COUNT(*) AS avg_gas
FROM eth_transactions
WHERE {TRANSFER} AND block_timestamp IS NOT NULL
  AND to_address IN (SELECT address FROM eth_contracts)
GROUP BY 1
"""

TOP_CONTRACTS_GAS_TREND_SQL = f"""
SELECT to_address AS address, {utc_month_sql('block_timestamp')} AS month, COUNT(*) AS transfers,
       CAST(SUM(CAST(gas_price AS DECIMAL(38,0))) AS DOUBLE) / COUNT(*) AS avg_gas_price,
       CAST(SUM(CAST(gas AS DECIMAL(38,0))) AS DOUBLE) / COUNT(*) AS avg_gas
FROM eth_transactions
WHERE {TRANSFER} AND block_timestamp IS NOT NULL
  AND to_address IN (SELECT address FROM ({TOP_CONTRACTS_SQL}))
GROUP BY 1, 2
"""

CONTRACT_TYPE_TOTALS_SQL = f"""
WITH types AS (
  SELECT address,
         CASE WHEN bool_or(coalesce(is_erc20, false)) THEN 'erc20'
              WHEN bool_or(coalesce(is_erc721, false)) THEN 'erc721'
              ELSE 'other' END AS contract_type
  FROM eth_contracts GROUP BY address),
r AS (SELECT to_address AS address, COUNT(*) AS transfers, SUM(value) AS total_value
      FROM eth_transactions WHERE {TRANSFER} GROUP BY to_address)
SELECT contract_type, COUNT(*) AS contracts, COUNT(r.address) AS receiving,
       CAST(coalesce(SUM(r.transfers), 0) AS BIGINT) AS transfers,
       CAST(coalesce(SUM(r.total_value), 0) AS DECIMAL(38,0)) AS total_value
FROM types LEFT JOIN r ON r.address = types.address
GROUP BY contract_type
"""


def contract_behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, addresses paid and Ether balance of every listed contract."""
    return ops.contract_behaviour_features(tables.transactions(spark, data_dir), tables.contracts(spark, data_dir))


CONTRACT_BEHAVIOUR_FEATURES_SQL = """
WITH listed AS (SELECT DISTINCT address FROM eth_contracts),
moves AS (SELECT * FROM eth_transactions WHERE value > 0 AND to_address <> ''),
used AS (SELECT l.address, COUNT(*) AS n FROM listed l JOIN eth_transactions t
         ON l.address = t.from_address OR l.address = t.to_address GROUP BY 1),
paid AS (SELECT from_address AS address, COUNT(DISTINCT to_address) AS n, SUM(value) AS v FROM moves GROUP BY 1),
got AS (SELECT to_address AS address, SUM(value) AS v FROM moves GROUP BY 1)
SELECT l.address, coalesce(u.n, 0) AS transactions, coalesce(p.n, 0) AS outflow_addresses,
       CAST(coalesce(g.v, 0) - coalesce(p.v, 0) AS DECIMAL(38,0)) AS balance
FROM listed l LEFT JOIN used u USING (address) LEFT JOIN paid p USING (address) LEFT JOIN got g USING (address)
"""


def _fixed_mean_sql(column: str) -> str:
    scaled = f"((2000000 * CAST(abs(SUM({column})) AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)))"
    return (f"CASE WHEN SUM({column}) < 0 AND {scaled} > 0 THEN '-' ELSE '' END || ({scaled} // 1000000) || '.' "
            f"|| lpad(CAST({scaled} % 1000000 AS VARCHAR), 6, '0')")


CONTRACT_FEATURE_LINES_SQL = f"""
SELECT r.address || ',' || avg_gas_price || ',' || avg_gas || ',' || block_number || ',' || total_value AS line
FROM (SELECT to_address AS address, {_fixed_mean_sql('gas_price')} AS avg_gas_price,
             {_fixed_mean_sql('gas')} AS avg_gas, SUM(value) AS total_value
      FROM eth_transactions WHERE {TRANSFER} GROUP BY to_address) r
JOIN (SELECT address, MAX(block_number) AS block_number FROM eth_contracts GROUP BY address) c USING (address)
WHERE total_value <> 0
"""
