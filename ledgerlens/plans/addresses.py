"""Queries about single addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import tables
from ledgerlens.operators import addresses as ops
from ledgerlens.operators.wash import ledger_legs
from ledgerlens.plans.sqlparts import POSITIVE_TRANSFER
from ledgerlens.plans.wash import LEDGER_LEGS_SQL


def address_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of trading per address, with a day of quiet between them."""
    return ops.address_sessions(ledger_legs(tables.transactions(spark, data_dir)))


def first_digit_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses whose amounts look invented by their first digits."""
    return ops.first_digit_test(tables.transactions(spark, data_dir))


def address_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each address is to the flow of value."""
    return ops.address_importance(tables.transactions(spark, data_dir))


ADDRESS_SESSIONS_SQL = f"""
WITH legs AS (SELECT * FROM ({LEDGER_LEGS_SQL}) WHERE block_timestamp IS NOT NULL),
marked AS (SELECT *, CASE WHEN epoch_us(block_timestamp) - epoch_us(lag(block_timestamp) OVER w) <= 86400000000
                          THEN 0 ELSE 1 END AS starts FROM legs WINDOW w AS (PARTITION BY address ORDER BY block_timestamp)),
numbered AS (SELECT *, SUM(starts) OVER (PARTITION BY address ORDER BY block_timestamp
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM marked)
SELECT address, MIN(block_timestamp) AS session_start, MAX(block_timestamp) AS session_end, COUNT(*) AS legs,
       CAST(coalesce(SUM(value) FILTER (WHERE direction = 'in'), 0) AS DECIMAL(38,0)) AS received,
       CAST(coalesce(SUM(value) FILTER (WHERE direction = 'out'), 0) AS DECIMAL(38,0)) AS sent
FROM numbered GROUP BY address, session
"""

FIRST_DIGIT_TEST_SQL = f"""
WITH digits AS (SELECT from_address, CAST(substr(CAST(value AS VARCHAR), 1, 1) AS INTEGER) AS digit
                FROM eth_transactions WHERE {POSITIVE_TRANSFER}),
senders AS (SELECT from_address, COUNT(*) AS transfers FROM digits GROUP BY 1 HAVING COUNT(*) >= 110),
expected AS (SELECT from_address, transfers, d.digit, transfers * log10(1 + 1.0 / d.digit) AS expected
             FROM senders, (SELECT unnest(range(1, 10)) AS digit) d),
found AS (SELECT from_address, digit, COUNT(*) AS found FROM digits GROUP BY 1, 2),
tested AS (SELECT e.from_address AS address, e.transfers, SUM(pow(coalesce(f.found, 0) - e.expected, 2) / e.expected) AS chi_square
           FROM expected e LEFT JOIN found f ON f.from_address = e.from_address AND f.digit = e.digit GROUP BY 1, 2)
SELECT address, transfers, chi_square, chi_square > 20.09 AS suspicious FROM tested
"""
