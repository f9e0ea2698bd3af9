"""Queries over the graph of transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import tables
from ledgerlens.operators import cycles
from ledgerlens.operators import graph as ops


def transfer_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the positive-transfer graph."""
    return ops.transfer_graph_components(tables.transactions(spark, data_dir))


def wash_trade_graph_cycles(spark: SparkSession, data_dir: str, tolerance_pct: int = 5) -> DataFrame:
    """Pairs of addresses that paid each other near-equal totals."""
    return ops.reciprocal_transfer_pairs(tables.transactions(spark, data_dir), tolerance_pct)


def wash_trade_graph_cycles_long(spark: SparkSession, data_dir: str, tolerance_pct: int = 5) -> DataFrame:
    """Rings of three or more addresses that pass near-equal totals round."""
    return ops.transfer_rings(tables.transactions(spark, data_dir), tolerance_pct)


def transfer_cycle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of addresses that can pay each other in a circle."""
    return cycles.transfer_cycle_groups(tables.transactions(spark, data_dir))


def net_zero_trade_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups whose trades within a month leave every member about where it began."""
    return cycles.net_zero_trade_groups(tables.transactions(spark, data_dir))


RECIPROCAL_TRANSFER_PAIRS_SQL = """
WITH d AS (
  SELECT from_address AS a, to_address AS b, COUNT(*) AS n, SUM(value) AS v
  FROM eth_transactions
  WHERE to_address IS NOT NULL AND to_address <> '' AND value IS NOT NULL AND value > 0
    AND from_address <> to_address
  GROUP BY 1, 2)
SELECT f.a AS address_a, f.b AS address_b, f.n AS transfers_ab, r.n AS transfers_ba,
       f.v AS value_ab, r.v AS value_ba, 2 AS cycle_length
FROM d f JOIN d r ON r.a = f.b AND r.b = f.a
WHERE f.a < f.b AND f.v * 95 < r.v * 100 AND r.v * 100 < f.v * 105
"""
