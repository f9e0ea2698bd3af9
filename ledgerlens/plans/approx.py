"""Approximate and sample-based queries over the whole ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import tables
from ledgerlens.operators import approx as ops


def approx_monthly_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct senders and receivers per UTC month."""
    return ops.approx_monthly_active_addresses(tables.transactions(spark, data_dir))


def approx_monthly_gas_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of transfer gas price per month."""
    return ops.approx_monthly_gas_price_quantiles(tables.transactions(spark, data_dir))


def approx_top_recipients(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Heavy-hitter recipients by number of transactions received."""
    return ops.approx_top_recipients(tables.transactions(spark, data_dir), share)


def approx_contract_totals_sampled(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                                   seed: int = 42) -> DataFrame:
    """Contract totals estimated from a Bernoulli sample of transactions."""
    return ops.approx_contract_totals_sampled(tables.transactions(spark, data_dir),
                                              tables.contracts(spark, data_dir), fraction, seed)
