"""Transfers: the value-moving subset of transactions and totals over it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import is_transfer, utc_day, utc_instant, wei_sum
from ledgerlens.operators.topk import top_k

#: The October 2017 fork window: three months from midnight UTC of the fork day.
FORK_START = "2017-10-16 00:00:00"
FORK_END = "2018-01-16 00:00:00"


def value_transfers(tx: DataFrame, positive: bool = False) -> DataFrame:
    """Transactions with a recipient and a non-zero (or positive) value.

    Repeated rows stay repeated: a dump holds no key, and two identical rows
    are two transactions.
    """
    return tx.where(is_transfer(positive))


def in_time_range(tx: DataFrame, start=FORK_START, end=FORK_END,
                  ts_col: str = "block_timestamp") -> DataFrame:
    """Rows with ``start <= time < end``; bounds are UTC instants.

    The bounds are literals, so the filter reaches the Parquet scan and skips
    row groups outside the range.
    """
    ts = F.col(ts_col)
    return tx.where((ts >= utc_instant(start)) & (ts < utc_instant(end)))


def received_totals(tx: DataFrame) -> DataFrame:
    """Exact Wei received through non-zero transfers, per recipient."""
    return (value_transfers(tx)
            .groupBy(F.col("to_address").alias("address"))
            .agg(wei_sum("value").alias("total_value")))


def daily_value(tx: DataFrame) -> DataFrame:
    """Exact Wei moved by non-zero transfers per UTC day."""
    return (value_transfers(tx)
            .where(F.col("block_timestamp").isNotNull())
            .groupBy(utc_day("block_timestamp").alias("day"))
            .agg(wei_sum("value").alias("total_value")))


def address_daily_received(tx: DataFrame) -> DataFrame:
    """Exact Wei received per recipient and UTC day."""
    return (value_transfers(tx)
            .where(F.col("block_timestamp").isNotNull())
            .groupBy(F.col("to_address").alias("address"),
                     utc_day("block_timestamp").alias("day"))
            .agg(wei_sum("value").alias("total_value")))


def fork_window_daily_value(tx: DataFrame, start=FORK_START, end=FORK_END) -> DataFrame:
    """Transfers and exact value per UTC day inside ``[start, end)``."""
    return (value_transfers(in_time_range(tx, start, end))
            .groupBy(utc_day("block_timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("transfers"),
                 wei_sum("value").alias("total_value")))


def top_fork_gainers(tx: DataFrame, start=FORK_START, end=FORK_END, k: int = 10) -> DataFrame:
    """The k largest (address, day) inflows inside the fork window.

    The same address may rank on several days: these are gross daily inflows.
    """
    daily = address_daily_received(in_time_range(tx, start, end))
    return top_k(daily, "total_value", ["address", "day"], k,
                 columns=["address", "day", "total_value"])
