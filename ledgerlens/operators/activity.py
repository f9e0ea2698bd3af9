"""Ledger activity over time: monthly counts and means, and fork comparisons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import exact_mean, is_transfer, utc_instant, utc_month, wei_sum
from ledgerlens.operators.transfers import FORK_START, value_transfers


def _timed(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("block_timestamp").isNotNull())


def monthly_tx_count(tx: DataFrame) -> DataFrame:
    """Transactions per UTC month: zero values, creations and repeats included."""
    return (_timed(tx).groupBy(utc_month("block_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("tx_count")))


def monthly_avg_value(tx: DataFrame) -> DataFrame:
    """Mean value per UTC month over every row with a value, zeros included."""
    return (_timed(tx).where(F.col("value").isNotNull())
            .groupBy(utc_month("block_timestamp").alias("month"))
            .agg(exact_mean("value").alias("avg_value")))


def monthly_avg_gas_price(tx: DataFrame) -> DataFrame:
    """Unweighted mean gas price of non-zero transfers per UTC month."""
    return (_timed(value_transfers(tx))
            .groupBy(utc_month("block_timestamp").alias("month"))
            .agg(exact_mean("gas_price").alias("avg_gas_price")))


def monthly_summary(tx: DataFrame) -> DataFrame:
    """Count, mean value and mean transfer gas price per UTC month in one pass.

    The three measures of the separate monthly jobs come from one scan and one
    aggregation, with the transfer test applied inside the aggregate.
    """
    transfer_price = F.when(is_transfer(), F.col("gas_price"))
    return (_timed(tx).groupBy(utc_month("block_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 exact_mean("value").alias("avg_value"),
                 exact_mean(transfer_price).alias("avg_gas_price")))


def fork_period_comparison(tx: DataFrame, fork=FORK_START, days: int = 92) -> DataFrame:
    """Activity in the ``days`` before a fork against the ``days`` after it.

    Both periods come from one scan of ``[fork - days, fork + days)`` and one
    aggregation by period; a period without transactions gets a row of zeros.
    """
    if isinstance(fork, str):
        fork = dt.datetime.fromisoformat(fork)
    if isinstance(fork, dt.datetime) and fork.tzinfo is None:
        fork = fork.replace(tzinfo=dt.timezone.utc)
    span = dt.timedelta(days=days)
    ts = F.col("block_timestamp")
    start, mid, end = utc_instant(fork - span), utc_instant(fork), utc_instant(fork + span)
    moved = is_transfer()
    counted = (tx.where((ts >= start) & (ts < end))
               .groupBy(F.when(ts >= mid, "after").otherwise("before").alias("period")).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.count(F.when(moved, 1)).alias("transfers"),
        wei_sum(F.when(moved, F.col("value"))).alias("total_value"),
        exact_mean(F.when(moved, F.col("gas_price"))).alias("avg_gas_price"),
        F.count_distinct("from_address").alias("senders")))
    periods = tx.sparkSession.createDataFrame([("before",), ("after",)], "period string")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast(counted.schema[c].dataType).alias(c)
    return periods.join(counted, "period", "left").select(
        "period", zero("tx_count"), zero("transfers"), zero("total_value"), "avg_gas_price", zero("senders"))


def address_retention(tx: DataFrame) -> DataFrame:
    """Of the addresses that first sent a transaction in a month, how many send in each later one.

    Every month up to the ledger's last has a row for each earlier cohort, also where none of
    its addresses was active. An address keeps one entry per month, so the busiest sender
    costs no more than one that sends monthly; all else works on counts per pair of months.
    """
    senders = (_timed(tx).where(F.col("from_address").isNotNull()).groupBy("from_address")
               .agg(F.collect_set(utc_month("block_timestamp")).alias("months")))
    counts = (senders.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
              .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active")))
    cohorts = counts.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "active"))).alias("seen"), F.max("month").alias("last"))
    latest = F.max("last").over(Window.partitionBy())
    every = F.sequence("cohort", "latest", F.expr("INTERVAL 1 MONTH"))
    return (cohorts.withColumn("latest", latest)
            .select("cohort", F.explode(every).alias("month"), "seen")
            .select("cohort", "month", F.col("seen")[F.col("cohort")].alias("addresses"),
                    F.coalesce(F.col("seen")[F.col("month")], F.lit(0)).alias("active"))
            .withColumn("share", F.col("active") / F.col("addresses")))
