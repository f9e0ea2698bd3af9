"""What transfers were worth: the price of Ether by day, and who gained from its changes.

Prices are a table of one row per day, so it stays small however large the ledger is.
Days without a quote take the last price before them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import is_transfer, utc_day, utc_instant, wei_sum
from ledgerlens.operators.topk import top_k

WEI_PER_ETHER = 1e18


def _days(prices: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """A row for each day from ``first`` to ``last``."""
    return prices.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))


def latest_prices(prices: DataFrame, days: DataFrame) -> DataFrame:
    """``day, price`` for each of the distinct ``days``: the latest known price.

    The price is NULL before the first quote. A day quoted twice counts with its higher price.
    """
    quotes = (prices.where(F.col("price").isNotNull())
              .groupBy(utc_day("day").alias("day")).agg(F.max("price").alias("price")))
    asked = days.select("day", F.lit(True).alias("asked"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (asked.join(quotes, "day", "full")
            .withColumn("price", F.last("price", ignorenulls=True).over(so_far))
            .where("asked").select("day", "price"))


def prices_on(prices: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The :func:`latest_prices` of each day from ``first`` to ``last``."""
    return latest_prices(prices, _days(prices, first, last))


def _price_of(day: dt.date) -> Column:
    """The price of one of the days in a table of days and prices, on every row."""
    return F.max(F.when(F.col("day") == F.lit(day), F.col("price"))).over(Window.partitionBy())


def fork_price_effect(tx: DataFrame, prices: DataFrame, fork: dt.date, days: int = 92) -> DataFrame:
    """Price, transactions and value moved on each of the ``days`` before and after a fork.

    ``change_pct`` compares the price with that of the day before the fork. Days without
    transactions have a row too.
    """
    first, last = fork - dt.timedelta(days), fork + dt.timedelta(days - 1)
    priced = prices_on(prices, first, last).withColumn("base", _price_of(fork - dt.timedelta(1)))
    moved = F.when(F.col("to_address").isNotNull() & (F.col("to_address") != ""), F.col("value"))
    ts = F.col("block_timestamp")
    active = (tx.where((ts >= utc_instant(first.isoformat())) & (ts < utc_instant((last + dt.timedelta(1)).isoformat())))
              .groupBy(utc_day(ts).alias("day"))
              .agg(F.count(F.lit(1)).alias("tx_count"), wei_sum(moved).alias("wei")))
    ether = F.coalesce(F.col("wei").cast("double"), F.lit(0.0)) / WEI_PER_ETHER
    change = F.when(F.col("base") != 0, 100 * (F.col("price").cast("double") / F.col("base").cast("double") - 1))
    return (priced.join(active, "day", "left").select(
        "day", F.when(F.col("day") < F.lit(fork), "before").otherwise("after").alias("period"), "price",
        change.alias("change_pct"), F.coalesce("tx_count", F.lit(0)).cast("long").alias("tx_count"),
        (ether * F.col("price").cast("double")).alias("value_usd")))


def top_price_gains(tx: DataFrame, prices: DataFrame, start: dt.date, end: dt.date, k: int = 10) -> DataFrame:
    """The k addresses that gained most in dollars from price changes in ``[start, end)``.

    Ether received earlier counts from the price on ``start``, later transfers from the price
    of their day; all of it is valued at the price of the last day. The sender loses what the
    recipient gains. Profits are exact sums of Wei times cents until they are shown.
    """
    last = end - dt.timedelta(1)
    gains = prices_on(prices, start, last).select(
        "day", ((_price_of(last) - F.col("price")) * 100).cast("decimal(12,0)").alias("cents"))
    gains = gains.where(F.col("cents").isNotNull())
    held = tx.where(is_transfer(positive=True) & (F.col("block_timestamp") < utc_instant(end.isoformat())))
    gain = (F.col("value") * F.col("cents")).cast("decimal(38,0)")
    # One row per day of the window is broadcast.
    sides = (held.withColumn("day", F.greatest(utc_day("block_timestamp"), F.lit(start)))
             .join(F.broadcast(gains), "day")
             .select(F.inline(F.array(F.struct(F.col("to_address").alias("address"), gain.alias("profit")),
                                      F.struct(F.col("from_address").alias("address"), (-gain).alias("profit"))))))
    profits = sides.groupBy("address").agg(wei_sum("profit").alias("profit"))
    return top_k(profits, "profit", ["address"], k).select(
        "rank", "address", (F.col("profit").cast("double") / (100 * WEI_PER_ETHER)).alias("profit_usd"))
