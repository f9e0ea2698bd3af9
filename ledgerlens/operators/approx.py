"""Approximate answers in bounded memory: distinct counts, quantiles,
heavy hitters and sample-based totals."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import is_transfer, utc_month, wei_sum
from ledgerlens.session import checkpoint_root


def approx_monthly_active_addresses(tx: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct senders and receivers per UTC month from theta sketches.

    A sketch keeps up to ``2^lg_k`` hashes. It is exact while a month has fewer
    addresses than that; beyond, its relative standard error is about
    ``1 / 2^(lg_k/2)``, 0.8 % by default. Sketches are merged map-side, so the
    ledger is read once.
    """
    receiver = F.when(F.col("to_address") != "", F.col("to_address"))
    count = lambda c: F.theta_sketch_estimate(F.theta_sketch_agg(c, lg_k)).cast("long")
    return (tx.where(F.col("block_timestamp").isNotNull())
            .groupBy(utc_month("block_timestamp").alias("month"))
            .agg(count(F.col("from_address")).alias("senders"), count(receiver).alias("receivers")))


def approx_monthly_gas_price_quantiles(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of transfer gas price per UTC month.

    ``percentile_approx`` keeps a bounded summary per month whose rank error is
    at most ``1/accuracy`` of the month's count, and returns input values.
    """
    transfers = tx.where(is_transfer() & F.col("block_timestamp").isNotNull())
    q = F.percentile_approx("gas_price", [0.5, 0.9], accuracy)
    return (transfers.groupBy(utc_month("block_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("transfers"), q.alias("q"))
            .select("month", "transfers", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def _misra_gries(k: int):
    """Per-partition Misra-Gries summary with at most ``k`` counters.

    Each Arrow batch is counted exactly and merged into the running summary;
    whenever more than k counters remain, the (k+1)-th largest count is taken
    off every counter and those left at zero are dropped. A counter never
    exceeds the true count, and undercounts by at most n / (k + 1). The
    partition's row count goes out as a row with a NULL address.
    """
    def summarize(batches):
        counts = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            counts = counts.add(pdf["address"].value_counts(), fill_value=0).astype("int64")
            if len(counts) > k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts - cut
                counts = counts[counts > 0]
        out = pd.DataFrame({"address": counts.index.astype(object), "count": counts.values})
        yield pd.concat([out, pd.DataFrame({"address": [None], "count": [rows]})],
                        ignore_index=True)
    return summarize


def approx_top_recipients(tx: DataFrame, share: float = 0.001) -> DataFrame:
    """Recipients holding at least ``share`` of all recipient rows, in one pass.

    Every partition builds a Misra-Gries summary of ``ceil(2 / share)``
    counters; the summaries are summed and reduced once more. Estimates never
    overcount and undercount by at most ``share * N / 2``, so every address at
    or above ``share * N`` is returned (with possibly some at or above half of
    it). Only the summaries - a bounded number of rows per partition - are
    shuffled.
    """
    k = math.ceil(2.0 / share)
    rows = tx.where(F.col("to_address").isNotNull() & (F.col("to_address") != "")) \
        .select(F.col("to_address").alias("address"))
    checkpoint_root(tx.sparkSession)
    summaries = rows.mapInPandas(_misra_gries(k), "address string, count long")
    merged = summaries.groupBy("address").agg(F.sum("count").alias("count")).persist()
    try:
        total = merged.where(F.col("address").isNull()).agg(F.sum("count")).first()[0] or 0
        counters = merged.where(F.col("address").isNotNull())
        top = counters.orderBy(F.desc("count")).limit(k + 1).agg(
            F.count(F.lit(1)).alias("n"), F.min("count").alias("least")).first()
        cut = top["least"] if top["n"] == k + 1 else 0
        threshold = share * total / 2.0
        result = (counters.select("address", (F.col("count") - F.lit(cut)).alias("est_count"))
                  .where((F.col("est_count") > 0) & (F.col("est_count") >= F.lit(threshold))))
        return result.checkpoint(eager=True)
    finally:
        merged.unpersist()


def approx_contract_totals_sampled(tx: DataFrame, contracts: DataFrame, fraction: float = 0.1,
                                   seed: int = 42) -> DataFrame:
    """Received totals of contracts estimated from a Bernoulli sample of transactions.

    Each transaction is kept with probability ``fraction``; the sampled total
    divided by ``fraction`` is the unbiased (Horvitz-Thompson) estimate, and
    ``std_error`` its standard error ``sqrt((1 - p) / p^2 * sum(v^2))``. Only the
    sample reaches the shuffle.
    """
    sample = tx.sample(withReplacement=False, fraction=fraction, seed=seed).where(is_transfer())
    p = F.lit(fraction)
    per = (sample.groupBy(F.col("to_address").alias("address"))
           .agg(F.count(F.lit(1)).alias("sampled_transfers"),
                wei_sum("value").alias("sampled_value"),
                F.sum(F.pow(F.col("value").cast("double"), 2)).alias("sum_sq")))
    total = F.col("sampled_value")
    if fraction < 1:  # as a double, for a scaled total may have more than 38 digits on the way
        total = F.round(total.cast("double") / p).cast("decimal(38,0)")
    listed = per.join(contracts.select("address"), "address", "left_semi")
    return listed.select(
        "address", "sampled_transfers",
        F.round(F.col("sampled_transfers") / p).cast("long").alias("est_transfers"),
        total.alias("est_total_value"),
        F.sqrt((1 - p) / (p * p) * F.col("sum_sq")).alias("std_error"))
