"""Miners and blocks: bytes mined, shares of blocks and how full blocks were."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import utc_month
from ledgerlens.operators.topk import top_k


def miner_totals(blocks: DataFrame) -> DataFrame:
    """Bytes mined and blocks counted per miner, over blocks with a known size."""
    return (blocks.where(F.col("size").isNotNull())
            .groupBy("miner")
            .agg(F.sum("size").alias("total_size"), F.count(F.lit(1)).alias("blocks")))


def top_miners(blocks: DataFrame, k: int = 10) -> DataFrame:
    """The k miners whose blocks add up to the most bytes."""
    return top_k(miner_totals(blocks), "total_size", ["miner"], k)


def monthly_gas_utilisation(blocks: DataFrame) -> DataFrame:
    """How full blocks were, per UTC month: gas used over gas allowed.

    Alongside the transfer gas prices, this shows when the network was
    congested. ``utilisation`` is the month's gas used over its gas limit
    (exact sums, one division); ``avg_size`` covers blocks with a known size.
    """
    return (blocks.where(F.col("timestamp").isNotNull())
            .groupBy(utc_month("timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("blocks"),
                 F.sum("transaction_count").alias("transactions"),
                 (F.sum(F.col("gas_used").cast("decimal(38,0)")).cast("double")
                  / F.sum(F.col("gas_limit").cast("decimal(38,0)")).cast("double")).alias("utilisation"),
                 F.avg("size").alias("avg_size")))


def miner_monthly_share(blocks: DataFrame) -> DataFrame:
    """Each miner's blocks and share of all blocks per UTC month.

    Blocks are counted per (month, miner) first; the month totals then come
    from a window over those counts, which holds one row per miner active in
    the month.
    """
    counts = (blocks.where(F.col("timestamp").isNotNull())
              .groupBy(utc_month("timestamp").alias("month"), "miner")
              .agg(F.count(F.lit(1)).alias("blocks")))
    month_total = F.sum("blocks").over(Window.partitionBy("month"))
    return counts.select("month", "miner", "blocks", (F.col("blocks") / month_total).alias("share"))


def ledger_completeness(tx: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per UTC month: transactions that blocks declare against those in the ledger.

    A transaction belongs to its block's month. Those whose block is missing are orphans and
    count in the month of their own time, NULL if unknown. Transactions are counted per block
    and month before anything is brought together, so a block's rows are few.
    """
    counted = tx.groupBy(F.col("block_number").alias("number"), utc_month("block_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("found"))
    both = (blocks.select("number", F.lit(1).alias("block"), utc_month("timestamp").alias("month"),
                          F.coalesce("transaction_count", F.lit(0)).alias("declared"), F.lit(0).alias("found"))
            .unionByName(counted.withColumns({"block": F.lit(0), "declared": F.lit(0)})))
    is_block = F.col("block") == 1
    per_block = both.groupBy("number").agg(
        F.sum("block").alias("blocks"), F.max(F.when(is_block, F.col("month"))).alias("block_month"),
        F.sum("declared").alias("declared"), F.sum("found").alias("found"),
        F.collect_list(F.when(~is_block, F.struct("month", "found"))).alias("by_month"))
    row = lambda month, blocks, declared, found, short, excess, orphans: F.struct(*(
        value.alias(name) for name, value in zip(
            ["month", "blocks", "declared", "found", "short_blocks", "excess_blocks", "orphans"],
            [month, *(x.cast("long") for x in (blocks, declared, found, short, excess, orphans))])))
    none = F.lit(0)
    known = F.array(row(F.col("block_month"), F.col("blocks"), F.col("declared"), F.col("found"),
                        F.col("found") < F.col("declared"), F.col("found") > F.col("declared"), none))
    orphaned = F.transform("by_month", lambda m: row(m["month"], none, none, none, none, none, m["found"]))
    months = per_block.select(F.inline(F.when(F.col("blocks") > 0, known).otherwise(orphaned)))
    return months.groupBy("month").agg(*(F.sum(c).alias(c) for c in months.columns[1:]))
