"""Contracts: value received, rankings, gas use and features for clustering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import exact_mean, is_transfer, utc_day, utc_month, wei_sum
from ledgerlens.operators.topk import top_k
from ledgerlens.operators.transfers import received_totals, value_transfers
from ledgerlens.session import saved


def contract_addresses(contracts: DataFrame) -> DataFrame:
    """Distinct listed contract addresses (a contract may be listed twice)."""
    return contracts.select("address").where(F.col("address").isNotNull()).distinct()


def contract_totals(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Received totals of listed contracts, each contract once, zero totals dropped.

    Totals are aggregated before the join, so the join sees one row per
    recipient; the semi join never multiplies a total by repeated listings.
    """
    return (received_totals(tx)
            .join(contracts.select("address"), "address", "left_semi")
            .where(F.col("total_value") != 0))


def contract_totals_inner(tx: DataFrame, contracts: DataFrame, regroup: bool = False) -> DataFrame:
    """Received totals joined to every listing row of the same address.

    Without ``regroup`` an address listed n times appears n times; with it the
    rows are summed again, so such a contract gets n times its total. The
    regrouped form counts listings per address first (combined map-side), so
    a contract listed many times reaches the join as one row.
    """
    totals = received_totals(tx)
    if regroup:
        listings = contracts.groupBy("address").agg(F.count(F.lit(1)).alias("n"))
        return (totals.join(listings, "address", "inner")
                .select("address", (F.col("total_value") * F.col("n")).cast("decimal(38,0)")
                        .alias("total_value")))
    return totals.join(contracts.select("address"), "address", "inner").select("address", "total_value")


def top_contracts(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The k contracts that received the most Wei, ranked."""
    return top_k(contract_totals(tx, contracts), "total_value", ["address"], k)


def contract_features(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per contract: mean gas price and gas of inbound transfers, creation block, total.

    The creation block is the largest block number among its listing rows.
    Transfers are aggregated per recipient before the join, so the skewed
    recipients (exchanges, popular tokens) reach the join as a single row.
    """
    per_recipient = (value_transfers(tx)
                     .groupBy(F.col("to_address").alias("address"))
                     .agg(exact_mean("gas_price").alias("avg_gas_price"),
                          exact_mean("gas").alias("avg_gas"),
                          wei_sum("value").alias("total_value")))
    created = contracts.groupBy("address").agg(F.max("block_number").alias("block_number"))
    return (per_recipient.where(F.col("total_value") != 0)
            .join(created, "address", "inner")
            .select("address", "avg_gas_price", "avg_gas", "block_number", "total_value"))


def _fixed_mean(total: Column, count: Column) -> Column:
    """total / count as text with six decimals, rounded once, halves away from zero.

    Only whole numbers are divided, so every engine gets the same digits.
    """
    wide = lambda c: c.cast("decimal(38,0)")
    quotient = lambda a, b: wide((a - a % b) / b)
    size, count = F.abs(wide(total)), wide(count)
    whole = quotient(size, count)
    millionths = quotient(wide(size % count * 2_000_000 + count), wide(count * 2)).cast("long")
    carried = wide(whole + F.when(millionths == 1_000_000, 1).otherwise(0))
    millionths = millionths % 1_000_000
    sign = F.when((total < 0) & ((carried > 0) | (millionths > 0)), "-").otherwise("")
    return F.concat(sign, carried.cast("string"), F.lit("."), F.lpad(millionths.cast("string"), 6, "0"))


def contract_feature_lines(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """The features of :func:`contract_features` as CSV lines with fixed decimals."""
    sums = (value_transfers(tx).groupBy(F.col("to_address").alias("address"))
            .agg(F.count(F.lit(1)).alias("n"), wei_sum("gas_price").alias("gas_price"),
                 wei_sum("gas").alias("gas"), wei_sum("value").alias("total_value")))
    created = contracts.groupBy("address").agg(F.max("block_number").alias("block_number"))
    return (sums.where(F.col("total_value") != 0).join(created, "address").select(F.concat_ws(
        ",", "address", _fixed_mean(F.col("gas_price"), F.col("n")), _fixed_mean(F.col("gas"), F.col("n")),
        F.col("block_number").cast("string"), F.col("total_value").cast("string")).alias("line")))


def contract_gas_history(tx: DataFrame, contracts: DataFrame, n_contracts: int | None = 10) -> DataFrame:
    """Daily gas supplied to the first n receiving contracts, by address order.

    Gas is the amount the senders supplied, not the amount used. ``None`` keeps
    every contract that received a transfer.
    """
    daily = (value_transfers(tx).where(F.col("block_timestamp").isNotNull())
             .groupBy(F.col("to_address").alias("address"), utc_day("block_timestamp").alias("day"))
             .agg(F.sum("gas").alias("gas"))
             .join(contracts.select("address"), "address", "left_semi"))
    if n_contracts is None:
        return daily
    daily = saved(daily, "gas-history")
    first = daily.select("address").distinct().orderBy("address").limit(n_contracts)
    return daily.join(F.broadcast(first), "address", "left_semi")


def monthly_contract_gas(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Mean gas supplied per transfer to a listed contract, per UTC month.

    Transfers are first reduced to one row per (recipient, month) holding the
    count and exact gas sum, so the join with the contract list shuffles those
    partial rows instead of every transfer to a busy contract.
    """
    partial = (value_transfers(tx).where(F.col("block_timestamp").isNotNull())
               .groupBy(F.col("to_address").alias("address"),
                        utc_month("block_timestamp").alias("month"))
               .agg(F.count(F.lit(1)).alias("n"), wei_sum("gas").alias("gas_sum")))
    return (partial.join(contracts.select("address"), "address", "left_semi")
            .groupBy("month")
            .agg(F.sum("n").alias("transfers"),
                 (F.sum("gas_sum").cast("double") / F.sum("n")).alias("avg_gas")))


def top_contracts_gas_trend(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """Monthly transfers, mean gas price and mean gas to each of the top k contracts."""
    top = top_contracts(tx, contracts, k).select(F.col("address").alias("to_address"))
    transfers = value_transfers(tx).where(F.col("block_timestamp").isNotNull())
    return (transfers.join(F.broadcast(top), "to_address", "left_semi")
            .groupBy(F.col("to_address").alias("address"),
                     utc_month("block_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("transfers"),
                 exact_mean("gas_price").alias("avg_gas_price"),
                 exact_mean("gas").alias("avg_gas")))


def contract_types(contracts: DataFrame) -> DataFrame:
    """One row per listed contract with its standard: erc20, erc721 or other.

    A flag counts when any listing row of the address sets it; ERC20 wins over
    ERC721.
    """
    flags = contracts.groupBy("address").agg(
        F.max(F.coalesce(F.col("is_erc20"), F.lit(False))).alias("is_erc20"),
        F.max(F.coalesce(F.col("is_erc721"), F.lit(False))).alias("is_erc721"))
    return flags.select(
        "address", "is_erc20", "is_erc721",
        F.when(F.col("is_erc20"), "erc20").when(F.col("is_erc721"), "erc721")
        .otherwise("other").alias("contract_type"))


def contract_type_totals(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Listed contracts, receiving contracts, transfers and Wei per contract standard."""
    per_recipient = (value_transfers(tx)
                     .groupBy(F.col("to_address").alias("address"))
                     .agg(F.count(F.lit(1)).alias("transfers"),
                          wei_sum("value").alias("total_value")))
    typed = contract_types(contracts).join(per_recipient, "address", "left")
    return (typed.groupBy("contract_type")
            .agg(F.count(F.lit(1)).alias("contracts"),
                 F.count("transfers").alias("receiving"),
                 F.coalesce(F.sum("transfers"), F.lit(0)).cast("long").alias("transfers"),
                 F.coalesce(F.sum("total_value"), F.lit(0)).cast("decimal(38,0)")
                 .alias("total_value")))


def contract_behaviour_features(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per listed contract: its transactions, the addresses it paid and its Ether balance.

    Movements are transfers of positive value. Each row counts for its sender and its
    recipient, once where they are the same. Rows are first summed per address and
    counterparty, so a busy contract reaches the join as partial sums, and the ledger is
    read once. Contracts without transactions get zeros.
    """
    sender, recipient = F.col("from_address"), F.col("to_address")
    moved = F.when(is_transfer(positive=True), F.col("value"))
    loop = F.coalesce(sender == recipient, F.lit(False))
    zero = F.lit(0).cast("decimal(38,0)")
    side = lambda address, paid, change: F.struct(address.alias("address"), paid.alias("paid"), change.alias("change"))
    sides = tx.select(F.explode(F.array(
        side(sender, F.when(moved.isNotNull(), recipient), F.when(loop, zero).otherwise((-moved).cast("decimal(38,0)"))),
        side(F.when(~loop, recipient), F.lit(None).cast("string"), moved.cast("decimal(38,0)")))).alias("s")).select("s.*")
    pairs = sides.where(F.col("address").isNotNull()).groupBy("address", "paid").agg(
        F.count(F.lit(1)).alias("n"), wei_sum("change").alias("change"))
    behaviour = pairs.groupBy("address").agg(
        F.sum("n").alias("transactions"), F.count("paid").alias("outflow_addresses"), wei_sum("change").alias("balance"))
    return contract_addresses(contracts).join(behaviour, "address", "left").select(
        "address", F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
        F.coalesce("outflow_addresses", F.lit(0)).cast("long").alias("outflow_addresses"),
        F.coalesce("balance", zero).alias("balance"))
