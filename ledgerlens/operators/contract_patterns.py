"""Patterns in how contracts are used: changes in the gas they need, and contracts with the same callers."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import is_transfer, utc_month
from ledgerlens.session import saved


def cheapest_runs(values: np.ndarray) -> list[int]:
    """Where to divide a series into runs of like values: the first place of each run after the first.

    A division costs the squared distances of the values from their run's mean, and a fee
    for each further run that grows with the series' usual jitter. Among equally cheap
    divisions the one with fewest runs counts, then the one with the earliest breaks.
    """
    n = len(values)
    if n < 2:
        return []
    x = values - values.mean()
    fee = 3 * math.log(n) * np.mean(np.diff(x) ** 2) / 2
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    slack = 1e-9 * squares[-1]
    best = [(0.0, 0, ())]
    for end in range(1, n + 1):
        start = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - start)
        options = [(best[i][0] + max(0.0, float(spread[i])) + (fee if i else 0.0), best[i][1] + (i > 0),
                    best[i][2] + ((i,) if i else ())) for i in start]
        least = min(cost for cost, *_ in options)
        best.append(min((o for o in options if o[0] <= least + slack), key=lambda o: o[1:]))
    return list(best[-1][2])


def contract_gas_breaks(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Months in which a contract began to need clearly more or less gas than before.

    Transfers are summed up per contract and month first, so a contract's series has at most
    as many values as the ledger has months.
    """
    listed = contracts.select(F.col("address").alias("to_address")).distinct()
    monthly = (tx.where(is_transfer() & F.col("block_timestamp").isNotNull()).join(listed, "to_address", "left_semi")
               .groupBy(F.col("to_address").alias("address"), utc_month("block_timestamp").alias("month"))
               .agg((F.sum("gas") / F.count("gas")).alias("gas")))
    series = monthly.groupBy("address").agg(F.sort_array(F.collect_list(F.struct("month", "gas"))).alias("s"))

    @F.pandas_udf("array<struct<at:int,gas_before:double,gas_after:double>>")
    def breaks(gas: pd.Series) -> pd.Series:
        def found(values):
            values = np.asarray(values, float)
            starts = [0, *cheapest_runs(values), len(values)]
            means = [float(values[a:b].mean()) for a, b in zip(starts, starts[1:])]
            return [{"at": at, "gas_before": a, "gas_after": b} for at, a, b in zip(starts[1:], means, means[1:])]
        return gas.map(found)

    return (series.where(F.size("s") > 1).select("address", F.col("s.month").alias("months"), F.explode(breaks("s.gas")).alias("b"))
            .select("address", F.col("months")[F.col("b.at")].alias("month"), "b.gas_before", "b.gas_after"))


def pairs_worth_comparing(own: DataFrame) -> DataFrame:
    """Pairs of sets that may share half of their members: ``contract, callers, other, other_callers``.

    ``own`` has one row per ``contract`` and ``caller``, with the number of the contract's
    ``callers``, two at least. Sets that are alike enough share one of their rarer callers,
    since the most frequent ones of a set are one too few even if all of them are shared.
    """
    calls_of = own.groupBy("caller").agg(F.count(F.lit(1)).alias("contracts"))
    own = saved(own.join(calls_of, "caller"), "lookalikes")
    # Callers are counted per frequency first, so a contract with millions of them has few rows to order.
    rarest_first = Window.partitionBy("contract").orderBy("contracts")
    needed = F.col("callers") - F.greatest(F.lit(2), F.ceil(F.col("callers") / 2)) + 1
    limits = (own.groupBy("contract", "callers", "contracts").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("so_far", F.sum("n").over(rarest_first)).where(F.col("so_far") >= needed)
              .groupBy("contract").agg(F.min("contracts").alias("rare"),
                                       F.min_by(F.col("callers") - F.col("so_far"), "contracts").alias("others")))
    rare = saved(own.where("contracts > 1").join(limits, "contract").where("contracts <= rare")
                 .select("contract", "callers", "caller", "rare", "others"), "lookalikes")
    other = rare.select("caller", *(F.col(c).alias(f"other_{c}") for c in ("contract", "callers", "rare", "others")))
    # A set can't share half with one more than twice its size. Callers that are rare for both are all
    # found here, so what else they share is among the frequent ones of the set with the lower limit.
    return (rare.join(other, "caller").where("contract < other_contract AND callers <= 2 * other_callers AND other_callers <= 2 * callers")
            .groupBy("contract", "callers", F.col("other_contract").alias("other"), "other_callers")
            .agg(F.count(F.lit(1)).alias("found"), F.min(F.when(F.col("rare") <= F.col("other_rare"), F.col("others"))
                                                         .otherwise(F.col("other_others"))).alias("left"))
            .where("3 * (found + left) >= callers + other_callers").drop("found", "left"))


def contract_lookalikes(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Pairs of contracts that share at least half of all addresses that called either.

    Contracts with exactly the same callers are compared as one and told apart only in the
    result. Only pairs that share one of their rarer callers are compared, so an exchange
    that calls every contract brings none together. No pair is missed.
    """
    listed = contracts.where("address <> ''").select(F.col("address").alias("to_address")).distinct()
    calls = saved(tx.where("to_address <> ''").join(listed, "to_address", "left_semi")
                  .select(F.col("to_address").alias("contract"), F.col("from_address").alias("caller"))
                  .where(F.col("caller").isNotNull()).distinct(), "lookalikes")
    sets = saved(calls.groupBy("contract").agg(
        F.count(F.lit(1)).alias("callers"), F.bit_xor(F.xxhash64("caller")).alias("a"),
        F.bit_xor(F.xxhash64(F.lit("b"), "caller")).alias("b")).where("callers > 1"), "lookalikes")
    same = ["callers", "a", "b"]
    heads = saved(sets.groupBy(*same).agg(F.min("contract").alias("head"), F.count(F.lit(1)).alias("copies")), "lookalikes")
    members = sets.join(heads, same).select("head", "contract")

    own = saved(calls.join(heads.select(F.col("head").alias("contract"), "callers"), "contract"), "lookalikes")
    pairs = pairs_worth_comparing(own)
    own = own.select("contract", "caller")
    shared = (pairs.join(own, "contract")
              .join(own.select(F.col("contract").alias("other"), "caller"), ["other", "caller"])
              .groupBy("contract", "callers", "other", "other_callers").agg(F.count(F.lit(1)).alias("shared"))
              .where("3 * shared >= callers + other_callers"))
    alike = shared.unionByName(heads.where("copies > 1").select(
        F.col("head").alias("contract"), "callers", F.col("head").alias("other"), F.col("callers").alias("other_callers"),
        F.col("callers").alias("shared")))

    each = (alike.join(members.select(F.col("head").alias("contract"), F.col("contract").alias("one")), "contract")
            .join(members.select(F.col("head").alias("other"), F.col("contract").alias("two")), "other")
            .where("contract <> other OR one < two"))
    first = F.col("one") < F.col("two")
    return each.select(
        F.least("one", "two").alias("address_a"), F.greatest("one", "two").alias("address_b"),
        F.when(first, F.col("callers")).otherwise(F.col("other_callers")).alias("callers_a"),
        F.when(first, F.col("other_callers")).otherwise(F.col("callers")).alias("callers_b"), "shared",
        (F.col("shared") / (F.col("callers") + F.col("other_callers") - F.col("shared"))).alias("similarity"))
