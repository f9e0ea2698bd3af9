"""Where the income of scams went: amounts passed on from address to address in time order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import is_transfer, wei_sum
from ledgerlens.session import forget, saved

#: The order in which transfers happen; equal ones follow each other and count as one.
ORDER = ["block_timestamp", "block_number", "from_address", "to_address", "value"]


def _zero() -> Column:
    return F.lit(0).cast("decimal(38,0)")


def _handed_on(gains: DataFrame, payments: DataFrame) -> DataFrame:
    """What each of ``payments`` hands on, given what its sender gained.

    A sender holds what it gained less what it handed on, and never less than nothing. With
    all amounts added up in time order, gains as plus and payments as minus, that is the
    distance of the sum from the lowest point it has had, so one scan finds it.
    """
    events = (gains.select(F.col("to_address").alias("holder"), *ORDER, F.col("gain").alias("change"), F.lit(False).alias("pays"))
              .unionByName(payments.select(F.col("from_address").alias("holder"), *ORDER, (-F.col("total")).alias("change"),
                                           F.lit(True).alias("pays"))))
    order = Window.partitionBy("holder").orderBy(*ORDER)
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    held = F.col("sum") - F.least(_zero(), F.min("sum").over(so_far))
    return (events.withColumn("sum", F.sum("change").over(so_far)).withColumn("held", held)
            .withColumn("passed", F.coalesce(F.lag("held").over(order), _zero()) - F.col("held"))
            .where("pays AND passed > 0").select(*ORDER, F.col("passed").cast("decimal(38,0)").alias("passed")))


def scam_money_trail(tx: DataFrame, contracts: DataFrame, listed: DataFrame) -> DataFrame:
    """What every address held of the income of scams: ``address, income, received, passed_on, held``.

    ``listed`` has the scams' addresses. Whatever these are paid is scam money, and its
    holders hand it on with their next payments; contracts (column ``address``) keep it.
    Repeated transfers count, and all amounts are exact.

    Each round follows the money one address further. Only addresses whose gains changed in
    the round before are looked at again, so there are as many rounds as the longest chain
    of hand-overs has links.
    """
    sent = tx.where(is_transfer(positive=True) & (F.col("from_address") != F.col("to_address")) & F.col("block_timestamp").isNotNull())
    scams = saved(listed.select("address").distinct(), "trail")
    ends = saved(contracts.select("address").distinct(), "trail")
    as_one = lambda rows: rows.groupBy(*ORDER).agg((F.count(F.lit(1)) * F.col("value")).cast("decimal(38,0)").alias("total"))
    to = lambda rows, some, how: rows.join(some.select(F.col("address").alias("to_address")), "to_address", how)
    by = lambda rows, some, how: rows.join(some.select(F.col("address").alias("from_address")), "from_address", how)

    # All that a scam is paid becomes scam money, handed on or new.
    income = saved(as_one(to(sent, scams, "left_semi")), "trail")
    passed = saved(income.select(*ORDER, F.col("total").alias("passed")).limit(0), "trail")
    active = saved(scams.join(ends, "address", "left_anti"), "trail")
    while not active.isEmpty():
        gains = (to(income, active, "left_semi").select(*ORDER, F.col("total").alias("gain"))
                 .unionByName(to(to(passed, active, "left_semi"), scams, "left_anti").select(*ORDER, F.col("passed").alias("gain"))))
        new = saved(_handed_on(gains, as_one(by(sent, active, "left_semi"))), "trail")
        old = by(passed, active, "left_semi")
        changed = (new.unionByName(old.withColumn("passed", -F.col("passed"))).groupBy(*ORDER)
                   .agg(F.sum("passed").alias("difference")).where("difference <> 0").select(F.col("to_address").alias("address")).distinct())
        later = saved(changed.join(scams.unionByName(ends), "address", "left_anti"), "trail")
        together = saved(by(passed, active, "left_anti").unionByName(new), "trail")
        forget(passed, new, active)
        passed, active = together, later

    sums = (income.select(F.col("to_address").alias("address"), F.col("total").alias("income"), _zero().alias("received"), _zero().alias("passed_on"))
            .unionByName(to(passed, scams, "left_semi").select("to_address", -F.col("passed"), _zero(), _zero()).toDF("address", "income", "received", "passed_on"))
            .unionByName(passed.select("to_address", _zero(), "passed", _zero()).toDF("address", "income", "received", "passed_on"))
            .unionByName(passed.select("from_address", _zero(), _zero(), "passed").toDF("address", "income", "received", "passed_on")))
    return (sums.groupBy("address").agg(*(wei_sum(c).alias(c) for c in ("income", "received", "passed_on")))
            .withColumn("held", (F.col("income") + F.col("received") - F.col("passed_on")).cast("decimal(38,0)")))
