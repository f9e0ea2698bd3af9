"""What single addresses do: bursts of trading, amounts that look invented, and their place in the flow of value."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import is_transfer, wei_sum
from ledgerlens.operators.wash import IN
from ledgerlens.session import forget, saved

#: Quiet time after which an address's next transfer starts a new session.
QUIET_HOURS = 24

#: First digits, and the share of amounts that start with each by Benford's law.
BENFORD = {digit: math.log10(1 + 1 / digit) for digit in range(1, 10)}
#: Transfers from which on every digit is expected five times or more.
ENOUGH_TRANSFERS = 110
#: Chi-squared with eight degrees of freedom is above this in one case of a hundred.
UNLIKELY = 20.09

#: Pairs of payer and payee that one task follows in each round of the search for importance.
PART_PAYMENTS = 250_000


def busy_hours(legs: DataFrame, width: int = QUIET_HOURS) -> DataFrame:
    """Legs summed up per address and stretch of ``width`` hours: first and last leg, their number and amounts.

    ``hour`` is the first hour of the stretch. No session is split by this as long as it takes
    ``width`` hours of quiet or more to end one, and however busy an address is, it has only as
    many rows as stretches. Sums of parts of the legs can be combined, so a stream can keep this table.
    """
    zero = F.lit(0).cast("decimal(38,0)")
    amount = lambda wanted: wei_sum(F.when(wanted, F.col("value")).otherwise(zero))
    hour = F.floor(F.unix_seconds("block_timestamp") / (3600 * width)) * width
    return (legs.where(F.col("address").isNotNull() & F.col("block_timestamp").isNotNull())
            .groupBy("address", hour.alias("hour"))
            .agg(F.min("block_timestamp").alias("first_leg"), F.max("block_timestamp").alias("last_leg"),
                 F.count(F.lit(1)).alias("legs"), amount(F.col("direction") == IN).alias("received"),
                 amount(F.col("direction") != IN).alias("sent")))


def combined_hours() -> list[Column]:
    """Aggregates that make one row of :func:`busy_hours` out of those of parts of its legs."""
    return [F.min("first_leg").alias("first_leg"), F.max("last_leg").alias("last_leg"), F.sum("legs").alias("legs"),
            wei_sum("received").alias("received"), wei_sum("sent").alias("sent")]


def sessions_of(hours: DataFrame, quiet_hours: int = QUIET_HOURS) -> DataFrame:
    """Sessions from the rows of :func:`busy_hours`, which may be up to ``quiet_hours`` wide."""
    order = Window.partitionBy("address").orderBy("hour")
    pause = F.unix_micros("first_leg") - F.unix_micros(F.lag("last_leg").over(order))
    starts = F.when(pause <= quiet_hours * 3_600_000_000, 0).otherwise(1)
    return (hours.withColumn("starts", starts).withColumn("session", F.sum("starts").over(order))
            .groupBy("address", "session")
            .agg(F.min("first_leg").alias("session_start"), F.max("last_leg").alias("session_end"),
                 F.sum("legs").alias("legs"), wei_sum("received").alias("received"), wei_sum("sent").alias("sent"))
            .drop("session"))


def address_sessions(legs: DataFrame, quiet_hours: int = QUIET_HOURS) -> DataFrame:
    """Bursts of trading per address; a pause of more than ``quiet_hours`` ends one."""
    return sessions_of(busy_hours(legs, max(1, quiet_hours)), quiet_hours)


def first_digit_test(tx: DataFrame) -> DataFrame:
    """How far the first digits of an address's payments are from Benford's law.

    Amounts of honest trade start with a 1 far more often than with a 9; invented ones
    seldom do. Addresses with too few payments for the test have no row.
    """
    digit = F.substring(F.col("value").cast("string"), 1, 1)
    found = (tx.where(is_transfer(positive=True)).groupBy(F.col("from_address").alias("address"))
             .agg(F.count(F.lit(1)).alias("transfers"),
                  *(F.count_if(digit == str(d)).alias(f"digit_{d}") for d in BENFORD))
             .where(F.col("transfers") >= ENOUGH_TRANSFERS))
    parts = [F.pow(F.col(f"digit_{d}") - F.col("transfers") * share, F.lit(2)) / (F.col("transfers") * share)
             for d, share in BENFORD.items()]
    return (found.withColumn("chi_square", sum(parts[1:], parts[0]))
            .select("address", "transfers", "chi_square", (F.col("chi_square") > UNLIKELY).alias("suspicious")))


def address_importance(tx: DataFrame, passed_on: float = 0.85, error: float = 1e-3) -> DataFrame:
    """How central each address is to the flow of value; adds up to 1 over all addresses.

    Every address starts with the same importance and gives the share ``passed_on`` of it to
    those it pays, in proportion to the amounts. What it got from others it passes on too.
    An address keeps what it got until that is enough to change a value by ``error``, so
    rounds follow ever fewer payments. Addresses that pay nobody give to all alike; that is
    the same as scaling the result, so no round needs a sum over all addresses.

    Addresses are numbered, and the payments are dealt out by payer once and kept on the
    executors' disks, so a round moves only what addresses have to give and what they get.
    """
    payments = tx.where(is_transfer(positive=True) & (F.col("from_address") != F.col("to_address")))
    pairs = saved(payments.groupBy("from_address", "to_address").agg(wei_sum("value").cast("double").alias("paid")), "importance")
    ids = saved(pairs.select(F.explode(F.array("from_address", "to_address")).alias("address")).distinct()
                .withColumn("id", F.monotonically_increasing_id()), "importance")
    number = lambda end: ids.select(F.col("address").alias(f"{end}_address"), F.col("id").alias(end))
    numbered = saved(pairs.join(number("from"), "from_address").select("from", "to_address", "paid")
                     .join(number("to"), "to_address").select("from", "to", "paid"), "importance")
    forget(pairs)
    total = numbered.groupBy("from").agg(F.sum("paid").alias("total"))
    parts = 1 + numbered.count() // PART_PAYMENTS
    links = (numbered.join(total, "from").select("from", "to", (F.col("paid") / F.col("total") * passed_on).alias("share"))
             .repartition(parts, "from").persist(StorageLevel.DISK_ONLY))
    one, none = F.lit(1.0), F.lit(0.0)
    ranks = saved(ids.select("id", one.alias("importance"), one.alias("kept")), "importance")
    enough = F.col("kept") > F.col("importance") * (error * (1 - passed_on) / 10)
    while not (giving := ranks.where(enough).select(F.col("id").alias("from"), "kept")).isEmpty():
        got = links.join(giving, "from").groupBy(F.col("to").alias("id")).agg(F.sum(F.col("share") * F.col("kept")).alias("got"))
        latest = saved(ranks.join(got, "id", "left").select(
            "id", (F.col("importance") + F.coalesce("got", none)).alias("importance"),
            (F.when(enough, none).otherwise(F.col("kept")) + F.coalesce("got", none)).alias("kept")), "importance")
        forget(ranks)
        ranks = latest
    links.unpersist()
    forget(numbered)
    whole = ranks.agg(F.sum("importance")).first()[0]
    return ranks.join(ids, "id").select("address", (F.col("importance") / F.lit(whole)).alias("importance"))
