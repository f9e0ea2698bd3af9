"""Addresses that behave like known scam addresses, though nobody has reported them.

An address is described by a few habits, such as how often it is paid and how much of it it
passes on. Each habit is put into a bucket, and buckets in which listed addresses are more
common than others speak for a scam (a naive Bayes classifier).

What is known about an address never counts towards its own score: it is taken out of the
bucket counts that judge it. So a scam that is already listed scores as it would have if it
were not, which shows how well the score finds scams. All counts are whole numbers, so the
scores are the same on every run.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import wei_sum
from ledgerlens.operators.common import bounded_broadcast
from ledgerlens.session import saved

SECONDS_PER_DAY = 86400
#: Bucket of a habit that an address gives no sign of.
NONE = -1


def _magnitude(x: Column, steps: int = 1) -> Column:
    """A bucket for each doubling of ``x``, or for a part of it with more ``steps``."""
    return F.when(x > 0, F.floor(F.log2(x.cast("double")) * steps)).otherwise(NONE)


def _share(part: Column, whole: Column) -> Column:
    """A bucket for each tenth of ``whole``; all of it and more share the last."""
    return F.when(whole > 0, F.floor(F.least(10 * part.cast("double") / whole.cast("double"), F.lit(10.0)))).otherwise(NONE)


def habits(tx: DataFrame) -> DataFrame:
    """``address, habits`` for each address that a transaction names as its recipient.

    Sums per address come from one pass over the ledger, combined before they are shuffled.
    """
    def side(address: str, paid: bool) -> Column:
        return F.struct(F.col(address).alias("address"), F.lit(paid).alias("paid"))

    sides = tx.select("value", "gas", F.unix_seconds("block_timestamp").alias("at"), F.explode(
        F.array(side("to_address", True), side("from_address", False))).alias("s")).select("value", "gas", "at", "s.*")
    paid = F.col("paid")
    sums = sides.where(F.col("address") != "").groupBy("address").agg(
        F.count_if(paid).alias("received"), F.count_if(~paid).alias("sent"),
        F.count_if(paid & (F.col("value") > 0)).alias("payments"),
        wei_sum(F.when(paid, F.col("value"))).alias("income"), wei_sum(F.when(~paid, F.col("value"))).alias("spent"),
        F.sum(F.when(paid, F.col("gas").cast("decimal(38,0)"))).alias("gas"),
        (F.max(F.when(paid, F.col("at"))) - F.min(F.when(paid, F.col("at")))).alias("seconds"))
    c = F.col
    found = [_magnitude(c("received")), _magnitude(c("sent")), _share(c("payments"), c("received")),
             _magnitude(c("income").cast("double") / F.greatest(c("payments"), F.lit(1))),
             _share(c("spent"), c("income")), _magnitude(c("gas").cast("double") / F.greatest(c("received"), F.lit(1)), 4),
             _magnitude(c("seconds") / SECONDS_PER_DAY)]
    return sums.where("received > 0").select("address", F.array(*(f.cast("int") for f in found)).alias("habits"))


def _evidence(counts: dict[int, tuple[int, int]], bucket: int, listed: bool) -> float:
    """How much a bucket speaks for a scam, judged by all addresses but one in it."""
    scams, others = counts[bucket]
    all_scams, all_others = (sum(c) for c in zip(*counts.values()))
    mine, theirs = int(listed), int(not listed)
    return (math.log((scams - mine + 1) / (all_scams - mine + len(counts)))
            - math.log((others - theirs + 1) / (all_others - theirs + len(counts))))


def suspected_scam_addresses(tx: DataFrame, owners: DataFrame) -> DataFrame:
    """``address, listed, score`` for each address ever paid or called.

    ``owners`` has the known scam addresses. ``score`` runs from 0 to 1; above a half, the
    address behaves more like those than like all others. Only the counts per bucket, a few
    hundred numbers, reach the driver.
    """
    known = bounded_broadcast(owners.select("address", F.lit(True).alias("known")))
    found = saved(habits(tx).join(known, "address", "left").select(
        "address", F.coalesce("known", F.lit(False)).alias("listed"), "habits"), "habits")
    counts: dict[int, dict[int, tuple[int, int]]] = {}
    for habit, bucket, scams, others in (found.select("listed", F.posexplode("habits").alias("habit", "bucket")).groupBy("habit", "bucket")
                                         .agg(F.count_if("listed"), F.count_if(~F.col("listed"))).collect()):
        counts.setdefault(habit, {})[bucket] = scams, others

    def evidence(habit: int, listed: bool) -> Column:
        of = counts[habit]
        pairs = [F.lit(v) for b in sorted(of) if of[b][not listed] for v in (b, _evidence(of, b, listed))]
        return F.create_map(*pairs)[F.col("habits")[habit]] if pairs else F.lit(0.0)
    total = sum((F.when(F.col("listed"), evidence(h, True)).otherwise(evidence(h, False)) for h in sorted(counts)), F.lit(0.0))
    return found.select("address", "listed", (1 / (1 + F.exp(-total))).alias("score"))
