"""Wash-trading screens: round trips of value through an address.

Every positive transfer gives two legs: ``in`` for the recipient and ``out`` for
the sender. An address that keeps alternating between receiving and sending,
with near-equal totals each way, is a wash-trading suspect.

Round-trip cycles are counted over each address's legs in time order (block
time, then block number, then ``in`` before ``out``). Write the sequence as I
and O, drop the last letter and count the non-overlapping matches of ``I+O`` or
``O+I`` from the left: a cycle closes once both directions have been seen since
the previous close, and the final leg never closes one.

Counting is a prefix scan, and a plain window over each address would put an
exchange that takes a tenth of all legs into a single task. The scan is
therefore split into time chunks per address, and legs that share an address,
block and direction are collapsed into counted groups. Each (address,
chunk) is summed up independently into a handful of numbers; a second, much
smaller window over those summaries stitches the chunks together. The result
is exact for any chunk width; the width only moves work between the two steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import is_transfer, packed, unpacked, utc_month, wei_sum
from ledgerlens.operators.common import bounded_broadcast
from ledgerlens.operators.topk import top_k
from ledgerlens.session import saved

IN, OUT = "in", "out"

#: Default width of a time chunk in the cycle scan: one hour.
CHUNK_SECONDS = 3600


def ledger_legs(tx: DataFrame) -> DataFrame:
    """An ``in`` leg for the recipient and an ``out`` leg for the sender of each
    positive transfer, from one scan (a self-transfer gives both legs)."""
    legs = F.array(
        F.struct(F.col("to_address").alias("address"), F.lit(IN).alias("direction"),
                 "value", "block_timestamp", "block_number"),
        F.struct(F.col("from_address").alias("address"), F.lit(OUT).alias("direction"),
                 "value", "block_timestamp", "block_number"))
    return tx.where(is_transfer(positive=True)).select(F.inline(legs))


def address_flow_totals(legs: DataFrame) -> DataFrame:
    """Exact inflow and outflow per address; a missing side is 0."""
    zero = F.lit(0).cast("decimal(38,0)")
    return legs.groupBy("address").agg(
        F.sum(F.when(F.col("direction") == IN, F.col("value")).otherwise(zero)).alias("total_in"),
        F.sum(F.when(F.col("direction") == OUT, F.col("value")).otherwise(zero)).alias("total_out"))


def chunk_summaries(legs: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Scan each (address, chunk) on its own and summarise it.

    Legs of one address in the same block and direction are interchangeable
    in the order, so they are first collapsed into one group with a count
    ``c``. However many copies or transfers a busy address has, a chunk then
    holds at most two groups per block, which bounds every window partition.
    Legs are shuffled once, by address and chunk, which serves every step.

    Within a chunk, a leg is a local anchor when it repeats the direction of
    the leg before it: the second and later legs of a group, and the first
    one when the group before had the same direction. A leg closes a cycle
    when its distance to the latest anchor is odd, which can only happen to
    the first leg of a group that changes direction. Legs before the first
    local anchor depend on the chunks before and are resolved when chunks
    are stitched. Legs without a block time form a chunk of their own
    (``chunk`` NULL) that only contributes to the flows.
    """
    d = F.when(F.col("direction") == IN, 0).otherwise(1)
    rows = (legs.where(F.col("address").isNotNull())
            .select(packed("address").alias("address"), "block_timestamp", "block_number", "value",
                    d.alias("d"), leg_chunk(chunk_seconds).alias("chunk"))
            .repartition("address", "chunk"))
    groups = (rows.groupBy("address", "chunk", "block_timestamp", "block_number", "d")
              .agg(F.count(F.lit(1)).alias("c"), F.sum("value").alias("v")))
    w = Window.partitionBy("address", "chunk").orderBy("block_timestamp", "block_number", "d")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    c = F.col("c")
    g = (groups
         .withColumn("start", F.coalesce(F.sum("c").over(before), F.lit(0)) + 1)
         .withColumn("first_anchor", F.coalesce(F.lag("d").over(w) == F.col("d"), F.lit(False))))
    start, first_anchor = F.col("start"), F.col("first_anchor")
    g = g.withColumn("group_anchor", F.when(c >= 2, start + c - 1).when(first_anchor, start))
    g = g.withColumn("prev_anchor", F.max("group_anchor").over(before))
    closes = (~first_anchor & F.col("prev_anchor").isNotNull()
              & ((start - F.col("prev_anchor")) % 2 == 1))
    g = g.withColumn("closes", closes)
    zero = F.lit(0).cast("decimal(38,0)")
    summaries = g.groupBy("address", "chunk").agg(
        F.sum("c").alias("m"),
        F.min_by("d", "start").alias("first_d"),
        F.max_by("d", "start").alias("last_d"),
        F.min(F.when(first_anchor, start).when(c >= 2, start + 1)).cast("int").alias("f"),
        F.max("group_anchor").cast("int").alias("last_local_anchor"),
        F.sum(F.col("closes").cast("long")).alias("closes_after"),
        F.max_by(F.when(c >= 2, F.lit(False)).otherwise(F.col("closes")), "start").alias("last_closes"),
        F.sum(F.when(F.col("d") == 0, F.col("v")).otherwise(zero)).alias("in_value"),
        F.sum(F.when(F.col("d") == 1, F.col("v")).otherwise(zero)).alias("out_value"))
    return summaries.withColumn("address", unpacked("address"))


def leg_chunk(chunk_seconds: int = CHUNK_SECONDS):
    """The time chunk of a leg (NULL without a block time)."""
    return F.floor(F.unix_seconds("block_timestamp") / F.lit(chunk_seconds))


def round_trip_summary(legs: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Per address: cycles, exact inflow and outflow, and the number of timed legs.

    Cycles and flows come from the same chunk summaries, so a screen that
    needs both reads and shuffles the legs once.
    """
    return stitch_chunks(chunk_summaries(legs, chunk_seconds))


def stitch_chunks(s: DataFrame) -> DataFrame:
    """Per-address results from the chunk summaries of all its chunks."""
    timed = F.col("chunk").isNotNull()
    w = Window.partitionBy("address").orderBy(F.col("chunk").asc_nulls_last())
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("address")
    s = (s.withColumn("address", packed("address")).withColumn("offset", F.coalesce(F.sum("m").over(before), F.lit(0)))
         .withColumn("prev_d", F.lag("last_d").over(w))
         .withColumn("total", F.sum(F.when(timed, F.col("m"))).over(whole)))
    # The chunk's first leg is an anchor when it opens the sequence or repeats
    # the direction the previous chunk ended with.
    s = s.withColumn("a_first", F.col("prev_d").isNull() | (F.col("first_d") == F.col("prev_d")))
    own_anchor = (F.when(F.col("last_local_anchor").isNotNull(),
                         F.col("offset") + F.col("last_local_anchor"))
                  .when(F.col("a_first"), F.col("offset") + 1))
    s = s.withColumn("own_anchor", own_anchor)
    s = s.withColumn("carried", F.max("own_anchor").over(before))
    # Legs 1 .. f-1 of a chunk alternate. Measured from an anchor on the
    # chunk's first leg, the even ones close; measured from a carried anchor,
    # parity p = (offset - carried) mod 2 decides which ones do.
    head = F.coalesce(F.col("f"), F.col("m") + 1) - 1
    parity = (F.col("offset") - F.col("carried")) % 2
    even_close = F.col("a_first") | (parity == 1)
    head_closes = F.when(even_close, F.floor(head / 2)).otherwise(F.floor((head + 1) / 2))
    last_leg_closes = (F.when(F.col("f").isNotNull(), F.col("last_closes"))
                       .when(even_close, F.col("m") % 2 == 0)
                       .otherwise(F.col("m") % 2 == 1))
    is_last_chunk = F.col("offset") + F.col("m") == F.col("total")
    drop_last = F.when(is_last_chunk & last_leg_closes, 1).otherwise(0)
    cycles = F.when(timed, head_closes + F.col("closes_after") - drop_last).otherwise(0)
    return (s.select("address", cycles.cast("long").alias("cycles"), "in_value", "out_value",
                     F.when(timed, F.col("m")).otherwise(0).alias("timed_legs"))
            .groupBy("address").agg(F.sum("cycles").alias("cycles"),
                                    F.sum("in_value").alias("total_in"),
                                    F.sum("out_value").alias("total_out"),
                                    F.sum("timed_legs").alias("timed_legs"))
            .withColumn("address", unpacked("address")))


def round_trip_counts(legs: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Round-trip cycles per address with a timed leg (see module doc)."""
    return (round_trip_summary(legs, chunk_seconds).where(F.col("timed_legs") > 0)
            .select("address", "cycles"))


def possible_suspects(legs: DataFrame, min_cycles: int, tolerance_pct: int) -> DataFrame:
    """Every address that can pass the tests of :func:`wash_trade_suspects`, judged by its totals alone.

    A round trip takes a leg each way, so there are at least ``min_cycles`` of both. Flows are
    added up in doubles and may differ by one per cent more than allowed, so rounding rules out nobody.
    """
    inbound, amount = F.col("direction") == IN, F.col("value").cast("double")
    totals = (legs.where(F.col("address").isNotNull()).groupBy("address")
              .agg(F.count_if(inbound).alias("ins"), F.count_if(~inbound).alias("outs"),
                   F.sum(F.when(inbound, amount).otherwise(0.0)).alias("received"),
                   F.sum(F.when(inbound, 0.0).otherwise(amount)).alias("sent")))
    near = F.abs(F.col("received") - F.col("sent")) * 100 <= F.col("sent") * (tolerance_pct + 1)
    return totals.where((F.least("ins", "outs") >= min_cycles) & near).select("address")


def wash_trade_suspects(tx: DataFrame, min_cycles: int = 11, tolerance_pct: int = 5,
                        chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Addresses with at least ``min_cycles`` round trips and near-equal flows.

    The balance test is ``(100 - t) * out < 100 * in < (100 + t) * out`` in exact
    decimals, both bounds strict and relative to the outflow.

    Totals combine before they are shuffled and rule out most addresses, so only the legs
    of the others are put in order. The others are saved first, so that Spark knows their
    size when it plans the join.
    """
    legs = ledger_legs(tx)
    possible = saved(possible_suspects(legs, min_cycles, tolerance_pct), "wash-possible")
    summary = round_trip_summary(legs.join(possible, "address", "left_semi"), chunk_seconds)
    scaled_in = F.col("total_in") * F.lit(100)
    balanced = ((F.col("total_out") * F.lit(100 - tolerance_pct) < scaled_in)
                & (scaled_in < F.col("total_out") * F.lit(100 + tolerance_pct)))
    return (summary.where((F.col("timed_legs") > 0) & (F.col("cycles") >= min_cycles) & balanced)
            .select("address", "cycles", "total_in", "total_out"))


def top_wash_traders(tx: DataFrame, k: int = 10) -> DataFrame:
    """The k suspects with the most round-trip cycles."""
    return top_k(wash_trade_suspects(tx), "cycles", ["address"], k)


def wash_trade_volume(tx: DataFrame, k: int = 10) -> DataFrame:
    """The k suspects that moved the most Wei (inflow plus outflow)."""
    suspects = wash_trade_suspects(tx).withColumn(
        "volume", F.col("total_in") + F.col("total_out"))
    return top_k(suspects, "volume", ["address"], k, columns=["address", "cycles", "volume"])


def address_monthly_balance(tx: DataFrame) -> DataFrame:
    """Wei received, sent and the running net balance per address and UTC month.

    Built from the legs of positive transfers with a block time (fees are not
    included). Legs are summed per (address, month) first, combined map-side,
    so the running-balance window holds one row per active month of an
    address, however busy it is.
    """
    zero = F.lit(0).cast("decimal(38,0)")
    monthly = (ledger_legs(tx).where(F.col("block_timestamp").isNotNull())
               .groupBy("address", utc_month("block_timestamp").alias("month"))
               .agg(F.sum(F.when(F.col("direction") == IN, F.col("value")).otherwise(zero)).alias("received"),
                    F.sum(F.when(F.col("direction") == OUT, F.col("value")).otherwise(zero)).alias("sent")))
    w = (Window.partitionBy("address").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    net = (F.col("received") - F.col("sent")).cast("decimal(38,0)")
    return monthly.select("address", "month", "received", "sent", net.alias("net"),
                          F.sum(net).over(w).cast("decimal(38,0)").alias("balance"))


def wash_trade_certainty(tx: DataFrame, suspects: DataFrame) -> DataFrame:
    """How much of each suspect's volume flowed back between the same two parties.

    Per counterparty, the smaller of what went out and what came in is matched. ``certainty``
    is the matched share of the volume, 1 only where every counterparty got back exactly what
    it paid. Legs are cut down to the suspects' before they are summed per counterparty.
    """
    one_way = lambda own, other, received, sent: F.struct(
        F.col(own).alias("address"), F.col(other).alias("counterparty"),
        received.cast("decimal(38,0)").alias("received"), sent.cast("decimal(38,0)").alias("sent"))
    legs = tx.where(is_transfer(positive=True)).select(F.inline(F.array(
        one_way("to_address", "from_address", F.col("value"), F.lit(0)),
        one_way("from_address", "to_address", F.lit(0), F.col("value")))))
    chosen = bounded_broadcast(saved(suspects.select("address"), "wash-suspects"))
    flows = (legs.join(chosen, "address", "left_semi").groupBy("address", "counterparty")
             .agg(wei_sum("received").alias("received"), wei_sum("sent").alias("sent")))
    totals = flows.groupBy("address").agg(
        F.count(F.lit(1)).alias("counterparties"),
        (wei_sum("received") + wei_sum("sent")).cast("decimal(38,0)").alias("volume"),
        (wei_sum(F.least("received", "sent")) * 2).cast("decimal(38,0)").alias("matched"))
    share = F.col("matched").cast("double") / F.col("volume").cast("double")
    below_one = F.lit(1 - 2.0 ** -53)
    return totals.withColumn("certainty", F.when(F.col("matched") == F.col("volume"), 1.0)
                             .otherwise(F.least(share, below_one)))
