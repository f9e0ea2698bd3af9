"""Groups of addresses that can pay each other in a circle.

These are the strongly connected components of the graph of payments. Addresses that only
pay or are only paid lie on no circle and are trimmed first. In what is left, every address
learns the smallest number among those that can pay it, over any number of steps, and
among those that it can pay. Where both are the same, the address lies on a circle with
that one. All others can only share a circle with addresses that learned the same two
numbers, so other payments are dropped, and what remains is searched again.

Addresses are numbered at random, so each search cuts what remains into ever smaller
pieces. Every round is written to the shared checkpoint folder and the one before it
deleted, so a lost executor costs one round and storage does not grow.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import is_transfer, packed, unpacked, utc_month, wei_sum
from ledgerlens.operators.common import bounded_broadcast
from ledgerlens.session import forget, saved

#: Trimming goes on while a round drops at least this share of the payments.
WORTH_TRIMMING = 0.05


def _trimmed(links: DataFrame) -> DataFrame:
    """``links`` without most of those whose ends lie on no circle."""
    left = links.count()
    while left:
        payers, paid = links.select(F.col("src").alias("dst")).distinct(), links.select(F.col("dst").alias("src")).distinct()
        fewer = saved(links.join(payers, "dst", "left_semi").join(paid, "src", "left_semi").select("src", "dst"), "cycles")
        forget(links)
        links, before, left = fewer, left, fewer.count()
        if before - left <= WORTH_TRIMMING * before:
            break
    return links


def _smallest_reaching(links: DataFrame) -> DataFrame:
    """Per node, the smallest that leads to it (``up``) and that it leads to (``down``)."""
    ends = links.select("src").union(links.select("dst")).distinct()
    known = saved(ends.select(F.col("src").alias("node"), F.col("src").alias("up"), F.col("src").alias("down")), "cycles")
    while True:
        none = F.lit(None).cast("long")
        of = lambda end: (F.col(end) == F.col("node"))
        heard = (links.join(known, of("src")).select(F.col("dst").alias("node"), "up", none.alias("down"))
                 .unionByName(links.join(known, of("dst")).select(F.col("src").alias("node"), none.alias("up"), "down"))
                 .groupBy("node").agg(F.min("up").alias("new_up"), F.min("down").alias("new_down")))
        # What leads to a node that leads here leads here too: this jump saves most rounds.
        jumps = known.select(F.col("node").alias("over"), F.col("up").alias("far_up"), F.col("down").alias("far_down"))
        nearer = saved(known.join(heard, "node", "left").select(
            "node", F.least("up", "new_up").alias("new_up"), F.least("down", "new_down").alias("new_down"),
            "up", "down"), "cycles")
        jumped = (nearer.join(jumps.select("over", "far_up"), F.col("new_up") == F.col("over")).drop("over")
                  .join(jumps.select("over", "far_down"), F.col("new_down") == F.col("over")))
        latest = saved(jumped.select(
            "node", F.least("new_up", "far_up").alias("up"), F.least("new_down", "far_down").alias("down"),
            ((F.least("new_up", "far_up") < F.col("up")) | (F.least("new_down", "far_down") < F.col("down"))).alias("moved")), "cycles")
        forget(known, nearer)
        known = latest
        if known.where("moved").isEmpty():
            return known


def numbered(addresses: DataFrame) -> tuple[DataFrame, Callable[[str], Column]]:
    """Every distinct ``address`` with its ``number``, and the function that gives the number of a column.

    Numbers are hashes, so they need no join. Should two addresses share one, other hashes are taken.
    """
    book = saved(addresses.select(packed("address").alias("short")).distinct(), "numbers")
    for seed in count():
        number = lambda column: F.xxhash64(F.lit(seed), packed(column))
        listed = book.select(unpacked("short").alias("address"), F.xxhash64(F.lit(seed), "short").alias("number"))
        if listed.groupBy("number").count().where("count > 1").isEmpty():
            return listed, number


def strong_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` of every node that shares a circle with another one.

    ``edges`` has ``src`` and ``dst`` of one type; loops and repeats change nothing. Two
    nodes have the same ``component``, a number without further meaning, exactly when each
    leads to the other.
    """
    return components_of_pairs(saved(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct(), "cycles"))


def components_of_pairs(pairs: DataFrame) -> DataFrame:
    """:func:`strong_components` of saved ``pairs`` without loops or repeats, whose files it deletes."""
    ids = saved(pairs.select(F.col("src").alias("id")).intersect(pairs.select("dst"))
                .withColumn("node", F.monotonically_increasing_id()), "cycles")
    number = lambda end: ids.select(F.col("id").alias(end), F.col("node").alias(f"{end}_node"))
    links = _trimmed(saved(pairs.join(number("src"), "src").join(number("dst"), "dst")
                           .select(F.col("src_node").alias("src"), F.col("dst_node").alias("dst")), "cycles"))
    forget(pairs)
    found = ids.select("node", F.col("node").alias("component")).limit(0)
    while not links.isEmpty():
        known = _smallest_reaching(links)
        found = found.unionByName(known.where("up = down").select("node", F.col("up").alias("component")))
        open_ends = known.where("up <> down").select("node", F.struct("up", "down").alias("kin"))
        end = lambda name: open_ends.select(F.col("node").alias(name), F.col("kin").alias(f"{name}_kin"))
        rest = saved(links.join(end("src"), "src").join(end("dst"), "dst").where("src_kin = dst_kin").select("src", "dst"), "cycles")
        forget(links)
        links = _trimmed(rest)
    shared = found.groupBy("component").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("component")
    return found.join(shared, "component", "left_semi").join(ids, "node").select("id", "component")


def _payments(tx: DataFrame) -> DataFrame:
    """Positive transfers between different addresses."""
    return tx.where(is_transfer(positive=True) & (F.col("from_address") != F.col("to_address")))


def transfer_cycle_groups(tx: DataFrame) -> DataFrame:
    """Addresses that can pay each other in a circle: ``address, group_address, size``."""
    groups = saved(strong_components(_payments(tx).select(
        F.col("from_address").alias("src"), F.col("to_address").alias("dst"))), "cycles")
    heads = groups.groupBy("component").agg(F.min("id").alias("group_address"), F.count(F.lit(1)).alias("size"))
    return groups.join(heads, "component").select(F.col("id").alias("address"), "group_address", "size")


def net_zero_trade_groups(tx: DataFrame, tolerance_pct: int = 5) -> DataFrame:
    """Groups whose trades within a month leave every member about where it began.

    Groups are sets of addresses that can pay each other in a circle over pairs with at
    least 1, 2, 4, ... transfers. Per group and month, the latest transfers are dropped
    until every member received within ``tolerance_pct`` of what it sent. Returns
    ``month, address`` (the smallest member), ``size, members, transfers, volume``.

    Only months in which every member paid and was paid can qualify. They are found on one
    row per pair and month, before any amounts are looked at.
    """
    sent = _payments(tx).where(F.col("block_timestamp").isNotNull())
    book, number = numbered(sent.select(F.explode(F.array("from_address", "to_address")).alias("address")))
    sent = sent.select(number("from_address").alias("payer"), number("to_address").alias("payee"), "value",
                       "block_timestamp", utc_month("block_timestamp").alias("month"))
    pairs = saved(sent.groupBy("payer", "payee", "month").agg(F.count(F.lit(1)).alias("n")), "trades")
    # Of each pair, one link for every power of two that its transfers reach.
    node = lambda end: F.struct(F.col("level"), F.col(end).alias("member"))
    links = pairs.groupBy("payer", "payee").agg(F.sum("n").alias("n")).select(
        "payer", "payee", F.explode(F.sequence(F.lit(0), F.floor(F.log2("n")).cast("int"))).alias("level"))
    found = saved(components_of_pairs(saved(links.select(node("payer").alias("src"), node("payee").alias("dst")), "trades")), "trades")
    groups = found.groupBy("component").agg(F.min("id.member").alias("first"), F.count(F.lit(1)).alias("size"))
    # Groups of several levels are nested, so the smallest number and the size tell them apart.
    groups = groups.groupBy("first", "size").agg(F.min("component").alias("component")).drop("first")
    members = found.select("component", F.col("id.member").alias("member")).join(groups, "component")

    # Few groups have a month in which every member paid and was paid by anyone at all.
    sides = F.explode(F.array(F.struct(F.col("payer").alias("member"), F.lit(1).alias("paid"), F.lit(0).alias("got")),
                              F.struct(F.col("payee").alias("member"), F.lit(0).alias("paid"), F.lit(1).alias("got"))))
    active = (pairs.select("month", sides.alias("side")).groupBy("side.member", "month")
              .agg(F.max("side.paid").alias("paid"), F.max("side.got").alias("got")).where("paid + got = 2"))
    likely = saved(members.join(active, "member").groupBy("component", "size", "month").agg(F.count(F.lit(1)).alias("active"))
                   .where("active = size").select("component").distinct(), "trades")
    members = saved(members.join(likely, "component", "left_semi"), "trades")

    def within(rows: DataFrame, members: DataFrame) -> DataFrame:
        """``rows`` whose payer and payee are members of one component."""
        payer = bounded_broadcast(members.withColumnRenamed("member", "payer"))
        payee = bounded_broadcast(members.select(F.col("component").alias("of"), F.col("member").alias("payee")).distinct())
        return rows.join(payer, "payer").join(payee, "payee").where("component = of").drop("of")

    ends = within(pairs, members).select("component", "size", "month", F.explode(F.array(
        F.struct(F.lit(True).alias("paid"), F.col("payer").alias("member")),
        F.struct(F.lit(False).alias("paid"), F.col("payee").alias("member")))).alias("end")).distinct()
    busy = saved(ends.groupBy("component", "size", "month").agg(F.count(F.lit(1)).alias("ends"))
                 .where(F.col("ends") == 2 * F.col("size")).drop("ends"), "trades")

    times = ["component", "month", "block_timestamp"]
    in_month = saved(members.join(busy.withColumnRenamed("month", "of_month"), ["component", "size"]), "trades")
    trades = saved(within(sent, in_month).where("month = of_month")
                   .select("size", *times, "payer", "payee", "value"), "trades")
    zero = F.lit(0).cast("decimal(38,0)")
    moved = (trades.select("size", *times, F.explode(F.array(
        F.struct(F.col("payer").alias("member"), F.col("value").alias("out"), zero.alias("in")),
        F.struct(F.col("payee").alias("member"), zero.alias("out"), F.col("value").alias("in")))).alias("leg"))
        .groupBy("size", *times, "leg.member").agg(wei_sum("leg.out").alias("out"), wei_sum("leg.in").alias("in")))
    so_far = Window.partitionBy("component", "month", "member").orderBy("block_timestamp")
    total_out, total_in = F.sum("out").over(so_far), F.sum("in").over(so_far) * F.lit(100)
    even = ((total_out * F.lit(100 - tolerance_pct) < total_in) & (total_in < total_out * F.lit(100 + tolerance_pct))).cast("int")
    turns = moved.withColumn("even", even).withColumn("turn", F.col("even") - F.coalesce(F.lag("even").over(so_far), F.lit(0)))
    in_time = Window.partitionBy("component", "month").orderBy("block_timestamp")
    ends_even = (turns.groupBy("size", *times).agg(F.sum("turn").alias("turn"))
                 .withColumn("even", F.sum("turn").over(in_time)).where(F.col("even") == F.col("size"))
                 .groupBy("component", "month").agg(F.max("block_timestamp").alias("until")))
    kept = (trades.join(ends_even, ["component", "month"]).where("block_timestamp <= until")
            .groupBy("component", "month").agg(F.count(F.lit(1)).alias("transfers"), wei_sum("value").alias("volume")))
    shown = saved(members.join(kept.select("component").distinct(), "component", "left_semi"), "trades")
    listed = (book.join(bounded_broadcast(shown), F.col("number") == F.col("member")).groupBy("component", "size")
              .agg(F.min("address").alias("address"), F.sort_array(F.collect_list("address")).alias("members")))
    return kept.join(listed, "component").select("month", "address", "size", "members", "transfers", "volume")
