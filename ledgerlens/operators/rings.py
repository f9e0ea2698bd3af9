"""Rings of near-equal payments, searched window by window.

A link is a payment pair in one window of totals: ``lower`` (the window), ``a`` (payer), ``b``
(payee), ``v`` (total) and ``first``, true if a ring that belongs to this window may have the
pair as its lightest. Few pairs can lie on a ring at all. Spark finds those and deals their
windows out; each task then searches windows that fit it easily, from both ends of a pair.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.common import bounded_broadcast
from ledgerlens.session import forget, saved

RING = "from_address string, to_address string, total_value decimal(38,0), cycle_length int, addresses array<string>"

#: Links in a window from which one task searches; larger windows are shared by several tasks.
STARTS_AT_ONCE = 20_000

#: About as many links go to one task if windows are small.
LINKS_PER_TASK = 5_000


def passing(links: DataFrame) -> DataFrame:
    """``links`` whose payer is also paid, and whose payee also pays, within their window."""
    # Should two places share a hash, a link too many is kept, which changes no ring.
    place = lambda end: F.xxhash64("lower", end)
    side = lambda end, bit: F.struct(place(end).alias("place"), F.lit(bit).alias("side"))
    through = saved(links.select(F.inline(F.array(side("a", 1), side("b", 2))))
                    .groupBy("place").agg(F.bit_or("side").alias("sides")).where("sides = 3").select("place"), "rings")
    known = bounded_broadcast(through)
    kept = saved(links.join(known, place("a") == F.col("place"), "left_semi")
                 .join(known, place("b") == F.col("place"), "left_semi"), "rings")
    forget(through)
    return kept


def _way_back(start: int, until: int, payers: list, payees: list, paying: dict, paid: dict) -> list | None:
    """The shortest ring from link ``start`` over later links before ``until``, or None.

    The search goes on from whichever end has fewer links to follow next, so a busy
    address is only looked through if there is no shorter way round it.
    """
    home, first = payers[start], payees[start]
    ahead, behind = {first: None}, {home: None}
    tips, tails = [first], [home]
    tip_links, tail_links = len(paying[first]), len(paid[home])
    while tips and tails:
        onward = tip_links <= tail_links
        edge, seen, other, links, ends = ((tips, ahead, behind, paying, payees) if onward
                                          else (tails, behind, ahead, paid, payers))
        straight = (first, home) if onward else (home, first)
        reached = []
        for address in edge:
            at = links[address]
            low = bisect_right(at, start)
            for link in at[low:bisect_left(at, until, low)]:
                to = ends[link]
                if to in seen or (address, to) == straight:
                    continue
                seen[to] = address
                if to in other:
                    ring, step = [], to
                    while step is not None:
                        ring.append(step)
                        step = ahead[step]
                    ring, step = [home, *reversed(ring)], behind[to]
                    while step is not None:
                        ring.append(step)
                        step = behind[step]
                    return ring[:-1]
                reached.append(to)
        to_follow = sum(len(links[address]) for address in reached)
        if onward:
            tips, tip_links = reached, to_follow
        else:
            tails, tail_links = reached, to_follow
    return None


def rings_in_windows(links: DataFrame, sizes: DataFrame, tolerance_pct: int) -> DataFrame:
    """The shortest ring of every pair that is the lightest of one, in the windows of ``sizes``.

    ``sizes`` has the number of links (``size``) of each window (``lower``).
    """
    def search(window: pa.Table) -> pa.Table:
        part, parts = window["part"][0].as_py(), window["parts"][0].as_py()
        rows = sorted(zip(map(int, window["v"].to_pylist()), *(window[c].to_pylist() for c in ("a", "b", "first", "v"))))
        totals, payers, payees, firsts, values = zip(*rows)
        paying, paid = defaultdict(list), defaultdict(list)
        for link, (payer, payee) in enumerate(zip(payers, payees)):
            paying[payer].append(link)
            paid[payee].append(link)
        found, until = [], 0
        for start, total in enumerate(totals):
            while until < len(totals) and totals[until] * 100 < total * (100 + tolerance_pct):
                until += 1
            if firsts[start] and start % parts == part and (
                    ring := _way_back(start, until, payers, payees, paying, paid)):
                found.append((payers[start], payees[start], values[start], len(ring), ring))
        types = (pa.string(), pa.string(), pa.decimal128(38, 0), pa.int32(), pa.list_(pa.string()))
        names = ("from_address", "to_address", "total_value", "cycle_length", "addresses")
        return pa.table({name: pa.array([row[i] for row in found], kind) for i, (name, kind) in enumerate(zip(names, types))})

    tasks = (sizes.agg(F.sum("size")).first()[0] or 0) // LINKS_PER_TASK + 1
    parts = F.ceil(F.col("size") / STARTS_AT_ONCE)
    return (links.join(F.broadcast(sizes), "lower").withColumn("parts", parts)
            .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .repartition(tasks, "lower", "part").groupBy("lower", "part").applyInArrow(search, RING))
