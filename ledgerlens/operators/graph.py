"""The transfer graph: connected components, reciprocal transfer pairs and rings.

Components are found with the alternating large-star / small-star method
(Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014),
which needs O(log^2 n) rounds of joins and aggregations. Every round's edges and
each node's smallest neighbour are written to the shared checkpoint folder, so
lineage stays short and a lost executor costs one step. Files that the next step
has replaced are deleted. Reading the smallest neighbours back from files also
leaves both join sides free to be split, which adaptive execution needs to spread
a hub with millions of neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import is_transfer, packed, unpacked, wei_sum
from ledgerlens.operators.cycles import strong_components
from ledgerlens.operators.rings import passing, rings_in_windows
from ledgerlens.session import forget, saved


def _neighbours(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node around u.

    The output may repeat an edge; the small-star step that always follows
    ignores repeats and removes them.
    """
    nb = _neighbours(edges)
    smallest = saved(nb.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m")),
                     "components")
    moved = saved(nb.where(F.col("dst") > F.col("src")).join(smallest, "src")
                  .select(F.col("dst").alias("src"), F.col("m").alias("dst")), "components")
    forget(smallest)
    return moved


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    oriented = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    smallest = saved(oriented.groupBy("u").agg(F.min("v").alias("m")), "components")
    joined = oriented.join(smallest, "u")
    out = (joined.select(F.col("v").alias("src"), F.col("m").alias("dst"))
           .unionByName(smallest.select(F.col("u").alias("src"), F.col("m").alias("dst"))))
    moved = saved(out.where(F.col("src") != F.col("dst")).distinct(), "components")
    forget(smallest)
    return moved


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge points a node at the smallest node of its component.

    That holds when edges point from larger to smaller, no node has two
    outgoing edges and no centre points anywhere.
    """
    ends = (edges.select(F.col("src").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("inc"),
                         (F.col("src") <= F.col("dst")).cast("int").alias("up"))
            .unionByName(edges.select(F.col("dst").alias("node"), F.lit(0).alias("out"),
                                      F.lit(1).alias("inc"), F.lit(0).alias("up"))))
    per = ends.groupBy("node").agg(F.sum("out").alias("out"), F.sum("inc").alias("inc"),
                                   F.sum("up").alias("up"))
    return per.where((F.col("out") > 1) | ((F.col("out") > 0) & (F.col("inc") > 0))
                     | (F.col("up") > 0)).isEmpty()


def component_labels(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node that is not the smallest of its component.

    ``edges`` has ``src`` and ``dst`` of one ordered type, taken as undirected;
    loops and repeats are ignored. Rounds go on until every component is a star.
    """
    current = saved(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct(),
                    "components")
    while not _is_star_forest(current):
        larger = _large_star(current)
        forget(current)
        current = _small_star(larger)
        forget(larger)
    return current.select(F.col("src").alias("id"), F.col("dst").alias("component"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest vertex id of each vertex's component.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst`` (taken as
    undirected). Returns ``(id, component)``.
    """
    return (vertices.select("id").distinct().join(component_labels(edges), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def transfer_graph_components(tx: DataFrame) -> DataFrame:
    """Connected components of the graph of positive transfers, with their sizes."""
    moves = saved(tx.where(is_transfer(positive=True)).select(
        F.col("from_address").alias("src"), F.col("to_address").alias("dst")).distinct(), "components")
    # Rounds move numbers, which take a fraction of the room of addresses.
    ids = saved(moves.select(F.explode(F.array("src", "dst")).alias("address")).where("address IS NOT NULL").distinct()
                .withColumn("id", F.monotonically_increasing_id()), "components")
    number = lambda end: ids.select(F.col("address").alias(end), F.col("id").alias(f"{end}_id"))
    links = saved(moves.where("src <> dst").join(number("src"), "src").select("src_id", "dst").join(number("dst"), "dst")
                  .select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst")), "components")
    forget(moves)
    groups = saved(ids.join(component_labels(links), "id", "left")
                   .select("address", F.coalesce("component", "id").alias("group")), "components")
    heads = groups.groupBy("group").agg(F.min("address").alias("component"), F.count(F.lit(1)).alias("size"))
    return groups.join(heads, "group").select("address", "component", "size")


def _pair_totals(tx: DataFrame, form: Callable[[str], Column] = F.col) -> DataFrame:
    """Transfers ``n`` and Wei ``v`` from ``a`` to ``b``, for every pair of different addresses.

    ``form`` gives the form in which addresses are returned.
    """
    return (tx.where(is_transfer(positive=True) & (F.col("from_address") != F.col("to_address")))
            .groupBy(form("from_address").alias("a"), form("to_address").alias("b"))
            .agg(F.count(F.lit(1)).alias("n"), wei_sum("value").alias("v")))


def reciprocal_transfer_pairs(tx: DataFrame, tolerance_pct: int = 5) -> DataFrame:
    """Address pairs that paid each other near-equal amounts: two-party cycles.

    Transfers are first summed per ordered pair (one row per pair, combined
    map-side), then each pair is matched with its reverse. A pair is kept when
    ``(100 - t) * ab < 100 * ba < (100 + t) * ab`` in exact decimals.
    """
    directed = _pair_totals(tx)
    forward = directed.where(F.col("a") < F.col("b"))
    backward = directed.where(F.col("a") > F.col("b")).select(
        F.col("b").alias("a"), F.col("a").alias("b"),
        F.col("n").alias("n_back"), F.col("v").alias("v_back"))
    pairs = forward.join(backward, ["a", "b"], "inner")
    back100 = F.col("v_back") * F.lit(100)
    near = ((F.col("v") * F.lit(100 - tolerance_pct) < back100)
            & (back100 < F.col("v") * F.lit(100 + tolerance_pct)))
    return pairs.where(near).select(
        F.col("a").alias("address_a"), F.col("b").alias("address_b"),
        F.col("n").alias("transfers_ab"), F.col("n_back").alias("transfers_ba"),
        F.col("v").alias("value_ab"), F.col("v_back").alias("value_ba"),
        F.lit(2).alias("cycle_length"))


def _on_circles(pairs: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b, v, band) that some circle within two neighbouring bands passes."""
    # The lightest pair of a ring sets the lower band, which is a pair's own or the one below.
    split = pairs.withColumn("lower", F.explode(F.array(F.col("band") - 1, F.col("band"))))
    end = lambda name: F.struct(F.col("lower"), F.col(name).alias("address"))
    groups = saved(strong_components(split.select(end("a").alias("src"), end("b").alias("dst"))), "rings")
    at = lambda name: groups.select("id.lower", F.col("id.address").alias(name), F.col("component").alias(f"group_{name}"))
    return saved(split.join(at("a"), ["lower", "a"]).join(at("b"), ["lower", "b"]).where("group_a = group_b")
                 .select("a", "b", "v", "band").distinct(), "rings")


def _rings_by_joins(pairs: DataFrame, windows: list[int], band: Callable[[Column], Column], tolerance_pct: int) -> DataFrame:
    """The rings whose lightest pair is in one of the bands ``windows``, however many ``pairs`` (a, b, v, band) these have.

    The search goes out from the payee of every such pair at once, one payment further in
    each round, over heavier pairs within the tolerance, until it is back at the payer or has
    nowhere new to go. Joining on address and band keeps a busy address from meeting all of
    its payments. Payments that lie on no circle of near-equal ones are dropped before.
    """
    pairs = _on_circles(pairs)
    edge = ["from_address", "to_address"]
    reached = pairs.where(F.col("band").isin(windows)).select(
        F.col("a").alias("from_address"), F.col("b").alias("to_address"),
        F.col("v").alias("total_value"), F.col("b").alias("at"), F.array("a", "b").alias("addresses"))
    visited, rings = reached.select(*edge, "at"), None
    heavier = ((F.col("v") > F.col("total_value")) | ((F.col("v") == F.col("total_value")) & (
        (F.col("a") > F.col("from_address"))
        | ((F.col("a") == F.col("from_address")) & (F.col("b") > F.col("to_address"))))))
    near = F.col("v") * F.lit(100) < F.col("total_value") * F.lit(100 + tolerance_pct)
    paid_straight_back = (F.size("addresses") == 2) & (F.col("b") == F.col("from_address"))
    while True:
        lowest = band(F.col("total_value"))
        asked = reached.withColumn("band", F.explode(F.array(lowest, lowest + 1)))
        steps = (asked.join(pairs, (asked["at"] == pairs["a"]) & (asked["band"] == pairs["band"]))
                 .where(heavier & near & ~paid_straight_back)
                 .groupBy(*edge, "total_value", F.col("b").alias("at"))
                 .agg(F.min("addresses").alias("addresses")))
        steps = saved(steps.join(visited, [*edge, "at"], "left_anti"), "rings")
        closed = steps.where(F.col("at") == F.col("from_address"))
        rings = closed if rings is None else rings.unionByName(closed)
        onward = steps.join(closed.select(*edge), edge, "left_anti")
        if onward.isEmpty():
            return rings.select(*edge, "total_value", F.size("addresses").alias("cycle_length"), "addresses")
        visited = visited.unionByName(onward.select(*edge, "at"))
        reached = onward.withColumn("addresses", F.concat("addresses", F.array("at")))


def transfer_rings(tx: DataFrame, tolerance_pct: int = 5, links_at_once: int = 500_000) -> DataFrame:
    """Rings of three or more addresses that pass near-equal amounts round.

    In a ring every pair total is less than ``tolerance_pct`` above the smallest. One row
    per pair that is the lightest of some ring, with the shortest such ring. Of equal
    totals the pair that sorts first counts as lighter, so a ring has one lightest pair.

    Totals are cut into bands about as wide as the tolerance, so a ring lies in the band of
    its lightest pair and the next one. These two are its window. Windows of up to
    ``links_at_once`` pairs are searched in one piece, larger ones by joins.
    """
    width = 1.02 * math.log1p(tolerance_pct / 100)
    band = lambda total: F.floor(F.log(total.cast("double")) / width)
    pairs = saved(_pair_totals(tx, packed).select("a", "b", "v", band(F.col("v")).alias("band")), "rings")
    links = pairs.select("a", "b", "v", F.inline(F.array(
        F.struct(F.col("band").alias("lower"), F.lit(True).alias("first")),
        F.struct((F.col("band") - 1).alias("lower"), F.lit(False).alias("first")))))
    # The first round drops most pairs, the second about half of the rest.
    likely = passing(links)
    forget(pairs)
    left = passing(likely)
    forget(likely)
    links = left.withColumns({"a": unpacked("a"), "b": unpacked("b")})
    sizes = saved(links.groupBy("lower").agg(F.count(F.lit(1)).alias("size")), "rings")
    rings = rings_in_windows(links, sizes.where(F.col("size") <= links_at_once), tolerance_pct)
    large = [row.lower for row in sizes.where(F.col("size") > links_at_once).collect()]
    if large:
        crowded = links.where(F.col("lower").isin(large)).select(
            "a", "b", "v", F.when(F.col("first"), F.col("lower")).otherwise(F.col("lower") + 1).alias("band")).distinct()
        rings = rings.unionByName(_rings_by_joins(saved(crowded, "rings"), large, band, tolerance_pct))
    found = saved(rings, "rings")
    forget(left, sizes)
    return found
