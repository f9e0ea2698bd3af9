"""Sharding by a k-d tree over document metadata.

All documents start in one node. A node is split at the weighted median of its widest
dimension, again and again, until every leaf holds the target bytes. Documents with
like metadata so end up in one shard, and the shards have near-equal sizes.

Medians come from sums of bytes per value, combined before any shuffle. Where one value
holds many documents, a hash of the row orders them, so a common source or length is
split like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import saved

#: Dimensions and the tie-breaking hash run from 0 to this.
TOP = 65_535
#: Rows of a shard are numbered in this many independent chunks.
CHUNKS = 256


@dataclass
class Node:
    """``shards`` leaves from ``first`` on; once split, a dimension and where it is cut."""

    first: int
    shards: int
    dimension: str = ""
    value: int = 0
    tie: int = 0
    lower: Node | None = None
    upper: Node | None = None


def category(value: Column) -> Column:
    """A coordinate for a category: equal values lie together, NULL among them."""
    return F.pmod(F.xxhash64(value), F.lit(TOP + 1)).cast("int")


def magnitude(value: Column) -> Column:
    """A coordinate for a size from 0 up, on a logarithmic scale; NULL counts as 0."""
    return F.least(F.lit(TOP), F.floor(F.log2(F.coalesce(value, F.lit(0)) + 1) * 1600)).cast("int")


def _place(node: Node) -> Column:
    """The first leaf of the node that a row lies in."""
    if node.lower is None:
        return F.lit(node.first)
    below = (F.col(node.dimension) < node.value) | (
        (F.col(node.dimension) == node.value) & (F.col("_tie") < node.tie))
    return F.when(below, _place(node.lower)).otherwise(_place(node.upper))


def _cuts(rows: DataFrame, position: Column, goals: Column) -> dict[int, tuple[int, int, int]]:
    """Per node, the first position at which the running bytes pass the goal.

    Returns node -> (position, bytes before it, bytes up to and with it).
    """
    sums = rows.withColumn("position", position).groupBy("node", "position").agg(F.sum("_bytes").alias("b"))
    running = Window.partitionBy("node").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    passed = (sums.withColumn("upto", F.sum("b").over(running)).withColumn("goal", goals)
              .where(F.col("upto") >= F.col("goal")).groupBy("node")
              .agg(F.min(F.struct("position", (F.col("upto") - F.col("b")).alias("before"), "upto")).alias("cut")))
    return {r["node"]: (r["cut"]["position"], r["cut"]["before"], r["cut"]["upto"]) for r in passed.collect()}


def _by_node(values: dict[int, float | int]) -> Column:
    chosen = F.lit(None)
    for node, value in values.items():
        chosen = F.when(F.col("node") == node, F.lit(value)).otherwise(chosen)
    return chosen


def build_tree(rows: DataFrame, dimensions: list[str], shards: int) -> Node:
    """Split level by level; only a few numbers per node reach the driver."""
    root = Node(0, shards)
    level = [root]
    while level := [n for n in level if n.shards > 1]:
        placed = rows.withColumn("node", _place(root)).where(F.col("node").isin([n.first for n in level]))
        spans = {r["node"]: r for r in placed.groupBy("node").agg(
            F.sum("_bytes").alias("b"), *(F.min(d).alias(f"min_{d}") for d in dimensions),
            *(F.max(d).alias(f"max_{d}") for d in dimensions)).collect()}
        goals = {}
        for n in level:
            half = n.shards // 2
            n.lower, n.upper = Node(n.first, half), Node(n.first + half, n.shards - half)
            n.dimension = dimensions[0]
            if span := spans.get(n.first):
                n.dimension = max(dimensions, key=lambda d: span[f"max_{d}"] - span[f"min_{d}"])
                goals[n.first] = span["b"] * half / n.shards
        if goals:
            widest = {n.first: n.dimension for n in level if n.first in goals}
            value = F.lit(None).cast("int")
            for node, dimension in widest.items():
                value = F.when(F.col("node") == node, F.col(dimension)).otherwise(value)
            placed = placed.withColumn("value", value)
            values = _cuts(placed, F.col("value"), _by_node(goals))
            rest = {node: goals[node] - before for node, (_, before, _) in values.items()}
            crossing = placed.where(F.col("value") == _by_node({k: v[0] for k, v in values.items()}))
            ties = _cuts(crossing, F.col("_tie"), _by_node(rest))
            for n in level:
                if n.first in values:
                    n.value = values[n.first][0]
                    at, before, upto = ties[n.first]
                    nearer = rest[n.first] - before < upto - rest[n.first]
                    n.tie = at if nearer else at + 1
        level = [child for n in level for child in (n.lower, n.upper)]
    return root


def shard(docs: DataFrame, size: Column, dimensions: dict[str, Column], shards: int) -> DataFrame:
    """``docs`` plus ``size``, ``shard`` (0 to shards - 1) and ``slot``.

    ``size`` gives a row's bytes and must be positive; ``dimensions`` are coordinates from
    0 to 65535 (``category``, ``magnitude``). Slots number the rows of a shard without
    gaps from 0. Columns of ``docs`` with these names are replaced. ``docs`` should hold only
    what is to be returned, as it is written once and read for every level of the tree.
    Equal rows are rows of their own; with fewer rows than shards some shards stay empty.
    """
    names = {f"_d{i}": column for i, column in enumerate(dimensions.values())}
    rows = saved(docs.withColumns(names | {"_bytes": size.cast("long"), "_row": F.monotonically_increasing_id()})
                 .drop("size", "shard", "slot"), "shards")
    rows = rows.withColumn("_tie", F.pmod(F.xxhash64("_row"), F.lit(TOP + 1)).cast("int"))
    tree = build_tree(rows, list(names), shards)
    placed = (rows.withColumn("shard", _place(tree).cast("int"))
              .withColumn("_chunk", F.pmod(F.hash("_row"), F.lit(CHUNKS))))
    before = Window.partitionBy("shard").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(placed.groupBy("shard", "_chunk").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "_chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start")), "shards")
    within = Window.partitionBy("shard", "_chunk").orderBy("_row")
    return (placed.withColumn("_place", F.row_number().over(within) - 1)
            .join(starts, ["shard", "_chunk"])
            .withColumns({"size": F.col("_bytes"), "slot": F.col("_start") + F.col("_place")})
            .drop(*names, "_bytes", "_row", "_tie", "_chunk", "_start", "_place"))
