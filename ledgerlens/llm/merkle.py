"""A Merkle manifest of a dataset, and what changed rows do to it.

Every row is a leaf. The leaves of a group (a language, say) are the bottom of its tree,
in which every eight neighbours are hashed into their parent; the roots of the groups are
the leaves of one more tree, whose root stands for the whole dataset.

The tree is persistent: a changed leaf never alters it, but makes a version of its own.
A version holds new copies of the leaf's ancestors only and shares all other nodes with
the original. Trees are cut into blocks of eight to the power of ``BLOCK_LEVELS``
neighbours. A task copies the ancestors inside a block, and the blocks' roots are the
bottom of the next tier, which is cut into blocks again, so no task ever holds a tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.ordering import numbered
from ledgerlens.session import saved

FANOUT = 8
#: Levels of a tree that one task builds: blocks of 512 leaves.
BLOCK_LEVELS = 3

NODE = "tree long, place long, total long, digest string"
#: The way up from a node: for every level, the siblings to its left and to its right.
WAY = "tree long, place long, way array<string>, subroot string, root string"
VERSION = "leaf string, subroot string, root string, proof_sha256 string, copied array<string>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: ``-`` for NULL, or else length in bytes, colon, value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _hashed(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(digests: list[str], total: int, most: int) -> list[list[str]]:
    """The nodes over a block's ``digests``, level by level, up to a block's or the tree's root."""
    levels = [digests]
    while total > 1 and len(levels) <= most:
        below, total = levels[-1], -(-total // FANOUT)
        levels.append([_hashed("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def _siblings(levels: list[list[str]], at: int) -> list[str]:
    """Left and right siblings of a leaf and its ancestors, below the block's root."""
    way = []
    for level in levels[:-1]:
        first = at - at % FANOUT
        way += ["".join(level[first:at]), "".join(level[at + 1:first + FANOUT])]
        at //= FANOUT
    return way


def _tiers(nodes: DataFrame, largest: int, block_levels: int) -> list[DataFrame]:
    """``nodes``, the roots of their blocks, the roots of those roots' blocks, up to the trees' roots."""
    width = FANOUT ** block_levels

    def block_root(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        tree, place, total = (block[c][0].as_py() for c in ("tree", "place", "total"))
        root = _levels(block["digest"].to_pylist(), total, block_levels)[-1][0]
        return pa.table({"tree": [tree], "place": [place // width], "total": [-(-total // width)], "digest": [root]})

    tiers = [nodes]
    while largest > 1:
        lower, largest = tiers[-1].select("tree", "place", "total", "digest"), -(-largest // width)
        tiers.append(saved(lower.groupBy("tree", F.floor(F.col("place") / width).alias("block"))
                           .applyInArrow(block_root, NODE), "merkle"))
    return tiers


def _meet(nodes: DataFrame, above: DataFrame, step, schema: str, block_levels: int) -> DataFrame:
    """``step`` on every block of ``nodes`` and the way up from its root."""
    width = FANOUT ** block_levels
    return (nodes.groupBy("tree", F.floor(F.col("place") / width).cast("long").alias("block"))
            .cogroup(above.groupBy("tree", "place")).applyInArrow(step, schema))


def _ways(tiers: list[DataFrame], above: DataFrame, block_levels: int) -> DataFrame:
    """The way up from every node of the second tier, given the way up from the trees' roots."""
    def extended(block: pa.Table, up: pa.Table) -> pa.Table:
        block, up = block.sort_by("place"), up.to_pylist()[0]
        levels = _levels(block["digest"].to_pylist(), block["total"][0].as_py(), block_levels)
        return pa.table({
            "tree": block["tree"], "place": block["place"],
            "way": pa.array([_siblings(levels, i) + up["way"] for i in range(len(block))], pa.list_(pa.string())),
            "subroot": [up["subroot"]] * len(block), "root": [up["root"]] * len(block)})

    for nodes in reversed(tiers[1:-1]):
        above = saved(_meet(nodes, above, extended, WAY, block_levels), "merkle")
    return above


def _copied(leaf: str, way: list[str]) -> Iterator[str]:
    """New copies of a leaf's ancestors, which share all siblings with the original."""
    for left, right in zip(way[::2], way[1::2]):
        leaf = _hashed(left + leaf + right)
        yield leaf


def verify(rows: DataFrame, tree: str, order: str, leaf: Column, current: Column,
           block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of ``rows`` and check every row's ``current`` digest against it.

    Leaves stand in the order of column ``order`` (ties by digest) in the tree of their
    value of column ``tree``; both may be NULL, which comes first. Returns a row for each
    of ``rows``: ``order``'s column; ``leaf``, ``subroot`` and ``root`` of the manifest;
    ``proof_sha256``, a digest of all siblings on the way up; ``copied``, the ancestors that
    the version with the current leaf has for itself; ``folded_root``, the root of that
    version; and ``verified``, whether that is the manifest's root. Rows that repeat are
    leaves of their own. An empty table gives no rows. Other columns are ignored.
    """
    leaves = numbered(rows.select(F.col(tree).alias("tree_key"), F.col(order).alias("key"),
                                  leaf.alias("digest"), current.alias("current")), ["tree_key"], ["key", "digest"])
    leaves = saved(leaves, "merkle")
    keys = saved(numbered(leaves.groupBy("tree_key").agg(F.count(F.lit(1)).alias("total")), [], ["tree_key"], "tree"), "merkle")
    largest, trees = keys.agg(F.coalesce(F.max("total"), F.lit(0)), F.count(F.lit(1))).first()
    nodes = leaves.join(keys.withColumnRenamed("tree_key", "of"), F.col("tree_key").eqNullSafe(F.col("of"))).drop("tree_key", "of")

    groups = _tiers(nodes, max(largest, 2), block_levels)
    tops = groups[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                             F.lit(trees).alias("total"), "digest")
    whole = _tiers(tops, max(trees, 2), block_levels)
    start = whole[-1].select("tree", "place", F.array().cast("array<string>").alias("way"),
                             F.lit("").alias("subroot"), F.col("digest").alias("root"))
    # The way up from the groups' roots, which are the lowest nodes of the tree over all groups.
    ways = _ways([tops, *whole], start, block_levels).alias("w")
    above = (ways.join(groups[-1].alias("g"), F.col("g.tree") == F.col("w.place"))
             .select("g.tree", "g.place", "w.way", F.col("g.digest").alias("subroot"), "w.root"))
    key_type = rows.select(F.col(order).alias("key")).schema["key"].dataType.simpleString()

    def versions(block: pa.Table, up: pa.Table) -> pa.Table:
        block, up = block.sort_by("place"), up.to_pylist()[0]
        levels = _levels(block["digest"].to_pylist(), block["total"][0].as_py(), block_levels)
        proofs, copied = [], []
        for i, changed in enumerate(block["current"].to_pylist()):
            way = _siblings(levels, i) + up["way"]
            proofs.append(_hashed("".join(way)))
            copied.append(list(_copied(changed, way)))
        return pa.table({"key": block["key"], "current": block["current"], "leaf": block["digest"],
                         "subroot": [up["subroot"]] * len(block), "root": [up["root"]] * len(block),
                         "proof_sha256": proofs, "copied": pa.array(copied, pa.list_(pa.string()))})

    found = _meet(nodes, _ways(groups, above, block_levels), versions, f"key {key_type}, current string, {VERSION}", block_levels)
    folded = F.coalesce(F.try_element_at("copied", F.lit(-1)), F.col("current"))
    return found.select(F.col("key").alias(order), "leaf", "subroot", "root", "proof_sha256", "copied",
                        folded.alias("folded_root"), (folded == F.col("root")).alias("verified"))
