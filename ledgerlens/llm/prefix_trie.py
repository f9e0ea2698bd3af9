"""Conversations that begin alike, as a tree of shared beginnings.

A node stands for all conversations that begin with the same turns, so a model that has
read one of them can reuse its work for the others. Nodes are told apart by a 128-bit
digest of their turns.

Totals over subtrees are rolled up by bands of depth. A node counts only towards its
ancestors in its own band, at most ``BAND`` of them. What lies below a band is added at
the band's lower edge, once the totals there are complete. The nodes on those edges form
a tree of their own, which is rolled up the same way, so the number of rounds grows with
the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.ordering import numbered
from ledgerlens.session import saved

#: Depths that a band covers.
BAND = 16
NODE = ["a", "b"]


def _walks(turns: DataFrame, conversations: DataFrame, band: int) -> DataFrame:
    """The nodes that each conversation passes: conv_id, depth, node, its parent and text bytes."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    said = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("b"), text, role).alias("b"),
        F.octet_length(text).cast("long").alias("bytes"))
    steps = saved(numbered(said, ["conv_id"], ["turn", "a", "b"]).select(
        "conv_id", (F.col("place") + 1).alias("depth"), F.floor(F.col("place") / band).alias("band"),
        *(F.xxhash64("place", c).alias(c) for c in NODE), "bytes"), "trie")

    # A node's digest is the exclusive or of its turns' digests, each taken with its place.
    inside = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    above = Window.partitionBy("conv_id").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    starts = steps.groupBy("conv_id", "band").agg(*(F.bit_xor(c).alias(c) for c in NODE)).select(
        "conv_id", "band", *(F.coalesce(F.bit_xor(c).over(above), F.lit(0)).alias(f"start_{c}") for c in NODE))
    passed = (steps.withColumns({f"run_{c}": F.bit_xor(c).over(inside) for c in NODE})
              .join(starts, ["conv_id", "band"])
              .withColumns({f"end_{c}": F.col(f"run_{c}").bitwiseXOR(F.col(f"start_{c}")) for c in NODE})
              .select("conv_id", "depth", *(F.col(f"end_{c}").alias(c) for c in NODE),
                      *(F.col(f"end_{c}").bitwiseXOR(F.col(c)).alias(f"parent_{c}") for c in NODE), "bytes"))
    none, zero = F.lit(None).cast("long"), F.lit(0).cast("long")
    roots = (conversations.select("conv_id").unionByName(turns.select("conv_id")).where(F.col("conv_id").isNotNull()).distinct()
             .select("conv_id", zero.alias("depth"), zero.alias("a"), zero.alias("b"),
                     none.alias("parent_a"), none.alias("parent_b"), zero.alias("bytes")))
    return saved(passed.unionByName(roots), "trie")


def subtree_totals(walks: DataFrame, nodes: DataFrame, values: list[str], deepest: int, band: int = BAND) -> DataFrame:
    """Sums of ``values`` over the subtree of each node, itself included.

    ``nodes`` has a row per node: its digest, its depth, a conversation that passes it and
    the values. ``walks`` has the nodes that each conversation passes.
    """
    if deepest == 0:
        return nodes.select(*NODE, *values)
    # A node on the edge of two bands is the lowest of the upper one and tops the lower one.
    own = lambda depth: F.floor((depth - 1) / band)
    edge = F.col("depth") % band == 0
    ancestors = walks.select("conv_id", F.col("depth").alias("at"), *(F.col(c).alias(f"up_{c}") for c in NODE), F.explode(
        F.when(edge, F.array(own(F.col("depth")), F.floor(F.col("depth") / band))).otherwise(F.array(own(F.col("depth"))))).alias("band"))
    tops = F.col("at") == F.col("band") * band

    def counted_up(rows: DataFrame) -> DataFrame:
        pairs = rows.withColumn("band", own(F.col("depth"))).join(ancestors, ["conv_id", "band"]).where(F.col("at") <= F.col("depth"))
        return pairs.groupBy(*(F.col(f"up_{c}").alias(c) for c in NODE), tops.alias("tops")).agg(*(F.sum(v).alias(v) for v in values))

    in_band = saved(counted_up(nodes), "trie")
    zeros = {v: F.coalesce(v, F.lit(0)) for v in values}
    edges = nodes.where(edge).select("conv_id", (F.col("depth") / band).cast("long").alias("depth"), *NODE)
    lower = edges.join(in_band.where("tops").drop("tops"), NODE, "left").withColumns(zeros)
    below = subtree_totals(walks.where(edge).withColumn("depth", (F.col("depth") / band).cast("long")),
                           lower, values, deepest // band, band)
    below = saved(below.join(edges.withColumn("depth", F.col("depth") * band), NODE), "trie")
    return (in_band.where(~F.col("tops")).unionByName(counted_up(below).where(~F.col("tops")))
            .groupBy(*NODE).agg(*(F.sum(v).alias(v) for v in values)))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over each node's pieces of text, which come one after another."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *at, piece in zip(*(batch[c].to_pylist() for c in (*NODE, "ids"))):
            if at != node:
                done += [(*node, digest.hexdigest())] if node else []
                node, digest = at, hashlib.sha256(piece.encode())
            else:
                digest.update(b"," + piece.encode())
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    a, b, ends = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(ends, pa.string())],
                                      names=[*NODE, "ends_sha256"])


def _ends(walks: DataFrame) -> DataFrame:
    """For nodes where conversations end, a digest of their ids in order.

    Ids are joined into text in ranges, so a node where very many end costs one task no
    more than reading those texts one by one.
    """
    last = walks.groupBy("conv_id").agg(F.max_by(F.struct(*NODE), "depth").alias("node")).select("conv_id", "node.*")
    pieces = (last.repartitionByRange("conv_id").withColumn("piece", F.spark_partition_id())
              .groupBy(*NODE, "piece").agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").select(*NODE, "ids")
            .mapInArrow(_digests, "a long, b long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame, band: int = BAND) -> DataFrame:
    """The tree of shared beginnings of conversations, a row per node.

    ``turns`` has ``conv_id, turn, role, text``; turns are ordered by ``turn``, NULL first
    and ties in a fixed order, and count as equal if role and text are (NULL equals empty).
    ``conversations`` lists ids that count even without turns. Rows without a conversation
    id are left out, repeated rows are turns of their own, and other columns are ignored.

    ``conv_id`` is the smallest conversation that passes the node and ``depth`` the number
    of its turns; the two name the node. ``parent_conv_id`` is its parent's; ``n_convs``
    counts the conversations that pass it, ``n_children`` its children and ``n_leaves`` the
    childless nodes of its subtree. ``saved_tokens`` is what reuse saves in the subtree:
    the bytes of each node's last text for every conversation but the first.
    ``ends_sha256`` is a digest of the ids of conversations that end there.
    """
    walks = _walks(turns, conversations, band)
    nodes = saved(walks.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
        F.max("parent_a").alias("parent_a"), F.max("parent_b").alias("parent_b"), F.max("bytes").alias("bytes")), "trie")
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = saved(nodes.join(children, NODE, "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)),
        "n_leaves": F.col("n_children").isNull().cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("bytes")}), "trie")
    deepest = nodes.agg(F.coalesce(F.max("depth"), F.lit(0))).first()[0]
    totals = subtree_totals(walks, nodes, ["n_leaves", "saved_tokens"], deepest, band)
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.drop("n_leaves", "saved_tokens").join(totals, NODE).join(_ends(walks), NODE, "left")
            .join(parents, ["parent_a", "parent_b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
