"""Near-duplicate detection by SimHash fingerprints with pigeonring candidates.

Fingerprints of 64 bits are cut into five segments that form a ring. When two
fingerprints differ in at most four bits, the pigeonring principle (Qin and Xiao,
"Pigeonring", PVLDB 2018) gives a segment from which every run of l consecutive
segments differs in at most 4 * l / 5 bits: none in the first, at most one in the
first two, at most two in the first three, and so on.

The first three segments of such a run decide which fingerprints are compared.
Their budgets leave the first segment equal, and two of the four halves of the
next two, in one of five patterns, so equal keys of about 26 bits find every
pair. The cumulative budgets of the whole ring then prune the candidates before
their full distance is taken.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.graph import component_labels
from ledgerlens.session import saved

MAX_BITS = 4
#: (first bit, width) of the segments around the ring.
SEGMENTS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]
#: Halves that can be equal: a and b of the second segment, c and d of the third.
EQUAL_HALVES = ["ab", "ac", "ad", "bc", "bd"]
#: Fingerprints that share a key are compared in blocks of about this many.
BLOCK = 2048
SEED = 42

#: Byte value to eight 8-bit counters, one for each of its bits.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1,
                        bitorder="little").view(np.uint64).ravel()


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    """SimHash of a text's word shingles, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 50_000):  # bounds the memory that very long texts take
        part = words[at:at + 50_000 + shingle_words - 1]
        width = min(shingle_words, len(part))
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
        lanes = _SPREAD[hashes.view(np.uint8)].reshape(-1, 8)
        sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
        counts += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    bits = np.packbits(counts * 2 > n, bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """64-bit fingerprint of a text as a long; 0 for NULL or a text without words."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t.encode(errors="surrogatepass"), shingle_words) if t else 0
                          for t in texts], dtype="int64")

    return fingerprints(text)


def _ring_keys(value: Column) -> Column:
    """Every candidate key of a fingerprint, tagged with its start and pattern."""
    segment = [F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << width) - 1))
               for first, width in SEGMENTS]
    keys = []
    for start in range(5):
        second, third = segment[(start + 1) % 5], segment[(start + 2) % 5]
        half = {"a": second.bitwiseAND(F.lit(127)), "b": F.shiftright(second, 7),
                "c": third.bitwiseAND(F.lit(127)), "d": F.shiftright(third, 7)}
        for pattern, (x, y) in enumerate(EQUAL_HALVES):
            tag = start * len(EQUAL_HALVES) + pattern
            keys.append(F.lit(tag << 27).bitwiseOR(F.shiftleft(segment[start], 14))
                        .bitwiseOR(F.shiftleft(half[x], 7)).bitwiseOR(half[y]))
    return F.array(*keys)


def within(differences: np.ndarray) -> np.ndarray:
    """Which XORs of two fingerprints have at most MAX_BITS bits set.

    The ring's cumulative budgets are applied first, segment by segment.
    """
    parts = [np.bitwise_count((differences >> np.uint64(first)) & np.uint64((1 << width) - 1))
             for first, width in SEGMENTS]
    candidate = np.zeros(len(differences), bool)
    for start in range(5):
        run, fits = np.zeros(len(differences), np.uint8), np.ones(len(differences), bool)
        for length in range(1, 6):
            run = run + parts[(start + length - 1) % 5]
            fits &= run <= MAX_BITS * length // 5
        candidate |= fits
    chosen = np.flatnonzero(candidate)
    candidate[chosen] = np.bitwise_count(differences[chosen]) <= MAX_BITS
    return candidate


def spanning_links(values: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect exactly the fingerprints joined by chains of close pairs.

    At most one link fewer than there are values, however many pairs are close.
    """
    left, links = values.astype(np.int64).view(np.uint64), []
    reached: list[np.uint64] = []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        node = reached.pop()
        near = within(left ^ node)
        if near.any():
            new = left[near]
            links += [(int(node.view(np.int64)), int(x)) for x in new.view(np.int64)]
            reached += list(new)
            left = left[~near]
    return links


def linked_fingerprints(distinct: DataFrame) -> DataFrame:
    """``(src, dst)`` links between close fingerprints in column ``fp`` (no repeats).

    The links connect the same groups as all pairs of at most MAX_BITS differing
    bits would. A key shared by many fingerprints is split into blocks, and every
    pair of blocks is compared on its own, so no task holds a whole group.
    """
    keyed = distinct.select("fp", F.explode(_ring_keys(F.col("fp"))).alias("key"))
    shared = saved(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "ring-keys")
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("fp", F.lit(1)), blocks)
    cells = (keyed.join(shared, "key").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .groupBy("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
             .agg(F.sort_array(F.collect_list("fp")).alias("members"))
             .where(F.size("members") > 1))

    @F.pandas_udf("array<struct<src: long, dst: long>>")
    def links(members: pd.Series) -> pd.Series:
        return pd.Series([[{"src": a, "dst": b} for a, b in spanning_links(np.asarray(m))]
                          for m in members])

    # Close fingerprints meet under many keys, mostly in the same company. Comparing them takes
    # long for their few bytes, so the number of tasks is set: Spark would merge small partitions.
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (cells.select("members").repartition(tasks, "members").distinct()
            .select(F.explode(links("members")).alias("link")).select("link.*").distinct())


def _components(prints: DataFrame) -> DataFrame:
    """``fp, component``: the group of every fingerprint in column ``fp``."""
    distinct = saved(prints.select("fp").distinct(), "fingerprints")
    labels = component_labels(linked_fingerprints(distinct)).withColumnRenamed("id", "fp")
    return saved(distinct.join(labels, "fp", "left").select("fp", F.coalesce("component", "fp").alias("component")),
                 "fingerprints")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = 4) -> DataFrame:
    """Each document's fingerprint and the smallest id of its group.

    Returns ``doc_id, fp, component_id``, one row per row of ``docs``. Two documents
    are in one group when a chain of fingerprints joins them, each within four bits
    of the next. Texts without words, NULL ones too, have fingerprint 0 and are
    linked like any other. Exact copies share a fingerprint and enter the search
    once. Rows without an id belong to a group but never name it, unless it has
    no other rows: then ``component_id`` is NULL.
    """
    marked = saved(docs.select(F.col(doc_id).alias("doc_id"),
                               fingerprint(F.col(text), shingle_words).alias("fp")), "fingerprints")
    components = _components(marked)
    smallest = (marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")).join(components, "fp")
                .groupBy("component").agg(F.min("first_id").alias("component_id")))
    named = saved(components.join(smallest, "component").select("fp", "component_id"), "fingerprints")
    return marked.join(named, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle_words: int = 4) -> DataFrame:
    """``docs`` with exactly one row kept of each group: the one with the smallest id.

    Rows without an id are kept only where no other row of their group has one. Of
    several texts with that id, the one with the smallest hash stays, and of rows equal in
    both any one.
    """
    text_hash = F.xxhash64(F.col(text))
    marked = saved(docs.select(F.col(doc_id).alias("doc_id"), text_hash.alias("text_hash"),
                               fingerprint(F.col(text), shingle_words).alias("fp"))
                   .groupBy("doc_id", "text_hash", "fp").agg(F.count(F.lit(1)).alias("copies")), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "copies")
    first = marked.groupBy("fp").agg(F.min(order).alias("first"))
    kept = saved(first.join(_components(marked), "fp").groupBy("component").agg(F.min("first").alias("first"))
                 .select(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"),
                         F.col("first.copies").alias("_copies")), "fingerprints")

    def rows_of(chosen: DataFrame) -> DataFrame:
        return docs.join(chosen, docs[doc_id].eqNullSafe(chosen["_id"]) & (text_hash == chosen["_hash"]), "left_semi")

    repeated = kept.where("_copies > 1")
    if repeated.isEmpty():
        return rows_of(kept)
    single = rows_of(repeated).withColumn("_hash", text_hash).dropDuplicates([doc_id, "_hash"]).drop("_hash")
    return rows_of(kept.where("_copies = 1")).unionByName(single)
