"""Exact top-k search by inner product on a bit-sliced index.

Vectors of integers are stored in blocks of rows. Slice j of dimension d is a
bitmap: bit r is set when row r has bit j set in that dimension. A block's inner
products with a query are sums of shifted slices, added by bitwise full adders for
all rows at once, so the scores come out as slices too. The best rows are chosen
from the most significant slice down; rows that tie at the boundary are resolved
by their ids, and the chosen rows' scores are then computed exactly.
(O'Neil and Quass, "Improved query performance with variant indexes", SIGMOD 1997;
Rinfret et al., "Bit-sliced index arithmetic", SIGMOD 2001.)
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import saved

#: Rows of a block at most, and bytes of their values; long vectors make smaller blocks.
BLOCK_ROWS, BLOCK_BYTES = 16_384, 1 << 24
BLOCK_QUERIES = 256


def quantised(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; NULL for vectors that can't take part.

    Those are NULL vectors and vectors with a NULL, NaN or infinite component.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _add(total: list[np.ndarray], addend: list[np.ndarray], shift: int) -> None:
    """total += addend << shift, on numbers stored as lists of slices."""
    carry = None
    for at in range(shift, len(total)):
        j = at - shift
        if j >= len(addend) and carry is None:
            return
        old = total[at]
        if j < len(addend):
            half = old ^ addend[j]
            both = old & addend[j]
            if carry is None:
                total[at], carry = half, both
            else:
                total[at] = half ^ carry
                half &= carry
                both |= half
                carry = both
        else:
            total[at] = old ^ carry
            carry = carry & old


def _bitmaps(bits: np.ndarray) -> np.ndarray:
    """Pack booleans along the last axis into 64-bit words, padded with zeros."""
    pad = -bits.shape[-1] % 64
    if pad:
        bits = np.concatenate([bits, np.zeros((*bits.shape[:-1], pad), bool)], axis=-1)
    return np.packbits(np.ascontiguousarray(bits), axis=-1, bitorder="little").view(np.uint64)


def top_rows(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
             k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query position, row position, score) of each query's best rows in one block.

    ``ids`` ascend, so taking the first of tied rows prefers the smaller id. A row
    with the query's own id is left out.
    """
    low = int(rows.min(initial=0))
    raised = rows - low
    width = max(1, int(raised.max(initial=0)).bit_length())
    slices = [_bitmaps((raised >> j & 1).T.astype(bool)) for j in range(width)]
    size = np.abs(queries)
    # A negative factor takes the complement of the row's value: both only shift all
    # scores of a query by a constant, which leaves their order as it is.
    flip = np.where(queries < 0, np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0))
    highest = int((size.sum(axis=1) * ((1 << width) - 1)).max(initial=0))
    shape = (len(queries), slices[0].shape[-1])
    total = [np.zeros(shape, np.uint64) for _ in range(max(1, highest.bit_length()))]
    for d in range(rows.shape[1]):
        value = [s[d][None, :] ^ flip[:, d, None] for s in slices]
        for i in range(int(size[:, d].max(initial=0)).bit_length()):
            mask = np.where(size[:, d] >> i & 1, np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0))[:, None]
            _add(total, [v & mask for v in value], i)

    undecided = _bitmaps(ids[None, :] != query_ids[:, None])
    chosen = np.zeros(shape, np.uint64)
    for plane in reversed(total):
        high = undecided & plane
        fits = (np.bitwise_count(chosen | high).sum(axis=1) <= k)[:, None]
        # All rows with this bit set fit: take them. Otherwise only they stay in play.
        chosen = np.where(fits, chosen | high, chosen)
        undecided = np.where(fits, undecided & ~plane, high)
    unpack = lambda x: np.unpackbits(x.view(np.uint8), axis=1, bitorder="little")[:, :len(ids)].astype(bool)
    chosen, tied = unpack(chosen), unpack(undecided)
    room = k - chosen.sum(axis=1, keepdims=True)
    chosen |= tied & (np.cumsum(tied, axis=1) <= room)
    q, r = np.nonzero(chosen)
    return q, r, (queries[q] * rows[r]).sum(axis=1)


def _blocks(vectors: DataFrame, rows_each: int, total: int, dims: int, name: str) -> DataFrame:
    """Vectors gathered into blocks of about ``rows_each``, sorted by id."""
    n = max(1, -(-total // rows_each))
    padded = F.concat("value", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("value")))
    return (vectors.select("id", padded.alias("value"))
            .groupBy(F.pmod(F.xxhash64("id", "value"), F.lit(n)).alias(name))
            .agg(F.sort_array(F.collect_list(F.struct("id", "value"))).alias("rows"))
            .select(name, F.col("rows.id").alias(f"{name}_ids"),
                    F.flatten("rows.value").alias(f"{name}_values")))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query.

    Both frames have ``id`` (long) and ``value`` (array of longs, see ``quantised``);
    rows where either is NULL take no part, and a shorter vector counts as filled up
    with zeros. Candidates are all rows but those with the query's own id. Returns
    ``query_id, rank, vec_id, score``: scores descend, ties go to the smaller id. Of
    several query rows with one id, the one with the smallest value is asked; an
    exact repeat of a candidate counts as a row of its own.
    """
    rows = saved(vectors.where("id IS NOT NULL AND value IS NOT NULL").select("id", "value"), "vectors")
    asked = saved(queries.where("id IS NOT NULL AND value IS NOT NULL")
                  .groupBy("id").agg(F.min("value").alias("value")), "vectors")
    n_rows, dims = rows.agg(F.count("id"), F.coalesce(F.max(F.size("value")), F.lit(0))).first()
    n_asked, asked_dims = asked.agg(F.count("id"), F.coalesce(F.max(F.size("value")), F.lit(0))).first()
    dims = max(dims, asked_dims, 1)
    block_rows = max(64, min(BLOCK_ROWS, BLOCK_BYTES // (8 * dims)))
    index = _blocks(rows, block_rows, n_rows, dims, "block")
    # Each block of queries goes to every block of the index, never row by row.
    batches = _blocks(asked, BLOCK_QUERIES, n_asked, dims, "batch").withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(1, -(-n_rows // block_rows)) - 1).cast("long"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, values, query_ids, query_values = (
                    batch[c][i].values.to_numpy(zero_copy_only=False)
                    for c in ("block_ids", "block_values", "batch_ids", "batch_values"))
                for at in range(0, len(query_ids), 64):  # so few that their sums stay in the CPU's cache
                    asked = query_ids[at:at + 64]
                    q, r, score = top_rows(ids, values.reshape(-1, dims), asked,
                                           query_values.reshape(-1, dims)[at:at + 64], k)
                    yield pa.RecordBatch.from_pydict({"query_id": asked[q], "vec_id": ids[r], "score": score})

    # Together the batches are as many times the queries as there are blocks, so however small the
    # queries look, they are never sent whole to every machine. Each block is held once at a time.
    found = (batches.join(index.hint("merge"), "block")
             .select("block_ids", "block_values", "batch_ids", "batch_values")
             .mapInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
