"""Batch logs: exactly-once tables written by ``foreachBatch``.

Each micro-batch is written to ``<path>/batch_id=<n>/attempt=<uuid>``. A batch
replayed after a failure writes a new attempt beside the old one instead of
deleting anything; since a replay reads the same offsets from the same state,
all complete attempts of a batch hold the same rows, and readers use exactly
one of them (the smallest attempt id). A keyed table is a batch log of upserts
read back as the latest row per key.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class BatchLog:
    """An append-only table with one folder per micro-batch.

    ``partition_by`` names columns of the schema that also partition each
    batch's folder (for example a day), so readers that filter on them skip
    the other folders.

    With ``merge_every`` set to m, every m batches are also written together, as are every
    m of those, and so on. Readers take the longest merged runs there are, so they open a
    number of folders that grows with the logarithm of the number of batches.
    """

    def __init__(self, path: str, schema: T.StructType, partition_by: list[str] | None = None,
                 merge_every: int | None = None):
        self.path = path
        self.merged = os.path.join(path, "merged")
        self.schema = schema
        self.partition_by = partition_by or []
        self.merge_every = merge_every

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._save(df.select(*self.schema.fieldNames()), os.path.join(self.path, f"batch_id={int(batch_id)}"))
        size = self.merge_every
        while size and (batch_id + 1) % size == 0:
            first = batch_id + 1 - size
            self._save(self.read(df.sparkSession, first, batch_id), os.path.join(self.merged, f"size={size}", f"first={first}"))
            size *= self.merge_every

    def _save(self, rows: DataFrame, folder: str) -> None:
        writer = rows.write.option("compression", "zstd")
        writer = writer.partitionBy(*self.partition_by) if self.partition_by else writer
        writer.parquet(os.path.join(folder, f"attempt={uuid.uuid4().hex}"))

    def folders(self, spark: SparkSession, first: int | None = None, last: int | None = None) -> tuple[list[str], list[str]]:
        """The folders that hold each batch from ``first`` to ``last`` once: of single batches, of merged runs.

        This is a listing of folders; no data is read.
        """
        batches = _numbered(spark, self.path, "batch_id")
        runs = {size: _numbered(spark, folder, "first") for size, folder in _numbered(spark, self.merged, "size").items()}
        single, merged, covered = [], [], -1
        for batch in sorted(batches):
            if batch <= covered or (first is not None and batch < first) or (last is not None and batch > last):
                continue
            for size in sorted(runs, reverse=True):
                fits = batch in runs[size] and (last is None or batch + size - 1 <= last)
                if fits and (run := _complete(spark, runs[size][batch])):
                    merged.append(run)
                    covered = batch + size - 1
                    break
            else:
                if attempt := _complete(spark, batches[batch]):
                    single.append(attempt)
        return single, merged

    def read(self, spark: SparkSession, first: int | None = None, last: int | None = None) -> DataFrame:
        """Every batch from ``first`` to ``last`` (inclusive) once, with its ``batch_id``."""
        full = T.StructType(list(self.schema.fields) + [T.StructField("batch_id", T.LongType())])
        names = full.fieldNames()
        single, merged = self.folders(spark, first, last)
        parts = [spark.read.schema(full).option("basePath", base).parquet(*folders).select(*names)
                 for base, folders in ((self.path, single), (self.merged, merged)) if folders]
        return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], full)


class KeyedTable:
    """A table updated in place by key: a batch log of upserts plus snapshots.

    Every ``compact_every`` batches the latest row of every key is written as a
    snapshot, so a reader combines the newest complete snapshot with at most
    ``compact_every`` later batches instead of the whole history. Nothing is
    deleted; older batches simply stop being read.

    With ``combined``, an aggregate for each value column, the rows of a key are parts that
    these put together, and none replaces another. A stream can then write what each batch
    adds and needs no state of its own.
    """

    def __init__(self, path: str, schema: T.StructType, keys: list[str], compact_every: int = 50,
                 combined: list[Column] | None = None):
        self.log = BatchLog(os.path.join(path, "upserts"), schema)
        self.snapshots = os.path.join(path, "snapshots")
        self.schema = schema
        self.keys = keys
        self.values = [f for f in schema.fieldNames() if f not in keys]
        self.compact_every = compact_every
        self.combined = combined

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Add or replace the rows of ``df``, which has each key at most once."""
        self.log.write(df, batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            spark = df.sparkSession
            target = os.path.join(self.snapshots, f"upto={int(batch_id)}", f"attempt={uuid.uuid4().hex}")
            self.read(spark, upto=batch_id).write.option("compression", "zstd").parquet(target)

    def _latest_snapshot(self, spark: SparkSession, upto: int | None) -> tuple[int, str] | None:
        found = _numbered(spark, self.snapshots, "upto")
        for n in sorted(found, reverse=True):
            if (upto is None or n <= upto) and (attempt := _complete(spark, found[n])):
                return n, attempt
        return None

    def read(self, spark: SparkSession, upto: int | None = None,
             only: DataFrame | None = None, together: list[str] | None = None) -> DataFrame:
        """The latest or combined row of every key (as of batch ``upto`` when given).

        ``only`` restricts the read to rows whose key columns it holds; the
        restriction is applied before rows are combined per key.
        ``together`` names key columns that a later step groups or orders rows by. Rows are
        dealt out by these alone, so that step needs no shuffle of its own.
        """
        n, folder = self._latest_snapshot(spark, upto) or (-1, None)
        rows = self.log.read(spark, first=n + 1, last=upto)
        parts = len(self.log.folders(spark, first=n + 1, last=upto)[0])
        if folder:
            base = spark.read.schema(self.schema).parquet(folder).withColumn("batch_id", F.lit(n).cast("long"))
            rows = base.unionByName(rows) if parts else base
            parts += 1
        if only is not None:
            rows = rows.join(only, only.columns, "left_semi")
        if parts == 1:  # a single batch or snapshot has each key once
            return rows.select(*self.schema.fieldNames())
        if together:
            rows = rows.repartition(*together)
        if self.combined:
            return rows.groupBy(*self.keys).agg(*self.combined)
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*self.values), "batch_id").alias("row"))
        return latest.select(*self.keys, *[F.col("row")[v].alias(v) for v in self.values])


def _numbered(spark: SparkSession, path: str, name: str) -> dict[int, str]:
    """The folders ``<name>=<number>`` of ``path`` by their number."""
    found = (folder.rstrip("/").rsplit("/", 1)[-1].split("=", 1) + [folder] for folder in _list_dirs(spark, path))
    return {int(f[1]): f[2] for f in found if f[0] == name}


def _complete(spark: SparkSession, folder: str) -> str | None:
    """The smallest attempt in ``folder`` whose write committed, as its ``_SUCCESS`` marker tells.

    A write cut short by a failure is never read.
    """
    return next((a for a in sorted(_list_dirs(spark, folder)) if _exists(spark, os.path.join(a, "_SUCCESS"))), None)


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of ``path`` (none when it does not exist)."""
    if not _exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().toString() for st in fs.listStatus(hadoop_path) if st.isDirectory()]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Start a stream, process everything available now, and stop.

    Run again with the same ``checkpoint`` to pick up input that arrived since.
    """
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
