"""Session helpers: recommended settings and the shared state folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

#: Settings every ledgerlens job relies on. Adaptive execution re-plans joins
#: from runtime sizes (broadcasting only sides measured below the threshold),
#: coalesces small shuffle partitions and splits skewed join partitions.
#: Streaming state (running totals per address) lives in RocksDB on local
#: disk, backed up to the checkpoint folder, rather than in executor memory.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, streaming state and written tables.

    It is read from ``spark.checkpoint.dir``, which a cluster points at shared
    storage. A session without that setting falls back to the folder given to
    ``SparkContext.setCheckpointDir``. Only a local session with neither gets a
    fresh private folder; on a cluster the setting is required, because a folder
    on one machine's disk does not survive the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running ledgerlens jobs")
        root = tempfile.mkdtemp(prefix="ledgerlens-")
        spark.sparkContext.setCheckpointDir(root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder as Parquet and read back.

    Cuts the lineage: a lost executor costs a read, not a recomputation. Spark
    also plans later joins from the real size of the files and can split their
    skewed partitions.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    result = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[result] = path
    return result


#: Where the frames that ``saved`` returned lie, as long as they are in use.
_written: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def forget(*frames: DataFrame) -> None:
    """Delete the files of frames that ``saved`` returned and that nothing reads any more.

    Iterative jobs call this once a later round has replaced an earlier one.
    """
    for df in frames:
        if path := _written.pop(df, None):
            where = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(where, True)
