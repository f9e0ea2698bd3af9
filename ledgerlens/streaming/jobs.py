"""Streaming jobs: ingest, running totals, scam revenue, round trips and alerts.

Each job is a pair of functions: ``run_*`` processes whatever input is
available under a state folder (the checkpoint and sink tables live there) and
can be run again to continue, and ``read_*`` returns the current result from
that state folder. Sources are Parquet folders read with their declared
schema; ``table_source`` streams one table of a data folder.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import tables
from ledgerlens.functions import is_transfer, utc_day, utc_month, wei_sum
from ledgerlens.operators import addresses as address_ops
from ledgerlens.operators import scams as scam_ops
from ledgerlens.operators import wash as wash_ops
from ledgerlens.operators.common import bounded_broadcast
from ledgerlens.operators.topk import top_k
from ledgerlens.sources import dumps
from ledgerlens.streaming.sinks import BatchLog, KeyedTable, run_until_caught_up


def source(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
           max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder`` (optionally those matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_source(spark: SparkSession, data_dir: str, schema: T.StructType, table: str) -> DataFrame:
    """A stream of one table: the part files of its folder, or its single file."""
    path = f"{data_dir}/{table}.parquet"
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    if where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory():
        return source(spark, path, schema)
    return source(spark, data_dir, schema, f"{table}.parquet")


def _state(state_dir: str, name: str) -> str:
    return os.path.join(state_dir, name)


# -- ingest -------------------------------------------------------------------

TYPED_TX = T.StructType([T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType())]
                        + list(tables.TRANSACTIONS.fields))
QUARANTINE = T.StructType([T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType()),
                           T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())])


def run_ingest_transactions(spark: SparkSession, lines: DataFrame, state_dir: str) -> None:
    """Parse streamed dump lines into typed transactions and a quarantine."""
    for name, rows in (("transactions", dumps.read_transactions(lines)),
                       ("quarantine", dumps.transactions_quarantine(lines))):
        run_until_caught_up(rows.writeStream.format("parquet").option("path", _state(state_dir, name)),
                            _state(state_dir, f"{name}_checkpoint"))


def read_ingested_transactions(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.schema(TYPED_TX).parquet(_state(state_dir, "transactions"))


def read_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.schema(QUARANTINE).parquet(_state(state_dir, "quarantine"))


# -- running totals -----------------------------------------------------------

def _run_upserts(stream: DataFrame, table: KeyedTable, state_dir: str,
                 rows_of: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> None:
    """Upsert each batch of ``stream``, or what ``rows_of`` makes of it."""
    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(rows_of(batch), batch_id)
    run_until_caught_up(stream.writeStream.outputMode("update").foreachBatch(write),
                        _state(state_dir, "checkpoint"))


MONTHLY_COUNT = T.StructType([T.StructField("month", T.DateType()),
                              T.StructField("tx_count", T.LongType())])
RECEIVED = T.StructType([T.StructField("address", T.StringType()),
                         T.StructField("total_value", tables.WEI)])
MINERS = T.StructType([T.StructField("miner", T.StringType()), T.StructField("total_size", T.LongType()),
                       T.StructField("blocks", T.LongType())])
DAILY = T.StructType([T.StructField("day", T.DateType()), T.StructField("total_value", tables.WEI)])
BUSY_HOURS = T.StructType([
    T.StructField("address", T.StringType()), T.StructField("hour", T.LongType()),
    T.StructField("first_leg", T.TimestampType()), T.StructField("last_leg", T.TimestampType()),
    T.StructField("legs", T.LongType()), T.StructField("received", tables.WEI), T.StructField("sent", tables.WEI)])
SCAM_MONTHLY = T.StructType([T.StructField("scam_id", T.LongType()), T.StructField("month", T.DateType()),
                             T.StructField("total_value", tables.WEI)])


def _table(state_dir: str, schema: T.StructType, keys: list[str]) -> KeyedTable:
    return KeyedTable(_state(state_dir, "table"), schema, keys)


def run_monthly_tx_count(spark: SparkSession, tx: DataFrame, state_dir: str) -> None:
    """Transactions per UTC month, late rows included."""
    agg = (tx.where(F.col("block_timestamp").isNotNull())
           .groupBy(utc_month("block_timestamp").alias("month"))
           .agg(F.count(F.lit(1)).alias("tx_count")))
    _run_upserts(agg, _table(state_dir, MONTHLY_COUNT, ["month"]), state_dir)


def read_monthly_tx_count(spark: SparkSession, state_dir: str) -> DataFrame:
    return _table(state_dir, MONTHLY_COUNT, ["month"]).read(spark)


def run_received_totals(spark: SparkSession, tx: DataFrame, state_dir: str) -> None:
    """Running exact Wei received per recipient."""
    agg = (tx.where(is_transfer()).groupBy(F.col("to_address").alias("address"))
           .agg(wei_sum("value").alias("total_value")))
    _run_upserts(agg, _table(state_dir, RECEIVED, ["address"]), state_dir)


def read_received_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    return _table(state_dir, RECEIVED, ["address"]).read(spark)


def run_miner_totals(spark: SparkSession, blocks: DataFrame, state_dir: str) -> None:
    """Running bytes and blocks per miner."""
    agg = (blocks.where(F.col("size").isNotNull()).groupBy("miner")
           .agg(F.sum("size").alias("total_size"), F.count(F.lit(1)).alias("blocks")))
    _run_upserts(agg, _table(state_dir, MINERS, ["miner"]), state_dir)


def read_miner_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    return _table(state_dir, MINERS, ["miner"]).read(spark)


def _busy_hours(state_dir: str) -> tuple[str, KeyedTable]:
    """State folder and table for one width of :func:`busy_hours`, as sums of different widths don't mix."""
    state = _state(state_dir, f"by_{address_ops.QUIET_HOURS}_hours")
    return state, KeyedTable(_state(state, "table"), BUSY_HOURS, ["address", "hour"], combined=address_ops.combined_hours())


def run_address_sessions(spark: SparkSession, tx: DataFrame, state_dir: str) -> None:
    """Each address's legs summed up by day, from which its sessions follow.

    A batch only adds its own sums, and they are put together when sessions are read. A late
    leg changes its day only, so sessions that it extends or joins come out right.
    """
    state, table = _busy_hours(state_dir)
    _run_upserts(tx, table, state, lambda batch: address_ops.busy_hours(wash_ops.ledger_legs(batch)))


def read_address_sessions(spark: SparkSession, state_dir: str) -> DataFrame:
    return address_ops.sessions_of(_busy_hours(state_dir)[1].read(spark, together=["address"]))


def run_daily_value(spark: SparkSession, tx: DataFrame, state_dir: str) -> None:
    """Running exact Wei moved by non-zero transfers per UTC day."""
    agg = (tx.where(is_transfer() & F.col("block_timestamp").isNotNull())
           .groupBy(utc_day("block_timestamp").alias("day"))
           .agg(wei_sum("value").alias("total_value")))
    _run_upserts(agg, _table(state_dir, DAILY, ["day"]), state_dir)


def read_daily_value(spark: SparkSession, state_dir: str) -> DataFrame:
    return _table(state_dir, DAILY, ["day"]).read(spark)


def run_scam_revenue(spark: SparkSession, tx: DataFrame, registry: DataFrame, state_dir: str) -> None:
    """Running revenue per scam and UTC month against a fixed registry.

    The owner table is computed once from the registry and broadcast into the
    stream-static join, so each micro-batch only aggregates its payments.
    """
    owners = bounded_broadcast(scam_ops.owners_of(registry))
    paid = (tx.where((F.col("value") > 0) & F.col("block_timestamp").isNotNull())
            .join(owners, tx["to_address"] == owners["address"], "inner"))
    agg = (paid.groupBy("scam_id", utc_month("block_timestamp").alias("month"))
           .agg(wei_sum("value").alias("total_value")))
    _run_upserts(agg, _table(state_dir, SCAM_MONTHLY, ["scam_id", "month"]), state_dir)


def read_scam_revenue(spark: SparkSession, state_dir: str) -> DataFrame:
    return _table(state_dir, SCAM_MONTHLY, ["scam_id", "month"]).read(spark)


def run_top_contracts(spark: SparkSession, tx: DataFrame, contracts: DataFrame, state_dir: str) -> None:
    """Running received totals; the contract filter and ranking are applied when read.

    Filtering to listed contracts inside the stream would join raw transfers
    with the contract list in every micro-batch, where adaptive execution
    cannot split a busy contract's partition. The stream therefore keeps the
    totals of every recipient (combined map-side), and :func:`read_top_contracts`
    joins the one-row-per-address totals with the list. The contract list is
    passed here to state the job's inputs and is read again when ranking.
    """
    run_received_totals(spark, tx, state_dir)


def read_top_contracts(spark: SparkSession, state_dir: str, contracts: DataFrame,
                       k: int = 10) -> DataFrame:
    """The k listed contracts with the largest running totals."""
    totals = _table(state_dir, RECEIVED, ["address"]).read(spark)
    listed = totals.join(contracts.select("address"), "address", "left_semi")
    return top_k(listed.where(F.col("total_value") != 0), "total_value", ["address"], k)


# -- round trips and alerts ---------------------------------------------------

#: Batches of transfers that are merged into one folder, and so on with the merged ones.
MERGE_EVERY = 16

#: Transfers kept for late legs. State folders from before transfers were kept whole hold each
#: leg by itself, in ``address`` and ``direction``.
TRANSFERS = T.StructType([T.StructField("from_address", T.StringType()), T.StructField("to_address", T.StringType()),
                          T.StructField("address", T.StringType()), T.StructField("direction", T.StringType()),
                          T.StructField("value", tables.WEI), T.StructField("block_timestamp", T.TimestampType()),
                          T.StructField("block_number", T.LongType()), T.StructField("month", T.DateType())])
SUMMARIES = T.StructType([
    T.StructField("address", T.StringType()), T.StructField("chunk", T.LongType()),
    T.StructField("m", T.LongType()), T.StructField("first_d", T.IntegerType()),
    T.StructField("last_d", T.IntegerType()), T.StructField("f", T.IntegerType()),
    T.StructField("last_local_anchor", T.IntegerType()), T.StructField("closes_after", T.LongType()),
    T.StructField("last_closes", T.BooleanType()), T.StructField("in_value", tables.WEI),
    T.StructField("out_value", tables.WEI)])
CYCLES = T.StructType([T.StructField("address", T.StringType()), T.StructField("cycles", T.LongType()),
                       T.StructField("total_in", tables.WEI), T.StructField("total_out", tables.WEI),
                       T.StructField("timed_legs", T.LongType())])
ALERTS = T.StructType([T.StructField("address", T.StringType()), T.StructField("cycles", T.LongType()),
                       T.StructField("total_in", tables.WEI), T.StructField("total_out", tables.WEI),
                       T.StructField("alerted_in_batch", T.LongType())])


def kept_legs(kept: DataFrame) -> DataFrame:
    """The legs of logged transfers, and those that were logged by themselves."""
    single = kept.where(F.col("direction").isNotNull())
    legs = wash_ops.ledger_legs(kept)
    return legs.unionByName(single.select(legs.columns))


def run_round_trips(spark: SparkSession, tx: DataFrame, state_dir: str, min_cycles: int = 11,
                    tolerance_pct: int = 5, chunk_seconds: int = wash_ops.CHUNK_SECONDS) -> None:
    """Maintain cycle counts and flows per address, and raise wash-trading alerts.

    A late leg changes the order of its address's sequence, but only inside
    its own time chunk. So every transfer is kept in a log partitioned by month, once
    for both its legs; each batch re-summarises just the (address, chunk) pairs it touched,
    reading only the months it touched, and upserts those chunk summaries. The
    touched addresses are then stitched again from their chunk summaries - a
    few rows per active hour, even for an exchange - and their counts upserted.
    An address that meets the cycle and balance tests for the first time is
    alerted. Past transfers and alerts are merged as they grow, so a batch opens few
    folders however long the stream has run.
    """
    log = BatchLog(_state(state_dir, "legs"), TRANSFERS, partition_by=["month"], merge_every=MERGE_EVERY)
    summaries = KeyedTable(_state(state_dir, "chunks"), SUMMARIES, ["address", "chunk"])
    counts = KeyedTable(_state(state_dir, "cycles"), CYCLES, ["address"])
    alerts = KeyedTable(_state(state_dir, "alerts"), ALERTS, ["address"])

    def placed(legs: DataFrame) -> DataFrame:
        return (legs.withColumn("chunk", wash_ops.leg_chunk(chunk_seconds))
                .withColumn("month", utc_month("block_timestamp")))

    def continued(fresh: DataFrame, batch_id: int) -> DataFrame:
        touched = fresh.select("address", "chunk", "month").distinct().persist()
        try:
            months = [r["month"] for r in touched.select("month").distinct().collect()]
            in_months = F.col("month").isin([m for m in months if m is not None])
            if None in months:
                in_months = in_months | F.col("month").isNull()
            history = placed(kept_legs(log.read(spark, last=batch_id - 1).where(in_months)))
            keys = touched.select("address", "chunk").distinct()
            same_chunk = ((history["address"] == keys["address"])
                          & history["chunk"].eqNullSafe(keys["chunk"]))
            legs = fresh.unionByName(history.join(keys, same_chunk, "left_semi"))
            summaries.upsert(wash_ops.chunk_summaries(legs, chunk_seconds), batch_id)
        finally:
            touched.unpersist()
        return wash_ops.stitch_chunks(summaries.read(spark, only=fresh.select("address").distinct()))

    def write(batch: DataFrame, batch_id: int) -> None:
        none = F.lit(None).cast("string")
        log.write(batch.withColumns({"address": none, "direction": none, "month": utc_month("block_timestamp")}), batch_id)
        fresh = placed(wash_ops.ledger_legs(log.read(spark, first=batch_id, last=batch_id)))
        if not any(log.folders(spark, last=batch_id - 1)):
            # Nothing came before, so these legs are all there are of every chunk and address.
            summaries.upsert(wash_ops.chunk_summaries(fresh, chunk_seconds), batch_id)
            updated = wash_ops.stitch_chunks(summaries.log.read(spark, first=batch_id, last=batch_id)).persist()
        else:
            updated = continued(fresh, batch_id).persist()
        try:
            counts.upsert(updated, batch_id)
            scaled_in = F.col("total_in") * F.lit(100)
            passing = updated.where(
                (F.col("timed_legs") > 0) & (F.col("cycles") >= min_cycles)
                & (F.col("total_out") * F.lit(100 - tolerance_pct) < scaled_in)
                & (scaled_in < F.col("total_out") * F.lit(100 + tolerance_pct)))
            earlier = alerts.read(spark, upto=batch_id - 1, only=passing.select("address")).select("address")
            alerts.upsert(passing.join(earlier, "address", "left_anti")
                          .withColumn("alerted_in_batch", F.lit(batch_id).cast("long")), batch_id)
        finally:
            updated.unpersist()

    positive = tx.where(is_transfer(positive=True))
    run_until_caught_up(positive.writeStream.foreachBatch(write), _state(state_dir, "checkpoint"))


def read_round_trip_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    counts = KeyedTable(_state(state_dir, "cycles"), CYCLES, ["address"]).read(spark)
    return counts.where(F.col("timed_legs") > 0).select("address", "cycles")


def read_wash_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each alerted address once, with the batch that first flagged it."""
    return KeyedTable(_state(state_dir, "alerts"), ALERTS, ["address"]).read(spark)
