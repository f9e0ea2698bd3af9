"""Streams fed in pieces, stopped and resumed, must end where the batch jobs are."""

import os
from functools import partial

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from ledgerlens import tables
from ledgerlens.functions import is_transfer, utc_month
from ledgerlens.operators import addresses
from ledgerlens.operators import contracts as cops
from ledgerlens.operators import miners as mops
from ledgerlens.operators import scams as sops
from ledgerlens.operators import wash as wops
from ledgerlens.operators import activity as aops
from ledgerlens.operators import transfers as tops
from ledgerlens.sources import dumps
from ledgerlens.streaming import jobs
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, spark_rows

PIECES = 3


def _pieces(df, key_cols):
    """Split a table into arrival pieces (identical rows arrive together)."""
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(PIECES))
    return [df.where(bucket == i) for i in range(PIECES)]


def _feed_and_run(spark, df, key_cols, schema, tmp_out, run):
    """Write pieces one at a time into a source folder; run the job after each."""
    src = os.path.join(tmp_out, "source")
    state = os.path.join(tmp_out, "state")
    for i, piece in enumerate(_pieces(df, key_cols)):
        piece.coalesce(1).write.parquet(os.path.join(src, f"piece={i}"))
        stream = jobs.source(spark, os.path.join(src, "*"), schema)
        run(stream, state)
    return state


@pytest.fixture(scope="module")
def tx(spark):
    return tables.transactions(spark, data_dir("odd"))


def test_monthly_counts_survive_restarts(spark, tx, tmp_out):
    state = _feed_and_run(spark, tx, tx.columns, tables.TRANSACTIONS, tmp_out,
                          lambda s, st: jobs.run_monthly_tx_count(spark, s, st))
    assert_same_rows(spark_rows(jobs.read_monthly_tx_count(spark, state)),
                     spark_rows(aops.monthly_tx_count(tx)))


def test_received_totals_and_top_contracts(spark, tx, tmp_out):
    contracts = tables.contracts(spark, data_dir("odd"))
    state = _feed_and_run(spark, tx, tx.columns, tables.TRANSACTIONS, tmp_out,
                          lambda s, st: jobs.run_received_totals(spark, s, st))
    assert_same_rows(spark_rows(jobs.read_received_totals(spark, state)),
                     spark_rows(tops.received_totals(tx)))
    state2 = _feed_and_run(spark, tx, tx.columns, tables.TRANSACTIONS, os.path.join(tmp_out, "top"),
                           lambda s, st: jobs.run_top_contracts(spark, s, contracts, st))
    assert_same_rows(spark_rows(jobs.read_top_contracts(spark, state2, contracts)),
                     spark_rows(cops.top_contracts(tx, contracts)))


def test_daily_value_and_scam_revenue(spark, tx, tmp_out):
    state = _feed_and_run(spark, tx, tx.columns, tables.TRANSACTIONS, tmp_out,
                          lambda s, st: jobs.run_daily_value(spark, s, st))
    assert_same_rows(spark_rows(jobs.read_daily_value(spark, state)), spark_rows(tops.daily_value(tx)))
    registry = tables.scam_registry(spark, data_dir("odd"))
    state2 = _feed_and_run(spark, tx, tx.columns, tables.TRANSACTIONS, os.path.join(tmp_out, "scam"),
                           lambda s, st: jobs.run_scam_revenue(spark, s, registry, st))
    want = (sops.scam_payments(tx, sops.owners_of(registry)).where(F.col("month").isNotNull())
            .groupBy("scam_id", "month").agg(F.sum("value").alias("total_value")))
    assert_same_rows(spark_rows(jobs.read_scam_revenue(spark, state2)), spark_rows(want))


def test_miner_totals(spark, tmp_out):
    blocks = tables.blocks(spark, data_dir("odd"))
    state = _feed_and_run(spark, blocks, ["number"], tables.BLOCKS, tmp_out,
                          lambda s, st: jobs.run_miner_totals(spark, s, st))
    assert_same_rows(spark_rows(jobs.read_miner_totals(spark, state)),
                     spark_rows(mops.miner_totals(blocks)))


def test_round_trips_reorder_late_legs(spark, tmp_out):
    tx = tables.transactions(spark, data_dir("sf0.001"))
    state = _feed_and_run(spark, tx, tx.columns, tables.TRANSACTIONS, tmp_out,
                          lambda s, st: jobs.run_round_trips(spark, s, st, min_cycles=2,
                                                             chunk_seconds=600))
    assert_same_rows(spark_rows(jobs.read_round_trip_counts(spark, state)),
                     spark_rows(wops.round_trip_counts(wops.ledger_legs(tx))))
    alerts = {r["address"] for r in jobs.read_wash_alerts(spark, state).collect()}
    final = {r["address"] for r in wops.wash_trade_suspects(tx, min_cycles=2).collect()}
    # every address passing at the end was alerted at some point
    assert final <= alerts


def test_transfers_are_logged_once_and_legs_logged_before_still_count(spark, tmp_out):
    tx = tables.transactions(spark, data_dir("odd"))
    source = os.path.join(tmp_out, "source")

    def run(stream, state):
        jobs.run_round_trips(spark, stream, state, chunk_seconds=600)
        single = os.path.join(state, "legs", "batch_id=0", "attempt=0")
        if not os.path.exists(single):  # as a state folder that holds each leg by itself
            first = wops.ledger_legs(spark.read.schema(tables.TRANSACTIONS).parquet(os.path.join(source, "piece=0")))
            first.withColumn("month", utc_month("block_timestamp")).write.partitionBy("month").parquet(single)

    state = _feed_and_run(spark, tx, tx.columns, tables.TRANSACTIONS, tmp_out, run)
    last = spark.read.parquet(os.path.join(source, f"piece={PIECES - 1}"))
    logged = spark.read.parquet(os.path.join(state, "legs", f"batch_id={PIECES - 1}"))
    assert logged.count() == last.where(is_transfer(positive=True)).count() > 0
    assert_same_rows(spark_rows(jobs.read_round_trip_counts(spark, state)),
                     spark_rows(wops.round_trip_counts(wops.ledger_legs(tx))))


def test_ingest_is_exactly_once(spark, tmp_out):
    lines = tables.dump_lines(spark, data_dir("odd"))
    state = _feed_and_run(spark, lines, ["file", "line_no"], tables.DUMP_LINES, tmp_out,
                          lambda s, st: jobs.run_ingest_transactions(spark, s, st))
    got = jobs.read_ingested_transactions(spark, state)
    assert_same_rows(spark_rows(got), spark_rows(dumps.read_transactions(lines)))
    assert got.groupBy("file", "line_no").count().where("count > 1").count() == 0
    assert_same_rows(spark_rows(jobs.read_quarantine(spark, state)),
                     spark_rows(dumps.transactions_quarantine(lines)))


def test_ingested_tables_are_plain_parquet(spark, tmp_out):
    lines = tables.dump_lines(spark, data_dir("odd"))
    for name, arrived in (("some", lines), ("none", lines.limit(0))):
        source, state = os.path.join(tmp_out, name, "source"), os.path.join(tmp_out, name, "state")
        arrived.write.parquet(source)
        for _ in range(2):  # the second run finds nothing new
            jobs.run_ingest_transactions(spark, jobs.source(spark, source, tables.DUMP_LINES), state)
        assert_same_rows(spark_rows(jobs.read_quarantine(spark, state)),
                         spark_rows(dumps.transactions_quarantine(arrived)))
        assert_same_rows(spark_rows(jobs.read_ingested_transactions(spark, state)),
                         spark_rows(dumps.read_transactions(arrived)))
    written = spark.read.parquet(os.path.join(tmp_out, "some", "state", "transactions"))
    assert_same_rows(spark_rows(written), spark_rows(dumps.read_transactions(lines)))


def test_keyed_table_snapshots_keep_latest_values(spark, tmp_out):
    from ledgerlens.streaming.sinks import KeyedTable
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    table = KeyedTable(os.path.join(tmp_out, "t"), schema, ["k"], compact_every=3)
    expected = {}
    for batch in range(8):
        rows = [(f"k{(batch * 3 + i) % 5}", batch * 10 + i) for i in range(2)]
        for k, v in rows:
            expected[k] = v
        table.upsert(spark.createDataFrame(rows, schema), batch)
    assert os.path.isdir(os.path.join(tmp_out, "t", "snapshots", "upto=5"))
    assert {r["k"]: r["v"] for r in table.read(spark).collect()} == expected
    # a batch replayed after a snapshot leaves the answer unchanged
    table.upsert(spark.createDataFrame([("k0", 999)], schema), 8)
    table.upsert(spark.createDataFrame([("k0", 999)], schema), 8)
    expected["k0"] = 999
    assert {r["k"]: r["v"] for r in table.read(spark).collect()} == expected


def test_keyed_table_combines_rows_only_when_keys_can_repeat(spark, tmp_out, capsys):
    from ledgerlens.streaming.sinks import KeyedTable
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    table = KeyedTable(os.path.join(tmp_out, "t"), schema, ["k"], compact_every=2)
    expected = {}
    for batch, shuffles in enumerate((0, 0, 1, 0)):  # the second and fourth end in a snapshot
        rows = [("a", batch), (None, batch + 10), (f"k{batch}", None)]
        expected |= dict(rows)
        table.upsert(spark.createDataFrame(rows, schema), batch)
        table.upsert(spark.createDataFrame(rows, schema), batch)  # a replay changes nothing
        table.read(spark).explain()
        assert capsys.readouterr().out.count("Exchange ") == shuffles
        assert sorted(map(str, table.read(spark).collect())) == sorted(str(Row(k=k, v=v)) for k, v in expected.items())
        found = table.read(spark, only=spark.createDataFrame([("a",), (None,)], "k string")).collect()
        assert found == [Row(k="a", v=batch)]


def test_merged_batches_are_read_once(spark, tmp_out):
    from ledgerlens.streaming.sinks import BatchLog
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("v", T.LongType()), T.StructField("part", T.LongType())])
    log = BatchLog(os.path.join(tmp_out, "log"), schema, partition_by=["part"], merge_every=3)

    def held(first=None, last=None):
        return sorted((r.batch_id, r.v, r.part) for r in log.read(spark, first, last).collect())

    rows = lambda b: spark.createDataFrame([(b * 10, b % 2), (b * 10 + 1, 7)], schema).coalesce(1)
    want = lambda first, last: sorted((b, v, p) for b in range(first, last + 1) for v, p in ((b * 10, b % 2), (b * 10 + 1, 7)))
    for batch in range(14):
        log.write(rows(batch), batch)
        if batch in (8, 11):  # a batch that is replayed after a failure changes nothing
            log.write(rows(batch), batch)
    assert held() == want(0, 13) and held(2, 10) == want(2, 10) and held(last=7) == want(0, 7)
    single, merged = log.folders(spark)
    assert len(single) == 2 and len(merged) == 2  # 0 to 8, 9 to 11, 12 and 13
    # A merge that was cut short is not read; the runs below it are.
    for run in os.listdir(os.path.join(tmp_out, "log", "merged", "size=9", "first=0")):
        os.remove(os.path.join(tmp_out, "log", "merged", "size=9", "first=0", run, "_SUCCESS"))
    assert len(log.folders(spark)[1]) == 4 and held() == want(0, 13)


def test_round_trips_over_merged_batches(spark, tmp_out, monkeypatch):
    monkeypatch.setattr(jobs, "MERGE_EVERY", 2)
    test_round_trips_reorder_late_legs(spark, tmp_out)
    assert os.listdir(os.path.join(tmp_out, "state", "legs", "merged"))


def test_first_batch_is_not_matched_with_itself(spark, tmp_out, monkeypatch):
    read, looked_up = jobs.KeyedTable.read, []
    monkeypatch.setattr(jobs.KeyedTable, "read", lambda table, *args, **kwargs: (
        looked_up.append(table.keys), read(table, *args, **kwargs))[1])
    folder = data_dir("sf0.001")
    jobs.run_round_trips(spark, jobs.table_source(spark, folder, tables.TRANSACTIONS, "eth_transactions"), tmp_out)
    assert ["address", "chunk"] not in looked_up
    monkeypatch.undo()
    want = wops.round_trip_counts(wops.ledger_legs(tables.transactions(spark, folder)))
    assert_same_rows(spark_rows(jobs.read_round_trip_counts(spark, tmp_out)), spark_rows(want))


def test_alerts_of_one_batch_are_the_suspects(spark, tmp_out):
    folder = data_dir("sf0.01")
    jobs.run_round_trips(spark, jobs.table_source(spark, folder, tables.TRANSACTIONS, "eth_transactions"), tmp_out, min_cycles=3)
    want = wops.wash_trade_suspects(tables.transactions(spark, folder), min_cycles=3)
    got = jobs.read_wash_alerts(spark, tmp_out).select(want.columns)
    assert got.count() > 0
    assert_same_rows(spark_rows(got), spark_rows(want))


@pytest.mark.parametrize("compact_every", [2, 50])
def test_sessions_of_a_stream_are_shuffled_once_and_need_no_state_store(spark, tmp_out, capsys, monkeypatch, compact_every):
    monkeypatch.setattr(jobs, "KeyedTable", partial(jobs.KeyedTable, compact_every=compact_every))
    tx = tables.transactions(spark, data_dir("odd"))
    state = _feed_and_run(spark, tx, tx.columns, tables.TRANSACTIONS, tmp_out,
                          lambda s, st: jobs.run_address_sessions(spark, s, st))
    found = jobs.read_address_sessions(spark, state)
    found.explain()
    assert capsys.readouterr().out.count("Exchange ") == 1
    assert_same_rows(spark_rows(found), spark_rows(addresses.address_sessions(wops.ledger_legs(tx))))
    assert not [folder for folder, _, _ in os.walk(state) if folder.endswith("checkpoint/state")]
