"""Streaming queries over a folder of tables.

Each function streams one table of ``data_dir`` through its job into a new
state folder under the session's checkpoint folder, processes everything
available and returns the resulting table. Production jobs call the
``ledgerlens.streaming.jobs`` functions with a long-lived state folder instead,
and run them again (or on a schedule) to take in new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import tables
from ledgerlens.session import scratch_dir
from ledgerlens.streaming import jobs


def _tx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.table_source(spark, data_dir, tables.TRANSACTIONS, "eth_transactions")


def stream_ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transactions parsed from streamed dump lines, once per line."""
    state = scratch_dir(spark, "stream_ingest_transactions")
    lines = jobs.table_source(spark, data_dir, tables.DUMP_LINES, "dump_lines")
    jobs.run_ingest_transactions(spark, lines, state)
    return jobs.read_ingested_transactions(spark, state)


def stream_monthly_tx_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly transaction counts kept by a stream."""
    state = scratch_dir(spark, "stream_monthly_tx_count")
    jobs.run_monthly_tx_count(spark, _tx_stream(spark, data_dir), state)
    return jobs.read_monthly_tx_count(spark, state)


def stream_received_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running received totals per address kept by a stream."""
    state = scratch_dir(spark, "stream_received_totals")
    jobs.run_received_totals(spark, _tx_stream(spark, data_dir), state)
    return jobs.read_received_totals(spark, state)


def stream_miner_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running bytes mined per miner kept by a stream of blocks."""
    state = scratch_dir(spark, "stream_miner_totals")
    blocks = jobs.table_source(spark, data_dir, tables.BLOCKS, "eth_blocks")
    jobs.run_miner_totals(spark, blocks, state)
    return jobs.read_miner_totals(spark, state)


def stream_address_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of trading per address kept by a stream."""
    state = scratch_dir(spark, "stream_address_sessions")
    jobs.run_address_sessions(spark, _tx_stream(spark, data_dir), state)
    return jobs.read_address_sessions(spark, state)


def stream_daily_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily transfer value kept by a stream."""
    state = scratch_dir(spark, "stream_daily_value")
    jobs.run_daily_value(spark, _tx_stream(spark, data_dir), state)
    return jobs.read_daily_value(spark, state)


def stream_scam_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly scam revenue kept by a stream against the registry."""
    state = scratch_dir(spark, "stream_scam_revenue")
    jobs.run_scam_revenue(spark, _tx_stream(spark, data_dir), tables.scam_registry(spark, data_dir), state)
    return jobs.read_scam_revenue(spark, state)


def stream_top_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten contracts by Wei received, from totals kept by a stream."""
    state = scratch_dir(spark, "stream_top_contracts")
    contracts = tables.contracts(spark, data_dir)
    jobs.run_top_contracts(spark, _tx_stream(spark, data_dir), contracts, state)
    return jobs.read_top_contracts(spark, state, contracts)


def stream_round_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip cycle counts per address kept by a stream."""
    state = scratch_dir(spark, "stream_round_trips")
    jobs.run_round_trips(spark, _tx_stream(spark, data_dir), state)
    return jobs.read_round_trip_counts(spark, state)


def stream_wash_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses flagged as wash-trading suspects by the streaming screen."""
    state = scratch_dir(spark, "stream_round_trips")
    jobs.run_round_trips(spark, _tx_stream(spark, data_dir), state)
    return jobs.read_wash_alerts(spark, state)
