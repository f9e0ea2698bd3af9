"""Runnable jobs: compute a query over a data folder and write its outputs.

Every job writes its typed result as Parquet under ``<out>/table``. Jobs that
publish text also write it under ``<out>/<name>`` in the layout the analysis
uses (see :mod:`ledgerlens.sources.results`); readers of raw input also write
what they rejected, with the reason, so no line disappears silently.
"""

from __future__ import annotations

import inspect
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import tables
from ledgerlens.plans import (activity, addresses, approx, clustering, contracts, graph, io, miners, prices,
                              scams, wash)
from ledgerlens.sources import dumps, registry, results

Writer = Callable[[SparkSession, str, DataFrame, str], None]


def _text(render: Callable[[DataFrame], DataFrame], folder: str = "report") -> Writer:
    def write(spark: SparkSession, data_dir: str, df: DataFrame, out: str) -> None:
        render(df).write.text(os.path.join(out, folder))
    return write


def _layout(layout: str, key: str | None = None, value: str | None = None,
            separator: str = ",") -> Writer:
    return _text(lambda df: results.render(df, layout, key, value, separator))


def _labelled(fmt: str, label: str, values: list[str]) -> Writer:
    return _text(lambda df: results.labelled_lines(df, F.date_format(label, fmt), values))


def _csv(folder: str = "csv") -> Writer:
    def write(spark, data_dir, df, out):
        results.write_csv(df, os.path.join(out, folder))
    return write


def _quarantine(reject: Callable[[DataFrame], DataFrame]) -> Writer:
    def write(spark, data_dir, df, out):
        reject(tables.dump_lines(spark, data_dir)).write.parquet(os.path.join(out, "quarantine"))
    return write


def _unparsed_documents(spark, data_dir, df, out):
    bad = registry.unparsed_documents(tables.registry_docs(spark, data_dir))
    bad.write.parquet(os.path.join(out, "unparsed_documents"))
    print(f"registry documents that did not parse: {bad.count()}")


def _scam_lines(spark, data_dir, df, out):
    per_scam = (tables.scam_registry(spark, data_dir).groupBy("id")
                .agg(F.min_by("status", "entry_address").alias("status"),
                     F.min_by("addresses", "entry_address").alias("addresses")))
    per_scam.select(registry.registry_line().alias("line")).write.text(os.path.join(out, "scams"))


def _lines_only(spark, data_dir, df, out):
    df.select("line").write.text(os.path.join(out, "lines"))


JOBS: dict[str, tuple[Callable[[SparkSession, str], DataFrame], list[Writer]]] = {
    "top_contracts": (contracts.top_contracts, [_layout("ranking", "address", "total_value")]),
    "top_miners": (miners.top_miners, [_layout("report", "miner", "total_size")]),
    "top_scams": (scams.top_scams, [_layout("ranking", "scam_id", "total_value", ", "), _scam_lines]),
    "received_totals": (activity.received_totals, [_layout("totals", "address", "total_value")]),
    "contract_totals": (contracts.contract_totals, [_layout("totals", "address", "total_value")]),
    "monthly_tx_count": (activity.monthly_tx_count, [_labelled("MM/yyyy", "month", ["tx_count"])]),
    "monthly_avg_value": (activity.monthly_avg_value, [_labelled("MM/yyyy", "month", ["avg_value"])]),
    "monthly_avg_gas_price": (activity.monthly_avg_gas_price,
                              [_labelled("MM/yyyy", "month", ["avg_gas_price"])]),
    "monthly_summary": (activity.monthly_summary,
                        [_labelled("MM/yyyy", "month", ["tx_count", "avg_value", "avg_gas_price"])]),
    "daily_value": (activity.daily_value, [_labelled("dd/MM/yyyy", "day", ["total_value"])]),
    "top_fork_gainers": (activity.top_fork_gainers, []),
    "fork_period_comparison": (activity.fork_period_comparison, []),
    "scam_monthly_revenue": (scams.scam_monthly_revenue, [_layout("series")]),
    "scam_cumulative_revenue": (scams.scam_cumulative_revenue, []),
    "offline_last_activity": (scams.offline_last_activity, [_layout("offline")]),
    "scam_shutdown_overlap": (scams.scam_shutdown_overlap, []),
    "scam_category_revenue": (scams.scam_category_revenue, []),
    "wash_trade_suspects": (wash.wash_trade_suspects,
                            [_text(lambda df: results.labelled_lines(
                                df, F.col("address"), ["cycles", "total_in", "total_out"]))]),
    "top_wash_traders": (wash.top_wash_traders, [_layout("ranking", "address", "cycles")]),
    "wash_trade_volume": (wash.wash_trade_volume, [_layout("ranking", "address", "volume")]),
    "contract_features": (contracts.contract_features, [_layout("features"), _csv()]),
    "contract_features_csv": (io.contract_features_csv, [_lines_only]),
    "contract_gas_history": (contracts.contract_gas_history, []),
    "read_transactions": (io.read_transactions, [_quarantine(dumps.transactions_quarantine)]),
    "read_blocks": (io.read_blocks, [_quarantine(dumps.blocks_quarantine)]),
    "read_contracts": (io.read_contracts, [_quarantine(dumps.contracts_quarantine)]),
    "read_scams_json": (io.read_scams_json, [_unparsed_documents]),
    "scam_registry_csv": (io.scam_registry_csv, [_unparsed_documents, _lines_only]),
    "cluster_contracts": (clustering.cluster_contracts, []),
    "cluster_profile": (clustering.cluster_profile, []),
    "silhouette_sweep": (clustering.silhouette_sweep, []),
    "approx_monthly_active_addresses": (approx.approx_monthly_active_addresses, []),
    "approx_top_recipients": (approx.approx_top_recipients, []),
    "transfer_graph_components": (graph.transfer_graph_components, []),
}


def _plain_jobs() -> None:
    """Every other query of the plan modules runs as a job that writes its table."""
    for module in (activity, addresses, approx, clustering, contracts, graph, io, miners, prices, scams, wash):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == module.__name__:
                JOBS.setdefault(name, (fn, []))


_plain_jobs()


def run_job(spark: SparkSession, name: str, data_dir: str, out_dir: str) -> DataFrame:
    """Compute job ``name`` over ``data_dir`` and write its outputs under ``out_dir``.

    ``out_dir`` must not exist yet; nothing already there is replaced.
    """
    query, writers = JOBS[name]
    df = query(spark, data_dir)
    df.write.parquet(os.path.join(out_dir, "table"))
    table = spark.read.parquet(os.path.join(out_dir, "table"))
    for write in writers:
        write(spark, data_dir, table, out_dir)
    return table
