"""Physical plans: bounded top-k, no Python in the hot path, pushdown into the scan."""

import pytest

from ledgerlens.plans import activity, contracts, miners, scams, wash
from tests.conftest import data_dir


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


@pytest.mark.parametrize("query", [contracts.top_contracts, miners.top_miners, scams.top_scams,
                                   activity.top_fork_gainers, wash.top_wash_traders])
def test_rankings_are_bounded_top_k(spark, query):
    plan = _plan(query(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # the only global ordering is the top-k itself: no range-partitioned exchange
    assert "rangepartitioning" not in plan


def test_flagship_prunes_columns_and_pushes_filters(spark):
    plan = _plan(contracts.top_contracts(spark, data_dir("sf0.001")))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line and "to_address" in line][0]
    assert "PushedFilters: [IsNotNull(to_address), Not(EqualTo(to_address,))" in scan
    assert "ReadSchema: struct<to_address:string,value:decimal(38,0)>" in scan


def test_fork_window_reaches_the_scan(spark):
    plan = _plan(activity.top_fork_gainers(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(block_timestamp," in plan and "LessThan(block_timestamp," in plan


def _shuffled_tables(plan: str) -> set[str]:
    """Tables read somewhere below a hash exchange in a plan tree string."""
    lines = plan.split("\n")
    found = set()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" not in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        for below in lines[i + 1:]:
            if len(below) - len(below.lstrip(" :+-")) <= depth:
                break
            for name in ("eth_transactions", "scam_registry", "eth_contracts"):
                if f"{name}.parquet" in below:
                    found.add(name)
    return found


def test_scam_payments_never_shuffle_the_ledger(spark):
    plan = _plan(scams.scam_payments(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "eth_transactions" not in _shuffled_tables(plan)


def test_no_python_in_batch_queries(spark):
    for query in (contracts.contract_features, wash.round_trip_counts, scams.scam_monthly_revenue,
                  activity.monthly_summary):
        plan = _plan(query(spark, data_dir("sf0.001")))
        assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_shuffle_detector_sees_an_aggregation(spark):
    plan = _plan(activity.received_totals(spark, data_dir("sf0.001")))
    assert "eth_transactions" in _shuffled_tables(plan)
