"""Laws that hold whatever the data: conservation, bounds, and independence
from partitioning and the session time zone."""

import pytest
from pyspark.sql import functions as F

from ledgerlens import tables
from ledgerlens.operators import scams as ops
from ledgerlens.operators import wash
from ledgerlens.plans import activity, contracts, scams
from ledgerlens.plans import wash as wash_q
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_inflow_equals_outflow(spark, scale):
    flows = wash_q.address_flow_totals(spark, data_dir(scale))
    total_in, total_out = flows.agg(F.sum("total_in"), F.sum("total_out")).first()
    assert total_in == total_out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cycles_never_exceed_either_side(spark, scale):
    legs = wash.ledger_legs(tables.transactions(spark, data_dir(scale))) \
        .where(F.col("block_timestamp").isNotNull())
    sides = legs.groupBy("address").agg(
        F.count(F.when(F.col("direction") == "in", 1)).alias("ins"),
        F.count(F.when(F.col("direction") == "out", 1)).alias("outs"))
    joined = wash.round_trip_counts(legs).join(sides, "address")
    assert joined.where(F.col("cycles") > F.least("ins", "outs")).count() == 0
    assert joined.where(F.col("cycles") < 0).count() == 0


def test_monthly_revenue_covers_scam_totals(spark):
    # with the registry restricted to the chosen scams, an address shared with
    # a larger scam is kept, so over timed payments the monthly sums are at
    # least the ranked totals
    d = data_dir("sf0.01")
    tx = tables.transactions(spark, d).where(F.col("block_timestamp").isNotNull())
    registry = tables.scam_registry(spark, d)
    totals = {r["scam_id"]: r["total_value"] for r in ops.top_scams(tx, registry).collect()}
    monthly = {}
    for r in ops.scam_monthly_revenue(tx, registry).collect():
        monthly[r["scam_id"]] = monthly.get(r["scam_id"], 0) + r["total_value"]
    assert totals
    for scam, total in totals.items():
        assert monthly.get(scam, 0) >= total


QUERIES = [contracts.top_contracts, activity.monthly_summary, wash_q.round_trip_counts,
           scams.scam_monthly_revenue, activity.address_daily_received]


@pytest.mark.parametrize("query", QUERIES)
def test_results_do_not_depend_on_partitioning_or_zone(spark, query):
    d = data_dir("odd")
    baseline = spark_rows(query(spark, d))
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for parts, zone in (("1", "UTC"), ("13", "Pacific/Kiritimati"), ("5", "America/St_Johns")):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert_same_rows(spark_rows(query(spark, d)), baseline)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_zone)
