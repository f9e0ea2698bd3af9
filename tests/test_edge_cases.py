"""Small hand-written dumps with the awkward cases, run through readers and operators.

All rows below are made up for the test. Lines 1-2 straddle the start of the
fork window and lines 7-8 its end; 0xc2 is listed twice and 0xc3 receives
nothing; scam 1 is listed twice, 0xs2 is shared, scam 3 receives nothing.
"""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import activity, contracts, scams, transfers
from ledgerlens.sources import dumps, registry

TX_LINES = """block_number,from_address,to_address,value,gas,gas_price,block_timestamp
1,0xa,0xc1,90000000000000000000000001,21000,10,1508111999
2,0xa,0xc1,1,41000,30,1508112000
3,0xb,0xc2,0,60000,50,1508112001
4,0xb,null,5,90000,70,1508112002
5,0xb,,7,90000,70,1508112003
6,0xa,0xs1,100,21000,20,1512086400
7,0xa,0xs2,40,21000,20,1516060799
8,0xb,0xs1,60,21000,40,1516060800
9,0xb,0xc2,1.5,21000,10,1516060801
10,0xb,0xc2,9,21000,10,bad
11,0xb,0xc2,9,21000,10
12,0xb,0xc2,9,21000,10,1516060802,extra"""

CONTRACT_LINES = """address,is_erc20,is_erc721,block_number,block_timestamp
0xc1,false,false,1,2017-10-15 00:00:00
0xc2,true,false,2,2017-10-15 00:00:15 UTC
0xc2,true,false,3,2017-10-15 00:00:30
0xc3,false,true,4,bad"""

REGISTRY = {"result": {
    "0xs1": {"id": 1, "status": "Offline", "addresses": ["0xs1", "0xs2"]},
    "0xs2": {"id": 1, "status": "Offline", "addresses": ["0xs1", "0xs2"]},
    "0xs4": {"id": 2, "status": "Active", "addresses": ["0xs4", "0xs2"]},
    "0xs3": {"id": 3, "status": "Offline", "addresses": ["0xs3"]},
}}


def _lines(spark, file, text):
    rows = [(file, i, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file string, line_no long, line string")


@pytest.fixture(scope="module")
def tx(spark):
    return dumps.read_transactions(_lines(spark, "transactions/t.csv", TX_LINES)) \
        .drop("file", "line_no").cache()


@pytest.fixture(scope="module")
def listed(spark):
    return dumps.read_contracts(_lines(spark, "contracts/c.csv", CONTRACT_LINES)) \
        .drop("file", "line_no").cache()


@pytest.fixture(scope="module")
def reg(spark):
    docs = spark.createDataFrame(
        [(1, dt.datetime(2019, 7, 1, tzinfo=dt.timezone.utc), json.dumps(REGISTRY))],
        "doc_id long, fetched_at timestamp, body string")
    return registry.read_scams_json(docs).cache()


def _m(y, mo, d=1):
    return dt.date(y, mo, d)


def test_reader_keeps_ten_lines_with_nulls(tx):
    rows = {r["block_number"]: r for r in tx.collect()}
    assert sorted(rows) == list(range(1, 11))
    assert rows[4]["to_address"] is None and rows[5]["to_address"] is None
    assert rows[9]["value"] is None and rows[10]["block_timestamp"] is None


def test_contract_times_are_lenient(listed):
    times = sorted((r["block_number"], r["block_timestamp"]) for r in listed.collect())
    assert [t is None for _, t in times] == [False, False, False, True]


def test_monthly_counts_and_means(tx):
    counts = {r["month"]: r["tx_count"] for r in activity.monthly_tx_count(tx).collect()}
    assert counts == {_m(2017, 10): 5, _m(2017, 12): 1, _m(2018, 1): 3}
    means = {r["month"]: r["avg_value"] for r in activity.monthly_avg_value(tx).collect()}
    assert means[_m(2017, 12)] == 100 and means[_m(2018, 1)] == 50
    assert abs(means[_m(2017, 10)] - 1.8e25) < 1e12
    gas = {r["month"]: r["avg_gas_price"] for r in activity.monthly_avg_gas_price(tx).collect()}
    assert gas == {_m(2017, 10): 20, _m(2017, 12): 20, _m(2018, 1): 30}


def test_received_totals_keep_every_digit(tx):
    got = {r["address"]: r["total_value"] for r in transfers.received_totals(tx).collect()}
    assert got == {"0xc1": Decimal("90000000000000000000000002"), "0xs1": 160, "0xs2": 40, "0xc2": 9}


def test_repeated_listings(tx, listed):
    top = [(r["rank"], r["address"], r["total_value"]) for r in contracts.top_contracts(tx, listed).collect()]
    assert top == [(1, "0xc1", Decimal("90000000000000000000000002")), (2, "0xc2", 9)]
    inner = sorted((r["address"], r["total_value"])
                   for r in contracts.contract_totals_inner(tx, listed).collect())
    assert [a for a, _ in inner].count("0xc2") == 2
    regrouped = {r["address"]: r["total_value"]
                 for r in contracts.contract_totals_inner(tx, listed, regroup=True).collect()}
    assert regrouped["0xc2"] == 18


def test_contract_features(tx, listed):
    got = {r["address"]: tuple(r)[1:] for r in contracts.contract_features(tx, listed).collect()}
    assert got["0xc1"][:3] == (20.0, 31000.0, 1)
    assert got["0xc2"] == (10.0, 21000.0, 3, 9)


def test_fork_window_bounds(tx):
    got = [(r["address"], r["day"], r["total_value"]) for r in transfers.top_fork_gainers(tx).collect()]
    assert got == [("0xs1", _m(2017, 12, 1), 100), ("0xs2", _m(2018, 1, 15), 40),
                   ("0xc1", _m(2017, 10, 16), 1)]


def test_scam_totals_share_addresses_once(tx, reg):
    got = {r["scam_id"]: r["total_value"] for r in scams.scam_totals(tx, reg).collect()}
    assert got == {1: 160, 2: 40, 3: 0}


def test_monthly_revenue_filters_ids_first(tx, reg):
    every = {(r["scam_id"], r["month"]): r["total_value"]
             for r in scams.scam_monthly_revenue(tx, reg, ids=[1, 2, 3]).collect()}
    assert every == {(1, _m(2017, 12)): 100, (1, _m(2018, 1)): 60, (2, _m(2018, 1)): 40}
    only_one = {(r["scam_id"], r["month"]): r["total_value"]
                for r in scams.scam_monthly_revenue(tx, reg, ids=[1]).collect()}
    assert only_one == {(1, _m(2017, 12)): 100, (1, _m(2018, 1)): 100}
    running = sorted((r["scam_id"], r["month"], r["cumulative_value"]) for r in
                     scams.scam_cumulative_revenue(scams.scam_monthly_revenue(tx, reg, ids=[1, 2, 3]))
                     .collect())
    assert [(s, v) for s, _, v in running] == [(1, 100), (1, 160), (2, 40)]


def test_offline_last_activity_and_overlap(tx, reg):
    got = sorted(tuple(r) for r in scams.offline_last_activity(tx, reg).collect())
    assert got == [(1, "0xs1", 160, _m(2018, 1)), (1, "0xs2", 40, _m(2018, 1))]
    overlap = [tuple(r) for r in scams.scam_shutdown_overlap(tx, reg, focus_id=2,
                                                             month_of_year=None).collect()]
    assert overlap == [(1, _m(2018, 1))]
    assert scams.scam_shutdown_overlap(tx, reg, focus_id=2, month_of_year=12).count() == 0


def test_registry_csv_lines(spark, reg):
    docs = spark.createDataFrame(
        [(1, dt.datetime(2019, 7, 1, tzinfo=dt.timezone.utc), json.dumps(REGISTRY)),
         (2, dt.datetime(2019, 7, 2, tzinfo=dt.timezone.utc), json.dumps(REGISTRY)[:40])],
        "doc_id long, fetched_at timestamp, body string")
    lines = {r["entry_address"]: r["line"] for r in registry.scam_registry_csv(docs).collect()}
    assert lines["0xs4"] == "2,Active, 0xs4, 0xs2"
    assert [r["doc_id"] for r in registry.unparsed_documents(docs).collect()] == [2]


def test_scams_csv_and_routing(spark):
    text = "id,status,addresses\n1,Offline, 0xs1, 0x s2\n,Active, 0xq\n7,Active"
    lines = _lines(spark, "scams/scams.csv", text)
    got = [(r["id"], r["status"], r["addresses"]) for r in dumps.read_scams_csv(lines).collect()]
    assert sorted(got) == [(1, "Offline", ["0xs1", "0xs2"]), (7, "Active", [])]
    kinds = {r["line_no"]: r["kind"] for r in dumps.route_mixed_records(lines).collect()}
    assert kinds == {0: "unknown", 1: "scam", 2: "unknown", 3: "scam"}
    mixed = _lines(spark, "x/y.csv", "1,0xa,0xb,5,21000,1,100\n0xc,true,false,1,2017-01-01 00:00\n1,a\tb")
    kinds = [r["kind"] for r in dumps.route_mixed_records(mixed).orderBy("line_no").collect()]
    assert kinds == ["transaction", "contract", "unknown"]


def test_strict_numbers(spark):
    text = ("block_number,from_address,to_address,value,gas,gas_price,block_timestamp\n"
            "1,0xa,0xb,1e3,-,0x1f, 12 \n"
            "2,0xa,0xb," + "9" * 46 + ",+5,-7,1500000000")
    got = {r["block_number"]: r for r in dumps.read_transactions(_lines(spark, "transactions/t", text)).collect()}
    assert got[1]["value"] is None and got[1]["gas"] is None and got[1]["gas_price"] is None
    assert got[1]["block_timestamp"] is None
    assert got[2]["value"] is None and got[2]["gas"] == 5 and got[2]["gas_price"] == -7


def test_contract_time_variants(spark):
    text = ("address,is_erc20,is_erc721,block_number,block_timestamp\n"
            "0x1,TRUE,False,1,2016-11-09 22:13:\n0x2,yes,false,2,2016-11-09 22:13\n"
            "0x3,true,false,3,2016-02-30 00:00:00\n0x4,true,false,x,2016-11-09 22:13:05 UTC")
    got = {r["address"]: r for r in dumps.read_contracts(_lines(spark, "contracts/c", text)).collect()}
    utc = F.col("block_timestamp")
    assert got["0x1"]["is_erc20"] is True and got["0x2"]["is_erc20"] is None
    assert got["0x3"]["block_timestamp"] is None and got["0x4"]["block_number"] is None
    secs = {r["address"]: r["s"] for r in dumps.read_contracts(_lines(spark, "contracts/c", text))
            .select("address", F.unix_seconds(utc).alias("s")).collect()}
    assert secs["0x1"] == secs["0x2"] == 1478729580 and secs["0x4"] == 1478729585
