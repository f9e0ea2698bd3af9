import bisect

import pytest

from ledgerlens.operators import approx as aops
from ledgerlens.plans import approx as q
from ledgerlens.plans import contracts as cq
from ledgerlens.plans import graph as g
from ledgerlens.plans.sqlparts import TRANSFER, utc_month_sql
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql, duckdb_rows, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_addresses_within_five_percent(spark, scale):
    d = data_dir(scale)
    got = {r[0]: r[1:] for r in spark_rows(q.approx_monthly_active_addresses(spark, d))}
    sql = f"""SELECT {utc_month_sql('block_timestamp')}, COUNT(DISTINCT from_address),
                     COUNT(DISTINCT CASE WHEN to_address <> '' THEN to_address END)
              FROM eth_transactions WHERE block_timestamp IS NOT NULL GROUP BY 1"""
    want = {r[0]: r[1:] for r in duckdb_rows(sql, d)}
    assert got.keys() == want.keys()
    for month, (senders, receivers) in want.items():
        for est, true in zip(got[month], (senders, receivers)):
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true


def test_quantiles_are_within_one_percent_of_rank(spark):
    d = data_dir("sf0.01")
    got = spark_rows(q.approx_monthly_gas_price_quantiles(spark, d))
    sql = f"""SELECT {utc_month_sql('block_timestamp')}, list_sort(list(gas_price))
              FROM eth_transactions WHERE {TRANSFER} AND block_timestamp IS NOT NULL GROUP BY 1"""
    prices = {r[0]: list(r[1]) for r in duckdb_rows(sql, d)}
    assert {r[0] for r in got} == prices.keys()
    for month, transfers, p50, p90 in got:
        values = prices[month]
        n = len(values)
        assert transfers == n
        for p, frac in ((p50, 0.5), (p90, 0.9)):
            lo, hi = bisect.bisect_left(values, p), bisect.bisect_right(values, p) - 1
            assert lo <= hi, "quantile must be a value of the month"
            assert lo - 0.01 * n <= frac * n <= hi + 1 + 0.01 * n


@pytest.mark.parametrize("share", [0.001, 0.01])
def test_heavy_hitters_meet_their_guarantee(spark, share):
    d = data_dir("sf0.01")
    got = dict(spark_rows(aops.approx_top_recipients(
        spark.read.parquet(f"{d}/eth_transactions.parquet").repartition(7), share)))
    counts = dict(duckdb_rows("SELECT to_address, COUNT(*) FROM eth_transactions "
                              "WHERE to_address IS NOT NULL AND to_address <> '' GROUP BY 1", d))
    n = sum(counts.values())
    for address, true in counts.items():
        if true >= share * n:
            assert address in got
    for address, est in got.items():
        assert counts[address] >= share * n / 2
        assert counts[address] - share * n / 2 <= est <= counts[address]


def test_full_sample_gives_exact_totals(spark):
    d = data_dir("sf0.01")
    est = {r[0]: r[3] for r in spark_rows(q.approx_contract_totals_sampled(spark, d, fraction=1.0))}
    exact = {r[0]: r[1] for r in spark_rows(cq.contract_totals_inner(spark, d, regroup=False))}
    for address, total in exact.items():
        if total != 0:
            assert est[address] == total


def test_half_sample_estimates_are_near_the_truth(spark):
    d = data_dir("sf0.1")
    rows = spark_rows(q.approx_contract_totals_sampled(spark, d, fraction=0.5, seed=3))
    exact = dict(spark_rows(cq.contract_totals_inner(spark, d, regroup=True)))
    checked = 0
    for address, sampled, _, estimate, se in rows:
        if sampled >= 50 and se > 0:
            checked += 1
            assert abs(float(estimate) - float(exact[address])) <= 6 * se
    assert checked > 0


def _union_find_components(edges, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {v: find(v) for v in vertices}
    members = {}
    for v, c in comp.items():
        members.setdefault(c, []).append(v)
    return {v: (min(members[c]), len(members[c])) for v, c in comp.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_match_union_find(spark, scale):
    d = data_dir(scale)
    edges = duckdb_rows("SELECT from_address, to_address FROM eth_transactions WHERE "
                        "to_address IS NOT NULL AND to_address <> '' AND value > 0", d)
    vertices = {x for e in edges for x in e}
    want = _union_find_components(edges, vertices)
    got = {r[0]: (r[1], r[2]) for r in spark_rows(g.transfer_graph_components(spark, d))}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_reciprocal_pairs_match_sql(spark, scale):
    assert_matches_sql(g.wash_trade_graph_cycles(spark, data_dir(scale)),
                       g.RECIPROCAL_TRANSFER_PAIRS_SQL, data_dir(scale))


def test_components_on_long_paths_and_hubs(spark):
    import datetime as dt
    import random
    from decimal import Decimal

    from ledgerlens.operators import graph as gops

    # made-up transfers: a 200-node path in shuffled order, a hub with 300
    # spokes, a self-loop and a pair
    schema = ("block_number long, from_address string, to_address string, value decimal(38,0), "
              "gas long, gas_price long, block_timestamp timestamp")
    t = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
    order = list(range(200))
    random.Random(3).shuffle(order)
    edges = [(f"p{order[i]:03d}", f"p{order[i + 1]:03d}") for i in range(199)]
    edges += [("hub", f"s{i:03d}") for i in range(300)]
    edges += [("loop", "loop"), ("x", "y")]
    rows = [(i, a, b, Decimal(1), 21000, 1, t) for i, (a, b) in enumerate(edges)]
    tx = spark.createDataFrame(rows, schema)
    got = {r["address"]: (r["component"], r["size"]) for r in gops.transfer_graph_components(tx).collect()}
    vertices = {v for e in edges for v in e}
    assert got == _union_find_components(edges, vertices)
    empty = spark.createDataFrame([], schema)
    assert gops.transfer_graph_components(empty).count() == 0


def test_component_rounds_leave_only_their_result(spark):
    import glob
    import os

    from ledgerlens.operators.graph import component_labels
    from ledgerlens.session import checkpoint_root

    written = lambda: set(glob.glob(os.path.join(checkpoint_root(spark), "components-*")))
    before = written()
    path = spark.range(20).selectExpr("id AS src", "id + 1 AS dst")
    labels = component_labels(path)
    assert len(written() - before) == 1
    assert {tuple(r) for r in labels.collect()} == {(i, 0) for i in range(1, 21)}


def test_component_rounds_move_numbers_only(spark, monkeypatch):
    from ledgerlens import tables
    from ledgerlens.operators import graph as gops
    search, types = gops.component_labels, []
    monkeypatch.setattr(gops, "component_labels", lambda edges: types.extend(edges.dtypes) or search(edges))
    assert gops.transfer_graph_components(tables.transactions(spark, data_dir("sf0.001"))).count()
    assert types == [("src", "bigint"), ("dst", "bigint")]
