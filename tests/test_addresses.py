"""Sessions, first digits, importance, gas breaks and lookalikes against SQL or plain Python."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens import tables
from ledgerlens.operators import addresses as ops
from ledgerlens.operators import contract_patterns as patterns
from ledgerlens.operators.wash import ledger_legs
from ledgerlens.plans import addresses, contracts, scams, streaming
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql, assert_same_rows, duckdb_rows, spark_rows

START = dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [
    (addresses.address_sessions, addresses.ADDRESS_SESSIONS_SQL),
    (streaming.stream_address_sessions, addresses.ADDRESS_SESSIONS_SQL),
    (addresses.first_digit_test, addresses.FIRST_DIGIT_TEST_SQL),
    (scams.scam_survival, scams.SCAM_SURVIVAL_SQL)])
def test_queries_match_sql(spark, scale, query, sql):
    assert_matches_sql(query(spark, data_dir(scale)), sql, data_dir(scale), rel=1e-9)


def ledger(spark, rows):
    """Rows (hours since the start, payer, payee, value, gas)."""
    return spark.createDataFrame([(1, a, b, Decimal(v), g, 1, START + dt.timedelta(hours=h)) for h, a, b, v, g in rows], tables.TRANSACTIONS)


def test_a_day_of_quiet_ends_a_session_only_when_it_is_exceeded(spark):
    rows = [(0, "a", "b", 1, 1), (24, "a", "b", 2, 1), (48.01, "a", "b", 4, 1), (48.01, "b", "b", 8, 1)]
    found = ops.address_sessions(ledger_legs(ledger(spark, rows))).collect()
    assert sorted((r.address, r.legs, int(r.received), int(r.sent)) for r in found) == [
        ("a", 1, 0, 4), ("a", 2, 0, 3), ("b", 2, 3, 0), ("b", 3, 12, 8)]


def test_sums_by_day_give_the_sessions_of_sums_by_hour(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(3000) / 4, rng.choice(["a", "b", None]), rng.choice(["a", "b", "c", "", None]), rng.choice([0, 1, 5]), 1)
            for _ in range(300)]
    legs = ledger_legs(ledger(spark, rows + rows[:40]))  # some come twice
    legs = legs.unionByName(legs.limit(5).withColumn("block_timestamp", F.lit(None).cast("timestamp")))
    assert ops.busy_hours(legs).groupBy("address").count().agg(F.max("count")).first()[0] <= 32
    for quiet in (1, 5, 24):
        by_hour = ops.sessions_of(ops.busy_hours(legs, 1), quiet)
        assert_same_rows(spark_rows(ops.address_sessions(legs, quiet)), spark_rows(by_hour))


def test_first_digits_do_not_depend_on_the_unit(spark):
    rng = random.Random(1)
    amounts = [int(10 ** rng.uniform(3, 20)) for _ in range(200)]
    rows = [(1, "real", "x", v, 1) for v in amounts] + [(1, "made-up", "x", rng.randrange(500, 1000), 1) for _ in range(110)]
    rows += [(1, "few", "x", 9, 1)] * 109
    found = {r.address: r for r in ops.first_digit_test(ledger(spark, rows)).collect()}
    again = {r.address: r for r in ops.first_digit_test(ledger(spark, [(*r[:3], r[3] * 10, 1) for r in rows])).collect()}
    assert found == again and {a: r.suspicious for a, r in found.items()} == {"real": False, "made-up": True}


def solved(weights):
    """Importance from the linear equations themselves."""
    names = sorted({x for pair in weights for x in pair})
    at, n = {x: i for i, x in enumerate(names)}, len(names)
    given = np.zeros((n, n))
    for (a, b), v in weights.items():
        given[at[b], at[a]] += float(v)
    total = given.sum(axis=0)
    given = np.where(total > 0, given / np.where(total > 0, total, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * given, np.full(n, 0.15 / n))))


def test_importance_solves_its_equations(spark):
    folder, weights = data_dir("sf0.001"), defaultdict(int)
    for a, b, v in duckdb_rows("SELECT from_address, to_address, value FROM eth_transactions WHERE to_address <> '' "
                               "AND value > 0 AND from_address <> to_address", folder):
        weights[a, b] += v
    want = solved(weights)
    got = {r.address: r.importance for r in addresses.address_importance(spark, folder).collect()}
    assert got.keys() == want.keys() and math.isclose(sum(got.values()), 1)
    assert all(abs(got[a] - want[a]) <= 1e-3 * want[a] for a in want)
    assert ops.address_importance(ledger(spark, [])).count() == 0


def test_importance_rounds_move_no_addresses(spark, monkeypatch):
    save, rounds = ops.saved, []
    monkeypatch.setattr(ops, "saved", lambda df, purpose: rounds.append(dict(df.dtypes)) or save(df, purpose))
    assert ops.address_importance(ledger(spark, [(1, "a", "b", 5, 1), (2, "b", "a", 3, 1), (3, "b", "c", 3, 1)])).count() == 3
    moved = [columns for columns in rounds if "importance" in columns]
    assert len(moved) > 5 and all("string" not in columns.values() for columns in moved)


def brute_runs(values):
    """The cheapest of all divisions."""
    n = len(values)
    fee = 3 * math.log(n) * sum((a - b) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2
    def cost(breaks):
        runs = [values[a:b] for a, b in zip((0, *breaks), (*breaks, n))]
        return sum((v - sum(r) / len(r)) ** 2 for r in runs for v in r) + fee * len(breaks)
    options = [b for k in range(n) for b in itertools.combinations(range(1, n), k)]
    least = min(map(cost, options))
    return list(next(b for b in options if cost(b) <= least + 1e-7))


def test_runs_are_the_cheapest_division():
    rng = random.Random(2)
    series = [[rng.choice([1, 2, 50, 51]) for _ in range(rng.randrange(2, 11))] for _ in range(60)]
    series += [[5, 5, 5, 5], [21000] * 5 + [90000] * 5, [1, 2, 1], [7, 9]]
    for values in series:
        assert patterns.cheapest_runs(np.array(values, float)) == brute_runs(values), values
    assert patterns.cheapest_runs(np.array([3.0])) == []


def test_gas_breaks_of_a_contract(spark):
    rows = [(720 * month + 1, "u", to, 1, gas + month % 2) for to in ("c", "plain") for month in range(12) for gas in ([100, 300] if month > 6 else [20])]
    listed = spark.createDataFrame([("c",), ("c",), ("silent",)], "address string")
    found = patterns.contract_gas_breaks(ledger(spark, rows), listed).collect()
    assert [(r.address, r.month) for r in found] == [("c", dt.date(2017, 7, 1))]
    assert found[0].gas_before < 21 and found[0].gas_after > 200


def brute_lookalikes(calls):
    callers = defaultdict(set)
    for a, b in calls:
        callers[b].add(a)
    rows = []
    for a, b in itertools.combinations(sorted(c for c in callers if len(callers[c]) > 1), 2):
        shared, either = len(callers[a] & callers[b]), len(callers[a] | callers[b])
        if 2 * shared >= either:
            rows.append((a, b, len(callers[a]), len(callers[b]), shared, shared / either))
    return rows


def test_lookalikes_match_all_pairs(spark):
    folder = data_dir("sf0.1")
    calls = duckdb_rows("SELECT from_address, to_address FROM eth_transactions WHERE to_address IN (SELECT address FROM eth_contracts) AND to_address <> ''", folder)
    assert_same_rows(spark_rows(contracts.contract_lookalikes(spark, folder)), brute_lookalikes(calls))


def test_lookalikes_with_many_copies(spark):
    rng = random.Random(4)
    groups = [rng.sample(range(300), rng.choice([2, 3, 20])) for _ in range(12)]
    calls = []
    for i in range(60):
        own = list(groups[i % 12])
        if i >= 36:
            own = own[1:] + [rng.randrange(300)]
        calls += [(f"u{u}", f"c{i:02}") for u in own]
    tx = ledger(spark, [(1, a, b, 0, 1) for a, b in calls + calls[:50]] + [(1, "u1", "", 1, 1), (1, "u1", "other", 1, 1)])
    listed = spark.createDataFrame([(f"c{i:02}",) for i in range(60)] * 2 + [("",)], "address string")
    want = brute_lookalikes(calls)
    assert len(want) > 50
    assert_same_rows(spark_rows(patterns.contract_lookalikes(tx, listed)), want)


def test_busy_callers_bring_no_contracts_together(spark):
    sets = {f"c{i}": {"exchange", "wallet", "bot", f"a{i}", f"b{i}"} for i in range(40)}
    sets["twin"] = sets["c7"] | {"new"}
    own = spark.createDataFrame([(c, u, len(users)) for c, users in sets.items() for u in users], "contract string, caller string, callers long")
    assert [(r.contract, r.other) for r in patterns.pairs_worth_comparing(own).collect()] == [("c7", "twin")]
