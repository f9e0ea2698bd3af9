"""Rings of near-equal payments against a search over small made-up ledgers."""

import itertools
import random
from decimal import Decimal

import pytest

from ledgerlens.operators import rings
from ledgerlens.operators.graph import _on_circles, transfer_rings
from ledgerlens.tables import TRANSACTIONS


def ledger(spark, payments):
    return spark.createDataFrame([(1, a, b, Decimal(v), 1, 1, None) for a, b, v in payments], TRANSACTIONS)


def brute_rings(payments):
    """Length of the shortest ring of each lightest pair, from all simple cycles."""
    totals = {}
    for a, b, v in payments:
        if a != b:
            totals[a, b] = totals.get((a, b), 0) + v
    nodes, found = sorted({x for pair in totals for x in pair}), {}
    for size in range(3, len(nodes) + 1):
        for first, *rest in itertools.permutations(nodes, size):
            if first != min(first, *rest):
                continue
            ring = [first, *rest]
            pairs = list(zip(ring, ring[1:] + ring[:1]))
            if all(p in totals for p in pairs):
                lightest = min(pairs, key=lambda p: (totals[p], p))
                if all(totals[p] * 100 < totals[lightest] * 105 for p in pairs):
                    found.setdefault(lightest, size)
    return totals, found


@pytest.mark.parametrize("seed", [1, 2])
def test_rings_match_brute_force(spark, seed):
    rng = random.Random(seed)
    pairs = rng.sample(list(itertools.permutations("abcdef", 2)), 18)
    payments = [(*pair, rng.choice([50, 51, 52, 53, 54])) for pair in pairs for _ in range(2)]
    totals, want = brute_rings(payments)
    rows = transfer_rings(ledger(spark, payments)).collect()
    assert want and {(r.from_address, r.to_address): r.cycle_length for r in rows} == want
    assert len(rows) == len(want)
    for r in rows:
        ring = r.addresses
        assert ring[:2] == [r.from_address, r.to_address] and len(set(ring)) == len(ring) == r.cycle_length
        assert all(r.total_value <= totals[p] and 100 * totals[p] < 105 * r.total_value for p in zip(ring, ring[1:] + ring[:1]))


def test_payments_straight_back_are_no_ring(spark):
    assert transfer_rings(ledger(spark, [("a", "b", 10), ("b", "a", 10), ("c", "c", 10)])).count() == 0
    assert transfer_rings(ledger(spark, [])).count() == 0


def test_a_busy_address_closes_only_its_own_rings(spark):
    spokes = [p for i in range(300) for p in ((f"s{i}", "hub", 1000 * 2 ** (i % 40)), ("hub", f"t{i}", 1000 * 2 ** (i % 40)))]
    rows = transfer_rings(ledger(spark, [*spokes, ("t7", "s7", 1000 * 2 ** 7)])).collect()
    assert [(r.from_address, r.to_address, r.cycle_length) for r in rows] == [("hub", "t7", 3)]


def test_equal_payments_without_a_circle_leave_nothing_to_search(spark):
    names = [f"a{i:02}" for i in range(12)]
    downhill = [(a, b, 100) for a, b in itertools.combinations(names, 2)]
    pairs = spark.createDataFrame([(a, b, Decimal(v), 10) for a, b, v in downhill], "a string, b string, v decimal(38,0), band long")
    assert _on_circles(pairs).count() == 0
    back = pairs.union(spark.createDataFrame([("a02", "a00", Decimal(100), 11), ("a11", "a09", Decimal(9), 13)], pairs.schema))
    assert {(r.a, r.b) for r in _on_circles(back).collect()} == {("a00", "a01"), ("a01", "a02"), ("a00", "a02"), ("a02", "a00")}


@pytest.mark.parametrize("links_at_once", [0, 500_000])
def test_large_and_shared_windows_have_the_same_rings(spark, monkeypatch, links_at_once):
    monkeypatch.setattr(rings, "STARTS_AT_ONCE", 4)
    rng = random.Random(3)
    payments = [(*pair, rng.choice([50, 51, 52, 60])) for pair in rng.sample(list(itertools.permutations("abcdef", 2)), 20)]
    rows = transfer_rings(ledger(spark, payments), links_at_once=links_at_once).collect()
    want = brute_rings(payments)[1]
    assert want and sorted((r.from_address, r.to_address, r.cycle_length) for r in rows) == sorted((*p, n) for p, n in want.items())


def test_a_long_ring_takes_no_more_jobs_than_a_short_one(spark):
    def jobs(size):
        names = [f"a{i:02}" for i in range(size)]
        group = f"ring of {size}"
        spark.sparkContext.setJobGroup(group, group)
        try:
            rows = transfer_rings(ledger(spark, [(a, b, 100) for a, b in zip(names, names[1:] + names[:1])])).collect()
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert [(r.from_address, r.cycle_length, r.addresses) for r in rows] == [("a00", size, names)]
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(12) == jobs(3) > 0
