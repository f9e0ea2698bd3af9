"""Circles, balanced groups and the trail of scam money against plain Python on small made-up ledgers."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerlens.operators import cycles
from ledgerlens.operators.cycles import net_zero_trade_groups, strong_components, transfer_cycle_groups
from ledgerlens.operators.trail import scam_money_trail
from ledgerlens.tables import TRANSACTIONS

START = dt.datetime(2018, 1, 30, tzinfo=dt.timezone.utc)


def ledger(spark, payments):
    """Payments (hour, payer, payee, value) as transactions; an hour of None gives no time."""
    at = lambda hour: None if hour is None else START + dt.timedelta(hours=hour)
    return spark.createDataFrame([(hour or 0, a, b, None if v is None else Decimal(v), 1, 1, at(hour)) for hour, a, b, v in payments], TRANSACTIONS)


def reached(links):
    """All that each node leads to, by repeated steps."""
    ahead = defaultdict(set)
    for a, b in links:
        ahead[a].add(b)
    while True:
        wider = {a: own | {c for b in own for c in ahead.get(b, ())} for a, own in ahead.items()}
        if wider == ahead:
            return ahead
        ahead = wider


def circles(links):
    ahead = reached([(a, b) for a, b in links if a != b])
    groups = {frozenset({a} | {b for b in own if a in ahead.get(b, ())}) for a, own in ahead.items()}
    return {g for g in groups if len(g) > 1}


@pytest.mark.parametrize("seed, n", [(1, 25), (2, 40), (3, 60)])
def test_circles_match_step_by_step_reachability(spark, seed, n):
    rng = random.Random(seed)
    names = [f"a{i:02}" for i in range(30)]
    payments = [(1, rng.choice(names), rng.choice(names), rng.choice([1, 1, 0])) for _ in range(n)]
    want = {(a, min(g), len(g)) for g in circles([(a, b) for _, a, b, v in payments if v]) for a in g}
    rows = ledger(spark, [*payments, (1, "a00", None, 5), (1, "a01", "", 5), (1, "a02", "a03", None)])
    assert {tuple(r) for r in transfer_cycle_groups(rows).collect()} == want
    back = ledger(spark, [(t, b, a, v) for t, a, b, v in payments])
    assert {tuple(r) for r in transfer_cycle_groups(back).collect()} == want


def test_one_long_circle_and_a_long_chain(spark):
    ring = [(f"r{i}", f"r{(i + 1) % 300}") for i in range(300)]
    links = spark.createDataFrame(ring + [(f"c{i}", f"c{i + 1}") for i in range(300)] + [("r7", "c0")], "src string, dst string")
    found = strong_components(links).collect()
    assert len(found) == 300 and len({r.component for r in found}) == 1
    assert strong_components(links.limit(0)).count() == 0


def brute_net_zero(payments):
    moves = [(t, a, b, v) for t, a, b, v in payments if t is not None and a != b and v]
    often, groups, rows = Counter((a, b) for _, a, b, _ in moves), set(), set()
    for n in (1, 2, 4, 8, 16):
        groups |= circles([pair for pair, k in often.items() if k >= n])
    for group in groups:
        months = defaultdict(list)
        for move in moves:
            if {move[1], move[2]} <= group:
                months[(START + dt.timedelta(hours=move[0])).date().replace(day=1)].append(move)
        for month, left in months.items():
            def even():
                got, gave = Counter(), Counter()
                for _, a, b, v in left:
                    gave[a] += v
                    got[b] += v
                return all(95 * gave[m] < 100 * got[m] < 105 * gave[m] for m in group)
            while left and not even():
                last = max(t for t, *_ in left)
                left = [m for m in left if m[0] < last]
            if left:
                rows.add((month, min(group), len(group), tuple(sorted(group)), len(left), sum(v for *_, v in left)))
    return rows


@pytest.mark.parametrize("seed", range(3))
def test_balanced_groups_match_brute_force(spark, seed):
    rng, payments = random.Random(seed), []
    for ring in (["a", "b"], ["c", "d", "e"], ["f", "g", "h", "i"]):
        for _ in range(rng.choice([1, 2, 5])):
            hour = rng.randrange(100)
            payments += [(hour + i, a, b, rng.choice([100, 101, 103])) for i, (a, b) in enumerate(zip(ring, ring[1:] + ring[:1]))]
    payments += [(rng.randrange(100), *rng.sample("abcdefghi", 2), 50) for _ in range(seed)] + [(None, "a", "b", 9), (3, "a", "a", 7)]
    want = brute_net_zero(payments)
    got = net_zero_trade_groups(ledger(spark, payments)).collect()
    assert want and sorted((r.month, r.address, r.size, tuple(r.members), r.transfers, int(r.volume)) for r in got) == sorted(want)


def test_balanced_groups_move_numbers_not_addresses(spark, monkeypatch):
    kept, save, xxhash64 = [], cycles.saved, cycles.F.xxhash64
    monkeypatch.setattr(cycles, "saved", lambda rows, purpose: kept.append(rows.schema.simpleString()) or save(rows, purpose))
    # The first numbers are all the same, so others have to be taken.
    monkeypatch.setattr(cycles.F, "xxhash64", lambda seed, text: cycles.F.length(text).cast("long") if "'0'" in str(seed) else xxhash64(seed, text))
    rows = net_zero_trade_groups(ledger(spark, [(1, "a", "b", 100), (2, "b", "a", 101), (3, "b", "c", 7)])).collect()
    assert [(r.address, r.members, r.transfers) for r in rows] == [("a", ["a", "b"], 2)]
    assert kept and not any("string" in schema for schema in kept)


def brute_trail(payments, contracts, scams):
    held, income, received, passed = Counter(), Counter(), Counter(), Counter()
    for _, a, b, v in sorted(p for p in payments if p[0] is not None and p[1] != p[2] and p[3]):
        handed = 0 if a in contracts else min(held[a], v)
        new = v - handed if b in scams else 0
        passed[a] += handed
        received[b] += handed
        income[b] += new
        held[a] -= handed
        held[b] += handed + new
    return {(a, income[a], received[a], passed[a], held[a]) for a in held if income[a] + received[a]}


@pytest.mark.parametrize("seed, hours", [(1, 200), (2, 12), (3, 60)])
def test_scam_money_is_followed_in_time_order(spark, seed, hours):
    rng = random.Random(seed)
    payments = [(rng.randrange(hours), *rng.choices("abcdefghij", k=2), rng.choice([5, 20, 10 ** 27])) for _ in range(80)]
    payments += payments[:10] + [(None, "a", "b", 7)]
    frame = lambda names: spark.createDataFrame([(n,) for n in names], "address string")
    got = scam_money_trail(ledger(spark, payments), frame("cca"), frame("acd")).collect()
    want = brute_trail(payments, "ca", "acd")
    assert {(r.address, *map(int, r[1:])) for r in got} == want and len(got) == len(want)
    assert sum(r.held for r in got) == sum(r.income for r in got)
