import datetime as dt
from decimal import Decimal
import random
import re

import pytest

from ledgerlens import tables
from ledgerlens.functions import packed, unpacked
from ledgerlens.operators import wash as ops
from ledgerlens.plans import wash as q
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("query,sql", [
    (q.ledger_legs, q.LEDGER_LEGS_SQL),
    (q.address_flow_totals, q.ADDRESS_FLOW_TOTALS_SQL),
    (q.round_trip_counts, q.ROUND_TRIP_COUNTS_SQL),
    (q.wash_trade_suspects, q.WASH_TRADE_SUSPECTS_SQL),
    (q.top_wash_traders, q.TOP_WASH_TRADERS_SQL),
    (q.wash_trade_volume, q.WASH_TRADE_VOLUME_SQL),
    (q.address_monthly_balance, q.ADDRESS_MONTHLY_BALANCE_SQL),
    (q.wash_trade_certainty, q.WASH_TRADE_CERTAINTY_SQL),
])
def test_wash_queries_match_sql(spark, scale, query, sql):
    assert_matches_sql(query(spark, data_dir(scale)), sql, data_dir(scale))


def brute_cycles(seq: str) -> int:
    return len(re.findall("I+O|O+I", seq[:-1]))


@pytest.mark.parametrize("seq,expected", [
    ("IIII", 0), ("IO", 0), ("IOI", 1), ("IOIO", 1), ("IIOOII", 2),
    ("IO" * 11, 10), ("IO" * 12, 11), ("O", 0), ("OOIIO", 1), ("OOIIOI", 2)])
def test_brute_force_examples(seq, expected):
    assert brute_cycles(seq) == expected


LEG_SCHEMA = "address string, direction string, value decimal(38,0), block_timestamp timestamp, block_number long"


def _legs(spark, sequences, rng):
    """Legs of made-up addresses; time steps are random so chunks vary in size."""
    rows = []
    base = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
    for name, seq in sequences.items():
        t = 0
        for i, ch in enumerate(seq):
            t += rng.choice([0, 1, 1, 2, 7])
            # equal times are ordered by block number
            rows.append((name, "in" if ch == "I" else "out", Decimal(1),
                         base + dt.timedelta(seconds=t), 1000 + i))
    rng.shuffle(rows)
    return spark.createDataFrame(rows, LEG_SCHEMA)


@pytest.mark.parametrize("chunk_seconds", [1, 3, 10, 3600])
def test_chunked_scan_matches_brute_force(spark, chunk_seconds):
    rng = random.Random(chunk_seconds)
    sequences = {f"0x{i:04x}": "".join(rng.choice("IO") for _ in range(rng.randint(1, 40)))
                 for i in range(300)}
    sequences.update({"0xall_in": "I" * 30, "0xalt": "IO" * 25, "0xone": "O"})
    legs = _legs(spark, sequences, rng)
    got = {r["address"]: r["cycles"] for r in ops.round_trip_counts(legs, chunk_seconds).collect()}
    assert got == {a: brute_cycles(s) for a, s in sequences.items()}


def test_ties_in_one_block_put_in_first(spark):
    # Two legs in the same block and second: the inbound one comes first.
    t = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
    legs = spark.createDataFrame(
        [("0xa", "out", Decimal(1), t, 5), ("0xa", "in", Decimal(1), t, 5),
         ("0xa", "out", Decimal(1), t, 6)], LEG_SCHEMA)
    assert ops.round_trip_counts(legs).first()["cycles"] == brute_cycles("IOO")


def test_balance_bounds_are_strict(spark):
    # Made-up ledger: 0xw sends 1000 in 12 round trips and receives a varying total.
    base = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
    schema = ("block_number long, from_address string, to_address string, value decimal(38,0), "
              "gas long, gas_price long, block_timestamp timestamp")
    results = {}
    for inflow in (950, 951, 1049, 1050):
        rows = []
        for i in range(13):
            # the first round trip carries the bulk; totals are `inflow` in, 1000 out
            v_in, v_out = (inflow - 12, 988) if i == 0 else (1, 1)
            rows.append((2 * i, "0xp", "0xw", Decimal(v_in), 21000, 1,
                         base + dt.timedelta(hours=2 * i)))
            rows.append((2 * i + 1, "0xw", "0xp", Decimal(v_out), 21000, 1,
                         base + dt.timedelta(hours=2 * i + 1)))
        tx = spark.createDataFrame(rows, schema)
        found = {r["address"] for r in ops.wash_trade_suspects(tx).collect()}
        results[inflow] = "0xw" in found
    assert results == {950: False, 951: True, 1049: True, 1050: False}


def test_only_legs_of_possible_suspects_are_put_in_order(spark, monkeypatch):
    # Made-up ledger: 0xw and 0xp trade evenly, 0xbusy keeps half of what it gets, 0xfew trades evenly but seldom.
    base, rows = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc), []
    for i in range(13):
        for a, b, value in (("0xp", "0xw", 10), ("0xw", "0xp", 10), ("0xz", "0xbusy", 10), ("0xbusy", "0xz", 5),
                            (None, "0xw", 1), ("0xw", None, 7), ("0xw", "", 7), *([("0xfew", "0xfew", 3)] if i < 3 else [])):
            rows += [(len(rows), a, b, Decimal(value), 21000, 1, base + dt.timedelta(hours=len(rows)))]
    rows += [(9, "0xw", "0xp", Decimal(10 ** 3), 21000, 1, None), (9, "0xp", "0xw", Decimal(10 ** 3), 21000, 1, None)] * 2
    ordered, summaries = [], ops.chunk_summaries
    monkeypatch.setattr(ops, "chunk_summaries", lambda legs, width: (ordered.append(legs), summaries(legs, width))[1])
    tx = spark.createDataFrame(rows, tables.TRANSACTIONS)
    got = {r.address: (r.cycles, int(r.total_in), int(r.total_out)) for r in ops.wash_trade_suspects(tx).collect()}
    assert {r.address for r in ordered[0].select("address").distinct().collect()} == {"0xw", "0xp"}
    assert got == {"0xw": (brute_cycles("IOI" * 13), 2143, 2130), "0xp": (brute_cycles("OI" * 13), 2130, 2130)}


def test_copies_and_shared_blocks_match_brute_force(spark):
    # Made-up legs: many exact copies and both directions inside one block.
    rng = random.Random(11)
    base = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
    rows, sequences = [], {}
    for i in range(120):
        name = f"0xc{i:03d}"
        seq = []
        for step in range(rng.randint(1, 15)):
            block = 500 + step
            for direction in ("in", "out"):
                for _ in range(rng.choice([0, 0, 1, 1, 3])):
                    rows.append((name, direction, Decimal(1), base + dt.timedelta(minutes=block), block))
                    seq.append((block, direction))
        if seq:
            sequences[name] = "".join("I" if d == "in" else "O" for _, d in sorted(seq))
    legs = spark.createDataFrame(rows, LEG_SCHEMA)
    for chunk_seconds in (60, 3600):
        got = {r["address"]: r["cycles"] for r in ops.round_trip_counts(legs, chunk_seconds).collect()}
        assert got == {a: brute_cycles(s) for a, s in sequences.items()}


def test_legs_are_shuffled_once_per_scan(spark, capsys):
    """One shuffle serves the groups, the order within a chunk and the summaries."""
    ops.chunk_summaries(q.ledger_legs(spark, data_dir("sf0.001"))).explain()
    assert capsys.readouterr().out.count("Exchange ") == 1


def test_packed_addresses_come_back_whole(spark):
    hexed = "0x" + "0123456789abcdef" * 2 + "00ff00ff"
    texts = [hexed, hexed.upper(), hexed[:-1], hexed + "\n", hexed + "0", "", "a" * 20, "é", "\x00" * 21, None]
    rows = spark.createDataFrame([(t,) for t in texts], "address string").withColumn("short", packed("address"))
    got = rows.select("address", "short", unpacked("short").alias("back")).collect()
    assert [r.back for r in got] == texts and len({r.short and bytes(r.short) for r in got}) == len(texts)
    assert len(got[0].short) == 20
