"""The tree of shared beginnings against one built in plain Python. All chat turns are made up."""

import hashlib
import random

import pytest

from ledgerlens.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, a string, band string"


def brute(turns, ids):
    said = {c: [] for c in ids}
    for c, *turn in turns:
        if c is not None:
            said.setdefault(c, []).append(turn)
    said = {c: [(r or "", t or "") for _, r, t in sorted(own, key=lambda x: (x[0] is not None, x[0] or 0))] for c, own in said.items()}
    members = {}
    for c, own in said.items():
        for depth in range(len(own) + 1):
            members.setdefault(tuple(own[:depth]), []).append(c)
    inner, rows = {node[:-1] for node in members if node}, []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(own) if len(said[c]) == len(node))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                     sum(len(n) == len(node) + 1 for n in below), sum(n not in inner for n in below),
                     sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def tree(spark, turns, ids, band):
    frame = spark.createDataFrame([(*t, "x", "x", "x") for t in turns], SCHEMA)
    return [tuple(r) for r in prefix_trie(frame, spark.createDataFrame([(i,) for i in ids], "conv_id long"), band).collect()]


order = lambda rows: sorted(rows, key=lambda r: r[:2])


@pytest.mark.parametrize("band", [2, 16])
def test_tree_matches_one_built_by_hand(spark, band):
    rng, turns = random.Random(3), []
    for c in range(40):
        for i in range(rng.choice([1, 3, 8, 19])):
            turns.append((c, None if i == 0 else i, rng.choice(["user", None]) if i > 4 else "user", rng.choice(["hé", None]) if i % 4 == 3 else "go on"))
    rng.shuffle(turns)
    assert order(tree(spark, turns, [3, 77, 78], band)) == order(brute(turns, [3, 77, 78]))


def test_copies_repeats_and_no_conversations(spark):
    turns = [(c, t, "user", "x" * t) for c in range(30) for t in (1, 1, 2)] + [(None, 1, "user", "x")]
    assert order(tree(spark, turns, [], 2)) == order(brute(turns, []))
    assert tree(spark, [], [], 2) == []
    assert [r[:6] for r in tree(spark, [], [4, 9], 2)] == [(4, 0, None, 2, 0, 1)]
