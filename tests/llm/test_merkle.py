"""The dataset manifest against trees built leaf by leaf in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.merkle import leaf_digest, verify

COLUMNS = ["id", "part", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def levels(nodes):
    built = [nodes]
    while len(built[-1]) > 1:
        built.append([digest(*built[-1][i:i + 8]) for i in range(0, len(built[-1]), 8)])
    return built


def brute(rows, changed):
    """(leaf, subroot, root, proof, version's root) of each row; rows are sorted by part and id."""
    parts = sorted({r[1] for r in rows}, key=lambda p: (p is not None, p or ""))
    members = [[i for i, r in enumerate(rows) if r[1] == p] for p in parts]
    trees = [levels([leaf(rows[i]) for i in own]) for own in members]
    top, found = levels([t[-1][0] for t in trees]), []
    for number, (own, tree) in enumerate(zip(members, trees)):
        for place, i in enumerate(own):
            at, siblings = leaf(changed[i]), []
            for built, k in ((tree, place), (top, number)):
                for level in built[:-1]:
                    first = k - k % 8
                    left, right = level[first:k], level[k + 1:first + 8]
                    siblings += left + right
                    at, k = digest(*left, at, *right), k // 8
            found.append((leaf(rows[i]), tree[-1][0], top[-1][0], digest(*siblings), at))
    return found


def manifest(spark, rows, changed, block_levels):
    schema = "id long, part string, text string, new string, leaf string, total string, place string"
    frame = spark.createDataFrame([(*r, c[2], "x", "x", "x") for r, c in zip(rows, changed)], schema)
    columns = [F.col("id"), F.col("part")]
    return verify(frame, "part", "id", leaf_digest(*columns, F.col("text")), leaf_digest(*columns, F.col("new")), block_levels)


@pytest.mark.parametrize("sizes, block_levels", [
    ({None: 1, "a": 8, "b": 9, "é": 70}, 1), ({"a": 65}, 1), ({"a": 1}, 1), ({f"p{i:02}": 1 + i % 3 for i in range(20)}, 1),
    ({None: 30, "a": 600}, 3)])
def test_manifest_and_versions_match_trees_built_by_hand(spark, sizes, block_levels):
    rows = [(i, part, None if i % 7 == 3 else f"Text {i} é") for part, n in sizes.items() for i in range(n)]
    changed = [(i, part, t and t.lower() if i % 3 == 0 else t) for i, part, t in rows]
    found = manifest(spark, rows, changed, block_levels).collect()
    got = [(r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root) for r in found]
    want = brute(rows, changed)
    assert sorted(got) == sorted(want)
    assert all(r.verified == (r.folded_root == r.root) for r in found)
    assert sum(r.verified for r in found) == sum(a == b for a, b in zip(rows, changed))


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(None, "a", "x"), (None, "a", "x"), (2 ** 60 + 1, "a", "y"), (2 ** 60 + 1, "a", "y"), (5, None, "")]
    found = manifest(spark, rows, rows, 1).collect()
    assert len(found) == 5 and all(r.verified for r in found)
    assert sorted(r.id or 0 for r in found) == [0, 0, 5, 2 ** 60 + 1, 2 ** 60 + 1]
    assert manifest(spark, rows, rows, 1).where("id is null").count() == 2
    assert manifest(spark, [], [], 1).count() == 0
