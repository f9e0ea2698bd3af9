"""Shards against the rules of a k-d tree, and URL lists against a search through all changes."""

import datetime as dt
import random
from collections import Counter
from urllib.parse import urlsplit

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import kd_shards, url_lists
from tests.conftest import data_dir

START = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def check_splits(rows, first, shards):
    """Each node is cut across its widest dimension, at the place where the bytes divide best."""
    if shards == 1 or not rows:
        return
    half = shards // 2
    lower, upper = ([r for r in rows if (r.shard < first + half) is side] for side in (True, False))
    spread = {d: max(r[d] for r in rows) - min(r[d] for r in rows) for d in ("x", "y")}
    widest = max(("x", "y"), key=spread.get)
    if lower and upper:
        assert max(r[widest] for r in lower) <= min(r[widest] for r in upper)
    total = sum(r.size for r in rows)
    assert abs(sum(r.size for r in lower) - total * half / shards) <= max(r.size for r in rows)
    check_splits(lower, first, half)
    check_splits(upper, first + half, shards - half)


@pytest.mark.parametrize("shards", [1, 2, 7, 24])
def test_shards_follow_the_widest_dimension(spark, shards):
    rng = random.Random(shards)
    rows = [(i, rng.choice([5, 5, rng.randrange(65536)]), rng.randrange(30000), rng.choice([8, 50, 900])) for i in range(600)]
    table = spark.createDataFrame(rows, "id long, x int, y int, bytes long")
    found = kd_shards.shard(table, F.col("bytes"), {"x": F.col("x"), "y": F.col("y")}, shards).collect()
    assert Counter((r.id, r.x, r.y, r.size) for r in found) == Counter(rows)
    check_splits(found, 0, shards)


def listed_at(changes, when):
    """The entries on the lists at a time: of several changes at one instant, a listing wins."""
    state = {}
    for name, blocks, pattern, at, listed in sorted(changes, key=lambda c: (c[3], c[4])):
        if at <= when:
            state[name, blocks, pattern] = listed
    return [entry for entry, listed in state.items() if listed]


def verdict(url, when, changes):
    parts = urlsplit(url)
    host = parts.hostname.lower()
    matches = []
    for name, blocks, pattern in listed_at(changes, when):
        covers = host == pattern or host.endswith("." + pattern) or pattern == host + parts.path.rstrip("/")
        if covers:
            matches.append((-len(pattern), blocks, name, pattern))
    best = min(matches, default=(0, False, None, None))
    return best[1:]


def test_captures_match_a_search_through_all_changes(spark):
    urls = [u for u, in duckdb.sql(f"SELECT DISTINCT url FROM '{data_dir('sf0.001')}/pages.parquet' WHERE url IS NOT NULL ORDER BY url").fetchall()]
    urls = [u for u in urls if urlsplit(u).hostname]
    rng = random.Random(6)
    hosts = sorted({urlsplit(u).hostname.lower() for u in urls})
    # Made-up lists over the pages' own hosts, their parent domains and single pages.
    patterns = rng.sample(hosts, min(len(hosts), 20)) + sorted({h.split(".", 1)[-1] for h in hosts})[:10]
    patterns += [urlsplit(u).hostname.lower() + urlsplit(u).path.rstrip("/") for u in rng.sample(urls, 20)]
    changes = [(name, name != "allowed", rng.choice(patterns), START + dt.timedelta(days=rng.randrange(30)), rng.random() < 0.6)
               for name in ("adult", "spam", "allowed") for _ in range(100)]
    captures = [(i, rng.choice(urls), START + dt.timedelta(days=rng.randrange(-1, 32))) for i in range(800)]
    found = url_lists.evaluate_captures(
        spark.createDataFrame(captures, "id long, url string, fetched_at timestamp"),
        spark.createDataFrame(changes, "list string, blocks boolean, pattern string, changed_at timestamp, listed boolean"))
    got = {r.id: (r.blocked, r.matched_list, r.matched_pattern) for r in found.collect()}
    assert got == {i: verdict(u, at, changes) for i, u, at in captures}
    assert len({v for v in got.values()}) > 10
