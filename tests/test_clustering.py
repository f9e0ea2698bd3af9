import math
import random

from pyspark.sql import functions as F

from ledgerlens.operators import clustering as ml
from ledgerlens.plans import clustering as q
from ledgerlens.plans import contracts as cq
from tests.conftest import data_dir
from tests.oracle import duckdb_rows, spark_rows


def test_scale_features_divides_by_sample_deviation(spark):
    d = data_dir("sf0.01")
    got = {r[0]: r[1:] for r in spark_rows(q.scale_features(spark, d))}
    sql = f"""WITH f AS ({cq.CONTRACT_FEATURES_SQL}),
      s AS (SELECT stddev_samp(avg_gas_price) a, stddev_samp(avg_gas) b,
                   stddev_samp(CAST(block_number AS DOUBLE)) c, stddev_samp(CAST(total_value AS DOUBLE)) d FROM f)
      SELECT address, avg_gas_price / a, avg_gas / b, block_number / c, CAST(total_value AS DOUBLE) / d FROM f, s"""
    want = {r[0]: r[1:] for r in duckdb_rows(sql, d)}
    assert got.keys() == want.keys()
    for a, row in want.items():
        for x, y in zip(got[a], row):
            assert math.isclose(x, y, rel_tol=1e-9)


def _blobs(spark):
    """Made-up contracts in three tight, well separated groups of features."""
    rng = random.Random(7)
    centres = [(1.0, 1.0, 1.0, 1.0), (10.0, 10.0, 1.0, 1.0), (1.0, 10.0, 10.0, 10.0)]
    rows = []
    for g, c in enumerate(centres):
        for i in range(30):
            rows.append((f"0x{g}{i:03d}", *[x + rng.uniform(-0.1, 0.1) for x in c]))
    return spark.createDataFrame(rows, "address string, s_avg_gas_price double, s_avg_gas double, "
                                       "s_block_number double, s_total_value double")


def test_kmeans_recovers_blobs_and_silhouette_peaks_at_three(spark):
    scaled = _blobs(spark)
    groups = {}
    for r in ml.cluster_contracts(scaled, k=3).collect():
        groups.setdefault(r["address"][2], set()).add(r["cluster"])
    assert all(len(v) == 1 for v in groups.values())
    assert len({next(iter(v)) for v in groups.values()}) == 3
    sweep = {r["k"]: r["silhouette"] for r in ml.silhouette_sweep(scaled, ks=range(2, 6)).collect()}
    assert max(sweep, key=sweep.get) == 3
    stability = ml.assignment_stability(scaled, seeds=(1, 2, 3)).collect()
    assert len(stability) == 3 and all(r["adjusted_rand_index"] > 0.99 for r in stability)


def test_cluster_assignment_is_at_nearest_centre(spark):
    d = data_dir("sf0.01")
    scaled = q.scale_features(spark, d)
    assigned = ml.cluster_contracts(scaled, k=3).join(scaled, "address")
    pts = [(r["cluster"], [r[c] for c in ml.SCALED]) for r in assigned.collect()]
    centres = {}
    for c, p in pts:
        centres.setdefault(c, []).append(p)
    means = {c: [sum(x) / len(v) for x in zip(*v)] for c, v in centres.items()}
    moved = 0
    for c, p in pts:
        dist = {k: sum((a - b) ** 2 for a, b in zip(p, m)) for k, m in means.items()}
        if dist[c] > min(dist.values()) + 1e-9:
            moved += 1
    # k-means stops within a tolerance, so allow a rare point on a boundary
    assert moved <= max(1, len(pts) // 100)


def test_cluster_profile_counts_every_contract(spark):
    d = data_dir("sf0.01")
    profile = q.cluster_profile(spark, d).collect()
    n = cq.contract_features(spark, d).count()
    assert sum(r["contracts"] for r in profile) == n
    assert all(0.0 <= r["erc20_share"] <= 1.0 for r in profile)


def test_classifier_finds_rare_tokens_on_held_out_contracts(spark):
    # Made-up ledger: one contract in ten is a token, called by many senders without Ether.
    contracts = spark.range(600).select(
        F.concat(F.lit("0x"), F.sha1(F.col("id").cast("string"))).alias("address"),
        (F.col("id") % 10 == 0).alias("is_erc20"), F.lit(False).alias("is_erc721"),
        F.lit(1000).cast("long").alias("block_number"))
    tx = contracts.withColumn("n", F.explode(F.sequence(F.lit(1), F.when(F.col("is_erc20"), 30).otherwise(6)))).select(
        F.when(F.col("is_erc20"), F.col("n")).otherwise(F.col("n") % 2).cast("string").alias("from_address"),
        F.col("address").alias("to_address"),
        F.when(F.col("is_erc20"), 0).otherwise(10**9).cast("decimal(38,0)").alias("value"),
        F.lit(50_000).cast("long").alias("gas"), F.lit(10**9).cast("long").alias("gas_price"))
    test = ml.classify_erc20(tx, contracts).where(F.col("split") == "test").collect()
    tokens, others = ([r.predicted_erc20 for r in test if r.is_erc20 == flag] for flag in (True, False))
    assert len(tokens) > 5 and sum(tokens) >= 0.9 * len(tokens)
    assert sum(others) <= 0.1 * len(others)


def test_classifier_scores_every_listed_contract(spark):
    d = data_dir("sf0.01")
    listed = spark.read.parquet(f"{d}/eth_contracts.parquet").select("address").distinct().count()
    assert q.classify_contract_standard(spark, d).count() == listed


def test_call_features_match_sql(spark):
    d = data_dir("odd")
    tx = spark.read.parquet(f"{d}/eth_transactions.parquet")
    contracts = spark.read.parquet(f"{d}/eth_contracts.parquet")
    got = {r["address"]: (r["is_erc20"], r["calls"], r["zero_value_share"], r["block_number"])
           for r in ml.call_features(tx, contracts).collect()}
    sql = """SELECT c.address, c.is_erc20, coalesce(t.calls, 0), coalesce(t.zero_share, 0), c.block_number
             FROM (SELECT address, bool_or(coalesce(is_erc20, false)) AS is_erc20,
                          CAST(max(block_number) AS DOUBLE) AS block_number
                   FROM eth_contracts GROUP BY address) c
             LEFT JOIN (SELECT to_address, COUNT(*) AS calls, AVG(CAST(value = 0 AS DOUBLE)) AS zero_share
                        FROM eth_transactions WHERE to_address <> '' GROUP BY 1) t
               ON t.to_address = c.address"""
    want = {r[0]: r[1:] for r in duckdb_rows(sql, d)}
    assert got.keys() == want.keys()
    for a, (flag, calls, share, block) in want.items():
        g = got[a]
        assert g[0] == flag and g[1] == calls and g[3] == block
        assert math.isclose(g[2], share or 0.0, abs_tol=1e-12)
