"""Contract clustering and classification with MLlib.

Contracts are described by four features (mean gas price and mean gas of the
transfers they receive, creation block, total Wei received). Each feature is
divided by its sample standard deviation without centring, then grouped with
k-means. Fitting is the only eager step: the statistics and the model are small
and come back to the driver, while the rows stay on the executors.

k-means|| seeds its first centres per partition, so the input is hashed into a
fixed number of partitions and sorted by address before fitting; with the same
seed and partition count the clusters are then repeatable.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root, saved

FEATURES = ["avg_gas_price", "avg_gas", "block_number", "total_value"]
SCALED = [f"s_{c}" for c in FEATURES]


def as_doubles(features: DataFrame) -> DataFrame:
    """Features with block number and total value as doubles."""
    return features.select("address", *[F.col(c).cast("double").alias(c) for c in FEATURES])


def scale_features(features: DataFrame) -> DataFrame:
    """Each feature divided by its sample standard deviation (0 when that is 0).

    The four deviations come from one aggregation; only those four numbers
    reach the driver.
    """
    doubles = as_doubles(features)
    stats = doubles.agg(*[F.stddev_samp(c).alias(c) for c in FEATURES]).first()
    scaled = []
    for c, s in zip(FEATURES, SCALED):
        sd = stats[c]
        expr = F.col(c) / F.lit(sd) if sd else F.lit(0.0)
        scaled.append(F.when(F.col(c).isNotNull(), expr).alias(s))
    return doubles.select("address", *scaled)


def _prepared(scaled: DataFrame, partitions: int | None) -> DataFrame:
    spark = scaled.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    vectors = VectorAssembler(inputCols=SCALED, outputCol="standardized",
                              handleInvalid="error").transform(scaled)
    return (vectors.select("address", "standardized")
            .repartition(n, "address").sortWithinPartitions("address"))


def _kmeans(k: int, seed: int, max_iter: int, tol: float) -> KMeans:
    return KMeans(featuresCol="standardized", predictionCol="cluster", k=k, seed=seed,
                  maxIter=max_iter, tol=tol, distanceMeasure="euclidean")


def cluster_contracts(scaled: DataFrame, k: int = 3, seed: int = 42, max_iter: int = 20,
                      tol: float = 1e-4, partitions: int | None = None) -> DataFrame:
    """k-means cluster (0 to k-1) of every contract's scaled features."""
    data = _prepared(scaled, partitions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = _kmeans(k, seed, max_iter, tol).fit(data)
        assigned = model.transform(data).select("address", F.col("cluster").cast("int"))
        return _materialize(assigned)
    finally:
        data.unpersist()


def _materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a fitted result by writing it under the checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def silhouette_sweep(scaled: DataFrame, ks: Iterable[int] = range(2, 10), seed: int = 42,
                     max_iter: int = 20, tol: float = 1e-4,
                     partitions: int | None = None) -> DataFrame:
    """Mean silhouette (squared Euclidean) of k-means for each k.

    The prepared input is persisted once and shared by every fit. A k that
    yields a single non-empty cluster has no silhouette and scores 0.
    """
    data = _prepared(scaled, partitions).persist(StorageLevel.MEMORY_AND_DISK)
    evaluator = ClusteringEvaluator(featuresCol="standardized", predictionCol="cluster",
                                    metricName="silhouette", distanceMeasure="squaredEuclidean")
    rows = []
    try:
        for k in ks:
            predicted = _kmeans(k, seed, max_iter, tol).fit(data).transform(data)
            if predicted.select("cluster").distinct().limit(2).count() < 2:
                rows.append((int(k), 0.0))
            else:
                rows.append((int(k), float(evaluator.evaluate(predicted))))
    finally:
        data.unpersist()
    return scaled.sparkSession.createDataFrame(rows, "k int, silhouette double")


def cluster_profile(features: DataFrame, assignment: DataFrame, types: DataFrame) -> DataFrame:
    """Size, mean raw features and ERC20 / ERC721 shares of each cluster."""
    rows = (as_doubles(features).join(assignment, "address", "inner")
            .join(types.select("address", "is_erc20", "is_erc721"), "address", "left"))
    return rows.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("contracts"),
        *[F.avg(c).alias(f"mean_{c}") for c in FEATURES],
        F.avg(F.coalesce(F.col("is_erc20"), F.lit(False)).cast("double")).alias("erc20_share"),
        F.avg(F.coalesce(F.col("is_erc721"), F.lit(False)).cast("double")).alias("erc721_share"))


def assignment_stability(scaled: DataFrame, seeds: Iterable[int] = (1, 2, 3, 4, 5), k: int = 3,
                         max_iter: int = 20, tol: float = 1e-4,
                         partitions: int | None = None) -> DataFrame:
    """Adjusted Rand index between the clusterings of every pair of seeds.

    Agreement is computed from the contingency table of cluster pairs, never
    from pairs of contracts: each contract contributes one row per pair of
    seeds, and the counts are aggregated.
    """
    data = _prepared(scaled, partitions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        runs = [(_kmeans(k, s, max_iter, tol).fit(data).transform(data)
                 .select("address", F.lit(int(s)).alias("seed"), F.col("cluster").cast("int")))
                for s in seeds]
        long = _materialize(reduce(DataFrame.unionByName, runs))
    finally:
        data.unpersist()
    a, b = long.alias("a"), long.alias("b")
    pairs = (a.join(b, (F.col("a.address") == F.col("b.address")) & (F.col("a.seed") < F.col("b.seed")))
             .select(F.col("a.seed").alias("seed_a"), F.col("b.seed").alias("seed_b"),
                     F.col("a.cluster").alias("ca"), F.col("b.cluster").alias("cb")))
    cells = pairs.groupBy("seed_a", "seed_b", "ca", "cb").agg(F.count(F.lit(1)).alias("n"))

    def c2(x):
        return x * (x - 1) / 2

    rows_a = cells.groupBy("seed_a", "seed_b", "ca").agg(F.sum("n").alias("n"))
    rows_b = cells.groupBy("seed_a", "seed_b", "cb").agg(F.sum("n").alias("n"))
    keys = ["seed_a", "seed_b"]
    index = cells.groupBy(*keys).agg(F.sum(c2(F.col("n"))).alias("index"),
                                     F.sum("n").alias("contracts"))
    sum_a = rows_a.groupBy(*keys).agg(F.sum(c2(F.col("n"))).alias("sum_a"))
    sum_b = rows_b.groupBy(*keys).agg(F.sum(c2(F.col("n"))).alias("sum_b"))
    t = index.join(sum_a, keys).join(sum_b, keys)
    expected = F.col("sum_a") * F.col("sum_b") / c2(F.col("contracts"))
    maximum = (F.col("sum_a") + F.col("sum_b")) / 2
    ari = F.when(maximum == expected, F.lit(1.0)).otherwise(
        (F.col("index") - expected) / (maximum - expected))
    return t.select(F.col("seed_a").cast("int"), F.col("seed_b").cast("int"),
                    F.lit(int(k)).alias("k"), F.col("contracts"),
                    ari.cast("double").alias("adjusted_rand_index"))


CALL_FEATURES = ["calls", "zero_value_share", "senders", "avg_gas", "avg_gas_price", "total_value",
                 "block_number"]


def call_features(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per listed contract: features of every call it received, and its flags.

    Token contracts are mostly called with no Ether attached, by many senders,
    so the features cover all calls, not only value transfers: call count,
    share of zero-value calls, distinct senders (HyperLogLog estimate), mean
    gas and gas price, total Wei and creation block. Contracts never called
    get zeros. Calls are aggregated per recipient before the join.
    """
    to = F.col("to_address")
    calls = (tx.where(to.isNotNull() & (to != ""))
             .groupBy(to.alias("address"))
             .agg(F.count(F.lit(1)).alias("calls"),
                  F.avg((F.col("value") == 0).cast("double")).alias("zero_value_share"),
                  F.approx_count_distinct("from_address").alias("senders"),
                  F.avg("gas").alias("avg_gas"),
                  F.sum(F.col("gas_price").cast("decimal(38,0)")).cast("double").alias("gp_sum"),
                  F.sum("value").cast("double").alias("total_value")))
    calls = calls.withColumn("avg_gas_price", F.col("gp_sum") / F.col("calls")).drop("gp_sum")
    listed = contracts.groupBy("address").agg(
        F.max(F.coalesce(F.col("is_erc20"), F.lit(False))).alias("is_erc20"),
        F.max("block_number").cast("double").alias("block_number"))
    return listed.join(calls, "address", "left").na.fill(0.0, CALL_FEATURES)


def classify_erc20(tx: DataFrame, contracts: DataFrame, test_share: int = 5) -> DataFrame:
    """Logistic-regression estimate of whether a listed contract is ERC20.

    Features are those of :func:`call_features`, counts and amounts on a log
    scale. One contract in ``test_share`` - chosen by a hash of its address,
    so the split is stable across runs - is held out from the fit; every
    contract gets a probability and the ``split`` it belonged to.
    """
    rows = saved(call_features(tx, contracts), "call-features")
    logged = rows.select(
        "address", "is_erc20",
        *[(F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) if c != "zero_value_share"
           else F.col(c)).alias(c) for c in CALL_FEATURES])
    labelled = (logged.withColumn("label", F.col("is_erc20").cast("double"))
                .withColumn("split", F.when(F.pmod(F.xxhash64("address"), F.lit(test_share)) == 0,
                                            "test").otherwise("train")))
    assembled = VectorAssembler(inputCols=CALL_FEATURES, outputCol="raw").transform(labelled)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    train = assembled.where(F.col("split") == "train")
    scaler_model = scaler.fit(train)
    # Tokens are rare, so both classes get the same total weight.
    token_share = train.agg(F.avg("label")).first()[0] or 0.0
    weight = F.when(F.col("label") == 1, 0.5 / max(token_share, 1e-9)).otherwise(0.5 / max(1 - token_share, 1e-9))
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=100,
                               regParam=0.01).fit(scaler_model.transform(train).withColumn("weight", weight))
    scored = model.transform(scaler_model.transform(assembled))
    return scored.select("address", "is_erc20", "split",
                         vector_to_array("probability")[1].alias("probability"),
                         (F.col("prediction") == 1.0).alias("predicted_erc20"))
