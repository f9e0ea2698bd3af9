"""Queries that cluster and classify contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import tables
from ledgerlens.operators import clustering as ml
from ledgerlens.operators import contracts as contract_ops
from ledgerlens.session import saved


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per contract, written once because every fit reads it again."""
    return saved(contract_ops.contract_features(tables.transactions(spark, data_dir),
                                                tables.contracts(spark, data_dir)), "contract-features")


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract features divided by their sample standard deviations."""
    return ml.scale_features(_features(spark, data_dir))


def cluster_contracts(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """k-means cluster of every contract."""
    return ml.cluster_contracts(ml.scale_features(_features(spark, data_dir)), k=k, seed=seed)


def silhouette_sweep(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Silhouette of k-means for k from 2 to 9."""
    return ml.silhouette_sweep(ml.scale_features(_features(spark, data_dir)), seed=seed)


def cluster_profile(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Size, mean features and token shares of each contract cluster."""
    features = _features(spark, data_dir)
    assignment = ml.cluster_contracts(ml.scale_features(features), k=k, seed=seed)
    types = contract_ops.contract_types(tables.contracts(spark, data_dir))
    return ml.cluster_profile(features, assignment, types)


def contract_cluster_assignment_stability(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Agreement (adjusted Rand index) of contract clusters across seeds."""
    return ml.assignment_stability(ml.scale_features(_features(spark, data_dir)), k=k)


def classify_contract_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each listed contract is ERC20, from the calls it received."""
    return ml.classify_erc20(tables.transactions(spark, data_dir), tables.contracts(spark, data_dir))
