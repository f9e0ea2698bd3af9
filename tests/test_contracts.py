from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.contracts import _fixed_mean, contract_feature_lines
from ledgerlens.plans import contracts as q
from ledgerlens.tables import CONTRACTS, TRANSACTIONS
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("query,sql", [
    (q.top_contracts, q.TOP_CONTRACTS_SQL),
    (q.contract_totals, q.CONTRACT_TOTALS_SQL),
    (q.contract_totals_inner, q.CONTRACT_TOTALS_INNER_SQL),
    (q.contract_features, q.CONTRACT_FEATURES_SQL),
    (q.contract_gas_history, q.CONTRACT_GAS_HISTORY_SQL),
    (q.monthly_contract_gas, q.MONTHLY_CONTRACT_GAS_SQL),
    (q.top_contracts_gas_trend, q.TOP_CONTRACTS_GAS_TREND_SQL),
    (q.contract_type_totals, q.CONTRACT_TYPE_TOTALS_SQL),
    (q.contract_behaviour_features, q.CONTRACT_BEHAVIOUR_FEATURES_SQL),
    (q.contract_features_csv_oracle, q.CONTRACT_FEATURE_LINES_SQL),
])
def test_contract_queries_match_sql(spark, scale, query, sql):
    assert_matches_sql(query(spark, data_dir(scale)), sql, data_dir(scale))


def test_top_contracts_schema(spark):
    df = q.top_contracts(spark, data_dir("sf0.001"))
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("rank", "int"), ("address", "string"), ("total_value", "decimal(38,0)")]
    ranks = [r["rank"] for r in df.collect()]
    assert ranks == list(range(1, len(ranks) + 1))


def test_regroup_multiplies_repeated_listings(spark):
    d = data_dir("odd")
    plain = {r["address"]: r["total_value"] for r in q.contract_totals(spark, d).collect()}
    regrouped = q.contract_totals_inner(spark, d, regroup=True).collect()
    listings = spark.read.parquet(f"{d}/eth_contracts.parquet").groupBy("address").count()
    counts = {r["address"]: r["count"] for r in listings.collect()}
    for r in regrouped:
        if r["address"] in plain:
            assert r["total_value"] == plain[r["address"]] * counts[r["address"]]


def test_fixed_means_round_exact_halves_away_from_zero(spark):
    # Pairs of gas prices and gas whose means end in a half, carry over or are negative.
    rows = [(1, "s", "a", Decimal(1), g, p, None) for g, p in [(0, 1), (1, 2)]]
    rows += [(1, "s", "b", Decimal(1), g, p, None) for g, p in [(-1, -2), (0, 0), (0, 0)]]
    tx = spark.createDataFrame(rows, TRANSACTIONS)
    listed = spark.createDataFrame([("a", True, False, 5, None), ("b", True, False, 6, None)], CONTRACTS)
    lines = sorted(r.line for r in contract_feature_lines(tx, listed).collect())
    assert lines == ["a,1.500000,0.500000,5,2", "b,-0.666667,-0.333333,6,3"]
    sums = spark.createDataFrame([(1, 2_000_000), (-1, 2_000_000), (-1, 2_000_001), (1_999_999, 2_000_000), (0, 3)], "t long, n long")
    got = [r[0] for r in sums.select(_fixed_mean(F.col("t"), F.col("n"))).collect()]
    assert got == ["0.000001", "-0.000001", "0.000000", "1.000000", "0.000000"]
