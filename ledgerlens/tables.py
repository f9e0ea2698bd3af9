"""Declared schemas of the typed ledger tables and their loaders.

Every loader applies its schema on read, so a job never infers types and a
column that drifts in the files fails loudly instead of changing an answer.
Amounts in Wei are ``decimal(38,0)``: a long holds only about 9.2 Ether and a
double loses the low digits of totals that reach 26 digits.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WEI = T.DecimalType(38, 0)

TRANSACTIONS = T.StructType([
    T.StructField("block_number", T.LongType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("value", WEI),
    T.StructField("gas", T.LongType()),
    T.StructField("gas_price", T.LongType()),
    T.StructField("block_timestamp", T.TimestampType()),
])

BLOCKS = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("hash", T.StringType()),
    T.StructField("miner", T.StringType()),
    T.StructField("difficulty", WEI),
    T.StructField("size", T.LongType()),
    T.StructField("gas_limit", T.LongType()),
    T.StructField("gas_used", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("transaction_count", T.LongType()),
])

CONTRACTS = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("is_erc20", T.BooleanType()),
    T.StructField("is_erc721", T.BooleanType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("block_timestamp", T.TimestampType()),
])

#: One entry of the scam registry document (the value of its ``result`` map).
SCAM_ENTRY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("coin", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("addresses", T.ArrayType(T.StringType())),
    T.StructField("reporter", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("nameservers", T.ArrayType(T.StringType())),
    T.StructField("status", T.StringType()),
])

SCAM_REGISTRY = T.StructType(
    [T.StructField("entry_address", T.StringType())] + list(SCAM_ENTRY.fields))

REGISTRY_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

DUMP_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

#: Price of one Ether (10^18 Wei) in US dollars, by UTC day.
PRICES = T.StructType([
    T.StructField("day", T.TimestampType()),
    T.StructField("price", T.DecimalType(10, 2)),
])

#: Contract features used for clustering; block_number and total_value as doubles.
FEATURES = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("avg_gas_price", T.DoubleType()),
    T.StructField("avg_gas", T.DoubleType()),
    T.StructField("block_number", T.DoubleType()),
    T.StructField("total_value", T.DoubleType()),
])

SCHEMAS = {
    "eth_transactions": TRANSACTIONS,
    "eth_blocks": BLOCKS,
    "eth_contracts": CONTRACTS,
    "scam_registry": SCAM_REGISTRY,
    "scam_registry_docs": REGISTRY_DOCS,
    "dump_lines": DUMP_LINES,
    "eth_prices": PRICES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one typed table from a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "eth_transactions")


def blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "eth_blocks")


def contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "eth_contracts")


def scam_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "scam_registry")


def registry_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "scam_registry_docs")


def dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "dump_lines")


def prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "eth_prices")
