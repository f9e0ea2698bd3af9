"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (curve_packing, kd_shards, language, licences, mixing, personal_data, quality,
                            secret_scan, simhash, top_products)
from ledgerlens.llm.text import listed
from ledgerlens.session import saved

#: Weights of the sources by code point, in turn.
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def held_out(doc_id: Column) -> Column:
    """One document in five, by a checksum of its id, takes no part in training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def learn_languages(documents: DataFrame) -> language.LanguageModel:
    """A language model from the labelled documents that aren't held out."""
    return language.learn(documents.where(~held_out(F.col("doc_id"))), F.col("text"), F.col("lang"), F.col("doc_id"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches by inner product for every fiftieth embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), top_products.quantised(F.col("embedding")).alias("value"))
    return top_products.top_products(vectors, vectors.where(F.col("id") % 50 == 0), k=5)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_documents(spark, data_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of every document."""
    mixed = mixing.mix(_documents(spark, data_dir).select("doc_id", "source", "text"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target",
                        mixing.taken_words(F.col("repeats"), F.col("part"), F.col("size")).alias("taken"), "repeats")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, like documents together."""
    text = F.coalesce("text", F.lit(""))
    rows = _documents(spark, data_dir).select(
        "doc_id", "lang", "source", F.octet_length(text).alias("bytes"), F.crc32(text).alias("text_crc32"))
    sharded = kd_shards.shard(rows, F.col("bytes") + 8, {
        "source": kd_shards.category(F.col("source")), "lang": kd_shards.category(F.col("lang")),
        "bytes": kd_shards.magnitude(F.col("bytes"))}, shards=24)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return licences.scan_licences(_documents(spark, data_dir))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return describe_pieces(curve_packing.pack(_documents(spark, data_dir), file))


def describe_pieces(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their token ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules together keep it."""
    return quality.judge(_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers of every document."""
    found = saved(_documents(spark, data_dir).select(
        "doc_id", personal_data.candidates(F.col("text")).alias("candidates")), "personal-data")
    model = personal_data.train(found)
    return _span_report(found, personal_data.KINDS, personal_data.KINDS, model.accepts)


def _span_report(found: DataFrame, kinds: list[str], counted: list[str], accepts: Callable[[Column], Column]) -> DataFrame:
    """Counts and a checksum of the spans that are sure, and all that are accepted."""
    sure = F.filter("candidates", lambda s: s["sure"])
    counts = [F.size(F.filter(sure, lambda s: s["kind"] == kinds.index(kind))).cast("long").alias(f"n_{kind}")
              for kind in counted]
    return found.select("doc_id", *counts, F.sha2(listed(sure, kinds), 256).alias("base_sha256"),
                        listed(F.filter("candidates", accepts), kinds).alias("spans"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assigned secrets, access keys, hex strings and random-looking keys of every document."""
    found = saved(_documents(spark, data_dir).select(
        "doc_id", secret_scan.candidates(F.col("text")).alias("candidates")), "secrets")
    least = secret_scan.enough(found)
    return _span_report(found, secret_scan.KINDS, ["assign", "access", "hex"], lambda s: secret_scan.accepts(s, least))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    documents = _documents(spark, data_dir)
    found = language.identify(documents.select("doc_id", "text"), learn_languages(documents))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred",
                        F.col("lang_score").alias("score"))
