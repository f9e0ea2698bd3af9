"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run`` writes what
a stage returns and reads it back for the next one. All stages but the last return the
columns of the documents, whatever further columns these have and whatever their names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import curve_packing, language, mixing, personal_data, queries, simhash
from ledgerlens.session import saved


def _set_aside(docs: DataFrame, used: list[str]) -> DataFrame:
    """``docs`` with all columns but the ``used`` ones in one, so that no names clash."""
    return docs.select(*used, F.struct(F.lit(0).alias("_"), *(F.col(c) for c in docs.columns if c not in used)).alias("others"))


def _brought_back(rows: DataFrame, docs: DataFrame, used: list[str]) -> DataFrame:
    """The columns of ``docs`` again, under their names and in their order."""
    return rows.select(*(F.col(c) if c in used else F.col("others")[c].alias(c) for c in docs.columns))


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the length of texts that a stage has changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language.

    NULL and empty texts and those without a letter have none. Repeated rows stay repeated.
    """
    used = ["text"]
    found = language.identify(_set_aside(docs, used), queries.learn_languages(docs))
    return _brought_back(found.where(F.col("lang_pred") != language.UNDETERMINED), docs, used)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group.

    Repeated rows are such a group, and so are all NULL and empty texts together.
    """
    return simhash.drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by tags. Every row stays; NULL stays NULL."""
    used = ["text"]
    found = saved(_set_aside(docs, used).withColumn("candidates", personal_data.candidates(F.col("text"))), "personal-data")
    model = personal_data.train(found)
    clean = found.withColumn("text", personal_data.masked(F.col("text"), F.filter("candidates", model.accepts)))
    return _measured(_brought_back(clean, docs, used))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents until every source has its weight in the mix.

    NULL is a source of its own. Documents without words take no part in the mix's size, but
    come as often as their source is repeated whole. Repeated rows count one by one.
    """
    used = ["doc_id", "source", "text"]
    mix = mixing.repeated(mixing.mix(_set_aside(docs, used), queries.SOURCE_WEIGHTS))
    return _measured(_brought_back(mix, docs, used))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens.

    A NULL or empty text is its end token alone. Only ids and texts are read.
    """
    return curve_packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("known language", known_language),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), "pipeline")
    return docs
