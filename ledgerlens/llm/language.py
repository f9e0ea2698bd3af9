"""Language identification: multinomial naive Bayes over hashed character n-grams.

Every text is lower-cased, its non-letter ASCII characters become spaces, and each
position gives one hashed bigram and one hashed trigram. A model is a matrix of
log probabilities, one row per n-gram bucket and one column per language. It has
a fixed size, so it is broadcast, and batches of texts are scored in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest number of characters handled at once by one task.
SLICE = 400_000
UNDETERMINED = "und"

_ASCII = np.arange(128, dtype=np.uint32)
_ASCII[[i for i in range(128) if not chr(i).isalpha()]] = 32


@dataclass(frozen=True)
class LanguageModel:
    """``log_likelihood[bucket, language]`` and ``log_prior[language]``."""

    languages: list[str]
    log_likelihood: np.ndarray
    log_prior: np.ndarray


def _buckets(chars: np.ndarray, n_buckets: int) -> np.ndarray:
    """Bucket of the bigram (row 0) and trigram (row 1) that starts at each position."""
    chars = np.where(chars < 128, _ASCII[np.minimum(chars, 127)], chars).astype(np.uint32)
    two = chars[:-2] * np.uint32(0x9E3779B1) + chars[1:-1] * np.uint32(0x85EBCA77)
    three = (two ^ (two >> np.uint32(15))) * np.uint32(0xC2B2AE3D) + chars[2:] * np.uint32(0x27D4EB2F)
    shift = np.uint32(32 - n_buckets.bit_length() + 1)
    return np.stack([two >> shift, (three ^ (three << np.uint32(7))) >> shift])


def _slices(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Characters of whole texts in bounded pieces, with each piece's text and start.

    A piece overlaps the next by two characters, so every n-gram counts once.
    """
    parts, owners, starts, size = [], [], [], 0
    for i, text in enumerate(texts):
        padded = f" {text.lower()} " if text else "   "
        for at in range(0, len(padded) - 2, SLICE):
            piece = padded[at:at + SLICE + 2]
            parts.append(piece)
            owners.append(i)
            starts.append(size)
            size += len(piece)
            if size >= SLICE:
                yield _encoded(parts), np.array(owners), np.array(starts)
                parts, owners, starts, size = [], [], [], 0
    if parts:
        yield _encoded(parts), np.array(owners), np.array(starts)


def _encoded(parts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), dtype="<u4")


def learn(docs: DataFrame, text: Column, language: Column, key: Column,
          max_documents: int = 20_000, n_buckets: int = 1 << 15,
          smoothing: float = 0.5) -> LanguageModel:
    """Fit a model on labelled texts.

    ``max_documents`` bounds the training sample: when more rows are labelled, a
    share of them chosen by a hash of ``key`` is used, near that many. ``n_buckets``
    is a power of two. Rows whose text or language is NULL or whose text has no
    letter teach nothing. An empty training set gives a model without languages,
    which answers ``und``.
    """
    labelled = docs.select(text.alias("text"), language.alias("language"),
                           F.pmod(F.xxhash64(key, F.lit(7)), F.lit(1 << 30)).alias("draw")).where(
        F.col("text").isNotNull() & F.col("language").isNotNull())
    total = labelled.count()
    share = min(1.0, max_documents / max(total, 1))
    sample = labelled.where(F.col("draw") < int(share * (1 << 30)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        n_docs: dict[str, int] = {}
        for batch in batches:
            texts, names = batch["text"].to_pylist(), batch["language"].to_pylist()
            for name in set(names):
                own = [t for t, n in zip(texts, names) if n == name and any(map(str.isalpha, t))]
                n_docs[name] = n_docs.get(name, 0) + len(own)
                for chars, _, _ in _slices(own):
                    found = np.bincount(_buckets(chars, n_buckets).ravel(), minlength=n_buckets)
                    seen[name] = seen[name] + found if name in seen else found
        for name, counts in seen.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({
                "language": [name] * (len(used) + 1), "bucket": [-1, *used.tolist()],
                "n": [n_docs[name], *counts[used].tolist()]})

    # At most one row per language and bucket reaches the driver.
    counts = (sample.mapInArrow(count, "language string, bucket long, n long")
              .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["language"].unique())
    docs_of, grams = np.zeros(len(languages)), np.full((n_buckets, len(languages)), smoothing)
    for column, name in enumerate(languages):
        own = counts[counts["language"] == name]
        docs_of[column] = own.loc[own["bucket"] < 0, "n"].sum()
        own = own[own["bucket"] >= 0]
        grams[own["bucket"].to_numpy(), column] += own["n"].to_numpy()
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32),
                         np.log(np.maximum(docs_of, 1) / max(docs_of.sum(), 1)))


def score_texts(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """Best language and its posterior probability for each text."""
    total = np.zeros((len(texts), len(model.languages)))
    if model.languages:
        for chars, owners, starts in _slices(texts):
            per_char = model.log_likelihood[_buckets(chars, len(model.log_likelihood))].sum(axis=0)
            # The last two characters of a piece start no n-gram of their own.
            ends = np.append(starts[1:], len(chars)) - 2
            edges = np.stack([starts, ends], axis=1).ravel()
            per_char = np.vstack([per_char, np.zeros((2, per_char.shape[1]), np.float32)])
            np.add.at(total, owners, np.add.reduceat(per_char, edges, axis=0, dtype=float)[::2])
        total += model.log_prior
        chance = np.exp(total - total.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        best = chance.argmax(axis=1)
    names, scores = [], []
    for i, text in enumerate(texts):
        known = bool(model.languages) and text is not None and any(map(str.isalpha, text))
        names.append(model.languages[best[i]] if known else UNDETERMINED)
        scores.append(float(chance[i, best[i]]) if known else 0.0)
    return names, scores


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``lang_score`` (0 to 1).

    A text that is NULL, empty or without letters gets ``und`` and score 0.
    Columns of ``docs`` with these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, lang_score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        names, scores = score_texts(shared.value, texts.tolist())
        return pd.DataFrame({"lang_pred": names, "lang_score": scores})

    found = docs.drop("lang_pred", "lang_score").withColumn("_found", predicted(F.col(text)))
    return found.select("*", "_found.*").drop("_found")
