"""Packing documents into token sequences along a Hilbert curve.

Each document's hashed token counts are projected to three dimensions, and its place on
a Hilbert curve through them becomes its sort key. Range-sorting by that key puts
documents with like wording next to each other, and each range is packed in that order,
so a sequence holds neighbours.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from ledgerlens.session import saved

HASHED_DIMS, AXES, AXIS_BITS = 4096, 3, 16
#: Bytes of text that are encoded together, except for a single longer text.
GROUP_BYTES = 16_000_000
#: Words that the tokenizer gets in one line.
LINE = 200
#: Bytes of tokens after which a task hands on what it has packed.
FLUSH_BYTES = 4_000_000


class WordEncoder:
    """Encodes texts with a lower-casing BPE tokenizer that marks the ends of words.

    Its tokens never reach across white space, so a text's ids are those of its words one
    after another, and each word that a group of texts uses is encoded only once. Words of
    plain lower-case letters, with or without a stop after them, skip the tokenizer's
    normalising and splitting, which change nothing about them.
    """

    PLAIN = "^[a-z\u00df-\u00f6\u00f8-\u00ff]+[.,]?$"
    STOPS = [".", ","]

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks in parallel
        self.tokenizer = Tokenizer.from_str(definition)
        suffix = self.tokenizer.model.end_of_word_suffix
        if not suffix:
            raise ValueError("packing needs a tokenizer that marks the ends of words")
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _encoded(self, plain: pa.Array, others: list[str]) -> pa.ListArray:
        """The ids of plain words, then of others."""
        starts = np.append(np.arange(0, len(plain), LINE), len(plain)).astype(np.int32)
        lines = pc.binary_join(pa.ListArray.from_arrays(starts, plain), " ").to_pylist() if len(plain) else []
        found = self.letters.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.concatenate([np.array([], self.dtype), *(np.array(x.ids, self.dtype) for x in found)])
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        rest = [np.array(x.ids, self.dtype) for x in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        ends = np.concatenate([[0], ends, len(ids) + np.cumsum([len(x) for x in rest])]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([ids, *rest])))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's end."""
        words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        coded = words.flatten().dictionary_encode()
        different = coded.dictionary

        # A word is one piece, or a plain one and a stop.
        plain = pc.match_substring_regex(different, self.PLAIN)
        stems = pc.utf8_rtrim(different.filter(plain), "".join(self.STOPS)).dictionary_encode()
        others = different.filter(pc.invert(plain)).to_pylist()
        pieces = self._encoded(stems.dictionary, self.STOPS + others)
        plain, after = plain.to_numpy(zero_copy_only=False), len(stems.dictionary)
        stop = np.select([pc.ends_with(different, s).to_numpy(zero_copy_only=False) & plain for s in self.STOPS], [0, 1], -1)
        upto = np.concatenate([[0], np.cumsum(1 + (stop >= 0))]).astype(np.int32)
        made_of = np.empty(upto[-1], np.int32)
        made_of[upto[:-1][plain]] = stems.indices.to_numpy()
        made_of[upto[:-1][~plain]] = after + len(self.STOPS) + np.arange(len(others))
        made_of[upto[1:][stop >= 0] - 1] = after + stop[stop >= 0]

        ids = pieces.take(pa.array(made_of))
        by_word = pa.ListArray.from_arrays(pa.array(ids.offsets.to_numpy()[upto]), ids.values)
        sizes = np.diff(by_word.offsets.to_numpy())
        ends = np.concatenate([[0], np.cumsum(sizes[coded.indices.to_numpy()])])
        return by_word.take(coded.indices).flatten().to_numpy(), ends[words.offsets.to_numpy()[1:] - words.offsets[0].as_py()]


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


@functools.lru_cache(maxsize=1)
def _projection() -> np.ndarray:
    return np.random.default_rng(3).standard_normal((HASHED_DIMS, AXES))


def curve_point(ids: np.ndarray) -> np.ndarray:
    """A document's hashed, damped token counts as a point with AXES whole coordinates."""
    buckets = (ids.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(20)
    counts = np.bincount(buckets)
    filled = np.flatnonzero(counts)
    # The counts' roots, as a vector, are as long as the root of the number of tokens.
    spread = np.sqrt(counts[filled]) @ _projection()[filled] / max(1.0, len(ids) ** 0.5)
    return np.minimum((1 << AXIS_BITS) / (1 + np.exp(-1.7 * spread)), (1 << AXIS_BITS) - 1).astype(np.int64)


def hilbert_keys(points: np.ndarray, bits: int = AXIS_BITS) -> np.ndarray:
    """Position on the Hilbert curve of each point (rows; coordinates below 2**bits).

    Skilling, "Programming the Hilbert curve", AIP Conf. Proc. 707 (2004).
    """
    axes = points.astype(np.int64).T.copy()
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for axis in axes:
            turned = (axis >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(turned, low, swap)
            axis ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flips = np.zeros_like(axes[0])
    for bit in range(1, bits):
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= flips
    key = np.zeros_like(flips)
    for bit in reversed(range(bits)):
        for axis in axes:
            key = key << 1 | (axis >> bit & 1)
    return key


def tokenised(docs: DataFrame, tokenizer_file: str, end_id: int, doc_id: str, text: str) -> DataFrame:
    """``doc_id``, its token ids as bytes, their width and number, and its curve key."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        width = encoder.dtype.itemsize
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64)
            groups = np.flatnonzero(np.diff(np.cumsum(sizes) // GROUP_BYTES, prepend=-1, append=-1))
            for at, upto in zip(groups, groups[1:]):
                part = batch.slice(at, upto - at)
                ids, ends = encoder.encode(part["text"])
                ids = np.insert(ids, ends, end_id)
                bounds = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
                points = np.array([curve_point(ids[i:j]) for i, j in zip(bounds, bounds[1:])]).reshape(-1, AXES)
                raw = pa.Array.from_buffers(pa.binary(), part.num_rows, [
                    None, pa.py_buffer((bounds * width).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(ids))])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], raw, pa.array(np.full(part.num_rows, width, np.int32)),
                     pa.array(np.diff(bounds)), pa.array(hilbert_keys(points))], names=["doc_id", "ids", "width", "tokens", "curve"])

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(encoded, f"doc_id {id_type}, ids binary, width int, tokens long, curve long")


class _Packed:
    """Pieces ready to be handed on, by column."""

    def __init__(self, doc_type: pa.DataType):
        self.types = {"doc_id": doc_type, "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(),
                      "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}
        self.clear()

    def clear(self) -> None:
        self.columns, self.bytes = {name: [] for name in self.types}, 0

    def add(self, sequence: int, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            row = (doc, start, len(ids), ids.astype("<u4").tobytes(), total, sequence, offset)
            for column, value in zip(self.columns.values(), row):
                column.append(value)
            offset += len(ids)
        self.bytes += 4 * offset

    def flush(self) -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays(
            [pa.array(self.columns[n], t) for n, t in self.types.items()], names=list(self.types))
        self.clear()
        return batch


def pack(docs: DataFrame, tokenizer_file: str, context: int = 4096, end_id: int = 2,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token sequences of ``context`` ids, as pieces of documents.

    A document is its text's ids followed by ``end_id``; a NULL or empty text is that id
    alone. Returns a row per piece: ``doc_id``, ``start`` (ids of the document before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. See ``WordEncoder`` for the tokenizers
    that fit. Documents are cut where a sequence is
    full. What remains at the end of a range becomes sequences whose lengths are powers
    of two, so nothing is padded. Rows that repeat an id are packed as often as they occur.
    """
    tokens = saved(tokenised(docs, tokenizer_file, end_id, doc_id, text)
                   .withColumn("row", F.monotonically_increasing_id()), "tokens")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, filling, used, out = TaskContext.get().partitionId() << 32, [], 0, None
        for batch in batches:
            out = out or _Packed(batch.schema.field("doc_id").type)
            for doc, raw, width in zip(*(batch[c].to_pylist() for c in ("doc_id", "ids", "width"))):
                ids, at = np.frombuffer(raw, f"<u{width}"), 0
                while at < len(ids):
                    piece = ids[at:at + context - used]
                    filling.append((doc, at, piece, len(ids)))
                    at, used = at + len(piece), used + len(piece)
                    if used == context:
                        out.add(sequence, filling)
                        sequence, filling, used = sequence + 1, [], 0
                        if out.bytes > FLUSH_BYTES:
                            yield out.flush()
        for bit in reversed(range(used.bit_length())):
            room, pieces = (used >> bit & 1) << bit, []
            while room:
                doc, start, ids, total = filling.pop(0)
                pieces.append((doc, start, ids[:room], total))
                if len(ids) > room:
                    filling.insert(0, (doc, start + room, ids[room:], total))
                room -= min(room, len(ids))
            if pieces:
                out.add(sequence, pieces)
                sequence += 1
        if out:
            yield out.flush()

    id_type = tokens.schema["doc_id"].dataType.simpleString()
    return (tokens.repartitionByRange("curve", "row").sortWithinPartitions("curve", "row")
            .select("doc_id", "ids", "width")
            .mapInArrow(packed, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, "
                                "sequence_id long, offset long"))
