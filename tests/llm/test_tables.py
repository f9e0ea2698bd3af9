"""Whole tables against brute force: the ordinary ones and those with nulls and repeats."""

import os
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import queries
from tests.conftest import data_dir
from tests.llm import brute


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def table(folder, name, columns):
    return duckdb.sql(f"SELECT {columns} FROM '{folder}/{name}.parquet'").fetchall()


def test_fingerprints_and_groups(spark, folder):
    docs = sorted(table(folder, "documents", "doc_id, text"), key=lambda d: d[0])
    prints = [brute.fingerprint(t) for _, t in docs]
    want = Counter((d, f"{p:016x}", docs[c][0]) for (d, _), p, c in zip(docs, prints, brute.components(prints)))
    assert Counter(map(tuple, queries.near_duplicate_documents(spark, folder).collect())) == want


def test_quality_measures(spark, folder):
    want = Counter((d, *brute.quality(t)) for d, t in table(folder, "documents", "doc_id, text"))
    got = queries.document_quality(spark, folder).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                   for r in got) == want
    assert not any(r.kept and r.base_failed for r in got)


def test_quality_verdicts_agree_with_labels(spark):
    folder = data_dir("sf0.1")
    good = dict(table(folder, "labels", "doc_id, quality"))
    kept = {r.doc_id: (r.kept, r.base_failed) for r in queries.document_quality(spark, folder).collect()}
    judged = [(kept[d][0], q) for d, q in good.items() if not kept[d][1]]
    assert sum(k for k, q in judged if q) / sum(1 for _, q in judged if q) > 0.98
    assert sum(not k for k, q in judged if not q) / sum(1 for _, q in judged if not q) > 0.9


def test_personal_data_spans(spark, folder):
    want, got = [], []
    rows = queries.personal_data_spans(spark, folder).collect()
    for d, t in table(folder, "documents", "doc_id, text"):
        found = brute.spans(t)
        want.append((d, *(sum(s.startswith(k) for s in found) for k in ("email", "ip", "card", "phone")), brute.digest(found)))
    assert Counter(tuple(r)[:6] for r in rows) == Counter(want)
    assert sum(r.n_email + r.n_ip + r.n_card + r.n_phone for r in rows) > 50


def test_languages_on_held_out_documents(spark, folder):
    truth = defaultdict(set)
    for d, t, lang in table(folder, "documents", "doc_id, text, lang"):
        truth[d].add(lang if t and any(map(str.isalpha, t)) else "und")
    rows = queries.document_languages(spark, folder).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    held = [r.lang_pred in truth[r.doc_id] for r in rows if r.held_out and truth[r.doc_id] != {None}]
    assert sum(held) / len(held) > 0.97


def test_mix_meets_its_targets(spark, folder):
    docs = table(folder, "documents", "doc_id, source, text")
    sizes = Counter()
    for _, s, t in docs:
        sizes[s] += len(brute.WORD.findall(t or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    total, target, capped = 1.5 * sum(sizes.values()), {}, set()
    while True:  # clamp, and share what is left, until no source is above its limit
        rest = total - sum(2 * sizes[s] for s in capped)
        share = rest / sum(weight[s] for s in sizes if s not in capped)
        target = {s: 2 * sizes[s] if s in capped else share * weight[s] for s in sizes}
        above = {s for s in sizes if s not in capped and target[s] > 2 * sizes[s]}
        if not above:
            break
        capped |= above
    rows = queries.source_mix(spark, folder).collect()
    assert Counter((r.doc_id, r.size) for r in rows) == Counter((d, len(brute.WORD.findall(t or ""))) for d, _, t in docs)
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    taken, wanted = Counter(), Counter()  # sources of one weight share a target
    for t in target.values():
        wanted[round(t)] += t
    for r in rows:
        taken[round(r.target)] += r.taken
    assert set(taken) == set(wanted)
    assert all(abs(taken[t] - wanted[t]) <= 50 for t in wanted)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, queries.source_mix(spark, folder).collect()))


def test_shards_are_even_and_gapless(spark, folder):
    docs = table(folder, "documents", "doc_id, coalesce(text, '')")
    rows = queries.document_shards(spark, folder).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (d, len(t.encode()) + 8, zlib.crc32(t.encode())) for d, t in docs)
    slots, load = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        load[r.shard] += r.size
    assert set(slots) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(r.size for r in rows)
    assert max(load.values()) - min(load.values()) <= 2 * largest


def test_packed_pieces_hold_every_token_once(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = table(folder, "documents", "doc_id, text")
    ids = defaultdict(list)
    for d, t in docs:
        ids[d].append(np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4"))
    rows = queries.packed_documents(spark, folder).collect()
    assert sum(r.length for r in rows) == sum(len(x) for own in ids.values() for x in own)
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        assert any(len(x) == r.doc_tokens and zlib.crc32(x[r.start:r.start + r.length].tobytes()) == r.ids_crc32
                   for x in ids[r.doc_id])
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.length))
    for d, own in pieces.items():
        if len(ids[d]) == 1:
            own.sort()
            assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and own[0][0] == 0
    for own in sequences.values():
        own.sort()
        assert own[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:]))
        length = sum(n for _, n in own)
        assert length <= 4096 and length & (length - 1) == 0


def test_nearest_embeddings(spark, folder):
    rows = [(i, np.floor(np.array(v, float) * 256).astype(int)) for i, v in table(folder, "embeddings", "vec_id, embedding")
            if i is not None and v is not None and None not in v and np.isfinite(np.array(v, float)).all()]
    want, asked = [], {}
    for i, v in rows:
        if i % 50 == 0:
            asked[i] = min(asked.get(i, v.tolist()), v.tolist())
    for q, v in asked.items():
        best = sorted((-int(x @ np.array(v)), i) for i, x in rows if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, queries.nearest_embeddings(spark, folder).collect())) == sorted(want)
