"""Each stage of the corpus pipeline on odd rows, no rows and columns with clashing names."""

import pytest

import corpus_pipeline
from tests.llm.test_edges import CLASHING

CLASHES = [*CLASHING, "source_size", "candidates", "others", "_row", "_left", "whole", "used"]
PROSE = "The quick brown fox jumps over the lazy dog near the old river bank, and nobody minds it at all. "


@pytest.fixture(params=["odd", "empty"])
def docs(spark, request):
    # Made-up rows: missing values, no letters, repeats, a made-up address and a long text.
    rows = [(1, None, "en", "a"), (2, "", None, None), (3, "12345 !!", None, "b"), (4, PROSE * 2, "en", "a"),
            (4, PROSE * 2, "en", "a"), (5, f"Write to jo@example.org. {PROSE * 3}", "en", "b"), (None, "Short one here.", "en", None),
            (7, "word another " * 30_000, "en", "b")]
    names = list(dict.fromkeys(CLASHES))
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in names)
    return spark.createDataFrame([(*r, len(r[1] or ""), *(f"{r[0]} {c}" for c in names)) for r in rows]
                                 if request.param == "odd" else [], schema)


def keeps_columns(got, docs):
    """Returned rows; their further columns must be those of the document."""
    assert got.schema.names == docs.schema.names and [f.dataType for f in got.schema] == [f.dataType for f in docs.schema]
    rows = got.collect()
    assert all(r[c] == f"{r.doc_id} {c}" for r in rows for c in CLASHES)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows if r.text)
    return rows


def test_known_language(spark, docs):
    kept = keeps_columns(corpus_pipeline.known_language(spark, docs, ""), docs)
    assert len(kept) == docs.where("text rlike '[A-Za-z]'").count()


def test_without_near_duplicates(spark, docs):
    kept = keeps_columns(corpus_pipeline.without_near_duplicates(spark, docs, ""), docs)
    assert len({(r.doc_id, r.text) for r in kept}) == len(kept)
    assert sum(r.doc_id == 4 for r in kept) <= 1 and (bool(kept) == bool(docs.count()))


def test_without_personal_data(spark, docs):
    rows = keeps_columns(corpus_pipeline.without_personal_data(spark, docs, ""), docs)
    before = sorted(((r.doc_id or 0, r.text or "") for r in docs.collect()))
    assert sorted((r.doc_id or 0, r.text or "") for r in rows) == [(d, t.replace("jo@example.org.", "<email>.").replace("<email>..", "<email>.")) for d, t in before]


def test_mixed_sources(spark, docs):
    rows = keeps_columns(corpus_pipeline.mixed_sources(spark, docs, ""), docs)
    words = lambda found: sum(len((r.text or "").split()) for r in found)
    assert abs(words(rows) - 1.5 * words(docs.collect())) <= 2


def test_packed_sequences(spark, docs):
    pieces = corpus_pipeline.packed_sequences(spark, docs, "").collect()
    assert sum(p.start == 0 for p in pieces) == docs.count()
