"""Quality rules as weak supervision.

Each rule looks at one property of a text and votes that it is good, votes that it is bad,
or abstains. The votes of all documents tell how reliable each rule is, and a document is
kept by its posterior probability of being good, instead of having to pass every rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import WHITE_SPACE, bind, words
from ledgerlens.llm.votes import combinations, fit
from ledgerlens.session import saved

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
RULES = ["prose", "word_length", "symbols", "repeated_lines", "repeated_words", "sentences", "shouting"]


def characters(text: Column, of: str) -> Column:
    """How many characters of a text are among the given ones."""
    return F.length(text) - F.length(F.translate(text, of, ""))


def repeated_words(own: Column) -> Column:
    """Words that lie in a window of three words found twice or more.

    ``own`` is an array of words. Windows are sorted by hash, so equal ones stand together;
    the words of each are then counted once, in the order of their places.
    """
    windows = F.transform(F.sequence(F.lit(0), F.size(own) - 3), lambda i: F.struct(
        F.xxhash64(F.get(own, i), F.get(own, i + 1), F.get(own, i + 2)).alias("h"), i.alias("at")))
    again = lambda w: F.transform(F.filter(w, lambda x, i: F.coalesce(
        F.get(w, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(w, i + 1)["h"] == x["h"], F.lit(False))),
        lambda x: x["at"])
    covered = lambda p: F.aggregate(F.transform(p, lambda at, i: F.least(F.lit(3), F.get(p, i + 1) - at)),
                                    F.lit(0), lambda a, b: a + b)
    return F.when(F.size(own) >= 4, bind(F.sort_array(windows), lambda w: bind(
        F.sort_array(again(w)), covered))).otherwise(0)


def measured(text: Column) -> Column:
    """The properties that the rules look at, as a struct; all 0 for NULL."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    return F.struct(
        bind(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n"),
                                             repeated_words(w).cast("long").alias("repeated"))).alias("words"),
        (F.length(text) - characters(text, WHITE_SPACE)).cast("long").alias("word_chars"),
        characters(text, SYMBOLS).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (
            F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated"))).alias("lines"),
        characters(text, ".?!").cast("long").alias("n_stops"),
        characters(text, CAPITALS).cast("long").alias("n_capitals"))


def _against(bad: Column) -> Column:
    return F.when(bad, -1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """The vote of each rule, from the columns that ``judge`` makes.

    Lacking one defect doesn't make a text good, so most rules only vote against. The
    rule for prose looks at the whole picture and always votes.
    """
    per_word = lambda c: F.col(c) / F.greatest(F.col("n_words"), F.lit(1))
    capitals = F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1))
    prose = (per_word("n_stops").between(0.01, 0.5) & per_word("word_chars").between(3, 9)
             & (per_word("n_symbols") < 0.1) & (capitals < 0.2) & (per_word("n_repeat_words") < 0.4))
    return {
        "prose": F.when(prose, 1).otherwise(-1),
        "word_length": _against(~per_word("word_chars").between(2.5, 12)),
        "symbols": _against(per_word("n_symbols") > 0.2),
        "repeated_lines": _against(F.col("n_dup_lines") > 0.3 * F.col("n_lines")),
        "repeated_words": _against(per_word("n_repeat_words") > 0.3),
        "sentences": _against((per_word("n_stops") > 0.8) | (F.col("n_stops") == 0)),
        "shouting": _against(capitals > 0.4),
    }


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.5) -> DataFrame:
    """One row per document: its measures, its chance of being good, and the verdict.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, quality`` and each rule's vote. Texts of fewer than 50 words, or with
    more than half their words repeated, fail outright; NULL and empty texts are among them.
    The others are kept when ``quality`` reaches the threshold. Reliabilities are learned from
    the texts that didn't fail outright. Equal rows are judged alike.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), measured(F.col(text)).alias("m")).select(
        "doc_id", F.col("m.words.n").alias("n_words"), "m.word_chars", "m.n_symbols",
        F.col("m.lines.repeated").alias("n_dup_lines"), F.col("m.words.repeated").alias("n_repeat_words"),
        F.col("m.lines.n").alias("n_lines"), "m.n_stops", "m.n_capitals")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    voted = saved(found, "quality").withColumns(rule_votes() | {"base_failed": failed})
    model = fit(combinations(voted.where(~F.col("base_failed")), RULES), len(RULES), share=0.8)
    return (voted.withColumn("quality", model.posterior([F.col(r) for r in RULES]))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "quality", *RULES))
