"""Secrets in texts: assigned passwords and tokens, access keys, long hex strings, and random keys.

The first three have a form of their own and are always reported. Other long tokens are
reported if they look random. Their encoding is inferred from the characters they use, and
three tests compare them with random symbols of that encoding: how evenly they use its
alphabet (chi-squared), how often letters of one class follow another (runs), and whether
neighbours depend on each other (serial correlation).

A token must be in line with random symbols in all three tests, and out of line with
writing. How sure the latter is depends on the token's length: a short word may look random
by accident. The false-discovery rate over all tokens of the corpus decides how sure is
enough, so a corpus full of long words and names doesn't fill the report.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import bind, matches

KINDS = ["assign", "access", "hex", "random"]
ASSIGNMENT = (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
              r"([A-Za-z0-9+/_.=-]+)")
PATTERNS = {
    "assign": ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{14,}+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{16,}+",
    "random": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}+={0,2}",
}
#: Characters that an assigned secret has at least, and a whole match of each kind.
SHORTEST_VALUE = 12
SHORTEST = {"assign": 6 + SHORTEST_VALUE, "access": 18, "hex": 16, "random": 20}

#: Encodings by name: the characters they use, their number, the share of them in the class
#: that the runs test tells from the rest, and that class.
ENCODINGS = {
    "hex": ("^(?:[0-9a-f]+|[0-9A-F]+)$", 16, 6 / 16, "letters"),
    "base32": ("^[A-Z2-7]+=*$", 32, 26 / 32, "letters"),
    "base36": ("^(?:[0-9a-z]+|[0-9A-Z]+)$", 36, 26 / 36, "letters"),
    "base64": ("", 64, 26 / 64, "small letters"),
}
#: Runs of a class of characters and of all others.
RUNS = {"letters": "[A-Za-z]+|[^A-Za-z]+", "small letters": "[a-z]+|[^a-z]+"}
#: Writing in European languages: how often two of its letters are the same, how often
#: three are, and how often a letter and its neighbour are of different classes in names.
SAME_TWO, SAME_THREE, CHANGES = 1 / 15, 1 / 185, 0.15
#: Standard errors beyond which a test rules out random symbols.
OUT_OF_LINE = 3.0
#: Steps in which certainty (the negative decimal logarithm of a chance) is counted.
STEP = 0.1

CANDIDATES = "array<struct<start:int,kind:int,end:int,sure:boolean,certainty:double>>"


def _by_encoding(token: Column, pick: int) -> Column:
    """A figure of the first encoding whose characters cover ``token``."""
    *narrow, widest = ENCODINGS.values()
    value = F.lit(widest[pick])
    for encoding in reversed(narrow):
        value = F.when(token.rlike(encoding[0]), F.lit(encoding[pick])).otherwise(value)
    return value


def _tail(z: Column) -> Column:
    """An upper bound on the chance that a normal value is ``z`` or more above its mean."""
    return F.when(z > 0, F.exp(-z * z / 2) / 2).otherwise(1.0)


def certainty(token: Column) -> Column:
    """How sure it is that a token is no writing; 0 unless the tests find it in line with random symbols."""
    n = F.length(token).cast("double")
    symbols = F.filter(F.split(token, ""), lambda c: c != "")
    # Pairs of equal characters, from which chi-squared follows.
    pairs = F.aggregate(F.array_distinct(symbols), F.lit(0.0), lambda total, c: total + bind(
        n - F.length(F.replace(token, c, F.lit(""))), lambda k: k * (k - 1)))
    size, share = _by_encoding(token, 1), _by_encoding(token, 2)
    changes = F.when(_by_encoding(token, 3) == "letters", F.regexp_count(token, F.lit(RUNS["letters"]))).otherwise(
        F.regexp_count(token, F.lit(RUNS["small letters"]))) - 1

    chi_squared = size * (pairs + n) / n - n
    uneven = (chi_squared - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
    turn = share * (1 - share)
    turns = (changes - 2 * turn * (n - 1)) / F.sqrt(
        (n - 1) * 2 * turn * (1 - 2 * turn) + 2 * (n - 2) * (turn - 4 * turn * turn))
    codes = F.transform(symbols, lambda c: F.ascii(c).cast("double"))

    def correlation(v: Column) -> Column:
        mean = F.aggregate(v, F.lit(0.0), lambda total, x: total + x) / n
        return bind(F.transform(v, lambda x: x - mean), lambda d: F.aggregate(
            F.zip_with(F.slice(d, 1, F.size(d) - 1), F.slice(d, 2, F.size(d) - 1), lambda x, y: x * y),
            F.lit(0.0), lambda total, x: total + x) / F.greatest(F.lit(1e-9), F.aggregate(
                d, F.lit(0.0), lambda total, x: total + x * x)))

    in_line = ((uneven < OUT_OF_LINE) & (F.abs(turns) < OUT_OF_LINE)
               & (F.abs(bind(codes, correlation)) * F.sqrt(n) < OUT_OF_LINE))
    fewer_pairs = (n * (n - 1) * SAME_TWO - pairs) / F.sqrt(
        n * (n - 1) * (4 * (n - 2) * (SAME_THREE - SAME_TWO ** 2) + 2 * (SAME_TWO - SAME_TWO ** 2)))
    more_changes = (changes - CHANGES * (n - 1)) / F.sqrt(CHANGES * (1 - CHANGES) * (n - 1))
    # Fisher's method for two chances; the smallest double keeps the logarithm finite.
    both = F.greatest(_tail(fewer_pairs) * _tail(more_changes), F.lit(1e-300))
    return F.when(in_line & token.rlike("[A-Za-z]"), F.greatest(F.lit(0.0), -F.log10(both * (1 - F.log(both))))).otherwise(0.0)


def candidates(text: Column) -> Column:
    """All candidate spans of a text by start, then kind; none for NULL.

    Tokens that overlap a span of a form of its own are left out.
    """
    text = F.coalesce(text, F.lit(""))

    def of(kind: str) -> Column:
        def row(m: Column) -> Column:
            sure = F.lit(kind != "random")
            if kind == "assign":
                sure = F.length(F.regexp_extract(m["found"], f"^{ASSIGNMENT}$", 1)) >= SHORTEST_VALUE
            return F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"),
                            sure.alias("sure"), (certainty(m["found"]) if kind == "random" else F.lit(0.0)).alias("certainty"))
        found = F.transform(matches(text, PATTERNS[kind], SHORTEST[kind]), row)
        found = F.filter(found, lambda s: s["sure"]) if kind == "assign" else found
        return F.when(text.rlike(PATTERNS[kind]), found).otherwise(F.array().cast(CANDIDATES)).cast(CANDIDATES)

    return bind(F.concat(*(of(kind) for kind in KINDS)), lambda c: bind(
        F.filter(c, lambda s: s["sure"]), lambda sure: F.sort_array(F.filter(c, lambda x: x["sure"] | ~F.exists(
            sure, lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"]))))))


def enough(spans: DataFrame, false_share: float = 0.01) -> float:
    """The certainty from which at most ``false_share`` of the reported tokens are writing.

    ``spans`` has a column ``candidates``. This is the procedure of Benjamini and Hochberg
    over all tokens of the corpus, of which only counts by certainty reach the driver.
    """
    tokens = spans.select(F.explode("candidates").alias("c")).where(~F.col("c.sure"))
    counts = dict(tokens.groupBy(F.floor(F.col("c.certainty") / STEP).alias("step")).agg(F.count(F.lit(1))).collect())
    total, above, lowest = sum(counts.values()), 0, math.inf
    for step in sorted(counts, reverse=True):
        above += counts[step]
        if step and 10 ** (-step * STEP) <= false_share * above / total:
            lowest = step * STEP
    return lowest


def accepts(span: Column, least: float) -> Column:
    """Whether a candidate is a secret, given what certainty is ``enough``."""
    return span["sure"] | (span["certainty"] >= least)
