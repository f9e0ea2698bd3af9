"""Personal data in texts: patterns, gazetteers and context vote on candidate spans.

Well-formed e-mail addresses, IP addresses, card numbers and phone numbers are always
reported. Looser patterns propose further candidates. For every candidate three labelers
vote: its form, a gazetteer of known prefixes and endings, and the words before it.
Expectation-maximisation estimates how reliable the labelers are, and the resulting
probabilities train a logistic classifier that decides on the further candidates.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import bind, matches
from ledgerlens.llm.votes import combinations, fit

KINDS = ["email", "ip", "card", "phone"]

#: Patterns by kind. They start only where a run of their characters starts and never give
#: back what they took, which leaves the matches as they are and keeps long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Further candidates: addresses written out to hide them, and phone numbers without a plus.
LOOSE_PATTERNS = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+ ?[\[(]at[\])] ?[a-z0-9-]{1,63}+(?: ?(?:[\[(]dot[\])]|\.) ?[a-z0-9-]{1,63}+){1,8}+",
    "phone": r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
}
#: A text without this has no match of the kind, strict or loose.
NEEDED = {"email": r"@|(?i:[\[(]at[\])])", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": r"\+[0-9]|[0-9][ .-][0-9]{4}"}
#: Characters that personal data of a kind has at least.
SHORTEST = {"email": 5, "ip": 7, "card": 12, "phone": 10}
#: Known endings and prefixes that speak for a kind.
GAZETTEER = {
    "email": r"(?i)(?:\.|dot[\])] ?)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "ip": r"^(?!0|10\.|127\.|22[4-9]|2[3-5]\d)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^(?:\+|\(?[2-9][0-9]{2})",
}
#: Words shortly before a span that speak for its kind, and words that speak against any.
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write to|reach)\b",
    "ip": r"(?i)\b(?:ip|host|server|address|from)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|payment)\b",
    "phone": r"(?i)\b(?:phone|tel|call|mobile|cell|fax|whatsapp|contact)\b",
}
AGAINST = r"(?i)\b(?:version|isbn|issn|order|invoice|serial|part|item|page|figure|section)\b[^\w]*$"
LABELERS = ["form", "gazetteer", "context"]


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(d == "", 0).otherwise(
        bind(F.ascii(d) - 48, lambda v: F.when(i % 2 == 0, v).when(v > 4, 2 * v - 9).otherwise(2 * v))))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def well_formed(kind: str, found: Column) -> Column:
    """The check that a match of a kind's pattern must pass."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _labelled(kind: str, text: Column, pattern: str, strict: bool) -> Column:
    """A kind's candidates with the labelers' votes; ``sure`` ones need no decision."""
    def row(m: Column) -> Column:
        form = well_formed(kind, m["found"]) if strict else F.lit(None).cast("boolean")
        return F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"),
            F.coalesce(form, F.lit(False)).alias("sure"),
            F.when(form, 1).when(~form, -1).otherwise(0).alias("form"),
            F.when(m["found"].rlike(GAZETTEER[kind]), 1).otherwise(-1).alias("gazetteer"),
            F.when(m["before"].rlike(AGAINST), -1).when(m["before"].rlike(CONTEXT[kind]), 1).otherwise(0).alias("context"))
    return F.transform(matches(text, pattern, SHORTEST[kind]), row)


CANDIDATES = "array<struct<start:int,kind:int,end:int,sure:boolean,form:int,gazetteer:int,context:int>>"


def candidates(text: Column) -> Column:
    """All candidate spans of a text by start, then kind; none for NULL.

    Loose candidates that overlap a sure span are left out.
    """
    text = F.coalesce(text, F.lit(""))
    none = F.array().cast(CANDIDATES)

    def of(kind: str) -> Column:
        loose = [_labelled(kind, text, LOOSE_PATTERNS[kind], False)] if kind in LOOSE_PATTERNS else []
        return F.when(text.rlike(NEEDED[kind]), F.concat(_labelled(kind, text, PATTERNS[kind], True), *loose)).otherwise(none)

    found = F.concat(*(of(kind) for kind in KINDS)).cast(CANDIDATES)
    return bind(found, lambda c: F.when(F.size(c) == 0, c).otherwise(bind(F.filter(c, lambda x: x["sure"]), lambda sure: F.sort_array(
        F.filter(c, lambda x: x["sure"] | ~F.exists(sure, lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"])))))))


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic weights of the labelers' votes, by kind, each with an intercept first."""

    weights: dict[str, list[float]]

    def accepts(self, span: Column) -> Column:
        """Whether a candidate is personal data.

        Well-formed ones always are. One that fails the check of its kind's form never is,
        whatever speaks for it: a number isn't a card number because of its first digits.
        """
        chosen = F.lit(False)
        for i, kind in enumerate(KINDS):
            bias, *rest = self.weights[kind]
            odds = F.lit(bias)
            for labeler, weight in zip(LABELERS, rest):
                odds = odds + span[labeler] * F.lit(weight)
            chosen = F.when(span["kind"] == i, odds > 0).otherwise(chosen)
        return span["sure"] | ((span["form"] >= 0) & chosen)


def train(spans: DataFrame, steps: int = 400) -> SpanClassifier:
    """Fit the classifier on a frame with column ``candidates``.

    Only the number of candidates per kind and combination of votes reaches the driver.
    Every combination counts once more than it occurs, so that a labeler that never voted
    on a kind keeps the reliability it starts with instead of losing its say.
    """
    each = spans.select(F.explode("candidates").alias("c")).select("c.*")
    counts = combinations(each, ["kind", *LABELERS])
    weights = {}
    for i, kind in enumerate(KINDS):
        own = {votes[1:]: n for votes, n in counts.items() if votes[0] == i}
        model = fit(own, len(LABELERS))
        own = {votes: own.get(votes, 0) + 1 for votes in itertools.product((-1, 0, 1), repeat=len(LABELERS))}
        total = sum(own.values())
        line = [-1.0] + [0.0] * len(LABELERS)
        for _ in range(steps):
            slope = [0.01 * w for w in line]
            for votes, n in own.items():
                x = (1, *votes)
                odds = sum(w * v for w, v in zip(line, x))
                error = 1 / (1 + math.exp(-max(-50.0, min(50.0, odds)))) - model.chance(votes)
                slope = [s + n / total * error * v for s, v in zip(slope, x)]
            line = [w - s for w, s in zip(line, slope)]
        weights[kind] = line
    return SpanClassifier(weights)


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets.

    Where spans overlap, the first one's tag stands for all of them.
    """
    names = F.array(*(F.lit(f"<{k}>") for k in KINDS))
    step = lambda at, s: F.when(s["start"] < at["end"], F.struct(F.greatest(at["end"], s["end"]).alias("end"), at["out"].alias("out"))).otherwise(
        F.struct(s["end"].alias("end"), F.concat(at["out"], F.array(
            F.substring(text, at["end"] + 1, s["start"] - at["end"]), names[s["kind"]])).alias("out")))
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("out"))
    whole = F.aggregate(spans, start, step, lambda at: F.concat(
        F.array_join(at["out"], ""), F.substring(text, at["end"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
