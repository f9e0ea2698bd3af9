"""Column expressions on text shared by the corpus operators.

White space means the six ASCII characters space, tab, line feed, vertical tab,
form feed and carriage return; a word is a run of anything else.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Spark may copy an expression into every place that uses it, even into the
    function run for each array element. A lambda variable is never copied.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[ \t\n\x0B\f\r]+"))


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.size(words(text)).cast("long")


def matches(text: Column, pattern: str, shortest: int, context: int = 40) -> Column:
    """Matches in order: start, end (code points), the match and up to ``context`` characters before it.

    Those of fewer than ``shortest`` characters are left out at once: a long text may hold
    very many short numbers, and each match kept copies the list.
    """
    empty = F.array().cast("array<struct<start:int,end:int,found:string,before:string>>")
    pairs = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    def kept(at: Column, p: Column, start: Column) -> Column:
        found = F.struct(start.alias("start"), (start + F.length(p["found"])).alias("end"), p["found"].alias("found"),
                         F.right(p["gap"], F.lit(context)).alias("before"))
        return F.when(F.length(p["found"]) >= shortest, F.concat(at["out"], F.array(found))).otherwise(at["out"])

    step = lambda at, p: F.when(p["found"].isNull(), at).otherwise(bind(
        at["end"] + F.length(p["gap"]), lambda start: F.struct(
            (start + F.length(p["found"])).alias("end"), kept(at, p, start).alias("out"))))
    return F.aggregate(pairs, F.struct(F.lit(0).alias("end"), empty.alias("out")), step, lambda at: at["out"])


def listed(spans: Column, kinds: list[str]) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*(F.lit(k) for k in kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")
