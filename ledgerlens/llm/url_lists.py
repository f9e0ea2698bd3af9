"""URL filtering against lists whose entries come and go over time.

A list is kept as dated changes: a pattern is put on it or taken off. Changes become
validity intervals, and an as-of join evaluates every capture against the entries that
were active when it was fetched. Filtering an old crawl so gives the same result today
as it did then.

A pattern is a domain (``example.com`` covers its subdomains too) or one page without
scheme, query and fragment (``example.com/offers/1``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import saved


def host(url: Column) -> Column:
    """Lower-case host of a URL; NULL where there is none of at most 253 characters."""
    found = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1))
    return F.when((found != "") & (F.length(found) <= 253), F.rtrim(found, F.lit(".")))


def page(url: Column) -> Column:
    """Host and path of a URL, without trailing slashes."""
    path = F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*(/[^?#]*)", 1)
    return F.concat(host(url), F.rtrim(path, F.lit("/")))


def patterns(url: Column) -> Column:
    """Every pattern that covers a URL: its page, its host and each parent domain."""
    labels = F.split(host(url), r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    return F.array_distinct(F.concat(F.array(page(url)), domains))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``list, blocks, pattern, valid_from, valid_to`` from dated changes.

    ``changes`` has ``list``, ``blocks`` (whether its entries block or allow), ``pattern``,
    ``changed_at`` and ``listed``. An entry holds from its change up to, but without, the next
    change of the same pattern in that list; ``valid_to`` is NULL while it still holds. Of
    several changes at one instant, a listing wins. Changes with a NULL among their values are
    ignored.
    """
    entry = ["list", "blocks", "pattern"]
    states = changes.dropna(subset=[*entry, "changed_at", "listed"]).groupBy(
        *entry, "changed_at").agg(F.max("listed").alias("listed"))
    following = F.lead("changed_at").over(Window.partitionBy(*entry).orderBy("changed_at"))
    return (states.withColumn("valid_to", following).where("listed")
            .select(*entry, F.col("changed_at").alias("valid_from"), "valid_to"))


def evaluate_captures(captures: DataFrame, changes: DataFrame, url: str = "url",
                      fetched_at: str = "fetched_at") -> DataFrame:
    """``captures`` plus ``blocked``, ``matched_list`` and ``matched_pattern``.

    The most specific active entry decides: the longest pattern, of equal ones an allowing
    list before a blocking one, then the first list by name. Captures without an active
    entry, without a host or without a fetch time aren't blocked. Every row of ``captures``
    comes back once, repeats too. Its columns with the three names are replaced. Pass only
    columns that are to be returned.
    """
    captures = captures.drop("blocked", "matched_list", "matched_pattern")
    intervals = saved(validity_intervals(changes), "url-lists")
    own = F.struct(*captures.columns).alias("capture")
    asked = (captures.select(F.monotonically_increasing_id().alias("row"), own)
             .select("row", "capture", F.explode_outer(patterns(F.col("capture")[url])).alias("pattern")))
    at = F.col("capture")[fetched_at]
    active = ((asked["pattern"] == intervals["pattern"]) & (at >= F.col("valid_from"))
              & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))
    matched = F.when(intervals["pattern"].isNotNull(), F.struct(
        (-F.length(intervals["pattern"])).alias("length"), F.col("blocks"), F.col("list"), intervals["pattern"].alias("pattern")))
    return (asked.join(intervals, active, "left")
            .groupBy("row").agg(F.first("capture").alias("capture"), F.min(matched).alias("match"))
            .select("capture.*", F.coalesce("match.blocks", F.lit(False)).alias("blocked"),
                    F.col("match.list").alias("matched_list"), F.col("match.pattern").alias("matched_pattern")))
