"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the mix by its weight. A source that would be repeated
more often than allowed is clamped at that many epochs, and what it can't take is
shared out among the others by weight, until no source is above its limit. Documents
are then repeated whole as often as their source's target allows, and a seeded draw
chooses those that are repeated once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text import WHITE_SPACE, word_count
from ledgerlens.session import saved

#: The seeded draw sorts the documents of a source into this many equal bins.
BINS = 4096


def capped_targets(sources: DataFrame, total: Column, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (``source, source_size, weight``), one row per source.

    Water at level L gives a source L * weight, up to max_epochs * source_size. A source
    is full when filling all sources to the level at which it is full takes no more than
    the total; the others share the rest by weight.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    fill = (F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, 0))
            + F.col("cap") / F.col("weight")
            * F.coalesce(F.sum("weight").over(order.rowsBetween(1, Window.unboundedFollowing)), F.lit(0.0)))
    levels = (sources.withColumn("weight", F.col("weight").cast("double")).withColumn("cap", cap)
              .withColumn("total", total.cast("double")).withColumn("full", fill <= F.col("total")))
    rest = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return (levels.withColumn("target", F.when(F.col("full"), F.col("cap"))
                              .otherwise(rest * F.col("weight") / open_weight))
            .drop("cap", "total", "full"))


def cyclic_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Add ``weight``: the given weights in turn over the sources by code point, NULL last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.withColumn("weight", F.array(*(F.lit(float(w)) for w in weights))[place % len(weights)])


def mix(docs: DataFrame, weights: list[float], share: float = 1.5, max_epochs: float = 2.0,
        seed: int = 1, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` plus what the mix takes of each document.

    Added columns (of ``docs``, those with the same names are replaced):
    ``size`` (words; 0 for NULL), ``source_size``, ``target`` (words its source should
    give), ``repeats`` (whole repetitions) and ``part`` (words of one more repetition, where
    only a part fits). The mix has ``share`` times the words of all documents. NULL is a
    source of its own. The draw depends on the seed and ``doc_id`` alone, so reruns agree;
    rows that repeat an id are drawn together, and those without one are drawn by their text.
    In each source the draw ends with the document that meets the target, the only one that
    may be taken in part.
    """
    added = ["size", "source_size", "target", "repeats", "part"]
    # Hashes pass over NULL, so the text counts only where there is no id.
    key = [F.col(doc_id), F.when(F.col(doc_id).isNull(), F.col(text)), F.lit(seed)]
    drawn = docs.drop(*added).withColumn("_bin", F.pmod(F.xxhash64(*key), F.lit(BINS)))
    size = word_count(F.col(text))
    bins = saved(drawn.groupBy(F.col(source).alias("source"), F.col("_bin").alias("bin"))
                 .agg(F.sum(size).alias("size")), "mixing")
    sizes = bins.groupBy("source").agg(F.sum("size").alias("source_size"))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    targets = capped_targets(cyclic_weights(sizes, weights), total, max_epochs).withColumns({
        "whole": F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)})

    # The bin in which a source's remaining words run out, and the words taken of it.
    missing = F.col("target") - F.col("whole") * F.col("source_size")
    running = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    before = F.col("upto") - F.col("size")
    cut = (bins.withColumn("upto", F.sum("size").over(running)).alias("b")
           .join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
           .where((F.col("size") > 0) & (before <= missing) & (missing < F.col("upto")))
           .select(F.col("t.source").alias("cut_source"), F.col("bin").alias("cut_bin"),
                   F.round(missing - before).cast("long").alias("cut_words")))
    plan = saved(targets.join(cut, F.col("source").eqNullSafe(F.col("cut_source")), "left")
                 .select(F.col("source").alias("_source"), "source_size", "target", "whole",
                         F.coalesce("cut_bin", F.lit(0)).alias("_cut"),
                         F.coalesce("cut_words", F.lit(0)).alias("_left")), "mixing")
    planned = drawn.join(plan, F.col(source).eqNullSafe(F.col("_source")))
    others = planned.where(F.col("_bin") != F.col("_cut")).withColumns({
        "size": size, "repeats": F.col("whole") + (F.col("_bin") < F.col("_cut")).cast("long"),
        "part": F.lit(0).cast("long")})

    # Documents of that bin are taken whole, in the order of a finer draw, until the words run
    # out. Only their ids and sizes are put in order, not their texts.
    mine = saved(planned.where(F.col("_bin") == F.col("_cut")).withColumns(
        {"size": size, "_row": F.monotonically_increasing_id(), "_draw": F.xxhash64(*key, F.lit("part")), "_text": F.xxhash64(text)}), "mixing")
    finer = (Window.partitionBy("_source").orderBy("_draw", doc_id, "_text", "_row")
             .rowsBetween(Window.unboundedPreceding, 0))
    left = F.col("_left") - F.sum("size").over(finer) + F.col("size")
    left = mine.select("_source", doc_id, "_draw", "_text", "_row", "size", "_left").select("_row", left.alias("_words"))
    words = F.col("_words")
    taken_whole = (words > 0) & (F.col("size") <= words)
    last = mine.join(left, "_row").withColumns({
        "repeats": F.col("whole") + taken_whole.cast("long"),
        "part": F.when(taken_whole, 0).otherwise(F.greatest(words, F.lit(0))).cast("long")})
    columns = [*drawn.drop("_bin").columns, *added]
    return others.select(*columns).unionByName(last.select(*columns))


def taken_words(repeats: Column, part: Column, size: Column) -> Column:
    """Words that the mix takes of a document, repeats counted."""
    return repeats * size + part


def repeated(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The mix itself: a row for each repetition of each document of ``mix``.

    A part is the text up to the end of its ``part``-th word.
    """
    copies = F.when(F.col("repeats") > 0, F.array_repeat(F.lit(False), F.col("repeats").cast("int"))).otherwise(
        F.array().cast("array<boolean>"))
    last = F.when(F.col("part") > 0, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>"))
    spaced_words = F.regexp_extract_all(text, F.lit(f"(?:^[{WHITE_SPACE}]*)?[^{WHITE_SPACE}]+[{WHITE_SPACE}]*"), F.lit(0))
    start = F.rtrim(F.array_join(F.slice(spaced_words, 1, F.col("part").cast("int")), ""), F.lit(WHITE_SPACE))
    return (mixed.withColumn("_in_part", F.explode(F.concat(copies, last)))
            .withColumn(text, F.when(F.col("_in_part"), start).otherwise(F.col(text)))
            .drop("_in_part", "size", "source_size", "target", "repeats", "part"))
