"""Ranked top-k reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, metric: str, keys: list[str], k: int,
          columns: list[str] | None = None) -> DataFrame:
    """The k rows with the largest ``metric``, ties broken by ascending keys.

    ``orderBy(...).limit(k)`` plans as a bounded top-k (each partition keeps k
    rows, then one task merges them), never as a global sort. The 1-based
    ``rank`` is numbered over those k rows only. ``columns`` lists the output
    columns after ``rank``; by default the keys, then the metric.
    """
    order: list[Column] = [F.col(metric).desc_nulls_last()] + [F.col(c).asc() for c in keys]
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *(columns or keys + [metric]))
