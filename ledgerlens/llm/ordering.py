"""Places of rows in their groups, for groups of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import saved


def numbered(rows: DataFrame, group: list[str], order: list[str], name: str = "place") -> DataFrame:
    """``rows`` with the place (from 0) of each row in its group, by ``order``.

    NULL comes first and is a group of its own. A window over each group would sort a
    large one in a single task. Here all rows are range-sorted together, and a group that
    reaches over several ranges continues its count from the rows in the earlier ones.
    """
    ranged = saved(rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
                   .withColumns({"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "ordering")
    spans = ranged.groupBy(*group, "_range").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = spans.select(*(F.col(c).alias(f"_{c}") for c in group), F.col("_range").alias("_of_range"),
                          (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_start"))
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group), F.col("_range") == F.col("_of_range"))
    return ranged.join(starts, same).select(*rows.columns, (F.col("_row") + F.col("_start")).alias(name))
