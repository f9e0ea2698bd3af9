"""A ledger on disk: raw dump files loaded into typed tables, each file once.

A ledger folder holds a table per kind of dump, the refused lines and a report per file.
Every run adds a part of its own to each table. The report's part is written last, as one
file, and only parts that the report names are read. So a run that was cut short leaves no
rows behind, and its files load when it is started again. Nothing is ever deleted.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.common import bounded_broadcast
from ledgerlens.session import saved
from ledgerlens.sources import dumps

#: By folder of the dump files: what accepts their lines, the values these hold, and the
#: first field of their header.
KINDS = {
    "transactions": (dumps.transaction_lines, dumps.transaction_columns, "block_number"),
    "blocks": (dumps.block_lines, dumps.block_columns, "number"),
    "contracts": (dumps.contract_lines, dumps.contract_columns, "address"),
    "scams": (dumps.scam_lines, dumps.scam_columns, "id"),
}
REFUSED = "refused"
REPORT = T.StructType([T.StructField("file", T.StringType()), T.StructField("kind", T.StringType())] + [
    T.StructField(c, T.LongType()) for c in ("lines", "loaded", "headers", "refused", "damaged")])


def _parts(spark: SparkSession, folder: str, table: str) -> DataFrame | None:
    """All parts of a table, with the ``part`` that each row is in; None before the first run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, table))
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return None
    reader = spark.read.schema(T.StructType([*REPORT.fields, T.StructField("part", T.StringType())])) if table == "report" else spark.read
    return reader.parquet(path.toString())


def report(spark: SparkSession, folder: str) -> DataFrame:
    """What became of each file: lines loaded, headers, lines refused, and loaded rows with a lost value."""
    found = _parts(spark, folder, "report")
    return spark.createDataFrame([], REPORT) if found is None else found.select(*REPORT.fieldNames())


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A loaded table: ``transactions``, ``blocks``, ``contracts``, ``scams`` or ``refused`` lines.

    Rows keep their file and line number. ``damaged`` tells that a value could not be read.
    """
    complete = _parts(spark, folder, "report").select("part").distinct()
    return _parts(spark, folder, name).join(bounded_broadcast(complete), "part", "left_semi").drop("part")


def _typed(lines: DataFrame, kind: str) -> DataFrame:
    accepted, columns, _ = KINDS[kind]
    values = columns()
    rows = accepted(lines, f"{kind}/").where(F.col("reason").isNull()).select("file", "line_no", "f", *values)
    # A recipient may be missing; any other text that gave no value is damage.
    lost = [F.col(name).isNull() & (F.coalesce(F.get("f", F.lit(i)), F.lit("")) != "")
            for i, name in enumerate(rows.columns[3:]) if name != "to_address"]
    return rows.withColumn("damaged", reduce(lambda a, b: a | b, lost)).drop("f")


def _refused(lines: DataFrame) -> DataFrame:
    """Lines that give no row, with the reason, which is ``header`` for headers."""
    known = reduce(lambda a, b: a | b, (dumps.in_folder(f"{kind}/") for kind in KINDS))
    found = lines.where(~known).select("file", "line_no", "line", F.lit("unknown").alias("kind"), F.lit("folder").alias("reason"))
    for kind, (accepted, _, header) in KINDS.items():
        reason = F.when(F.get("f", F.lit(0)) == header, "header").otherwise(F.col("reason"))
        found = found.unionByName(accepted(lines, f"{kind}/").where(F.col("reason").isNotNull()).select(
            "file", "line_no", "line", F.lit(kind).alias("kind"), reason.alias("reason")))
    return found


def load(lines: DataFrame, folder: str) -> DataFrame:
    """Load the files of ``lines`` that the ledger in ``folder`` doesn't have yet; returns the report.

    ``lines`` has ``file, line_no, line``; what a file holds follows from the folder that
    starts its name, ``transactions/`` for one. Files of other folders are refused whole. A
    file counts as known by its name. Don't run two loads into one ledger at the same time.
    """
    spark, part = lines.sparkSession, f"part={uuid.uuid4()}"
    lines = lines.join(bounded_broadcast(report(spark, folder).select("file")), "file", "left_anti")

    def written(rows: DataFrame, name: str) -> DataFrame:
        path = os.path.join(folder, name, part)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    none = F.lit(False)
    outcomes = written(_refused(lines), REFUSED).select("file", "kind", none.alias("loaded"), "reason", none.alias("damaged"))
    for kind in KINDS:
        outcomes = outcomes.unionByName(written(_typed(lines, kind), kind).select(
            "file", F.lit(kind).alias("kind"), F.lit(True).alias("loaded"), F.lit("").alias("reason"), "damaged"))
    header = F.col("reason") == "header"
    counts = outcomes.groupBy("file", "kind").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("loaded").alias("loaded"), F.count_if(header).alias("headers"),
        F.count_if(~F.col("loaded") & ~header).alias("refused"), F.count_if("damaged").alias("damaged"))
    written(counts.coalesce(1), "report")
    return report(spark, folder)


def load_files(spark: SparkSession, dumps_dir: str, folder: str) -> DataFrame:
    """:func:`load` the dump files in the folders ``transactions``, ``blocks`` and so on of ``dumps_dir``."""
    lines = dumps.lines_from_text(spark, os.path.join(dumps_dir, "*", "*"))
    # As Parquet, each kind's pass reads only the lines of its own files.
    return load(saved(lines.withColumn("file", F.substring_index("file", "/", -2)), "dump-lines"), folder)
