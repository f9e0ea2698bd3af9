"""The scam registry: raw JSON documents to typed entries and ragged CSV lines.

The registry is downloaded as one or more JSON documents of the form
``{"success": true, "result": {address: entry, ...}}``. Each document is parsed
where it lies (one row per document, no driver round trip); documents that do
not parse - such as a truncated download - are skipped and reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.tables import SCAM_ENTRY

REGISTRY_DOCUMENT = T.StructType([
    T.StructField("success", T.BooleanType()),
    T.StructField("result", T.MapType(T.StringType(), SCAM_ENTRY)),
])

ENTRY_COLUMNS = [f.name for f in SCAM_ENTRY.fields]


def parse_documents(docs: DataFrame) -> DataFrame:
    """Each document with its parsed ``result`` map (NULL when it does not parse).

    The parser stops at the end of a first value. Reading the body as the only
    element of an array makes anything after the document an error.
    """
    parsed = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")),
                         T.ArrayType(REGISTRY_DOCUMENT), {"mode": "PERMISSIVE"})
    return docs.select("doc_id", "fetched_at", parsed.alias("parsed")).select(
        "doc_id", "fetched_at", F.when(F.size("parsed") == 1, F.get("parsed", F.lit(0))["result"]).alias("result"))


def unparsed_documents(docs: DataFrame) -> DataFrame:
    """Documents whose body is not a registry document, for the job's report."""
    return (parse_documents(docs).where(F.col("result").isNull())
            .select("doc_id", "fetched_at"))


def read_scams_json(docs: DataFrame) -> DataFrame:
    """One typed row per registry entry across all documents.

    When a key appears in several documents, the entry from the latest
    ``fetched_at`` wins, ties going to the larger ``doc_id``. The choice is an
    aggregate (``max_by``), so it is combined map-side before any shuffle.
    """
    entries = (parse_documents(docs).where(F.col("result").isNotNull())
               .select("doc_id", "fetched_at",
                       F.explode("result").alias("entry_address", "entry")))
    latest = entries.groupBy("entry_address").agg(
        F.max_by("entry", F.struct("fetched_at", "doc_id")).alias("entry"))
    return latest.select("entry_address", *[F.col("entry")[c].alias(c) for c in ENTRY_COLUMNS])


def registry_line(id_col: str = "id", status_col: str = "status",
                  addresses_col: str = "addresses") -> F.Column:
    """``id,status, addr, addr, ...``: a NULL id or status is written as empty text."""
    tail = F.concat_ws("", F.transform(F.coalesce(F.col(addresses_col), F.array().cast("array<string>")),
                                       lambda a: F.concat(F.lit(", "), a)))
    return F.concat(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit(","),
                    F.coalesce(F.col(status_col), F.lit("")), tail)


def scam_registry_csv(docs: DataFrame) -> DataFrame:
    """One ragged CSV line per registry entry: id, status and its addresses."""
    entries = read_scams_json(docs)
    return entries.select("entry_address", "id", "status", registry_line().alias("line"))


def documents_from_files(spark, paths) -> DataFrame:
    """Registry documents straight from JSON files, one document per file.

    ``fetched_at`` is the file's modification time and ``doc_id`` a hash of its
    path, so a later download of the same registry wins as it does for the
    document table.
    """
    raw = spark.read.text(paths, wholetext=True)
    return raw.select(F.xxhash64(F.col("_metadata.file_path")).alias("doc_id"),
                      F.col("_metadata.file_modification_time").alias("fetched_at"),
                      F.col("value").alias("body"))


def read_scams_json_files(spark, paths) -> DataFrame:
    """Typed registry entries straight from JSON files."""
    return read_scams_json(documents_from_files(spark, paths))
