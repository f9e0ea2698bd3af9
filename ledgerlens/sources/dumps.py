"""Typed tables from raw dump lines.

Input is a frame of ``(file, line_no, line)`` - for example
``spark.read.text(paths)`` with the file name and line number added, or a
table of lines already collected. Every reader returns one typed row per
accepted line, with ``file`` and ``line_no`` kept so a value can be traced to
its source; the ``*_quarantine`` variants return the rejected lines with a
reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import strict_decimal, strict_long
from ledgerlens.functions.columns import INTEGER_PATTERN
from ledgerlens.operators.common import bounded_broadcast
from ledgerlens.session import saved

#: Widths of each dump's lines, in fields.
TRANSACTION_FIELDS, BLOCK_FIELDS, CONTRACT_FIELDS = 7, 9, 5

#: Recipient spellings that mean "no recipient" (a contract creation).
NULL_TOKENS = ("null", "")

#: Contract creation times: ``yyyy-MM-dd HH:mm:ss`` in UTC, also cut after the
#: minutes (with or without the colon) and with a trailing `` UTC``.
CONTRACT_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})(?::(\d{2})?)?( UTC)?\z"

#: Epoch seconds that fit a timestamp (years 1 to 9999).
_MIN_EPOCH, _MAX_EPOCH = -62135596800, 253402300799


def _fields(line: str = "line") -> Column:
    return F.split(F.col(line), ",", -1)


def _field(i: int) -> Column:
    return F.get(F.col("f"), i)


def _epoch_seconds(text: Column) -> Column:
    seconds = strict_long(text)
    return F.when(seconds.between(_MIN_EPOCH, _MAX_EPOCH), F.timestamp_seconds(seconds))


def in_folder(prefix: str) -> Column:
    """Lines of files whose name starts with a folder such as ``transactions/``."""
    return F.col("file").startswith(prefix)


def _of_kind(lines: DataFrame, prefix: str) -> DataFrame:
    kept = lines.where(in_folder(prefix)) if prefix else lines
    return kept.select("file", "line_no", "line", _fields().alias("f"))


def _recipient(text: Column, null_tokens) -> Column:
    return F.when(text.isin(*null_tokens), F.lit(None).cast("string")).otherwise(text)


def transaction_lines(lines: DataFrame, prefix: str = "transactions/") -> DataFrame:
    """Transaction dump lines with their fields and a reject reason (NULL if kept)."""
    rows = _of_kind(lines, prefix)
    reason = (F.when(F.size("f") != TRANSACTION_FIELDS, "field count")
              .when(_field(0) == "block_number", "header"))
    return rows.withColumn("reason", reason)


def transaction_columns(null_tokens=NULL_TOKENS) -> list[Column]:
    """The typed values of a transaction line, in the order of its fields."""
    return [strict_long(_field(0)).alias("block_number"),
            _field(1).alias("from_address"),
            _recipient(_field(2), null_tokens).alias("to_address"),
            strict_decimal(_field(3)).alias("value"),
            strict_long(_field(4)).alias("gas"),
            strict_long(_field(5)).alias("gas_price"),
            _epoch_seconds(_field(6)).alias("block_timestamp")]


def read_transactions(lines: DataFrame, null_tokens=NULL_TOKENS,
                      prefix: str = "transactions/") -> DataFrame:
    """Typed transactions from dump lines: 7 fields, header dropped, bad fields NULL.

    Numbers count only as plain integers that fit their type (``value`` in 38
    digits); ``1.5``, ``1e3``, `` 12 `` and 46-digit values become NULL. A
    recipient written ``null`` or left empty becomes NULL.
    """
    kept = transaction_lines(lines, prefix).where(F.col("reason").isNull())
    return kept.select("file", "line_no", *transaction_columns(null_tokens))


def transactions_quarantine(lines: DataFrame, prefix: str = "transactions/") -> DataFrame:
    """Rejected transaction lines with file, line number, text and reason."""
    return (transaction_lines(lines, prefix).where(F.col("reason").isNotNull())
            .select("file", "line_no", "line", "reason"))


def block_lines(lines: DataFrame, prefix: str = "blocks/") -> DataFrame:
    rows = _of_kind(lines, prefix)
    reason = (F.when(F.size("f") != BLOCK_FIELDS, "field count")
              .when(~_field(4).rlike(INTEGER_PATTERN), "size"))
    return rows.withColumn("reason", reason)


def block_columns() -> list[Column]:
    """The typed values of a block line, in the order of its fields."""
    return [strict_long(_field(0)).alias("number"),
            _field(1).alias("hash"),
            _field(2).alias("miner"),
            strict_decimal(_field(3)).alias("difficulty"),
            strict_long(_field(4)).alias("size"),
            strict_long(_field(5)).alias("gas_limit"),
            strict_long(_field(6)).alias("gas_used"),
            _epoch_seconds(_field(7)).alias("timestamp"),
            strict_long(_field(8)).alias("transaction_count")]


def read_blocks(lines: DataFrame, prefix: str = "blocks/") -> DataFrame:
    """Typed blocks from dump lines of 9 fields whose size is an integer.

    The size test also drops the header. Other numeric fields that are not
    plain integers become NULL.
    """
    kept = block_lines(lines, prefix).where(F.col("reason").isNull())
    return kept.select("file", "line_no", *block_columns())


def blocks_quarantine(lines: DataFrame, prefix: str = "blocks/") -> DataFrame:
    """Rejected block lines with a reason."""
    return (block_lines(lines, prefix).where(F.col("reason").isNotNull())
            .select("file", "line_no", "line", "reason"))


def _flag(text: Column) -> Column:
    low = F.lower(text)
    return F.when(low == "true", True).when(low == "false", False)


def contract_time(text: Column) -> Column:
    """Lenient UTC creation time: seconds optional, trailing `` UTC`` allowed."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, CONTRACT_TIME, i)
    seconds = F.when(part(6) == "", F.lit(0)).otherwise(part(6).cast("int"))
    stamp = F.try_make_timestamp(part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
                                 part(4).cast("int"), part(5).cast("int"),
                                 seconds.cast("decimal(16,6)"), F.lit("UTC"))
    # make_timestamp would read second 60 as the next minute; the format has no such second
    return F.when(text.rlike(CONTRACT_TIME) & (seconds < 60), stamp)


def contract_lines(lines: DataFrame, prefix: str = "contracts/") -> DataFrame:
    rows = _of_kind(lines, prefix)
    reason = (F.when(F.size("f") != CONTRACT_FIELDS, "field count")
              .when(_field(0) == "address", "header"))
    return rows.withColumn("reason", reason)


def contract_columns() -> list[Column]:
    """The typed values of a contract line, in the order of its fields."""
    return [_field(0).alias("address"),
            _flag(_field(1)).alias("is_erc20"),
            _flag(_field(2)).alias("is_erc721"),
            strict_long(_field(3)).alias("block_number"),
            contract_time(_field(4)).alias("block_timestamp")]


def read_contracts(lines: DataFrame, prefix: str = "contracts/") -> DataFrame:
    """Typed contracts from dump lines of 5 fields; repeats kept, bad times NULL."""
    kept = contract_lines(lines, prefix).where(F.col("reason").isNull())
    return kept.select("file", "line_no", *contract_columns())


def contracts_quarantine(lines: DataFrame, prefix: str = "contracts/") -> DataFrame:
    """Rejected contract lines with a reason."""
    return (contract_lines(lines, prefix).where(F.col("reason").isNotNull())
            .select("file", "line_no", "line", "reason"))


def scam_lines(lines: DataFrame, prefix: str = "scams/") -> DataFrame:
    return _of_kind(lines, prefix).withColumn("reason", F.when(~_field(0).rlike(r"^[0-9]+\z"), "id"))


def scam_columns() -> list[Column]:
    """The typed values of a registry line: id, status and all addresses after them."""
    addresses = F.filter(
        F.transform(F.slice(F.col("f"), 3, F.size("f")), lambda a: F.replace(a, F.lit(" "), F.lit(""))),
        lambda a: a != "")
    return [_field(0).try_cast("long").alias("id"), _field(1).alias("status"), addresses.alias("addresses")]


def read_scams_csv(lines: DataFrame, prefix: str = "scams/") -> DataFrame:
    """Ragged registry lines ``id,status, addr, ...`` as id, status and addresses.

    Lines whose first field is not all digits (headers, lines without id) are
    dropped. Addresses start at the third field; every space is removed from
    them and empty ones are dropped.
    """
    return scam_lines(lines, prefix).where(F.col("reason").isNull()).select("file", "line_no", *scam_columns())


def route_mixed_records(lines: DataFrame) -> DataFrame:
    """Label every line by its shape: transaction, block, contract, scam or unknown.

    7 fields make a transaction, 9 a block and 5 a contract. Otherwise a line
    whose first field is all digits and second all letters is a scam line.
    Headers are labelled by their shape like any other line.
    """
    f = _fields()
    n = F.size(f)
    kind = (F.when(n == TRANSACTION_FIELDS, "transaction")
            .when(n == BLOCK_FIELDS, "block")
            .when(n == CONTRACT_FIELDS, "contract")
            .when(F.coalesce(F.get(f, 0).rlike(r"^[0-9]+\z") & F.get(f, 1).rlike(r"^[A-Za-z]+\z"),
                             F.lit(False)), "scam")
            .otherwise("unknown"))
    return lines.select("file", "line_no", kind.alias("kind"), f.alias("fields"))


def lines_from_text(spark, paths) -> DataFrame:
    """Dump files as ``(file, line_no, line)``, line numbers 0-based per file.

    Large files are read in blocks by many tasks. The lines of each block are counted
    first; a line's number is its place in the block plus the lines of the blocks before.
    """
    raw = spark.read.text(paths, lineSep="\n").select(
        F.input_file_name().alias("file"), F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("row"), F.regexp_replace("value", "\r$", "").alias("line"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = saved(raw.groupBy("file", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
                   .withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))), "dump-blocks")
    return raw.join(bounded_broadcast(blocks), ["file", "block"]).select(
        "file", (F.col("row") - F.col("first") + F.col("start")).alias("line_no"), "line")


def read_transaction_files(spark, paths, null_tokens=NULL_TOKENS) -> DataFrame:
    """Typed transactions straight from dump files (see :func:`read_transactions`)."""
    return read_transactions(lines_from_text(spark, paths), null_tokens, prefix="")


def read_block_files(spark, paths) -> DataFrame:
    """Typed blocks straight from dump files."""
    return read_blocks(lines_from_text(spark, paths), prefix="")


def read_contract_files(spark, paths) -> DataFrame:
    """Typed contracts straight from dump files."""
    return read_contracts(lines_from_text(spark, paths), prefix="")


def read_scams_csv_files(spark, paths) -> DataFrame:
    """Ragged registry CSV files as id, status and addresses."""
    return read_scams_csv(lines_from_text(spark, paths), prefix="")


def route_mixed_files(spark, paths) -> DataFrame:
    """Every line of several dump files labelled by its shape."""
    return route_mixed_records(lines_from_text(spark, paths))
