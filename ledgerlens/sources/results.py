"""Text outputs of the jobs, and readers that load them back.

Layouts (``\\t`` is a tab):

=========  ======================================  =====================================
layout     line                                    typed columns
=========  ======================================  =====================================
totals     ``"0xc2"\\t9``                           key string, value decimal(38,0)
features   ``"0xc2"\\t[10.0, 21000.0, "3", 9]``     address, avg_gas_price, avg_gas,
                                                   block_number, total_value
ranking    ``2\\t"0xc2,9"`` (``", "`` for scams)    rank int, key string, value decimal
report     ``1. 0xm1: 500``                        rank int, key string, value decimal
offline    ``"1"\\t[160, "2018-01-01", "0xa"]``     scam_id long, total_value, last_month,
                                                   address string
series     ``1 12/2017, 100``                      scam_id long, month date, total_value
=========  ======================================  =====================================

Keys and addresses are escaped with backslashes where they hold a backslash,
a quote or a line break, so any text reads back as it was. The address of the
offline layout may be absent. Every layout keeps every digit of a Wei amount: amounts are written from
their exact decimal value and read back into ``decimal(38,0)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import strict_decimal, strict_long
from ledgerlens.tables import FEATURES

LAYOUTS = ("totals", "features", "ranking", "report", "offline", "series")


def _s(c: str) -> Column:
    return F.col(c).cast("string")


#: Characters that are escaped in keys, and what follows the backslash.
_ESCAPES = {"\\": "\\", "\n": "n", "\r": "r", '"': "q"}


def _escaped(c: str) -> Column:
    text = _s(c)
    for char, code in _ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit("\\" + code))
    return text


def _plain(text: Column) -> Column:
    """The inverse of ``_escaped``: between escaped backslashes, the other codes are decoded."""
    def decoded(piece: Column) -> Column:
        for char, code in list(_ESCAPES.items())[1:]:
            piece = F.replace(piece, F.lit("\\" + code), F.lit(char))
        return piece

    return F.array_join(F.transform(F.split(text, r"\\\\"), decoded), "\\")


def _quoted(c: str) -> Column:
    return F.concat(F.lit('"'), _escaped(c), F.lit('"'))


def render(df: DataFrame, layout: str, key: str | None = None, value: str | None = None,
           separator: str = ",") -> DataFrame:
    """Render a result table as text lines of one layout (column ``line``).

    ``key`` and ``value`` name the columns for the totals, ranking and report
    layouts. The other layouts expect the columns of the job that writes them.
    """
    if layout == "totals":
        line = F.concat(_quoted(key), F.lit("\t"), _s(value))
    elif layout == "features":
        line = F.concat(_quoted("address"), F.lit("\t["), _s("avg_gas_price"), F.lit(", "),
                        _s("avg_gas"), F.lit(', "'), _s("block_number"), F.lit('", '),
                        _s("total_value"), F.lit("]"))
    elif layout == "ranking":
        line = F.concat(_s("rank"), F.lit('\t"'), _escaped(key), F.lit(separator), _s(value), F.lit('"'))
    elif layout == "report":
        line = F.concat(_s("rank"), F.lit(". "), _escaped(key), F.lit(": "), _s(value))
    elif layout == "offline":
        address = [F.lit(", "), _quoted("address")] if "address" in df.columns else []
        line = F.concat(_quoted("scam_id"), F.lit("\t["), _s("total_value"), F.lit(', "'),
                        F.coalesce(F.date_format("last_month", "yyyy-MM-dd"), F.lit("")), F.lit('"'),
                        *address, F.lit("]"))
    elif layout == "series":
        line = F.concat(_s("scam_id"), F.lit(" "), F.date_format("month", "MM/yyyy"),
                        F.lit(", "), _s("total_value"))
    else:
        raise ValueError(f"unknown layout {layout!r}; expected one of {LAYOUTS}")
    return df.select(line.alias("line"))


def write_results(df: DataFrame, path: str, layout: str, key: str | None = None,
                  value: str | None = None, separator: str = ",", mode: str = "errorifexists") -> None:
    """Write a result table as text lines of one layout."""
    render(df, layout, key, value, separator).write.mode(mode).text(path)


def labelled_lines(df: DataFrame, label: Column, values: list[str]) -> DataFrame:
    """``label<TAB>v1,v2,...`` lines, e.g. a month as ``MM/yyyy`` with its measures."""
    return df.select(F.concat(label, F.lit("\t"),
                              F.concat_ws(",", *[F.coalesce(_s(v), F.lit("")) for v in values]))
                     .alias("line"))


def parse(lines: DataFrame, layout: str) -> DataFrame:
    """Typed rows from text lines of one layout; a bad number becomes NULL."""
    line = F.col("line")
    if layout == "totals":
        pattern = r'(?s)^\s*"?(.*?)"?\t\s*(\S+)\s*\z'
        return lines.select(_plain(F.regexp_extract(line, pattern, 1)).alias("key"),
                            strict_decimal(F.regexp_extract(line, pattern, 2)).alias("value"))
    if layout == "features":
        csv = features_csv_line(line)
        return lines.select(csv.alias("line")).transform(parse_features)
    if layout == "ranking":
        pattern = r'(?s)^\s*(\d+)\t"?(.*), ?([^,"]*)"?\s*\z'
        return lines.select(F.regexp_extract(line, pattern, 1).try_cast("int").alias("rank"),
                            _plain(F.regexp_extract(line, pattern, 2)).alias("key"),
                            strict_decimal(F.trim(F.regexp_extract(line, pattern, 3))).alias("value"))
    if layout == "report":
        pattern = r"(?s)^\s*(\d+)\. (.*): (\S+)\s*\z"
        return lines.select(F.regexp_extract(line, pattern, 1).try_cast("int").alias("rank"),
                            _plain(F.regexp_extract(line, pattern, 2)).alias("key"),
                            strict_decimal(F.regexp_extract(line, pattern, 3)).alias("value"))
    if layout == "offline":
        pattern = r'(?s)^\s*"?(\d+)"?\t\[(\S+), ?"([^"]*)"(?:, ?"(.*)")?\]\s*\z'
        return lines.select(strict_long(F.regexp_extract(line, pattern, 1)).alias("scam_id"),
                            strict_decimal(F.regexp_extract(line, pattern, 2)).alias("total_value"),
                            F.try_to_date(F.regexp_extract(line, pattern, 3), "yyyy-MM-dd").alias("last_month"),
                            _plain(F.nullif(F.regexp_extract(line, pattern, 4), F.lit(""))).alias("address"))
    if layout == "series":
        pattern = r"(?s)^\s*(\d+) (\d{2})/(\d{4}), (\S+)\s*\z"
        month = F.try_to_date(F.concat(F.regexp_extract(line, pattern, 3), F.lit("-"),
                                       F.regexp_extract(line, pattern, 2), F.lit("-01")),
                              "yyyy-MM-dd")
        return lines.select(strict_long(F.regexp_extract(line, pattern, 1)).alias("scam_id"),
                            F.when(F.col("line").rlike(pattern), month).alias("month"),
                            strict_decimal(F.regexp_extract(line, pattern, 4)).alias("total_value"))
    raise ValueError(f"unknown layout {layout!r}; expected one of {LAYOUTS}")


def read_results(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Load text output of an earlier job into a typed table."""
    return parse(spark.read.text(path).withColumnRenamed("value", "line"), layout)


def features_csv_line(line: Column) -> Column:
    """``"addr"<TAB>[a, b, "n", t]`` to ``addr,a,b,n,t``: drop quotes, brackets and
    spaces and turn the tab into a comma, keeping the digits as written."""
    return F.regexp_replace(F.regexp_replace(line, r'["\[\] ]', ""), "\t", ",")


def contract_features_csv(feature_lines: DataFrame) -> DataFrame:
    """Clean CSV lines from the features job's text lines (column ``line``)."""
    return feature_lines.select(features_csv_line(F.col("line")).alias("line"))


def parse_features(lines: DataFrame) -> DataFrame:
    """Features from ``address,n1,n2,n3,n4`` lines; a non-number becomes NULL."""
    f = F.split(F.col("line"), ",", -1)
    return lines.select(F.get(f, 0).alias("address"),
                        *[F.get(f, i + 1).try_cast("double").alias(name)
                          for i, name in enumerate(FEATURES.fieldNames()[1:])])


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """A headerless features CSV (address and four numbers) as the features table."""
    return spark.read.schema(FEATURES).option("header", False).option("mode", "PERMISSIVE").csv(path)


def write_csv(df: DataFrame, path: str, flatten: str | None = None,
              mode: str = "errorifexists") -> None:
    """Write a table as headerless CSV text.

    ``flatten`` names an array column whose elements are spread into trailing
    fields, giving ragged lines such as ``1,Offline,0xa,0xb``. Values that hold
    a comma, a quote or a line break are quoted, with quotes inside doubled.
    """
    quoted = lambda v: F.when(v.rlike('[,"\\r\\n]'), F.concat(
        F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(v)
    cols = [c for c in df.columns if c != flatten]
    fields = [F.coalesce(quoted(_s(c)), F.lit("")) for c in cols]
    if flatten is not None:
        fields.append(F.concat_ws(",", F.transform(F.col(flatten).cast("array<string>"), quoted)))
        line = F.when(F.size(F.col(flatten)) > 0, F.concat_ws(",", *fields)) \
            .otherwise(F.concat_ws(",", *fields[:-1]))
    else:
        line = F.concat_ws(",", *fields)
    df.select(line.alias("value")).write.mode(mode).text(path)


