"""Strict parsing of dump fields, checked against plain Python on generated text."""

import datetime as dt
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions import strict_decimal, strict_long
from ledgerlens.sources import dumps
from ledgerlens.sources.dumps import contract_time

LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1

number_text = st.one_of(
    st.integers(min_value=-(10 ** 45), max_value=10 ** 45).map(str),
    st.integers(min_value=0, max_value=10 ** 20).map(lambda n: f"+{n}"),
    st.text(alphabet="0123456789+-. eE", min_size=0, max_size=12),
    st.sampled_from(["1.5", "1e3", "-", "0x1f", " 12 ", "9" * 46, "", "00012", str(LONG_MAX + 1)]),
)


def _expected_long(text):
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    n = int(text)
    return n if LONG_MIN <= n <= LONG_MAX else None


def _expected_decimal(text):
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    n = int(text)
    return Decimal(n) if len(str(abs(n))) <= 38 else None


@settings(max_examples=30, deadline=None)
@given(st.lists(number_text, min_size=1, max_size=40))
def test_strict_numbers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", strict_long("t").alias("l"), strict_decimal("t").alias("d")).collect()
    for row in got:
        assert row["l"] == _expected_long(row["t"])
        assert row["d"] == _expected_decimal(row["t"])


time_text = st.one_of(
    st.datetimes(min_value=dt.datetime(1970, 1, 1), max_value=dt.datetime(2100, 1, 1)).flatmap(
        lambda d: st.sampled_from([
            d.strftime("%Y-%m-%d %H:%M:%S"), d.strftime("%Y-%m-%d %H:%M"),
            d.strftime("%Y-%m-%d %H:%M:"), d.strftime("%Y-%m-%d %H:%M:%S UTC"),
            d.strftime("%Y-%m-%dT%H:%M:%S"), d.strftime("%d/%m/%Y %H:%M")])),
    st.sampled_from(["bad", "", "2016-02-30 00:00:00", "2016-13-01 00:00", "2016-1-1 00:00:00",
                     "2016-01-01 00:00:60", "2016-01-01 24:00:00", "2016-01-01 23:59:59 UTC"]),
)


def _expected_time(text):
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})(?::(\d{2})?)?( UTC)?", text)
    if not m:
        return None
    parts = [int(x) for x in m.groups()[:5]] + [int(m.group(6) or 0)]
    try:
        when = dt.datetime(*parts, tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    return int(when.timestamp())


@settings(max_examples=20, deadline=None)
@given(st.lists(time_text, min_size=1, max_size=30))
def test_contract_times_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", F.unix_seconds(contract_time(F.col("t"))).alias("s")).collect()
    for row in got:
        assert row["s"] == _expected_time(row["t"]), row["t"]


def test_a_line_break_at_the_end_is_no_part_of_a_number(spark):
    ends = ["", "\r", "\n", "\u0085", " "]
    rows = spark.createDataFrame([(f"12{end}",) for end in ends], "t string").select(strict_long("t"), strict_decimal("t")).collect()
    assert [tuple(r) for r in rows] == [(12, 12)] + [(None, None)] * 4
    lines = spark.createDataFrame([("scams/s.csv", 0, "7\r,Offline, 0xa"), ("scams/s.csv", 1, "7,Offline, 0xa")], "file string, line_no long, line string")
    assert dumps.read_scams_csv(lines).count() == 1
    assert [r.kind for r in dumps.route_mixed_records(lines).orderBy("line_no").collect()] == ["unknown", "scam"]
