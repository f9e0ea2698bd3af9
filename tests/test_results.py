"""Every text layout reads back to the rows it was written from."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.sources import results

BIG = Decimal("84155100809965865822726776")


def _roundtrip(spark, df, layout, out, **kw):
    path = os.path.join(out, layout)
    results.write_results(df, path, layout, **kw)
    return results.read_results(spark, path, layout)


def test_totals_ranking_report(spark, tmp_out):
    # made-up addresses and amounts
    totals = spark.createDataFrame([("0xc2", Decimal(9)), ("0xc1", BIG)], "address string, total_value decimal(38,0)")
    got = _roundtrip(spark, totals, "totals", tmp_out, key="address", value="total_value")
    assert sorted(map(tuple, got.collect())) == [("0xc1", BIG), ("0xc2", 9)]
    ranked = spark.createDataFrame([(1, "0xc1", BIG), (2, "0xc2", Decimal(9))],
                                   "rank int, address string, total_value decimal(38,0)")
    for layout, sep in (("ranking", ","), ("ranking", ", "), ("report", ",")):
        out = os.path.join(tmp_out, f"{layout}{len(sep)}")
        got = _roundtrip(spark, ranked, layout, out, key="address", value="total_value", separator=sep)
        assert sorted(map(tuple, got.collect())) == [(1, "0xc1", BIG), (2, "0xc2", 9)]


def test_report_line_shape(spark):
    ranked = spark.createDataFrame([(1, "0xm1", 500)], "rank int, miner string, total_size long")
    assert results.render(ranked, "report", "miner", "total_size").first()["line"] == "1. 0xm1: 500"


def test_offline_and_series(spark, tmp_out):
    offline = spark.createDataFrame([(1, Decimal(160), dt.date(2018, 1, 1))],
                                    "scam_id long, total_value decimal(38,0), last_month date")
    assert results.render(offline, "offline").first()["line"] == '"1"\t[160, "2018-01-01"]'
    assert tuple(_roundtrip(spark, offline, "offline", tmp_out).first()) == (1, 160, dt.date(2018, 1, 1), None)
    series = spark.createDataFrame([(1, dt.date(2017, 12, 1), BIG)],
                                   "scam_id long, month date, total_value decimal(38,0)")
    assert results.render(series, "series").first()["line"] == f"1 12/2017, {BIG}"
    assert tuple(_roundtrip(spark, series, "series", tmp_out).first()) == (1, dt.date(2017, 12, 1), BIG)


def test_features_text_to_csv_to_table(spark, tmp_out):
    features = spark.createDataFrame([("0xc2", 10.0, 21000.0, 3, Decimal(9)),
                                      ("0xc1", 2.5e10, 31000.5, 1, BIG)],
                                     "address string, avg_gas_price double, avg_gas double, "
                                     "block_number long, total_value decimal(38,0)")
    lines = results.render(features, "features")
    assert lines.where(F.col("line").startswith('"0xc2"')).first()["line"] == '"0xc2"\t[10.0, 21000.0, "3", 9]'
    csv = results.contract_features_csv(lines)
    assert csv.where(F.col("line").startswith("0xc2")).first()["line"] == "0xc2,10.0,21000.0,3,9"
    back = {r["address"]: tuple(r)[1:] for r in results.parse_features(csv).collect()}
    assert back["0xc1"] == (2.5e10, 31000.5, 1.0, float(BIG))
    path = os.path.join(tmp_out, "features")
    results.write_csv(features, path)
    again = {r["address"]: tuple(r)[1:] for r in results.read_features(spark, path).collect()}
    assert again == back


def test_write_csv_flattens_arrays(spark, tmp_out):
    rows = spark.createDataFrame([(1, "Offline", [" 0xa", "0xb"]), (2, None, []), (3, "Active", None)],
                                 "id long, status string, addresses array<string>")
    path = os.path.join(tmp_out, "ragged")
    results.write_csv(rows, path, flatten="addresses")
    got = sorted(r["value"] for r in spark.read.text(path).collect())
    assert got == ["1,Offline, 0xa,0xb", "2,", "3,Active"]


def test_layouts_round_trip_any_amount(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    amounts = st.integers(min_value=0, max_value=10 ** 38 - 1).map(Decimal)
    keys = st.from_regex(r"0x[0-9a-f]{1,40}", fullmatch=True)

    @settings(max_examples=15, deadline=None)
    @given(st.lists(st.tuples(keys, amounts), min_size=1, max_size=25, unique_by=lambda t: t[0]))
    def check(rows):
        ranked = [(i + 1, k, v) for i, (k, v) in enumerate(rows)]
        df = spark.createDataFrame(ranked, "rank int, address string, total_value decimal(38,0)")
        for layout in ("totals", "ranking", "report"):
            lines = results.render(df, layout, "address", "total_value")
            back = results.parse(lines, layout).collect()
            got = sorted((tuple(r)[-2], tuple(r)[-1]) for r in back)
            assert got == sorted((k, v) for k, v in rows), layout

    check()


@pytest.mark.parametrize("layout, columns", [("totals", ("key", "value")), ("ranking", ("key", "value")), ("report", ("key", "value"))])
def test_addresses_with_unusual_line_ends_read_back(spark, layout, columns):
    names = ["a\u0085b", " ", "a ", "x\n\ry", "\u0085, 5"]
    df = spark.createDataFrame([(i + 1, n, Decimal(i)) for i, n in enumerate(names)], "rank int, k string, v decimal(38,0)")
    back = results.parse(results.render(df, layout, "k", "v"), layout).select(*columns).collect()
    assert sorted(map(tuple, back)) == sorted((n, Decimal(i)) for i, n in enumerate(names))
