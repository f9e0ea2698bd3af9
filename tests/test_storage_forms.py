"""Tables, documents and values in the less usual forms in which they are stored."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import Row
from pyspark.sql import functions as F

from ledgerlens import tables
from ledgerlens.functions import utc_instant
from ledgerlens.plans import activity, streaming
from ledgerlens.sources import registry, results
from tests.conftest import data_dir
from tests.oracle import spark_rows


def test_streams_read_tables_of_several_part_files(spark, tmp_out):
    tx = tables.transactions(spark, data_dir("sf0.001"))
    tx.repartition(4).write.parquet(os.path.join(tmp_out, "eth_transactions.parquet"))
    got = spark_rows(streaming.stream_monthly_tx_count(spark, tmp_out))
    assert sorted(got) == sorted(spark_rows(activity.monthly_tx_count(spark, tmp_out))) and got


def test_text_after_a_registry_document_makes_it_invalid(spark):
    body = '{"success": true, "result": {"0xa": {"id": 1, "addresses": ["0xa"]}}}'
    docs = spark.createDataFrame([Row(doc_id=i, fetched_at=dt.datetime(2019, 1, 1), body=body + tail)
                                  for i, tail in enumerate(["", " \n", "}", " more", "," + body, body])])
    assert sorted(r.doc_id for r in registry.unparsed_documents(docs).collect()) == [2, 3, 4, 5]


def test_instants_keep_fractions_of_a_second(spark):
    row = spark.range(1).select(F.unix_micros(utc_instant("2017-10-16 00:00:00.250001")).alias("m"),
                                F.unix_micros(utc_instant("1969-12-31 23:59:59.5")).alias("n")).first()
    assert row.m % 1_000_000 == 250_001 and row.n == -500_000


def test_csv_values_with_separators_read_back(spark, tmp_out):
    rows = [(1, 'a,b', ['x"y', "z"]), (2, None, []), (3, "plain", ["q,r"])]
    path = os.path.join(tmp_out, "csv")
    results.write_csv(spark.createDataFrame(rows, "id long, status string, addresses array<string>"), path, "addresses")
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert lines == ['1,"a,b","x""y",z', "2,", '3,plain,"q,r"']


def test_results_read_back_whatever_a_key_holds(spark, tmp_out):
    # Made-up keys with every character that the text layouts treat specially.
    keys = ['0xa', 'a"b', "tab\there", "line\nbreak", "back\\slash\\n", "comma, 1", "colon: 2", "\\0", "\0"]
    df = spark.createDataFrame([(i + 1, k, Decimal(i)) for i, k in enumerate(keys)], "rank int, key string, value decimal(38,0)")
    for layout in ("totals", "ranking", "report"):
        path = os.path.join(tmp_out, layout)
        results.write_results(df, path, layout, "key", "value")
        got = results.read_results(spark, path, layout).select("key", "value").collect()
        assert sorted((r.key, int(r.value)) for r in got) == sorted((k, i) for i, k in enumerate(keys)), layout
