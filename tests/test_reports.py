"""Retention, scam reports, suspects and the ledger loader, against SQL and small made-up tables."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens import tables
from ledgerlens.operators import activity as activity_ops
from ledgerlens.operators import scams as scam_ops
from ledgerlens.operators import suspects
from ledgerlens.plans import activity, io, scams
from ledgerlens.sources import dumps, ledger
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql, assert_same_rows, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [
    (activity.address_retention, activity.ADDRESS_RETENTION_SQL),
    (scams.scam_report, scams.SCAM_REPORT_SQL),
    (io.load_ledger_dumps, io.LOAD_LEDGER_DUMPS_SQL)])
def test_queries_match_sql(spark, scale, query, sql):
    assert_matches_sql(query(spark, data_dir(scale)), sql, data_dir(scale), rel=1e-9)


def transfers(spark, rows):
    """Rows (month of 2017 or None, payer, payee, value)."""
    return spark.createDataFrame([(1, a, b, Decimal(v), 1, 1, m and dt.datetime(2017, m, 1, tzinfo=dt.timezone.utc))
                                  for m, a, b, v in rows], tables.TRANSACTIONS)


def test_quiet_months_stay_in_the_retention_table(spark):
    tx = transfers(spark, [(1, "a", "x", 0), (1, "a", "x", 0), (1, "b", None, 5), (4, "a", "x", 1), (3, "c", "x", 1), (None, "d", "x", 1)])
    found = [(r.cohort.month, r.month.month, r.addresses, r.active, r.share) for r in activity_ops.address_retention(tx).collect()]
    assert sorted(found) == [(1, 1, 2, 2, 1.0), (1, 2, 2, 0, 0.0), (1, 3, 2, 0, 0.0), (1, 4, 2, 1, 0.5), (3, 3, 1, 1, 1.0), (3, 4, 1, 0, 0.0)]
    assert activity_ops.address_retention(tx.limit(0)).count() == 0


def test_scam_report_without_payments_or_prices(spark):
    folder = data_dir("sf0.001")
    registry, prices = tables.scam_registry(spark, folder), tables.prices(spark, folder)
    found = scam_ops.scam_report(transfers(spark, []), registry, prices)
    assert found.count() == registry.select("id").distinct().count()
    assert found.where("victims + payments + total_value + loss_usd <> 0 OR first_payment IS NOT NULL").count() == 0
    paid = scam_ops.scam_report(tables.transactions(spark, folder), registry, prices.limit(0))
    assert paid.where("payments > 0").count() > 0 and paid.where("loss_usd <> 0").count() == 0


def area(rows):
    """The chance that a listed address scores above an unlisted one."""
    listed, others = ([r.score for r in rows if r.listed is wanted] for wanted in (True, False))
    return sum((a > b) + (a == b) / 2 for a in listed for b in others) / (len(listed) * len(others))


def test_suspects_are_told_from_others(spark):
    folder = data_dir("sf0.1")
    found = scams.suspected_scam_addresses(spark, folder).collect()
    want = tables.transactions(spark, folder).where("to_address <> ''").select("to_address").distinct().count()
    assert len(found) == len({r.address for r in found}) == want
    assert all(0 <= r.score <= 1 for r in found) and area(found) > 0.8


def test_a_listing_never_counts_towards_its_own_score(spark):
    tx = tables.transactions(spark, data_dir("sf0.01"))
    owners = scam_ops.owners_of(tables.scam_registry(spark, data_dir("sf0.01")))
    scores = {r.address: r for r in suspects.suspected_scam_addresses(tx, owners).collect()}
    for out in sorted(a for a, r in scores.items() if r.listed)[:2]:
        again = {r.address: r for r in suspects.suspected_scam_addresses(tx, owners.where(F.col("address") != out)).collect()}
        assert again[out].score == scores[out].score and not again[out].listed
        assert any(again[a].score != scores[a].score for a in scores)
    assert suspects.suspected_scam_addresses(tx.limit(0), owners).count() == 0
    assert {r.listed for r in suspects.suspected_scam_addresses(tx, owners.limit(0)).collect()} == {False}


def test_files_load_once(spark, tmp_out):
    lines, folder = tables.dump_lines(spark, data_dir("odd")), os.path.join(tmp_out, "ledger")
    first = lines.where(F.col("file").startswith("blocks/") | F.col("file").startswith("scams/"))
    assert 0 < ledger.load(first, folder).count() < lines.select("file").distinct().count()
    report = spark_rows(ledger.load(lines, folder))
    # A run that was cut short: its rows lie in the folder, but no report names them.
    ledger.table(spark, folder, "blocks").write.parquet(os.path.join(folder, "blocks", "part=cut-short"))
    assert_same_rows(spark_rows(ledger.load(lines, folder)), report)
    assert sum(r[2] for r in report) == lines.count() and all(r[2] == r[3] + r[4] + r[5] for r in report)
    for name, read in (("transactions", dumps.read_transactions), ("blocks", dumps.read_blocks),
                       ("contracts", dumps.read_contracts), ("scams", dumps.read_scams_csv)):
        assert_same_rows(spark_rows(ledger.table(spark, folder, name).drop("damaged")), spark_rows(read(lines)))
    assert ledger.table(spark, folder, "refused").count() == sum(r[4] + r[5] for r in report)


def test_dump_files_load_from_their_folders(spark, tmp_out):
    # Made-up dump files with a damaged value, a wrong header and a folder that holds no dumps.
    texts = {"transactions/a.csv": "block_number,short\n1,a,null,5,1,1,0\n2,a,b,1.5,1,1,0\n3,a\n",
             "blocks/b.csv": "number,hash,miner,difficulty,size,gas_limit,gas_used,timestamp,n\n1,h,m,1,99999999999999999999,1,1,0,0\n",
             "notes/c.csv": "number\n"}
    for name, text in texts.items():
        path = os.path.join(tmp_out, "dumps", name)
        os.makedirs(os.path.dirname(path))
        with open(path, "w") as out:
            out.write(text)
    found = ledger.load_files(spark, os.path.join(tmp_out, "dumps"), os.path.join(tmp_out, "ledger"))
    assert sorted(map(tuple, found.collect())) == [
        ("blocks/b.csv", "blocks", 2, 1, 1, 0, 1), ("notes/c.csv", "unknown", 1, 0, 0, 1, 0),
        ("transactions/a.csv", "transactions", 4, 2, 1, 1, 1)]
