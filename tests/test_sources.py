import os

import pytest

from ledgerlens.plans import io as q
from ledgerlens.sources import dumps, registry
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("query,sql", [
    (q.read_transactions, q.READ_TRANSACTIONS_SQL),
    (q.read_blocks, q.READ_BLOCKS_SQL),
    (q.read_contracts, q.READ_CONTRACTS_SQL),
    (q.read_scams_csv, q.READ_SCAMS_CSV_SQL),
    (q.route_mixed_records, q.ROUTE_MIXED_RECORDS_SQL),
    (q.read_scams_json, q.READ_SCAMS_JSON_SQL),
    (q.scam_registry_csv, q.SCAM_REGISTRY_CSV_SQL),
])
def test_readers_match_sql(spark, scale, query, sql):
    assert_matches_sql(query(spark, data_dir(scale)), sql, data_dir(scale))


def test_dump_files_to_typed_tables(spark, tmp_out):
    """Raw files on disk, read as numbered lines, give the same rows as the line table."""
    from ledgerlens import tables

    lines = tables.dump_lines(spark, data_dir("odd"))
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r["file"], []).append((r["line_no"], r["line"]))
    for name, rows in by_file.items():
        path = os.path.join(tmp_out, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write("\n".join(line for _, line in sorted(rows)) + "\n")
    read = dumps.lines_from_text(spark, os.path.join(tmp_out, "transactions", "*"))
    got = dumps.read_transactions(read, prefix="").drop("file")
    want = dumps.read_transactions(lines.where("file like 'transactions/%'")).drop("file")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_registry_and_scam_files(spark, tmp_out):
    """Registry JSON files and a ragged scam CSV file, read from disk."""
    import json

    # made-up registry entries
    doc = {"success": True, "result": {
        "0xs1": {"id": 1, "status": "Offline", "addresses": ["0xs1", " 0xs2"], "category": "Phishing"},
        "0xs3": {"id": 3, "status": "Active", "addresses": ["0xs3"]}}}
    folder = os.path.join(tmp_out, "registry")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w") as fh:
        json.dump(doc, fh, indent=2)
    with open(os.path.join(folder, "broken.json"), "w") as fh:
        fh.write(json.dumps(doc)[:30])
    got = {r["entry_address"]: r for r in registry.read_scams_json_files(spark, folder).collect()}
    assert sorted(got) == ["0xs1", "0xs3"]
    assert got["0xs1"]["addresses"] == ["0xs1", " 0xs2"] and got["0xs3"]["category"] is None
    csv = os.path.join(tmp_out, "scams.csv")
    with open(csv, "w") as fh:
        fh.write("id,status,addresses\n1,Offline, 0xs1, 0xs2\n")
    rows = [tuple(r)[2:] for r in dumps.read_scams_csv_files(spark, csv).collect()]
    assert rows == [(1, "Offline", ["0xs1", "0xs2"])]
    kinds = [r["kind"] for r in dumps.route_mixed_files(spark, csv).orderBy("line_no").collect()]
    assert kinds == ["unknown", "scam"]


def test_large_files_are_read_in_blocks_with_exact_line_numbers(spark, tmp_out):
    want = {}
    for name, n in [("a.csv", 3000), ("b.csv", 1), ("c.csv", 700)]:
        lines = [f"{name} {i} " + "x" * (i % 90) for i in range(n)]
        lines[n // 2] = ""
        end = "\r\n" if name == "c.csv" else "\n"
        with open(os.path.join(tmp_out, name), "w", newline="") as file:
            file.write(end.join(lines) + (end if name != "a.csv" else ""))
        want |= {(name, i): line for i, line in enumerate(lines)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        read = dumps.lines_from_text(spark, os.path.join(tmp_out, "*.csv"))
        rows = read.collect()
        assert read.rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == len(want)
    assert {(os.path.basename(r.file), r.line_no): r.line for r in rows} == want
