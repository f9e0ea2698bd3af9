"""Command line.

``python -m ledgerlens list``
    the batch jobs and streams that can be run
``python -m ledgerlens run JOB --data FOLDER --out FOLDER [--master URL]``
    compute one batch job over a folder of tables and write its outputs
``python -m ledgerlens load --dumps FOLDER --into FOLDER``
    load raw dump files that a ledger folder doesn't have yet, and print what
    became of each file
``python -m ledgerlens stream NAME --source FOLDER --state FOLDER [--data FOLDER]``
    take in whatever new files the source folder holds, update the stream's
    state folder, and print the current result; run it again (or on a
    schedule) with the same state folder to continue
"""

from __future__ import annotations

import argparse
import sys


def _streams():
    from ledgerlens import tables
    from ledgerlens.streaming import jobs

    return {
        "ingest_transactions": (tables.DUMP_LINES, jobs.run_ingest_transactions,
                                jobs.read_ingested_transactions, None),
        "monthly_tx_count": (tables.TRANSACTIONS, jobs.run_monthly_tx_count,
                             jobs.read_monthly_tx_count, None),
        "received_totals": (tables.TRANSACTIONS, jobs.run_received_totals,
                            jobs.read_received_totals, None),
        "miner_totals": (tables.BLOCKS, jobs.run_miner_totals, jobs.read_miner_totals, None),
        "daily_value": (tables.TRANSACTIONS, jobs.run_daily_value, jobs.read_daily_value, None),
        "address_sessions": (tables.TRANSACTIONS, jobs.run_address_sessions, jobs.read_address_sessions, None),
        "scam_revenue": (tables.TRANSACTIONS, jobs.run_scam_revenue, jobs.read_scam_revenue,
                         "scam_registry"),
        "top_contracts": (tables.TRANSACTIONS, jobs.run_top_contracts, jobs.read_top_contracts,
                          "eth_contracts"),
        "round_trip_counts": (tables.TRANSACTIONS, jobs.run_round_trips,
                              jobs.read_round_trip_counts, None),
        "wash_alerts": (tables.TRANSACTIONS, jobs.run_round_trips, jobs.read_wash_alerts, None),
    }


def _print(result) -> None:
    print(*result.columns, sep="\t")
    for row in result.toLocalIterator():
        print(*row, sep="\t")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens", description="Ledger analytics on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs and streams")
    run = sub.add_parser("run", help="run one batch job and write its outputs")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the <table>.parquet inputs")
    run.add_argument("--out", required=True, help="new folder for the outputs")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    load = sub.add_parser("load", help="load new dump files into a ledger folder")
    load.add_argument("--dumps", required=True, help="folder with transactions/, blocks/, contracts/ and scams/")
    load.add_argument("--into", required=True, help="the ledger's tables and report")
    load.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    stream = sub.add_parser("stream", help="bring one stream up to date")
    stream.add_argument("name")
    stream.add_argument("--source", required=True, help="folder where new Parquet files arrive")
    stream.add_argument("--state", required=True, help="the stream's checkpoint and tables")
    stream.add_argument("--data", default=None,
                        help="folder with the fixed table the stream joins (registry or contracts)")
    stream.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    from ledgerlens.plans.jobs import JOBS
    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        for name in sorted(_streams()):
            print(f"stream {name}")
        return 0

    from ledgerlens.session import build_session
    spark = build_session(args.master, f"ledgerlens-{args.command}")
    if args.command == "run":
        from ledgerlens.plans.jobs import run_job
        run_job(spark, args.job, args.data, args.out)
    elif args.command == "load":
        from ledgerlens.sources import ledger
        _print(ledger.load_files(spark, args.dumps, args.into))
    else:
        from ledgerlens import tables
        from ledgerlens.streaming import jobs
        schema, start, read, fixed = _streams()[args.name]
        source = jobs.source(spark, args.source, schema)
        if fixed is None:
            start(spark, source, args.state)
            result = read(spark, args.state)
        else:
            if not args.data:
                parser.error(f"stream {args.name} needs --data with {fixed}.parquet")
            table = tables.load(spark, args.data, fixed)
            start(spark, source, table, args.state)
            result = read(spark, args.state, table) if args.name == "top_contracts" \
                else read(spark, args.state)
        _print(result)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
