import os

import pytest

from ledgerlens.plans.jobs import JOBS, run_job
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["top_contracts", "top_miners", "top_scams", "monthly_avg_gas_price",
                                  "daily_value", "read_transactions", "scam_registry_csv",
                                  "contract_features", "offline_last_activity",
                                  "wash_trade_suspects"])
def test_job_writes_its_outputs(spark, tmp_out, name):
    out = os.path.join(tmp_out, name)
    table = run_job(spark, name, data_dir("sf0.01"), out)
    assert os.path.isdir(os.path.join(out, "table"))
    assert table.count() >= 0
    assert len(os.listdir(out)) == 1 + len(JOBS[name][1])


def test_ranking_and_report_lines(spark, tmp_out):
    run_job(spark, "top_contracts", data_dir("sf0.01"), os.path.join(tmp_out, "c"))
    lines = [r["value"] for r in spark.read.text(os.path.join(tmp_out, "c", "report")).collect()]
    assert len(lines) == 10 and all(line.split("\t")[1].startswith('"0x') for line in lines)
    run_job(spark, "top_miners", data_dir("sf0.01"), os.path.join(tmp_out, "m"))
    lines = sorted(r["value"] for r in spark.read.text(os.path.join(tmp_out, "m", "report")).collect())
    assert lines[0].startswith("1. 0x")


def test_command_line_lists_jobs(capsys):
    from ledgerlens.__main__ import main

    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    jobs = [line for line in lines if not line.startswith("stream ")]
    assert "top_contracts" in jobs and jobs == sorted(jobs)
    assert "stream received_totals" in lines


def test_command_line_brings_a_stream_up_to_date(tmp_out):
    import shutil
    import subprocess
    import sys

    source = os.path.join(tmp_out, "incoming")
    os.makedirs(source)
    shutil.copy(os.path.join(data_dir("sf0.001"), "eth_blocks.parquet"), source)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    cmd = [sys.executable, "-m", "ledgerlens", "stream", "miner_totals", "--source", source,
           "--state", os.path.join(tmp_out, "state"), "--master", "local[2]"]
    env = dict(os.environ, PYTHONPATH=repo)
    done = subprocess.run(cmd, capture_output=True, text=True, timeout=600, env=env, cwd=tmp_out)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "total_size" in done.stdout
