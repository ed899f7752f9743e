"""The command line lists the analyses and writes a chosen one."""

from __future__ import annotations

import os

from chainscope.__main__ import available_jobs, main
from tests.conftest import DATA_ROOT

SMALL = os.path.join(DATA_ROOT, "sf0.001")


def test_list_and_run(spark, scratch, capsys):
    assert main(["list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert "top_contracts_by_value" in listed and "run_all_reports" in listed
    assert set(listed) == set(available_jobs())
    assert main(["run", "top_miners_by_size", "--data", SMALL, "--output", f"{scratch}/top"]) == 0
    written = spark.read.parquet(f"{scratch}/top")
    assert written.columns == ["rank", "miner", "total_bytes"] and written.count() == 10


def test_ingest_command(spark, scratch):
    # Made-up export text: a header, one good line and one line whose scam id is not a number.
    header = "scam_id,name,url,coin,category,subcategory,address,reporter,status"
    lines = [header, "7,n,,ETH,Phishing,,0xabc,,Active", "x7,n,,ETH,Phishing,,0xabc,,Active"]
    spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.text(f"{scratch}/text")
    assert main(["ingest", "scams", "--text", f"{scratch}/text", "--output", f"{scratch}/typed"]) == 0
    typed = spark.read.parquet(f"{scratch}/typed/ingest_outcome=typed")
    assert typed.count() == 1 and typed.first().scam_id == 7
