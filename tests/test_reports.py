"""What the report run writes: one JSON document per result with the published shapes."""

from __future__ import annotations

import datetime
import json
import os
import re
import shutil

from chainscope import schemas
from chainscope.__main__ import main
from chainscope.functions.text import export_line
from chainscope.plans import reports
from chainscope.sources import export_text, tables
from tests.conftest import DATA_ROOT

SMALL = os.path.join(DATA_ROOT, "sf0.001")


def _doc(spark, path):
    return json.loads("".join(r.value for r in spark.read.text(path).collect()))


def test_run_folder_documents(spark, scratch):
    run_time = datetime.datetime(2019, 2, 1, 12, 30, 5)
    t = (tables.read_transactions(spark, SMALL), tables.read_blocks(spark, SMALL),
         tables.read_contracts(spark, SMALL), tables.read_scam_listings(spark, SMALL))
    listing = {r.result_name: r.row_count for r in reports.run_all_reports(spark, *t, scratch, run_time).collect()}
    assert set(listing) == set(reports.RESULT_NAMES)
    assert os.listdir(scratch) == ["01-02-2019_12-30-05"]
    folder = os.path.join(scratch, "01-02-2019_12-30-05")

    monthly = _doc(spark, f"{folder}/monthly_transactions")
    assert all(re.fullmatch(r"\d\d/\d{4}", m) and isinstance(n, int) for m, n in monthly)
    averages = _doc(spark, f"{folder}/average_transactions")
    assert all(isinstance(v, str) and re.fullmatch(r"\d+\.\d\d", v) for _, v in averages)
    assert [m for m, _ in averages] == [m for m, _ in monthly]

    top = _doc(spark, f"{folder}/top_10_popular_services")
    assert len(top) == listing["top_10_popular_services"] and all(isinstance(w, int) for _, w in top)
    assert [w for _, w in top] == sorted((w for _, w in top), reverse=True)

    average_gas = _doc(spark, f"{folder}/average_gas_used")
    assert len(average_gas) <= 1 and all(label == "gas_used" for label, _ in average_gas)
    for field in ("sha3_uncles", "logs_bloom", "transactions_root", "state_root", "receipts_root"):
        rows = _doc(spark, f"{folder}/{field}")
        assert all(name == field and isinstance(bits, int) for name, bits in rows) and len(rows) <= 1


def _documents(spark, folder):
    return {name: _doc(spark, f"{folder}/{name}") for name in reports.RESULT_NAMES}


def test_text_exports_give_the_same_reports_and_tables(spark, scratch):
    for name, file in export_text.EXPORT_FILES.items():
        schema = schemas.TABLES[name]
        lines = tables.read_table(spark, SMALL, name).select(export_line(schema).alias("line"))
        header = spark.createDataFrame([(schemas.header_line(schema),)] * 2, "line string")
        lines.union(header).write.text(f"{scratch}/text/{file}")
    at = ["--run-time", "2019-02-01T12:30:05"]
    assert main(["reports", "--data", SMALL, "--root", f"{scratch}/a", *at]) == 0
    assert main(["reports", "--text", f"{scratch}/text", "--root", f"{scratch}/b", *at]) == 0
    expected = _documents(spark, f"{scratch}/a/01-02-2019_12-30-05")
    assert _documents(spark, f"{scratch}/b/01-02-2019_12-30-05") == expected

    assert main(["convert", "--text", f"{scratch}/text", "--output", f"{scratch}/tables"]) == 0
    for name in export_text.EXPORT_FILES:
        assert tables.read_table(spark, f"{scratch}/tables", name).count() == tables.read_table(spark, SMALL, name).count()
    watched = [a for a, _ in expected["popular_gas_used"]][:1]
    assert main(["run", "watchlist_contract_gas", "--data", f"{scratch}/tables", "--watchlist", ",".join(watched + ["0xnone"]),
                 "--output", f"{scratch}/gas"]) == 0
    assert [list(r) for r in spark.read.parquet(f"{scratch}/gas").collect()] == expected["popular_gas_used"][:1]


def test_a_resumed_run_keeps_finished_results_and_replaces_half_written_ones(spark, golden, scratch):
    run_time = datetime.datetime(2019, 2, 1, 12, 30, 5)
    t = [golden[name] for name in ("txs", "blocks", "contracts", "scams")]
    reports.run_all_reports(spark, *t, f"{scratch}/whole", run_time)
    shutil.copytree(f"{scratch}/whole", f"{scratch}/stopped")
    stopped = f"{scratch}/stopped/01-02-2019_12-30-05"
    expected = _documents(spark, stopped)
    # The half-written result is made up: the start of a document without the mark of a finished write.
    os.rename(f"{stopped}/scam_time", f"{scratch}/aside")
    os.mkdir(f"{stopped}/scam_time")
    with open(f"{stopped}/scam_time/part-00000.txt", "w", encoding="utf-8") as file:
        file.write('[["01/2018",12345')
    files = lambda: {name: sorted(os.listdir(f"{stopped}/{name}")) for name in reports.RESULT_NAMES if name != "scam_time"}
    before = files()
    reports.run_all_reports(spark, *t, f"{scratch}/stopped", run_time, resume=True)
    assert files() == before and _documents(spark, stopped) == expected
