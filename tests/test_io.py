"""Sources and sinks: exact round trips through export text, JSON documents and run folders."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

from pyspark.sql import types as T

from chainscope import schemas
from chainscope.functions.text import export_line
from chainscope.sinks.json_result import read_json_result, write_json_result
from chainscope.sinks.run_folder import NamedResult, write_run_folder
from chainscope.sources import export_text, files, tables
from tests.conftest import DATA_ROOT

SMALL = os.path.join(DATA_ROOT, "sf0.001")
TX_HEADER = schemas.header_line(schemas.TRANSACTIONS)


def _write_lines(spark, lines, path):
    spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.text(path)


def test_transactions_ingest_round_trip_and_quarantine(spark, scratch):
    txs = tables.read_transactions(spark, SMALL)
    rendered = [r.line for r in txs.select(export_line(schemas.TRANSACTIONS).alias("line")).collect()]
    # Made-up damaged lines for the test: a bad integer, a short line, a non-integer value.
    good = "0x" + "a" * 64 + ",1,0xb,5,0,0xf,0xt, +7 ,21000,100,0x,1514764800,extra,fields"
    bad = ["0x1,notanumber,0xb,5,0,0xf,0xt,1,21000,100,0x,1514764800", "0x1,1,0xb", "0x1,1,0xb,5,0,0xf,0xt,1.5,1,1,0x,1"]
    _write_lines(spark, [TX_HEADER] + rendered[:400] + [TX_HEADER] + rendered[400:] + [good] + bad, f"{scratch}/in")
    typed, quarantine = export_text.ingest_transactions(export_text.read_export_lines(spark, f"{scratch}/in"),
                                                        f"{scratch}/out")
    valid_source = txs.where("trim(value) rlike '^[+]?0*[0-9]{1,38}$'").count()
    invalid_source = txs.count() - valid_source
    assert sorted(r.reason for r in quarantine.collect()) == sorted(["fields", "nonce"] + ["value"] * (1 + invalid_source))
    extra = typed.where("hash = '0x" + "a" * 64 + "'").first()
    assert extra.value == Decimal(7) and extra.block_timestamp == 1514764800
    assert typed.count() == valid_source + 1


def test_project_by_position_and_header_drop(spark, scratch):
    lines = ["a,b,c,d,e,f,0xto,5,21000,7,x,99", "a,b,c,d,e,f,,,,,,", TX_HEADER, "short"]
    _write_lines(spark, lines, f"{scratch}/in")
    read = export_text.drop_header_lines(export_text.read_export_lines(spark, f"{scratch}/in"), TX_HEADER)
    got = [tuple(r) for r in export_text.project_by_position(read, export_text.ANALYSIS_POSITIONS).collect()]
    assert sorted(got, key=repr) == sorted([("0xto", "5", "21000", "7", "99"), ("", "", "", "", ""),
                                            (None, None, None, None, None)], key=repr)


def test_contracts_ingest_keeps_nulls_and_times(spark, scratch):
    contracts = tables.read_contracts(spark, SMALL)
    rendered = [r.line for r in contracts.select(export_line(schemas.CONTRACTS).alias("line")).collect()]
    header = schemas.header_line(schemas.CONTRACTS)
    _write_lines(spark, [header] + rendered + [header, "0xabc,maybe,,,"], f"{scratch}/in")
    typed, quarantine = export_text.ingest_contracts(export_text.read_export_lines(spark, f"{scratch}/in"),
                                                     f"{scratch}/out")
    assert [r.reason for r in quarantine.collect()] == ["is_erc20"]
    assert sorted(map(tuple, typed.collect()), key=repr) == sorted(map(tuple, contracts.collect()), key=repr)


def test_file_size_without_reading(spark, scratch):
    _write_lines(spark, ["abc", "de", ""], f"{scratch}/t")
    on_disk = sum(os.path.getsize(os.path.join(f"{scratch}/t", n)) for n in os.listdir(f"{scratch}/t")
                  if not n.startswith((".", "_")))
    assert files.source_file_size(spark, f"{scratch}/t").first().file_bytes == on_disk == 8


def test_json_document_keeps_every_digit(spark, scratch):
    big = Decimal("12345678901234567890123456789012345678")
    df = spark.createDataFrame([(2, "0xb", Decimal(5)), (1, "0xa", big)], "rank int, address string, total_wei decimal(38,0)")
    write_json_result(df, f"{scratch}/doc", "rank", ["address", "total_wei"])
    text = "".join(r.value for r in spark.read.text(f"{scratch}/doc").collect())
    assert text == f'[["0xa",{big}],["0xb",5]]'
    back = read_json_result(spark, f"{scratch}/doc", T.StructType([
        T.StructField("address", T.StringType()), T.StructField("total_wei", T.DecimalType(38, 0))]))
    assert [tuple(r) for r in back.orderBy("position").collect()] == [(1, "0xa", big), (2, "0xb", Decimal(5))]


def test_run_folder_replaces_on_rerun(spark, scratch):
    run_time = datetime.datetime(2019, 1, 31, 23, 59, 58)
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    listing = write_run_folder(spark, scratch, run_time, {"r": NamedResult(first, "k", ["v"])})
    assert [tuple(r) for r in listing.collect()] == [("31-01-2019_23-59-58/r", 2)]
    again = write_run_folder(spark, scratch, run_time, {"r": NamedResult(first.limit(1), "k", ["v"])})
    assert [tuple(r) for r in again.collect()] == [("31-01-2019_23-59-58/r", 1)]
    assert ":" not in os.listdir(scratch)[0]


def test_quotes_mean_nothing(spark, scratch):
    _write_lines(spark, ['a,b,c,d,e,"p,q",0xto,5,21000,7,x,99'], f"{scratch}/in")
    got = export_text.project_by_position(export_text.read_export_lines(spark, f"{scratch}/in"),
                                          export_text.ANALYSIS_POSITIONS).first()
    assert tuple(got) == ('q"', "0xto", "5", "21000", "x")


def test_blocks_and_contracts_ingest_edges(spark, scratch):
    big = "123456789012345678901234567890"
    # Made-up export lines: one good block with a difficulty beyond 64 bits, one short line,
    # one with a bad size; one contract with a malformed time.
    block_fields = ["7", "0xh", "0xp", "0xn", "0xs", "0xl", "0xt", "", "0xr", "0xm", "1", big, "500", "",
                    "10", "5", "1514764800", "0"]
    short = ",".join(block_fields[:10])
    bad_size = ",".join(block_fields[:12] + ["5x"] + block_fields[13:])
    _write_lines(spark, [schemas.header_line(schemas.BLOCKS), ",".join(block_fields), short, bad_size],
                 f"{scratch}/blocks")
    typed, quarantine = export_text.ingest_blocks(export_text.read_export_lines(spark, f"{scratch}/blocks"),
                                                  f"{scratch}/blocks_out")
    row = typed.first()
    assert typed.count() == 1 and str(row.total_difficulty) == big and row.state_root == "" and row.extra_data == ""
    assert sorted(r.reason for r in quarantine.collect()) == ["fields", "size"]

    _write_lines(spark, ["0xc1,true,,12,2018-01-31 23:59:59", "0xc2,false,true,,2018-13-01 00:00:00"],
                 f"{scratch}/contracts")
    typed, quarantine = export_text.ingest_contracts(export_text.read_export_lines(spark, f"{scratch}/contracts"),
                                                     f"{scratch}/contracts_out")
    good = typed.first()
    assert (good.address, good.is_erc20, good.is_erc721, good.block_number) == ("0xc1", True, None, 12)
    assert good.block_timestamp.strftime("%Y-%m-%d %H:%M:%S") == "2018-01-31 23:59:59"
    assert [r.reason for r in quarantine.collect()] == ["block_timestamp"]


def test_text_with_nothing_but_headers_or_bad_lines(spark, scratch):
    for name, lines in (("headers", [TX_HEADER, TX_HEADER]), ("bad", [TX_HEADER, "too,short"])):
        _write_lines(spark, lines, f"{scratch}/{name}")
        text = export_text.read_export_lines(spark, f"{scratch}/{name}")
        typed, quarantine = export_text.ingest_transactions(text, f"{scratch}/{name}-out")
        assert typed.count() == 0 and quarantine.count() == len(lines) - (2 if name == "headers" else 1)


def test_a_value_that_does_not_parse_keeps_its_row(spark):
    # A made-up line whose value is in scientific notation.
    line = "0x" + "a" * 64 + ",1,0xb,5,0,0xf,0xt,1e18,21000,100,0x,1514764800"
    got = export_text.read_transaction_fields(spark.createDataFrame([(TX_HEADER,), (line,)], "line string")).collect()
    assert [(r["to_address"], r["value"], r["gas"]) for r in got] == [("0xt", None, 21000)]
