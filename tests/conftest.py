from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from chainscope import schemas

DATA_ROOT = os.environ["TEST_DATA_DIR"]
# Tables with NULLs, repeated rows and repeated keys; sf0.01 carries the same kinds of rows
# where that copy is not present.
ODD_DIR = os.path.join(DATA_ROOT, "odd") if os.path.isdir(os.path.join(DATA_ROOT, "odd")) \
    else os.path.join(DATA_ROOT, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("chainscope-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.ansi.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chainscope-tests-"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="chainscope-test-")


def tx_row(to_address, value, gas, gas_price, ts, **kw):
    """A transactions row; columns the analyses do not read get placeholder values."""
    row = {"hash": "0x" + "1" * 64, "nonce": 0, "block_hash": "0xb1", "block_number": 1,
           "transaction_index": 0, "from_address": "0xf0", "to_address": to_address,
           "value": value, "gas": gas, "gas_price": gas_price, "input": "0x", "block_timestamp": ts}
    row.update(kw)
    return tuple(row[f] for f in schemas.TRANSACTIONS.fieldNames())


def block_row(sha3, bloom, troot, sroot, rroot, miner, size, **kw):
    row = {"number": 1, "hash": "0xb1", "parent_hash": "0xb0", "nonce": "0x" + "0" * 16,
           "sha3_uncles": sha3, "logs_bloom": bloom, "transactions_root": troot, "state_root": sroot,
           "receipts_root": rroot, "miner": miner, "difficulty": 1, "total_difficulty": Decimal(1),
           "size": size, "extra_data": "0x", "gas_limit": 1, "gas_used": 1, "timestamp": 1514764800,
           "transaction_count": 1}
    row.update(kw)
    return tuple(row[f] for f in schemas.BLOCKS.fieldNames())


@pytest.fixture(scope="session")
def golden(spark):
    """The hand-computed fixture: totals beyond 64 bits, a month and year boundary, an empty
    recipient, addresses differing only in case, repeated contracts and scam listings, a tie,
    and hex fields that are empty or lack a prefix."""
    txs = spark.createDataFrame([
        tx_row("0xaa", "10000000000000000001", 100, 10, 1512086400),
        tx_row("0xbb", "5", 80, 20, 1514764799),
        tx_row("0xaa", "10000000000000000002", 300, 30, 1514764800),
        tx_row("0xcc", "100", 21, 40, 1514764801),
        tx_row("", "7", 500, 50, 1514764802),
        tx_row("0xAA", "1", 900, 80, 1514764803),
        tx_row("0xdd", "30", 21, 60, 1517443200),
        tx_row("0xcc", "10", 21, 70, 1517443201),
    ], schemas.TRANSACTIONS)
    blocks = spark.createDataFrame([
        block_row("0xab", "0x0000", "0xabc", "0xa", "0xabcde", "0x01", 500, number=1),
        block_row("0xcd", "0xffff", "0x", "", "0x12", "0x02", 700, number=2),
        block_row("abcd", "0x00", "0", "0xbbb", "0x", "0x01", 200, number=3),
    ], schemas.BLOCKS)
    contracts = spark.createDataFrame(
        [(a, None, None, None, None) for a in ["0xaa", "0xbb", "0xbb", "0xee"]], schemas.CONTRACTS)
    scams = spark.createDataFrame(
        [(i, "n", None, "ETH", "Phishing", None, a, None, "Active")
         for i, a in [(1, "0xcc"), (1, "0xcc"), (2, "0xcc"), (2, "0xdd"), (3, "0xff")]],
        schemas.SCAM_LISTINGS)
    return {"txs": txs, "blocks": blocks, "contracts": contracts, "scams": scams}
