"""Export schemas of the four ledger tables, in the exporter's column order.

The text export lists these columns in this order, comma-separated, with a header line of the
column names. Readers use the schemas explicitly; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

WEI = T.DecimalType(38, 0)

TRANSACTIONS = T.StructType([
    T.StructField("hash", T.StringType()),
    T.StructField("nonce", T.LongType()),
    T.StructField("block_hash", T.StringType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("transaction_index", T.LongType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("gas", T.LongType()),
    T.StructField("gas_price", T.LongType()),
    T.StructField("input", T.StringType()),
    T.StructField("block_timestamp", T.LongType()),
])

BLOCKS = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("hash", T.StringType()),
    T.StructField("parent_hash", T.StringType()),
    T.StructField("nonce", T.StringType()),
    T.StructField("sha3_uncles", T.StringType()),
    T.StructField("logs_bloom", T.StringType()),
    T.StructField("transactions_root", T.StringType()),
    T.StructField("state_root", T.StringType()),
    T.StructField("receipts_root", T.StringType()),
    T.StructField("miner", T.StringType()),
    T.StructField("difficulty", T.LongType()),
    T.StructField("total_difficulty", WEI),
    T.StructField("size", T.LongType()),
    T.StructField("extra_data", T.StringType()),
    T.StructField("gas_limit", T.LongType()),
    T.StructField("gas_used", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("transaction_count", T.LongType()),
])

CONTRACTS = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("is_erc20", T.BooleanType()),
    T.StructField("is_erc721", T.BooleanType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("block_timestamp", T.TimestampType()),
])

SCAM_LISTINGS = T.StructType([
    T.StructField("scam_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("coin", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("reporter", T.StringType()),
    T.StructField("status", T.StringType()),
])

# Typed transactions after text ingest: amounts become exact integers.
TYPED_TRANSACTIONS = T.StructType([
    f if f.name not in ("value", "gas_price") else T.StructField(f.name, WEI)
    for f in TRANSACTIONS.fields
])

TABLES = {
    "ledger_txs": TRANSACTIONS,
    "ledger_blocks": BLOCKS,
    "ledger_contracts": CONTRACTS,
    "scam_listings": SCAM_LISTINGS,
}

# The five hex fields of a block whose payload size the storage analyses measure.
HEX_FIELDS = ("sha3_uncles", "logs_bloom", "transactions_root", "state_root", "receipts_root")


def header_line(schema: T.StructType) -> str:
    """The export's header line: the column names joined by commas."""
    return ",".join(schema.fieldNames())
