"""The clean transactions table that later analyses start from, stored by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from chainscope.functions.amounts import parse_wei
from chainscope.functions.time import month_label, month_start
from chainscope.operators.matching import distinct_addresses
from chainscope.plans.accounts import fee, with_miner
from chainscope.plans.activity import DUCKDB_MONTH, DUCKDB_WEI
from chainscope.plans.quality import CANONICAL_TRANSACTIONS_SQL, canonical_transactions

#: The folder of the table within its root, and the column it is partitioned by.
TABLE, PARTITION = "transactions_by_month", "month_start"


def enrich_transactions(txs: DataFrame, blocks: DataFrame, contracts: DataFrame, scams: DataFrame) -> DataFrame:
    """Each transaction once, typed, with its fee, its miner and whether it went to a contract or a listed
    scam. Repeated blocks or listings neither repeat nor drop a transaction."""
    def listed(name: str, listings: DataFrame) -> tuple[DataFrame, Column]:
        return distinct_addresses(listings).select(F.col("address").alias(name)), F.col(name).isNotNull()

    contract, to_contract = listed("_contract", contracts)
    scam, to_scam = listed("_scam", scams)
    rows = with_miner(canonical_transactions(txs, blocks).select(
        "hash", "block_hash", "block_number", month_start("block_timestamp").alias(PARTITION), "from_address", "to_address",
        parse_wei("value").alias("wei"), fee().alias("fee_wei")), blocks)
    return rows.join(contract, F.col("to_address") == F.col("_contract"), "left").join(scam, F.col("to_address") == F.col("_scam"), "left") \
        .select("hash", "block_hash", PARTITION, "from_address", "to_address", "wei", "fee_wei", "miner",
                to_contract.alias("to_contract"), to_scam.alias("to_scam"))


def write_enriched_transactions(enriched: DataFrame, root: str) -> None:
    """Write the table under `root`, a folder per month. A rerun replaces the whole table, also months
    that no longer have transactions. A month is dealt to many tasks, so a busy one has many files."""
    enriched.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(PARTITION).parquet(f"{root}/{TABLE}")


def read_enriched_transactions(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """The table, or one `month` of it (`MM/yyyy`), for which only that month's folder is read."""
    rows = spark.read.parquet(f"{root}/{TABLE}")
    if month is not None:
        rows = rows.where(F.col(PARTITION) == F.to_date(F.lit(month), "MM/yyyy"))
    return rows.select("hash", "block_hash", month_label(PARTITION).alias("month"), "from_address", "to_address", "wei",
                       "fee_wei", "miner", "to_contract", "to_scam")


ENRICHED_TRANSACTIONS_SQL = f"""
SELECT t.hash, t.block_hash, {DUCKDB_MONTH} AS month, from_address, to_address, {DUCKDB_WEI} AS wei,
       CAST(CAST(gas AS DECIMAL(38,0)) * CAST(gas_price AS DECIMAL(18,0)) AS DECIMAL(38,0)) AS fee_wei, b.miner,
       coalesce(to_address IN (SELECT address FROM ledger_contracts), false) AS to_contract,
       coalesce(to_address IN (SELECT address FROM scam_listings WHERE address IS NOT NULL), false) AS to_scam
FROM ({CANONICAL_TRANSACTIONS_SQL}) t
LEFT JOIN (SELECT DISTINCT number, hash, miner FROM ledger_blocks) b ON b.number = t.block_number AND b.hash = t.block_hash
"""
