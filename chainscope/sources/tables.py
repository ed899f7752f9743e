"""Readers for the four ledger tables stored as Parquet, with their export schemas.

Each reader takes the folder holding `<table>.parquet` (any Hadoop URI). The schema is given,
never inferred, so a column that drifts in type fails at read time instead of mid-job. Column
pruning and filter pushdown reach the scan because the analyses only select what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainscope import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_txs")


def read_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_blocks")


def read_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_contracts")


def read_scam_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scam_listings")
