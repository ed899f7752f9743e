"""Blocks and miners: bytes mined per miner, rankings, monthly shares and block sizes.

Miner texts are compared exactly (case-sensitive). Every block row counts, repeated rows
included, except where an analysis says each block number counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from chainscope.functions.amounts import bytes_to_gigabytes, ratio
from chainscope.functions.time import month_label, month_start
from chainscope.operators.ranking import rank_all, top_k

DUCKDB_BLOCK_MONTH = "strftime(make_timestamp(timestamp * 1000000), '%m/%Y')"


def miner_totals(blocks: DataFrame) -> DataFrame:
    """Bytes and block rows per miner text; combines map-side, so a large pool is cheap."""
    return blocks.groupBy("miner").agg(F.sum("size").alias("total_bytes"),
                                       F.count(F.lit(1)).alias("block_count"))


def top_miners_by_size(blocks: DataFrame, k: int = 10) -> DataFrame:
    """The k miners with the most total block bytes, ties by miner text."""
    return top_k(miner_totals(blocks).drop("block_count"), [F.desc("total_bytes"), F.asc("miner")], k)


TOP_MINERS_BY_SIZE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_bytes DESC, miner) AS INTEGER) AS rank, miner, total_bytes
FROM (SELECT miner, CAST(sum(size) AS BIGINT) AS total_bytes FROM ledger_blocks GROUP BY 1)
ORDER BY total_bytes DESC, miner LIMIT 10
"""


def miner_leaderboard_gb(blocks: DataFrame, k: int = 10) -> DataFrame:
    """The top miners with their totals in gigabytes (10^9 bytes)."""
    return top_miners_by_size(blocks, k).withColumn("total_gb", bytes_to_gigabytes("total_bytes"))


MINER_LEADERBOARD_GB_SQL = f"""
SELECT rank, miner, total_bytes, total_bytes / 1e9 AS total_gb FROM ({TOP_MINERS_BY_SIZE_SQL})
"""


def miner_ranking_full(blocks: DataFrame) -> DataFrame:
    """Every miner ranked by total bytes (ties by miner), with its block count.

    The rank is numbered distributedly (`rank_all`), so the number of miners is not bounded by
    what one task can sort.
    """
    ranked = rank_all(miner_totals(blocks), [F.desc("total_bytes"), F.asc("miner")])
    return ranked.select("rank", "miner", "total_bytes", "block_count")


MINER_RANKING_FULL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_bytes DESC, miner) AS INTEGER) AS rank, miner, total_bytes, block_count
FROM (SELECT miner, CAST(sum(size) AS BIGINT) AS total_bytes, count(*) AS block_count FROM ledger_blocks GROUP BY 1)
"""


def miner_share_by_month(blocks: DataFrame) -> DataFrame:
    """Each miner's blocks, bytes and share of the month's bytes; shares add up to 1.

    The month totals are a second aggregate (one row per month) joined back by broadcast, so
    no task ever holds all miners of a month.
    """
    m = blocks.groupBy(month_start("timestamp").alias("month_start"), "miner").agg(
        F.count(F.lit(1)).alias("blocks"), F.sum("size").alias("bytes"))
    totals = m.groupBy("month_start").agg(F.sum("bytes").alias("month_bytes"))
    return m.join(F.broadcast(totals), "month_start").select(
        month_label("month_start").alias("month"), "miner", "blocks", "bytes",
        ratio("bytes", "month_bytes").alias("share"))


MINER_SHARE_BY_MONTH_SQL = f"""
SELECT month, miner, blocks, bytes, CAST(bytes AS DOUBLE) / sum(bytes) OVER (PARTITION BY month) AS share
FROM (SELECT {DUCKDB_BLOCK_MONTH} AS month, miner, count(*) AS blocks, CAST(sum(size) AS BIGINT) AS bytes
      FROM ledger_blocks GROUP BY 1, 2)
"""


def distinct_blocks(blocks: DataFrame, *columns: str) -> DataFrame:
    """One row per block number (rows equal in number are identical copies)."""
    cols = ["number", *[c for c in columns if c != "number"]]
    return blocks.select(*cols).dropDuplicates(["number"])


def block_size_by_month(blocks: DataFrame) -> DataFrame:
    """Blocks, bytes, mean size and empty blocks per month, each block number once."""
    b = distinct_blocks(blocks, "timestamp", "size", "transaction_count")
    m = b.groupBy(month_start("timestamp").alias("month_start")).agg(
        F.count(F.lit(1)).alias("blocks"), F.sum("size").alias("total_bytes"),
        F.count_if(F.col("transaction_count") == 0).alias("empty_blocks"))
    return m.select(month_label("month_start").alias("month"), "blocks", "total_bytes",
                    ratio("total_bytes", "blocks").alias("avg_size"), "empty_blocks")


BLOCK_SIZE_BY_MONTH_SQL = f"""
SELECT {DUCKDB_BLOCK_MONTH} AS month, count(*) AS blocks, CAST(sum(size) AS BIGINT) AS total_bytes,
       CAST(sum(size) AS DOUBLE) / count(*) AS avg_size, count(*) FILTER (WHERE transaction_count = 0) AS empty_blocks
FROM (SELECT DISTINCT number, timestamp, size, transaction_count FROM ledger_blocks) GROUP BY 1
"""


def block_gas_utilization_by_month(blocks: DataFrame) -> DataFrame:
    """Gas used against gas allowed by the blocks of each month, each block number once."""
    b = distinct_blocks(blocks, "timestamp", "gas_used", "gas_limit")
    m = b.groupBy(month_start("timestamp").alias("month_start")).agg(
        F.count(F.lit(1)).alias("blocks"), F.sum("gas_used").alias("gas_used"), F.sum("gas_limit").alias("gas_limit"))
    return m.select(month_label("month_start").alias("month"), "blocks", "gas_used", "gas_limit",
                    ratio("gas_used", "gas_limit").alias("utilization"))


BLOCK_GAS_UTILIZATION_BY_MONTH_SQL = f"""
SELECT {DUCKDB_BLOCK_MONTH} AS month, count(*) AS blocks, CAST(sum(gas_used) AS BIGINT) AS gas_used,
       CAST(sum(gas_limit) AS BIGINT) AS gas_limit, CAST(sum(gas_used) AS DOUBLE) / sum(gas_limit) AS utilization
FROM (SELECT DISTINCT ON (number) * FROM ledger_blocks) GROUP BY 1
"""
