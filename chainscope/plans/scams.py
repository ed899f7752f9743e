"""Scam analyses: value paid to listed scam addresses, by address, id, month, category, sender.

The scam report joins the listings twice and never removes repeats: an address with r
listing rows counts its received value r times, and an id holding m of those rows is credited
m x r times. `scam_value_by_address`, `top_scams_by_value` and `monthly_scam_value` keep that
arithmetic; the `_dedup` analyses count each transaction once.

Transactions are aggregated per recipient (and month) before they meet the listings, filtered
map-side first when the listed addresses are few enough to broadcast, and every sum is formed
before any fan-out to ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from chainscope.functions.amounts import parse_wei
from chainscope.functions.time import epoch_to_month, month_label, month_start
from chainscope.operators.matching import distinct_addresses, listing_weights, recipient_rollup, restrict_to_listed
from chainscope.operators.ranking import top_k
from chainscope.plans.activity import DUCKDB_MONTH, DUCKDB_WEI


def _month():
    return month_start("block_timestamp").alias("month_start")


def _zero_wei():
    return F.lit(0).cast("decimal(38,0)")


def _valid(txs: DataFrame) -> DataFrame:
    return txs.where(parse_wei("value").isNotNull())


def _paid(rollup: DataFrame, keyed: DataFrame) -> DataFrame:
    """A recipient rollup joined to one row per listed address."""
    return rollup.join(keyed, rollup["to_address"] == keyed["address"])


def scam_value_by_address(txs: DataFrame, scams: DataFrame) -> DataFrame:
    """Valid wei received by each listed address, times its number of listing rows."""
    rollup = recipient_rollup(restrict_to_listed(_valid(txs), scams), F.sum(parse_wei("value")).alias("wei"))
    return _paid(rollup, listing_weights(scams)).select(
        "address", (F.col("wei") * F.col("weight")).cast("decimal(38,0)").alias("total_wei"))


_LISTED_PAIRS_SQL = """(SELECT t.*, s.scam_id FROM ledger_txs t JOIN scam_listings s ON t.to_address = s.address)"""

SCAM_VALUE_BY_ADDRESS_SQL = f"""
SELECT to_address AS address, sum({DUCKDB_WEI}) AS total_wei FROM {_LISTED_PAIRS_SQL}
WHERE {DUCKDB_WEI} IS NOT NULL GROUP BY 1
"""


def top_scams_by_value(txs: DataFrame, scams: DataFrame, k: int = 10) -> DataFrame:
    """Scam ids ranked by the sum of their listing rows' address totals (listings joined twice)."""
    by_address = scam_value_by_address(txs, scams)
    id_weights = scams.where(F.col("address").isNotNull()).groupBy("scam_id", "address") \
        .agg(F.count(F.lit(1)).alias("m"))
    credited = by_address.join(id_weights, "address").groupBy("scam_id") \
        .agg(F.sum(F.col("total_wei") * F.col("m")).alias("total_wei"))
    return top_k(credited, [F.desc("total_wei"), F.asc("scam_id")], k)


TOP_SCAMS_BY_VALUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_wei DESC, scam_id) AS INTEGER) AS rank, scam_id, total_wei
FROM (SELECT s.scam_id, sum(a.total_wei) AS total_wei FROM ({SCAM_VALUE_BY_ADDRESS_SQL}) a
      JOIN scam_listings s USING (address) GROUP BY 1)
ORDER BY total_wei DESC, scam_id LIMIT 10
"""


def monthly_scam_value(txs: DataFrame, scams: DataFrame) -> DataFrame:
    """Valid wei paid to listed addresses per month, once per listing row."""
    rollup = recipient_rollup(restrict_to_listed(_valid(txs), scams), F.sum(parse_wei("value")).alias("wei"), by_month=True)
    return _paid(rollup, listing_weights(scams)).groupBy("month_start") \
        .agg(F.sum(F.col("wei") * F.col("weight")).alias("total_wei")) \
        .select(month_label("month_start").alias("month"), "total_wei")


MONTHLY_SCAM_VALUE_SQL = f"""
SELECT {DUCKDB_MONTH} AS month, sum({DUCKDB_WEI}) AS total_wei FROM {_LISTED_PAIRS_SQL}
WHERE {DUCKDB_WEI} IS NOT NULL GROUP BY 1
"""


def monthly_scam_value_dedup(txs: DataFrame, scams: DataFrame) -> DataFrame:
    """Valid wei paid to listed addresses per month, each transaction row once."""
    rollup = recipient_rollup(restrict_to_listed(_valid(txs), scams), F.sum(parse_wei("value")).alias("wei"), by_month=True)
    return _paid(rollup, distinct_addresses(scams)).groupBy("month_start") \
        .agg(F.sum("wei").alias("total_wei")) \
        .select(month_label("month_start").alias("month"), "total_wei")


MONTHLY_SCAM_VALUE_DEDUP_SQL = f"""
SELECT {DUCKDB_MONTH} AS month, sum({DUCKDB_WEI}) AS total_wei FROM ledger_txs
WHERE to_address IN (SELECT address FROM scam_listings) AND {DUCKDB_WEI} IS NOT NULL GROUP BY 1
"""


def top_scams_dedup(txs: DataFrame, scams: DataFrame, k: int = 10) -> DataFrame:
    """Scam ids ranked by valid wei paid to their distinct addresses, each row once per id."""
    rollup = recipient_rollup(restrict_to_listed(_valid(txs), scams), F.sum(parse_wei("value")).alias("wei"))
    per_address = _paid(rollup, distinct_addresses(scams)).select("address", "wei")
    ids = scams.where(F.col("address").isNotNull()).select("scam_id", "address").distinct()
    totals = ids.join(per_address, "address").groupBy("scam_id").agg(F.sum("wei").alias("total_wei"))
    return top_k(totals, [F.desc("total_wei"), F.asc("scam_id")], k)


TOP_SCAMS_DEDUP_SQL = f"""
WITH ids AS (SELECT DISTINCT scam_id, address FROM scam_listings)
SELECT CAST(row_number() OVER (ORDER BY total_wei DESC, scam_id) AS INTEGER) AS rank, scam_id, total_wei
FROM (SELECT ids.scam_id, sum({DUCKDB_WEI}) AS total_wei FROM ledger_txs t JOIN ids ON t.to_address = ids.address
      WHERE {DUCKDB_WEI} IS NOT NULL GROUP BY 1)
ORDER BY total_wei DESC, scam_id LIMIT 10
"""


def join_tx_to_scams(txs: DataFrame, scams: DataFrame) -> DataFrame:
    """Every (transaction row, listing row) pair with the recipient equal to the listed address.

    The pairs are the output, so raw rows must meet: when the listed addresses are few enough
    (counted first) the transactions are filtered map-side and the listings broadcast;
    otherwise it is a sort-merge join whose hot partitions AQE splits.
    """
    listings = scams.where(F.col("address").isNotNull()).select("address", "scam_id")
    sent = restrict_to_listed(txs, scams)
    return sent.join(listings, sent["to_address"] == listings["address"]).select(
        "hash", "block_hash", "address", epoch_to_month("block_timestamp").alias("month"),
        parse_wei("value").alias("wei"), "scam_id")


JOIN_TX_TO_SCAMS_SQL = f"""
SELECT hash, block_hash, to_address AS address, {DUCKDB_MONTH} AS month, {DUCKDB_WEI} AS wei, scam_id
FROM {_LISTED_PAIRS_SQL}
"""


def scam_address_activity_window(txs: DataFrame, scams: DataFrame) -> DataFrame:
    """For each listed address that was paid: first and last payment time, payments, value, ids."""
    rollup = recipient_rollup(restrict_to_listed(txs, scams), F.min("block_timestamp").alias("first_ts"),
                           F.max("block_timestamp").alias("last_ts"), F.count(F.lit(1)).alias("payments"),
                           F.coalesce(F.sum(parse_wei("value")), _zero_wei()).cast("decimal(38,0)").alias("total_wei"))
    paid = _paid(rollup, distinct_addresses(scams)).drop("to_address")
    ids = scams.where(F.col("address").isNotNull()).groupBy("address") \
        .agg(F.count_distinct("scam_id").alias("scam_ids"))
    return paid.join(ids, "address")


SCAM_ADDRESS_ACTIVITY_WINDOW_SQL = f"""
SELECT p.*, i.scam_ids FROM
 (SELECT to_address AS address, min(block_timestamp) AS first_ts, max(block_timestamp) AS last_ts, count(*) AS payments,
         CAST(coalesce(sum({DUCKDB_WEI}), 0) AS DECIMAL(38,0)) AS total_wei
  FROM ledger_txs WHERE to_address IN (SELECT address FROM scam_listings) GROUP BY 1) p
 JOIN (SELECT address, count(DISTINCT scam_id) AS scam_ids FROM scam_listings GROUP BY 1) i USING (address)
"""


def _paid_per_address(txs: DataFrame, scams: DataFrame) -> DataFrame:
    rollup = recipient_rollup(restrict_to_listed(txs, scams), F.count(F.lit(1)).alias("n"), F.sum(parse_wei("value")).alias("wei"))
    return _paid(rollup, distinct_addresses(scams)).drop("to_address")


def scam_value_by_category(txs: DataFrame, scams: DataFrame) -> DataFrame:
    """Per listed category: ids, payments (each row once per category) and exact value."""
    per_address = _paid_per_address(txs, scams)
    pairs = scams.where(F.col("address").isNotNull()).select("category", "address").distinct()
    paid = pairs.join(per_address, "address").groupBy("category").agg(
        F.sum("n").alias("payments"), F.sum("wei").alias("wei"))
    ids = scams.groupBy("category").agg(F.count_distinct("scam_id").alias("scam_ids"))
    return ids.join(paid, "category", "left").select(
        "category", "scam_ids", F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("wei", _zero_wei()).cast("decimal(38,0)").alias("total_wei"))


SCAM_VALUE_BY_CATEGORY_SQL = f"""
WITH per AS (SELECT to_address AS address, count(*) AS n, sum({DUCKDB_WEI}) AS wei FROM ledger_txs
             WHERE to_address IN (SELECT address FROM scam_listings) GROUP BY 1),
     paid AS (SELECT category, sum(n) AS payments, sum(wei) AS wei
              FROM (SELECT DISTINCT category, address FROM scam_listings) JOIN per USING (address) GROUP BY 1)
SELECT i.category, i.scam_ids, CAST(coalesce(paid.payments, 0) AS BIGINT) AS payments,
       CAST(coalesce(paid.wei, 0) AS DECIMAL(38,0)) AS total_wei
FROM (SELECT category, count(DISTINCT scam_id) AS scam_ids FROM scam_listings GROUP BY 1) i LEFT JOIN paid USING (category)
"""


def scam_victims(txs: DataFrame, scams: DataFrame) -> DataFrame:
    """Senders who paid listed addresses: payments, exact value and distinct scam ids paid."""
    sent = restrict_to_listed(txs.where(F.col("to_address").isNotNull()), scams)
    by_pair = sent.groupBy("from_address", "to_address").agg(
        F.count(F.lit(1)).alias("n"), F.sum(parse_wei("value")).alias("wei"))
    pairs = _paid(by_pair, distinct_addresses(scams)).drop("to_address")
    ids = scams.where(F.col("address").isNotNull()).select("address", "scam_id").distinct()
    scam_counts = pairs.select("from_address", "address").join(ids, "address") \
        .groupBy("from_address").agg(F.count_distinct("scam_id").alias("scams"))
    totals = pairs.groupBy("from_address").agg(
        F.sum("n").alias("payments"), F.coalesce(F.sum("wei"), _zero_wei()).cast("decimal(38,0)").alias("total_wei"))
    return totals.join(scam_counts, "from_address").select(
        F.col("from_address").alias("address"), "payments", "total_wei", "scams")


SCAM_VICTIMS_SQL = f"""
WITH p AS (SELECT from_address, to_address, {DUCKDB_WEI} AS wei FROM ledger_txs
           WHERE to_address IN (SELECT address FROM scam_listings))
SELECT t.from_address AS address, t.payments, t.total_wei, s.scams FROM
 (SELECT from_address, count(*) AS payments, CAST(coalesce(sum(wei), 0) AS DECIMAL(38,0)) AS total_wei FROM p GROUP BY 1) t
 JOIN (SELECT from_address, count(DISTINCT scam_id) AS scams FROM (SELECT DISTINCT from_address, to_address FROM p) q
       JOIN scam_listings l ON q.to_address = l.address GROUP BY 1) s USING (from_address)
"""
