"""The steps the report jobs are built from, each available on its own over the tables.

Each function is one relational step (a join, a grouped sum, a sort, a conversion) applied as
the report jobs apply it, so a user can inspect or reuse an intermediate result directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from chainscope.functions.amounts import bytes_to_gigabytes, parse_wei, ratio, wei_to_ether
from chainscope.functions.text import is_present
from chainscope.functions.time import epoch_to_month, month_label, month_start
from chainscope.operators.matching import recipient_rollup, restrict_to_listed
from chainscope.operators.ranking import top_k as ranked_top_k
from chainscope.plans.activity import DUCKDB_MONTH, DUCKDB_WEI
from chainscope.plans.contracts import busiest_recipients
from chainscope.plans.miners import miner_totals
from chainscope.plans.scams import scam_value_by_address


def count_by_key(txs: DataFrame) -> DataFrame:
    """Rows per recipient text (NULL and empty recipients included as their own keys)."""
    return txs.groupBy("to_address").agg(F.count(F.lit(1)).alias("n"))


COUNT_BY_KEY_SQL = "SELECT to_address, count(*) AS n FROM ledger_txs GROUP BY 1"


def exact_sum_by_key(txs: DataFrame) -> DataFrame:
    """Exact valid wei per recipient text; recipients with only invalid values absent."""
    return txs.where(parse_wei("value").isNotNull()).groupBy("to_address") \
        .agg(F.sum(parse_wei("value")).alias("total_wei"))


EXACT_SUM_BY_KEY_SQL = f"""
SELECT to_address, sum({DUCKDB_WEI}) AS total_wei FROM ledger_txs WHERE {DUCKDB_WEI} IS NOT NULL GROUP BY 1
"""


def global_count(txs: DataFrame) -> DataFrame:
    """One row: the number of transaction rows."""
    return txs.agg(F.count(F.lit(1)).alias("n"))


GLOBAL_COUNT_SQL = "SELECT count(*) AS n FROM ledger_txs"


def labelled_global_sum(txs: DataFrame) -> DataFrame:
    """The whole table's gas under the label 'gas_used'; no row for an empty table."""
    return txs.agg(F.sum("gas").alias("total")).where(F.col("total").isNotNull()) \
        .select(F.lit("gas_used").alias("label"), "total")


LABELLED_GLOBAL_SUM_SQL = "SELECT 'gas_used' AS label, CAST(sum(gas) AS BIGINT) AS total FROM ledger_txs HAVING count(*) > 0"


def sum_over_global_count(txs: DataFrame) -> DataFrame:
    """Per month, the exact valid wei divided by the row count of the whole table."""
    m = txs.groupBy(month_start("block_timestamp").alias("month_start")).agg(
        F.sum(parse_wei("value")).alias("s"), F.count(F.lit(1)).alias("n"))
    return m.select(month_label("month_start").alias("month"),
                    ratio(F.coalesce("s", F.lit(0)), F.sum("n").over(Window.partitionBy())).alias("ratio"))


def global_mean(txs: DataFrame) -> DataFrame:
    """One row: the mean gas over all transaction rows; no row for an empty table."""
    return txs.agg(F.sum("gas").alias("s"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 0) \
        .select(ratio("s", "n").alias("mean_gas"))


GLOBAL_MEAN_SQL = "SELECT CAST(sum(gas) AS DOUBLE) / count(*) AS mean_gas FROM ledger_txs HAVING count(*) > 0"


def reaggregate_by_parent(txs: DataFrame, scams: DataFrame) -> DataFrame:
    """Every scam id with the sum of its listing rows' address totals (no ranking)."""
    by_address = scam_value_by_address(txs, scams)
    ids = scams.where(F.col("address").isNotNull()).groupBy("scam_id", "address").agg(F.count(F.lit(1)).alias("m"))
    return by_address.join(ids, "address").groupBy("scam_id") \
        .agg(F.sum(F.col("total_wei") * F.col("m")).cast("decimal(38,0)").alias("total_wei"))


def join_totals_to_contracts(txs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per-recipient valid wei totals joined to every contract listing row of the address."""
    totals = recipient_rollup(txs.where(parse_wei("value").isNotNull()), F.sum(parse_wei("value")).alias("total_wei"))
    return totals.join(contracts.select("address"), totals["to_address"] == F.col("address")) \
        .select("address", "total_wei")


JOIN_TOTALS_TO_CONTRACTS_SQL = f"""
SELECT c.address, t.total_wei FROM (SELECT to_address, sum({DUCKDB_WEI}) AS total_wei FROM ledger_txs
  WHERE {DUCKDB_WEI} IS NOT NULL GROUP BY 1) t JOIN ledger_contracts c ON t.to_address = c.address
"""


def _pairs(txs: DataFrame, listings: DataFrame) -> DataFrame:
    listed = listings.where(F.col("address").isNotNull()).select("address")
    return txs.join(listed, txs["to_address"] == listed["address"]).select(
        "address", epoch_to_month("block_timestamp").alias("month"), "gas")


def join_tx_to_contracts(txs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Every (transaction row, contract listing row) pair: address, month and gas."""
    return _pairs(txs, contracts)


_TX_MONTH = "strftime(make_timestamp(t.block_timestamp * 1000000), '%m/%Y')"

JOIN_TX_TO_CONTRACTS_SQL = f"""
SELECT c.address, {_TX_MONTH} AS month, t.gas FROM ledger_txs t JOIN ledger_contracts c ON t.to_address = c.address
"""


def join_tx_to_watchlist(txs: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """Transaction pairs with the contract listings of the k busiest recipients."""
    return _pairs(txs, filter_in_list(txs, contracts, k))


_WATCH_SQL = """(SELECT to_address AS address FROM ledger_txs WHERE to_address <> ''
                 GROUP BY 1 ORDER BY count(*) DESC, address LIMIT 10)"""

JOIN_TX_TO_WATCHLIST_SQL = f"""
SELECT c.address, {_TX_MONTH} AS month, t.gas FROM ledger_txs t JOIN ledger_contracts c ON t.to_address = c.address
WHERE c.address IN (SELECT address FROM {_WATCH_SQL})
"""


def filter_in_list(txs: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The contract listing rows whose address is among the k busiest recipients."""
    return contracts.join(F.broadcast(busiest_recipients(txs, k)), "address", "left_semi")


FILTER_IN_LIST_SQL = f"""
SELECT address, is_erc20, is_erc721, block_number, timezone('UTC', block_timestamp) AS block_timestamp
FROM ledger_contracts WHERE address IN (SELECT address FROM {_WATCH_SQL})
"""


def join_totals_back_to_scams(txs: DataFrame, scams: DataFrame) -> DataFrame:
    """Each listed address total (already times its listings) with every listing row's id."""
    by_address = scam_value_by_address(txs, scams)
    listed = scams.where(F.col("address").isNotNull()).select("address", "scam_id")
    return by_address.join(listed, "address").select("address", "total_wei", "scam_id")


def project_rekey(txs: DataFrame, scams: DataFrame) -> DataFrame:
    """Scam payments re-keyed by scam id, with the payment as a nested (address, month, wei)."""
    sent = restrict_to_listed(txs.where(parse_wei("value").isNotNull()), scams)
    listed = scams.where(F.col("address").isNotNull()).select("address", "scam_id")
    pairs = sent.join(listed, sent["to_address"] == listed["address"])
    return pairs.select("scam_id", F.struct("address", epoch_to_month("block_timestamp").alias("month"),
                                            parse_wei("value").alias("wei")).alias("payment"))


def project_literal(contracts: DataFrame) -> DataFrame:
    """Each contract listing row keyed by address with the join marker 1."""
    return contracts.select("address", F.lit(1).alias("marker"))


PROJECT_LITERAL_SQL = "SELECT address, 1 AS marker FROM ledger_contracts"


def top_k(txs: DataFrame, k: int = 10) -> DataFrame:
    """The k recipient texts with the most valid wei, ranked (ties by address)."""
    totals = exact_sum_by_key(txs).where(is_present("to_address")).withColumnRenamed("to_address", "address")
    return ranked_top_k(totals, [F.desc("total_wei"), F.asc("address")], k)


TOP_K_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_wei DESC, address) AS INTEGER) AS rank, address, total_wei
FROM (SELECT to_address AS address, sum({DUCKDB_WEI}) AS total_wei FROM ledger_txs
      WHERE {DUCKDB_WEI} IS NOT NULL AND to_address <> '' GROUP BY 1)
ORDER BY total_wei DESC, address LIMIT 10
"""


def sort_descending(blocks: DataFrame) -> DataFrame:
    """Every miner's total bytes, sorted descending (ties by miner) with a range-partitioned sort."""
    return miner_totals(blocks).select("miner", "total_bytes").orderBy(F.desc("total_bytes"), F.asc("miner"))


SORT_DESCENDING_SQL = "SELECT miner, CAST(sum(size) AS BIGINT) AS total_bytes FROM ledger_blocks GROUP BY 1 ORDER BY 2 DESC, 1"


def limit_rows(blocks: DataFrame, n: int = 10) -> DataFrame:
    """The first n rows of the descending miner totals."""
    return sort_descending(blocks).limit(n)


LIMIT_ROWS_SQL = SORT_DESCENDING_SQL + " LIMIT 10"


def true_divide(blocks: DataFrame) -> DataFrame:
    """Each miner's mean block size: exact total bytes over block rows, as a double."""
    return miner_totals(blocks).select("miner", ratio("total_bytes", "block_count").alias("mean_size"))


TRUE_DIVIDE_SQL = "SELECT miner, CAST(sum(size) AS DOUBLE) / count(*) AS mean_size FROM ledger_blocks GROUP BY 1"


def wei_to_ether_by_month(txs: DataFrame) -> DataFrame:
    """Each month's exact valid wei and the same in Ether (nearest double)."""
    m = txs.where(parse_wei("value").isNotNull()).groupBy(month_start("block_timestamp").alias("month_start")) \
        .agg(F.sum(parse_wei("value")).alias("total_wei"))
    return m.select(month_label("month_start").alias("month"), "total_wei", wei_to_ether("total_wei").alias("total_ether"))


WEI_TO_ETHER_SQL = f"""
SELECT month, total_wei, CAST(CAST(total_wei AS VARCHAR) || 'e-18' AS DOUBLE) AS total_ether
FROM (SELECT {DUCKDB_MONTH} AS month, sum({DUCKDB_WEI}) AS total_wei FROM ledger_txs
      WHERE {DUCKDB_WEI} IS NOT NULL GROUP BY 1)
"""


def bytes_to_gigabytes_by_miner(blocks: DataFrame) -> DataFrame:
    """Every miner's total bytes and the same in gigabytes (10^9 bytes)."""
    return miner_totals(blocks).select("miner", "total_bytes", bytes_to_gigabytes("total_bytes").alias("total_gb"))


BYTES_TO_GIGABYTES_SQL = """
SELECT miner, CAST(sum(size) AS BIGINT) AS total_bytes, sum(size) / 1e9 AS total_gb FROM ledger_blocks GROUP BY 1
"""

SUM_OVER_GLOBAL_COUNT_SQL = f"""
SELECT month, CAST(CAST(coalesce(s, 0) AS VARCHAR) AS DOUBLE) / (SELECT count(*) FROM ledger_txs) AS ratio
FROM (SELECT {DUCKDB_MONTH} AS month, sum({DUCKDB_WEI}) AS s FROM ledger_txs GROUP BY 1)
"""

REAGGREGATE_BY_PARENT_SQL = f"""
SELECT s.scam_id, CAST(sum(a.total_wei) AS DECIMAL(38,0)) AS total_wei
FROM (SELECT to_address AS address, sum({DUCKDB_WEI}) AS total_wei FROM ledger_txs t JOIN scam_listings l
      ON t.to_address = l.address WHERE {DUCKDB_WEI} IS NOT NULL GROUP BY 1) a
JOIN scam_listings s USING (address) GROUP BY 1
"""

JOIN_TOTALS_BACK_TO_SCAMS_SQL = f"""
SELECT a.address, a.total_wei, s.scam_id
FROM (SELECT to_address AS address, sum({DUCKDB_WEI}) AS total_wei FROM ledger_txs t JOIN scam_listings l
      ON t.to_address = l.address WHERE {DUCKDB_WEI} IS NOT NULL GROUP BY 1) a
JOIN scam_listings s USING (address)
"""

