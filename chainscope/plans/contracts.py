"""Contracts and gas: value and gas received by contracts, monthly gas price, outliers.

Contract membership is an inner match on the exact address text, and a contract listed twice
counts twice, as the report jobs count it. Transactions are first aggregated per recipient
(and month), then joined to one row per listed address carrying its number of listing rows
(`weight`), so repeated listings multiply sums without multiplying rows and the hottest
contract is one row per month by the time it meets the join; see
`chainscope.operators.matching`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window, functions as F

from chainscope.functions.amounts import exact_decimal, parse_wei, ratio, wei_to_ether
from chainscope.functions.text import is_present
from chainscope.functions.time import month_label, month_start
from chainscope.operators.lineage import cut_lineage
from chainscope.operators.matching import (
    attach_scalar, distinct_addresses, listing_weights, recipient_rollup,
)
from chainscope.operators.quantiles import exact_group_quantile
from chainscope.operators.ranking import top_k
from chainscope.plans.activity import DUCKDB_MONTH, DUCKDB_WEI


def _month():
    return month_start("block_timestamp").alias("month_start")


def _with_weights(rollup: DataFrame, listings: DataFrame) -> DataFrame:
    return rollup.join(listing_weights(listings), rollup["to_address"] == F.col("address"))


def top_contracts_by_value(txs: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The k contract listing rows whose address received the most valid wei.

    Values are summed per recipient before the join, so the join sees one row per recipient;
    a contract listed twice yields two candidate rows. Ties break by address.
    """
    return top_contracts(recipient_rollup(txs, F.sum(parse_wei("value")).alias("total_wei")), contracts, k)


def top_contracts(totals: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The k contract listing rows with the largest `total_wei` of their `to_address`; recipients
    without any valid value (NULL) take no part."""
    candidates = totals.where(F.col("total_wei").isNotNull()).join(contracts.select("address"), totals["to_address"] == F.col("address")) \
        .select("address", "total_wei")
    return top_k(candidates, [F.desc("total_wei"), F.asc("address")], k)


TOP_CONTRACTS_BY_VALUE_SQL = f"""
WITH t AS (SELECT to_address, sum({DUCKDB_WEI}) AS total_wei FROM ledger_txs
           WHERE {DUCKDB_WEI} IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_wei DESC, address) AS INTEGER) AS rank, address, total_wei
FROM t JOIN ledger_contracts c ON t.to_address = c.address
ORDER BY total_wei DESC, address LIMIT 10
"""


def contract_leaderboard_ether(txs: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The top contracts by value with totals in Ether (nearest double, never rounded to 0)."""
    return top_contracts_by_value(txs, contracts, k).withColumn("total_ether", wei_to_ether("total_wei"))


CONTRACT_LEADERBOARD_ETHER_SQL = f"""
SELECT rank, address, total_wei, CAST(CAST(total_wei AS VARCHAR) || 'e-18' AS DOUBLE) AS total_ether
FROM ({TOP_CONTRACTS_BY_VALUE_SQL})
"""


def monthly_contract_gas(txs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Gas over (transaction, contract listing) pairs per month; a double listing doubles it."""
    rollup = recipient_rollup(txs, F.sum("gas").alias("gas"), by_month=True)
    return _with_weights(rollup, contracts).groupBy("month_start") \
        .agg(F.sum(F.col("gas") * F.col("weight")).alias("total_gas")) \
        .select(month_label("month_start").alias("month"), "total_gas")


_PAIRS_SQL = """(SELECT t.*, w.weight FROM ledger_txs t JOIN
  (SELECT address, count(*) AS weight FROM ledger_contracts GROUP BY 1) w ON t.to_address = w.address)"""

MONTHLY_CONTRACT_GAS_SQL = f"""
SELECT {DUCKDB_MONTH} AS month, CAST(sum(gas * weight) AS BIGINT) AS total_gas FROM {_PAIRS_SQL} GROUP BY 1
"""


def avg_contract_gas(txs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Mean gas over all (transaction, contract listing) pairs; no row when there are none."""
    rollup = recipient_rollup(txs, F.count(F.lit(1)).alias("n"), F.sum("gas").alias("gas"))
    return _with_weights(rollup, contracts).agg(
        F.sum(F.col("gas") * F.col("weight")).alias("gas"), F.sum(F.col("n") * F.col("weight")).alias("pairs")) \
        .where(F.col("pairs") > 0).select(ratio("gas", "pairs").alias("avg_gas"))


AVG_CONTRACT_GAS_SQL = f"""
SELECT CAST(CAST(sum(gas * weight) AS VARCHAR) AS DOUBLE) / sum(weight) AS avg_gas
FROM {_PAIRS_SQL} HAVING sum(weight) > 0
"""


def busiest_recipients(txs: DataFrame, k: int = 10) -> DataFrame:
    """The k recipient texts (not NULL, not empty) with the most rows, ties by address.

    The k-row list is materialised once, so plans that use it several times (a size check,
    two broadcasts) do not aggregate the transactions again.
    """
    counts = txs.where(is_present("to_address")).groupBy(F.col("to_address").alias("address")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    return cut_lineage(top_k(counts, [F.desc("rows"), F.asc("address")], k).select("address"))


def watchlist_contract_gas(txs: DataFrame, contracts: DataFrame, watchlist: DataFrame | Sequence[str]) -> DataFrame:
    """Gas over pairs for each watch-listed address that is a contract with transactions.

    The watchlist is a list of addresses or a DataFrame with an `address` column, of any length: it filters
    both scans, and Spark broadcasts it only if it measures it to be small.
    """
    if not isinstance(watchlist, DataFrame):
        watchlist = contracts.sparkSession.createDataFrame([(a,) for a in watchlist], "address string")
    return _gas_of(txs, contracts, watchlist.select("address").distinct()).select("address", "total_gas")


def _gas_of(txs: DataFrame, contracts: DataFrame, addresses: DataFrame) -> DataFrame:
    """Gas and pair counts over contract pairs for chosen addresses."""
    watched = contracts.join(addresses, "address", "left_semi")
    sent = txs.join(addresses, txs["to_address"] == addresses["address"], "left_semi") \
        .groupBy("to_address").agg(F.count(F.lit(1)).alias("n"), F.sum("gas").alias("gas"))
    return _with_weights(sent, watched).groupBy("address").agg(
        F.sum(F.col("gas") * F.col("weight")).alias("total_gas"), F.sum(F.col("n") * F.col("weight")).alias("pairs"))


WATCHLIST_CONTRACT_GAS_SQL = f"""
WITH w AS (SELECT to_address AS address FROM ledger_txs WHERE to_address <> ''
           GROUP BY 1 ORDER BY count(*) DESC, address LIMIT 10)
SELECT to_address AS address, CAST(sum(gas * weight) AS BIGINT) AS total_gas
FROM {_PAIRS_SQL} p WHERE to_address IN (SELECT address FROM w) GROUP BY 1
"""


def top_contract_gas(txs: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """Total and per-pair mean gas for the distinct addresses of the top contracts by value."""
    top = top_contracts_by_value(txs, contracts, k).select("address").distinct()
    return _gas_of(txs, contracts, top).select("address", "total_gas", ratio("total_gas", "pairs").alias("mean_gas"))


TOP_CONTRACT_GAS_SQL = f"""
SELECT to_address AS address, CAST(sum(gas * weight) AS BIGINT) AS total_gas,
       CAST(sum(gas * weight) AS DOUBLE) / sum(weight) AS mean_gas
FROM {_PAIRS_SQL} p WHERE to_address IN (SELECT address FROM ({TOP_CONTRACTS_BY_VALUE_SQL})) GROUP BY 1
"""


def top_contract_gas_vs_average(txs: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """Each top contract's gas against the overall mean per pair, by total and by mean.

    One scan: the rollup per recipient is stored and serves the ranking, the mean and the totals.
    """
    rollup = cut_lineage(recipient_rollup(txs, F.count(F.lit(1)).alias("n"), F.sum("gas").alias("gas"),
                                          F.sum(parse_wei("value")).alias("total_wei")))
    pairs = _with_weights(rollup, contracts) \
        .select("address", (F.col("gas") * F.col("weight")).alias("total_gas"), (F.col("n") * F.col("weight")).alias("pairs"))
    average = pairs.agg(ratio(F.sum("total_gas"), F.sum("pairs")).alias("avg_gas"))
    top = top_contracts(rollup, contracts, k).select("address").distinct()
    return attach_scalar(pairs.join(F.broadcast(top), "address", "left_semi"), average) \
        .withColumn("mean_gas", ratio("total_gas", "pairs")).select(
            "address", "total_gas", "mean_gas", "avg_gas",
            (F.col("total_gas") > F.col("avg_gas")).alias("total_above"),
            (F.col("mean_gas") > F.col("avg_gas")).alias("mean_above"))


TOP_CONTRACT_GAS_VS_AVERAGE_SQL = f"""
SELECT g.address, g.total_gas, g.mean_gas, a.avg_gas, g.total_gas > a.avg_gas AS total_above,
       g.mean_gas > a.avg_gas AS mean_above
FROM ({TOP_CONTRACT_GAS_SQL}) g CROSS JOIN ({AVG_CONTRACT_GAS_SQL}) a
"""


def monthly_gas_price_sum(txs: DataFrame) -> DataFrame:
    """Exact sum of gas price per month over all rows (the gas report's 'gas price over time')."""
    return txs.groupBy(_month()).agg(F.sum(exact_decimal("gas_price")).alias("gas_price_sum")) \
        .select(month_label("month_start").alias("month"),
                F.col("gas_price_sum").cast("decimal(38,0)").alias("gas_price_sum"))


MONTHLY_GAS_PRICE_SUM_SQL = f"""
SELECT {DUCKDB_MONTH} AS month, CAST(sum(gas_price) AS DECIMAL(38,0)) AS gas_price_sum FROM ledger_txs GROUP BY 1
"""


def monthly_avg_gas_price(txs: DataFrame) -> DataFrame:
    """True mean gas price per row in each month: exact sum over the row count."""
    return txs.groupBy(_month()).agg(F.sum(exact_decimal("gas_price")).alias("s"), F.count(F.lit(1)).alias("n")) \
        .select(month_label("month_start").alias("month"), ratio("s", "n").alias("avg_gas_price"))


MONTHLY_AVG_GAS_PRICE_SQL = f"""
SELECT {DUCKDB_MONTH} AS month, CAST(CAST(sum(gas_price) AS VARCHAR) AS DOUBLE) / count(*) AS avg_gas_price
FROM ledger_txs GROUP BY 1
"""


def monthly_gas_summary(txs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per month: rows, exact gas price sum and mean, and gas over contract pairs.

    One scan: transactions are rolled up per (recipient, month), the rollup is left-joined to
    the one-row-per-address contract weights, and all measures aggregate together.
    """
    rollup = txs.groupBy("to_address", _month()).agg(
        F.count(F.lit(1)).alias("n"), F.sum("gas").alias("gas"),
        F.sum(exact_decimal("gas_price")).alias("gas_price"))
    weights = listing_weights(contracts)
    joined = rollup.join(weights, rollup["to_address"] == weights["address"], "left")
    w = F.coalesce(F.col("weight"), F.lit(0))
    m = joined.groupBy("month_start").agg(
        F.sum("n").alias("tx_count"),
        F.sum("gas_price").alias("gas_price_sum"),
        F.sum(F.col("n") * w).alias("contract_pairs"),
        F.sum(F.col("gas") * w).alias("contract_gas"))
    return m.select(
        month_label("month_start").alias("month"), "tx_count",
        F.col("gas_price_sum").cast("decimal(38,0)").alias("gas_price_sum"),
        ratio("gas_price_sum", "tx_count").alias("avg_gas_price"),
        F.col("contract_pairs").cast("bigint").alias("contract_pairs"),
        F.col("contract_gas").cast("bigint").alias("contract_gas"))


MONTHLY_GAS_SUMMARY_SQL = f"""
SELECT {DUCKDB_MONTH} AS month, count(*) AS tx_count, CAST(sum(gas_price) AS DECIMAL(38,0)) AS gas_price_sum,
       CAST(CAST(sum(gas_price) AS VARCHAR) AS DOUBLE) / count(*) AS avg_gas_price,
       CAST(coalesce(sum(w.weight), 0) AS BIGINT) AS contract_pairs,
       CAST(coalesce(sum(t.gas * w.weight), 0) AS BIGINT) AS contract_gas
FROM ledger_txs t LEFT JOIN (SELECT address, count(*) AS weight FROM ledger_contracts GROUP BY 1) w
  ON t.to_address = w.address
GROUP BY 1
"""


def contract_monthly_usage(txs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Calls, gas and exact value per distinct contract address and month.

    A handful of contracts take most rows; grouping by (address, month) combines map-side,
    so the hottest contract is one partial row per task and month before the shuffle.
    """
    rollup = recipient_rollup(txs, F.count(F.lit(1)).alias("tx_count"), F.sum("gas").alias("total_gas"),
                           F.coalesce(F.sum(parse_wei("value")), F.lit(0)).cast("decimal(38,0)").alias("total_wei"),
                           by_month=True)
    return rollup.join(distinct_addresses(contracts), rollup["to_address"] == F.col("address")) \
        .select("address", month_label("month_start").alias("month"), "tx_count", "total_gas", "total_wei")


CONTRACT_MONTHLY_USAGE_SQL = f"""
SELECT to_address AS address, {DUCKDB_MONTH} AS month, count(*) AS tx_count, CAST(sum(gas) AS BIGINT) AS total_gas,
       CAST(coalesce(sum({DUCKDB_WEI}), 0) AS DECIMAL(38,0)) AS total_wei
FROM ledger_txs WHERE to_address IN (SELECT address FROM ledger_contracts) GROUP BY 1, 2
"""


def contract_standard() -> Column:
    return (F.when(F.col("is_erc20"), F.lit("erc20"))
            .when(F.col("is_erc721"), F.lit("erc721"))
            .when(F.col("is_erc20").isNull() & F.col("is_erc721").isNull(), F.lit("unknown"))
            .otherwise(F.lit("other")))


def contract_value_by_standard(txs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Contracts, transactions and exact value received per token standard.

    Transactions are first reduced to one row per recipient among the contract addresses; the
    (standard, address) pairs then join that small table.
    """
    std = contracts.where(F.col("address").isNotNull()) \
        .select(contract_standard().alias("standard"), "address").distinct()
    per_address = recipient_rollup(txs, F.count(F.lit(1)).alias("n"), F.sum(parse_wei("value")).alias("wei")) \
        .withColumnRenamed("to_address", "address")
    return std.join(per_address, "address", "left").groupBy("standard").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tx_count"),
        F.coalesce(F.sum("wei"), F.lit(0)).cast("decimal(38,0)").alias("total_wei"))


CONTRACT_VALUE_BY_STANDARD_SQL = f"""
WITH std AS (SELECT DISTINCT CASE WHEN is_erc20 THEN 'erc20' WHEN is_erc721 THEN 'erc721'
                  WHEN is_erc20 IS NULL AND is_erc721 IS NULL THEN 'unknown' ELSE 'other' END AS standard,
                  address FROM ledger_contracts),
     per AS (SELECT to_address AS address, count(*) AS n, sum({DUCKDB_WEI}) AS wei FROM ledger_txs GROUP BY 1)
SELECT standard, count(*) AS contracts, CAST(coalesce(sum(n), 0) AS BIGINT) AS tx_count,
       CAST(coalesce(sum(wei), 0) AS DECIMAL(38,0)) AS total_wei
FROM std LEFT JOIN per USING (address) GROUP BY 1
"""


def gas_price_outliers(txs: DataFrame, factor: float = 20.0) -> DataFrame:
    """Rows whose gas price exceeds `factor` times the exact median gas price of their month.

    The median is exact (the ceil(n/2)-th smallest) and computed without gathering a month's
    rows in one task; see `exact_group_quantile`. One row per month joins back by broadcast.
    """
    with_month = txs.select("hash", "block_hash", "gas_price", _month())
    medians = exact_group_quantile(with_month, "month_start", "gas_price", 0.5, "month_median")
    return with_month.join(F.broadcast(medians), "month_start") \
        .where(F.col("gas_price") > F.col("month_median") * F.lit(factor)) \
        .select("hash", "block_hash", month_label("month_start").alias("month"), "gas_price",
                "month_median", ratio("gas_price", "month_median").alias("ratio"))


GAS_PRICE_OUTLIERS_SQL = f"""
WITH m AS (SELECT {DUCKDB_MONTH} AS month, gas_price, hash, block_hash,
                  row_number() OVER (PARTITION BY {DUCKDB_MONTH} ORDER BY gas_price) AS pos,
                  count(*) OVER (PARTITION BY {DUCKDB_MONTH}) AS n FROM ledger_txs),
     med AS (SELECT month, gas_price AS month_median FROM m WHERE pos = CAST(ceil(n / 2.0) AS BIGINT))
SELECT hash, block_hash, m.month, gas_price, month_median, CAST(gas_price AS DOUBLE) / month_median AS ratio
FROM m JOIN med USING (month) WHERE gas_price > 20 * month_median
"""



def monthly_top_contract(txs: DataFrame, contracts: DataFrame) -> DataFrame:
    """For each month, the contract address that received the most valid wei (ties by address)
    and its share of all value received by contracts that month (NULL when that is 0).

    The per-month winner is an aggregate (`min_by` over (-total, address)), which combines
    map-side, instead of a window that would hold every contract of a month in one task.
    """
    rollup = recipient_rollup(txs.where(parse_wei("value").isNotNull()),
                           F.sum(parse_wei("value")).alias("wei"), by_month=True)
    per_contract = rollup.join(distinct_addresses(contracts), rollup["to_address"] == F.col("address"))
    best = per_contract.groupBy("month_start").agg(
        F.min_by(F.struct("address", "wei"), F.struct((-F.col("wei")).alias("neg"), F.col("address"))).alias("top"),
        F.sum("wei").alias("month_wei"))
    return best.select(month_label("month_start").alias("month"), F.col("top.address").alias("address"),
                       F.col("top.wei").cast("decimal(38,0)").alias("total_wei"),
                       ratio("top.wei", "month_wei").alias("share"))


MONTHLY_TOP_CONTRACT_SQL = f"""
WITH p AS (SELECT {DUCKDB_MONTH} AS month, to_address AS address, sum({DUCKDB_WEI}) AS wei FROM ledger_txs
           WHERE {DUCKDB_WEI} IS NOT NULL AND to_address IN (SELECT address FROM ledger_contracts) GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY wei DESC, address) AS k,
                  sum(wei) OVER (PARTITION BY month) AS month_wei FROM p)
SELECT month, address, CAST(wei AS DECIMAL(38,0)) AS total_wei,
       CASE WHEN month_wei > 0 THEN CAST(CAST(wei AS VARCHAR) AS DOUBLE) / CAST(CAST(month_wei AS VARCHAR) AS DOUBLE) END
         AS share
FROM r WHERE k = 1
"""


def contract_listing_in_force(txs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Each transaction row to a listed contract with the flags of the contract's latest listing that is not
    later than the transaction; NULL if there was none yet.

    A contract's listings cut time into periods, the first of which has none in force. Every transaction
    lies in exactly one period of its recipient, so an ordinary join on the address finds it, without
    gathering the transactions of a busy contract.
    """
    flag = lambda name: F.max(name).alias(name)
    listed = contracts.where(F.col("address").isNotNull()).groupBy("address", F.col("block_timestamp").alias("listed_at")) \
        .agg(flag("is_erc20"), flag("is_erc721"))
    dated = listed.where(F.col("listed_at").isNotNull())
    none_yet = listed.select("address").distinct().select(
        "address", *[F.lit(None).cast(dated.schema[c].dataType).alias(c) for c in ("listed_at", "is_erc20", "is_erc721")])
    in_order = Window.partitionBy("address").orderBy(F.col("listed_at").asc_nulls_first())
    periods = dated.unionByName(none_yet).withColumn("until", F.lead("listed_at").over(in_order))
    sent = F.timestamp_seconds("block_timestamp")
    within = (F.col("listed_at").isNull() | (F.col("listed_at") <= sent)) & (F.col("until").isNull() | (F.col("until") > sent))
    return txs.select("hash", "block_hash", "to_address", "block_timestamp").join(periods, (F.col("to_address") == F.col("address")) & within) \
        .select("hash", "block_hash", "to_address", "listed_at", "is_erc20", "is_erc721")


CONTRACT_LISTING_IN_FORCE_SQL = """
WITH listed AS (SELECT address, block_timestamp AS listed_at, bool_or(is_erc20) AS is_erc20, bool_or(is_erc721) AS is_erc721
                FROM ledger_contracts WHERE block_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT t.hash, t.block_hash, t.to_address, l.listed_at, l.is_erc20, l.is_erc721
FROM (SELECT *, to_timestamp(block_timestamp) AS sent FROM ledger_txs WHERE to_address IN (SELECT address FROM ledger_contracts)) t
ASOF LEFT JOIN listed l ON l.address = t.to_address AND l.listed_at <= t.sent
"""


def contracts_used_together(txs: DataFrame, contracts: DataFrame, least_percent: int = 1) -> DataFrame:
    """Sets of contracts that at least `least_percent` of all contract users use, with their lift: how much
    more often they are used together than if senders chose each by itself.

    Only contracts with that many users can be in such a set, so a sender's others are left out before its
    contracts are gathered; there are few of them, however many contracts a sender uses.
    """
    uses = cut_lineage(txs.where(is_present("to_address")).select("from_address", F.col("to_address").alias("address")).distinct()
                       .join(distinct_addresses(contracts), "address", "left_semi"))
    n = uses.select("from_address").distinct().count()
    least = max(1, -(-n * least_percent // 100))
    users = cut_lineage(uses.groupBy("address").agg(F.count(F.lit(1)).alias("users")).where(F.col("users") >= least))
    baskets = cut_lineage(uses.join(users, "address").groupBy("from_address").agg(F.collect_list("address").alias("items")))
    rows = baskets.count()
    if not rows:
        return txs.sparkSession.createDataFrame([], "contracts string, set_size int, senders bigint, lift double")
    # The share lies between two whole numbers of senders, so rounding cannot change the result.
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / rows, minConfidence=1.0).fit(baskets).freqItemsets \
        .where(F.size("items") > 1).select(F.array_sort("items").alias("items"), F.col("freq").alias("senders"))
    shares = found.select("items", "senders", F.explode("items").alias("address")).join(users, "address") \
        .groupBy("items", "senders").agg(F.sum(F.log(F.col("users") / n)).alias("log_share"))
    return shares.select(F.array_join("items", ",").alias("contracts"), F.size("items").alias("set_size"), "senders",
                         (F.col("senders") / n / F.exp("log_share")).alias("lift"))
