"""Monthly activity of the ledger: counts, value, senders, gas price, and their peaks.

Every monthly series groups by the first day of the month (a date, cheap to hash) and formats
the `MM/yyyy` label after aggregating, on one row per month. Aggregates combine map-side, so a
month holding a large share of all rows is still one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from chainscope.functions.amounts import exact_decimal, parse_wei, ratio, wei_text_is_valid, wei_to_ether
from chainscope.functions.text import format_two_decimals, is_present
from chainscope.functions import time as timefn
from chainscope.functions.time import month_label, month_start
from chainscope.operators.ranking import top_k
from chainscope.operators.sketches import heavy_hitters

# DuckDB spellings of the month label and the exact wei amount, for the reference SQL below.
DUCKDB_MONTH = "strftime(make_timestamp(block_timestamp * 1000000), '%m/%Y')"
DUCKDB_WEI = ("CASE WHEN regexp_full_match(trim(value), '\\+?0*[0-9]{1,38}') "
              "THEN CAST(ltrim(trim(value), '+') AS DECIMAL(38,0)) END")


def _month(txs: DataFrame, zone: str = "UTC"):
    return month_start("block_timestamp", zone).alias("month_start")


def monthly_tx_count(txs: DataFrame) -> DataFrame:
    """Transactions per calendar month (UTC); every row counts, months without rows absent."""
    return txs.groupBy(_month(txs)).agg(F.count(F.lit(1)).alias("tx_count")) \
        .select(month_label("month_start").alias("month"), "tx_count")


MONTHLY_TX_COUNT_SQL = f"""
SELECT {DUCKDB_MONTH} AS month, count(*) AS tx_count FROM ledger_txs GROUP BY 1
"""


def monthly_totals(txs: DataFrame) -> DataFrame:
    """One row per month: rows, rows with a valid value, exact valid wei, exact gas price sum."""
    return txs.groupBy(_month(txs)).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.count(parse_wei("value")).alias("valid_count"),
        F.sum(parse_wei("value")).alias("wei_sum"),
        F.sum(exact_decimal("gas_price")).alias("gas_price_sum"),
    )


def monthly_value_over_total_count(txs: DataFrame) -> DataFrame:
    """Each month's exact valid wei over the row count of the whole table, as a double.

    The ratios add up to the overall mean; this is the report's monthly 'average'. The
    whole-table count is the sum of the monthly counts (a window over one row per month).
    """
    m = txs.groupBy(_month(txs)).agg(F.sum(parse_wei("value")).alias("wei_sum"),
                                     F.count(F.lit(1)).alias("n"))
    return m.select(
        month_label("month_start").alias("month"),
        ratio(F.coalesce("wei_sum", F.lit(0)), F.sum("n").over(Window.partitionBy())).alias("value_ratio"))


MONTHLY_VALUE_OVER_TOTAL_COUNT_SQL = f"""
SELECT month, CAST(CAST(coalesce(s, 0) AS VARCHAR) AS DOUBLE) / (SELECT count(*) FROM ledger_txs) AS value_ratio
FROM (SELECT {DUCKDB_MONTH} AS month, sum({DUCKDB_WEI}) AS s FROM ledger_txs GROUP BY 1)
"""


def format_value_ratios(ratios: DataFrame) -> DataFrame:
    """The monthly value ratios with their two-decimal text, as the time-analysis report writes them."""
    return ratios.select("month", "value_ratio", format_two_decimals("value_ratio").alias("text"))


def monthly_avg_value(txs: DataFrame) -> DataFrame:
    """True mean wei per transaction with a valid value, per month with at least one."""
    m = txs.groupBy(_month(txs)).agg(F.sum(parse_wei("value")).alias("wei_sum"),
                                     F.count(parse_wei("value")).alias("valid_count"))
    return m.where(F.col("valid_count") > 0).select(
        month_label("month_start").alias("month"), ratio("wei_sum", "valid_count").alias("avg_wei"))


MONTHLY_AVG_VALUE_SQL = f"""
SELECT month, CAST(CAST(s AS VARCHAR) AS DOUBLE) / c AS avg_wei
FROM (SELECT {DUCKDB_MONTH} AS month, sum({DUCKDB_WEI}) AS s, count({DUCKDB_WEI}) AS c
      FROM ledger_txs GROUP BY 1) WHERE c > 0
"""


def monthly_activity_summary(txs: DataFrame) -> DataFrame:
    """One table of monthly activity: rows, valid rows, exact and mean value, Ether, senders."""
    m = txs.groupBy(_month(txs)).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.count(parse_wei("value")).alias("valid_count"),
        F.coalesce(F.sum(parse_wei("value")), F.lit(0).cast("decimal(38,0)")).alias("total_wei"),
        F.count_distinct("from_address").alias("senders"),
    )
    return m.select(
        month_label("month_start").alias("month"), "tx_count", "valid_count",
        F.col("total_wei").cast("decimal(38,0)").alias("total_wei"),
        F.when(F.col("valid_count") > 0, ratio("total_wei", "valid_count")).alias("avg_wei"),
        wei_to_ether("total_wei").alias("total_ether"),
        "senders")


MONTHLY_ACTIVITY_SUMMARY_SQL = f"""
SELECT month, tx_count, valid_count, total_wei,
       CASE WHEN valid_count > 0 THEN CAST(CAST(total_wei AS VARCHAR) AS DOUBLE) / valid_count END AS avg_wei,
       CAST(CAST(total_wei AS VARCHAR) || 'e-18' AS DOUBLE) AS total_ether, senders
FROM (SELECT {DUCKDB_MONTH} AS month, count(*) AS tx_count, count({DUCKDB_WEI}) AS valid_count,
             CAST(coalesce(sum({DUCKDB_WEI}), 0) AS DECIMAL(38,0)) AS total_wei,
             count(DISTINCT from_address) AS senders
      FROM ledger_txs GROUP BY 1)
"""


def monthly_distinct_senders(txs: DataFrame) -> DataFrame:
    """Exact number of distinct sender texts per month (case-sensitive)."""
    return txs.groupBy(_month(txs)).agg(F.count_distinct("from_address").alias("senders")) \
        .select(month_label("month_start").alias("month"), "senders")


MONTHLY_DISTINCT_SENDERS_SQL = f"""
SELECT {DUCKDB_MONTH} AS month, count(DISTINCT from_address) AS senders FROM ledger_txs GROUP BY 1
"""


def approx_monthly_distinct_senders(txs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct senders per month from HyperLogLog++ sketches: fixed memory per month, merged
    map-side, so a month of any size costs one small sketch per task."""
    return txs.groupBy(_month(txs)).agg(
        F.approx_count_distinct("from_address", rsd).cast("double").alias("senders_est")) \
        .select(month_label("month_start").alias("month"), "senders_est")


def approx_monthly_gas_price_quantiles(txs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of gas price per month from mergeable quantile sketches
    (rank error about 1/accuracy of the month's rows)."""
    q = F.percentile_approx("gas_price", [0.5, 0.9], accuracy)
    return txs.groupBy(_month(txs)).agg(q.alias("q")).select(
        month_label("month_start").alias("month"),
        F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"))


def contract_creations_per_month(txs: DataFrame) -> DataFrame:
    """Rows with a NULL or empty recipient (contract creations) per month."""
    return txs.where(~is_present("to_address")).groupBy(_month(txs)) \
        .agg(F.count(F.lit(1)).alias("creations")) \
        .select(month_label("month_start").alias("month"), "creations")


CONTRACT_CREATIONS_PER_MONTH_SQL = f"""
SELECT {DUCKDB_MONTH} AS month, count(*) AS creations FROM ledger_txs
WHERE to_address IS NULL OR to_address = '' GROUP BY 1
"""


def chronological_series(txs: DataFrame) -> DataFrame:
    """Monthly counts in calendar order with the month's first day (the activity chart)."""
    return txs.groupBy(_month(txs)).agg(F.count(F.lit(1)).alias("tx_count")) \
        .select(month_label("month_start").alias("month"), "tx_count", "month_start") \
        .orderBy("month_start")


CHRONOLOGICAL_SERIES_SQL = f"""
SELECT {DUCKDB_MONTH} AS month, count(*) AS tx_count,
       CAST(date_trunc('month', make_timestamp(block_timestamp * 1000000)) AS DATE) AS month_start
FROM ledger_txs GROUP BY 1, 3 ORDER BY 3
"""


def peak_month(txs: DataFrame) -> DataFrame:
    """Month with the largest value of each monthly series (earliest month wins a tie).

    One scan yields the three series: transaction count, value ratio and gas price sum.
    """
    m = monthly_totals(txs)
    total = F.sum("tx_count").over(Window.partitionBy())
    series = m.select(
        "month_start",
        F.col("tx_count").cast("double").alias("tx_count"),
        ratio(F.coalesce("wei_sum", F.lit(0)), total).alias("value_ratio"),
        F.col("gas_price_sum").cast("double").alias("gas_price_sum"),
    ).unpivot("month_start", ["tx_count", "value_ratio", "gas_price_sum"], "series", "metric_value")
    best = Window.partitionBy("series").orderBy(F.desc("metric_value"), "month_start")
    return series.withColumn("_r", F.row_number().over(best)).where("_r = 1").select(
        "series", month_label("month_start").alias("month"), "metric_value")


def parse_exact_integer(txs: DataFrame) -> DataFrame:
    """Each row's value text with its exact wei amount and whether it is a valid integer."""
    return txs.select("hash", "block_hash", "value", parse_wei("value").alias("wei"),
                      wei_text_is_valid("value").alias("is_valid"))


PARSE_EXACT_INTEGER_SQL = f"""
SELECT hash, block_hash, value, {DUCKDB_WEI} AS wei,
       coalesce(regexp_full_match(trim(value), '\\+?0*[0-9]{{1,38}}'), false) AS is_valid
FROM ledger_txs
"""


def epoch_to_month(txs: DataFrame, zones: tuple[str, str] = ("UTC", "Europe/London")) -> DataFrame:
    """Each distinct timestamp with its calendar month in UTC and in London local time."""
    return txs.select("block_timestamp").distinct().select(
        "block_timestamp",
        timefn.epoch_to_month("block_timestamp", zones[0]).alias("month_utc"),
        timefn.epoch_to_month("block_timestamp", zones[1]).alias("month_london"))


def top_senders_by_value(txs: DataFrame, k: int = 10) -> DataFrame:
    """The k sender texts with the largest exact sum of valid value."""
    totals = txs.where(wei_text_is_valid("value")).groupBy(F.col("from_address").alias("address")) \
        .agg(F.sum(parse_wei("value")).alias("total_wei"))
    return top_k(totals, [F.desc("total_wei"), F.asc("address")], k)


TOP_SENDERS_BY_VALUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_wei DESC, address) AS INTEGER) AS rank, address, total_wei
FROM (SELECT from_address AS address, sum({DUCKDB_WEI}) AS total_wei FROM ledger_txs
      WHERE {DUCKDB_WEI} IS NOT NULL GROUP BY 1)
ORDER BY total_wei DESC, address LIMIT 10
"""


def sample_by_month(txs: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """An independent Bernoulli sample of rows at the same rate in every month, month added.

    Sampling each row with probability f is stratified sampling with equal rates per month; it
    runs inside the scan, with no shuffle, and the same seed over the same files repeats it.
    """
    return txs.sample(withReplacement=False, fraction=fraction, seed=seed) \
        .withColumn("month", timefn.epoch_to_month("block_timestamp"))


def approx_heavy_hitter_recipients(txs: DataFrame, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Recipients taking at least `support` of all rows, found in one pass with mergeable
    heavy-hitter summaries; estimates are within `error` of the row count."""
    return heavy_hitters(txs, "to_address", support, error).withColumnRenamed("to_address", "address")


def monthly_new_senders(txs: DataFrame) -> DataFrame:
    """Sender texts whose first transaction falls in each month (adoption over time).

    Two aggregations: each sender's earliest time (combines map-side, so a busy sender is one
    partial row per task), then senders per month of that time.
    """
    first = txs.groupBy("from_address").agg(F.min("block_timestamp").alias("first_ts"))
    return first.groupBy(month_start("first_ts").alias("month_start")).agg(F.count(F.lit(1)).alias("new_senders")) \
        .select(month_label("month_start").alias("month"), "new_senders")


MONTHLY_NEW_SENDERS_SQL = """
SELECT strftime(make_timestamp(first_ts * 1000000), '%m/%Y') AS month, count(*) AS new_senders
FROM (SELECT from_address, min(block_timestamp) AS first_ts FROM ledger_txs GROUP BY 1) GROUP BY 1
"""


def sender_cohort_retention(txs: DataFrame) -> DataFrame:
    """How many of the senders who joined in a month are active in it and in each later month.

    A sender's months become one short array, so the transactions are shuffled once, combined
    to a row per task, sender and month; cohorts are then counted from a row per sender.
    """
    months = F.array_sort(F.collect_set(month_start("block_timestamp")))
    joined = F.element_at("months", 1)
    active = txs.groupBy("from_address").agg(months.alias("months")) \
        .select(joined.alias("cohort"), F.explode("months").alias("month"))
    later = F.months_between("month", "cohort").cast("int")
    counts = active.groupBy("cohort", later.alias("months_later")).agg(F.count(F.lit(1)).alias("active_senders"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_senders"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).select(
        month_label("cohort").alias("cohort_month"), "months_later", "active_senders", "cohort_size",
        ratio("active_senders", "cohort_size").alias("retention"))


SENDER_COHORT_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT from_address, date_trunc('month', make_timestamp(block_timestamp * 1000000)) AS month FROM ledger_txs),
joined AS (SELECT *, min(month) OVER (PARTITION BY from_address) AS cohort FROM active),
sizes AS (SELECT cohort, count(DISTINCT from_address) AS cohort_size FROM joined GROUP BY 1)
SELECT strftime(cohort, '%m/%Y') AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later,
       count(*) AS active_senders, cohort_size, count(*) / cohort_size AS retention
FROM joined JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_size
"""


def sender_summaries(txs: DataFrame, bits: int = 15) -> DataFrame:
    """One theta sketch of each month's senders: at most 2^bits hashes, however many there are."""
    return txs.groupBy(_month(txs)).agg(F.theta_sketch_agg("from_address", bits).alias("senders"))


def sender_overlap(summaries: DataFrame) -> DataFrame:
    """The senders that any two months share, estimated from `sender_summaries` alone. With 2^15 hashes
    the error is about 1% of the larger month's senders.

    Every month is paired with each distance to a later one, so that the pairs come from an ordinary join.
    """
    number = F.year("month_start") * 12 + F.month("month_start")
    months = summaries.withColumn("number", number)
    apart = months.withColumn("last", F.max("number").over(Window.partitionBy())).where(F.col("number") < F.col("last")) \
        .select(F.col("month_start").alias("a"), F.col("senders").alias("of_a"), "number", F.explode(F.sequence(F.lit(1), F.col("last") - F.col("number"))).alias("apart"))
    other = months.select(F.col("month_start").alias("b"), F.col("senders").alias("of_b"), F.col("number").alias("later"))
    both = F.theta_sketch_estimate(F.theta_intersection("of_a", "of_b"))
    return apart.join(other, F.col("number") + F.col("apart") == F.col("later")) \
        .select(month_label("a").alias("month_a"), month_label("b").alias("month_b"), both.cast("double").alias("shared_senders_est"))
