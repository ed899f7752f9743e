"""The six report jobs and the run that leaves all fourteen results in one run folder.

The transactions are scanned once: every job derives its measures from one rollup per recipient
and month, which is written to the shared folder because it grows with the ledger. Results are
defined lazily, so a restarted run computes only what is missing.

| Job | Results |
| --- | --- |
| time analysis | monthly_transactions, average_transactions |
| popular contracts | top_10_popular_services |
| active miners | top_10_active_miners |
| scam analysis | lucrative_scam, scam_time |
| gas analysis | contract_gas_used, average_gas_used, popular_gas_used |
| data overhead | sha3_uncles, logs_bloom, transactions_root, state_root, receipts_root |
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from chainscope.functions.amounts import exact_decimal, parse_wei, ratio
from chainscope.functions.text import format_two_decimals, is_present
from chainscope.functions.time import month_label, month_start
from chainscope.operators.lineage import cut_lineage
from chainscope.operators.matching import listing_weights
from chainscope.operators.ranking import top_k
from chainscope.plans import contracts as contract_plans
from chainscope.plans import activity
from chainscope.plans.activity import DUCKDB_MONTH, DUCKDB_WEI
from chainscope.plans import miners as miner_plans
from chainscope.plans import scams as scam_plans
from chainscope.plans import storage as storage_plans
from chainscope.plans.quality import CANONICAL_TRANSACTIONS_SQL, canonical_transactions
from chainscope.sinks.run_folder import NamedResult, describe_run_folder, write_run_folder
from chainscope.sources.export_text import EXPORT_FILES, read_export_table
from chainscope.sources.files import source_file_size

RESULT_NAMES = [
    "monthly_transactions", "average_transactions", "top_10_popular_services", "top_10_active_miners",
    "lucrative_scam", "scam_time", "contract_gas_used", "average_gas_used", "popular_gas_used",
    "sha3_uncles", "logs_bloom", "transactions_root", "state_root", "receipts_root",
]


@dataclass
class Report:
    """A job's returned rows, its named results, series it computes but does not publish, and
    the small DataFrames it persisted."""
    rows: DataFrame
    results: dict[str, NamedResult]
    persisted: list[DataFrame] = field(default_factory=list)
    unpublished: dict[str, DataFrame] = field(default_factory=dict)

    def release(self) -> None:
        for df in self.persisted:
            df.unpersist()


def _keep(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def roll_up(txs: DataFrame, *keys: str) -> DataFrame:
    """What the reports measure, per month (`month_start`) and `keys`: transactions `n`, `gas`, the
    sum of `gas_price`, and valid `wei` (NULL where no value is valid)."""
    return txs.groupBy(*keys, month_start("block_timestamp").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("gas").alias("gas"),
        F.sum(exact_decimal("gas_price")).alias("gas_price"), F.sum(parse_wei("value")).alias("wei"))


def roll_up_recipients(txs: DataFrame) -> DataFrame:
    """`roll_up` per `to_address`, stored in the shared folder for all results that need it."""
    return cut_lineage(roll_up(txs, "to_address"))


def time_analysis(rollup: DataFrame) -> Report:
    """Monthly counts and value ratios from any `roll_up` of the transactions. Those without a time are in
    no month, but in the number that the ratios divide by."""
    monthly = _keep(rollup.groupBy("month_start").agg(F.sum("n").alias("tx_count"), F.sum("wei").alias("wei_sum")))
    rows = monthly.select(
        "month_start", month_label("month_start").alias("month"), "tx_count",
        ratio(F.coalesce("wei_sum", F.lit(0)), F.sum("tx_count").over(Window.partitionBy())).alias("value_ratio")) \
        .where(F.col("month_start").isNotNull())
    text = rows.withColumn("text", format_two_decimals("value_ratio"))
    return Report(rows.select("month", "tx_count", "value_ratio"), {
        "monthly_transactions": NamedResult(rows, "month_start", ["month", "tx_count"]),
        "average_transactions": NamedResult(text, "month_start", ["month", "text"]),
    }, [monthly])


TIME_ANALYSIS_REPORT_SQL = f"""
SELECT month, count(*) AS tx_count,
       CAST(CAST(coalesce(sum({DUCKDB_WEI}), 0) AS VARCHAR) AS DOUBLE) / (SELECT count(*) FROM ledger_txs) AS value_ratio
FROM (SELECT *, {DUCKDB_MONTH} AS month FROM ledger_txs) GROUP BY month
"""


def popular_contracts(rollup: DataFrame, contracts: DataFrame, k: int = 10) -> Report:
    """The k contracts that received the most value, from the rollup per recipient."""
    totals = rollup.groupBy("to_address").agg(F.sum("wei").alias("total_wei"))
    top = _keep(contract_plans.top_contracts(totals, contracts, k))
    return Report(top, {"top_10_popular_services": NamedResult(top, "rank", ["address", "total_wei"])}, [top])


def active_miners(blocks: DataFrame, k: int = 10) -> Report:
    top = _keep(miner_plans.top_miners_by_size(blocks, k))
    return Report(top, {"top_10_active_miners": NamedResult(top, "rank", ["miner", "total_bytes"])}, [top])


def scam_analysis(rollup: DataFrame, scams: DataFrame, k: int = 10) -> Report:
    """Scam ids ranked and scam value per month, from the rollup per recipient."""
    weights = listing_weights(scams)
    paid = _keep(rollup.where(F.col("wei").isNotNull()).join(weights, rollup["to_address"] == weights["address"])
                 .select("address", "month_start", (F.col("wei") * F.col("weight")).alias("wei")))
    by_address = paid.groupBy("address").agg(F.sum("wei").alias("total_wei"))
    id_weights = scams.where(F.col("address").isNotNull()).groupBy("scam_id", "address") \
        .agg(F.count(F.lit(1)).alias("m"))
    credited = by_address.join(id_weights, "address").groupBy("scam_id") \
        .agg(F.sum(F.col("total_wei") * F.col("m")).alias("total_wei"))
    top = _keep(top_k(credited, [F.desc("total_wei"), F.asc("scam_id")], k))
    monthly = paid.where(F.col("month_start").isNotNull()).groupBy("month_start").agg(F.sum("wei").alias("total_wei")) \
        .withColumn("month", month_label("month_start"))
    return Report(top, {
        "lucrative_scam": NamedResult(top, "rank", ["scam_id", "total_wei"]),
        "scam_time": NamedResult(monthly, "month_start", ["month", "total_wei"]),
    }, [paid, top])


def gas_analysis(rollup: DataFrame, contracts: DataFrame, k: int = 10,
                 watchlist: DataFrame | Sequence[str] | None = None) -> Report:
    """Contract gas per month, mean contract gas, gas of the watched addresses that are contracts
    (by default the k busiest recipients), and the monthly gas price sum, all from the rollup per
    recipient. The watchlist is a list or a DataFrame with an `address` column, of any length."""
    pairs = rollup.join(listing_weights(contracts), rollup["to_address"] == F.col("address"))
    monthly = pairs.where(F.col("month_start").isNotNull()).groupBy("month_start").agg(F.sum(F.col("gas") * F.col("weight")).alias("total_gas")) \
        .withColumn("month", month_label("month_start"))
    average = pairs.agg(F.sum(F.col("gas") * F.col("weight")).alias("g"),
                        F.sum(F.col("n") * F.col("weight")).alias("p")) \
        .where(F.col("p") > 0).select(F.lit("gas_used").alias("label"), ratio("g", "p").alias("avg_gas"),
                                      F.lit(0).alias("order"))
    if watchlist is None:
        watched_addresses = top_k(rollup.where(is_present("to_address")).groupBy(F.col("to_address").alias("watched"))
                                  .agg(F.sum("n").alias("rows")), [F.desc("rows"), F.asc("watched")], k).select("watched")
    elif isinstance(watchlist, DataFrame):
        watched_addresses = watchlist.select(F.col("address").alias("watched"))
    else:
        watched_addresses = rollup.sparkSession.createDataFrame([(a,) for a in watchlist], "watched string")
    watched = pairs.join(watched_addresses, F.col("address") == F.col("watched"), "left_semi") \
        .groupBy("address").agg(F.sum(F.col("gas") * F.col("weight")).alias("total_gas"))
    gas_price_sum = rollup.groupBy("month_start").agg(F.sum("gas_price").alias("gas_price_sum")) \
        .select(month_label("month_start").alias("month"), F.col("gas_price_sum").cast("decimal(38,0)"))
    rows = monthly.select("month", "total_gas")
    return Report(rows, {
        "contract_gas_used": NamedResult(monthly, "month_start", ["month", "total_gas"]),
        "average_gas_used": NamedResult(average, "order", ["label", "avg_gas"]),
        "popular_gas_used": NamedResult(watched, "address", ["address", "total_gas"]),
    }, unpublished={"monthly_gas_price_sum": gas_price_sum})


def data_overhead(blocks: DataFrame) -> Report:
    """Payload bits of the five hex fields from one scan; one result per field."""
    overhead = _keep(storage_plans.block_hex_overhead(blocks))
    results = {f: NamedResult(overhead.where(F.col("field") == f), "field", ["field", "bits"])
               for f in storage_plans.HEX_FIELDS}
    return Report(overhead, results, [overhead])


def transactions_file_size(spark: SparkSession, txs: DataFrame, export_path: str | None) -> DataFrame:
    """Byte size of the transactions export: of its files when given, else of its text."""
    if export_path:
        return source_file_size(spark, export_path)
    return storage_plans.export_text_bytes(txs)


def data_overhead_report(spark: SparkSession, blocks: DataFrame, txs: DataFrame, root: str,
                         run_time: datetime.datetime, export_path: str | None = None) -> DataFrame:
    """The storage job: one result per hex field plus the transactions export's byte size,
    published as `transactions_file_size`. Returns the (field, bits) rows."""
    report = data_overhead(blocks)
    size = transactions_file_size(spark, txs, export_path).withColumn("order", F.lit(0))
    results = dict(report.results)
    results["transactions_file_size"] = NamedResult(size, "order", ["file_bytes"])
    try:
        write_run_folder(spark, root, run_time, results)
    finally:
        report.release()
    return report.rows


def all_reports(txs: DataFrame, blocks: DataFrame, contracts: DataFrame, scams: DataFrame, k: int = 10,
                watchlist: DataFrame | Sequence[str] | None = None) -> list[Report]:
    rollup = roll_up_recipients(txs)
    return [time_analysis(rollup), popular_contracts(rollup, contracts, k), active_miners(blocks, k),
            scam_analysis(rollup, scams, k), gas_analysis(rollup, contracts, k, watchlist), data_overhead(blocks)]


def publish(spark: SparkSession, report: Report, root: str, run_time: datetime.datetime) -> DataFrame:
    """Write a report's results into the run folder; returns the report's rows, materialised
    in the shared folder so the job's cached rollup can be released."""
    try:
        write_run_folder(spark, root, run_time, report.results)
        return cut_lineage(report.rows)
    finally:
        report.release()


def run_all_reports(spark: SparkSession, txs: DataFrame, blocks: DataFrame, contracts: DataFrame,
                    scams: DataFrame, root: str, run_time: datetime.datetime, resume: bool = False, k: int = 10,
                    watchlist: DataFrame | Sequence[str] | None = None) -> DataFrame:
    """Run the six jobs into `root/<stamp>/`; one row per result: `result_name`, `row_count`.

    With `resume`, results an earlier attempt committed are kept and only missing or
    half-written results are computed and written, so a restart neither repeats nor duplicates.
    Rankings have `k` rows; `watchlist` names the addresses whose gas is reported.
    """
    reports = all_reports(txs, blocks, contracts, scams, k, watchlist)
    results = {name: r for report in reports for name, r in report.results.items()}
    try:
        write_run_folder(spark, root, run_time, {n: results[n] for n in RESULT_NAMES}, only_missing=resume)
    finally:
        for report in reports:
            report.release()
    described = describe_run_folder(spark, root, run_time, RESULT_NAMES)
    return described.select(F.element_at(F.split("relative_path", "/"), -1).alias("result_name"), "row_count")


#: Results whose figure is a mean, with the column that holds it unrounded; the others hold exact totals.
MEANS = {"average_transactions": "value_ratio", "average_gas_used": "avg_gas"}


def result_rows(results: dict[str, NamedResult]) -> DataFrame:
    """The rows of all results in one table: `result_name`, `label`, and either the exact `total` or the
    unrounded `mean`."""
    def rows(name: str, result: NamedResult) -> DataFrame:
        label, figure = result.columns
        total = F.lit(None) if name in MEANS else F.col(figure)
        mean = F.col(MEANS[name]) if name in MEANS else F.lit(None)
        return result.frame.select(F.lit(name).alias("result_name"), F.col(label).cast("string").alias("label"),
                                   total.cast("decimal(38,0)").alias("total"), mean.cast("double").alias("mean"))

    return reduce(DataFrame.unionByName, [rows(name, result) for name, result in results.items()])


def reports_from_exports(spark: SparkSession, text_dir: str, root: str, run_time: datetime.datetime, k: int = 10,
                         watchlist: DataFrame | Sequence[str] | None = None) -> DataFrame:
    """Run the six jobs straight from the four text exports in `text_dir` into `root/<stamp>/`, with the byte
    size of the transactions export beside the fourteen results, and return `result_rows`.

    An empty field is empty text, and empty addresses match each other. A field that does not parse
    affects only the results that read it.
    """
    tables = [read_export_table(spark, text_dir, name) for name in EXPORT_FILES]
    reports = all_reports(*tables, k=k, watchlist=watchlist)
    results = {name: result for report in reports for name, result in report.results.items()}
    size = source_file_size(spark, f"{text_dir.rstrip('/')}/{EXPORT_FILES['ledger_txs']}").withColumn("order", F.lit(0))
    try:
        write_run_folder(spark, root, run_time, results | {"transactions_file_size": NamedResult(size, "order", ["file_bytes"])})
        return cut_lineage(result_rows(results))
    finally:
        for report in reports:
            report.release()


def restated_reports(spark: SparkSession, txs: DataFrame, blocks: DataFrame, contracts: DataFrame, scams: DataFrame,
                     root: str, run_time: datetime.datetime, k: int = 10) -> DataFrame:
    """Every figure of the reports beside the same from clean tables, whose results are written into
    `root/<stamp>/`. Clean are the canonical transactions, and blocks, contracts and listings without repeats.
    A figure that only one of the runs has is NULL for the other."""
    published = all_reports(txs, blocks, contracts, scams, k)
    clean = all_reports(canonical_transactions(txs, blocks), blocks.dropDuplicates(["number"]), contracts.dropDuplicates(["address"]),
                        scams.dropDuplicates(["scam_id", "address"]), k)
    of = lambda reports: {name: result for report in reports for name, result in report.results.items()}

    def figures(results: dict[str, NamedResult], name: str) -> DataFrame:
        # A contract that is listed several times is ranked several times, with the same total.
        return result_rows(results).groupBy("result_name", "label").agg(F.max("total").alias(f"{name}_total"), F.max("mean").alias(f"{name}_mean"))

    try:
        write_run_folder(spark, root, run_time, of(clean))
        both = figures(of(published), "published").join(figures(of(clean), "clean"), ["result_name", "label"], "full")
        return cut_lineage(both.select("result_name", "label", "published_total", "clean_total", "published_mean", "clean_mean"))
    finally:
        for report in published + clean:
            report.release()


def results_sql(k: int = 10, watched: str = contract_plans.WATCHLIST_CONTRACT_GAS_SQL, **tables: str) -> str:
    """Reference SQL for `result_rows`, with other names for some of the tables."""
    def rows(name: str, sql: str, label: str, total: str = "NULL", mean: str = "NULL") -> str:
        return f"SELECT '{name}' AS result_name, CAST({label} AS VARCHAR) AS label, CAST({total} AS DECIMAL(38,0)) AS total, " \
               f"CAST({mean} AS DOUBLE) AS mean FROM ({sql})"

    sql = " UNION ALL ".join([
        rows("monthly_transactions", activity.MONTHLY_TX_COUNT_SQL, "month", "tx_count"),
        rows("average_transactions", activity.MONTHLY_VALUE_OVER_TOTAL_COUNT_SQL, "month", mean="value_ratio"),
        rows("top_10_popular_services", contract_plans.TOP_CONTRACTS_BY_VALUE_SQL.replace("LIMIT 10", f"LIMIT {k}"), "address", "total_wei"),
        rows("top_10_active_miners", miner_plans.TOP_MINERS_BY_SIZE_SQL.replace("LIMIT 10", f"LIMIT {k}"), "miner", "total_bytes"),
        rows("lucrative_scam", scam_plans.TOP_SCAMS_BY_VALUE_SQL.replace("LIMIT 10", f"LIMIT {k}"), "scam_id", "total_wei"),
        rows("scam_time", scam_plans.MONTHLY_SCAM_VALUE_SQL, "month", "total_wei"),
        rows("contract_gas_used", contract_plans.MONTHLY_CONTRACT_GAS_SQL, "month", "total_gas"),
        rows("average_gas_used", contract_plans.AVG_CONTRACT_GAS_SQL, "'gas_used'", mean="avg_gas"),
        rows("popular_gas_used", watched, "address", "total_gas"),
        f"SELECT field, field, CAST(bits AS DECIMAL(38,0)), CAST(NULL AS DOUBLE) FROM ({storage_plans.BLOCK_HEX_OVERHEAD_SQL})",
    ])
    for name, other in tables.items():
        sql = sql.replace(name, other)
    return sql


RESTATED_REPORTS_SQL = f"""
WITH clean_txs AS ({CANONICAL_TRANSACTIONS_SQL}), clean_blocks AS (SELECT DISTINCT ON (number) * FROM ledger_blocks),
clean_contracts AS (SELECT DISTINCT ON (address) * FROM ledger_contracts),
clean_listings AS (SELECT DISTINCT ON (scam_id, address) * FROM scam_listings),
published AS (SELECT result_name, label, max(total) AS total, max(mean) AS mean FROM ({results_sql()}) GROUP BY 1, 2),
clean AS (SELECT result_name, label, max(total) AS total, max(mean) AS mean FROM ({results_sql(
    ledger_txs="clean_txs", ledger_blocks="clean_blocks", ledger_contracts="clean_contracts", scam_listings="clean_listings")}) GROUP BY 1, 2)
SELECT result_name, label, p.total AS published_total, c.total AS clean_total, p.mean AS published_mean, c.mean AS clean_mean
FROM published p FULL JOIN clean c USING (result_name, label)
"""
