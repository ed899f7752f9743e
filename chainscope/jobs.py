"""Named jobs: each reads the ledger tables of a folder and returns one analysis as a DataFrame.

Every function takes `(spark, data_dir)`, where `data_dir` holds `ledger_txs.parquet`,
`ledger_blocks.parquet`, `ledger_contracts.parquet` and `scam_listings.parquet`. Nothing is
collected; the caller acts on the result. Jobs that write (reports, merged tables) write under a
fresh folder inside the session's shared working folder (`spark.checkpoint.dir`).
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chainscope.plans import accounts, activity, calls, contracts, enriched, miners, models, network, quality, reports, scams, steps, storage
from chainscope.operators.lineage import write_and_reread
from chainscope.session import fresh_dir
from chainscope.sinks import json_result, run_folder
from chainscope.sources.tables import read_blocks, read_contracts, read_scam_listings, read_transactions


def _txs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transactions(spark, data_dir)


# Monthly activity

def monthly_tx_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per calendar month (UTC); every row counts, months without rows absent."""
    return activity.monthly_tx_count(_txs(spark, data_dir))


def monthly_value_over_total_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's exact valid wei over the row count of the whole table, as a double."""
    return activity.monthly_value_over_total_count(_txs(spark, data_dir))


def format_two_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly value ratios with their two-decimal text, as the time-analysis report writes
    them."""
    return activity.format_value_ratios(activity.monthly_value_over_total_count(_txs(spark, data_dir)))


def monthly_avg_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """True mean wei per transaction with a valid value, per month with at least one."""
    return activity.monthly_avg_value(_txs(spark, data_dir))


def monthly_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One table of monthly activity: rows, valid rows, exact and mean value, Ether, senders."""
    return activity.monthly_activity_summary(_txs(spark, data_dir))


def monthly_distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct sender texts per month (case-sensitive)."""
    return activity.monthly_distinct_senders(_txs(spark, data_dir))


def approx_monthly_distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct senders per month from HyperLogLog++ sketches: fixed memory per month, merged
    map-side, so a month of any size costs one small sketch per task."""
    return activity.approx_monthly_distinct_senders(_txs(spark, data_dir))


def approx_monthly_gas_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of gas price per month from mergeable quantile sketches (rank
    error about 1/accuracy of the month's rows)."""
    return activity.approx_monthly_gas_price_quantiles(_txs(spark, data_dir))


def contract_creations_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a NULL or empty recipient (contract creations) per month."""
    return activity.contract_creations_per_month(_txs(spark, data_dir))


def chronological_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts in calendar order with the month's first day (the activity chart)."""
    return activity.chronological_series(_txs(spark, data_dir))


def peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month with the largest value of each monthly series (earliest month wins a tie)."""
    return activity.peak_month(_txs(spark, data_dir))


def parse_exact_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's value text with its exact wei amount and whether it is a valid integer."""
    return activity.parse_exact_integer(_txs(spark, data_dir))


def epoch_to_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct timestamp with its calendar month in UTC and in London local time."""
    return activity.epoch_to_month(_txs(spark, data_dir))


def monthly_new_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sender texts whose first transaction falls in each month (adoption over time)."""
    return activity.monthly_new_senders(_txs(spark, data_dir))


def sender_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the senders who joined in a month still send transactions in each later month."""
    return activity.sender_cohort_retention(_txs(spark, data_dir))


def monthly_sender_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The senders that any two months share, estimated from a stored summary of each month."""
    return activity.sender_overlap(write_and_reread(activity.sender_summaries(_txs(spark, data_dir)), "sender-summaries"))


def top_senders_by_value(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k sender texts with the largest exact sum of valid value."""
    return activity.top_senders_by_value(_txs(spark, data_dir), k)


def approx_heavy_hitter_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipients taking at least `support` of all rows, found in one pass with mergeable
    heavy-hitter summaries; estimates are within `error` of the row count."""
    return activity.approx_heavy_hitter_recipients(_txs(spark, data_dir))


def sample_transactions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """An independent Bernoulli sample of rows at the same rate in every month, month added."""
    return activity.sample_by_month(_txs(spark, data_dir))


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    readers = {"txs": read_transactions, "blocks": read_blocks, "contracts": read_contracts,
               "scams": read_scam_listings}
    return [readers[n](spark, data_dir) for n in names]


# Contracts and gas

def top_contracts_by_value(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k contract listing rows whose address received the most valid wei."""
    return contracts.top_contracts_by_value(*_tables(spark, data_dir, "txs", "contracts"), k)


def contract_leaderboard_ether(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top contracts by value with totals in Ether (nearest double, never rounded to 0)."""
    return contracts.contract_leaderboard_ether(*_tables(spark, data_dir, "txs", "contracts"))


def monthly_contract_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gas over (transaction, contract listing) pairs per month; a double listing doubles it."""
    return contracts.monthly_contract_gas(*_tables(spark, data_dir, "txs", "contracts"))


def avg_contract_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean gas over all (transaction, contract listing) pairs; no row when there are none."""
    return contracts.avg_contract_gas(*_tables(spark, data_dir, "txs", "contracts"))


def watchlist_contract_gas(spark: SparkSession, data_dir: str, watchlist: Sequence[str] | None = None,
                           k: int = 10) -> DataFrame:
    """Gas of the watched addresses that are contracts; without a watchlist, of the k recipients
    with the most rows."""
    txs, cons = _tables(spark, data_dir, "txs", "contracts")
    return contracts.watchlist_contract_gas(txs, cons, contracts.busiest_recipients(txs, k) if watchlist is None else watchlist)


def top_contract_gas(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Total and per-pair mean gas for the distinct addresses of the top contracts by value."""
    return contracts.top_contract_gas(*_tables(spark, data_dir, "txs", "contracts"), k)


def top_contract_gas_vs_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each top contract's gas against the overall mean per pair, by total and by mean."""
    return contracts.top_contract_gas_vs_average(*_tables(spark, data_dir, "txs", "contracts"))


def monthly_gas_price_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sum of gas price per month over all rows (the gas report's 'gas price over time')."""
    return contracts.monthly_gas_price_sum(_txs(spark, data_dir))


def monthly_avg_gas_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """True mean gas price per row in each month: exact sum over the row count."""
    return contracts.monthly_avg_gas_price(_txs(spark, data_dir))


def monthly_gas_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: rows, exact gas price sum and mean, and gas over contract pairs."""
    return contracts.monthly_gas_summary(*_tables(spark, data_dir, "txs", "contracts"))


def contract_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, gas and exact value per distinct contract address and month."""
    return contracts.contract_monthly_usage(*_tables(spark, data_dir, "txs", "contracts"))


def contract_value_by_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts, transactions and exact value received per token standard."""
    return contracts.contract_value_by_standard(*_tables(spark, data_dir, "txs", "contracts"))


def monthly_top_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month, the contract address that received the most valid wei (ties by address) and
    its share of all value received by contracts that month (NULL when that is 0)."""
    return contracts.monthly_top_contract(*_tables(spark, data_dir, "txs", "contracts"))


def block_gas_utilization_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gas used against gas allowed by the blocks of each month, each block number once."""
    return miners.block_gas_utilization_by_month(read_blocks(spark, data_dir))


def gas_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose gas price exceeds `factor` times the exact median gas price of their month."""
    return contracts.gas_price_outliers(_txs(spark, data_dir))


# Blocks and miners

def top_miners_by_size(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k miners with the most total block bytes, ties by miner text."""
    return miners.top_miners_by_size(read_blocks(spark, data_dir), k)


def miner_leaderboard_gb(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top miners with their totals in gigabytes (10^9 bytes)."""
    return miners.miner_leaderboard_gb(read_blocks(spark, data_dir))


def miner_ranking_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every miner ranked by total bytes (ties by miner), with its block count."""
    return miners.miner_ranking_full(read_blocks(spark, data_dir))


def miner_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each miner's blocks, bytes and share of the month's bytes; shares add up to 1."""
    return miners.miner_share_by_month(read_blocks(spark, data_dir))


def block_size_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks, bytes, mean size and empty blocks per month, each block number once."""
    return miners.block_size_by_month(read_blocks(spark, data_dir))


# Scams

def scam_value_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid wei received by each listed address, times its number of listing rows."""
    return scams.scam_value_by_address(*_tables(spark, data_dir, "txs", "scams"))


def top_scams_by_value(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Scam ids ranked by the sum of their listing rows' address totals (listings joined twice)."""
    return scams.top_scams_by_value(*_tables(spark, data_dir, "txs", "scams"), k)


def monthly_scam_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid wei paid to listed addresses per month, once per listing row."""
    return scams.monthly_scam_value(*_tables(spark, data_dir, "txs", "scams"))


def monthly_scam_value_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid wei paid to listed addresses per month, each transaction row once."""
    return scams.monthly_scam_value_dedup(*_tables(spark, data_dir, "txs", "scams"))


def top_scams_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scam ids ranked by valid wei paid to their distinct addresses, each row once per id."""
    return scams.top_scams_dedup(*_tables(spark, data_dir, "txs", "scams"))


def join_tx_to_scams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (transaction row, listing row) pair with the recipient equal to the listed address."""
    return scams.join_tx_to_scams(*_tables(spark, data_dir, "txs", "scams"))


def scam_address_activity_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each listed address that was paid: first and last payment time, payments, value, ids."""
    return scams.scam_address_activity_window(*_tables(spark, data_dir, "txs", "scams"))


def scam_value_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed category: ids, payments (each row once per category) and exact value."""
    return scams.scam_value_by_category(*_tables(spark, data_dir, "txs", "scams"))


def scam_victims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senders who paid listed addresses: payments, exact value and distinct scam ids paid."""
    return scams.scam_victims(*_tables(spark, data_dir, "txs", "scams"))


# Storage

def block_hex_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total payload bits of each hex field over all block rows; all-NULL fields give no row."""
    return storage.block_hex_overhead(read_blocks(spark, data_dir))


def hex_payload_bits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload bits of each hex field for each distinct block number (NULL stays NULL)."""
    return storage.hex_payload_bits_per_block(read_blocks(spark, data_dir))


def hex_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed values per hex field: NULL, empty, bare `0x`, missing prefix, non-hex digits."""
    return storage.hex_field_audit(read_blocks(spark, data_dir))


def storage_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hex overhead of the blocks against the byte size of the transactions export text."""
    txs, blocks = _tables(spark, data_dir, "txs", "blocks")
    return storage.storage_savings(storage.block_hex_overhead(blocks), storage.export_text_bytes(txs))


# Data quality

def address_case_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case address forms written in more than one exact spelling across the tables."""
    return quality.address_case_conflicts(*_tables(spark, data_dir, "txs", "blocks", "contracts", "scams"))


def duplicate_contract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses listed more than once: rows, distinct whole rows, and conflicting flags."""
    return quality.duplicate_contract_rows(read_contracts(spark, data_dir))


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows passing every check are written on unchanged; failures go to a quarantine table,
    which is returned."""
    clean, quarantine = quality.split_valid_transactions(_txs(spark, data_dir))
    clean.write.parquet(fresh_dir(spark, "validated-transactions"))
    return write_and_reread(quarantine, "transaction-quarantine")


def canonical_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated transactions, written as a table and read back."""
    return write_and_reread(quality.canonical_transactions(*_tables(spark, data_dir, "txs", "blocks")),
                            "canonical-transactions")


def orphaned_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (hash, block_hash) recorded in a block missing from the block export, with the hash
    of the known block of the same number."""
    return quality.orphaned_transactions(*_tables(spark, data_dir, "txs", "blocks"))


def reconcile_block_tx_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each block's declared transaction count against the distinct hashes exported for it."""
    return quality.reconcile_block_tx_counts(*_tables(spark, data_dir, "blocks", "txs"))


# Addresses and clean transactions

def address_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every address's balance: value received and sent, fees paid, and fees earned by mining."""
    return accounts.address_balances(*_tables(spark, data_dir, "txs", "blocks"))


def address_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every address's history as sessions of activity with less than three days of silence."""
    return accounts.address_activity_sessions(*_tables(spark, data_dir, "txs", "blocks"))


def monthly_wealth_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unequally balances are spread over addresses at each month's end."""
    return accounts.monthly_wealth_concentration(*_tables(spark, data_dir, "txs", "blocks"))


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean transactions table with fees, miners and marks, written by month and read back."""
    root = fresh_dir(spark, "enriched")
    enriched.write_enriched_transactions(
        enriched.enrich_transactions(*_tables(spark, data_dir, "txs", "blocks", "contracts", "scams")), root)
    return enriched.read_enriched_transactions(spark, root)


def contract_listing_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction to a contract with the contract's listing at that time."""
    return contracts.contract_listing_in_force(*_tables(spark, data_dir, "txs", "contracts"))


def contracts_used_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of contracts that at least a hundredth of all contract users use."""
    return contracts.contracts_used_together(*_tables(spark, data_dir, "txs", "contracts"))


def call_data_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The addresses that calls to contracts act on, such as recipients of tokens."""
    return calls.call_data_addresses(*_tables(spark, data_dir, "txs", "blocks"))


def sandwiched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract calls that another sender enclosed between two of its own in the same block."""
    return calls.sandwiched_transactions(*_tables(spark, data_dir, "txs", "blocks", "contracts"))


# Transfer graph

def wash_trading_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses that passed value round in a circle within a month, with their ring."""
    return network.wash_trading_rings(*_tables(spark, data_dir, "txs", "blocks"))


def address_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every address with its core number in the transfer network."""
    return network.address_core_numbers(_txs(spark, data_dir))


def scam_fund_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses reached from listed scam addresses along transfers of a positive valid value, with
    the fewest hops (1..max_hops); the listed addresses themselves are left out."""
    return network.scam_fund_trace(*_tables(spark, data_dir, "txs", "scams"))


def address_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every address over distinct, unweighted transfer edges."""
    return network.address_pagerank(_txs(spark, data_dir))


def wallet_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each address with its component (smallest address text linked to it through transfers in
    either direction) and the component's size. Sizes come from an aggregate, so a giant component
    around an exchange is counted map-side, not in one task."""
    return network.wallet_components(_txs(spark, data_dir))


# Report jobs: results go under a fresh folder in the shared working folder, stamped with the
# job's start time.

def _report_target(spark: SparkSession, label: str) -> tuple[str, datetime.datetime]:
    return fresh_dir(spark, label), datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)


def time_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts and value ratios, written as the time-analysis report's two results."""
    root, run_time = _report_target(spark, "time-analysis")
    return reports.publish(spark, reports.time_analysis(reports.roll_up(_txs(spark, data_dir))), root, run_time)


def popular_contracts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top ten contracts by value received, written as the popular-contracts report."""
    root, run_time = _report_target(spark, "popular-contracts")
    txs, cons = _tables(spark, data_dir, "txs", "contracts")
    return reports.publish(spark, reports.popular_contracts(reports.roll_up_recipients(txs), cons), root, run_time)


def active_miners_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top ten miners by bytes mined, written as the active-miners report."""
    root, run_time = _report_target(spark, "active-miners")
    return reports.publish(spark, reports.active_miners(read_blocks(spark, data_dir)), root, run_time)


def scam_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scam ids ranked by value and scam value per month, written as the scam report."""
    root, run_time = _report_target(spark, "scam-analysis")
    txs, listed = _tables(spark, data_dir, "txs", "scams")
    return reports.publish(spark, reports.scam_analysis(reports.roll_up_recipients(txs), listed), root, run_time)


def gas_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract gas per month, mean contract gas and watch-listed gas, written as the gas report."""
    root, run_time = _report_target(spark, "gas-analysis")
    txs, cons = _tables(spark, data_dir, "txs", "contracts")
    return reports.publish(spark, reports.gas_analysis(reports.roll_up_recipients(txs), cons), root, run_time)


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six report jobs into one stamped run folder; one row per result with its row count."""
    root, run_time = _report_target(spark, "reports")
    return reports.run_all_reports(spark, *_tables(spark, data_dir, "txs", "blocks", "contracts", "scams"),
                                   root, run_time)


def restated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published figure beside the same from tables without repeated and orphaned rows."""
    root, run_time = _report_target(spark, "restated")
    return reports.restated_reports(spark, *_tables(spark, data_dir, "txs", "blocks", "contracts", "scams"), root, run_time)


def write_run_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly counts and two-decimal value ratios written as two named results of one run folder."""
    root, run_time = _report_target(spark, "run-folder")
    report = reports.time_analysis(reports.roll_up(_txs(spark, data_dir)))
    try:
        return run_folder.write_run_folder(spark, root, run_time, report.results)
    finally:
        report.release()


def write_json_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top contracts written as one JSON document and read back with their positions."""
    path = fresh_dir(spark, "json-result")
    top = contracts.top_contracts_by_value(*_tables(spark, data_dir, "txs", "contracts"))
    json_result.write_json_result(top, path, "rank", ["address", "total_wei"])
    return json_result.read_json_result(spark, path, T.StructType([
        T.StructField("address", T.StringType()), T.StructField("total_wei", T.DecimalType(38, 0))]))


# Models

def scam_address_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every recipient address in [0, 1] by how much it behaves like a listed scam."""
    return models.scam_address_classifier(*_tables(spark, data_dir, "txs", "scams"))


def monthly_tx_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast fitted without the last three months, against what those months held."""
    return models.forecast_backtest(_txs(spark, data_dir))


def monthly_tx_forecast(spark: SparkSession, data_dir: str, horizon: int = 6) -> DataFrame:
    """Transaction counts forecast for the `horizon` months after the data ends."""
    return models.monthly_tx_forecast(_txs(spark, data_dir), horizon)


# Steps of the report jobs, each over the whole tables

def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per recipient text (NULL and empty recipients included as their own keys)."""
    return steps.count_by_key(_txs(spark, data_dir))


def exact_sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact valid wei per recipient text; recipients with only invalid values absent."""
    return steps.exact_sum_by_key(_txs(spark, data_dir))


def global_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the number of transaction rows."""
    return steps.global_count(_txs(spark, data_dir))


def labelled_global_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole table's gas under the label 'gas_used'; no row for an empty table."""
    return steps.labelled_global_sum(_txs(spark, data_dir))


def sum_over_global_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the exact valid wei divided by the row count of the whole table."""
    return steps.sum_over_global_count(_txs(spark, data_dir))


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the mean gas over all transaction rows; no row for an empty table."""
    return steps.global_mean(_txs(spark, data_dir))


def reaggregate_by_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scam id with the sum of its listing rows' address totals (no ranking)."""
    return steps.reaggregate_by_parent(*_tables(spark, data_dir, "txs", "scams"))


def join_totals_to_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-recipient valid wei totals joined to every contract listing row of the address."""
    return steps.join_totals_to_contracts(*_tables(spark, data_dir, "txs", "contracts"))


def join_tx_to_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (transaction row, contract listing row) pair: address, month and gas."""
    return steps.join_tx_to_contracts(*_tables(spark, data_dir, "txs", "contracts"))


def join_tx_to_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction pairs with the contract listings of the ten busiest recipients."""
    return steps.join_tx_to_watchlist(*_tables(spark, data_dir, "txs", "contracts"))


def filter_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contract listing rows whose address is among the ten busiest recipients."""
    return steps.filter_in_list(*_tables(spark, data_dir, "txs", "contracts"))


def join_totals_back_to_scams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed address total (already times its listings) with every listing row's id."""
    return steps.join_totals_back_to_scams(*_tables(spark, data_dir, "txs", "scams"))


def project_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scam payments re-keyed by scam id, with the payment as a nested (address, month, wei)."""
    return steps.project_rekey(*_tables(spark, data_dir, "txs", "scams"))


def project_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contract listing row keyed by address with the join marker 1."""
    return steps.project_literal(read_contracts(spark, data_dir))


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten recipient texts with the most valid wei, ranked (ties by address)."""
    return steps.top_k(_txs(spark, data_dir))


def sort_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every miner's total bytes, sorted descending (ties by miner)."""
    return steps.sort_descending(read_blocks(spark, data_dir))


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten rows of the descending miner totals."""
    return steps.limit_rows(read_blocks(spark, data_dir))


def true_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each miner's mean block size: exact total bytes over block rows, as a double."""
    return steps.true_divide(read_blocks(spark, data_dir))


def wei_to_ether(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's exact valid wei and the same in Ether (nearest double)."""
    return steps.wei_to_ether_by_month(_txs(spark, data_dir))


def bytes_to_gigabytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every miner's total bytes and the same in gigabytes."""
    return steps.bytes_to_gigabytes_by_miner(read_blocks(spark, data_dir))
