"""Models learned from the ledger: a scam-address score and a monthly activity forecast.

Features are built with DataFrame aggregations (one row per address or per month) and the
models are fitted with Spark ML or closed-form sums, so training scales with the executors.
"""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from chainscope.functions.amounts import parse_wei
from chainscope.functions.text import is_present
from chainscope.functions.time import month_label, month_start
from chainscope.operators.lineage import cut_lineage
from chainscope.operators.matching import attach_scalar

# Addresses ending in one of these characters are held out: their labels are never used in
# training, so the score can be evaluated on addresses it never learned from.
HELD_OUT_ENDINGS = ("c", "d", "e", "f", "C", "D", "E", "F")

FEATURES = [
    "log_in_count", "log_in_senders", "log_in_wei", "log_mean_in_wei", "zero_value_share", "call_share",
    "log_active_days", "in_months", "log_out_count", "log_out_recipients", "log_out_wei", "out_in_ratio",
    "log_mean_gas", "log_mean_gas_price", "sends_after_last_receipt", "log_days_to_first_send",
    "sender_repeat_share",
]


def _log(c) -> Column:
    return F.log1p(F.coalesce(c.cast("double"), F.lit(0.0)))


def address_features(txs: DataFrame) -> DataFrame:
    """One row per recipient text (not NULL, not empty): how it receives and how it sends on.

    Incoming and outgoing activity are two aggregations (by recipient and by sender) joined
    on the address; hot addresses combine map-side in both. Distinct counts are HyperLogLog
    estimates: exact distinct counts of several columns in one aggregate would make Spark
    expand every row once per column.
    """
    wei = parse_wei("value")
    incoming = txs.where(is_present("to_address")).groupBy(F.col("to_address").alias("address")).agg(
        F.count(F.lit(1)).alias("in_count"), F.approx_count_distinct("from_address").alias("in_senders"),
        F.sum(wei).alias("in_wei"), F.count_if(wei == 0).alias("zero_in"),
        F.count_if(F.col("input") != "0x").alias("calls_in"),
        F.min("block_timestamp").alias("first_in"), F.max("block_timestamp").alias("last_in"),
        F.approx_count_distinct(month_start("block_timestamp")).alias("in_months"),
        F.avg("gas").alias("mean_gas"), F.avg("gas_price").alias("mean_gas_price"))
    outgoing = txs.where(is_present("from_address")).groupBy(F.col("from_address").alias("address")).agg(
        F.count(F.lit(1)).alias("out_count"), F.approx_count_distinct("to_address").alias("out_recipients"),
        F.sum(wei).alias("out_wei"), F.min("block_timestamp").alias("first_out"),
        F.max("block_timestamp").alias("last_out"))
    f = incoming.join(outgoing, "address", "left")
    return f.select(
        "address",
        _log(F.col("in_count")).alias("log_in_count"),
        _log(F.col("in_senders")).alias("log_in_senders"),
        _log(F.col("in_wei")).alias("log_in_wei"),
        _log(F.col("in_wei") / F.col("in_count")).alias("log_mean_in_wei"),
        (F.col("zero_in") / F.col("in_count")).alias("zero_value_share"),
        (F.col("calls_in") / F.col("in_count")).alias("call_share"),
        _log((F.col("last_in") - F.col("first_in")) / 86400).alias("log_active_days"),
        F.col("in_months").cast("double").alias("in_months"),
        _log(F.col("out_count")).alias("log_out_count"),
        _log(F.col("out_recipients")).alias("log_out_recipients"),
        _log(F.col("out_wei")).alias("log_out_wei"),
        (F.coalesce(F.col("out_count"), F.lit(0)) / F.col("in_count")).alias("out_in_ratio"),
        _log(F.col("mean_gas")).alias("log_mean_gas"),
        _log(F.col("mean_gas_price")).alias("log_mean_gas_price"),
        (F.coalesce(F.col("last_out"), F.lit(0)) > F.col("last_in")).cast("double").alias("sends_after_last_receipt"),
        _log(F.greatest(F.col("first_out") - F.col("first_in"), F.lit(0)) / 86400).alias("log_days_to_first_send"),
        F.greatest(F.lit(1.0) - F.col("in_senders") / F.col("in_count"), F.lit(0.0)).alias("sender_repeat_share"),
    ).na.fill(0.0, FEATURES)


def scam_address_classifier(txs: DataFrame, scams: DataFrame, seed: int = 5, max_others: int = 1_000_000) -> DataFrame:
    """Score every recipient address in [0, 1] by how much it behaves like a listed scam.

    Labels: 1 for an exact scam-listing address text. Gradient-boosted trees are trained on
    the addresses outside the held-out endings, with the rare positive class up-weighted. Of
    addresses that are not listed, about `max_others` at most are trained on, chosen by a hash. The
    features are stored once for the class weights, every pass of the fit, and the scoring.
    """
    listed = scams.where(F.col("address").isNotNull()).select("address").distinct() \
        .withColumn("label", F.lit(1.0))
    data = cut_lineage(address_features(txs).join(listed, "address", "left").na.fill(0.0, ["label"]))
    held_out = F.substring("address", -1, 1).isin(list(HELD_OUT_ENDINGS))
    train = data.where(~held_out)
    others = train.agg(F.count_if(F.col("label") == 0.0).alias("others"))
    share = F.pmod(F.xxhash64("address"), F.lit(1_000_000)) * F.col("others") / 1_000_000
    train = attach_scalar(train, others).where((F.col("label") == 1.0) | (share < max_others)).drop("others")
    balance = train.agg((F.count(F.lit(1)) / F.greatest(F.sum("label"), F.lit(1.0)) - 1).alias("pos_weight"))
    train = attach_scalar(train, balance).withColumn(
        "weight", F.when(F.col("label") == 1.0, F.col("pos_weight")).otherwise(F.lit(1.0)))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", maxIter=40, maxDepth=4,
                      stepSize=0.1, subsamplingRate=0.8, seed=seed),
    ]).fit(train)
    scored = model.transform(data)
    return scored.select("address", vector_to_array("probability")[1].alias("score"))


def monthly_counts(txs: DataFrame) -> DataFrame:
    """Rows per calendar month (UTC): `month_start`, `n`."""
    return txs.groupBy(month_start("block_timestamp").alias("month_start")).agg(F.count(F.lit(1)).alias("n"))


def forecast_counts(monthly: DataFrame, horizon: int = 6, half_life: float = 1.0) -> DataFrame:
    """Forecast `horizon` months after the last month of `monthly` (`month_start`, `n`).

    A log-linear trend is fitted by weighted least squares to all months with data (the sums are
    Spark aggregates over one row per month); a month counts half as much as one `half_life`
    months later. One month forecasts best over all past months of growth and decline. The band is
    two weighted residual standard deviations in log space.
    """
    indexed = monthly.select("month_start", "n", (F.year("month_start") * 12 + F.month("month_start")).alias("t"))
    last = indexed.agg(F.max("t").alias("t_max"), F.max("month_start").alias("last_month"))
    x = (F.col("t") - F.col("t_max")).cast("double")
    points = attach_scalar(indexed, last).select(x.alias("x"), F.log("n").alias("y"), F.pow(F.lit(2.0), x / half_life).alias("w"))
    total = lambda *names: F.sum(reduce(mul, map(F.col, names)))
    fit = points.agg(total("w").alias("k"), total("w", "x").alias("sx"), total("w", "y").alias("sy"),
                     total("w", "x", "x").alias("sxx"), total("w", "x", "y").alias("sxy"), F.count(F.lit(1)).alias("months"))
    spread = F.col("k") * F.col("sxx") - F.col("sx") ** 2
    slope = F.when(F.col("months") > 1, (F.col("k") * F.col("sxy") - F.col("sx") * F.col("sy")) / spread).otherwise(F.lit(0.0))
    coef = fit.select("k", slope.alias("b"), "sx", "sy") \
        .select("k", "b", ((F.col("sy") - F.col("b") * F.col("sx")) / F.col("k")).alias("a"))
    resid = attach_scalar(points, coef).agg(
        F.sqrt(F.sum(F.col("w") * (F.col("y") - F.col("a") - F.col("b") * F.col("x")) ** 2) / F.sum("w")).alias("s"))
    steps = monthly.sparkSession.range(1, horizon + 1).select(F.col("id").cast("double").alias("x"))
    ahead = attach_scalar(attach_scalar(attach_scalar(steps, coef), resid), last).select(
        F.add_months("last_month", F.col("x").cast("int")).alias("month_start"),
        (F.col("a") + F.col("b") * F.col("x")).alias("log_n"), F.coalesce("s", F.lit(0.0)).alias("s"))
    return ahead.select(
        month_label("month_start").alias("month"), "month_start",
        F.exp("log_n").alias("forecast_tx_count"),
        F.exp(F.col("log_n") - 2 * F.col("s")).alias("lower"),
        F.exp(F.col("log_n") + 2 * F.col("s")).alias("upper"))


def monthly_tx_forecast(txs: DataFrame, horizon: int = 6, half_life: float = 1.0) -> DataFrame:
    """Transaction counts forecast for the `horizon` months after the data ends."""
    return forecast_counts(cut_lineage(monthly_counts(txs)), horizon, half_life)


def forecast_backtest(txs: DataFrame, holdout: int = 3, half_life: float = 1.0) -> DataFrame:
    """The forecast fitted without the last `holdout` months, beside what those months held:
    month, actual, forecast, absolute percentage error, and whether the band covered it."""
    monthly = cut_lineage(monthly_counts(txs))
    cutoff = monthly.agg(F.add_months(F.max("month_start"), 1 - holdout).alias("cutoff"))
    flagged = attach_scalar(monthly, cutoff)
    train = flagged.where(F.col("month_start") < F.col("cutoff")).select("month_start", "n")
    actual = flagged.where(F.col("month_start") >= F.col("cutoff")).select("month_start", F.col("n").alias("actual"))
    predicted = forecast_counts(train, holdout, half_life)
    return actual.join(predicted, "month_start").select(
        "month", "actual", "forecast_tx_count",
        (F.abs(F.col("forecast_tx_count") - F.col("actual")) / F.col("actual")).alias("abs_pct_error"),
        ((F.col("actual") >= F.col("lower")) & (F.col("actual") <= F.col("upper"))).alias("covered"))


def held_out_auc(scores: DataFrame, scams: DataFrame) -> float | None:
    """Area under the ROC curve of `scores` (address, score) on the held-out addresses, with
    exact scam-listing texts as positives; None when the held-out set lacks either class."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    listed = scams.where(F.col("address").isNotNull()).select("address").distinct().withColumn("label", F.lit(1.0))
    held = scores.join(listed, "address", "left").na.fill(0.0, ["label"]) \
        .where(F.substring("address", -1, 1).isin(list(HELD_OUT_ENDINGS)))
    classes = held.agg(F.sum("label").alias("pos"), F.count(F.lit(1)).alias("n")).first()
    if not classes.pos or classes.pos == classes.n:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held)
