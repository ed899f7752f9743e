"""Heavy hitters from mergeable summaries against exact counts, on a skewed column built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from chainscope.operators.sketches import heavy_hitters


def test_heavy_hitters_bounds_on_skewed_data(spark):
    n = 60000
    # Made-up skewed recipients: one holds a third of the rows, a few hold about 1%, the rest are a long tail.
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 97 == 1, F.lit("one_pct_a"))
        .when(F.col("id") % 101 == 2, F.lit("one_pct_b"))
        .when(F.col("id") % 125 == 4, F.lit("under"))
        .when(F.col("id") % 1000 == 5, F.lit(""))
        .when(F.col("id") % 1000 == 6, F.lit(None))
        .otherwise(F.concat(F.lit("tail"), (F.col("id") % 20000).cast("string"))).alias("to_address")
    ).repartition(7)
    exact = {r.to_address: r["count"] for r in df.groupBy("to_address").count().collect()}
    got = {r.to_address: r.est_rows for r in heavy_hitters(df, "to_address", 0.01, 0.001).collect()}
    must = {a for a, c in exact.items() if a and c >= 0.01 * n}
    must_not = {a for a, c in exact.items() if a and c < 0.009 * n}
    assert must <= set(got) and not set(got) & must_not
    assert all(abs(got[a] - exact[a]) <= 0.001 * n for a in got)
    assert "" not in got and None not in got
