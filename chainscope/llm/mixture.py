"""Mixing sources to target weights by entropy balancing.

Of all document rates that give a source its target number of words, with none above the most copies allowed,
the ones closest in entropy to taking each document once are exp(x * size): one multiplier x for each source
tilts its documents by their length. The multipliers solve a convex dual. Newton steps find them for all sources
at once, each step being one Spark aggregation over all documents by their size.

Rates then become whole copies: every document gets the whole part of its rate, and some get one copy more, chosen
from the longest to the shortest so that what is taken stays as close to the target as possible.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from chainscope.operators.lineage import cut_lineage
from chainscope.operators.ranking import rank_all

#: Words, rows and bytes of text of the documents that one task rounds together, on average.
ROUNDED_WORDS, ROUNDED_ROWS, ROUNDED_BYTES = 2_000_000, 500_000, 64_000_000
NEWTON_STEPS = 60
SOLVED = ("source_size", "target", "copies")


def count_words(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def capped_targets(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """`sources` (`source_size`, `weight`) with `target`: shares by weight of the sum of all sizes,
    none above `most` times its source's size; what is cut off is shared again by weight."""
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    limit = most * F.col("source_size")
    level, capped = 0.0, -1
    while True:
        # Words for each unit of weight, if the sources at their limit stay there.
        full = F.col("weight") * level >= limit
        row = sources.agg(F.count(F.when(full, 1)).alias("n"), F.sum(F.when(full, limit)).alias("spent"),
                          F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if row["n"] == capped or not row["weight"]:
            break
        capped, level = row["n"], (total - (row["spent"] or 0.0)) / row["weight"]
    return sources.withColumn("target", F.least(limit, F.col("weight") * level).cast("double"))


def solve_multipliers(sizes: DataFrame, targets: DataFrame, most: float = 3.0) -> DataFrame:
    """`targets` (`source`, `source_size`, `target`) with `x`, for which the rates min(`most`, exp(x * size)) of
    the source's documents take `target` words. `sizes` has the number `n` of documents of each `source` and `size`.

    The multiplier always lies between two bounds, which every step narrows; a Newton step that would leave
    them is replaced by their middle. A target of all words that may be taken gives the upper bound, at which
    every document with a word is at its limit.
    """
    share = F.col("target") / F.greatest(F.col("source_size"), F.lit(1))
    state = cut_lineage(targets.withColumn("low", F.when(share > 0, F.least(F.lit(0.0), F.log(share))).otherwise(0.0))
                        .withColumn("high", F.when(share > 1, F.lit(math.log(most))).otherwise(0.0))
                        .withColumn("x", F.when(share >= most, F.col("high")).otherwise(0.0)))
    for _ in range(NEWTON_STEPS):
        tilt = F.exp(F.least(F.col("x") * F.col("size"), F.lit(math.log(most))))
        words = F.col("n") * F.col("size")
        free = F.when(F.col("x") * F.col("size") < math.log(most), words * F.col("size") * tilt)
        sums = sizes.join(state.select(F.col("source").alias("of"), "x"), F.col("source").eqNullSafe(F.col("of"))) \
            .groupBy("of").agg(F.sum(words * tilt).alias("taken"), F.coalesce(F.sum(free), F.lit(0.0)).alias("slope"))
        missing = F.col("target") - F.col("taken")
        low, high = F.when(missing > 0, F.col("x")).otherwise(F.col("low")), F.when(missing < 0, F.col("x")).otherwise(F.col("high"))
        newton = F.col("x") + F.try_divide(missing, F.col("slope"))
        done = F.abs(missing) <= 1e-9 * F.col("target")
        state = cut_lineage(state.join(sums, F.col("source").eqNullSafe(F.col("of"))).drop("of")
                            .withColumns({"done": done, "newton": newton, "low": low, "high": high})
                            .withColumn("x", F.when(F.col("done"), F.col("x")).when(F.col("newton").between(F.col("low"), F.col("high")), F.col("newton"))
                                        .otherwise((F.col("low") + F.col("high")) / 2)).drop("taken", "slope", "newton"))
        if state.where(~F.col("done")).isEmpty():
            break
        state = state.drop("done")
    return state.select(*targets.columns, "x")


def mix_sources(docs: DataFrame, most: float = 3.0, source: str = "source", size: str = "size") -> DataFrame:
    """`docs` with `source_size`, `target` and `copies`, how often the mix takes each document.

    Sources ordered by code point, NULL last, weigh 1, 2, 3, 1, 2, ... `size` is the words of a
    document; NULL counts as 0. `copies` is never above `most`, a whole number. A document without words
    is taken once, and a source without words has target 0. Every row is kept, repeated rows count each for itself, and an empty
    table gives an empty result. Columns of `docs` named like an output are replaced.
    """
    docs = docs.drop(*SOLVED).withColumn(size, F.coalesce(F.col(size), F.lit(0)).cast("bigint"))
    held = [F.coalesce(F.octet_length(c), F.lit(0)).cast("bigint") for c, kind in docs.dtypes if kind in ("string", "binary")]
    groups = F.greatest(F.lit(1), F.ceil(F.sum(size) / ROUNDED_WORDS), F.ceil(F.count(F.lit(1)) / ROUNDED_ROWS),
                        F.ceil(F.sum(sum(held, F.lit(0))) / ROUNDED_BYTES))
    sizes = cut_lineage(docs.groupBy(F.col(source).alias("_source"))
                        .agg(F.sum(size).alias("source_size"), groups.alias("_groups")))
    ranked = rank_all(sizes, [F.col("_source").asc_nulls_last()], "_rank").withColumn("weight", (F.col("_rank") - 1) % 3 + 1)
    targets = capped_targets(cut_lineage(ranked), most).withColumnRenamed("_source", "source")
    by_size = cut_lineage(docs.groupBy(F.col(source).alias("source"), F.col(size).alias("size")).agg(F.count(F.lit(1)).alias("n")))
    solved = solve_multipliers(by_size, targets.select("source", "source_size", "target", "_groups"), most) \
        .withColumnRenamed("source", "_source")

    # A rate within rounding error of a whole number of copies is that number.
    rate = F.round(F.exp(F.least(F.col("x") * F.col(size), F.lit(math.log(most)))), 9)
    rated = docs.join(solved, docs[source].eqNullSafe(solved["_source"])).withColumn("_rate", rate).drop("_source", "x") \
        .withColumn("_order", F.xxhash64(*[c for c, kind in docs.dtypes if "map" not in kind])) \
        .withColumn("_group", F.pmod("_order", "_groups")).drop("_groups")
    result = StructType(docs.schema.fields + StructType.fromDDL("source_size bigint, target double, copies int").fields)

    def rounded(table: pa.Table) -> pa.Table:
        table = table.sort_by([(size, "descending"), ("_order", "ascending")])
        copies, owed = [], 0.0
        for words, rate in zip(table.column(size).to_pylist(), table.column("_rate").to_pylist()):
            whole = int(rate)
            owed += (rate - whole) * words
            extra = rate > whole and 2 * owed >= words > 0
            owed -= extra * words
            copies.append(whole + extra)
        table = table.append_column("copies", pa.array(copies, pa.int32()))
        return table.select(result.names)

    return rated.groupBy(source, "_group").applyInArrow(rounded, result)
