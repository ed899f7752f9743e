"""Distributed operators against brute force, with many partitions and one dominant group."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from chainscope.operators.matching import mark_likely
from chainscope.operators.ranking import rank_all, top_k


def test_rank_all_numbers_every_row_in_order(spark):
    rnd = random.Random(1)
    data = [(f"m{i:05d}", rnd.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(data, "miner string, total long").repartition(13)
    got = [(r["rank"], r.miner) for r in rank_all(df, [F.desc("total"), F.asc("miner")]).collect()]
    expected = sorted(data, key=lambda x: (-x[1], x[0]))
    assert sorted(got) == [(i + 1, m) for i, (m, _) in enumerate(expected)]


def test_top_k_ties_break_by_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 7), ("d", 1)], "k string, v long")
    assert [tuple(r) for r in top_k(df, [F.desc("v"), F.asc("k")], 3).collect()] == \
        [(1, "c", 7), (2, "a", 5), (3, "b", 5)]


def test_mark_likely_marks_every_listed_key_and_few_others(spark):
    rows = spark.range(20_000).withColumn("text", F.col("id").cast("string"))
    keys = rows.where("id % 100 = 7").select(F.xxhash64("text").alias("key"))
    marked = {r["id"] for r in mark_likely(rows, F.xxhash64("text"), keys, "marked").where("marked").collect()}
    assert {i for i in range(20_000) if i % 100 == 7} <= marked and len(marked) < 210
    assert mark_likely(rows, F.xxhash64("text"), keys.limit(0), "marked").where("not marked").count() == 20_000
