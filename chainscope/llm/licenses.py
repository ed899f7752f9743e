"""License scans by diagonal voting, in DataFrame functions only.

Every run of k words of a document is hashed and joined to the places where known license wordings
have the same run. A match is a vote for the diagonal on which the wording would lie, its place in
the document less its place in the wording: an undisturbed copy puts all its votes on one diagonal,
and words added or left out move the rest to a neighbouring one. Neighbouring diagonals of a wording
are therefore merged, and what they cover of the wording decides whether it is there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

#: Words of the runs that are compared; shorter wordings are compared as a whole.
RUN = 4
#: The part of a wording's runs that a document must have.
LEAST_COVERED = 0.5
#: Diagonals are neighbours when they lie no further apart than one word in so many of the wording.
WORDS_PER_SHIFT = 8

#: Names of licenses: label and wording.
LICENSE_NAMES = (
    ("apache", "apache license"),
    ("gpl", "general public license"),
    ("mit", "mit license"),
)

#: Wordings by which well-known licenses are granted: label and wording.
LICENSE_NOTICES = (
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License. You may obtain a copy of the License at"),
    ("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
               "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("creative-commons", "licensed under CC BY"),
    ("creative-commons", "licensed under a Creative Commons Attribution"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
)


def license_words(text: Column) -> Column:
    """The words of a text: A-Z in lower case, cut at every ASCII character but letters and digits."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _run(words: Column, start: Column, size: int) -> Column:
    return F.xxhash64(*[F.get(words, start + i) for i in range(size)])


def wording_runs(spark: SparkSession, wordings: Sequence[tuple[str, str]]) -> DataFrame:
    """The runs of all wordings: hash, words, place in the wording (`at`) and number of runs (`runs`)."""
    rows = [F.struct(F.lit(i).alias("wording"), F.lit(label).alias("label"), F.lit(text).alias("text"))
            for i, (label, text) in enumerate(wordings)]
    words = spark.range(1).select(F.inline(F.array(*rows))).select("wording", "label", license_words(F.col("text")).alias("known"))
    size = F.least(F.size("known"), F.lit(RUN))
    runs = F.size("known") - size + 1
    hashed = F.coalesce(*[F.when(size == n, _run(F.col("known"), F.col("at"), n)) for n in range(1, RUN + 1)])
    return words.where(F.size("known") > 0) \
        .select("wording", "label", "known", size.alias("size"), runs.alias("runs"), F.explode(F.sequence(F.lit(0), runs - 1)).alias("at")) \
        .select("wording", "label", "size", "runs", "at", hashed.alias("hash"), F.slice("known", F.col("at") + 1, F.col("size")).alias("run"))


def scan_licenses(docs: DataFrame, wordings: Sequence[tuple[str, str]], text: str = "text") -> DataFrame:
    """`docs` without `text` and with

    - `n_words`: the words of the text;
    - `licenses`: for each place where a wording was found, {start, end} in words from 0, the
      wording's `label` and its number in `wordings`, and the share of it that is `covered`.

    A wording of at most four words is found only word by word; of a longer one, half of its runs of
    four words must be there. NULL and empty texts have no words. Every row is judged for itself,
    repeated ones too, and columns of `docs` named like an output are replaced.
    """
    kept = [c for c in docs.columns if c not in (text, "n_words", "licenses")]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(F.lit(0), *kept).alias("kept"), license_words(F.col(text)).alias("words"))
    known = wording_runs(docs.sparkSession, wordings)
    sizes = sorted({min(RUN, size) for size, in known.select("size").distinct().collect()})

    # One place more than there are words: it stands for the document itself.
    placed = rows.select("row", "kept", "words", F.explode(F.sequence(F.lit(0), F.size("words"))).alias("place"))
    itself = F.col("place") == F.size("words")
    runs = placed.select("row", "kept", "words", "place", itself.alias("itself"), F.explode(
        F.when(itself, F.array(F.lit(0).cast("bigint"))).otherwise(F.array(*[_run(F.col("words"), F.col("place"), n) for n in sizes]))).alias("hash"))
    same = ~F.col("itself") & (runs["hash"] == known["hash"]) & (F.slice("words", F.col("place") + 1, F.col("size")) == F.col("run"))
    votes = runs.join(F.broadcast(known), same, "left").where(F.col("itself") | F.col("wording").isNotNull()) \
        .select("row", "wording", "label", "runs", (F.col("place") - F.col("at")).alias("diagonal"), F.col("place").alias("start"),
                (F.col("place") + F.col("size")).alias("end"), F.when(F.col("itself"), F.size("words")).alias("n_words"),
                F.when(F.col("itself"), F.col("kept")).alias("kept"))

    diagonals = votes.groupBy("row", "wording", "label", "runs", "diagonal").agg(
        F.count("start").alias("votes"), F.min("start").alias("start"), F.max("end").alias("end"),
        F.first("n_words").alias("n_words"), F.first("kept").alias("kept"))
    in_order = Window.partitionBy("row", "wording").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(in_order) > F.floor(F.col("runs") / WORDS_PER_SHIFT)
    merged = diagonals.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")) \
        .withColumn("group", F.sum("apart").over(in_order)) \
        .groupBy("row", "wording", "label", "group").agg(
            F.least(F.lit(1.0), F.sum("votes") / F.first("runs")).alias("covered"), F.min("start").alias("start"),
            F.max("end").alias("end"), F.first("n_words").alias("n_words"), F.first("kept").alias("kept"))
    found = F.when(F.col("wording").isNotNull() & (F.col("covered") >= LEAST_COVERED),
                   F.struct("start", "end", "label", "wording", "covered"))
    return merged.groupBy("row").agg(F.first("kept", True).alias("kept"), F.max("n_words").cast("bigint").alias("n_words"),
                                     F.array_sort(F.collect_list(found)).alias("licenses")) \
        .select(*[F.col("kept")[c].alias(c) for c in kept], "n_words", "licenses")
