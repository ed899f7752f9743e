"""From raw documents to token ids, in stages that each keep, drop or repeat documents.

`run` applies the stages in order. Each result is written to the shared folder and read again, so
a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from chainscope.llm.bpe import encode_texts, load_vocabulary
from chainscope.llm.jaccard import link_similar
from chainscope.llm.jobs import VOCABULARY_FILE
from chainscope.llm.language import UNDETERMINED, identify_language, train_language_filter
from chainscope.llm.mixture import count_words, mix_sources
from chainscope.llm.toxicity import score_toxicity, train_toxicity
from chainscope.operators.lineage import write_and_reread
from chainscope.sources.tables import table_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: The part of the known n-grams usual in its language that a document must have. Labelled documents
#: have a fifth at the very least, random letters a hundredth.
LEAST_KNOWN = 0.1


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic, judged by a model learned from the labelled ones."""
    model = train_toxicity(docs, spark.read.parquet(table_path(data_dir, "labels")))
    kept = docs.select(*COLUMNS, F.col("text").alias("scored"))
    return score_toxicity(kept, model, text="scored").where(F.col("predicted") == 0).select(*COLUMNS)


def drop_undetermined_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written in one of the languages that documents name. Those without a letter go,
    and those of random strings, encoded data or unknown scripts; a missing language is filled in.
    Where no document names its language, there is none to compare with, and every document with a
    letter stays."""
    model = train_language_filter(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    kept = docs.select(*COLUMNS, F.col("text").alias("read"))
    return identify_language(kept, model, text="read", least_known=LEAST_KNOWN) \
        .where(F.col("lang_pred") != UNDETERMINED) \
        .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by a Jaccard similarity of 0.8 or more on five-word
    n-grams: the one with the smallest id, where a missing id comes last. Documents are told apart
    by id and text, so different texts under one id are judged each for itself; rows that repeat
    both are reduced to one. Documents without words have no group and stay."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.unhex(F.md5("text")).alias("digest"))
    keyed = docs.select(*COLUMNS, key.alias("key"))
    groups = link_similar(keyed, k=5, percent=80, doc_id="key").withColumnRenamed("doc_id", "key").where("n_shingles > 0")
    dropped = groups.where(F.col("component_id") != F.col("key")).select("key").distinct()
    repeated = groups.where(F.col("component_id") == F.col("key")).groupBy("key").count().where("count > 1")
    kept = keyed.join(dropped, "key", "left_anti")
    once = kept.join(repeated, "key", "left_semi").dropDuplicates(["key"])
    return kept.join(repeated, "key", "left_anti").unionByName(once).select(*COLUMNS)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, which may be never."""
    mixed = mix_sources(docs.select(*COLUMNS, count_words(F.col("text")).alias("size")))
    return mixed.where(F.col("copies") > 0) \
        .select(*COLUMNS, F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, as 32-bit little-endian integers."""
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return encode_texts(docs.select("doc_id", "source", "text"), vocabulary)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_undetermined_language),
    ("near duplicates", keep_one_of_similar),
    ("source mix", mix_by_source),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = write_and_reread(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
