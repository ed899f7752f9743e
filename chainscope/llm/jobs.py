"""Training-data jobs over a folder of Parquet tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from chainscope.llm.bpe import Vocabulary, decode_tokens, encode_texts, load_vocabulary
from chainscope.llm.html_text import extract_main_text
from chainscope.llm.jaccard import link_similar
from chainscope.llm.language import identify_language, train_language_filter
from chainscope.llm.licenses import LICENSE_NAMES, LICENSE_NOTICES, scan_licenses
from chainscope.llm.mixture import count_words, mix_sources
from chainscope.llm.nearest import nearest_vectors
from chainscope.llm.packing import pack_tokens
from chainscope.llm.texts import fold
from chainscope.llm.toxicity import score_toxicity, train_toxicity
from chainscope.sources.tables import table_path


#: The vocabulary file in the folder that the environment variable TOKENIZER_DIR names.
VOCABULARY_FILE = "word_bpe_49k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out third."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False))
    model = train_language_filter(docs.where(~held_out))
    return identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels outside the held-out fifth."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    model = train_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model)


def _vocabulary(tokenizer_dir: str | None) -> Vocabulary:
    return load_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded to token ids and decoded again, with digests of both."""
    vocabulary = _vocabulary(tokenizer_dir)
    tokens = encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    return decode_tokens(tokens, vocabulary).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of 0.85 or more on 4-word n-grams."""
    return link_similar(_table(spark, data_dir, "documents"), k=4, percent=85)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of sources weighted 1, 2, 3, ... takes of every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document tokenised and packed into rows of 2,048 token ids, padded with the
    end-of-text token."""
    vocabulary = _vocabulary(tokenizer_dir)
    tokens = encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    return pack_tokens(tokens, pad_id=vocabulary.added["<|endoftext|>"])


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one."""
    return nearest_vectors(_table(spark, data_dir, "embeddings"), lambda vec_id: vec_id % 50 == 0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names or grants, and where it names them."""
    found = scan_licenses(_table(spark, data_dir, "documents").select("doc_id", "text"), LICENSE_NAMES + LICENSE_NOTICES)
    names = F.filter("licenses", lambda place: place["wording"] < len(LICENSE_NAMES))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda place: place["label"]))), ",")
    starts = F.transform(names, lambda place: place["start"])
    return found.select("doc_id", "n_words", F.size(names).cast("bigint").alias("n_base"),
                        F.array_min(starts).cast("bigint").alias("first_word"), F.array_max(starts).cast("bigint").alias("last_word"),
                        labels(names).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("licenses", lambda place: place["covered"])), F.lit(0.0)).alias("score"))
