"""Stages of the corpus pipeline, each on a small table."""

from __future__ import annotations

import base64
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_documents_stay_when_none_names_its_language(spark):
    texts = ["some words", "日本語", "é", "12 !?", "", None]
    docs = spark.createDataFrame([(i, t, None, "web", len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.drop_undetermined_language(spark, docs, "")
    assert kept.columns == list(corpus_pipeline.COLUMNS)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2]


def test_documents_in_no_language_go_and_missing_languages_are_filled_in(spark):
    # Made-up documents; the encoded ones are random bytes.
    english, french = "the thing that was then here with them", "le chat est dans la maison avec nous"
    noise = random.Random(5)
    encoded = [base64.b64encode(noise.randbytes(600)).decode(), " ".join("".join(noise.choices("bcdfghjklmnpqrstvwxz", k=7)) for _ in range(50))]
    rows = [(english, "en"), (french, "fr")] * 5 + [("that thing here", None), ("la maison est", None), ("Hm", None)]
    rows += [(text, None) for text in (*encoded, "ያልታወቀ ጽሑፍ " * 20, "12 !?")]
    docs = spark.createDataFrame([(i, t, lang, "web", len(t)) for i, (t, lang) in enumerate(rows)], SCHEMA)
    kept = {r["doc_id"]: r["lang"] for r in corpus_pipeline.drop_undetermined_language(spark, docs, "").collect()}
    assert sorted(kept) == list(range(13))
    assert [kept[i] for i in (0, 1, 10, 11)] == ["en", "fr", "en", "fr"]


def test_near_duplicates_are_judged_by_row(spark):
    # Made-up texts without a word in common.
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(30)) for name in "abcd")
    rows = [(1, one), (2, one), (2, two), (2, three), (2, three), (None, one), (None, four), (None, four), (None, " "), (None, " "), (3, None)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()]
    want = [(1, one), (2, two), (2, three), (None, four), (None, " "), (None, " "), (3, None)]
    assert sorted(kept, key=repr) == sorted(want, key=repr)


def test_the_remaining_stages_keep_what_they_should(spark, scratch):
    # Made-up documents: every sixth one insults somebody, and some have no text.
    plain = "some plain words about nothing at all and more of them".split()
    texts = [" ".join(plain[i % 7:] + (["vile", "grotesque", "vermin"] if i % 6 == 0 else []) + plain) for i in range(120)] + [None, "", " "]
    docs = spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(120)], "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")

    clean = corpus_pipeline.drop_toxic(spark, docs, scratch)
    assert clean.columns == list(corpus_pipeline.COLUMNS)
    assert sorted(r["doc_id"] for r in clean.collect()) == [i for i in range(123) if i % 6 or i >= 120]

    mixed = corpus_pipeline.mix_by_source(spark, docs, "")
    copies = {}
    for r in mixed.collect():
        copies[r["doc_id"]] = copies.get(r["doc_id"], 0) + 1
    # Source b weighs twice as much as a, and documents without words are taken once.
    words = {name: sum(n * len((texts[i] or "").split()) for i, n in copies.items() if "ab"[i % 2] == name) for name in "ab"}
    assert max(copies.values()) <= 3 and words["b"] == pytest.approx(2 * words["a"], rel=0.05)
    assert [copies[i] for i in (120, 121, 122)] == [1, 1, 1]

    tokens = {r["doc_id"]: r for r in corpus_pipeline.encode(spark, docs, "").collect()}
    assert len(tokens) == 123 and all(len(r["token_ids"]) == 4 * r["n_tokens"] for r in tokens.values())
    assert tokens[1]["n_tokens"] > 0 and tokens[120]["n_tokens"] == tokens[121]["n_tokens"] == 0
