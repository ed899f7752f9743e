"""Operators against plain versions of what they compute: whole enumerations, exact sets, other solvers."""

from __future__ import annotations

import math
import os
import random
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from chainscope.llm import fingerprints, html_text, language, mixture, packing, toxicity
from chainscope.llm.texts import fold

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_marginals_of_a_page_equal_those_of_all_states():
    model = html_text.default_model()
    page = "<body><nav><a href=x>Home</a></nav><div class=post><h1>A title</h1><p>Some words that go on.</div>"
    nodes = html_text.PageTree(page).nodes
    assert 5 < len(nodes) < 11
    likely = lambda node, state: math.prod(model.evidence[f][state] for f in node.features if f in model.evidence)
    main, total = [0.0] * len(nodes), 0.0
    for states in product(range(3), repeat=len(nodes)):
        p = likely(nodes[0], states[0])
        for node, state in zip(nodes[1:], states[1:]):
            p *= model.between[node.text is not None][states[node.parent]][state] * likely(node, state)
        total += p
        main = [m + p * (state == html_text.MAIN) for m, state in zip(main, states)]
    assert model.marginals(nodes) == pytest.approx([m / total for m in main])


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def hash_all(values: list[int], seed: int = 42) -> int:
    for value in values:
        seed = xxhash.xxh64_intdigest((value % (1 << 64)).to_bytes(8, "little"), seed)
    return signed(seed)


def plain_fingerprint(text: str, lexicon: set[int]) -> str:
    terms = list(dict.fromkeys(signed(xxhash.xxh64_intdigest(t.encode(), 42)) for t in text.lower().split()))
    kept = [t for t in terms if t % fingerprints.TABLE_BITS in lexicon]
    used = kept if len(kept) >= 4 else terms or [signed(xxhash.xxh64_intdigest(text.encode(), 42))]
    parts, size = [], max(5, math.ceil(math.log2(len(used))))
    for bits in range(size, size + 3):
        subsets = [sorted(t for t in used if t % (1 << bits) == i) for i in range(fingerprints.SUBSETS)]
        parts.append(",".join([str(bits), *[f"{hash_all(s) % (1 << 64):X}"[:8] if s else "" for s in subsets]]))
    return ";".join(parts)


def test_fingerprints_equal_a_plain_version(spark):
    source = random.Random(9)
    texts = [" ".join(f"w{int(source.triangular(0, 400, 0))}" for _ in range(source.choice([0, 1, 3, 40, 300]))) for _ in range(60)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    lexicon = fingerprints.choose_lexicon(docs, least=0.05, most=0.2)
    number = {}
    for text in texts:
        for term in set(text.split()):
            number[term] = number.get(term, 0) + 1
    band = {signed(xxhash.xxh64_intdigest(t.encode(), 42)) % fingerprints.TABLE_BITS for t, n in number.items() if 3 <= n <= 12}
    got = docs.select("text", fingerprints.fingerprint(F.col("text"), lexicon).alias("f")).collect()
    assert all(r["f"] == plain_fingerprint(r["text"], band) for r in got)


def test_language_filter_holds_exactly_the_ngrams_of_each_language(spark):
    # Made-up languages over different letters; some words are in both.
    source = random.Random(2)
    word = lambda letters: "".join(source.choices(letters, k=6))
    shared = [word("mnopq") for _ in range(20)]
    texts = {lang: " ".join([*(word(letters) for _ in range(300)), *shared]) for lang, letters in (("aa", "abcdefm"), ("bb", "uvwxyzm"))}
    model = language.train_language_filter(spark.createDataFrame([(t, lang) for lang, t in texts.items()], "text string, lang string"))
    grams = {lang: set(np.concatenate(list(language.ngram_hashes(t))).tolist()) for lang, t in texts.items()}
    unknown = set(np.random.default_rng(1).integers(0, 1 << 63, 20_000).tolist())
    for bit, lang in enumerate(model.languages):
        holds = lambda hashes: (model.masks(np.array(sorted(hashes), np.uint64))[0] >> np.uint64(bit)) & np.uint64(1)
        assert holds(grams[lang]).all()
        assert holds(unknown).mean() < 0.01


def test_ngrams_are_counted_in_blocks(spark, monkeypatch):
    import pyarrow as pa
    texts = ["one two three " * 50, "four five " * 70, "six"]
    batch = pa.RecordBatch.from_pydict({"lang": ["a", "b", "a"], "text": texts})

    def counts() -> dict:
        found: dict = {}
        for part in language._count_ngrams(iter([batch, batch])):
            for lang, gram, n in zip(*(c.to_pylist() for c in part.columns)):
                found[lang, gram] = found.get((lang, gram), 0) + n
        return found

    whole = counts()
    monkeypatch.setattr(language, "BLOCK", 100)
    assert counts() == whole and sum(whole.values()) == 2 * sum(len(h) for t in texts for h in language.ngram_hashes(t))


def plain_multiplier(sizes: list[int], target: float, most: float) -> float:
    """By halving an interval."""
    low, high = -50.0, math.log(most)
    for _ in range(200):
        x = (low + high) / 2
        taken = sum(s * min(most, math.exp(min(x * s, 5.0))) for s in sizes)
        low, high = (x, high) if taken < target else (low, x)
    return x


def test_rates_equal_those_of_a_plain_solver(spark):
    source = random.Random(4)
    sizes = {name: [source.choice([0, 1, 5, 60, 900, 20_000]) for _ in range(300)] for name in ("few", "many", "all", "same", None)}
    shares = {"few": 0.2, "many": 2.4, "all": 3.0, "same": 1.0, None: 0.9}
    by_size = spark.createDataFrame([(name, s, 1) for name, own in sizes.items() for s in own], "source string, size bigint, n bigint") \
        .groupBy("source", "size").agg(F.sum("n").alias("n"))
    targets = spark.createDataFrame([(name, sum(own), shares[name] * sum(own)) for name, own in sizes.items()], "source string, source_size bigint, target double")
    for r in mixture.solve_multipliers(by_size, targets).collect():
        rates = lambda x: [min(3.0, math.exp(min(x * s, 5.0))) for s in sorted(set(sizes[r["source"]]) - {0})]
        assert rates(r["x"]) == pytest.approx(rates(plain_multiplier(sizes[r["source"]], r["target"], 3.0)), rel=1e-6)


def test_packed_ids_are_those_of_the_documents(spark):
    source = np.random.default_rng(3)
    ids = {i: source.integers(0, 50_000, int(n)).astype("<u4").tobytes() for i, n in enumerate(source.integers(0, 300, 80))}
    tokens = spark.createDataFrame([(i, bytearray(t)) for i, t in ids.items()], "doc_id bigint, token_ids binary")
    pieces: dict[int, dict[int, bytes]] = {}
    for p in packing.unpack_documents(packing.pack_tokens(tokens, row_length=100, pad_id=7)).collect():
        pieces.setdefault(p["doc_id"], {})[p["first_position"]] = bytes(p["token_ids"])
    assert {i: b"".join(own[at] for at in sorted(own)) for i, own in pieces.items()} == ids


def test_toxicity_spares_clean_documents_however_small_the_sample(spark):
    docs, labels = (spark.read.parquet(f"{DATA}/{name}.parquet") for name in ("documents", "labels"))
    held_out = fold(F.col("doc_id"), 5) == 0
    model = toxicity.train_toxicity(docs, labels.where(~held_out), max_labelled=900)
    called = toxicity.score_toxicity(docs.where(held_out).select("doc_id", "text"), model).join(labels, "doc_id") \
        .groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()
    share = {r["toxic"]: r["share"] for r in called}
    assert share[0] <= 0.02 and share[1] >= 0.85
