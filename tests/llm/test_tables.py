"""Operators over whole tables: similarity join, nearest neighbours, mixing, fingerprints."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import GroupedData, functions as F

from chainscope.llm import fingerprints, jaccard, mixture, nearest


def brute_components(rows, k, percent):
    """Smallest id of each component, from all pairs of shingle sets."""
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], len(s), first[g]) for r, s, g in zip(rows, sets, group)), key=repr)


@pytest.mark.parametrize("k, percent", [(4, 85), (5, 80), (2, 60)])
def test_similar_documents_match_brute_force(spark, k, percent):
    rng = random.Random(k)
    word = lambda: rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(40))
    rows = [(900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "ONE\ttwo"), (905, "one two three"), (None, "alone " * 9)]
    for base in range(25):
        words = [word() for _ in range(rng.randrange(3, 150))]
        for _ in range(rng.randrange(1, 7)):
            copy = [word() if rng.random() < 0.02 else w for w in words]
            rows.append((len(rows), " ".join(copy)))
    rows += rows[-3:]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, component_id int")
    got = sorted((tuple(r) for r in jaccard.link_similar(docs, k, percent).collect()), key=repr)
    want = brute_components(rows, k, percent)
    assert got == want
    assert jaccard.link_similar(docs.limit(0)).count() == 0


def test_blocks_of_a_large_group_are_joined(monkeypatch):
    rng = np.random.default_rng(5)
    base = np.unique(rng.integers(0, 1 << 48, 200, np.uint64))
    sets = [np.unique(np.concatenate((base[rng.random(len(base)) > 0.04], rng.integers(0, 1 << 48, 4, np.uint64)))) for _ in range(60)]
    similar = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b))
    links = jaccard.join_blocks(np.arange(30), sets[:30], np.arange(30, 60), sets[30:], 85)
    assert all(similar(sets[a], sets[b]) for a, b in links)
    group = list(range(60))
    for a, b in links:
        group = [group[a] if g == group[b] else g for g in group]
    assert all(group[a] == group[b] for a in range(30) for b in range(30, 60) if similar(sets[a], sets[b]))


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = [(int(i), [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(900, 8)))]
    vectors += [(900 + i, vectors[50][1]) for i in range(9)]  # ties with one another
    odd = [(2000, None), (2050, [0.0] * 8), (2100, [float("nan")] * 8), (2150, [1.0] * 7 + [None]), (None, [1.0] * 8), (2200, [1.0])]
    table = spark.createDataFrame([(*v, 1) for v in vectors + odd + vectors[:3]], "vec_id bigint, embedding array<double>, rank int")
    got = nearest.nearest_vectors(table, lambda i: i % 50 == 0, recall=0.99).collect()
    found = {}
    for r in got:
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    ids, rows = np.array([v[0] for v in vectors]), np.array([v[1] for v in vectors])
    units = rows / np.linalg.norm(rows, axis=1)[:, None]
    hits = 0
    assert sorted(found) == [i for i in ids.tolist() if i % 50 == 0]
    for query, near in found.items():
        scores = np.where(ids == query, -2, units @ units[ids == query][0])
        hits += len({v for v, _ in near.values()} & set(ids[np.lexsort((ids, -scores.round(12)))[:5]].tolist()))
        assert sorted(near) == [1, 2, 3, 4, 5] and all(abs(scores[ids == v][0] - s) < 1e-12 for v, s in near.values())
    assert hits / (5 * len(found)) >= 0.9
    assert [found[50][r][0] for r in range(1, 6)] == [900, 901, 902, 903, 904]
    assert nearest.nearest_vectors(table.limit(0), lambda i: i % 50 == 0).count() == 0


def test_vectors_meet_only_the_queries_that_visit_their_leaf(spark, monkeypatch):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(40, 8))
    rows = [(i, (centres[i % 40] + rng.normal(scale=0.05, size=8)).tolist()) for i in range(2000)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    search = lambda: sorted(map(tuple, nearest.nearest_vectors(table, lambda i: i % 2 == 0, calibration=20).collect()))
    whole = search()
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 10)
    monkeypatch.setattr(nearest, "BLOCK_VECTORS", 30)
    sent = []
    cogroup = GroupedData.cogroup
    monkeypatch.setattr(GroupedData, "cogroup", lambda own, other: sent.append(other.count()) or cogroup(own, other))
    assert search() == whole
    # 1000 queries make 100 blocks, of which a vector would meet every one if leaves were not told apart.
    assert sum(r["count"] for r in sent[0].collect()) < 30 * 2000


def test_mixture_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None, ""]), rng.choice([None, 0, 1, 7, 30, 400])) for i in range(3000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows + rows[:5]], "doc_id bigint, source string, size int, target string")
    mixed = mixture.mix_sources(docs)
    got = mixed.collect()
    assert len(got) == 3005 and sorted(map(tuple, got), key=repr) == sorted(map(tuple, mixture.mix_sources(docs).collect()), key=repr)
    assert all(0 <= r["copies"] <= 3 for r in got)
    taken, target, size = {}, {}, {}
    for r in got:
        taken[r["source"]] = taken.get(r["source"], 0) + r["copies"] * r["size"]
        target[r["source"]], size[r["source"]] = r["target"], r["source_size"]
    assert all(abs(taken[s] - target[s]) <= 10 and target[s] <= 3 * size[s] + 1e-6 for s in target)
    assert abs(sum(target.values()) - sum(size.values())) < 1e-3
    # "" and "a" come before "b" and "c", and NULL last; those below their limit share by weight.
    free = {s: target[s] / w for s, w in {"": 1, "a": 2, "b": 3, "c": 1, None: 2}.items() if target[s] < 3 * size[s] - 1}
    assert max(free.values()) - min(free.values()) < 1e-6
    assert mixture.mix_sources(docs.limit(0)).count() == 0


def test_documents_rounded_together_are_bounded(spark, monkeypatch):
    # Made-up documents: many without words in one source, few long ones without spaces in another.
    rows = [(i, "empty", None, 0) for i in range(4000)] + [(i, "unspaced", "文" * 1000, 1) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, size int")
    monkeypatch.setattr(mixture, "ROUNDED_ROWS", 500)
    monkeypatch.setattr(mixture, "ROUNDED_BYTES", 150_000)
    groups = []
    monkeypatch.setattr(GroupedData, "applyInArrow", lambda grouped, *_: groups.append(grouped.count()))
    mixture.mix_sources(docs)
    counts = {}
    for row in groups[0].collect():
        counts.setdefault(row["source"], []).append(row["count"])
    assert len(counts["empty"]) == 8 and max(counts["empty"]) < 700
    assert len(counts["unspaced"]) == 9 and max(counts["unspaced"]) < 80


def test_fingerprints(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(4))
    texts = [" ".join(word() for _ in range(200)) for _ in range(40)]
    edited = [t[:500] + o[500:] for t, o in zip(texts, texts[1:] + texts[:1])]
    rows = list(zip(texts, edited, texts[1:] + texts[:1]))
    rows += [(texts[0], texts[0].upper(), None), (None, "", "!!"), ("one", "one", "two")]
    docs = spark.createDataFrame(rows, "text string, edited string, other string")
    lexicon = fingerprints.choose_lexicon(docs)
    marks = docs.select(*[fingerprints.fingerprint(F.col(c), lexicon).alias(c) for c in docs.columns])
    got = marks.select("*", fingerprints.likeness(F.col("text"), F.col("edited")).alias("near"),
                       fingerprints.likeness(F.col("text"), F.col("other")).alias("far")).collect()
    assert got[0]["text"] == got[40]["text"] and got[41]["text"] == got[41]["edited"] and got[40]["near"] == got[42]["near"] == 1.0
    assert np.mean([r["near"] for r in got[:40]]) > np.mean([r["far"] for r in got[:40]]) + 0.15
    assert all(0 <= r[c] <= 1 for r in got for c in ("near", "far"))
    assert fingerprints.choose_lexicon(docs.limit(0)).words
