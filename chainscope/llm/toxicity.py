"""Toxicity scoring by maximum-scoring segments of token log-odds.

Every token has a score: the log-odds of meeting it in toxic rather than clean text, estimated
with Dirichlet priors. A word's prior is its longest known beginning, whose own prior is the
next shorter one, so an unseen word is scored by the letters it starts with. Tokens that say
nothing cost a little, which makes the expected score of clean text negative.

One linear scan over a text finds all its maximal scoring segments: the passages whose sum of
scores no longer or shorter passage nearby exceeds. How high the best segment of clean text of a
given length gets follows an extreme-value distribution; fitted on clean documents, it turns
segment scores into evidence that does not grow with the mere length of a text, and a logistic
curve turns a document's evidence into its score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from chainscope.llm.texts import forget_kept, map_texts
from chainscope.operators.lineage import cut_lineage
from chainscope.operators.matching import mark_likely

WORD = re.compile(r"\w+")
#: Lengths of the word beginnings that serve as priors, shortest first.
PREFIXES = (4, 5, 6, 7)
#: Weight of a prior, in occurrences.
PRIOR = 2.0
#: What each token costs, and the largest score of a token.
COST, HIGHEST = 0.5, 6.0
#: The evidence in a text without any word that is said more often in toxic texts, and the most that one passage gives.
LEAST_EVIDENCE, MOST_EVIDENCE = -5.0, 10.0
#: Words that a task counts, or whose scores it remembers, at a time.
REMEMBERED = 200_000
#: Parts of the labelled documents, each of which is scored without its own counts when the model is fitted,
#: and the columns that count words in the clean and toxic texts of each.
FOLDS = 3
COUNTS = [f"{kind}_{fold}" for fold in range(FOLDS) for kind in ("clean", "toxic")]


def _words(text: str) -> list[str]:
    """The lower-case words of a text. A word said again at once is left out: it is no new
    evidence, and a stuck phrase would otherwise add up to a toxic passage."""
    words = WORD.findall(text.lower())
    return [word for before, word in zip(["", *words], words) if word != before]


def _stems(word: str) -> list[str]:
    """The beginnings of a word, shortest first, marked so that none equals a word."""
    return [word[:k] + "*" for k in PREFIXES if len(word) >= k]


class TokenScores(dict):
    """Scores by word, computed at first use from the counts in clean and toxic text."""

    def __init__(self, counts: dict[str, tuple[int, int]], totals: tuple[int, int]):
        super().__init__()
        self.counts, self.totals = counts, totals

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        # Rates in clean and toxic text relative to the prior's, starting from equal rates.
        clean, toxic = self.totals
        odds = 1.0
        for feature in (*_stems(word), word):
            in_clean, in_toxic = self.counts.get(feature, (0, 0))
            # The prior's clean part is not taken as 1 less the toxic one: that is 0 for words said only in many toxic texts.
            said = odds * toxic + clean
            a, b = in_toxic + PRIOR * odds * toxic / said, in_clean + PRIOR * clean / said
            odds = (a / toxic) / (b / clean)
        self[word] = score = min(HIGHEST, math.log(odds)) - COST
        return score


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, as (start, end, sum), in one pass from left to right.

    Only positive scores can start a segment, so the scan visits these and takes the sums
    between them from a running total.
    """
    total = np.concatenate(([0.0], np.cumsum(scores)))
    # Each entry: start, end, sum before it, sum at its end, and the last earlier entry whose
    # left sum is lower (-1: none), which is where the search for a merge goes on.
    found: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        start, end, left, right = at, at + 1, float(total[at]), float(total[at + 1])
        before = len(found) - 1
        while True:
            while before >= 0 and found[before][2] >= left:
                before = found[before][4]
            if before < 0 or found[before][3] >= right:
                break
            # The new segment joined to everything since `before` scores more than either.
            start, left = found[before][0], found[before][2]
            del found[before:]
            before = len(found) - 1
        found.append((start, end, left, right, before))
    return [(start, end, right - left) for start, end, left, right, _ in found]


@dataclass
class ToxicityModel:
    """`rate` and `scale` describe the extreme-value distribution of clean text: the chance of a
    segment of score s or more in n tokens is about scale * n * exp(-rate * s)."""

    counts: dict[str, tuple[int, int]]
    totals: tuple[int, int]
    rate: float = 1.0
    scale: float = 1.0
    curve: tuple[float, float, float] = (0.0, 0.0, 0.0)
    significance: float = 0.01
    _scores: TokenScores | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_scores": None}

    def segments(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of tokens of a text and its maximal segments."""
        if self._scores is None:
            self._scores = TokenScores(self.counts, self.totals)
        words = _words(text)
        return len(words), maximal_segments(np.fromiter(map(self._scores.__getitem__, words), float, len(words)))

    def evidence(self, n: int, sums: list[float]) -> tuple[float, float]:
        """How far the best segment, and all better ones together, exceed the best of clean text of this length.
        The first is negative where clean text usually has a better one."""
        if not sums:
            return LEAST_EVIDENCE, 0.0
        normal = [self.rate * s - math.log(max(self.scale * n, 1e-9)) for s in sums]
        return min(max(*normal, LEAST_EVIDENCE), MOST_EVIDENCE), math.log1p(sum(x for x in normal if x > 0))

    def probability(self, evidence: tuple[float, float]) -> float:
        a, b, c = self.curve
        return 1 / (1 + math.exp(-max(-60.0, min(60.0, a + b * evidence[0] + c * evidence[1]))))

    def score(self, text: str | None) -> tuple[float, int, list[tuple[int, int, float]]]:
        """The score, whether it is toxic, and the significant passages as token spans."""
        n, found = self.segments(text or "")
        p = self.probability(self.evidence(n, [s for _, _, s in found]))
        limit = (math.log(max(self.scale * n, 1e-9)) - math.log(self.significance)) / self.rate
        return p, int(p >= 0.5), [x for x in found if x[2] >= limit]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, counts) rows: how often a word is in clean and in toxic texts of each fold."""
    def counted(words: dict[str, list[int]]) -> pa.RecordBatch:
        columns = zip(*words.values()) if words else [()] * len(COUNTS)
        return pa.RecordBatch.from_arrays([pa.array(list(words), pa.string()), *[pa.array(c, pa.int64()) for c in columns]],
                                          names=["feature", *COUNTS])

    forget_kept()
    words: dict[str, list[int]] = {}
    for batch in batches:
        for fold, toxic, text in zip(batch.column("fold").to_pylist(), batch.column("toxic").to_pylist(), batch.column("text")):
            for word in _words(text.as_py()):
                if word not in words:
                    words[word] = [0] * len(COUNTS)
                words[word][2 * fold + toxic] += 1
            if len(words) >= REMEMBERED:
                yield counted(words)
                words = {}
    yield counted(words)


def count_features(labelled: DataFrame) -> DataFrame:
    """`COUNTS` of every word and word beginning (`feature`) of labelled texts (`fold`, `toxic`, `text`)."""
    sums = [F.sum(c).alias(c) for c in COUNTS]
    words = labelled.select("fold", "toxic", "text").mapInArrow(_count_words, "feature string, " + ", ".join(f"{c} bigint" for c in COUNTS)) \
        .groupBy("feature").agg(*sums)
    beginnings = [F.when(F.length("feature") >= k, F.concat(F.substring("feature", 1, k), F.lit("*"))) for k in PREFIXES]
    return words.select(F.explode(F.array_compact(F.array("feature", *beginnings))).alias("feature"), *COUNTS) \
        .groupBy("feature").agg(*sums)


def _most_telling(features: DataFrame, most: int) -> DataFrame:
    """About `most` rows with the highest `telling`. They are cut off between two steps of a hundredth on a
    logarithmic scale, so that counts for each step suffice and nothing is sorted."""
    features = features.withColumn("step", F.floor(100 * F.log(F.greatest("telling", F.lit(1e-6)))))
    cut, total = None, 0
    for step, n in sorted(features.groupBy("step").count().collect(), reverse=True):
        total += n
        if total > most and cut is not None:
            break
        cut = step
    return features.where(F.col("step") >= F.lit(cut)).select("feature", *COUNTS)


def _fit_extremes(best: np.ndarray, lengths: np.ndarray) -> tuple[float, float]:
    """Rate and scale of the extreme-value distribution, by maximum likelihood."""
    if not len(best) or best.max() <= 0:
        return 1.0, 1.0
    scale_at = lambda rate: len(best) / np.sum(lengths * np.exp(-rate * best))
    rates = np.geomspace(0.01, 20, 400)
    likelihood = [np.sum(np.log(scale_at(r) * r * lengths) - r * best) - len(best) for r in rates]
    rate = float(rates[int(np.argmax(likelihood))])
    return rate, float(scale_at(rate))


def _measure_evidence(model: ToxicityModel) -> Callable:
    """(toxic, weight, best, together) rows: the evidence in the segments of each scanned document."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.evidence(n.as_py(), sums.as_py()) for n, sums in zip(batch.column("n"), batch.column("sums"))]
            best, together = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), batch.column("weight"), pa.array(best, pa.float64()), pa.array(together, pa.float64())],
                names=["toxic", "weight", "best", "together"])
    return measured


def _fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression on two features by Newton's method, lightly regularised. A row counts
    as `weight` rows."""
    design, w = np.column_stack((np.ones(len(x)), x)), np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        penalty = np.array([1e-3, 1e-2, 1e-2])
        hessian = (design * (weight * p * (1 - p))[:, None]).T @ design + np.diag(penalty)
        step = np.linalg.solve(hessian, design.T @ (weight * (y - p)) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(float(v) for v in w)


def labelled_once(labels: DataFrame, doc_id: str = "doc_id", label: str = "toxic") -> DataFrame:
    """One row (`doc_id`, `toxic`) for each labelled document. One labelled more than once is toxic if any
    of its labels says so."""
    return labels.where(F.col(doc_id).isNotNull() & F.col(label).isin(0, 1)) \
        .groupBy(F.col(doc_id).alias("doc_id")).agg(F.max(F.col(label).cast("int")).alias("toxic"))


def with_labels(texts: DataFrame, labelled: DataFrame) -> DataFrame:
    """The `texts` whose `doc_id` is `labelled`, with the other columns of both.

    Texts are shuffled to meet their labels. A map of hashed ids, sent to every task, first drops nearly all
    texts without one. It never drops a labelled text, however many there are; the join is exact.
    """
    key = F.xxhash64(F.col("doc_id").cast("string"))
    likely = mark_likely(texts, key, labelled.select(key.alias("key")), "_likely").where("_likely").drop("_likely")
    return likely.join(labelled.hint("merge"), "doc_id")


def labelled_sample(labels: DataFrame, max_labelled: int) -> DataFrame:
    """At most `max_labelled` labelled documents (`doc_id`, `toxic`, `weight`), half of them toxic if
    there are that many, chosen by a hash of the id, so that the same ones are chosen every time.
    `weight` is how many labelled documents of its kind each one stands for."""
    once = labelled_once(labels)
    half = lambda value: once.where(F.col("toxic") == value) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled // 2)
    stands_for = F.greatest(F.lit(1.0), F.count(F.lit(1)) / F.lit(max_labelled // 2))
    weights = once.groupBy("toxic").agg(stands_for.alias("weight"))
    return half(0).unionByName(half(1)).join(F.broadcast(weights), "toxic")


def train_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, max_features: int = 200_000,
                   doc_id: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Learn the model from the documents that `labels` (`doc_id`, `toxic`) marks.

    Words are counted in all of them, and the `max_features` words and word beginnings that tell most
    are kept. What segment scores mean is then fitted to at most `max_labelled` of the documents, each
    scored without the counts of its own fold, as a new document would be. They are weighted back to the share
    of toxic documents among all labelled ones, so a score means the same at every size. Without
    labelled documents of both kinds, every text scores 0.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                        F.pmod(F.xxhash64(F.col(doc_id)), F.lit(FOLDS)).cast("int").alias("fold"))
    counts = cut_lineage(count_features(with_labels(texts, labelled_once(labels))))
    is_word = ~F.col("feature").endswith("*")
    totals = np.array(counts.where(is_word).agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in COUNTS]).first(), np.int64).reshape(FOLDS, 2)
    of_kind = [sum(map(F.col, COUNTS[kind::2])) for kind in (0, 1)]
    if not totals.sum(axis=0).all():
        return ToxicityModel({}, (1, 1), curve=(-60.0, 0.0, 0.0))
    expected = (of_kind[0] + of_kind[1]) * F.lit(float(totals[:, 1].sum() / totals.sum()))
    telling = F.abs(of_kind[1] - expected) / F.sqrt(expected)
    kept = _most_telling(counts.where(of_kind[0] + of_kind[1] >= 3).withColumn("telling", telling), max_features).toPandas()
    by_fold = kept[COUNTS].to_numpy(np.int64).reshape(-1, FOLDS, 2)

    def without(fold: int | None) -> ToxicityModel:
        """The model from all folds but one."""
        used = [i for i in range(FOLDS) if i != fold]
        known = by_fold[:, used].sum(axis=1)
        clean, toxic = np.maximum(1, totals[used].sum(axis=0)).tolist()
        return ToxicityModel({f: (a, b) for f, (a, b) in zip(kept["feature"], known.tolist()) if a or b}, (clean, toxic))

    def scan(model: ToxicityModel) -> Callable:
        def scanned(value: str | None) -> tuple[int, list[float]]:
            n, found = model.segments(value or "")
            return n, [s for _, _, s in found]
        return lambda: scanned

    sample = cut_lineage(texts.join(F.broadcast(labelled_sample(labels, max_labelled)), "doc_id").select("fold", "toxic", "weight", "text"))
    # One fold after the other, so that the driver holds one model at a time.
    scans = reduce(DataFrame.unionByName, [
        cut_lineage(map_texts(sample.where(F.col("fold") == fold), "text", "n int, sums array<double>", scan(without(fold)))) for fold in range(FOLDS)])
    model = without(None)
    clean = scans.where("toxic = 0 and n > 0").select("n", F.coalesce(F.array_max("sums"), F.lit(0.0)).alias("best")).toPandas()
    model.rate, model.scale = _fit_extremes(clean["best"].to_numpy(), clean["n"].to_numpy(float))
    rows = scans.mapInArrow(_measure_evidence(replace(model, counts={}, _scores=None)),
                            "toxic int, weight double, best double, together double").toPandas()
    model.curve = _fit_curve(rows[["best", "together"]].to_numpy(), rows["toxic"].to_numpy(float), rows["weight"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """`docs` without `text` and with `score` (0 to 1), `predicted` (1 from 0.5 on) and `passages`,
    the significant toxic passages as {start, end, score} in words from 0.

    A NULL text counts as empty; an empty text has no evidence and gets the lowest score.
    Columns of `docs` named like an output are replaced.
    """
    clashing = [c for c in ("score", "predicted", "passages") if c in docs.columns]

    def make() -> Callable:
        def scored(value: str | None) -> tuple[float, int, list[dict]]:
            p, predicted, found = model.score(value)
            return p, predicted, [{"start": a, "end": b, "score": s} for a, b, s in found]
        return scored

    return map_texts(docs.drop(*clashing), text, "score double, predicted int, "
                     "passages array<struct<start: int, end: int, score: double>>", make)
