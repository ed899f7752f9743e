"""Language identification with a bit-sliced Bloom filter over character n-grams.

The filter is one table of slots, each a bitmask with a bit per language. An n-gram is looked
up in a few slots; the AND of their masks names every language that may contain it. A text's
n-grams are counted per language, the counts are corrected for the share of false positives
that each language's fill of the table implies, and the language with the largest corrected
count wins.

Counting n-grams per language is a Spark aggregation over all labelled texts. An n-gram enters
a language's filter only when it makes up at least `min_rate` of that language's n-grams, so a
language has at most 1 / min_rate of them however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from chainscope.llm.texts import forget_kept, map_texts

UNDETERMINED = "und"
NGRAM = 4
PROBES = 3
#: Known n-grams that a text is granted when it is judged whether it is in any learned language: a
#: few unknown words alone say little.
GRANTED = 3
#: n-grams that are hashed and counted at a time.
BLOCK = 1 << 20


@cache
def _folded() -> np.ndarray:
    """For each code point its lower-case letter, or a space for anything but a letter."""
    points = np.full(0x110000, 32, np.uint32)
    for point in range(0x110000):
        if (letter := chr(point)).isalpha():
            lower = letter.lower()
            points[point] = ord(lower) if len(lower) == 1 else point
    return points


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def ngram_hashes(text: str) -> Iterator[np.ndarray]:
    """64-bit hashes of the n-grams of letters of a text, word boundaries included, in blocks.

    N-grams that span two words are left out. A text without letters has none.
    """
    points = _folded()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)]
    # One space between words: otherwise punctuation would make n-grams of its own.
    points = points[np.concatenate(([True], (points[1:] != 32) | (points[:-1] != 32)))]
    for start in range(0, len(points) - NGRAM + 1, BLOCK):
        part = points[start:start + BLOCK + NGRAM - 1].astype(np.uint64)
        n = len(part) - NGRAM + 1
        inside = np.ones(n, bool)
        key = np.zeros(n, np.uint64)
        for i in range(NGRAM):
            key = key * np.uint64(0x100000001B3) + part[i:i + n]
            if 0 < i < NGRAM - 1:
                inside &= part[i:i + n] != 32
        yield _mix(key[inside])


@dataclass(frozen=True)
class LanguageFilter:
    """`slots` holds one row of bitmasks per 64 languages; `false_positives` the chance that an
    n-gram absent from a language is still reported for it; `coverage` the share of the n-grams of
    a language's labelled texts that its filter holds; `default` the commonest language, for texts
    none of whose n-grams is known."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_positives: np.ndarray
    coverage: np.ndarray
    default: str

    def masks(self, hashes: np.ndarray) -> np.ndarray:
        """Bitmasks of the languages that contain each n-gram, a row per 64 languages."""
        size = np.uint64(self.slots.shape[1] - 1)
        found = self.slots[:, (hashes & size).astype(np.int64)]
        for probe in range(1, PROBES):
            found &= self.slots[:, ((hashes >> np.uint64(20 * probe)) & size).astype(np.int64)]
        return found

    def predict(self, text: str | None, least_known: float = 0.0) -> tuple[str, float]:
        """The language and its share of the corrected counts of all languages.

        A text that has less than `least_known` of the known n-grams usual in its language is in
        none.
        """
        total, hits = 0, np.zeros(len(self.languages))
        for hashes in ngram_hashes(text or ""):
            total += len(hashes)
            masks = self.masks(hashes)
            for i in range(len(self.languages)):
                hits[i] += np.count_nonzero(masks[i // 64] & np.uint64(1 << i % 64))
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        corrected = np.maximum(0.0, (hits - total * self.false_positives) / (1 - self.false_positives))
        best = int(np.argmax(corrected)) if corrected.any() else self.languages.index(self.default)
        if corrected[best] + GRANTED < least_known * total * self.coverage[best]:
            return UNDETERMINED, 0.0
        return self.languages[best], float(corrected[best] / (corrected.sum() or 1.0))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, ngram, n) rows: n-grams counted before they are shuffled, `BLOCK` of them at a time."""
    def counted(found: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for lang, parts in found.items():
            grams, counts = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts)],
                names=["lang", "ngram", "n"])

    forget_kept()
    found, size = {}, 0
    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text")):
            for hashes in ngram_hashes(text.as_py()):
                found.setdefault(lang.as_py(), []).append(hashes)
                size += len(hashes)
                if size >= BLOCK:
                    yield from counted(found)
                    found, size = {}, 0
    yield from counted(found)


def train_language_filter(labelled: DataFrame, min_rate: float = 1e-5, min_ratio: float = 0.25) -> LanguageFilter:
    """Learn the filter from `labelled` (columns `text`, `lang`; rows with a NULL are left out).

    An n-gram belongs to a language when it makes up at least `min_rate` of the language's
    n-grams, and its rate there is at least `min_ratio` of its rate in the language that uses it
    most; traces of other languages in a text's label then do no harm.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", "text")
    counts = rows.mapInArrow(_count_ngrams, "lang string, ngram bigint, n bigint") \
        .groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rate = F.col("n") / F.col("total")
    kept = counts.join(totals, "lang").where(rate >= min_rate).select("lang", "ngram", "total", rate.alias("rate")) \
        .withColumn("most", F.max("rate").over(Window.partitionBy("ngram"))) \
        .where(F.col("rate") >= min_ratio * F.col("most")).toPandas()
    sizes = kept.groupby("lang")["total"].first()
    languages = tuple(sorted(sizes.index))
    # 16 slots for each n-gram of the fullest language keep false positives under 1 in 100; each
    # probe takes 20 bits of the hash, so there are 2^20 slots at most.
    most = int(kept.groupby("lang").size().max()) if languages else 1
    size = 1 << min(20, max(10, int(np.ceil(np.log2(16 * most)))))
    slots = np.zeros((max(1, -(-len(languages) // 64)), size), np.uint64)
    for i, lang in enumerate(languages):
        hashes = kept.loc[kept["lang"] == lang, "ngram"].to_numpy(np.int64).view(np.uint64)
        for probe in range(PROBES):
            at = ((hashes >> np.uint64(20 * probe)) & np.uint64(slots.shape[1] - 1)).astype(np.int64)
            slots[i // 64, at] |= np.uint64(1 << i % 64)
    filled = np.array([np.count_nonzero(slots[i // 64] & np.uint64(1 << i % 64)) for i in range(len(languages))])
    default = min(languages, key=lambda lang: (-sizes[lang], lang)) if languages else UNDETERMINED
    coverage = kept.groupby("lang")["rate"].sum().reindex(languages).to_numpy(float)
    return LanguageFilter(languages, slots, (filled / slots.shape[1]) ** PROBES, coverage, default)


def identify_language(docs: DataFrame, model: LanguageFilter, text: str = "text", least_known: float = 0.0) -> DataFrame:
    """`docs` without `text` and with `lang_pred` and `score` (0 to 1) for every row.

    A NULL text, or one without any letter, is `und` with score 0; so is every text when the
    model has learned no language. A text of letters none of whose n-grams is known gets the
    commonest language with score 0. Equal counts go to the first language by name. With
    `least_known` above 0, a text that has less than this part of the known n-grams usual in its
    language is `und` too. Columns of `docs` named like an output are replaced.
    """
    clashing = [c for c in ("lang_pred", "score") if c in docs.columns]
    return map_texts(docs.drop(*clashing), text, "lang_pred string, score double",
                     lambda: partial(model.predict, least_known=least_known))
