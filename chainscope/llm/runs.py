"""Periodic runs: stretches of a text in which the same words come round again and again.

Positions of a text are chosen by hashes of what follows them, so that equal stretches of text have
their chosen positions at equal places (a string synchronising set). In a run of period p, some chosen
position is therefore repeated p words later with the same words after it. Such pairs of positions
propose the period, and comparing outwards from them gives the whole run.

There is one set for each power of two t. It looks t words ahead, compares 2t words and proposes the
periods from 3t to 6t. Where the next t words have a period of t/3 or less themselves, hashes repeat too often to
choose by, and nothing is chosen; those stretches are runs of smaller periods, found before. Periods of one
and two words are compared directly.

Many texts are searched at once, as arrays of numbers. Stretches of words are compared by 64-bit hashes.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from chainscope.llm.texts import map_text_blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: A run repeats its period at least this often.
REPEATS = 3
NOTHING = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Stretches:
    """Hashes of all stretches of 1, 2, 4, ... words, and how far two places agree.

    `words` holds the texts one after the other, the longest first, with a number that occurs nowhere else
    after each; `sizes` are their lengths. Longer stretches are kept only where texts are as long.
    """

    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        self.ends = np.cumsum(sizes + 1)
        self.sizes = sizes
        self.hashes = [_mix(words.astype(np.uint64))]
        while len(sizes) and 2 ** len(self.hashes) <= sizes[0]:
            half = 2 ** (len(self.hashes) - 1)
            shorter = self.hashes[-1][:self.reach(2 * half)]
            self.hashes.append(_mix(shorter[:-half] * np.uint64(0x9E3779B97F4A7C15) + shorter[half:]))

    def reach(self, least: int) -> int:
        """Where the texts of at least so many words end."""
        n = int(np.searchsorted(-self.sizes, -least, side="right"))
        return int(self.ends[n - 1]) if n else 0

    def agree(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many words are equal from places a and b (a < b) on, or before them for a `step` of -1."""
        a, b, equal = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        for level in range(len(self.hashes) - 1, -1, -1):
            hashes, size = self.hashes[level], 1 << level
            x, y = (a, b) if step > 0 else (a - size, b - size)
            inside = np.flatnonzero((x >= 0) & (y < len(hashes)))
            same = inside[hashes[x[inside]] == hashes[y[inside]]]
            a[same] += step * size
            b[same] += step * size
            equal[same] += size
        return equal


def _short_periods(words: np.ndarray, period: int) -> np.ndarray:
    """Runs of one given period, as columns of start, length and period."""
    same = np.concatenate(([False], words[period:] == words[:-period], [False]))
    turns = np.flatnonzero(same[1:] != same[:-1])
    starts, ends = turns[::2], turns[1::2]
    runs = np.column_stack((starts, ends - starts + period, np.full(len(starts), period)))
    return runs[runs[:, 1] >= REPEATS * period]


def _chosen(stretches: Stretches, level: int, runs: np.ndarray) -> np.ndarray:
    """The synchronising set that looks 2^level words ahead, given all runs of smaller periods."""
    ahead = 1 << level
    hashes = stretches.hashes[level][:stretches.reach(3 * REPEATS * ahead)].copy()
    periodic = runs[(runs[:, 2] <= ahead // 3) & (runs[:, 1] >= ahead) & (runs[:, 0] < len(hashes))]
    covered = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(covered, periodic[:, 0], 1)
    np.add.at(covered, np.minimum(periodic[:, 0] + periodic[:, 1] - ahead + 1, len(hashes)), -1)
    hashes[np.cumsum(covered[:-1]) > 0] = NOTHING
    least = hashes
    for i in range(level):
        least = np.minimum(least[:-(1 << i)], least[1 << i:])
    least = np.minimum(least[:-1], least[1:])
    n = len(least)
    return np.flatnonzero((least != NOTHING) & ((least == hashes[:n]) | (least == hashes[ahead:ahead + n])))


def _proposed(places: np.ndarray, following: np.ndarray, ahead: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of chosen places with equal words after them, 3 to 6 times `ahead` apart."""
    order = np.argsort(following, kind="stable")
    places, following = places[order], following[order]
    first, second = [], []
    for k in range(1, len(places)):
        near = (following[k:] == following[:-k]) & (places[k:] - places[:-k] < 6 * ahead)
        if not near.any():
            break
        near &= places[k:] - places[:-k] >= 3 * ahead
        first.append(places[:-k][near])
        second.append(places[k:][near])
    return (np.concatenate(first), np.concatenate(second)) if first else (places[:0], places[:0])


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs that repeat their smallest period `REPEATS` times or more and cannot be extended, as
    rows of (start, length, period) in the order of start and period. For `words` and `sizes` see
    `Stretches`."""
    stretches = Stretches(words, sizes)
    runs = np.concatenate([_short_periods(words, period) for period in (1, 2) if len(words) > period]
                          or [np.empty((0, 3), np.int64)])
    for level in range(len(stretches.hashes) - 1):
        ahead = 1 << level
        if len(sizes) == 0 or sizes[0] < 3 * REPEATS * ahead:
            break
        places = _chosen(stretches, level, runs)
        places = places[places < len(stretches.hashes[level + 1])]
        a, b = _proposed(places, stretches.hashes[level + 1][places], ahead)
        before = stretches.agree(a, b, -1)
        found = np.column_stack((a - before, before + stretches.agree(a, b, 1) + b - a, b - a))
        found = found[found[:, 1] >= REPEATS * found[:, 2]]
        runs = np.concatenate((runs, np.unique(found, axis=0)))
    # A run is also found by multiples of its period: the smallest one stays.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = np.zeros(len(runs), bool)
    again[1:] = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[~again]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of_texts(texts: list[str | None], least_length: int) -> list[tuple[list[dict], str]]:
    """For each text its runs and what is left of it when every period stands only once."""
    split = [WORD.findall(text or "") for text in texts]
    order = sorted(range(len(texts)), key=lambda i: -len(split[i]))
    number: dict[str, int] = {}
    joined: list[int] = []
    for at, i in enumerate(order):
        joined += [number.setdefault(word, len(number)) for word in split[i]]
        joined.append(-1 - at)
    sizes = np.array([len(split[i]) for i in order], np.int64)
    runs = find_runs(np.array(joined, np.int64), sizes)
    runs = runs[runs[:, 1] >= least_length]
    starts = np.concatenate(([0], np.cumsum(sizes + 1)))
    bounds = np.searchsorted(runs[:, 0], starts)

    results: list[tuple[list[dict], str]] = [([], "")] * len(texts)
    for at, i in enumerate(order):
        words, own = split[i], runs[bounds[at]:bounds[at + 1]] - (starts[at], 0, 0)
        if len(own):
            repeated = np.zeros(len(words) + 1, np.int64)
            np.add.at(repeated, own[:, 0] + own[:, 2], 1)
            np.add.at(repeated, own[:, 0] + own[:, 1], -1)
            words = [word for word, n in zip(words, np.cumsum(repeated).tolist()) if not n]
        results[i] = [{"start": s, "length": n, "period": p} for s, n, p in own.tolist()], " ".join(words)
    return results


def find_periodic_runs(docs: DataFrame, text: str = "text", least_length: int = 24) -> DataFrame:
    """`docs` without `text` and with

    - `runs`: the periodic runs of its words as {start, length, period} in words, by start and period. A
      run has at least `least_length` words, repeats its smallest period three times or more, and no word
      beside it continues it;
    - `collapsed`: the words left when each run keeps only its first period, with one space between them.

    Words stand between ASCII white space. NULL and empty texts have no runs and an empty `collapsed`.
    Every row is judged for itself, and columns of `docs` named like an output are replaced.
    """
    def make() -> Callable:
        return lambda texts: _runs_of_texts(texts, least_length)

    clashing = [c for c in ("runs", "collapsed") if c in docs.columns]
    return map_text_blocks(docs.drop(*clashing), text, "runs array<struct<start: bigint, length: bigint, period: bigint>>, "
                           "collapsed string", make)


def run_digests(found: DataFrame) -> DataFrame:
    """For each row of `find_periodic_runs` the number of runs, the one that repeats its period most often
    (of equal ones the first, then that of the smaller period), and digests of all runs and of `collapsed`."""
    def later(a: Column, b: Column) -> Column:
        """Whether run `b` comes before `a`: -1 if not."""
        more = a["length"] * b["period"] - b["length"] * a["period"]
        return F.when(more != 0, -F.signum(more)).otherwise(F.signum(a["start"] - b["start"])).cast("int")

    best = F.get(F.array_sort("runs", later), F.lit(0))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", *[run[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.withColumn("best", best).select(
        *[c for c in found.columns if c not in ("runs", "collapsed")], F.size("runs").cast("bigint").alias("n_runs"),
        *[F.col("best")[c].alias(c) for c in ("start", "length", "period")],
        F.floor(1000 * F.col("best")["length"] / F.col("best")["period"]).cast("bigint").alias("exponent_milli"),
        digest(F.array_join(lines, "")).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"))
