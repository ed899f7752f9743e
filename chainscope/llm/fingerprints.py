"""I-Match document fingerprints, in DataFrame functions only.

Very common terms say nothing about a text and very rare ones are often typing errors, so only
terms within a band of inverse document frequency count. The lexicon of those terms is cut at
random into many small subsets. For each of some subsets, the terms of a text that are in it are
sorted and hashed; texts with equal terms there have equal hashes, and the share of equal hashes
tells how alike two texts are.

Subsets are as small as a text needs to have about one term in each: a fingerprint names that
size, and carries the hashes for it and for subsets a half and a quarter as large, so that texts
of somewhat different length still compare.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

#: Shares of all documents that a term of the lexicon is in: its inverse document frequency lies
#: between ln(1 / MOST) and ln(1 / LEAST).
LEAST, MOST = 0.0005, 0.1
#: Subsets hashed for a fingerprint.
SUBSETS = 32
#: Bits of the lexicon's membership table. With d distinct terms in an average document at most
#: d / LEAST terms are in the band, so the table need not grow with the corpus.
TABLE_BITS = 1 << 22


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once however often `body` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def term_hashes(text: Column) -> Column:
    """Hashes of the distinct terms of a text: its lower-case runs of letters and digits."""
    terms = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda t: t != "")
    return F.array_distinct(F.transform(terms, lambda t: F.xxhash64(t)))


@dataclass(frozen=True)
class Lexicon:
    """Terms by hash: bit h mod TABLE_BITS of `words`, 64 bits each, written as a list of numbers."""

    words: str

    def holds(self, term: Column) -> Column:
        table = F.split(F.lit(self.words), ",").cast("array<bigint>")
        bit = term.bitwiseAND(F.lit(TABLE_BITS - 1))
        return F.getbit(F.get(table, F.shiftright(bit, 6).cast("int")), bit.bitwiseAND(F.lit(63)).cast("int")) == 1


def choose_lexicon(docs: DataFrame, text: str = "text", least: float = LEAST, most: float = MOST) -> Lexicon:
    """The terms that a share `least` to `most` of all documents have."""
    total = docs.count()
    frequency = docs.select(F.explode(term_hashes(F.col(text))).alias("term")).groupBy("term").count()
    bit = F.col("term").bitwiseAND(F.lit(TABLE_BITS - 1))
    words = frequency.where(F.col("count").between(least * total, max(1.0, most * total))) \
        .groupBy(F.shiftright(bit, 6).cast("int").alias("at")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(term & 63 as int))")).alias("bits"))
    table = [0] * (TABLE_BITS // 64)
    for row in words.toLocalIterator():
        table[row["at"]] = row["bits"]
    return Lexicon(",".join(map(str, table)))


def fingerprint(text: Column, lexicon: Lexicon) -> Column:
    """The fingerprint of a text as a string; equal texts have equal fingerprints.

    A text with hardly any term in the lexicon is fingerprinted by all its terms, and one without
    terms (or a NULL, which counts as empty) by its characters.
    """
    def hashes(terms: Column, size: Column) -> Column:
        """The subset size as a power of two, and the hash of each subset, empty without terms."""
        def of_subsets(mask: Column) -> Column:
            chosen = F.array_sort(F.filter(terms, lambda t: t.bitwiseAND(mask) < SUBSETS))
            return _let(chosen, lambda few: F.concat_ws(",", F.transform(
                F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda i: hashed(F.filter(few, lambda t: t.bitwiseAND(mask) == i)))))
        return F.concat_ws(",", size.cast("string"), _let(F.call_function("shiftleft", F.lit(1).cast("bigint"), size) - 1, of_subsets))

    def hashed(found: Column) -> Column:
        return F.when(F.size(found) > 0, F.substring(F.hex(F.xxhash64(found)), 1, 8)).otherwise("")

    def of(terms: Column) -> Column:
        size = F.greatest(F.lit(5), F.ceil(F.log2(F.size(terms).cast("double"))).cast("int"))
        return _let(size, lambda size: F.concat_ws(";", *[hashes(terms, size + i) for i in range(3)]))

    def chosen(terms: Column) -> Column:
        whole = F.array(F.xxhash64(F.coalesce(text, F.lit(""))))
        return _let(F.filter(terms, lexicon.holds), lambda kept: _let(
            F.when(F.size(kept) >= 4, kept).when(F.size(terms) > 0, terms).otherwise(whole), of))

    return _let(term_hashes(text), chosen)


def likeness(a: Column, b: Column) -> Column:
    """The share, 0 to 1, of equal hashes among the subsets that have terms in either text; 0 for
    texts so different in length that they have no subset size in common."""
    def compare(x: Column, y: Column) -> Column:
        pairs = F.filter(F.arrays_zip(F.split(x, ",").alias("x"), F.split(y, ",").alias("y")),
                         lambda p: (p["x"] != "") | (p["y"] != ""))
        same = F.size(F.filter(pairs, lambda p: p["x"] == p["y"])) - 1
        return same / F.greatest(F.lit(1), F.size(pairs) - 1)

    # The hashes of both for the largest subsets that both have.
    size = lambda part: F.substring_index(part, ",", 1)
    pairs = F.flatten(F.transform(F.split(a, ";"), lambda x: F.transform(
        F.filter(F.split(b, ";"), lambda y: size(x) == size(y)), lambda y: compare(x, y))))
    return F.when(a == b, 1.0).otherwise(F.coalesce(F.get(pairs, F.lit(0)), F.lit(0.0))).cast("double")
