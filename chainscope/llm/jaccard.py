"""Jaccard join of documents on word n-grams, by dual traversal of signature trees.

1. Each text becomes the set of its hashed word n-grams. Equal sets share one digest, and from
   then on a digest stands for all copies of a text.
2. Sets that share one of their keys are neighbours. A key stands for several elements, so texts
   that have a passage in common rarely share one, and there are so many keys that similar sets
   always do: a pair at the very threshold is missed less than once in 10^9 times. Connected
   groups of neighbours thus hold every link there can be, and most texts have none.
3. In each group, signature trees are built: a node knows the size range of the sets below it
   and the OR of their token bitmaps. Two trees are traversed together, and a pair of nodes is
   left when the largest overlap that their bitmaps and sizes allow is too small, or when all
   sets below are known to be connected. What is left is compared exactly.

No step emits all pairs of a group. Groups of any size are dealt out in blocks, and a text that
many documents copy is one set in all of this.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from chainscope.llm.language import _mix
from chainscope.llm.texts import map_texts
from chainscope.operators.graph import connected_components
from chainscope.operators.lineage import cut_lineage, write_and_reread

#: Sets, and elements of sets, in a block of a group.
BLOCK_SETS, BLOCK_ELEMENTS = 4096, 4_000_000
#: Children of a node of a signature tree.
FANOUT = 16
#: Bytes that an element takes in a stored set.
WIDTH = 6
REMEMBERED = 300_000
#: Elements that a key stands for, and the chance of two sets at the threshold sharing no key.
ROWS, MISSED = 8, 1e-9
PRIME = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str, k: int, hashes: WordHashes) -> np.ndarray:
    """The sorted distinct 48-bit hashes of the `k`-word n-grams of a text.

    Words are what stands between ASCII white space, with A-Z in lower case. A text of fewer
    words is one n-gram; one without words has none.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    length = min(k, len(words))
    n = len(words) - length + 1
    joined = np.full(n, length, np.uint64)
    for i in range(length):
        joined = joined * PRIME + each[i:i + n]
    return np.unique(_mix(joined) >> np.uint64(16))


def pack(elements: np.ndarray) -> bytes:
    return elements.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :WIDTH].tobytes()


def unpack(stored: bytes) -> np.ndarray:
    wide = np.zeros((len(stored) // WIDTH, 8), np.uint8)
    wide[:, :WIDTH] = np.frombuffer(stored, np.uint8).reshape(-1, WIDTH)
    return wide.view("<u8").ravel()


def least_overlap(total: int | np.ndarray, percent: int) -> int | np.ndarray:
    """The smallest intersection of two sets of `total` elements together that links them."""
    return -(-percent * total // (100 + percent))


class Bands:
    """Keys that sets of similarity `percent` / 100 share: each hashes the smallest elements of a
    set in `ROWS` random orders. There are as many keys as it takes for two sets at the very
    threshold to have none in common with a chance below `MISSED`."""

    def __init__(self, percent: int):
        self.count = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** ROWS)) if percent < 100 else 1
        random = np.random.default_rng(1)
        self.factors = random.integers(0, 1 << 31, self.count * ROWS, np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
        self.salts = _mix(np.arange(self.count, dtype=np.uint64))

    def keys(self, elements: np.ndarray) -> np.ndarray:
        short = (elements >> np.uint64(16)).astype(np.uint32)
        least = np.full(self.count * ROWS, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(short), 512):
            np.minimum(least, (self.factors * short[None, start:start + 512]).min(1), out=least)
        joined = self.salts.copy()
        for row in least.reshape(self.count, ROWS).T:
            joined = _mix(joined * PRIME + row)
        return joined


def _emit_keys(percent: int):
    """Rows (key, node, other): a key of a set; or, with `other`, two sets found to share a key.

    Sets of a batch that share a key are joined on the spot and only the first goes on, so a key
    that a third of all rows have reaches the shuffle once for each batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for batch in batches:
            nodes, keys = [], []
            seen = set()
            for node, stored in zip(batch.column("digest").to_pylist(), batch.column("elements")):
                if node is not None and node not in seen:
                    seen.add(node)
                    keys.append(bands.keys(unpack(stored.as_py())))
                    nodes.append(np.full(len(keys[-1]), node, np.int64))
            if not keys:
                continue
            node, key = np.concatenate(nodes), np.concatenate(keys)
            order = np.lexsort((node, key))
            node, key = node[order], key[order]
            new = np.concatenate(([True], key[1:] != key[:-1]))
            first = node[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
            pairs = np.unique(np.column_stack((first, node))[~new & (first != node)], axis=0)
            spread = _mix(pairs[:, 0].view(np.uint64) * PRIME + pairs[:, 1].view(np.uint64)) if len(pairs) else key[:0]
            others = pa.concat_arrays([pa.nulls(int(new.sum()), pa.int64()), pa.array(np.ascontiguousarray(pairs[:, 0]))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate((key[new], spread)).view(np.int64)),
                 pa.array(np.concatenate((node[new], pairs[:, 1]))), others], names=["key", "node", "other"])
    return run


class SignatureTree:
    """Sets in an order that keeps similar ones together, with a bitmap, a size range and the
    elements that share a bit, for each set (level 0) and for each node above."""

    def __init__(self, sets: list[np.ndarray], bits: int):
        self.levels = []
        bitmaps = np.zeros((len(sets), bits), bool)
        for row, elements in enumerate(sets):
            bitmaps[row, (elements & np.uint64(bits - 1)).astype(np.int64)] = True
        low = high = np.array([len(s) for s in sets])
        excess = low - bitmaps.sum(1)
        packed = np.packbits(bitmaps, axis=1).view(np.uint64)
        self.levels.append((packed, low, high, excess))
        while len(packed) > 1:
            starts = np.arange(0, len(packed), FANOUT)
            packed = np.bitwise_or.reduceat(packed, starts, axis=0)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            excess = np.maximum.reduceat(excess, starts)
            self.levels.append((packed, low, high, excess))


def possible_pairs(a: SignatureTree, b: SignatureTree, level: int, i: np.ndarray, j: np.ndarray,
                   percent: int) -> np.ndarray:
    """Which pairs of nodes of a level may hold linked sets.

    A common element has its bit in both bitmaps, so two sets share at most the common bits, and
    as many elements more as share a bit with others.
    """
    (bits_a, low_a, high_a, more_a), (bits_b, low_b, high_b, more_b) = a.levels[level], b.levels[level]
    overlap = np.bitwise_count(bits_a[i] & bits_b[j]).sum(1, dtype=np.int64) + np.minimum(more_a[i], more_b[j])
    overlap = np.minimum(overlap, np.minimum(high_a[i], high_b[j]))
    return (overlap >= least_overlap(low_a[i] + low_b[j], percent)) \
        & (100 * high_a[i] >= percent * low_b[j]) & (100 * high_b[j] >= percent * low_a[i])


def join_blocks(nodes_a: np.ndarray, sets_a: list[np.ndarray], nodes_b: np.ndarray | None,
                sets_b: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Links between the sets of two blocks (or within one, if `sets_b` is None) that connect
    whatever any link between them connects."""
    within = sets_b is None
    order = lambda sets: sorted(range(len(sets)), key=lambda r: (sets[r][0], len(sets[r])))
    nodes, sets = [], []
    for these, those in ((nodes_a, sets_a),) if within else ((nodes_a, sets_a), (nodes_b, sets_b)):
        for row in order(those):
            nodes.append(int(these[row]))
            sets.append(those[row])
    split = 0 if within else len(sets_a)
    bits = 1 << max(6, int(4 * np.mean([len(s) for s in sets])).bit_length())
    b = SignatureTree(sets[split:], bits)
    a = b if within else SignatureTree(sets[:split], bits)
    while len(a.levels) < len(b.levels):
        a.levels.append(a.levels[-1])
    while len(b.levels) < len(a.levels):
        b.levels.append(b.levels[-1])
    count = [len(sets) - split if within else split, len(sets) - split]
    component = np.arange(len(sets))
    links: list[tuple[int, int]] = []
    waiting = [(len(a.levels) - 1, 0, 0)]
    while waiting:
        level, i, j = waiting.pop()
        width = FANOUT ** level
        rows = component[i * width:min((i + 1) * width, count[0])]
        columns = component[split + j * width:split + min((j + 1) * width, count[1])]
        if rows[0] == columns[0] and (rows == rows[0]).all() and (columns == rows[0]).all() and level:
            continue
        if level:
            below = [np.arange(x * FANOUT, min((x + 1) * FANOUT, len(t.levels[level - 1][0]))) for x, t in ((i, a), (j, b))]
            left, right = (grid.ravel() for grid in np.meshgrid(*below, indexing="ij"))
            if within:
                left, right = left[left <= right], right[left <= right]
            kept = possible_pairs(a, b, level - 1, left, right, percent)
            waiting.extend((level - 1, int(x), int(y)) for x, y in zip(left[kept], right[kept]))
            continue
        x, y = i, split + j
        if component[x] == component[y]:
            continue
        common = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
        if common >= least_overlap(len(sets[x]) + len(sets[y]), percent):
            links.append((nodes[x], nodes[y]))
            component[component == component[y]] = component[x]
    return links


def _join_groups(percent: int):
    """Join the blocks of each task, whose rows come one after another."""
    def joined(rows: list[tuple]) -> list[tuple[int, int]]:
        sides = [([], []), ([], [])]
        for _, second, node, stored in rows:
            sides[second][0].append(node)
            sides[second][1].append(unpack(stored))
        (nodes_a, sets_a), (nodes_b, sets_b) = sides
        if rows[0][0][1] == rows[0][0][2]:
            return join_blocks(np.array(nodes_a), sets_a, None, None, percent)
        return join_blocks(np.array(nodes_a), sets_a, np.array(nodes_b), sets_b, percent) if sets_a and sets_b else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, rows, links = None, [], []
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("group", "low", "high", "second", "digest", "elements")]
            for group, low, high, second, node, stored in zip(*columns):
                if (group, low, high) != task:
                    links += joined(rows) if rows else []
                    task, rows = (group, low, high), []
                rows.append((task, second, node, stored))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], names=["a", "b"])
                links = []
        links = joined(rows) if rows else []
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], names=["a", "b"])
    return run


def link_similar(docs: DataFrame, k: int = 5, percent: int = 80, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """The component of each document under links of Jaccard similarity `percent` / 100 or more.

    Returns (`doc_id`, `n_shingles`, `component_id`) for every row of `docs`: the size of its
    set of `k`-word n-grams, and the smallest `doc_id` it is linked to, directly or through
    others, itself included. A document without words (or a NULL text) is linked with nothing. A
    NULL id never names a component unless all ids of a component are NULL. Repeated rows are
    copies like any others. Other columns of `docs` are not read.
    """
    def make():
        hashes = WordHashes()

        def shingled(value: str | None) -> tuple[int, int | None, bytes]:
            elements = shingles(value or "", k, hashes)
            if not len(elements):
                return 0, None, b""
            digest = _mix(np.array([_mix(elements).sum() + np.uint64(len(elements))], np.uint64))
            return len(elements), int(digest.view(np.int64)[0]), pack(elements)
        return shingled

    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sets = write_and_reread(map_texts(plain, "text", "n_shingles bigint, digest bigint, elements binary", make), "shingles")

    keys = sets.select("digest", "elements").mapInArrow(_emit_keys(percent), "key bigint, node bigint, other bigint")
    first = F.min("node").over(Window.partitionBy("key"))
    neighbours = cut_lineage(keys.select("node", F.coalesce("other", first).alias("other"))
                             .where(F.col("node") != F.col("other"))
                             .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())
    ends = neighbours.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    groups = cut_lineage(connected_components(ends, neighbours))

    # Copies of a text become one row before the join, so a text with many copies fills no task.
    once = sets.where(F.col("digest").isNotNull()).groupBy("digest") \
        .agg(F.first("n_shingles").alias("n"), F.first("elements").alias("elements"))
    members = once.join(groups.select(F.col("node").alias("digest"), F.col("component").alias("group")), "digest")
    members = cut_lineage(members)
    blocks = members.groupBy("group").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum("n") / BLOCK_ELEMENTS)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int")
    tasks = members.join(blocks, "group").withColumn("block", block) \
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("group", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"),
                (F.col("block") > F.col("with")).cast("int").alias("second"), "digest", "elements")
    links = tasks.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high") \
        .mapInArrow(_join_groups(percent), "a bigint, b bigint")
    linked = connected_components(groups.select("node"), links) \
        .select(F.col("node").alias("digest"), F.col("component").alias("linked"))

    # One row per digest, then per component: copies of a text are combined before any shuffle.
    smallest = sets.where(F.col("digest").isNotNull()).groupBy("digest").agg(F.min("doc_id").alias("first")) \
        .join(linked, "digest", "left").withColumn("linked", F.coalesce("linked", "digest"))
    component = smallest.groupBy("linked").agg(F.min("first").alias("component_id"))
    named = smallest.select("digest", "linked").join(component, "linked").select("digest", "component_id")
    return sets.select("doc_id", "n_shingles", "digest").join(named, "digest", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
