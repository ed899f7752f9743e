"""The trie of conversations: which of them begin with the same turns.

Every turn gets an id of 16 bytes, the digest of its role and text, so a conversation is a key of
whole ids and conversations that begin alike have keys that do. Keys are dealt out by ranges and
sorted, and tasks put them in adaptive radix trees: a tree node grows through four layouts with its
children, and bytes without a branch are one edge. Only depths where a turn ends become nodes of the
result.

The number of keys in a tree is bounded, so a corpus has many trees, and nodes that other trees may hold
keys for too. Those are only the beginnings of a tree's first and last key. These two keys go on to the next
round, with what is known about their nodes, and all other nodes are final. Every round has far fewer keys,
and the last has one tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chainscope.llm.mixture import count_words
from chainscope.operators.lineage import write_and_reread

#: Bytes of a turn's id.
ID = 16
#: Most keys in a tree, and the most turns they have together, unless one conversation has more.
TREE_KEYS, TREE_TURNS = 50_000, 500_000
#: Ids of conversations that are sorted as one piece.
PIECE = 4096
#: What is known about a node of a key: the smallest conversation id and the number of conversations, the
#: children whose subtrees are final, the leaves and saved tokens in those, and the digest of the ids of
#: the conversations that end there.
PART = "depth int, conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
PATH = f"key binary, sizes array<int>, parts array<struct<{PART}>>"
NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
        "saved_tokens bigint, ends_sha256 string, node binary, parent binary")
NO_ENDS = hashlib.sha256(b"").hexdigest()


class TreeNode:
    """A node of an adaptive radix tree. `edge` is the bytes that lead to it.

    Up to 4 and then 16 children stand beside a sorted list of their first bytes; up to 48 are found through a
    table of 256 places; more have a place each.
    """

    __slots__ = ("edge", "row", "value", "layout", "index", "children")

    def __init__(self, edge: bytes, row: int):
        self.edge, self.row = edge, row
        self.value: list[tuple] = []
        self.layout, self.index, self.children = 4, bytearray(), []

    def find(self, byte: int) -> TreeNode | None:
        if self.layout <= 16:
            at = self.index.find(byte)
            return self.children[at] if at >= 0 else None
        if self.layout == 48:
            return self.children[self.index[byte] - 1] if self.index[byte] else None
        return self.children[byte]

    def put(self, byte: int, child: TreeNode) -> None:
        """Add a child, or replace the one that begins with `byte`."""
        if self.find(byte) is not None:
            at = byte if self.layout == 256 else self.index[byte] - 1 if self.layout == 48 else self.index.find(byte)
            self.children[at] = child
            return
        if len(self.children) == self.layout < 256:
            self.grow()
        if self.layout <= 16:
            at = sum(known < byte for known in self.index)
            self.index.insert(at, byte)
            self.children.insert(at, child)
        elif self.layout == 48:
            self.children.append(child)
            self.index[byte] = len(self.children)
        else:
            self.children[byte] = child

    def grow(self) -> None:
        known, children = self.index, self.children
        self.layout = {4: 16, 16: 48, 48: 256}[self.layout]
        if self.layout == 48:
            self.index = bytearray(256)
            for place, byte in enumerate(known, 1):
                self.index[byte] = place
        elif self.layout == 256:
            self.index, self.children = bytearray(), [children[at - 1] if at else None for at in known]

    def insert(self, key: bytes, row: int) -> TreeNode:
        """The node where `key` ends, made if there is none. `row` says where the key came from."""
        node, at = self, 0
        while at < len(key):
            child = node.find(key[at])
            if child is None:
                child = TreeNode(key[at:], row)
                node.put(key[at], child)
                return child
            edge, rest = child.edge, key[at:at + len(child.edge)]
            if edge == rest:
                node, at = child, at + len(edge)
                continue
            same = next((i for i, (a, b) in enumerate(zip(edge, rest)) if a != b), len(rest))
            between = TreeNode(edge[:same], row)
            child.edge = edge[same:]
            between.put(child.edge[0], child)
            node.put(key[at], between)
            node, at = between, at + same
        return node


class TurnNode:
    """A node of the result: the first `depth` turns of the key in `row`."""

    __slots__ = ("row", "depth", "parent", "open", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends")

    def __init__(self, row: int, depth: int, parent: TurnNode | None, is_open: bool):
        self.row, self.depth, self.parent, self.open = row, depth, parent, is_open
        self.conv_id: int | None = None
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.ends: str | None = None

    def add(self, conv_id: int | None, n_convs: int, n_children: int, n_leaves: int, saved: int, ends: str | None = None) -> None:
        if conv_id is not None:
            self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved += saved
        self.ends = self.ends or ends

    def part(self) -> tuple:
        return self.depth, self.conv_id, self.n_convs, self.n_children, self.n_leaves, self.saved, self.ends


def _turn_nodes(tree: TreeNode, keys: list[bytes], last_round: bool) -> list[TurnNode]:
    """The nodes at whole turns, parents first; open are those that other trees may have keys for."""
    nodes = [TurnNode(0, 0, None, not last_round)]
    for part in tree.value:
        nodes[0].add(*part)
    waiting = [(child, nodes[0], 0) for child in tree.children if child is not None]
    while waiting:
        found, parent, start = waiting.pop()
        end = start + len(found.edge)
        for depth in range(start // ID + 1, end // ID + 1):
            is_open = parent.open
            if is_open:
                prefix = keys[found.row][:depth * ID]
                is_open = keys[0].startswith(prefix) or keys[-1].startswith(prefix)
            parent = TurnNode(found.row, depth, parent, is_open)
            nodes.append(parent)
        for part in found.value:
            parent.add(*part)
        waiting += [(child, parent, end) for child in found.children if child is not None]
    return nodes


def _finish(paths: list[tuple[bytes, list[int], list[tuple]]], first_round: bool, last_round: bool) -> tuple[list[tuple], list[tuple]]:
    """The final nodes of a tree of sorted paths, and the paths that go on to the next round."""
    tree = TreeNode(b"", 0)
    for row, (key, _, parts) in enumerate(paths):
        tree.insert(key, row)
        for depth, *known in parts:
            tree.insert(key[:depth * ID], row).value.append(tuple(known))
    keys = [key for key, _, _ in paths]
    nodes = _turn_nodes(tree, keys, last_round)
    for node in reversed(nodes):
        if not node.open:
            node.saved += (node.n_convs - 1) * (paths[node.row][1][node.depth - 1] if node.depth else 0)
            node.n_leaves = node.n_leaves or 1
            if node.parent:
                node.parent.add(node.conv_id, node.n_convs, 1, node.n_leaves, node.saved)

    def name(node: TurnNode) -> bytes:
        return hashlib.md5(keys[node.row][:node.depth * ID]).digest()

    final = []
    for node in nodes:
        if not node.open:
            # A parent that is still open is looked up at the end; all nodes of later rounds were open once.
            wanted = name(node.parent) if node.parent and node.parent.open else None
            known = node.parent.conv_id if node.parent and wanted is None else None
            final.append((node.conv_id, node.depth, known, node.n_convs, node.n_children, node.n_leaves, node.saved,
                          node.ends or NO_ENDS, None if first_round else name(node), wanted))
    if last_round:
        return final, []
    first, last = [], []
    for node in nodes:
        if node.open and node.n_convs:
            of_first = keys[0].startswith(keys[node.row][:node.depth * ID])
            (first if of_first else last).append(node.part())
    ahead = [(*paths[0][:2], first)]
    return final, ahead + [(*paths[-1][:2], last)] * (len(paths) > 1)


def _read_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, list[int], list[tuple]]]:
    """A path for each key. Conversations of one key come as sorted pieces of their ids."""
    key = sizes = digest = least = None
    n = 0
    for batch in batches:
        for next_key, next_sizes, _, n_convs, conv_id, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if next_key != key:
                if key is not None:
                    yield key, sizes, [(len(sizes), least, n, 0, 0, 0, digest.hexdigest())]
                key, sizes, least, n, digest = next_key, next_sizes, conv_id, 0, hashlib.sha256()
            digest.update(("," * (n > 0) + ids).encode())
            n += n_convs
    if key is not None:
        yield key, sizes, [(len(sizes), least, n, 0, 0, 0, digest.hexdigest())]


def _read_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, list[int], list[tuple]]]:
    for batch in batches:
        for key, sizes, parts in zip(*(column.to_pylist() for column in batch.columns)):
            yield key, sizes, [tuple(part.values()) for part in parts]


def _grow_trees(rows: DataFrame, tree_keys: int, first_round: bool, last_round: bool) -> DataFrame:
    """Rows of final nodes, and rows of paths for the next round, of which the other columns are NULL."""
    schema = StructType.fromDDL(f"{NODE}, {PATH}")
    arrow = to_arrow_schema(schema)
    n_node = len(StructType.fromDDL(NODE))
    read = _read_conversations if first_round else _read_paths

    def written(paths: list[tuple]) -> Iterable[pa.RecordBatch]:
        final, ahead = _finish(paths, first_round, last_round)
        parts = [name.split()[0] for name in PART.split(", ")]
        ahead = [(key, sizes, [dict(zip(parts, part)) for part in known]) for key, sizes, known in ahead]
        table = [row + (None,) * 3 for row in final] + [(None,) * n_node + row for row in ahead]
        arrays = [pa.array(column, field.type) for column, field in zip(zip(*table), arrow)]
        yield from pa.Table.from_arrays(arrays, schema=arrow).to_batches(max_chunksize=10_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, turns = [], 0
        for path in read(batches):
            # The last round has one tree; another tree holds four keys at least, so that every round has fewer.
            if not last_round and len(paths) > 3 and (len(paths) >= tree_keys or turns + len(path[1]) > TREE_TURNS):
                yield from written(paths)
                paths, turns = [], 0
            paths.append(path)
            turns += len(path[1])
        if paths:
            yield from written(paths)

    return rows.mapInArrow(run, schema)


def turn_key(turns: Column) -> Column:
    """The key of an array of turns (role, text): the ids of all turns, one after the other."""
    def turn_id(turn: Column) -> Column:
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))

    return F.unhex(F.array_join(F.transform(turns, turn_id), ""))


def build_prefix_trie(conversations: DataFrame, conv_id: str = "conv_id", turns: str = "turns",
                      tree_keys: int = TREE_KEYS) -> DataFrame:
    """One row for each distinct beginning of conversations, from the empty one of all (depth 0) on.

    `conversations` has an integer id and an array of turns {role, text} for each conversation; a NULL role or
    text is empty, and a NULL array has no turns. Rows without an id are left out, and a row that repeats
    another counts once. A table without conversations has no beginnings. The columns are

    - `conv_id`: the smallest id among the conversations that begin so, and `n_convs`, their number;
    - `depth`: the number of turns, and `parent_conv_id`: the `conv_id` of the beginning one turn shorter;
    - `n_children`: the beginnings one turn longer, and `n_leaves`: those below (or here) that none continues;
    - `saved_tokens`: the words that need not be read again when each turn here and below is read once
      for all conversations that share it;
    - `ends_sha256`: the SHA-256 digest of the ids of the conversations that end here, in ascending order
      with commas between.
    """
    turn_array = F.coalesce(F.col(turns), F.array())
    keyed = conversations.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("bigint").alias("id"), turn_key(turn_array).alias("key"),
        F.transform(turn_array, lambda turn: count_words(turn["text"]).cast("int")).alias("sizes"))
    ids = F.array_sort(F.collect_set("id"))
    rows = keyed.groupBy("key", "sizes", F.shiftright("id", PIECE.bit_length() - 1).alias("piece")) \
        .agg(ids.alias("ids")) \
        .select("key", "sizes", "piece", F.size("ids").alias("n_convs"), F.element_at("ids", 1).alias("conv_id"),
                F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids")) \
        .repartitionByRange("key").sortWithinPartitions("key", "piece")

    rounds = []
    while not rounds or waiting:
        last_round = bool(rounds) and waiting <= tree_keys
        result = write_and_reread(_grow_trees(rows, tree_keys, not rounds, last_round), "prefix-trie")
        rounds.append(result.where(F.col("key").isNull()).select(*StructType.fromDDL(NODE).names))
        paths = result.where(F.col("key").isNotNull()).select("key", "sizes", "parts")
        waiting = paths.count()
        dealt = paths.repartition(1) if waiting <= tree_keys else paths.repartitionByRange(-(-waiting // tree_keys), "key")
        rows = dealt.sortWithinPartitions("key")

    nodes = reduce(DataFrame.unionByName, rounds)
    above = reduce(DataFrame.unionByName, rounds[1:] or rounds).select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    found = nodes.where(F.col("parent").isNotNull()).join(above, "parent").withColumn("parent_conv_id", F.col("above")).drop("above")
    return nodes.where(F.col("parent").isNull()).unionByName(found).drop("node", "parent")
