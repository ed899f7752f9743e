"""Packing tokenised documents into rows of one length for training.

Documents longer than a row are split into pieces without losing a token. Pieces are placed by
best-fit decreasing: the longest first, each into the open row whose free space it fills best. A
segment tree over free space finds that row in a number of steps that grows with the logarithm
of the row length. Every task packs its own documents, some millions of tokens at a time, so
packing needs no shuffle and bounded memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Tokens that a task packs at a time.
WINDOW = 4_000_000


class OpenRows:
    """Rows by free space; `take` finds the fullest row that still has room."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, row: int, free: int) -> None:
        self.rows[free].append(row)
        node = self.leaves + free
        while node:
            self.counts[node] += 1
            node >>= 1

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (row, free space) with the least free space of `needed` or more."""
        node = self.leaves + needed
        if not self.counts[node]:
            # Up to the first right-hand neighbour that has rows, then down to its leftmost one.
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.counts[2 * node])
        free = node - self.leaves
        while node:
            self.counts[node] -= 1
            node >>= 1
        return self.rows[free].pop(), free


def best_fit_decreasing(lengths: list[int], row_length: int) -> list[list[int]]:
    """Indices of the pieces in each row; no piece is longer than a row."""
    rows: list[list[int]] = []
    space = OpenRows(row_length)
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = space.take(lengths[piece])
        if found is None:
            found = len(rows), row_length
            rows.append([])
        rows[found[0]].append(piece)
        space.add(found[0], found[1] - lengths[piece])
    return rows


def pack_tokens(tokens: DataFrame, row_length: int = 2048, pad_id: int = 0, doc_id: str = "doc_id",
                token_ids: str = "token_ids") -> DataFrame:
    """Rows of exactly `row_length` token ids, made of whole documents and pieces of long ones.

    `tokens` has an id and `token_ids` (32-bit little-endian integers). Each result row has

    - `token_ids`: `row_length` ids of 32 bits, `pad_id` after the last piece; rows put one after
      another are the id matrix of a batch;
    - `segment_ends`: 0, then the cumulative length after each piece, as attention kernels for
      packed rows take it;
    - `doc_ids`, `first_positions`: for each piece its document, and the place in the document of
      its first token. Positions restart at every piece.

    NULL or empty `token_ids` make a piece of length 0, so that every document is in the result;
    repeated documents are packed each time. Other columns are not read.
    """
    id_type = tokens.schema[doc_id].dataType.simpleString()
    schema = StructType.fromDDL(f"token_ids binary, segment_ends array<int>, doc_ids array<{id_type}>, "
                                "first_positions array<bigint>")
    arrow_schema = to_arrow_schema(schema)

    def packed(pieces: list[tuple]) -> pa.RecordBatch:
        columns: tuple[list, ...] = ([], [], [], [])
        for row in best_fit_decreasing([len(p[2]) for p in pieces], row_length):
            chosen = [pieces[i] for i in row]
            ids = np.full(row_length, pad_id, "<u4")
            ends = np.concatenate(([0], np.cumsum([len(p[2]) for p in chosen])))
            ids[:ends[-1]] = np.concatenate([p[2] for p in chosen])
            for column, value in zip(columns, (ids.tobytes(), ends.tolist(), [p[0] for p in chosen], [p[1] for p in chosen])):
                column.append(value)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow_schema)], schema=arrow_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, waiting = [], 0
        for batch in batches:
            for name, stored in zip(batch.column("id").to_pylist(), batch.column("ids")):
                ids = np.frombuffer(stored.as_py() or b"", "<u4")
                for start in range(0, max(1, len(ids)), row_length):
                    pieces.append((name, start, ids[start:start + row_length]))
                waiting += len(ids) + 1
                if waiting >= WINDOW:
                    yield packed(pieces)
                    pieces, waiting = [], 0
        if pieces:
            yield packed(pieces)

    return tokens.select(tokens[doc_id].alias("id"), tokens[token_ids].alias("ids")).mapInArrow(run, schema)


def unpack_documents(rows: DataFrame) -> DataFrame:
    """(`doc_id`, `first_position`, `token_ids`) for every piece: packing undone."""
    pieces = rows.select(F.posexplode("doc_ids").alias("piece", "doc_id"), "first_positions", "segment_ends", "token_ids")
    begin, end = (F.get("segment_ends", F.col("piece") + i) for i in (0, 1))
    return pieces.select("doc_id", F.get("first_positions", F.col("piece")).alias("first_position"),
                         F.substring("token_ids", 4 * begin + 1, 4 * (end - begin)).alias("token_ids"))


def write_packed(rows: DataFrame, path: str) -> None:
    """Write packed rows as Parquet files at a new path; a batch reads `token_ids` as one matrix."""
    rows.write.parquet(path)
