"""Nearest neighbours by cosine with a hierarchical k-means tree.

The tree is fitted on a bounded sample and then takes in every vector. A query walks it best bin
first: a priority queue holds the branches seen so far, the nearest is opened next, and leaves
come up in the order in which they promise most. How many leaves a query visits is calibrated:
for a sample of vectors the true neighbours are found by comparing them with all rows, and the
number of visits is widened until the wanted share of them lies in the leaves visited.

Leaves are searched in blocks of bounded size, so a vector that a third of all rows repeat makes
more blocks and no larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from chainscope.operators.lineage import cut_lineage

BRANCHES = 8
#: Vectors and queries that are compared in one group.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 4096
#: Scores this close to the last place are computed exactly before ties are broken.
CLOSE = 1e-9


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows in double precision, scaled by a power of two, which changes no cosine."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    largest = np.abs(rows).max(1, initial=0, keepdims=True) if rows.size else rows[:, :1]
    return np.ldexp(rows, -np.frexp(largest)[1])


def lengths(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows * rows).sum(1))


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / lengths(rows)[:, None]


@dataclass
class KMeansTree:
    """Inner nodes have the centres of their branches; `branches` holds, for each, a node (0 or
    more) or a leaf (-1 - leaf)."""

    centres: list[np.ndarray] = field(default_factory=list)
    branches: list[list[int]] = field(default_factory=list)
    leaves: int = 0

    def grow(self, rows: np.ndarray, leaf_size: int, random: np.random.Generator) -> int:
        """Add the tree of `rows` and return its top."""
        if len(rows) > leaf_size:
            centres = rows[random.choice(len(rows), BRANCHES, replace=False)]
            for _ in range(12):
                nearest = (rows @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
                centres = np.array([rows[nearest == b].mean(0) if (nearest == b).any() else centres[b]
                                    for b in range(BRANCHES)])
            nearest = (rows @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
            used = np.unique(nearest)
            if len(used) > 1:
                node = len(self.centres)
                self.centres.append(centres[used])
                self.branches.append([])
                self.branches[node].extend(self.grow(rows[nearest == b], leaf_size, random) for b in used)
                return node
        self.leaves += 1
        return -self.leaves

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf that takes each vector in: the nearest branch at every node."""
        found = np.zeros(len(rows), np.int32)
        waiting = [(0 if self.centres else -1, np.arange(len(rows)))]
        while waiting:
            node, members = waiting.pop()
            if node < 0:
                found[members] = -1 - node
                continue
            centres = self.centres[node]
            nearest = (rows[members] @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
            waiting.extend((branch, members[nearest == b]) for b, branch in enumerate(self.branches[node]))
        return found

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order."""
        waiting = [(0.0, 0 if self.centres else -1)]
        while waiting:
            _, node = heappop(waiting)
            if node < 0:
                yield -1 - node
                continue
            for distance, branch in zip(((self.centres[node] - query) ** 2).sum(1).tolist(), self.branches[node]):
                heappush(waiting, (distance, branch))


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> list[tuple]:
    """(query position, vector position, cosine) of the `k` nearest other ids to each query."""
    units, row_lengths, query_lengths = unit(rows), lengths(rows), lengths(queries)
    found = []
    for i, query in enumerate(queries):
        rough = units @ (query / query_lengths[i])
        rough[ids == query_ids[i]] = -np.inf
        # Repeated ids take one place, so look past them until k different ones are in.
        wanted = k
        while True:
            last = np.partition(rough, -wanted)[-wanted] if wanted < len(rough) else -np.inf
            near = np.flatnonzero((rough >= last - CLOSE) & (rough > -np.inf))
            if wanted >= len(rough) or len(np.unique(ids[near])) >= k:
                break
            wanted *= 2
        exact = (rows[near] * query).sum(1) / (row_lengths[near] * query_lengths[i])
        taken = set()
        for at in np.lexsort((ids[near], -exact)):
            if int(ids[near[at]]) not in taken:
                taken.add(int(ids[near[at]]))
                found.append((i, int(near[at]), float(exact[at])))
                if len(taken) == k:
                    break
    return found


def usable_vectors(table: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(`id`, `vector`) of the vectors that have a direction: not NULL, not all zero, no NULL or
    non-finite component, and as many components as most vectors have."""
    component = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = table.select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector")) \
        .where(F.col("id").isNotNull() & ~F.exists("vector", component) & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def nearest_vectors(table: DataFrame, query_condition, k: int = 5, recall: float = 0.97, max_sample: int = 20_000,
                    calibration: int = 200, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The `k` nearest rows by cosine to each row of `table` that meets `query_condition`.

    Returns (`query_id`, `rank` from 1, `vec_id`, `score`, the exact cosine), ties to the smaller
    id. A row is never its own neighbour, and no id takes two places of a query; of a repeated
    query id, the smallest vector asks. Rows without a usable vector take no part, and a table
    without any gives an empty result. The tree is fitted on at most `max_sample` vectors, chosen
    by a hash of their ids; every vector is in the index. `recall` is the share of true
    neighbours that visits must reach on `calibration` vectors.
    """
    spark = table.sparkSession
    rows = cut_lineage(usable_vectors(table, vec_id, vector))
    by_hash = rows.orderBy(F.xxhash64("id"), "id")
    sample = by_hash.limit(max_sample).toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    tree = KMeansTree()
    tree.grow(unit(matrix(sample.column("vector"))), 64, np.random.default_rng(0))

    def add_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.leaf_of(unit(matrix(batch.column("vector")))) if batch.num_rows else np.zeros(0, np.int32)
            yield batch.append_column("leaf", pa.array(leaf, pa.int32()))

    indexed = cut_lineage(rows.mapInArrow(add_leaves, "id bigint, vector array<double>, leaf int"))
    visits = _calibrated_visits(indexed, by_hash.limit(calibration).toArrow(), tree, k, recall)

    queries = rows.where(query_condition(F.col("id"))).groupBy("id").agg(F.min("vector").alias("vector"))

    def add_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = [[leaf for leaf, _ in zip(tree.visit(q), range(visits))] for q in unit(matrix(batch.column("vector")))] \
                if batch.num_rows else []
            yield batch.append_column("leaf", pa.array(order, pa.list_(pa.int32())))

    # The rows of a leaf and the queries that visit it, both in blocks; every two blocks meet. A leaf that no
    # query visits is not sent anywhere.
    asking = cut_lineage(queries.mapInArrow(add_visits, "id bigint, vector array<double>, leaf array<int>"))
    in_blocks = lambda size: F.ceil(F.count(F.lit(1)) / size).cast("int")
    leaf_blocks = cut_lineage(indexed.groupBy("leaf").agg(in_blocks(BLOCK_VECTORS).alias("blocks")).join(
        asking.select(F.explode("leaf").alias("leaf")).groupBy("leaf").agg(in_blocks(BLOCK_QUERIES).alias("query_blocks")), "leaf"))
    sequence = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own_block = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    asked = asking.select("id", "vector", F.explode("leaf").alias("leaf")).join(leaf_blocks, "leaf") \
        .select("id", "vector", "leaf", sequence("blocks").alias("block"), own_block("query_blocks").alias("query_block"))
    searched = indexed.join(leaf_blocks, "leaf") \
        .select("id", "vector", "leaf", own_block("blocks").alias("block"), sequence("query_blocks").alias("query_block"))

    def compare(query: pa.Table, among: pa.Table) -> pa.Table:
        found = []
        ids, query_ids = (t.column("id").to_numpy() for t in (among, query))
        if len(ids) and len(query_ids):
            found = [(int(query_ids[i]), int(ids[j]), score) for i, j, score in
                     best_matches(query_ids, matrix(query.column("vector")), ids, matrix(among.column("vector")), k)]
        columns = list(zip(*found)) if found else [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    keys = ("leaf", "block", "query_block")
    found = asked.groupBy(*keys).cogroup(searched.groupBy(*keys)) \
        .applyInArrow(compare, "query_id bigint, vec_id bigint, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _calibrated_visits(indexed: DataFrame, chosen: pa.Table, tree: KMeansTree, k: int, recall: float) -> int:
    """Leaves to visit so that a share `recall` of the true neighbours of the chosen vectors is
    found; these are compared with every row."""
    ids, queries = chosen.column("id").to_numpy(), matrix(chosen.column("vector"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = best_matches(ids, queries, batch.column("id").to_numpy(), matrix(batch.column("vector")), k)
                at = [j for _, j, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i for i, _, _ in found], pa.int32()), batch.column("id").take(pa.array(at, pa.int64())),
                     batch.column("leaf").take(pa.array(at, pa.int64())), pa.array([s for *_, s in found], pa.float64())],
                    names=["query", "id", "leaf", "score"])

    near = indexed.mapInArrow(compare, "query int, id bigint, leaf int, score double")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    true = near.withColumn("rank", place).where(F.col("rank") <= k).select("query", "leaf").toPandas()
    orders = [{leaf: at for at, leaf in enumerate(tree.visit(q))} for q in unit(queries)]
    needed = np.array([orders[query][leaf] for query, leaf in zip(true["query"], true["leaf"])])
    visits = 1
    while visits < tree.leaves and len(needed) and (needed < visits).mean() < recall:
        visits += 1
    return visits
