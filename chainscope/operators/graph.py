"""Graph algorithms over edge DataFrames: bounded BFS, connected components, cycles, PageRank, cores.

Each algorithm is a loop of joins and aggregations whose state is a DataFrame, checkpointed to
the shared folder every round so that neither the plan nor the lineage grows with the number
of rounds, and a lost executor recomputes at most one round. Nothing is collected except one
scalar per round for the stopping test. Edges that every round joins on their source are
written once as a table bucketed by source, so rounds do not shuffle them again.

Hub addresses (exchanges) have huge degree. Every per-node step is an aggregation, which
combines map-side, and every edge-to-node join has one row per node on the node side. That side
is stored first: AQE splits a hub's skewed partition only in a join of two plain shuffles, and not
where one side is an aggregate computed in the join's own stage.
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame, Window, functions as F

from chainscope.operators.lineage import cut_lineage
from chainscope.session import fresh_dir


def _bucketed(df: DataFrame, key: str, label: str) -> tuple[DataFrame, str]:
    """`df` stored once as a table bucketed by `key` in the shared folder, and the table's name. Joins and
    aggregations on `key` do not shuffle it again."""
    spark = df.sparkSession
    name = f"chainscope_{label}_{uuid.uuid4().hex[:12]}"
    df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).sortBy(key) \
        .option("path", fresh_dir(spark, label)).saveAsTable(name)
    return spark.table(name), name


def _by_source(edges: DataFrame) -> tuple[DataFrame, str]:
    """Distinct edges stored once as a table bucketed by `src` in the shared folder.

    Every round joins the edges on `src`; with the edges bucketed, only the round's per-node
    side is shuffled, never the edges themselves. Edges are dealt out by bucket before they are
    written, so each bucket is one file.
    """
    buckets = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _bucketed(edges.select("src", "dst").repartition(buckets, "src"), "src", "edges")


def _forget_table(spark, name: str) -> None:
    """Remove a run's edge table from the session catalog once every result that read it has
    been checkpointed; its files stay where they are."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


# A source whose out-degree exceeds this share of all edges is a hub; there are at most
# 1 / HUB_SHARE hubs, so their per-round shares always broadcast.
HUB_SHARE = 1e-4


def _split_hubs(edges: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, str]:
    """(edges of ordinary sources bucketed by source, hub edges spread evenly over tasks, hubs,
    the name of the bucketed table).

    A hub's edges would otherwise fill one bucket and make one task the straggler of every
    round; spread out and joined to a broadcast of the hub shares, they cost no shuffle.
    """
    spark = edges.sparkSession
    distinct_edges = cut_lineage(edges.select("src", "dst").distinct())
    degrees = distinct_edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    total = distinct_edges.count()
    hubs = cut_lineage(degrees.where(F.col("deg") > F.lit(HUB_SHARE * total)).select("src"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hub_edges = cut_lineage(distinct_edges.join(F.broadcast(hubs), "src", "left_semi").repartition(parts))
    ordinary, name = _by_source(distinct_edges.join(F.broadcast(hubs), "src", "left_anti"))
    return ordinary, hub_edges, hubs, name


def _numbered(nodes: DataFrame, edges: DataFrame, *ends: str) -> tuple[DataFrame, DataFrame]:
    """(each `node` once with its `id`; `edges` with ids instead of nodes in the columns `ends`).

    Rounds then move 8 bytes for a node and not its text. An id is a 64-bit hash, so edges get theirs without
    a join. Should two nodes have the same one, all are hashed anew with another seed. `nodes` must hold
    every node of the edges.
    """
    nodes = cut_lineage(nodes.select("node").distinct())
    total = nodes.count()
    for seed in itertools.count():
        ids = nodes.select("node", F.xxhash64(F.lit(seed), "node").alias("id"))
        if ids.select("id").distinct().count() == total:
            return ids, edges.select(*[F.xxhash64(F.lit(seed), end).alias(end) for end in ends])


def _sent_along(edges: DataFrame, hub_edges: DataFrame, hubs: DataFrame, sent: DataFrame) -> DataFrame:
    """What each source sends (`sent`: `src` and other columns) at the `dst` of each of its edges, for edges
    from `_split_hubs`."""
    hub_sent = F.broadcast(sent.join(F.broadcast(hubs), "src", "left_semi"))
    return edges.join(sent, "src").drop("src").unionByName(hub_edges.join(hub_sent, "src").drop("src"))


def bounded_bfs(edges: DataFrame, sources: DataFrame, max_hops: int) -> DataFrame:
    """Shortest hop count (1..max_hops) from any source to every reachable non-source node.

    `edges` has columns `src`, `dst`; `sources` has `node`. The frontier of each round joins
    the edges on `src` (hub sources through a broadcast, see `_split_hubs`); nodes already
    reached are removed with an anti join.
    """
    edges, hub_edges, hubs, table = _split_hubs(edges)
    visited = cut_lineage(sources.select("node").distinct().withColumn("hops", F.lit(0)))
    frontier = visited.select("node")
    for hop in range(1, max_hops + 1):
        hub_frontier = F.broadcast(frontier.join(F.broadcast(hubs), frontier["node"] == hubs["src"], "left_semi"))
        next_nodes = edges.join(frontier, edges["src"] == frontier["node"], "left_semi").select("dst") \
            .unionByName(hub_edges.join(hub_frontier, hub_edges["src"] == hub_frontier["node"], "left_semi")
                         .select("dst"))
        reached = cut_lineage(next_nodes.select(F.col("dst").alias("node")).distinct()
                              .join(visited.select("node"), "node", "left_anti"))
        if reached.isEmpty():
            break
        visited = cut_lineage(visited.unionByName(reached.withColumn("hops", F.lit(hop))))
        frontier = reached
    _forget_table(visited.sparkSession, table)
    return visited.where(F.col("hops") >= 1).select("node", F.col("hops").cast("int").alias("hops"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")) \
        .unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    smallest = cut_lineage(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    return both.join(smallest, "u").where(F.col("v") > F.col("u")) \
        .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    smallest = cut_lineage(oriented.groupBy("u").agg(F.min("v").alias("m")))
    spokes = oriented.join(smallest, "u").where(F.col("v") != F.col("m")) \
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
    return spokes.unionByName(smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Each node with the smallest node of its component, by alternating large-star and
    small-star rounds (O(log n) rounds); undirected, self-loops ignored.

    `nodes` has `node`; `edges` has `a`, `b`. Edges always point from the larger node to the
    smaller. When every node has at most one parent and no parent has a parent of its own, the
    graph is a set of stars whose centres are the component minima.
    """
    current = cut_lineage(edges.where(F.col("a") != F.col("b"))
                          .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        current = cut_lineage(_small_star(cut_lineage(_large_star(current))))
        parents_with_parent = current.select(F.col("b").alias("n")).distinct() \
            .join(current.select(F.col("a").alias("n")), "n", "left_semi")
        several_parents = current.groupBy(F.col("a").alias("n")).agg(F.count(F.lit(1)).alias("k")) \
            .where(F.col("k") > 1).select("n")
        if parents_with_parent.unionByName(several_parents).isEmpty():
            break
    labels = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.select("node").distinct().join(labels, "node", "left") \
        .select("node", F.coalesce("component", "node").alias("component"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7,
             max_rounds: int = 500) -> DataFrame:
    """Stationary PageRank by power iteration: ranks add up to 1, dangling nodes spread their
    rank over all nodes, every node gets (1 - damping) / N.

    Rounds continue until no rank changes by more than `tolerance` relative to itself; the
    remaining error is then below tolerance * damping / (1 - damping). Exceeding `max_rounds`
    raises rather than returning an unconverged result. Hub sources are handled apart from the
    bucketed edges (see `_split_hubs`).
    """
    ids, edges = _numbered(nodes, edges, "src", "dst")
    edges, hub_edges, hubs, table = _split_hubs(edges)
    out_degree = edges.unionByName(hub_edges).groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("deg"))
    n = float(ids.count())
    # One row per node: its out-degree (NULL when dangling) and its current rank.
    ranks, stored = _bucketed(ids.select("id").join(out_degree, "id", "left").select("id", "deg", F.lit(1.0 / n).alias("rank")), "id", "ranks")
    dangling = ranks.where(F.col("deg").isNull()).count() / n
    for _ in range(max_rounds):
        sent = ranks.where(F.col("deg").isNotNull()).select(F.col("id").alias("src"), (F.col("rank") / F.col("deg")).alias("share"))
        received = _sent_along(edges, hub_edges, hubs, sent).groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("inflow"))
        base = ((1.0 - damping) + damping * dangling) / n
        new_ranks, new_stored = _bucketed(ranks.join(received, "id", "left").select(
            "id", "deg", (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("old")), "id", "ranks")
        # One pass over the new ranks gives the stopping test and the next round's dangling mass.
        stats = new_ranks.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("change"),
            F.coalesce(F.sum(F.when(F.col("deg").isNull(), F.col("rank"))), F.lit(0.0)).alias("dangling")).first()
        _forget_table(ranks.sparkSession, stored)
        ranks, stored = new_ranks.drop("old"), new_stored
        dangling = stats["dangling"]
        if stats["change"] is None or stats["change"] <= tolerance:
            result = cut_lineage(ids.join(ranks, "id").select("node", "rank"))
            for name in (table, stored):
                _forget_table(ranks.sparkSession, name)
            return result
    raise RuntimeError(f"PageRank did not converge within {max_rounds} rounds")


def _without_dead_ends(edges: DataFrame) -> DataFrame:
    """The edges left when nodes without an edge in or without one out are taken away until none is left.
    They cannot be on a cycle."""
    left, count = edges, edges.count()
    while count:
        sources, targets = left.select(F.col("src").alias("dst")).distinct(), left.select(F.col("dst").alias("src")).distinct()
        left = cut_lineage(left.join(sources, "dst", "left_semi").join(targets, "src", "left_semi").select("src", "dst"))
        before, count = count, left.count()
        if count == before:
            break
    return left


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Each `node` on a cycle of two or more nodes, with the smallest node of its component: those that
    lead to each other along the edges (`src`, `dst`).

    In every round each node learns the smallest node that leads to it and the smallest one it leads to,
    forwards and backwards at once. Where both are the same node, it names the component. Nodes of
    one component always learn the same, so edges between nodes that differ are dropped, and the rest
    goes on. The smallest node left always completes its component, so the rounds end.
    """
    left = cut_lineage(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    found = None
    while not (left := _without_dead_ends(left)).isEmpty():
        arcs = cut_lineage(left.select(F.col("src").alias("node"), F.col("dst").alias("other"), F.lit(True).alias("forward"))
                           .unionByName(left.select(F.col("dst").alias("node"), F.col("src").alias("other"), F.lit(False).alias("forward"))))
        labels = cut_lineage(arcs.select("node").distinct().select("node", F.col("node").alias("before"), F.col("node").alias("after")))
        changed = True
        while changed:
            learned = arcs.join(labels, "node").groupBy(F.col("other").alias("node")).agg(
                F.min(F.when(F.col("forward"), F.col("before"))).alias("new_before"),
                F.min(F.when(~F.col("forward"), F.col("after"))).alias("new_after"))
            before, after = F.least("before", "new_before"), F.least("after", "new_after")
            labels = cut_lineage(labels.join(learned, "node").select(
                "node", before.alias("before"), after.alias("after"),
                ((before != F.col("before")) | (after != F.col("after"))).alias("changed")))
            changed = not labels.where("changed").isEmpty()
            labels = labels.drop("changed")
        complete = labels.where(F.col("before") == F.col("after")).select("node", F.col("before").alias("component"))
        found = complete if found is None else found.unionByName(complete)
        undecided = labels.where(F.col("before") != F.col("after"))
        ends = [undecided.select(F.col("node").alias(end), F.struct("before", "after").alias(f"of_{end}")) for end in ("src", "dst")]
        left = cut_lineage(left.join(ends[0], "src").join(ends[1], "dst").where(F.col("of_src") == F.col("of_dst")).select("src", "dst"))
    return edges.select(F.col("src").alias("node"), F.col("src").alias("component")).limit(0) if found is None else found


def core_numbers(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Each `node` with its number of `neighbours` and its `core`: the largest k for which it belongs to a
    set of nodes that each have k neighbours or more within the set. Edges (`a`, `b`) have no direction.

    Every node starts with its number of neighbours as an upper bound. In each round it lowers the bound
    to the largest k for which k neighbours have bounds of k or more, until no bound changes. A node
    gets its neighbours' bounds as counts by value, so a hub is a few rows, not one for each neighbour.
    """
    ids, edges = _numbered(nodes, edges, "a", "b")
    pairs = edges.where(F.col("a") != F.col("b"))
    arcs, hub_arcs, hubs, table = _split_hubs(pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"))
                                              .unionByName(pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"))))
    bounds, stored = _bucketed(arcs.unionByName(hub_arcs).groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("neighbours"))
                               .withColumn("core", F.col("neighbours")), "id", "bounds")
    downwards = Window.partitionBy("dst").orderBy(F.desc("core"))
    changed = True
    while changed:
        seen = _sent_along(arcs, hub_arcs, hubs, bounds.select(F.col("id").alias("src"), "core")) \
            .groupBy("dst", "core").agg(F.count(F.lit(1)).alias("n"))
        lower = seen.withColumn("as_high", F.sum("n").over(downwards)) \
            .groupBy(F.col("dst").alias("id")).agg(F.max(F.least("core", "as_high")).alias("lower"))
        new_bounds, new_stored = _bucketed(bounds.join(lower, "id").select(
            "id", "neighbours", F.least("core", "lower").alias("core"), (F.col("lower") < F.col("core")).alias("changed")), "id", "bounds")
        changed = not new_bounds.where("changed").isEmpty()
        _forget_table(bounds.sparkSession, stored)
        bounds, stored = new_bounds.drop("changed"), new_stored
    result = cut_lineage(ids.join(bounds, "id", "left").select("node", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("neighbours", "core")]))
    for name in (table, stored):
        _forget_table(result.sparkSession, name)
    return result
