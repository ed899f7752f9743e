"""Graph analyses against brute force on small graphs built here, and on the odd tables."""

from __future__ import annotations

import random
import re
from collections import defaultdict, deque

import duckdb

from chainscope import jobs, schemas
from chainscope.operators import graph
from chainscope.plans import network
from tests.conftest import ODD_DIR as ODD, tx_row


def _txs(spark, edges):
    return spark.createDataFrame([tx_row(t, v, 21000, 1, 1514764800, from_address=f) for f, t, v in edges],
                                 schemas.TRANSACTIONS)


def _brute(rows, sources):
    def present(x):
        return x is not None and x != ""

    nodes, edges, moving = set(), set(), set()
    for f, t, v in rows:
        for x in (f, t):
            if present(x):
                nodes.add(x)
        if present(f) and present(t):
            edges.add((f, t))
            s = (v or "").strip(" ")
            if re.fullmatch(r"\+?0*[0-9]{1,38}", s) and int(s.lstrip("+")) > 0:
                moving.add((f, t))
    return nodes, edges, moving


def test_trace_components_and_pagerank_small(spark):
    edges = [("a", "b", "5"), ("b", "c", "1"), ("c", "d", "0"), ("b", "e", "bad"), ("e", "a", "3"),
             ("x", "y", "2"), ("y", "x", "2"), ("z", "z", "1"), ("q", "", "1"), ("q", None, "1"),
             ("s", "a", "9"), ("c", "f", "4"), ("f", "g", "4"), ("g", "h", "4"), ("h", "i", "4")]
    txs = _txs(spark, edges)
    scams = spark.createDataFrame([(1, "n", None, "ETH", "Phishing", None, "s", None, "Active")], schemas.SCAM_LISTINGS)
    trace = {r.address: r.hops for r in network.scam_fund_trace(txs, scams).collect()}
    assert trace == {"a": 1, "b": 2, "c": 3, "f": 4}
    comps = {r.address: (r.component, r.size) for r in network.wallet_components(txs).collect()}
    assert comps["i"] == ("a", 10) and comps["s"] == ("a", 10) and comps["x"] == ("x", 2)
    assert comps["z"] == ("z", 1) and comps["q"] == ("q", 1)
    ranks = {r.address: r.rank for r in network.address_pagerank(txs).collect()}
    assert abs(sum(ranks.values()) - 1.0) < 1e-9 and len(ranks) == 14


def test_graph_jobs_match_brute_force_on_odd_tables(spark):
    con = duckdb.connect()
    rows = con.execute(f"SELECT from_address, to_address, value FROM '{ODD}/ledger_txs.parquet'").fetchall()
    sources = {r[0] for r in con.execute(f"SELECT address FROM '{ODD}/scam_listings.parquet'").fetchall()}
    nodes, edges, moving = _brute(rows, sources)

    adj = defaultdict(set)
    for f, t in moving:
        adj[f].add(t)
    dist, queue = {s: 0 for s in sources}, deque(sources)
    while queue:
        u = queue.popleft()
        if dist[u] < 4:
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    queue.append(v)
    assert {r.address: r.hops for r in jobs.scam_fund_trace(spark, ODD).collect()} == \
        {a: h for a, h in dist.items() if h >= 1}

    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for f, t in edges:
        parent[find(f)] = find(t)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    want = {n: (min(g, key=str.encode), len(g)) for g in groups.values() for n in g}
    assert {r.address: (r.component, r.size) for r in jobs.wallet_components(spark, ODD).collect()} == want

    index = {n: i for i, n in enumerate(sorted(nodes))}
    out = defaultdict(list)
    for f, t in edges:
        out[index[f]].append(index[t])
    n = len(index)
    rank = [1.0 / n] * n
    for _ in range(2000):
        new, dangling = [0.0] * n, 0.0
        for i in range(n):
            if out[i]:
                share = rank[i] / len(out[i])
                for j in out[i]:
                    new[j] += share
            else:
                dangling += rank[i]
        new = [0.15 / n + 0.85 * (x + dangling / n) for x in new]
        done = max(abs(a - b) / a for a, b in zip(new, rank)) < 1e-14
        rank = new
        if done:
            break
    got = {r.address: r.rank for r in jobs.address_pagerank(spark, ODD).collect()}
    assert set(got) == nodes
    assert max(abs(got[k] - rank[index[k]]) / rank[index[k]] for k in nodes) < 1e-4


def test_graph_jobs_with_hubs_split_out_are_unchanged(spark, monkeypatch):
    from chainscope.operators import graph
    base = {r.address: r.rank for r in jobs.address_pagerank(spark, ODD).collect()}
    trace = sorted(map(tuple, jobs.scam_fund_trace(spark, ODD).collect()))
    monkeypatch.setattr(graph, "HUB_SHARE", 1.0)  # no source is a hub
    split = {r.address: r.rank for r in jobs.address_pagerank(spark, ODD).collect()}
    assert set(split) == set(base)
    assert max(abs(split[k] - base[k]) / base[k] for k in base) < 1e-9
    assert sorted(map(tuple, jobs.scam_fund_trace(spark, ODD).collect())) == trace


def _stored_types(monkeypatch, spark):
    """The column types of each table that is stored from now on."""
    types, writer = [], type(spark.range(0).write)
    save = writer.saveAsTable
    monkeypatch.setattr(writer, "saveAsTable", lambda self, *args, **options: types.append({t for _, t in self._df.dtypes}) or save(self, *args, **options))
    return types


def test_rounds_of_pagerank_move_no_address_texts(spark, monkeypatch):
    types = _stored_types(monkeypatch, spark)
    ranks = network.address_pagerank(_txs(spark, [("a", "b", "1"), ("b", "a", "1")])).collect()
    assert {r.address: round(r.rank, 9) for r in ranks} == {"a": 0.5, "b": 0.5}
    assert types and not any("string" in found for found in types)


def test_rounds_of_core_numbers_move_no_address_texts(spark, monkeypatch):
    types = _stored_types(monkeypatch, spark)
    cores = network.address_core_numbers(_txs(spark, [("a", "b", "1"), ("b", "a", "1")])).collect()
    assert {tuple(r) for r in cores} == {("a", 1, 1), ("b", 1, 1)}
    assert types and not any("string" in found for found in types)


def _reachable(edges, start):
    """Nodes that one or more edges lead to."""
    found, waiting = set(), [start]
    while waiting:
        node = waiting.pop()
        for src, dst in edges:
            if src == node and dst not in found:
                found.add(dst)
                waiting.append(dst)
    return found


def test_strongly_connected_components_equal_mutual_reachability(spark):
    # A chain into a cycle, a cycle of cycles, a loop, and random edges between 25 other nodes.
    random.seed(6)
    edges = [(1, 2), (2, 3), (3, 4), (4, 2), (4, 5), (5, 6), (7, 7), (10, 11), (11, 12), (12, 10), (12, 13), (13, 11)]
    edges += [(random.randint(20, 44), random.randint(20, 44)) for _ in range(45)]
    leads = {node: _reachable(edges, node) for edge in edges for node in edge}
    rings = {node: min(other for other in leads[node] if node in leads[other]) for node in leads
             if any(other != node and node in leads[other] for other in leads[node])}
    table = spark.createDataFrame(edges + edges[:5], "src int, dst int")
    assert {r.node: r.component for r in graph.strongly_connected_components(table).collect()} == rings
    assert graph.strongly_connected_components(table.where("src = 1")).count() == 0


def test_rings_of_each_month(spark):
    # Made-up transfers: a circle within January 2018, one that only closes in February, and two to the sender itself.
    january, february = 1514764800, 1517443200
    rows = [("b", "c", "5", january), ("c", "a", "7", january + 5), ("a", "b", "+2", january), ("a", "b", "1", january), ("a", "x", "9", january),
            ("d", "e", "1", january), ("e", "d", "1", february), ("e", "e", "3", february), ("a", "a", "4", january),
            ("f", "g", "1", january), ("g", "f", "0", january), ("f", "", "1", january), ("", "f", "1", january)]
    txs = spark.createDataFrame([tx_row(to, value, 21000, 1, ts, from_address=sender, hash=f"0x{i}") for i, (sender, to, value, ts) in enumerate(rows)],
                                schemas.TRANSACTIONS)
    got = {(r.month, r.address): (r.ring, int(r.sent_wei), int(r.received_wei))
           for r in network.wash_trading_rings(txs, spark.createDataFrame([], schemas.BLOCKS)).collect()}
    assert got == {("01/2018", "a"): ("a", 7, 11), ("01/2018", "b"): ("a", 5, 3), ("01/2018", "c"): ("a", 7, 5), ("02/2018", "e"): ("e", 3, 3)}


def test_core_numbers_equal_repeated_peeling(spark):
    random.seed(8)
    rows = [(f"n{random.randint(0, 30)}", f"n{int(random.triangular(0, 60, 0))}", "1") for _ in range(260)]
    rows += [("lonely", "lonely", "1"), ("lonely", None, "1"), ("lonely", "", "1"), *rows[:20]]
    near = defaultdict(set)
    for a, b, _ in rows:
        near[a].update({b} - {a, None, ""})
        if b:
            near[b].update({a} - {b})
    core, left, k = {}, {node: set(others) for node, others in near.items()}, 0
    while left:
        if weak := [node for node, others in left.items() if len(others) <= k]:
            for node in weak:
                core[node] = k
                for other in left.pop(node):
                    left.get(other, set()).discard(node)
        else:
            k += 1
    got = {r.address: (r.neighbours, r.core) for r in network.address_core_numbers(_txs(spark, rows)).collect()}
    assert got == {node: (len(others), core[node]) for node, others in near.items()}
