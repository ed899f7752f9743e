"""Conversation prefixes, periodic runs and license wordings, each against a plain search."""

from __future__ import annotations

import hashlib
import random

import pytest

from chainscope.llm import licenses, prefix_trie, runs


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_trie(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every beginning of the conversations, found one by one."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        leaves = [n for n in below if not any(len(other) > len(n) and other[:len(n)] == n for other in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = sorted(i for i in ids if len(talks[i]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                     sum(len(n) == len(node) + 1 for n in below), len(leaves), saved, digest(",".join(map(str, ends)))))
    return rows


def in_order(rows) -> list[tuple]:
    return sorted((tuple(row) for row in rows), key=lambda row: tuple((v is None, v) for v in row))


@pytest.mark.parametrize("tree_keys", [4, 50_000])
def test_prefixes_equal_a_plain_search(spark, tree_keys):
    # Made-up turns. Many conversations are equal, one is long, and one has no turns.
    random.seed(2)
    turn = lambda: (random.choice(["user", "assistant"]), random.choice(["a", "a b", "", "a b c d"]))
    talks = {i: [turn() for _ in range(random.randint(0, 5))] for i in range(150)}
    talks |= {i: [("user", "a b"), ("assistant", "c")] for i in range(150, 260)}
    talks |= {5000: [("user", "a")] * 60, 5001: []}
    rows = [(i, turns, "x") for i, turns in talks.items()]
    table = spark.createDataFrame(rows + rows[:3], "conv_id bigint, turns array<struct<role: string, text: string>>, key string")
    got = prefix_trie.build_prefix_trie(table.repartition(7), tree_keys=tree_keys)
    assert in_order(got.collect()) == in_order(plain_trie(talks))


def test_prefixes_of_nothing(spark):
    # Made-up turns: NULLs are empty, and a conversation without an id is left out.
    rows = [(1, [(None, None)]), (2, [("", "")]), (3, None), (None, [("user", "a")])]
    table = spark.createDataFrame(rows, "conv_id bigint, turns array<struct<role: string, text: string>>")
    got = prefix_trie.build_prefix_trie(table)
    assert in_order(got.collect()) == in_order(plain_trie({1: [("", "")], 2: [("", "")], 3: []}))
    assert prefix_trie.build_prefix_trie(table.limit(0)).count() == 0


def test_tree_nodes_keep_their_children_through_all_layouts():
    tree, found = prefix_trie.TreeNode(b"", 0), {}
    keys = [bytes([a, 7, b]) for a in (1, 9) for b in range(256)] + [b"", bytes([3, 7])]
    random.Random(4).shuffle(keys)
    for row, key in enumerate(keys):
        found[key] = tree.insert(key, row)
    assert tree.find(1).layout == 256 and all(tree.insert(key, -1) is node for key, node in found.items())


def plain_runs(words: list[str], least_length: int) -> list[tuple[int, int, int]]:
    """All runs, found by comparing the words with themselves at every distance."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least_length, 3 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def repeated(random: random.Random, letters: str, depth: int) -> list[str]:
    """Words that repeat passages which repeat passages themselves."""
    if not depth:
        return random.choices(letters, k=random.randint(0, 6))
    words: list[str] = []
    for _ in range(random.randint(1, 2)):
        words += repeated(random, letters, depth - 1) * random.choice([1, 1, 2, 3, 4, 7])
        words += random.choices(letters, k=random.randint(0, 3))
    return words[:300]


@pytest.mark.parametrize("least_length", [1, 24])
def test_runs_equal_a_plain_search(spark, least_length):
    source = random.Random(least_length)
    texts = [" ".join(repeated(source, "abcdefghij"[:source.choice([1, 2, 3, 10])], source.randint(0, 4))) for _ in range(300)]
    rows = [(i, text, "x") for i, text in enumerate([*texts, None, "", " \n", "one", "a\x0bb " * 20_000])]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    got = {r["doc_id"]: r for r in runs.find_periodic_runs(table, least_length=least_length).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows[:-1]:
        words = (text or "").split()
        want = plain_runs(words, least_length)
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert [tuple(run) for run in got[doc_id]["runs"]] == want
        assert got[doc_id]["collapsed"] == " ".join(word for i, word in enumerate(words) if i not in dropped)
    assert [tuple(run) for run in got[len(rows) - 1]["runs"]] == [(0, 40_000, 2)] and got[len(rows) - 1]["collapsed"] == "a b"


def test_the_run_repeated_most_often_comes_first(spark):
    # Two runs repeat their period eight times; the longer one repeats it only three times.
    text = " ".join(["a", "b", "c"] * 8 + ["x"] + ["d", "e", "f"] * 8 + ["y"] + list("ghijklmnopq") * 3)
    table = spark.createDataFrame([(1, text), (2, "a"), (3, None)], "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in runs.run_digests(runs.find_periodic_runs(table)).collect()}
    assert [got[1][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [3, 0, 24, 3, 8000]
    assert got[1]["runs_sha256"] == digest("0,24,3\n25,24,3\n50,33,11\n")
    assert [got[3][c] for c in ("n_runs", "start", "runs_sha256", "collapsed_sha256")] == [0, None, digest(""), digest("")]


NOTICE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen"


def test_license_wordings(spark):
    # Made-up wordings: a name of two words, and a notice of eighteen.
    wordings = [("short", "Blue License"), ("long", NOTICE)]
    words = NOTICE.split()
    changed = " ".join(words[:8] + ["added"] + words[8:12] + words[13:])
    rows = [(1, "The BLUE\tlicense; blue-license."), (2, f"x x {NOTICE.upper()} x"), (3, changed), (4, " ".join(words[:9])), (5, None),
            (6, ""), (7, "blue élicense"), (8, " ".join(reversed(words))), (8, "blue license"), (None, "blue license"), (9, "word " * 30_000 + "blue license")]
    table = spark.createDataFrame([(i, text, 5) for i, text in rows], "doc_id bigint, text string, n_words int")
    found = licenses.scan_licenses(table, wordings).collect()
    places = lambda row: [(p["start"], p["end"], p["label"]) for p in row["licenses"]]
    got = {r["doc_id"]: places(r) for r in found if r["doc_id"] not in (8, None)}
    assert got == {1: [(1, 3, "short"), (3, 5, "short")], 2: [(2, 20, "long")], 3: [(0, 18, "long")], 4: [], 5: [], 6: [], 7: [],
                   9: [(30_000, 30_002, "short")]}
    assert sorted(places(r) for r in found if r["doc_id"] in (8, None)) == [[], [(0, 2, "short")], [(0, 2, "short")]]
    assert {r["doc_id"]: r["n_words"] for r in found if r["doc_id"] in (1, 5, 6, 9)} == {1: 5, 5: 0, 6: 0, 9: 30_002}
    assert licenses.scan_licenses(table.limit(0), wordings).count() == 0
