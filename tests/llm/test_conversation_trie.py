"""The prefix trie against a brute-force one, over few and many tasks."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from loglens.llm.conversation_trie import merge_paths, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    nodes = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            nodes[tuple(conversations[c][:d])].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in nodes:
        children[node[:-1]] += bool(node)
    for node, members in nodes.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(members) - 1) * len(node[-1][1].split()) if node else 0
    ends = {n: ",".join(str(c) for c in m if len(conversations[c]) == len(n)) for n, m in nodes.items()}
    return sorted((m[0], len(n), nodes[n[:-1]][0] if n else -1, len(m), children[n], leaves[n], saved[n], hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in nodes.items())


def trie(spark, conversations, partitions):
    # Chat turns made up for this test.
    rows = [(c, k, role, text, "own") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in found)


@pytest.mark.parametrize("partitions", [1, 3, 30])
def test_trie_matches_brute_force(spark, partitions):
    rng = random.Random(partitions)
    conversations = {c: [(rng.choice(["user", "assistant"]), rng.choice(["a b", "c", ""])) for _ in range(rng.choice([0, 1, 2, 3, 6]))] for c in range(-3, 120)}
    conversations |= {c: [("user", "one two three")] * 3 for c in range(200, 300)}  # copies over several tasks
    conversations[500] = [("user", "one two three")] * 40
    assert trie(spark, conversations, partitions) == brute_force(conversations)


def test_odd_turns(spark):
    rows = [(1, None, None, None, None), (1, 5, "user", "x", ""), (1, 5, "user", "x", ""), (None, 1, "user", "y", ""), (2, 0, "", "", ""), (2, 0, "user", "x" * 300_000, "")]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    # A NULL turn comes first and equals an empty one; the repeated row is a turn of its own.
    assert sorted((r["depth"], r["conv_id"], r["n_convs"]) for r in found) == [(0, 1, 2), (1, 1, 2), (2, 1, 1), (2, 2, 1), (3, 1, 1)]
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_merges_create_branching_nodes():
    # ab, abc, abd, x: the root branches, and so does ab.
    runs = merge_paths([2, 3, 3, 1], [0, 2, 2, 0], [7, 5, 6, 4])
    assert [(first, last, high, low, children) for first, last, high, low, children, *_ in runs] == [(1, 1, 3, 3, 0), (2, 2, 3, 3, 0), (0, 2, 1, 2, 2), (3, 3, 1, 1, 0), (0, 3, 0, 0, 2)]
    assert runs[2][5:] == [5, 4] and runs[4][5:] == [4, -1]
