"""Trie of conversations against sums over all prefixes."""

import random
from collections import defaultdict

import numpy as np
import pytest

from fleetspark.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth string, top int"


def turns(spark, convs):
    """Made-up chats with extra columns whose names clash with internal ones."""
    rows = [(c, k, role, text, "x", "x", 1) for c, said in convs.items() for k, (role, text) in enumerate(said)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("small", [20_000, 8])
def test_totals_of_deep_and_broad_tries(spark, monkeypatch, small):
    monkeypatch.setattr(prefix_trie, "SMALL", small)
    rng = random.Random(2)
    long = [("user", f"t{k}") for k in range(150)]
    convs = {1: long, 2: long[:70] + [("user", "other")] * 40, 3: long[:70], 4: long, 5: [(None, None)], 6: [("", "")], -9: [("user", "t0"), ("user", "é")]}
    convs |= {10 + k: [("user", "hello"), ("bot", rng.choice("ab")), ("user", str(k % 7))] for k in range(60)}
    convs |= {100 + k: [("user", str(k))] for k in range(60)}
    members = defaultdict(list)
    for c in sorted([*convs, 999]):
        said = tuple((r or "", t or "") for r, t in convs.get(c, []))
        for d in range(len(said) + 1):
            members[said[:d]].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            for counts, more in ((children, 1), (leaves, leaves[node]), (saved, saved[node])):
                counts[node[:-1]] += more
    nodes, ends = prefix_trie.build_trie(turns(spark, convs), spark.createDataFrame([(999,), (1,)], "conv_id long"))
    got = nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens").fillna(-1).collect()
    assert sorted(map(tuple, got)) == sorted(
        (m[0], len(n), members[n[:-1]][0] if n else -1, len(m), children[n], leaves[n], saved[n]) for n, m in members.items())
    where = {r["conv_id"]: r["node"] for r in ends.collect()}
    assert len(where) == len(convs) + 1 and where[1] == where[4] and where[5] == where[6] and where[999] == prefix_trie.ROOT


def test_no_conversation_has_no_node(spark):
    nodes, ends = prefix_trie.build_trie(turns(spark, {1: [("user", "a")]}).limit(0))
    assert nodes.count() == ends.count() == 0


def test_components_of_a_forest():
    rng = np.random.default_rng(4)
    parents = [-1, -1] + [int(rng.integers(max(0, k - 9), k)) for k in range(2, 400)]
    depths = [0, 0]
    for p in parents[2:]:
        depths.append(depths[p] + 1)
    own = rng.integers(0, 50, (400, 2))
    expected = own.copy()
    for v in sorted(range(400), key=lambda v: -depths[v]):
        if parents[v] >= 0:
            expected[parents[v]] += expected[v]
    assert (prefix_trie.finish_components(parents, np.array(depths), own) == expected).all()
