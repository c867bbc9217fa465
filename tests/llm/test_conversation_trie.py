"""The prefix tree against a plain dictionary of prefixes.  All turns are made up for the test."""

import random
from collections import defaultdict

import pytest

from commentlens.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, size string"


def plain_nodes(paths):
    members = defaultdict(list)
    for conv, path in paths.items():
        for k in range(len(path) + 1):
            members[path[:k]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, convs in members.items():
        for k in range(len(path) + 1):
            leaves[path[:k]] += not children[path]
            saved[path[:k]] += (len(convs) - 1) * len(path[-1][1]) if path else 0
    return sorted((len(p), min(m), min(members[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p],
                   tuple(sorted(c for c in m if paths[c] == p))) for p, m in members.items())


@pytest.mark.parametrize("stretch", [1, 7, 1000])
def test_nodes_match_plain_prefixes(spark, stretch):
    r = random.Random(stretch)
    turn = lambda: (r.choice(["user", "assistant", None]), r.choice(["hi", "hello", "", None, "é" * 40]))
    same = [turn() for _ in range(6)]
    paths = {c: [turn() for _ in range(r.randint(0, 5))] for c in range(60)} | {c: same[:c % 7] for c in range(100, 160)}
    paths[200] = [turn() for _ in range(300)]
    rows = [(c, None if i == 0 else i, *t, "x", "y") for c, path in paths.items() for i, t in enumerate(path)]
    r.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in paths], "conv_id long")
    nodes, ends = conversation_trie.prefix_nodes(
        spark.createDataFrame(rows + [(None, 1, "user", "lost", "", "")], SCHEMA), ids, stretch)
    at = defaultdict(list)
    for row in ends.collect():
        at[bytes(row.node)].append(row.conv_id)
    got = sorted((n.depth, n.conv_id, -1 if n.parent_conv_id is None else n.parent_conv_id, n.n_convs, n.n_children,
                  n.n_leaves, n.saved, tuple(sorted(at[bytes(n.node)]))) for n in nodes.collect())
    assert got == plain_nodes({c: tuple((a or "", b or "") for a, b in path) for c, path in paths.items()})


def test_without_conversations_there_are_no_nodes(spark):
    nodes, ends = conversation_trie.prefix_nodes(spark.createDataFrame([], SCHEMA))
    assert nodes.collect() == [] and ends.collect() == []
