"""The prefix trie of conversations against one built in memory. All conversations are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from gridledger.llm import prefix_trie


def trie_by_brute_force(conversations):
    members, children, rows = defaultdict(list), defaultdict(list), {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        rows[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                      sum(rows[c][5] for c in children[node]) or 1, saved + sum(rows[c][6] for c in children[node]), hashlib.sha256(ends.encode()).hexdigest())
    return sorted(rows.values(), key=str)


# Low limits cut the trie into many components.
@pytest.mark.parametrize("members,turns_root", [(10_000, None), (3, 1)])
def test_trie_equals_brute_force(spark, monkeypatch, members, turns_root):
    rng = random.Random(1)
    conversations = {c: [("user", rng.choice("abc") * rng.randrange(1, 3)) for _ in range(rng.randrange(7))] for c in range(300)}
    conversations[900] = [("user", f"x{i % 7}") for i in range(3000)]
    conversations |= {901: conversations[900][:2000], 902: [*conversations[900], ("assistant", "")]}
    rows = [(c, i or None, role, text or None, 0) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "a", 0)], "conv_id long, turn int, role string, text string, depth int")
    if turns_root:
        monkeypatch.setattr(prefix_trie.math, "isqrt", lambda n: turns_root)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes = prefix_trie.prefix_nodes(turns, ids, members=members)
    assert sorted(map(tuple, nodes.collect()), key=str) == trie_by_brute_force(conversations)


def test_no_conversations(spark):
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_subtree_totals_of_random_forests():
    rng = random.Random(5)
    for size in (1, 2, 50, 400):
        parents = [rng.randrange(-1, i) if i else -1 for i in range(size)]
        values = [rng.randrange(9) for _ in range(size)]
        expected = list(values)
        for node in range(size - 1, 0, -1):
            if parents[node] >= 0:
                expected[parents[node]] += expected[node]
        assert prefix_trie.subtree_totals(parents, values) == [expected]
