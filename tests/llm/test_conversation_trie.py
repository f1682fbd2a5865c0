"""The prefix trie of conversations against a plain computation; all turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from wattweek.llm import conversation_trie
from wattweek.llm.radix_tree import LISTED, MAPPED, Node, insert

SCHEMA = "conv_id long, turn long, role string, text string, key string"


def plain_trie(conversations):
    """The nodes of {conv_id: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        ends[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = []
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(len(o) == len(p) + 1 and o[: len(p)] == p for o in members)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        listed = ",".join(map(str, sorted(ends[path])))
        rows.append(
            (min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids))
            + (sum(len(p) == len(path) + 1 for p in below), len(leaves), saved, hashlib.sha256(listed.encode()).hexdigest())
        )
    return sorted(rows, key=repr)


@pytest.mark.parametrize("turns_per_task", [3, 1 << 16])
def test_trie_equals_plain_one(spark, monkeypatch, turns_per_task):
    monkeypatch.setattr(conversation_trie, "TURNS_PER_TASK", turns_per_task)
    random.seed(3)
    words = ["yes", "no", "", "é😀", "a longer turn"]
    made = {i: [("user", random.choice(words)) for _ in range(random.randint(0, 5))] for i in range(120)}
    made |= {i: [("user", "hello"), ("assistant", "hi")] for i in range(200, 260)}  # many copies
    made[300] = [("user", str(k)) for k in range(150)]
    made[301] = made[300][:100] + [("assistant", "x")]
    rows = [(c, t, r if r != "user" or t % 2 else r, x or None, "k") for c, turns in made.items() for t, (r, x) in enumerate(turns)]
    random.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "k")], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in made] + [(None,), (300,)], "conv_id long")
    found = conversation_trie.conversation_trie(turns, ids)
    assert found.columns == conversation_trie.COLUMNS
    assert sorted(map(tuple, found.collect()), key=repr) == plain_trie(made)


def test_order_of_turns_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 2, "b", "z", ""), (1, None, None, "x", ""), (1, 2, "a", None, "")], SCHEMA)
    ids = turns.select("conv_id")
    assert sorted(map(tuple, conversation_trie.conversation_trie(turns, ids).collect()), key=repr) == plain_trie(
        {1: [("", "x"), ("a", ""), ("b", "z")]}
    )
    assert conversation_trie.conversation_trie(turns.limit(0), ids.limit(0)).count() == 0
    alone = conversation_trie.conversation_trie(turns.limit(0), ids).collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in alone] == [(1, 0, 1, 1)]


def test_node_layouts():
    """All keys are found again while a node grows through its three layouts."""
    root = Node(b"")
    for n in range(256):
        insert(root, bytes([n, 1, 2, 3]), n)
        assert [root.child(k).value for k in range(n + 1)] == list(range(n + 1))
        assert n == 255 or root.child(n + 1) is None
        assert len(root.children) == (256 if n >= MAPPED else n + 1) and (root.keys is None) == (n >= MAPPED > LISTED)
