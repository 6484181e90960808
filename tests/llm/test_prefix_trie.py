"""The prefix trie against a plain Python version."""

import hashlib
import random
from collections import defaultdict

import pytest

from campusdw.llm.prefix_trie import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations):
    """Rows of the trie of {conversation: [(role, text), ...]}, by visiting every prefix of every one."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(int)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].split()) if node else 0
    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node],
                   leaves[node], saved[node],
                   hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
                  for node, convs in members.items())


@pytest.mark.parametrize("height", [2, 3, 32])
def test_trie_equals_visiting_every_prefix(spark, height):
    rng = random.Random(5)
    # Invented chats: few different turns, so that many conversations start alike; some are long, some are copies.
    chats = {conv: [(rng.choice(["user", ""]), rng.choice(["", "yes", "no  thanks", "tell me more"]))
                    for _ in range(rng.choice([0, 1, 2, 3, 5]))] for conv in range(60)}
    chats |= {conv: [("user", "hi there")] * 17 for conv in (100, 9, 101)} | {102: [("user", "hi there")] * 11}
    rows = [(conv, turn or None, role or None, text or None, 1, "x", 3)
            for conv, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "belongs to no conversation", 1, "x", 3))
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, k1 int, ends string, depth int")
    ids = spark.createDataFrame([(conv,) for conv in chats], "conv_id long")
    found = prefix_trie(turns, ids, height)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == plain_trie(chats)


def test_turns_of_equal_number_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 1, "a", "x y"), (1, 1, "b", "z"), (2, 1, "b", "z"), (2, 1, "a", "x y")],
                                  "conv_id long, turn int, role string, text string")
    assert {(r.depth, r.n_convs) for r in prefix_trie(turns).collect()} == {(0, 2), (1, 2), (2, 2)}
    assert prefix_trie(turns.limit(0)).count() == 0
