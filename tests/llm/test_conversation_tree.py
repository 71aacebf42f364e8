"""The tree of shared conversation beginnings against brute force, on turns made up for the test."""

import collections
import hashlib
import random

import pytest

from ingestflow.llm.conversation_tree import conversation_tree
from ingestflow.llm.radix_tree import Direct, Few, Indexed, build_tree, top_down

SCHEMA = "conv_id long, turn int, role string, text string, depth string, path long"


def made_up_conversations():
    rng = random.Random(3)
    turns = [("user", "Hi there"), ("bot", "Hello\tyou two"), ("user", ""), (None, None), ("userH", "i there")]
    talks = {i: [rng.choice(turns[:rng.randint(1, 5)]) for _ in range(rng.randint(0, 5))] for i in range(60)}
    talks |= {100 + i: [turns[0], turns[1]] for i in range(25)}  # many alike
    talks |= {200: [turns[0]] * 300, 201: [turns[0]] * 299, 202: [("user", f"opening {i}") for i in range(3)]}
    talks |= {300 + i: [("user", f"branch {i}")] for i in range(70)}
    return talks


def expected(talks):
    members, children = collections.defaultdict(list), collections.Counter()
    for conv, turns in talks.items():
        turns = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv, len(turns)))
    children.update(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].split()) if node else 0
    return sorted((
        min(convs)[0], len(node), min(members[node[:-1]])[0] if node else -1, len(convs), children[node], leaves[node],
        saved[node], hashlib.sha256(",".join(str(c) for c, n in sorted(convs) if n == len(node)).encode()).hexdigest())
        for node, convs in members.items())


@pytest.mark.parametrize("tree_size", [1000, 7])
def test_every_shared_beginning(spark, tree_size):
    talks = made_up_conversations()
    rows = [(c, None if i == 0 else i, role, text, "clashing", 1) for c, turns in talks.items()
            for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id", "x", 1)], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = conversation_tree(turns, ids, tree_size=tree_size).collect()
    assert sorted(tuple(-1 if x is None else x for x in row) for row in got) == expected(talks)


def test_no_conversations(spark):
    assert conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_node_layouts_grow():
    keys = [bytes([i % 256, i // 256]) for i in range(300)] + [b"\x05", b""]
    root = build_tree(keys)
    assert isinstance(root.branches, Direct) and root.ends == [301]
    assert isinstance(build_tree(keys[:40]).branches, Indexed) and isinstance(build_tree(keys[:9]).branches, Few)
    assert sorted(row for node, _ in top_down(root) for row in node.ends) == list(range(302))
