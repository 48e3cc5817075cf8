"""The prefix tree against a tree built turn by turn. Conversations are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from reelcast.llm import prefix_tree as module
from reelcast.llm.prefix_tree import prefix_tree

TURNS = "conv_id long, turn long, role string, text string"


def brute_force(turns, ids=()):
    """Nodes of the tree of ``{conversation: [(role, text), ...]}``, as the library returns them."""
    members = defaultdict(set)
    for conv in {*turns, *ids}:
        path = turns.get(conv, [])
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].add(conv)
    below = defaultdict(list)
    for node in members:
        if node:
            below[node[:-1]].append(node)

    def total(node, value):
        return value(node) + sum(total(child, value) for child in below[node])

    out = set()
    for node, convs in members.items():
        ends = sorted(c for c in convs if len(turns.get(c, [])) == len(node))
        saved = lambda n: (len(members[n]) - 1) * len("".join(" " if c in "\t\n\v\f\r" else c for c in n[-1][1]).replace("  ", " ").strip(" ").split(" ")) \
            if n and n[-1][1].strip(" \t\n\v\f\r") else 0
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(below[node]),
                 total(node, lambda n: not below[n]), total(node, saved), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def _found(frame):
    rows = [tuple(r) for r in frame.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("cells", [1 << 12, 1 << 26])  # with few cells, most unique prefixes look shared
def test_random_conversations(spark, monkeypatch, cells):
    monkeypatch.setattr(module, "MOST_CELLS", cells)
    rng = random.Random(3)
    texts = ["", "yes", "no  no", " a b\tc ", "long answer here", "é ü"]
    turns = {c: [(rng.choice(["user", "bot"]), rng.choice(texts)) for _ in range(rng.randrange(1, 7))] for c in range(900)}
    turns |= {c: [("user", "hello"), ("bot", "hi you"), ("user", "bye")] for c in range(5_000, 9_500, 3)}  # one very common conversation
    turns |= {c: [("user", f"only {c}")] * 40 for c in range(10_000, 10_020)}
    rows = [(c, k, *t) for c, path in turns.items() for k, t in enumerate(path)]
    silent = [950, 951, 0]
    frame = spark.createDataFrame(rows, TURNS).repartition(5)
    assert _found(prefix_tree(frame, spark.createDataFrame([(c,) for c in silent], "conv_id long"))) == brute_force(turns, silent)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 5, "", ""), (2, 7, "user", "a"), (None, 1, "user", "lost"), (3, 1, "u", "ser\na")]
    turns = {1: [("", ""), ("user", "a"), ("user", "a")], 2: [("", ""), ("user", "a")], 3: [("u", "ser\na")]}
    frame = spark.createDataFrame([(*r, "clash") for r in rows], TURNS + ", prefix string")
    assert _found(prefix_tree(frame)) == brute_force(turns)


def test_no_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert not prefix_tree(none).count()
    assert _found(prefix_tree(none, spark.createDataFrame([(7,), (4,)], "conv_id long"))) == brute_force({}, [4, 7])
