"""The conversation trie against a brute-force one. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from rivulet.llm.conversation_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        inner = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        rows.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
            sum(n[:-1] == node for n in members if n), sum(n not in inner for n in below), saved,
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def conversations():
    """Openings shared at every length, copies, one inside another, a long one, empty turns and none."""
    rng = random.Random(3)
    found = {}
    for conv_id in range(0, 240, 2):
        base = found[rng.choice(list(found))] if found and rng.random() < 0.8 else []
        own = [(rng.choice(["user", "assistant", ""]), rng.choice(["", "yes", "é" * 3, "no " * 9])) for _ in range(rng.randint(0, 7))]
        found[conv_id] = base[: rng.randint(0, len(base))] + own
    found |= {c: found[10] for c in range(1001, 1040)}
    found[7] = found[12] + [("user", str(i)) for i in range(90)]
    found[5] = found[7][:50]
    return found


@pytest.mark.parametrize("block_turns", [1, 4, 64])
def test_matches_brute_force(spark, conversations, block_turns):
    rows = [(c, t, role or None, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "of no conversation", "x")]
    random.Random(1).shuffle(rows)
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, TURNS).repartition(3), everyone, block_turns)
    assert sorted(map(tuple, found.collect()), key=repr) == brute_force(conversations)


def test_order_of_null_and_equal_turns(spark):
    rows = [(1, 0, "user", "b", ""), (1, None, "user", "a", ""), (1, 0, "user", "b", ""), (2, 3, "user", "a", ""), (2, 4, "user", "b", "")]
    found = prefix_trie(spark.createDataFrame(rows, TURNS))
    expected = brute_force({1: [("user", t) for t in "abb"], 2: [("user", t) for t in "ab"]})
    assert sorted(map(tuple, found.collect()), key=repr) == expected


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
