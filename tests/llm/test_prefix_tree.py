"""The tree of conversation beginnings against brute force. All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hearth.llm import prefix_tree
from hearth.llm.prefix_tree import COLUMNS


def brute(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for start in members:
        if start:
            children[start[:-1]].append(start)
    leaves, saved, found = {}, {}, []
    for start in sorted(members, key=len, reverse=True):
        own, below = members[start], children[start]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", start[-1][1])) if start else 0
        leaves[start] = sum(leaves[c] for c in below) or 1
        saved[start] = sum(saved[c] for c in below) + (len(own) - 1) * words
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(start))
        found.append((min(own), len(start), min(members[start[:-1]]) if start else None, len(own),
                      len(below), leaves[start], saved[start],
                      hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def made_up(seed):
    """A third of the conversations are equal, many share a start, one is long."""
    rng = random.Random(seed)
    turns = [(role, body) for role in ("user", "assistant", "")
             for body in ("", "yes", "tell me more", "a b\tc\nd")]
    found = {c: rng.choices(turns, k=rng.randrange(7)) for c in range(0, 300, 3)}
    found |= {c: [("user", "hello there")] * (c % 4) for c in range(1, 300, 3)}
    found |= {c: [("user", "hi"), ("assistant", "good day")] for c in range(2, 300, 3)}
    return found | {1000: rng.choices(turns, k=200)}


@pytest.mark.parametrize("seed,panel", [(1, 16), (2, 3)])
def test_tree_matches_brute_force(spark, monkeypatch, seed, panel):
    monkeypatch.setattr(prefix_tree, "SHARD_TURNS", 90)
    monkeypatch.setattr(prefix_tree, "PANEL", panel)
    conversations = made_up(seed)
    rows = [(conv, None if turn == 0 else turn, role or None, body or None)
            for conv, turns in conversations.items() for turn, (role, body) in enumerate(turns)]
    random.Random(seed).shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost")],
                                  "conv_id long, turn int, role string, text string") \
        .withColumns({"depth": F.lit("old"), "words": F.lit(1)})
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_tree.prefix_tree(turns, ids)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect()), key=str) == brute(conversations)


def test_conversations_without_turns_and_none_at_all(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_tree.prefix_tree(none).count() == 0
    ids = spark.createDataFrame([(10,), (9,), (9,)], "conv_id long")
    assert [tuple(r) for r in prefix_tree.prefix_tree(none, ids).collect()] == brute({9: [], 10: []})


def test_repeated_rows_are_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a b")] * 2 + [(2, 0, "user", "a b")],
                                  "conv_id long, turn int, role string, text string")
    assert sorted(map(tuple, prefix_tree.prefix_tree(turns).collect()), key=str) == \
        brute({1: [("user", "a b")] * 2, 2: [("user", "a b")]})
