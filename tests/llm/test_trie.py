"""The tree of common beginnings against sets of prefixes."""

import hashlib
import random
from collections import defaultdict

import pytest

from vaultwerk.llm import trie


def brute(conversations):
    """conversations: {id: [(role, text), ...]}"""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)

    rows, sums = set(), {}
    for p in sorted(members, key=len, reverse=True):
        n = len(members[p])
        leaves = sum(sums[c][0] for c in children[p]) or 1
        saved = (n - 1) * len(p[-1][1].encode()) if p else 0
        sums[p] = leaves, saved + sum(sums[c][1] for c in children[p])
        ends = ",".join(str(c) for c in sorted(members[p]) if len(conversations[c]) == len(p))
        rows.add((min(members[p]), len(p), min(members[p[:-1]]) if p else None, n, len(children[p]), *sums[p],
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shallow, task_turns", [(8, 200_000), (0, 10_000), (2, 10)])
def test_tree_matches_prefixes(spark, monkeypatch, shallow, task_turns):
    """By levels alone, by subtrees alone, and by both."""
    monkeypatch.setattr(trie, "SHALLOW", shallow)
    monkeypatch.setattr(trie, "TASK_TURNS", task_turns)
    monkeypatch.setattr(trie, "JOINED_IDS", 4)
    draw = random.Random(3)
    # Made-up chat turns; few different ones, so that beginnings are shared.
    turns = [("user", "hi"), ("user", ""), ("", "user"), ("bot", "grüß dich"), ("use", "rhi")]
    talks = {i: [draw.choice(turns) for _ in range(draw.choice([1, 2, 3, 5]))] for i in range(-20, 80)}
    talks |= {i: talks[0] for i in range(100, 130)}
    talks[200] = talks[0] + turns * 3
    rows = [(c, at or None, r or None, t or None, 7) for c, said in talks.items() for at, (r, t) in enumerate(said)]
    draw.shuffle(rows)
    rows.append((None, 1, "user", "lost", 7))
    table = spark.createDataFrame(rows, "conv long, at int, role string, text string, path int")
    got = trie.prefix_tree(trie.describe_turns(table, "conv", "at", "role", "text")).collect()
    expected = brute(talks)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_turnless_conversations_and_empty_tables(spark):
    empty = spark.createDataFrame([], f"conv_id long, turns {trie.TURNS}")
    assert trie.prefix_tree(empty).collect() == []
    (root,) = trie.prefix_tree(spark.createDataFrame([(3, []), (2, [])], empty.schema)).collect()
    assert tuple(root) == (2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,3").hexdigest())
