"""The prefix trie against one built in plain Python, on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from bioflow.llm import conversation_trie
from bioflow.llm.conversation_trie import prefix_trie, turn_lists

SCHEMA = "turn long, key string, conv_id long, part string, role string, text string"


def trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children, below = defaultdict(list), defaultdict(list), {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    for prefix in sorted(members, key=len, reverse=True):
        under = [below[c] for c in children[prefix]]
        own = (len(members[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0
        below[prefix] = (sum(n for n, _ in under) or 1, own + sum(s for _, s in under))
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), *below[p], hashlib.sha256(
        ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p)).encode()).hexdigest())
        for p, m in members.items()}


def made_up_turns(seed: int) -> list[tuple]:
    """A third of the conversations are equal, others branch off at any depth, a few are long."""
    rng, rows = random.Random(seed), []
    for conv in range(240):
        said = [("user", "the same for many")] * 3 if conv % 3 == 0 else [
            (rng.choice(["user", "assistant"]), rng.choice(["yes", "é🙂", ""])) for _ in range(rng.choice([1, 2, 4, 40]))]
        rows += [(turn, "k", conv, "p", role, text) for turn, (role, text) in enumerate(said)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("cells", [1 << 18, 50])
def test_trie_equals_one_of_dictionaries(spark, monkeypatch, cells):
    monkeypatch.setattr(conversation_trie, "CELLS", cells)
    monkeypatch.setattr(conversation_trie, "PIECE", 7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # many ranges, although there are few rows
    try:
        rows = made_up_turns(cells)
        conversations = defaultdict(list)
        for _, _, conv, _, role, text in sorted(rows):
            conversations[conv].append((role, text))
        found = prefix_trie(turn_lists(spark.createDataFrame(rows, SCHEMA))).collect()
        assert len(found) == len({tuple(r) for r in found})
        assert {tuple(r) for r in found} == trie(conversations)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_odd_turns(spark):
    """Nulls are empty or first, repeated turns are ordered by what they say, rows without an id are left out."""
    rows = [(None, "", 1, "", None, None), (0, "", 1, "", "user", "b" * 100_000), (0, "", 1, "", "user", "a"),
            (0, "", 1, "", "user", "a"), (None, "", 2, "", "", ""), (5, "", None, "", "user", "nobody's")]
    said = {1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b" * 100_000)], 2: [("", "")]}
    assert {tuple(r) for r in prefix_trie(turn_lists(spark.createDataFrame(rows, SCHEMA))).collect()} == trie(said)


def test_conversations_without_turns(spark):
    lists = turn_lists(spark.createDataFrame([(0, "", 7, "", "user", "hi")], SCHEMA))
    empty = spark.createDataFrame([(3, []), (5, [])], lists.schema)
    assert {tuple(r) for r in prefix_trie(lists.union(empty)).collect()} == trie({3: [], 5: [], 7: [("user", "hi")]})
    assert {tuple(r) for r in prefix_trie(empty).collect()} == trie({3: [], 5: []})
    assert prefix_trie(lists.limit(0)).collect() == []
