"""The prefix trie against a plain dictionary of sequences; conversations are made up or taken from the tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from conftest import data_dir
from intentional.llm import prefix_trie
from intentional.llm.prefix_trie import conversation_trie
from intentional.llm.slots import Slots

SCHEMA = "conv_id long, turn long, role string, text string, depth int, node_a long, shard string, words string"


def plain_trie(talks):
    """The nodes of {conv_id: [(role, text), ...]} by definition."""
    members = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        tokens = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * tokens
    found = []
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(talks[c]) == len(node))
        found.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node],
                      saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def talks_of(rows):
    """Turns by conversation, in order: null turn numbers first."""
    talks = {}
    for c, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        talks.setdefault(c, []).append((role or "", text or ""))
    return talks


def trie_rows(spark, rows, conversations=None):
    turns = spark.createDataFrame([(*r, 1, 2, "x", "y") for r in rows], SCHEMA)
    silent = None if conversations is None else spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = conversation_trie(turns, silent)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return sorted(map(tuple, got.collect()), key=str)


def test_slots_are_minimal_and_verified():
    rng = np.random.default_rng(5)
    keys = np.unique(rng.integers(0, 2**63, (50_000, 2), dtype=np.uint64), axis=0)
    slots = Slots(keys)
    assert sorted(slots.find(keys)) == list(range(len(keys)))
    assert (slots.find(keys + np.uint64(1)) == -1).all()
    assert Slots(keys[:0]).find(keys[:3]).tolist() == [-1, -1, -1]


@pytest.mark.parametrize("shards", [1, 8, 40])
def test_trie_of_odd_conversations(spark, monkeypatch, shards):
    monkeypatch.setattr(prefix_trie, "LEAST_SHARDS", shards)
    rows = []
    for c in range(60):  # a third of all conversations are equal
        rows += [(c, t, "user" if t % 2 else "bot", f"say {t if c % 3 else 0} again\tnow") for t in range(1, 2 + (c % 3) * (c % 5))]
    rows += [(70, None, "user", "first"), (70, 1, None, None), (71, None, "user", "first"), (71, 1, "", ""), (72, 1, "", "a  b\n"),
             (73, 1, "ab", "c"), (74, 1, "a", "bc"), (75, 1, "user", "long " * 200_000), (75, 2, "user", "long " * 200_000)]
    rows += [(-5, t, "user", f"turn {t}") for t in range(90)] + [(-4, t, "user", f"turn {t}") for t in range(89)]
    want = plain_trie(talks_of(rows) | {99: [], 98: []})
    assert trie_rows(spark, rows + [(None, 1, "user", "lost")], [98, 99, 99, 70, None]) == want


def test_trie_without_turns(spark):
    assert trie_rows(spark, []) == []
    assert trie_rows(spark, [], [7, 3]) == plain_trie({3: [], 7: []})


def test_trie_of_the_conversations_table(spark):
    table = spark.read.parquet(f"{data_dir('sf0.01')}/conversations.parquet")
    rows = [tuple(r) for r in table.select("conv_id", "turn", "role", "text").collect()]
    assert trie_rows(spark, rows) == plain_trie(talks_of(rows))
