import hashlib
import random

import pytest

from ownerpulse.llm import prefix_trie, running


def _trie(conversations):
    """Every node by listing all prefixes of all conversations: {id: [(role, text), ...]}."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members)]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((
            min(convs),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(convs),
            sum(len(n) == len(node) + 1 for n in below),
            len(leaves),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def _conversations():
    """Made-up chats: random walks through a few phrases, so that many start alike; some are long or end inside others."""
    pick = random.Random(8)
    chats = {}
    for conv in range(60):
        if conv % 3 and conv > 3:
            start = chats[pick.choice(list(chats))]
            start = start[: pick.randrange(len(start) + 1)]
        else:
            start = []
        chats[conv * 37] = start + [(pick.choice(["user", ""]), pick.choice(["é", "no", "yes!", ""])) for _ in range(pick.choice([0, 1, 3, 9, 30]))]
    chats[5] = chats[37 * 4] + [("user", "x")] * 70
    return chats


@pytest.mark.parametrize("bits", [12, 1])
def test_equals_listing_all_prefixes(spark, monkeypatch, bits):
    monkeypatch.setattr(running, "_BITS", bits)
    monkeypatch.setattr(prefix_trie, "_IDS_BITS", 2 * bits)  # so that ids are joined in several pieces
    chats = _conversations()
    rows = [(c, i, role or None, text or None, "x") for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    assert sorted(map(tuple, prefix_trie.prefix_trie(turns, ids=ids).collect()), key=str) == _trie(chats)


def test_repeated_turns_and_missing_ids(spark):
    rows = [(1, None, "u", "a"), (1, 0, "u", "b"), (1, 0, "u", "b"), (None, 3, "u", "a"), (None, 4, "u", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = sorted((r.depth, r.conv_id, r.parent_conv_id, r.n_convs, r.n_leaves, r.saved_bytes) for r in prefix_trie.prefix_trie(turns).collect())
    assert found == [(0, None, None, 2, 1, 2), (1, None, None, 2, 1, 2), (2, None, None, 2, 1, 1), (3, 1, None, 1, 1, 0)]
    assert prefix_trie.prefix_trie(turns.where("turn > 9")).count() == 0
