import random

import numpy as np
import pytest
import xxhash

from ownerpulse.llm import simhash


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints):
    label = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 4 and label[a] != label[b]:
                old, new = label[a], label[b]
                label = {p: new if x == old else x for p, x in label.items()}
    return label


@pytest.fixture(params=[4096, 8])
def shard(request, monkeypatch):
    monkeypatch.setattr(simhash, "_SHARD", request.param)  # small ones, so that groups are dealt out in shards
    monkeypatch.setattr(simhash, "_LEAF", request.param // 2)


def test_equals_comparing_every_pair(spark, shard):
    pick = random.Random(3)
    texts = [None, "", " \n", "One", "one", "a b c d", "A b  c d", "a b c d e", "é É ü"]
    for _ in range(25):
        text = [f"w{pick.randrange(900)}" for _ in range(pick.choice([3, 30, 200, 600]))]
        for _ in range(pick.choice([1, 3, 25])):
            copy = list(text)
            for _ in range(pick.randrange(3)):
                copy[pick.randrange(len(copy))] = "other"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_fingerprints(docs).collect()}
    prints = [_fingerprint(t) for t in texts]
    label = _components(set(prints))
    first = {}
    for i, p in enumerate(prints):
        first.setdefault(label[p], i)
    assert found == {i: (f"{p:016x}", first[label[p]]) for i, p in enumerate(prints)}
    assert len(set(first.values())) < len(set(prints))


def test_tree_finds_all_near_pairs(monkeypatch):
    monkeypatch.setattr(simhash, "_LEAF", 8)
    rng = np.random.default_rng(4)
    for bits in (8, 14, 64):
        points = np.unique(rng.integers(0, 2**bits, 300, np.uint64))
        points = np.unique(np.concatenate([points, points[:60] ^ np.uint64(5), points[:60] ^ np.uint64(1 << bits - 1)]))
        everyone = np.arange(len(points))
        want = {(a, b) for a in everyone for b in everyone[a + 1 :] if (int(points[a]) ^ int(points[b])).bit_count() <= 4}
        found = [tuple(sorted(p)) for part in simhash.near_pairs(points, everyone, everyone, 4) for p in part.T.tolist()]
        assert len(found) == len(set(found)) and set(found) == want
        halves = everyone[::2], everyone[1::2]
        across = {tuple(sorted(p)) for part in simhash.near_pairs(points, *halves, 4) for p in part.T.tolist()}
        assert across == {(a, b) for a, b in want if (a + b) % 2}


def test_near_fingerprints_agree_in_a_set_of_bits():
    pick = random.Random(6)
    sizes = {len(simhash._masks(4, rows)): rows for rows in (0, 10**6, 10**9, 10**11)}
    assert sorted(sizes) == [5, 15, 35]
    for rows in sizes.values():
        for _ in range(200):
            difference = sum(1 << b for b in pick.sample(range(64), 4))
            assert any(difference & mask % 2**64 == 0 for mask in simhash._masks(4, rows))


def test_long_text_is_counted_in_parts(monkeypatch):
    monkeypatch.setattr(simhash, "_AT_ONCE", 7)
    text = " ".join(f"W{i * i % 101}" for i in range(500))
    assert simhash.fingerprint(text.encode()) == _fingerprint(text)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(7, "a b c"), (7, "a b c"), (9, "a b c"), (None, "x y z")], "doc_id long, text string")
    found = [(r.doc_id, r.component_id) for r in simhash.near_fingerprints(docs).collect()]
    assert sorted(found, key=str) == [(7, 7), (7, 7), (9, 7), (None, None)]
    assert simhash.near_fingerprints(docs.where("doc_id = 0")).count() == 0
