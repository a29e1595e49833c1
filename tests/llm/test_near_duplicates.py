import random

import numpy as np
import pytest

from ownerpulse.llm import near_duplicates as nd
from ownerpulse.llm.components import components


def _classes(texts, width, percent):
    """Components by comparing every pair."""

    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets = {d: shingles(t) for d, t in texts.items()}
    label = {d: d for d in texts}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {d: low if x == high else x for d, x in label.items()}
    return {d: (len(sets[d]), label[d]) for d in texts}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_equals_comparing_every_pair(spark, monkeypatch, width, percent):
    pick = random.Random(width)
    texts = {}
    for group in range(12):
        text = [f"w{pick.randrange(3000)}" for _ in range(pick.choice([4, 12, 30, 100, 250]))]
        for _ in range(pick.choice([2, 5, 40])):
            copy = list(text)
            for _ in range(pick.randrange(1 + len(text) // 20)):
                copy[pick.randrange(len(copy))] = f"x{pick.randrange(10**6)}"
            texts[len(texts)] = " ".join(copy)
    texts |= {900: None, 901: "", 902: " \t", 903: "One", 904: "one", 905: "ONE two", 906: "one two"}
    monkeypatch.setattr(nd, "_CHUNK_SETS", 16)  # so that clusters are dealt out in chunks
    monkeypatch.setattr(nd, "_CHUNK_SKETCHES", 16)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, n_shingles string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicates(docs, width=width, percent=percent).collect()}
    assert found == _classes(texts, width, percent)


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(1)
    for n in (9, 10, 19, 20, 57, 300, 2000):
        for percent in (80, 90, 95):
            base = np.unique(rng.integers(0, 2**64, n, np.uint64))
            for _ in range(20):
                removed = rng.integers(0, n * (100 - percent) // 100 + 1)
                added = rng.integers(0, (100 * (n - removed)) // percent - n + 1) if 100 * (n - removed) // percent >= n else 0
                other = np.unique(np.concatenate([rng.permutation(base)[removed:], rng.integers(0, 2**64, added, np.uint64)]))
                if len(other) != n or removed:
                    if nd.similar(base, other, percent):
                        assert set(nd.signatures(base, percent)) & set(nd.signatures(other, percent))


def test_sketches_are_never_further_apart_than_their_sets():
    rng = np.random.default_rng(2)
    for n, m in ((1, 3), (60, 70), (300, 360), (9000, 20000)):
        a = np.unique(rng.integers(0, 2**64, n, np.uint64))
        b = np.unique(np.concatenate([a[n // 5 :], rng.integers(0, 2**64, m, np.uint64)]))
        x, y = nd.same_length([nd.sketch(a), nd.sketch(b)])
        assert np.bitwise_count(x ^ y).sum() <= len(np.setxor1d(a, b))


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(7, "a b c d e f", 1), (7, "a b c d e f", 1), (3, "A b c d e f", 1)], "doc_id long, text string, x int")
    assert sorted(map(tuple, nd.near_duplicates(docs).collect())) == [(3, 2, 3), (7, 2, 3), (7, 2, 3)]
    assert nd.near_duplicates(docs.where("x = 0")).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(70, 71), (71, 72), (72, 70), (80, 80), (39, 2), (39, 2)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 100 for i in range(100, 161)} | {i: 2 for i in (2, *range(5, 40))} | {70: 70, 71: 70, 72: 70}
    assert found == want
