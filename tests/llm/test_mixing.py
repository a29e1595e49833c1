import pytest

from ownerpulse.llm import mixing


def _targets(sizes, weights, budget, most):
    """Share out by weight and share the excess again until no source is above its limit."""
    full, target = set(), {}
    while True:
        left = budget * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        rest = sum(w for s, w in weights.items() if s not in full)
        target = {s: most * sizes[s] if s in full else left * weights[s] / rest for s in sizes}
        above = {s for s in sizes if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, "w " * (i % 23 + 1), ["hot", "b", "c", None, "é"][0 if i % 3 else i % 5], "x") for i in range(4000)]
    rows += [(9001, None, "b", "x"), (9002, " \n", "only blanks", "x"), (9003, "one two three", "tiny", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def test_sources_come_near_their_targets(documents):
    rows = mixing.mix(documents).collect()
    sizes = {r.source: r.source_size for r in rows}
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    want = _targets({s: n for s, n in sizes.items() if n}, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order) if sizes[s]}, 1.5, 2)
    for s in sizes:
        own = [r for r in rows if r.source == s]
        assert own[0].target == pytest.approx(want.get(s, 0))
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    assert {r.doc_id: r.size for r in rows if r.doc_id > 9000} == {9001: 0, 9002: 0, 9003: 2}


def test_reruns_agree_and_larger_budgets_keep_what_smaller_ones_take(documents):
    of = lambda df, b: {r.doc_id: r.times for r in mixing.mix(df, budget=b).collect()}
    less, more = of(documents, 0.5), of(documents.repartition(7), 1.0)
    assert less == of(documents.repartition(3), 0.5)
    assert all(less[d] <= more[d] for d in less)


def test_empty_table(documents):
    assert mixing.mix(documents.where("doc_id < 0")).count() == 0
