"""Connected components against union-find."""

from __future__ import annotations

import random

import pytest

from ownerpulse.llm.components import components


def _union_find(pairs):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        if a != b:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


_RANDOM = random.Random(5)
GRAPHS = {
    "none": [],
    "itself": [(1, 1)],
    "chain": [(i * 37 % 101, (i + 1) * 37 % 101) for i in range(100)],
    "star and repeats": [(i, 3) for i in range(50)] * 2,
    "random": [(_RANDOM.randrange(400), _RANDOM.randrange(400)) for _ in range(230)],
}


@pytest.mark.parametrize("name", list(GRAPHS))
def test_components_match_union_find(spark, name):
    rows = components(spark.createDataFrame(GRAPHS[name], "a bigint, b bigint")).collect()
    expected = _union_find(GRAPHS[name])
    assert len(rows) == len(expected) and dict(map(tuple, rows)) == expected
