import numpy as np

from ownerpulse.llm import neighbours


def _brute(vectors, query, k):
    scores = {i: sum(float(a) * float(b) for a, b in zip(np.float32(v), np.float32(vectors[query]))) for i, v in vectors.items() if i != query}
    return sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:k]


def _table(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in v] if v is not None else None) for i, v in rows], "vec_id long, embedding array<float>")


def test_recall_against_brute_force_over_several_shards(spark):
    rng = np.random.default_rng(3)
    vectors = {i: v * rng.uniform(0.5, 2) for i, v in enumerate(rng.normal(size=(3000, 16)).astype(np.float32))}
    table = _table(spark, vectors.items())
    found = neighbours.search(neighbours.build_index(table, rows_per_shard=1200), table.where("vec_id < 60"), k=10).collect()
    lists = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        lists.setdefault(r.query_id, []).append(r.vec_id)
    assert np.mean([len(set(lists[q]) & set(_brute(vectors, q, 10))) / 10 for q in range(60)]) > 0.95


def test_ties_copies_and_unusable_vectors(spark):
    copies = [(i, [1, 0]) for i in range(10, 40)]
    odd = [(1, None), (2, [0, 0]), (3, [float("nan"), 1]), (4, [float("inf"), 1]), (5, []), (6, [3, 0]), (7, [1, 2, 3])]
    table = _table(spark, copies + odd)
    found = neighbours.search(neighbours.build_index(table), table, k=5).collect()
    of = lambda q: [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q]
    assert of(12) == [6, 10, 11, 13, 14]
    assert of(6) == [10, 11, 12, 13, 14]
    assert {r.query_id for r in found} == {6, *range(10, 40)}  # the only vector of dimension 3 has no candidates


def test_empty_table(spark):
    table = _table(spark, [])
    assert neighbours.search(neighbours.build_index(table), table).count() == 0


def test_repeated_ids_are_found_once(spark):
    rows = [(i % 30, [float(i % 30), 1.0 + (i == 30)]) for i in range(75)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.search(neighbours.build_index(vectors), vectors.where("vec_id % 20 = 0")).collect()
    assert {r.query_id for r in found} == {0, 20}
    for query in (0, 20):
        near = [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query]
        assert len(near) == len(set(near)) == 20 and query not in near


def test_blocks_of_queries_are_not_broadcast(spark):
    """Every shard gets a copy of all queries; a broadcast would pass these copies through one process."""
    table = _table(spark, [(i, [i, 1]) for i in range(1, 60)])
    found = neighbours.search(neighbours.build_index(table, rows_per_shard=10), table, k=3)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
