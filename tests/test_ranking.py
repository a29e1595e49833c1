"""Global positions by range partitioning, against a brute-force sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ownerpulse.functions.ranking import global_positions
from ownerpulse.operators import evaluation


def test_positions_match_sorting_with_ties_and_groups(spark):
    rng = random.Random(7)
    # One hot value holds a third of the rows, so range boundaries must split it by the key.
    rows = [(i, rng.choice(["a", "b"]), 5 if i % 3 == 0 else rng.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, g string, v long")
    got = {
        r.id: r.position
        for r in global_positions(df, [F.col("v").desc(), "id"], groups=["g"], partitions=7).collect()
    }
    for g in ("a", "b"):
        ordered = sorted((r for r in rows if r[1] == g), key=lambda r: (-r[2], r[0]))
        assert [got[r[0]] for r in ordered] == list(range(1, len(ordered) + 1))


def test_positions_of_empty_input(spark):
    df = spark.createDataFrame([], "id long, v double")
    assert global_positions(df, ["v", "id"]).count() == 0


def test_metrics_on_empty_and_one_class_input(spark):
    empty = spark.createDataFrame([], "owner_id long, s double, y int")
    auc = evaluation.roc_auc(empty, "s", "y", "owner_id").collect()[0]
    assert (auc.positives, auc.negatives, auc.roc_auc) == (0, 0, None)
    one_class = spark.createDataFrame([(1, 0.2, 0), (2, 0.4, 0)], "owner_id long, s double, y int")
    assert evaluation.roc_auc(one_class, "s", "y", "owner_id").collect()[0].roc_auc is None
    lift = evaluation.decile_lift(one_class, "s", "y", "owner_id").collect()[0]
    assert lift.overall_test_conversion_rate == 0.0 and lift.top_decile_lift == 0.0


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame(
        [(1, 0.5, 1), (2, 0.5, 0), (3, 0.9, 1), (4, 0.1, 0)], "owner_id long, s double, y int"
    )
    r = evaluation.roc_auc(df, "s", "y", "owner_id").collect()[0]
    # pairs: (0.5 vs 0.5) = 0.5, (0.5 vs 0.1) = 1, (0.9 vs 0.5) = 1, (0.9 vs 0.1) = 1 -> 3.5 / 4
    assert r.roc_auc == 0.875
