"""Model fit against a NumPy Newton solution, learned-quality floors, and approximate metrics."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ownerpulse.functions import order_statistics
from ownerpulse.operators import evaluation, features, propensity
from ownerpulse.plans import modeling


def _newton_logistic(x: np.ndarray, y: np.ndarray, s: np.ndarray, iters: int = 50) -> np.ndarray:
    """Minimise 0.5 |w|^2 + sum s_i * logloss_i with an unpenalised intercept (last entry)."""
    xb = np.hstack([x, np.ones((x.shape[0], 1))])
    w = np.zeros(xb.shape[1])
    reg = np.ones(xb.shape[1])
    reg[-1] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-xb @ w))
        grad = xb.T @ (s * (p - y)) + reg * w
        hess = (xb * (s * p * (1 - p))[:, None]).T @ xb + np.diag(reg)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return w


def test_scores_match_the_penalised_optimum(spark, sf01):
    table = modeling.standardize_features(spark, sf01).toPandas().pivot(index="owner_id", columns="feature", values="value").sort_index()
    split = modeling.stratified_split(spark, sf01).toPandas().set_index("owner_id").sort_index()
    z = table.to_numpy()
    y = split[features.LABEL].to_numpy().astype(float)
    train = split["is_test"].to_numpy() == 0
    n = train.sum()
    n1 = y[train].sum()
    s = np.where(y[train] == 1, n / (2 * n1), n / (2 * (n - n1)))
    w = _newton_logistic(z[train], y[train], s)
    expected = 1.0 / (1.0 + np.exp(-(np.hstack([z, np.ones((len(z), 1))]) @ w)))
    got = modeling.propensity_scores(spark, sf01).orderBy("owner_id").toPandas()
    assert list(got["owner_id"]) == list(table.index) and list(got["is_test"]) == list(split["is_test"])
    assert np.max(np.abs(got[propensity.SCORE].to_numpy() - expected)) < 1e-4


def test_encoding_and_scoring_join_nothing(spark, sf01, scratch_dir):
    """Split, encoded and scored rows are narrow expressions over the modelling table."""
    modeling.model_features(spark, sf01).write.parquet(f"{scratch_dir}/features")
    stored = spark.read.parquet(f"{scratch_dir}/features")
    split = features.with_split(stored)
    for result in (features.standardize_features(split), propensity.propensity_scores(split), propensity.routed(stored)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan and "Exchange" not in plan


def test_train_metrics_meet_floors(spark, sf01):
    row = modeling.train_propensity_model(spark, sf01).collect()[0]
    assert row.model_name == propensity.MODEL_NAME
    assert row.train_rows + row.test_rows == row.rows
    assert row.roc_auc > 0.55
    assert row.top_decile_conversion_rate > row.overall_test_conversion_rate
    assert row.feature_count > len(features.NUMERIC)


def test_audience_is_ordered_and_routed(spark, sf01):
    rows = modeling.export_audience(spark, sf01).collect()
    assert len(rows) == 500
    scores = [r.predicted_conversion_score for r in rows]
    assert scores == sorted(scores, reverse=True)
    assert all(0.0 <= x <= 1.0 for x in scores)
    for r in rows:
        assert r.recommended_channel in {"dealer_lead", "app_card", "call_center", "push"}
        if r.recommended_product_id == "K105":
            assert r.recommended_channel in {"dealer_lead", "app_card"}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_approx_auc_close_to_exact(spark, request, folder):
    mf = modeling.model_features(spark, request.getfixturevalue(folder))
    exact = evaluation.roc_auc(mf, "product_affinity_score", features.LABEL, "owner_id").collect()[0]
    approx = evaluation.approx_roc_auc(mf, "product_affinity_score", features.LABEL).collect()[0]
    assert (approx.positives, approx.negatives) == (exact.positives, exact.negatives)
    assert abs(approx.roc_auc_approx - exact.roc_auc) < 0.002


def test_approx_medians_within_rank_tolerance(spark, sf01):
    mf = modeling.model_features(spark, sf01)
    approx = {r.feature: r for r in modeling.approx_feature_medians(spark, sf01).collect()}
    pdf = mf.toPandas()
    for c in features.NUMERIC:
        vals = np.sort(pdf[c].dropna().to_numpy(dtype=float))
        n = len(vals)
        r = approx[c]
        assert r.non_null == n
        target = math.ceil(0.5 * n)
        lo = np.searchsorted(vals, r.median_approx, side="left") + 1
        hi = np.searchsorted(vals, r.median_approx, side="right")
        assert lo - 0.01 * n <= target + 0.5 and hi + 0.01 * n >= target - 0.5


@pytest.mark.parametrize("exact_below", [10_000, 100])
def test_values_at_ranks_equal_sorting(spark, monkeypatch, exact_below):
    monkeypatch.setattr(order_statistics, "_ACCURACY", exact_below)  # small, so that ranks are looked for in brackets
    rng = np.random.default_rng(2)
    columns = {"ties": rng.integers(0, 4, 5000), "spread": rng.normal(size=5000), "few": np.array([3.0, 1.0]), "one": np.array([7.0])}
    cells = spark.createDataFrame([(c, float(x)) for c, v in columns.items() for x in v] + [("ties", None)], "name string, value double")
    tenths = F.transform(F.sequence(F.lit(1), F.lit(9)), lambda k: F.floor((k * F.col("n") + 9) / 10))
    found = {(r.name, r.rank): (r.n, r.value, r.before) for r in order_statistics.at_ranks(cells, [k / 10 for k in range(1, 10)], tenths).collect()}
    for name, values in columns.items():
        ordered, n = np.sort(values), len(values)
        for rank in {(k * n + 9) // 10 for k in range(1, 10)}:
            value = float(ordered[rank - 1])
            assert found.pop((name, rank)) == (n, value, int((ordered < value).sum()))
    assert not found


def test_split_breaks_ties_of_the_hash_by_owner(spark, monkeypatch):
    monkeypatch.setattr(features, "stable_unit", lambda salt, key: (F.col(key) % 3).cast("double"))
    rows = spark.createDataFrame([(i, int(i > 40)) for i in range(60)], f"owner_id long, {features.LABEL} int")
    found = {r.owner_id for r in features.stratified_split(rows).where("is_test = 1").collect()}
    want = {o for label in (range(41), range(41, 60)) for o in sorted(label, key=lambda o: (o % 3, o))[: (3 * len(label) + 5) // 10]}
    assert found == want


def test_exact_median_even_count(spark):
    df = spark.createDataFrame(
        [(i, float(v)) for i, v in enumerate([1, 2, 3, 10])] + [(9, None)], "owner_id long, x double"
    )
    m = features.exact_medians(df, ["x"]).collect()[0]
    assert (m.non_null, m.median) == (4, 2.5)


def test_training_rows_lie_in_few_partitions(spark):
    """Each partition answers to the driver on every pass of a fit, so their number follows cores and bytes, not the table's files."""
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 1000, 1, 10 * cores)
    assert propensity.in_few_parts(rows, 1000, 50).rdd.getNumPartitions() == cores
    assert propensity.in_few_parts(rows, cores * 2**21, 32).rdd.getNumPartitions() == 2 * cores


def test_owner_rows_are_never_broadcast(spark, sf01):
    """A few megabytes of well-compressed files can hold millions of owners."""
    table = modeling.model_features(spark, sf01)
    assert "Broadcast" not in table._jdf.queryExecution().sparkPlan().toString()


def test_kept_model_table_has_few_partitions(spark, sf01):
    """Every pass over the table visits each partition, so shuffle partitions aren't kept one by one."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        parts = modeling.with_features(spark, sf01, lambda table: table.rdd.getNumPartitions())
        assert parts == spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
