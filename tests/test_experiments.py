"""Experiment statistics on known vectors and degenerate inputs."""

from __future__ import annotations

import math

import pytest

from ownerpulse.operators import experiments

SUMMARY_SCHEMA = "variant string, assigned_users bigint, paid_order_30d_users bigint"


def _sig(spark, rows):
    df = spark.createDataFrame(rows, SUMMARY_SCHEMA)
    return experiments.experiment_significance(df).collect()[0]


def test_published_vector(spark):
    r = _sig(spark, [("control", 1297, 164), ("treatment", 1273, 267), ("holdout", 430, 9)])
    assert r.absolute_lift == pytest.approx(0.083295, abs=1e-6)
    assert r.relative_lift == pytest.approx(0.658743, abs=1e-6)
    assert r.ci_low == pytest.approx(0.054531, abs=1e-6)
    assert r.ci_high == pytest.approx(0.112059, abs=1e-6)
    pc, pt = 164 / 1297, 267 / 1273
    p = (164 + 267) / (1297 + 1273)
    z = (pt - pc) / math.sqrt(p * (1 - p) * (1 / 1297 + 1 / 1273))
    assert z == pytest.approx(5.651013, abs=1e-6)
    assert r.p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), abs=1e-12)
    assert r.p_value == pytest.approx(1.595e-8, rel=1e-3)


def test_no_conversions_gives_zero_lift_and_p_one(spark):
    r = _sig(spark, [("control", 100, 0), ("treatment", 100, 0)])
    assert r.relative_lift == 0.0 and r.absolute_lift == 0.0
    assert r.p_value == 1.0


def test_missing_arm_gives_nulls(spark):
    r = _sig(spark, [("control", 100, 5)])
    assert r.control_users == 100 and r.control_conversions == 5
    assert r.treatment_users is None
    assert r.absolute_lift is None and r.p_value is None and r.ci_low is None


def test_assignment_is_stable_and_weighted(spark):
    owners = spark.range(0, 20000).selectExpr(
        "id as owner_id", "date'2025-03-01' as register_date"
    )
    a = experiments.assign_variants(owners)
    shares = {r.variant: r["count"] / 20000 for r in a.groupBy("variant").count().collect()}
    assert shares["control"] == pytest.approx(0.43, abs=0.015)
    assert shares["holdout"] == pytest.approx(0.14, abs=0.015)
    again = experiments.assign_variants(owners.repartition(7))
    assert a.exceptAll(again).count() == 0


def test_segment_lift_matches_per_segment_python(spark, sf01):
    from ownerpulse.plans import pacing
    from ownerpulse.plans import experiments as jobs
    from ownerpulse.sources.tables import Tables

    metrics = jobs.experiment_user_metrics(spark, sf01).toPandas()
    owners = Tables(spark, sf01).owners.select("owner_id", "lifecycle_stage").toPandas()
    m = metrics.merge(owners, on="owner_id", how="left")
    m["lifecycle_stage"] = m["lifecycle_stage"].fillna("unknown")
    got = {r.segment_value: r for r in pacing.experiment_segment_lift(spark, sf01).collect()}
    assert set(got) == set(m["lifecycle_stage"])
    for seg, g in m.groupby("lifecycle_stage"):
        c, t = g[g.variant == "control"], g[g.variant == "treatment"]
        r = got[seg]
        assert (r.control_users, r.treatment_users) == (len(c), len(t))
        nc, nt, xc, xt = len(c), len(t), int(c.paid_order_30d.sum()), int(t.paid_order_30d.sum())
        pc, pt = xc / nc, xt / nt
        p = (xc + xt) / (nc + nt)
        se = math.sqrt(p * (1 - p) * (1 / nc + 1 / nt))
        z = 0.0 if se == 0 else (pt - pc) / se
        assert r.p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), abs=1e-12)
        assert r.absolute_lift == pytest.approx(pt - pc, abs=1e-15)


def test_every_derived_figure_is_null_without_both_arms(spark):
    for present, absent in (("control", "treatment"), ("treatment", "control")):
        df = spark.createDataFrame([(present, 20, 1)], "variant string, assigned_users bigint, paid_order_30d_users bigint")
        row = experiments.experiment_significance(df).collect()[0].asDict()
        assert {c for c, v in row.items() if v is not None} == {f"{present}_users", f"{present}_conversions"}
