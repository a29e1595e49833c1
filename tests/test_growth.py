"""Funnel, north-star and retention rules on hand-built inputs: offsets, empty stages, no owners."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from ownerpulse.operators import funnel, retention
from ownerpulse.plans import commerce, experiments, growth, quality
from ownerpulse.sources import schemas


def _owners(spark, rows):
    return spark.createDataFrame(rows, schemas.OWNERS)


def _events(spark, rows):
    full = [
        (i, o, None, ts, name, None, None, None, "app", None, "ios", "1.0", None, ts)
        for i, (o, ts, name) in enumerate(rows)
    ]
    return spark.createDataFrame(full, schemas.APP_EVENTS)


def test_offset_boundaries(spark):
    reg = dt.date(2025, 3, 1)
    owners = _owners(spark, [(1, reg, "T1", "referral", "new_owner", "opt_in")])

    def at(days):
        return dt.datetime(2025, 3, 1, 23, 30) + dt.timedelta(days=days)

    ev = _events(spark, [(1, at(d), "app_login") for d in (-1, 7)] + [(1, at(31), "feature_use")])
    empty_t = spark.createDataFrame([], schemas.TOUCHES)
    empty_p = spark.createDataFrame([], schemas.PURCHASES)
    empty_s = spark.createDataFrame([], schemas.SERVICE_TERMS)
    m = funnel.owner_milestones(owners, ev, empty_t, empty_p, empty_s).collect()[0]
    assert m.d7_login == 1 and m.d30_core_feature == 0
    r = {x.activity_window: x.active_users for x in retention.cohort_retention(owners, ev).collect()}
    assert r == {"W2_D7_13": 1}
    idx = retention.cohort_retention(owners, ev).collect()[0].indexed_to_w1
    assert idx == 1.0


def test_empty_stage_gives_zero_then_null_step(spark):
    rows = [(1, 0, 0, 0, 0, 0, 0, 0), (2, 1, 0, 1, 1, 1, 1, 1)]
    schema = T.StructType(
        [T.StructField("owner_id", T.LongType())]
        + [T.StructField(m, T.IntegerType()) for m in funnel.MILESTONES]
    )
    out = {r.stage: r for r in funnel.lifecycle_funnel(spark.createDataFrame(rows, schema)).collect()}
    assert out["02_d7_login"].users == 1
    assert out["03_d30_core_feature"].users == 0
    assert out["03_d30_core_feature"].step_conversion_rate == 0.0
    assert out["04_campaign_reached"].step_conversion_rate is None


def test_north_star_empty_is_null(spark):
    owners = spark.createDataFrame([], schemas.OWNERS)
    ev = spark.createDataFrame([], schemas.APP_EVENTS)
    assert funnel.north_star_rate(owners, ev).collect()[0].north_star_rate is None


@pytest.mark.parametrize(
    "job",
    [growth.lifecycle_funnel, growth.north_star_rate, growth.cohort_retention, experiments.experiment_summary, commerce.channel_funnel, commerce.attribution_summary, quality.quality_checks],
)
def test_rows_of_owners_and_touches_are_never_broadcast(spark, sf01, job):
    """Their number grows without bound, however small their compressed files are."""
    plan = job(spark, sf01)._jdf.queryExecution().sparkPlan().toString()
    assert not [line for line in plan.splitlines() if "BroadcastHashJoin" in line and ("owner_id" in line or "touch_id" in line)]
