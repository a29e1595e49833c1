"""Enrichment rules on hand fixtures, and accuracy of the approximate reach and percentiles."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ownerpulse.operators import enrichment
from ownerpulse.plans import enrich
from ownerpulse.sources import schemas
from ownerpulse.sources.tables import Tables


def test_month_end_term(spark):
    purchases = spark.createDataFrame(
        [(1, 7, None, "K101", None, None, dt.datetime(2024, 2, 29, 10), "app", "refunded", 0.0,
          Decimal("1.00"), Decimal("1.00"), Decimal("0.00"))],
        schemas.PURCHASES,
    )
    catalog = spark.createDataFrame(
        [("K101", "service_package", "x", Decimal("649.00"), Decimal("198.00"), 12, True, "renewal")],
        schemas.OFFER_CATALOG,
    )
    owners = spark.createDataFrame([], schemas.OWNERS)
    r = enrichment.subscription_terms(purchases, catalog, owners).collect()[0]
    assert r.expiry_date == dt.date(2025, 2, 28)
    assert r.renewal_window == "new_purchase" and r.term_status == "active"


def test_revenue_is_rounded_half_to_even(spark):
    purchases = spark.createDataFrame(
        [(1, 7, None, "K105", None, None, dt.datetime(2025, 5, 1), "app", "paid", 0.105,
          Decimal("249.70"), Decimal("166.00"), Decimal("83.70"))],
        schemas.PURCHASES,
    )
    catalog = spark.createDataFrame(
        [("K105", "maintenance", "x", Decimal("279.00"), Decimal("166.00"), 0, False, "service_due")],
        schemas.OFFER_CATALOG,
    )
    r = enrichment.order_economics(purchases, catalog).collect()[0]
    assert r.expected_revenue == Decimal("249.70")
    assert r.matches_stored == 1


def test_approx_reach_within_five_percent(spark, sf01):
    approx = {r.channel: r for r in enrich.approx_channel_reach(spark, sf01).collect()}
    t = Tables(spark, sf01).touches
    exact = t.groupBy("channel").agg(
        F.count_distinct("owner_id").alias("touched"),
        F.count_distinct(F.when(F.col("touch_status") == "delivered", F.col("owner_id"))).alias("delivered"),
    ).collect()
    for r in exact:
        a = approx[r.channel]
        assert abs(a.touched_users_approx - r.touched) <= 0.05 * r.touched
        assert abs(a.delivered_users_approx - r.delivered) <= 0.05 * r.delivered


def test_approx_percentiles_within_rank_tolerance(spark, sf01):
    got = {r.lead_type: r for r in enrich.approx_lead_sla_percentiles(spark, sf01).collect()}
    pdf = Tables(spark, sf01).dealer_leads.select("lead_type", "sla_hours").toPandas().dropna()
    for lead_type, grp in pdf.groupby("lead_type"):
        vals = np.sort(grp["sla_hours"].to_numpy())
        n = len(vals)
        r = got[lead_type]
        assert r.leads == n
        for q, v in ((0.5, r.sla_p50), (0.9, r.sla_p90), (0.99, r.sla_p99)):
            target = math.ceil(q * n)
            lo = np.searchsorted(vals, v, side="left") + 1
            hi = np.searchsorted(vals, v, side="right")
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (lead_type, q, v)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_channel_plan_shape(spark, request, folder):
    plan = enrich.channel_plan(spark, request.getfixturevalue(folder)).toPandas()
    per_owner = plan.groupby("owner_id")
    assert per_owner["touch_rank"].max().max() <= 3
    for _, g in per_owner:
        assert sorted(g["touch_rank"]) == list(range(1, len(g) + 1))
        assert g["channel"].is_unique
