"""Added reports on edge cases, and the command-line job listing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ownerpulse.__main__ import main
from ownerpulse.operators import pacing
from ownerpulse.sources import schemas


def _owners(spark):
    return spark.createDataFrame(
        [(1, dt.date(2025, 3, 5), "T1", "referral", "new_owner", "opt_in"),
         (2, dt.date(2025, 4, 1), None, None, "dormant", None)],
        schemas.OWNERS,
    )


def test_revenue_curve_without_purchases_is_empty(spark):
    none = spark.createDataFrame([], schemas.PURCHASES)
    assert pacing.cohort_revenue_curve(_owners(spark), none).count() == 0


def test_revenue_curve_stops_at_the_last_purchase_month(spark):
    purchases = spark.createDataFrame(
        [(10, 1, None, "K101", None, None, dt.datetime(2025, 5, 20, 9), "app", "paid", 0.0,
          Decimal("100.00"), Decimal("1.00"), Decimal("99.00"))],
        schemas.PURCHASES,
    )
    rows = {(r.cohort_month, r.month_offset): r for r in pacing.cohort_revenue_curve(_owners(spark), purchases).collect()}
    assert sorted(rows) == [("2025-03", 0), ("2025-03", 1), ("2025-03", 2), ("2025-04", 0), ("2025-04", 1)]
    assert rows[("2025-03", 2)].paid_revenue == Decimal("100.00")
    assert rows[("2025-03", 2)].revenue_per_owner == 100.0
    assert rows[("2025-04", 1)].cumulative_revenue == Decimal("0.00")


def test_cli_lists_jobs(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert {"lifecycle_funnel", "run_all", "event_stream_ingest", "churn_reactivation"} <= set(names)
