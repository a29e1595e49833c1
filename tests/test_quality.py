"""Data-quality checks on hand-built dirty and empty inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ownerpulse.operators import operations, quality
from ownerpulse.sources import schemas


def _purchase(pid, touch, day, revenue="10.00", cost="2.00"):
    ts = dt.datetime(2025, 5, day, 12)
    return (pid, 1, None, "K101", None, touch, ts, "app", "paid", 0.0, Decimal(revenue), Decimal(cost), Decimal("0"))


def _touch(tid, day):
    return (tid, 1, "CMP101", "K101", "push", dt.datetime(2025, 5, day, 9), 1, "delivered", None, 1)


def test_dirty_purchases_warn_and_empty_pass(spark):
    touches = spark.createDataFrame([_touch(1, 5), _touch(1, 5), _touch(2, 9)], schemas.TOUCHES)
    purchases = spark.createDataFrame(
        [_purchase(10, 1, 5), _purchase(11, 99, 5), _purchase(12, 2, 8), _purchase(13, None, 5, cost="-1.00")],
        schemas.PURCHASES,
    )
    tp = quality.dq_order_touchpoint(purchases, touches).collect()[0]
    assert (tp.checked_rows, tp.failed_rows, tp.check_status, tp.fail_rate) == (4, 2, "warn", 0.5)
    seq = quality.dq_order_sequence(purchases, touches).collect()[0]
    assert (seq.checked_rows, seq.failed_rows) == (4, 1)
    neg = quality.dq_non_negative_money(purchases).collect()[0]
    assert (neg.failed_rows, neg.check_status) == (1, "warn")
    empty = spark.createDataFrame([], schemas.PURCHASES)
    for check in (
        quality.dq_order_touchpoint(empty, touches),
        quality.dq_order_sequence(empty, touches),
        quality.dq_non_negative_money(empty),
    ):
        r = check.collect()[0]
        assert (r.checked_rows, r.failed_rows, r.fail_rate, r.check_status) == (0, 0, 0.0, "pass")


def test_variant_balance_only_warns_below_a_thousand(spark):
    def assigned(n):
        rows = [("exp_owner_journey_2025", i, "control", dt.date(2025, 3, 1)) for i in range(n)]
        return spark.createDataFrame(rows, schemas.VARIANT_ASSIGNMENTS)

    small = quality.dq_variant_balance(assigned(999)).collect()[0]
    large = quality.dq_variant_balance(assigned(1000)).collect()[0]
    assert (small.failed_rows, small.check_status) == (1, "warn")
    assert (large.failed_rows, large.check_status) == (1, "pass")
    shares = {r.check_name: r.check_status for r in quality.dq_share_range(assigned(1000)).collect()}
    assert shares == {
        "variant_share:control": "warn",
        "variant_share:treatment": "warn",
        "variant_share:holdout": "warn",
    }


def test_pressure_thresholds(spark):
    rows = []
    tid = 0
    for owner, flagged in ((1, 1), (2, 2), (3, 3)):
        for _ in range(flagged):
            tid += 1
            rows.append((tid, owner, "CMP102", "K101", "call_center", dt.datetime(2025, 5, 1), 3, "failed", None, 1))
    touches = spark.createDataFrame(rows, schemas.TOUCHES)
    share = operations.contact_pressure_share(touches).collect()[0]
    assert (share.numerator, share.denominator, share.rate, share.value) == (2, 3, 0.6667, 2.0)
    guard = quality.dq_contact_pressure_guardrail(touches).collect()[0]
    assert (guard.failed_rows, guard.checked_rows) == (1, 3)


def test_sla_null_is_a_miss(spark):
    def lead(i, hours):
        return (i, i, 1, None, "CMP104", "K105", "maintenance_due", dt.datetime(2025, 5, 1), None, hours, "open", None)

    leads = spark.createDataFrame([lead(1, 24.0), lead(2, 24.1), lead(3, None)], schemas.DEALER_LEADS)
    r = operations.lead_sla_rate(leads).collect()[0]
    assert (r.numerator, r.denominator, r.rate, r.value) == (1, 3, 0.3333, 24.05)


def test_denylist_scan_reads_text_and_list_cells(spark):
    # The strings below are made up for the test; none is a real credential.
    owners = spark.createDataFrame(
        [(1, dt.date(2025, 3, 1), "T1", "my password is x", "new_owner", None),
         (2, dt.date(2025, 3, 1), "T1", "PASSWORD", "new_owner", "api_key=made-up"),
         (3, dt.date(2025, 3, 1), None, None, "new_owner", None)],
        schemas.OWNERS,
    )
    camp = spark.createDataFrame(
        [("CMP1", "n", "s", "K101", dt.date(2025, 1, 1), dt.date(2025, 2, 1), "push", Decimal("1.00"), None, True,
          ["CT-1", "top secret"]),
         ("CMP2", "n", "s", "K101", dt.date(2025, 1, 1), dt.date(2025, 2, 1), "push", Decimal("1.00"), None, True, [])],
        schemas.CAMPAIGN_CATALOG,
    )
    got = {r.check_name: r.failed_rows for r in quality.dq_denylist_scan({"owners": owners, "campaign_catalog": camp}).collect()}
    assert got == {"denylist:owners": 2, "denylist:campaign_catalog": 1}
