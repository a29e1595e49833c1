"""The replay of contact caps against the rules applied one touch at a time."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from ownerpulse.operators.contact_caps import Cap, contact_cap_replay
from ownerpulse.plans import outreach
from ownerpulse.sources.tables import Tables


def _by_the_rules(touches, opted_out, unsubscribed):
    decisions, allowed = {}, {}
    for at, touch, owner, high in sorted(touches):
        mine = allowed.setdefault(owner, [])
        if owner in opted_out:
            decisions[touch] = "opted_out"
        elif any(x < at for x in unsubscribed.get(owner, [])):
            decisions[touch] = "unsubscribed"
        elif high and sum(h for t, h in mine if t >= at - timedelta(days=30)) >= 2:
            decisions[touch] = "over_contacted"
        elif sum(t >= at - timedelta(days=14) for t, _ in mine) >= 3:
            decisions[touch] = "too_frequent"
        else:
            decisions[touch] = "allowed"
            mine.append((at, high))
    return decisions


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_replay_follows_the_rules(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    t = Tables(spark, tables_dir)
    touches = {(r[0], r[1], r[2], r[3] == 1) for r in t.touches.select("touch_ts", "touch_id", "owner_id", "is_high_pressure_contact").collect()}
    opted_out = {r[0] for r in t.owners.where("marketing_consent = 'opt_out'").select("owner_id").collect()}
    unsubscribed = {}
    for owner, at in t.app_events.where("event_name = 'push_unsubscribe'").select("owner_id", "event_ts").collect():
        unsubscribed.setdefault(owner, []).append(at)
    revenue = {}
    for touch, amount in t.purchases.where("purchase_status = 'paid'").select("attributed_touch_id", "gross_revenue").collect():
        revenue[touch] = revenue.get(touch, 0) + amount
    found = outreach.contact_cap_replay(spark, tables_dir).collect()
    assert {r.touch_id: r.decision for r in found} == _by_the_rules(touches, opted_out, unsubscribed)
    assert len(found) == len({x[1] for x in touches}) and all(r.paid_revenue == revenue.get(r.touch_id, 0) for r in found)


def test_edges_of_the_caps(spark):
    """Both ends of the past days count, held-back touches don't, and a cap of none holds back everything."""
    start = datetime(2025, 5, 1, 12)
    hours = [0, 0, 1, 14 * 24, 14 * 24 + 1, 30 * 24]
    touches = spark.createDataFrame([(i, 1, start + timedelta(hours=h), int(i in (0, 1, 5))) for i, h in enumerate(hours)], "touch_id long, owner_id long, touch_ts timestamp_ntz, is_high_pressure_contact int")
    owners = spark.createDataFrame([(2, "opt_out")], "owner_id long, marketing_consent string")
    events = spark.createDataFrame([(1, "push_unsubscribe", start + timedelta(days=30))], "owner_id long, event_name string, event_ts timestamp_ntz")
    purchases = spark.createDataFrame([(3, "paid", Decimal(5)), (3, "refunded", Decimal(9)), (None, "paid", Decimal(1))], "attributed_touch_id long, purchase_status string, gross_revenue decimal(18,2)")
    found = {r.touch_id: (r.decision, r.paid_revenue) for r in contact_cap_replay(touches, owners, events, purchases).collect()}
    decisions = ["allowed", "allowed", "allowed", "too_frequent", "allowed", "over_contacted"]
    assert found == {i: (d, 5 if i == 3 else 0) for i, d in enumerate(decisions)}
    none = contact_cap_replay(touches, owners, events, purchases, every=Cap(0, 14)).where("decision = 'allowed'")
    assert none.count() == 0
