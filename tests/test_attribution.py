"""Attribution on hand-built paths: weights, ties, conservation and the pair-free summary."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from ownerpulse.operators import attribution
from ownerpulse.sources import schemas


def _touch(tid, owner, channel, day, status="delivered", hour=9):
    ts = dt.datetime(2025, 5, day, hour, 0)
    return (tid, owner, "CMP101", "K101", channel, ts, 1, status, Decimal("0.10"), 0)


def _purchase(pid, owner, day, revenue="100.00", status="paid"):
    ts = dt.datetime(2025, 5, day, 12, 0)
    rev = Decimal(revenue)
    return (pid, owner, None, "K101", None, None, ts, "app", status, 0.0, rev, Decimal("1.00"), rev - 1)


@pytest.fixture()
def paths_input(spark):
    touches = [
        # owner 2: one touch; owner 3: two; owner 4: three; owner 5: four
        _touch(21, 2, "push", 1),
        _touch(31, 3, "push", 1),
        _touch(32, 3, "sms", 2),
        _touch(41, 4, "push", 1),
        _touch(42, 4, "sms", 2),
        _touch(43, 4, "app_card", 3),
        _touch(51, 5, "push", 1),
        _touch(52, 5, "sms", 2),
        _touch(53, 5, "app_card", 3),
        _touch(54, 5, "call_center", 4),
        # owner 6: three touches on the order date with equal timestamps, one failed, one later
        _touch(61, 6, "push", 10),
        _touch(62, 6, "sms", 10),
        _touch(63, 6, "app_card", 10),
        _touch(64, 6, "push", 10, status="failed"),
        _touch(65, 6, "sms", 11),
        # a row stored twice
        _touch(43, 4, "app_card", 3),
    ]
    purchases = [
        _purchase(100, 1, 5),
        _purchase(200, 2, 5),
        _purchase(300, 3, 5),
        _purchase(400, 4, 5),
        _purchase(500, 5, 5),
        _purchase(600, 6, 10),
        _purchase(700, 5, 5, status="refunded"),
    ]
    return (
        spark.createDataFrame(purchases, schemas.PURCHASES),
        spark.createDataFrame(touches, schemas.TOUCHES),
    )


def test_position_weights(paths_input):
    purchases, touches = paths_input
    paths = attribution.conversion_paths(purchases, touches)
    credits = attribution.attribution_credits(paths, "position_based").collect()
    by = {}
    for r in credits:
        by.setdefault(r.purchase_id, {})[r.touch_id] = round(r.revenue_credit, 6)
    assert 100 not in by
    assert by[200] == {21: 100.0}
    assert by[300] == {31: 50.0, 32: 50.0}
    assert by[400] == {41: 40.0, 42: 20.0, 43: 40.0}
    assert by[500] == {51: 40.0, 52: 10.0, 53: 10.0, 54: 40.0}
    assert sorted(by[600]) == [61, 62, 63]
    assert round(sum(by[600].values()), 6) == 100.0


def test_paths_do_not_depend_on_rank_blocks(paths_input, monkeypatch):
    """With two ranks a block, paths of three and four touches cross blocks."""
    whole = sorted(map(tuple, attribution.conversion_paths(*paths_input).collect()))
    monkeypatch.setattr(attribution, "PATH_BLOCK", 2)
    assert sorted(map(tuple, attribution.conversion_paths(*paths_input).collect())) == whole and len(whole) == 13


def test_weights_sum_to_one_per_model(paths_input):
    purchases, touches = paths_input
    paths = attribution.conversion_paths(purchases, touches)
    for model in attribution.MODELS:
        sums = {}
        for r in attribution.attribution_credits(paths, model).collect():
            sums[r.purchase_id] = sums.get(r.purchase_id, 0.0) + r.weight
        assert sorted(sums) == [200, 300, 400, 500, 600]
        assert all(abs(v - 1.0) < 1e-12 for v in sums.values()), (model, sums)


def test_summary_equals_aggregated_credit_rows(paths_input):
    purchases, touches = paths_input
    paths = attribution.conversion_paths(purchases, touches)
    expected = {}
    for model in attribution.MODELS:
        rows = attribution.attribution_credits(paths, model).collect()
        for r in rows:
            rev, orders, n = expected.get((model, r.channel), (0.0, 0.0, 0))
            expected[(model, r.channel)] = (rev + r.revenue_credit, orders + r.order_credit, n + 1)
    got = {
        (r.attribution_model, r.channel): r
        for r in attribution.attribution_summary(purchases, touches).collect()
    }
    for key, (rev, orders, n) in expected.items():
        if round(rev, 2) <= 0:
            assert key not in got
            continue
        r = got[key]
        assert r.attributed_revenue == pytest.approx(round(rev, 2), abs=1e-9)
        assert r.attributed_orders == pytest.approx(round(orders, 2), abs=1e-9)
        assert r.avg_revenue_credit == pytest.approx(round(rev / n, 2), abs=1e-9)
    for model in attribution.MODELS:
        total = sum(r.attributed_revenue for k, r in got.items() if k[0] == model)
        assert total == pytest.approx(500.0, abs=0.02)


def test_matrix_fills_missing_with_zero(spark):
    rows = [("first_touch", "push", 10.0, 1.0, 10.0), ("linear", "sms", 5.0, 0.5, 2.5)]
    summary = spark.createDataFrame(
        rows, "attribution_model string, channel string, attributed_revenue double, attributed_orders double, avg_revenue_credit double"
    )
    m = {r.channel: r for r in attribution.attribution_matrix(summary).collect()}
    assert m["push"].first_touch == 10.0 and m["push"].linear == 0.0 and m["push"].row_total == 10.0
    assert m["sms"].linear == 5.0 and m["sms"].row_total == 5.0


def _brute_force(touches, purchases):
    """Paths and per-(model, channel) sums straight from the definitions."""
    delivered = {}
    for t in touches:
        if t[7] == "delivered":
            delivered[t[0]] = t
    paths = {}
    for p in purchases:
        if p[8] != "paid":
            continue
        day = p[6].date()
        path = sorted((t for t in delivered.values() if t[1] == p[1] and t[5].date() <= day), key=lambda t: (t[5], t[0]))
        if path:
            paths[p[0]] = (p, path)
    sums = {}
    for p, path in paths.values():
        n = len(path)
        for i, t in enumerate(path):
            first, last = i == 0, i == n - 1
            weights = {
                "first_touch": 1.0 if first else 0.0,
                "last_touch": 1.0 if last else 0.0,
                "linear": 1.0 / n,
                "position_based": 1.0 if n == 1 else 0.5 if n == 2 else 0.4 if first or last else 0.2 / (n - 2),
            }
            for model, w in weights.items():
                rev, orders, rows = sums.get((model, t[4]), (0.0, 0.0, 0))
                sums[(model, t[4])] = (rev + float(p[10]) * w, orders + w, rows + 1)
    return paths, sums


def test_hot_owner_matches_brute_force(spark):
    rng = random.Random(11)
    channels = ["push", "sms", "app_card", "call_center"]
    touches, purchases = [], []
    for i in range(900):
        owner = 0 if i % 3 == 0 else rng.randint(1, 60)
        status = "delivered" if rng.random() < 0.8 else "failed"
        touches.append(_touch(i, owner, rng.choice(channels), rng.randint(1, 28), status, hour=rng.randint(0, 23)))
    touches += touches[:20]  # rows shipped twice
    for j in range(150):
        owner = 0 if j % 3 == 0 else rng.randint(1, 60)
        status = "paid" if rng.random() < 0.9 else "refunded"
        purchases.append(_purchase(10_000 + j, owner, rng.randint(1, 28), f"{rng.randint(1, 900)}.{rng.randint(0, 99):02d}", status))
    paths, sums = _brute_force(touches, purchases)
    p_df = spark.createDataFrame(purchases, schemas.PURCHASES)
    t_df = spark.createDataFrame(touches, schemas.TOUCHES)

    got_paths = {}
    for r in attribution.conversion_paths(p_df, t_df).collect():
        got_paths.setdefault(r.purchase_id, []).append((r.rn_first, r.touch_id, r.rn_last, r.touch_count))
    assert set(got_paths) == set(paths)
    for pid, (_, path) in paths.items():
        n = len(path)
        expected = [(i + 1, t[0], n - i, n) for i, t in enumerate(path)]
        assert sorted(got_paths[pid]) == expected

    got = {(r.attribution_model, r.channel): r for r in attribution.attribution_summary(p_df, t_df).collect()}
    for key, (rev, orders, rows) in sums.items():
        if round(rev, 2) <= 0:
            continue
        r = got[key]
        assert r.attributed_revenue == pytest.approx(rev, abs=0.006)
        assert r.attributed_orders == pytest.approx(orders, abs=0.006)
        assert r.avg_revenue_credit == pytest.approx(rev / rows, abs=0.006)
