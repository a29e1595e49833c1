"""Results worked out by hand on a few rows, with edges of ranges, ties, nulls and repeated rows."""

from __future__ import annotations

import hashlib
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ownerpulse.operators import buying, enrichment, experiments, features, operations, pacing, propensity, quality, retention, revenue, targeting

EXPERIMENT = experiments.DEFAULT_EXPERIMENT
DAY = date(2025, 5, 1)


def _at(days: int, hour: int = 12) -> datetime:
    return datetime(2025, 5, 1, hour) + timedelta(days=days)


def _values(df, *columns):
    return {r[0]: r[1] if len(columns) == 2 else tuple(r[1:]) for r in df.select(*columns).collect()}


def test_contact_outcomes(spark):
    touches = spark.createDataFrame([(1, 7, 1), (2, 7, 2), (2, 7, 2), (3, 7, 3), (4, 8, 1), (5, 9, 1), (6, 9, 2)], "touch_id long, owner_id long, touch_rank int")
    purchases = spark.createDataFrame([(10, 2), (11, None), (12, 99)], "purchase_id long, attributed_touch_id long")
    events = spark.createDataFrame([("purchase_intent", 4), ("purchase_intent", 1), ("content_click", 5), ("purchase_intent", 98), ("purchase_intent", None)], "event_name string, touch_id long")
    calls = [(1, "reached"), (2, "no_answer"), (3, "reached"), (4, "reached"), (5, "reached"), (6, "no_answer"), (98, "reached"), (97, "reached"), (None, "invalid_window")]
    contacts = spark.createDataFrame([(i, *c) for i, c in enumerate(calls)], "contact_id long, touch_id long, contact_status string")
    found = _values(enrichment.contact_outcomes(contacts, touches, events, purchases), "contact_id", "derived_outcome")
    want = ["interested", "converted", "converted", "interested", "refused", "unreached", "interested", "refused", "unreached"]
    assert found == dict(enumerate(want))


def test_conversion_label_ends_with_day_30(spark):
    assigned = spark.createDataFrame([(EXPERIMENT, o, "control", DAY) for o in range(7)] + [("other", 9, "control", DAY)], "experiment_id string, owner_id long, variant string, assigned_at date")
    bought = [(0, 0, "paid"), (1, 30, "paid"), (2, 31, "paid"), (3, -1, "paid"), (4, 5, "refunded"), (5, 3, "paid"), (5, 3, "paid"), (9, 1, "paid")]
    purchases = spark.createDataFrame([(o, _at(d, 23), s) for o, d, s in bought], "owner_id long, purchase_ts timestamp_ntz, purchase_status string")
    assert _values(features.conversion_label(assigned, purchases), "owner_id", features.LABEL) == {0: 1, 1: 1, 2: 0, 3: 0, 4: 0, 5: 1, 6: 0}


def test_holdout_incrementality(spark):
    """Treatment: 2 of 4 owners buy for 30 each; holdout: 1 of 4 buys for 20.  Contacts of days 0 to 30 cost 3 + 2."""
    metrics = [("treatment", int(i < 2), Decimal(30 if i < 2 else 0)) for i in range(4)] + [("holdout", int(i < 1), Decimal(20 if i < 1 else 0)) for i in range(4)]
    metrics = spark.createDataFrame(metrics, "variant string, paid_order_30d int, revenue_30d decimal(20,2)")
    assigned = spark.createDataFrame([(EXPERIMENT, o, "treatment" if o < 4 else "holdout", DAY) for o in range(8)], "experiment_id string, owner_id long, variant string, assigned_at date")
    touches = [(1, 0, 0, 3), (1, 0, 0, 3), (2, 1, 30, 2), (3, 1, 31, 50), (4, 2, -1, 50), (5, 2, 4, None), (6, 7, 1, 8)]
    touches = spark.createDataFrame([(t, o, _at(d), None if c is None else Decimal(c)) for t, o, d, c in touches], "touch_id long, owner_id long, touch_ts timestamp_ntz, touch_cost decimal(18,2)")
    r = experiments.holdout_incrementality(metrics, assigned, touches).collect()
    half = 1.96 * (0.5 * 0.5 / 4 + 0.25 * 0.75 / 4) ** 0.5
    assert [x.variant for x in r] == ["treatment"] and r[0].assigned_users == 4 and r[0].contact_cost == 5
    assert r[0][2:7] == pytest.approx((0.25, 0.25 - half, 0.25 + half, 1.0, 40.0)) and r[0].incremental_roi == pytest.approx(7.0)
    alone = experiments.holdout_incrementality(metrics.where("variant <> 'holdout'"), assigned, touches).first()
    assert alone.assigned_users == 4 and alone.contact_cost == 5 and alone.conversion_lift is alone.incremental_roi is None


def test_vehicle_age_and_renewal_edges(spark):
    ages = [-3, 30, 31, 90, 91, 180, 181, 365, 366, 1079, 1080, None]
    vehicles = spark.createDataFrame([(i, 1, None if a is None else DAY - timedelta(days=a)) for i, a in enumerate(ages)] + [(99, 2, DAY)], "vehicle_id long, owner_id long, purchase_date date")
    owners = spark.createDataFrame([(1, DAY)], "owner_id long, register_date date")
    found = _values(enrichment.vehicle_age_features(vehicles, owners), "vehicle_id", "vehicle_age_days", "vehicle_age_bucket", "warranty_remaining_months")
    buckets = ["0-30d", "0-30d", "31-90d", "31-90d", "91-180d", "91-180d", "181-365d", "181-365d", "366d+", "366d+", "366d+"]
    months = [37, 35, 35, 33, 33, 30, 30, 24, 24, 1, 0]
    assert found == dict(enumerate([*zip(ages, buckets, months), (None, None, None)])) | {99: (None, None, None)}

    due = {1: -5, 2: 15, 3: 60, 4: 61}
    owners = spark.createDataFrame([(o, DAY) for o in (*due, 9)], "owner_id long, register_date date")
    profile = spark.createDataFrame(list(due.items()), "owner_id long, renewal_due_days int")
    found = _values(enrichment.renewal_windows(owners, profile), "owner_id", "expiry_date", "renewal_window")
    assert found == {o: (DAY + timedelta(days=max(15, d)), "not_due" if d == 61 else "due_soon") for o, d in due.items()}


def test_lead_followup(spark):
    """Half hours go to the even hour, and at least one hour passes."""
    leads = [(1, 1, _at(0, 22), 2.5), (2, 2, _at(0, 22), 1.5), (3, 3, _at(0, 23), 0.2), (4, 4, _at(0), None)]
    leads = spark.createDataFrame([(*x, "open") for x in leads], "lead_id long, touch_id long, created_at timestamp_ntz, sla_hours double, lead_status string")
    purchases = spark.createDataFrame([(8, 2), (7, 2), (9, None)], "purchase_id long, attributed_touch_id long")
    found = _values(enrichment.lead_followup(leads, purchases), "lead_id", "first_contact_date", "converted_purchase_id", "derived_status")
    after = DAY + timedelta(days=1)
    assert found == {1: (after, None, "open"), 2: (after, 7, "converted"), 3: (after, None, "open"), 4: (None, None, "open")}


def test_routing_takes_the_first_rule_that_holds(spark):
    rows = [(60, 45, "EV", 1, "dormant"), (61, 45, "EV", 1, "dormant"), (61, 46, "PHEV", 1, "dormant"), (61, 46, "ICE", 1, "dormant"), (61, 46, "ICE", 0, "new_owner")]
    df = spark.createDataFrame(rows, "renewal_due_days int, service_due_days int, energy_type string, has_advanced_driver_assist int, lifecycle_stage string")
    found = df.select(propensity.recommend_product(df).alias("p"), propensity.reason_code().alias("r")).collect()
    assert [r.p for r in found] == ["K101", "K105", "K106", "K107", "K108"]
    reasons = ["renewal_due_high_intent", "service_due_window", "energy_owner_cross_sell", "dormant_reactivation", "high_affinity_general"]
    assert [r.r for r in found] == reasons
    scores = [("K105", 0.45, "dealer_lead"), ("K105", 0.44, "app_card"), ("K101", 0.55, "call_center"), ("K101", 0.54, "push"), ("K106", 0.4, "push"), ("K106", 0.39, "app_card")]
    df = spark.createDataFrame(scores, "product string, score double, want string")
    assert all(r.want == r.found for r in df.select("want", propensity.recommend_channel(F.col("product"), F.col("score")).alias("found")).collect())


def test_encoded_features(spark):
    """Two training rows with 2 and 6 trips: mean 4, deviation 2.  The test row isn't part of either."""
    names = [*features.CATEGORICAL, *features.NUMERIC]
    rows = [(1, 0, 0, "T1", 2.0), (2, 1, 0, None, 6.0), (3, 0, 1, "T1", None), (4, 1, 1, "T2", 100.0)]
    table = spark.createDataFrame(rows, f"owner_id long, {features.LABEL} int, is_test int, city_tier string, trips_30d double")
    table = table.withColumns({c: F.lit("x") if c in features.CATEGORICAL else F.lit(1.0) for c in names if c not in ("city_tier", "trips_30d")})

    def cells(df, feature):
        return {r.owner_id: r.value for r in df.where(F.col("feature") == feature).collect()}

    encoded, scaled = features.one_hot_features(table), features.standardize_features(table)
    assert cells(encoded, "trips_30d") == {1: 2, 2: 6, 3: 6, 4: 100}  # the median of 2, 6 and 100 fills the gap
    assert cells(encoded, "city_tier=unknown") == {1: 0, 2: 1, 3: 0, 4: 0} and cells(encoded, "city_tier=T2") == {1: 0, 2: 0, 3: 0, 4: 1}
    assert cells(scaled, "trips_30d") == pytest.approx({1: -1, 2: 1, 3: 1, 4: 48})
    assert cells(scaled, "city_tier=T2") == {1: 0, 2: 0, 3: 0, 4: 1} and set(cells(scaled, "driving_score").values()) == {0}
    assert encoded.count() == 4 * (len(features.NUMERIC) + len(features.CATEGORICAL) + 2)


def test_retention_of_cohorts(spark):
    rates = [("2025-03", "01_d1_d7", 0.5), ("2025-04", "01_d1_d7", 0.25), ("2025-03", "02_d8_d14", 0.2)]
    windows = [w[0] for w in retention.RETENTION_WINDOWS]
    table = spark.createDataFrame([(c, windows[int(w[1]) - 1], r) for c, w, r in rates], "cohort_month string, activity_window string, retention_rate double")
    assert _values(retention.retention_average(table), "activity_window", "retention_rate", "cohorts") == {windows[0]: (0.375, 2), windows[1]: (0.2, 1)}
    assert _values(retention.retention_matrix(table), "cohort_month", *windows) == {"2025-03": (0.5, 0.2, None, None), "2025-04": (0.25, None, None, None)}


def test_returns_count_registered_owners_only(spark):
    owners = spark.createDataFrame([(1, "referral"), (2, "referral")], "owner_id long, acquisition_channel string")
    events = spark.createDataFrame([(o, "app_login", _at(d)) for o, d in [(1, 0), (1, 30), (2, 0), (2, 29), (3, 0), (3, 40)]], "owner_id long, event_name string, event_ts timestamp_ntz")
    touches = [(1, 1, "push", 29, "delivered"), (2, 1, "sms", 30, "delivered"), (3, 1, "call_center", 29, "failed"), (4, 3, "push", 2, "delivered")]
    touches = spark.createDataFrame([(t, o, c, _at(d), s) for t, o, c, d, s in touches], "touch_id long, owner_id long, channel string, touch_ts timestamp_ntz, touch_status string")
    assert [tuple(r) for r in retention.reactivation_by_last_touch(owners, events, touches).collect()] == [("push", 1, 1)]
    assert retention.churn_reactivation(owners, events).agg(F.sum("reactivations")).first()[0] == 1


def test_checks_of_keys_values_and_dates(spark):
    owners = spark.createDataFrame([(1, DAY, "T1"), (2, DAY, "t2"), (2, DAY, None)], "owner_id long, register_date date, city_tier string")
    events = spark.createDataFrame([(1, 1, _at(-1)), (1, 1, _at(-1)), (2, 2, _at(0)), (3, 9, _at(-9)), (4, None, _at(0))], "event_id long, owner_id long, event_ts timestamp_ntz")
    counts = ("checked_rows", "failed_rows")
    assert quality.dq_users_have_vehicle(owners, owners.where("owner_id = 1")).select(*counts).first() == (3, 2)
    assert quality.dq_event_after_registration(events, owners.limit(1)).select(*counts).first() == (4, 1)
    tables = {"owners": owners, "app_events": events}
    assert quality.dq_unique_key(tables, [("owners", ["owner_id"])]).select(*counts).first() == (3, 1)
    assert quality.dq_foreign_keys(tables, [("app_events", "owner_id", "owners", "owner_id")]).select(*counts).first() == (4, 1)
    assert quality.dq_accepted_values(tables, {("owners", "city_tier"): ["T1", "T2"]}).select(*counts).first() == (2, 1)


def test_rates_of_the_scorecard(spark):
    checks = spark.createDataFrame([("a", "pass", 3000, 1, 0.000333), ("b", "warn", 0, 0, 0.0)], "check_name string, check_status string, checked_rows long, failed_rows long, fail_rate double")
    card = operations.quality_pass_rate(checks)
    assert {r.metric: r.rate for r in card.collect()} == {"a": 0.9997, "b": 1.0}
    rows = [(f"m{i}", i / 20) for i in range(15)] + [("none", None)]
    wide = spark.createDataFrame(rows, "metric string, rate double").select(F.lit("calls").alias("domain"), "metric", F.lit("all").alias("segment"), "rate")
    weakest = operations.weakest_operations(wide.union(wide.limit(1).withColumn("domain", F.lit("contact_policy")))).orderBy("position").collect()
    assert [(r.position, r.label) for r in weakest] == [(i + 1, f"calls: m{i} / all") for i in range(12)]


def _money(*amounts):
    return tuple(Decimal(a) for a in amounts)


def test_product_revenue(spark):
    """Two paid orders of one buyer and one of another; refunds and unknown products don't count."""
    bought = [(1, "K1", "app", "paid", "10.00", "4.00"), (1, "K1", "app", "paid", "20.00", "5.00"), (2, "K1", "app", "paid", "0.01", "0.01"), (3, "K1", "app", "refunded", "99.00", "1.00"), (3, "K9", "app", "paid", "99.00", "1.00"), (3, "K2", "dealer", "paid", "0.00", "1.00")]
    rows = [(o, p, c, s, *_money(g, u), Decimal(g) - Decimal(u)) for o, p, c, s, g, u in bought]
    purchases = spark.createDataFrame(rows, "owner_id long, product_id string, purchase_channel string, purchase_status string, gross_revenue decimal(18,2), unit_cost decimal(18,2), gross_margin decimal(18,2)")
    catalog = spark.createDataFrame([("K1", "care", "Plan"), ("K2", "care", "Wash")], "product_id string, product_category string, product_name string")
    found = [tuple(r) for r in revenue.product_revenue(purchases, catalog).collect()]
    # margin 21.00 of 30.01 is 0.69977; 30.01 over 3 orders is 10.0033
    assert found == [("care", "Plan", "app", 3, 2, *_money("30.01", "9.01", "21.00"), 0.6998, 10.0), ("care", "Wash", "dealer", 1, 1, *_money("0.00", "1.00", "-1.00"), None, 0.0)]


def test_experiment_guardrails(spark):
    """Owner 1 has three high-pressure contacts, owner 2 two, owner 3 no touch; a stored copy of a touch counts once."""
    assigned = spark.createDataFrame([(EXPERIMENT, o, "control" if o < 4 else "holdout", DAY) for o in (1, 2, 3, 4)], "experiment_id string, owner_id long, variant string, assigned_at date")
    touches = [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 1, 0), (5, 2, 1), (6, 2, 1), (7, 9, 1)]
    touches = spark.createDataFrame(touches, "touch_id long, owner_id long, is_high_pressure_contact int")
    events = spark.createDataFrame([(2, "push_unsubscribe"), (2, "push_unsubscribe"), (3, "app_login")], "owner_id long, event_name string")
    found = {r.variant: tuple(r)[1:] for r in experiments.experiment_guardrails(assigned, touches, events).collect()}
    assert found == {"control": (3, 2.0, 0.3333, 0.6667, 0.3333), "holdout": (1, 0.0, 0.0, 0.0, 0.0)}


def test_rule_scores(spark):
    rows = [
        (1, "T1", True, "referral", "new_owner", 3, 0.2),  # affinity 0.35 + 0.05 + 0.07 + 0.04 + 0.06; score 0.13 + 0.035 + 0.036 + 0.04 + 0.018 + 0.018 - 0.009
        (2, None, False, None, "dormant", 0, 1.0),  # affinity 0.35, churn 0.27 + 0.18; score 0.13 - 0.025 - 0.045
        (3, "T4", False, "other", "dormant", 50, 0.0),  # affinity stops at 0.98, churn at 0.02; sessions add 0.07 at most
    ]
    profile = spark.createDataFrame(rows, "owner_id long, city_tier string, is_ev boolean, acquisition_channel string, lifecycle_stage string, app_sessions_30d int, churn_risk_score double")
    assert _values(enrichment.affinity_and_churn(profile), "owner_id", "rule_affinity_score", "rule_churn_score") == {1: (0.57, 0.05), 2: (0.35, 0.45), 3: (0.98, 0.02)}
    assert _values(enrichment.rule_propensity(profile), "owner_id", "rule_score") == pytest.approx({1: 0.268, 2: 0.06, 3: 0.169})


def test_targeting_takes_the_first_rule_that_holds(spark):
    """The draws of an owner come from MD5, worked out here in Python."""

    def draw(salt, owner):
        return int(hashlib.md5(f"{salt}:{owner}".encode()).hexdigest()[:8], 16) / 2**32

    def last_rules(owner, ev, assist, dormant):
        if ev and draw("target_ev", owner) < 0.56:
            return "CMP105"
        if assist and draw("target_adas", owner) < 0.42:
            return "CMP107"
        u = draw("target_fallback", owner)
        return "CMP106" if dormant or u >= 0.66 else "CMP103" if u < 0.42 else "CMP108"

    rows = [(1, "new_owner", 10, True, 1), (2, "renewal_due", 10, True, 1), (3, "service_due", 99, True, 1), (4, "dormant", 45, True, 1)]
    want = {1: "CMP101", 2: "CMP102", 3: "CMP104", 4: "CMP104"}
    for owner in range(5, 85):
        ev, assist, dormant = owner % 2 == 0, owner % 3 == 0, owner % 5 == 0
        rows.append((owner, "dormant" if dormant else "active_owner", 46, ev, None if owner % 7 == 0 else int(assist)))
        want[owner] = last_rules(owner, ev, assist and owner % 7 != 0, dormant)
    profile = spark.createDataFrame(rows, "owner_id long, lifecycle_stage string, service_due_days int, is_ev boolean, has_advanced_driver_assist int")
    campaigns = spark.createDataFrame([("CMP101", "K101")], "campaign_id string, primary_product_id string")
    found = _values(targeting.campaign_targeting(profile, campaigns), "owner_id", "campaign_id", "product_id")
    assert found == {o: (c, "K101" if c == "CMP101" else None) for o, c in want.items()} and len(set(want.values())) == 8


def test_content_and_policy_of_touches(spark):
    touches = [(1, 1, "C1", "sms", 3), (1, 1, "C1", "sms", 3), (2, 2, "C2", "sms", 2), (3, 3, "C3", "call_center", 4), (4, 9, None, "push", 5), (5, 1, "C1", "fax", 3)]
    touches = spark.createDataFrame(touches, "touch_id long, owner_id long, campaign_id string, channel string, touch_rank int")
    campaigns = spark.createDataFrame([("C1", ["CT-7", "CT-8"]), ("C2", []), ("C3", None)], "campaign_id string, content_ids array<string>")
    assert _values(targeting.campaign_content(touches, campaigns), "touch_id", "content_id") == {1: "CT-7", 2: "CT-0000", 3: "CT-0000", 4: "CT-0000", 5: "CT-7"}
    owners = spark.createDataFrame([(1, "opt_out"), (2, "opt_in"), (3, None)], "owner_id long, marketing_consent string")
    found = _values(targeting.contact_policy(touches, owners), "touch_id", "planned_cost", "is_high_pressure", "deliverable")
    cents = {k: None if v is None else Decimal(v) for k, v in {1: "0.18", 2: "0.18", 3: "6.50", 4: "0.05", 5: None}.items()}
    assert found == {1: (cents[1], 1, 0), 2: (cents[2], 0, 1), 3: (cents[3], 1, 1), 4: (cents[4], 0, 1), 5: (cents[5], 0, 0)}


def test_campaign_budget_pacing(spark):
    touches = [(1, "C1", 0, "delivered", "1.00"), (1, "C1", 0, "delivered", "1.00"), (2, "C1", 0, "failed", "0.50"), (3, "C1", 2, "delivered", None), (4, "C1", 3, "failed", "1.50"), (5, "C9", 0, "delivered", "2.00")]
    touches = spark.createDataFrame([(t, c, _at(d), s, None if x is None else Decimal(x)) for t, c, d, s, x in touches], "touch_id long, campaign_id string, touch_ts timestamp_ntz, touch_status string, touch_cost decimal(18,2)")
    campaigns = spark.createDataFrame([("C1", Decimal(9), DAY + timedelta(days=1), DAY + timedelta(days=2))], "campaign_id string, budget decimal(18,2), start_date date, end_date date")
    found = {(r[0], (r[1] - DAY).days): tuple(r)[2:] for r in pacing.campaign_budget_pacing(touches, campaigns).collect()}
    assert found == {
        ("C1", 0): (2, 1, *_money("1.50", "1.50", "9.00"), 0.1667, 0),
        ("C1", 2): (1, 1, *_money("0.00", "1.50", "9.00"), 0.1667, 1),
        ("C1", 3): (1, 0, *_money("1.50", "3.00", "9.00"), 0.3333, 0),
        ("C9", 0): (1, 1, *_money("2.00", "2.00"), None, None, 0),
    }


def test_touch_frequency_counts_weeks_from_monday(spark):
    """1 May 2025 is a Thursday: days 0 to 3 and day 4 lie in two weeks."""
    days = [(1, 0), (1, 1), (1, 2), (1, 3), (1, 3), (1, 4), (2, 3)]
    touches = [(i, o, "push", _at(d)) for i, (o, d) in enumerate(days)] + [(0, 1, "push", _at(0)), (99, 1, "sms", _at(0))]
    found = pacing.touch_frequency(spark.createDataFrame(touches, "touch_id long, owner_id long, channel string, touch_ts timestamp_ntz"))
    assert sorted(map(tuple, found.collect())) == [("push", "1", 2, 0.6667), ("push", "4+", 1, 0.3333), ("sms", "1", 1, 1.0)]


def test_renewals_lie_around_the_expiry(spark):
    """Terms expire on day 100: purchases renew from day 40 to day 130, after the term started."""
    bought = {1: 39, 2: 40, 3: 130, 4: 131, 5: 100, 6: 100, 7: 50}
    terms = [(o, o, "K1", DAY + timedelta(days=50 if o == 7 else 0), DAY + timedelta(days=100), "expired" if o == 6 else "active", "due_soon") for o in bought]
    terms.append((8, 5, "K2", DAY, DAY + timedelta(days=100), "active", "not_due"))
    terms = spark.createDataFrame(terms, "term_id long, owner_id long, product_id string, start_date date, expiry_date date, term_status string, renewal_window string")
    purchases = [(o, "K1", _at(d, 23), "refunded" if o == 5 else "paid") for o, d in bought.items()] * 2
    purchases = spark.createDataFrame(purchases, "owner_id long, product_id string, purchase_ts timestamp_ntz, purchase_status string")
    assert [tuple(r) for r in pacing.renewal_conversion(terms, purchases).collect()] == [("K1", "due_soon", 6, 2, 0.3333)]


def test_first_purchases_of_owners_observed_for_different_times(spark):
    """Owners 1 and 2 buy on days 2 and 5; owner 3 is observed for 3 days, owner 4 for 9; owner 5 bought before registering."""
    end = DAY + timedelta(days=9)
    owners = [(1, None, 0), (2, None, 0), (3, None, 6), (4, None, 0), (5, None, 3), (6, "referral", 0)]
    owners = spark.createDataFrame([(o, c, DAY + timedelta(days=d)) for o, c, d in owners], "owner_id long, acquisition_channel string, register_date date")
    bought = [(1, 2, "paid"), (1, 1, "refunded"), (1, 4, "paid"), (2, 5, "paid"), (4, 10, "paid"), (5, 1, "paid"), (9, 1, "paid"), (6, 9, "paid")]
    purchases = spark.createDataFrame([(o, _at(d, 23), s) for o, d, s in bought], "owner_id long, purchase_ts timestamp_ntz, purchase_status string")
    found = {tuple(r)[:4]: r.bought_share for r in buying.time_to_first_purchase(owners, purchases, end).collect()}
    assert found == pytest.approx({("unknown", 2, 4, 1): 0.25, ("unknown", 5, 2, 1): 1 - 0.75 * 0.5, ("referral", 9, 1, 1): 1.0})


def test_month_features_know_only_the_past(spark):
    """Snapshots on 1 June and 1 July: a login ingested late counts from July, and one of 31 days before does not."""
    june, july = date(2025, 6, 1), date(2025, 7, 1)
    owners = spark.createDataFrame([(1, DAY), (2, june)], "owner_id long, register_date date")
    stages = spark.createDataFrame([(1, DAY, "new_owner"), (1, DAY, "new_owner")], "owner_id long, month date, lifecycle_stage string")
    events = [(1, "app_login", 30, 30), (1, "app_login", 30, 30), (2, "app_login", 29, 31), (3, "app_login", 0, 0), (4, "content_click", 31, 31), (5, "push_unsubscribe", 40, 40)]
    events = spark.createDataFrame([(i, 1, n, _at(d), _at(k, 0)) for i, n, d, k in events], "event_id long, owner_id long, event_name string, event_ts timestamp_ntz, ingested_at timestamp_ntz")
    touches = spark.createDataFrame([(1, 1, _at(1), "delivered", 1), (2, 1, _at(31), "failed", 1)], "touch_id long, owner_id long, touch_ts timestamp_ntz, touch_status string, is_high_pressure_contact int")
    purchases = spark.createDataFrame([(1, 1, _at(61), "paid"), (2, 1, _at(0), "refunded")], "purchase_id long, owner_id long, purchase_ts timestamp_ntz, purchase_status string")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in buying.owner_month_features(owners, stages, events, touches, purchases, [july, june]).collect()}
    assert found == {
        (june, 1): ("new_owner", 31, 1, 0, 0, 1, 1, 1, 1, 1),
        (july, 1): (None, 61, 0, 0, 0, 30, 0, 1, 1, 1),
        (july, 2): (None, 30, 0, 0, 0, None, 0, 0, 0, 0),
    }
