"""Derived owner, vehicle, order, term and contact attributes re-computed from the raw tables.

These re-state business rules on a user's own tables: vehicle age and
warranty, rule-based scores, order economics, service terms, renewal windows,
call outcomes, lead follow-up and gap-free event numbering.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ownerpulse.functions.columns import clamp
from ownerpulse.functions.ranking import global_positions
from ownerpulse.operators.features import primary_vehicle

# Vehicle age buckets: label and inclusive upper bound in days (the last is open).
AGE_BUCKETS = [("0-30d", 30), ("31-90d", 90), ("91-180d", 180), ("181-365d", 365), ("366d+", None)]
WARRANTY_MONTHS = 36

# Rule-based propensity: base, per-category additions and the other weights.
PROPENSITY_BASE = 0.13
TIER_WEIGHTS = {"T1": 0.035, "T2": 0.024, "T3": 0.008, "T4": -0.006}
ACQUISITION_WEIGHTS = {
    "referral": 0.036,
    "service_center": 0.020,
    "dealer_qr": 0.018,
    "brand_app": 0.016,
    "owner_message": 0.014,
    "app_store": 0.002,
}
STAGE_WEIGHTS = {
    "new_owner": 0.040,
    "active_owner": 0.034,
    "service_due": 0.028,
    "renewal_due": 0.026,
    "dormant": -0.025,
}
EV_BONUS = 0.018
SESSION_WEIGHT, SESSION_CAP = 0.006, 0.07
CHURN_WEIGHT = 0.045
PROPENSITY_RANGE = (0.03, 0.62)

_D = T.DecimalType(20, 6)


def owner_profile(owners: DataFrame, owner_features: DataFrame, owner_vehicles: DataFrame) -> DataFrame:
    """Owners with a feature row, their primary vehicle (smallest id) and an ``is_ev`` flag."""
    vehicle = primary_vehicle(owner_vehicles).select("owner_id", "energy_type", "has_advanced_driver_assist")
    j = owners.join(owner_features, "owner_id").join(vehicle, "owner_id", "left")
    return j.withColumn("is_ev", F.coalesce(F.col("energy_type").isin("EV", "PHEV"), F.lit(False)))


def vehicle_age_features(owner_vehicles: DataFrame, owners: DataFrame) -> DataFrame:
    """Vehicle age at registration, its bucket and remaining warranty months."""
    j = owner_vehicles.select("vehicle_id", "owner_id", "purchase_date").join(
        owners.select("owner_id", "register_date"), "owner_id", "left"
    )
    age = F.datediff("register_date", "purchase_date")
    bucket = None
    for label, hi in AGE_BUCKETS:
        if hi is None:
            bucket = bucket.otherwise(F.lit(label))
        else:
            bucket = F.when(age <= hi, F.lit(label)) if bucket is None else bucket.when(age <= hi, F.lit(label))
    warranty = F.greatest(F.lit(0), F.lit(WARRANTY_MONTHS) - F.floor(age / 30).cast("int"))
    return j.select(
        "vehicle_id",
        "owner_id",
        age.cast("int").alias("vehicle_age_days"),
        F.when(age.isNotNull(), bucket).alias("vehicle_age_bucket"),
        F.when(age.isNotNull(), warranty).cast("int").alias("warranty_remaining_months"),
    )


def _dec(x: str) -> Column:
    return F.lit(Decimal(x)).cast(_D)


def affinity_and_churn(profile: DataFrame) -> DataFrame:
    """Rule affinity and churn scores without noise, in exact decimal arithmetic, to 4 places."""
    def bonus(cond, amount):
        return F.when(cond, _dec(amount)).otherwise(_dec("0"))

    raw = (
        _dec("0.35")
        + bonus(F.col("city_tier") == "T1", "0.05")
        + bonus(F.col("is_ev"), "0.07")
        + bonus(F.col("acquisition_channel") == "referral", "0.04")
        + F.col("app_sessions_30d").cast(_D) * _dec("0.02")
    )
    affinity = clamp(raw, Decimal("0.02"), Decimal("0.98"))
    churn = clamp(_dec("0.62") - affinity + bonus(F.col("lifecycle_stage") == "dormant", "0.18"),
                  Decimal("0.02"), Decimal("0.98"))
    return profile.select(
        "owner_id",
        F.round(affinity, 4).cast("double").alias("rule_affinity_score"),
        F.round(churn, 4).cast("double").alias("rule_churn_score"),
    )


def _lookup(weights: dict[str, float], column: str) -> Column:
    pairs = []
    for k, v in weights.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(column)), F.lit(0.0))


def rule_propensity(profile: DataFrame) -> DataFrame:
    """Baseline purchase propensity from tier, acquisition, stage, energy, sessions and churn."""
    score = (
        F.lit(PROPENSITY_BASE)
        + _lookup(TIER_WEIGHTS, "city_tier")
        + _lookup(ACQUISITION_WEIGHTS, "acquisition_channel")
        + _lookup(STAGE_WEIGHTS, "lifecycle_stage")
        + F.when(F.col("is_ev"), F.lit(EV_BONUS)).otherwise(F.lit(0.0))
        + F.least(F.lit(SESSION_WEIGHT) * F.col("app_sessions_30d"), F.lit(SESSION_CAP))
        - F.lit(CHURN_WEIGHT) * F.col("churn_risk_score")
    )
    return profile.select("owner_id", clamp(score, *PROPENSITY_RANGE).cast("double").alias("rule_score"))


def order_economics(purchases: DataFrame, offer_catalog: DataFrame) -> DataFrame:
    """Expected revenue, cost and margin from the catalogue, and whether the stored figures agree.

    Revenue is list price x (1 - discount) in decimal arithmetic (the discount is taken
    at its written decimal value), rounded half to even to cents as the shop does.
    """
    cat = offer_catalog.select("product_id", "list_price", F.col("unit_cost").alias("cat_cost"))
    j = purchases.select("purchase_id", "product_id", "discount_rate", "gross_revenue", "unit_cost", "gross_margin").join(
        cat, "product_id", "left"
    )
    discount = F.col("discount_rate").cast("string").cast(T.DecimalType(20, 10))
    revenue = F.bround(F.col("list_price") * (F.lit(Decimal(1)) - discount), 2).cast(T.DecimalType(18, 2))
    cost = F.col("cat_cost").cast(T.DecimalType(18, 2))
    margin = (revenue - cost).cast(T.DecimalType(18, 2))
    same = (revenue == F.col("gross_revenue")) & (cost == F.col("unit_cost")) & (margin == F.col("gross_margin"))
    return j.select(
        "purchase_id",
        revenue.alias("expected_revenue"),
        cost.alias("expected_cost"),
        margin.alias("expected_margin"),
        F.coalesce(same, F.lit(False)).cast("int").alias("matches_stored"),
    )


def subscription_terms(purchases: DataFrame, offer_catalog: DataFrame, owners: DataFrame) -> DataFrame:
    """One active term per purchase (paid or refunded) of a product with a term length."""
    cat = (
        offer_catalog.where(F.col("subscription_months") > 0).select("product_id", "subscription_months")
    )
    start = F.to_date("purchase_ts")
    j = purchases.select("purchase_id", "owner_id", "product_id", "purchase_ts").join(cat, "product_id").join(
        owners.select("owner_id", "lifecycle_stage"), "owner_id", "left"
    )
    return j.select(
        "purchase_id",
        "owner_id",
        "product_id",
        start.alias("start_date"),
        F.add_months(start, F.col("subscription_months")).alias("expiry_date"),
        F.when(F.col("lifecycle_stage") == "renewal_due", F.lit("renewal_due")).otherwise(F.lit("new_purchase")).alias(
            "renewal_window"
        ),
        F.lit("active").alias("term_status"),
    )


def renewal_windows(owners: DataFrame, owner_features: DataFrame, min_days: int = 15, due_soon_days: int = 60) -> DataFrame:
    """Existing-term expiry (registration + max(15, due days)) and its renewal window."""
    j = owners.select("owner_id", "register_date").join(owner_features.select("owner_id", "renewal_due_days"), "owner_id")
    due = F.col("renewal_due_days")
    return j.select(
        "owner_id",
        F.date_add("register_date", F.greatest(F.lit(min_days), due)).alias("expiry_date"),
        F.when(due <= due_soon_days, F.lit("due_soon")).otherwise(F.lit("not_due")).alias("renewal_window"),
    )


def contact_outcomes(call_contacts: DataFrame, touches: DataFrame, app_events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each call's outcome: converted, interested, refused or unreached (first that applies).

    Converted means some purchase is attributed to a touch of the same owner
    ranked at or before this call's touch, i.e. the owner's lowest purchased
    touch rank is at most this rank, so one minimum per owner replaces a
    pairwise comparison.
    """
    t = touches.select("touch_id", "owner_id", "touch_rank").dropDuplicates(["touch_id"])
    bought = (
        purchases.where(F.col("attributed_touch_id").isNotNull())
        .select(F.col("attributed_touch_id").alias("touch_id"))
        .distinct()
        .join(t, "touch_id")
        .groupBy("owner_id")
        .agg(F.min("touch_rank").alias("first_bought_rank"))
    )
    intent = (
        app_events.where((F.col("event_name") == "purchase_intent") & F.col("touch_id").isNotNull())
        .select("touch_id")
        .distinct()
        .withColumn("intended", F.lit(True))
    )
    c = (
        call_contacts.select("contact_id", "touch_id", "contact_status")
        .join(t.withColumnRenamed("owner_id", "touch_owner"), "touch_id", "left")
        .join(bought.withColumnRenamed("owner_id", "touch_owner"), "touch_owner", "left")
        .join(intent, "touch_id", "left")
    )
    outcome = (
        F.when(F.col("first_bought_rank") <= F.col("touch_rank"), F.lit("converted"))
        .when(F.col("intended"), F.lit("interested"))
        .when(F.col("contact_status") == "reached", F.lit("refused"))
        .otherwise(F.lit("unreached"))
    )
    return c.select("contact_id", "touch_id", outcome.alias("derived_outcome"))


def lead_followup(dealer_leads: DataFrame, purchases: DataFrame) -> DataFrame:
    """First-contact date (creation + max(1, SLA hours rounded half to even)), converting purchase and status."""
    orders = (
        purchases.where(F.col("attributed_touch_id").isNotNull())
        .groupBy(F.col("attributed_touch_id").alias("touch_id"))
        .agg(F.min("purchase_id").alias("converted_purchase_id"))
    )
    hours = F.greatest(F.lit(1), F.bround("sla_hours", 0).cast("int"))
    first = F.when(F.col("sla_hours").isNotNull(), F.to_date(F.timestamp_add("HOUR", hours, F.col("created_at"))))
    j = dealer_leads.select("lead_id", "touch_id", "created_at", "sla_hours", "lead_status").join(orders, "touch_id", "left")
    return j.select(
        "lead_id",
        first.alias("first_contact_date"),
        "converted_purchase_id",
        F.when(F.col("converted_purchase_id").isNotNull(), F.lit("converted")).otherwise(F.col("lead_status")).alias(
            "derived_status"
        ),
    )


def sequence_events(app_events: DataFrame) -> DataFrame:
    """Gap-free numbering of distinct events in (owner, time, name, event id) order."""
    events = app_events.select("event_id", "owner_id", "event_ts", "event_name").dropDuplicates(["event_id"])
    pos = global_positions(events, ["owner_id", "event_ts", "event_name", "event_id"], position_col="seq_no")
    return pos.select("event_id", "seq_no")
