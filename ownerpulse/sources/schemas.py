"""Declared schemas of the twelve raw tables of the owner app.

Timestamps are local wall-clock times without a zone (``timestamp_ntz``);
money is ``decimal(18,2)``; flags are ``int`` 0/1; ids are ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


OWNERS = _schema(
    ("owner_id", T.LongType()),
    ("register_date", T.DateType()),
    ("city_tier", T.StringType()),
    ("acquisition_channel", T.StringType()),
    ("lifecycle_stage", T.StringType()),
    ("marketing_consent", T.StringType()),
)

OWNER_VEHICLES = _schema(
    ("vehicle_id", T.LongType()),
    ("owner_id", T.LongType()),
    ("model_segment", T.StringType()),
    ("energy_type", T.StringType()),
    ("purchase_date", T.DateType()),
    ("vehicle_age_days", T.IntegerType()),
    ("vehicle_age_bucket", T.StringType()),
    ("has_advanced_driver_assist", T.IntegerType()),
    ("warranty_remaining_months", T.IntegerType()),
)

OWNER_FEATURES = _schema(
    ("owner_id", T.LongType()),
    ("trips_30d", T.IntegerType()),
    ("app_sessions_30d", T.IntegerType()),
    ("remote_commands_30d", T.IntegerType()),
    ("driving_score", T.DoubleType()),
    ("energy_efficiency_score", T.DoubleType()),
    ("service_due_days", T.IntegerType()),
    ("warranty_remaining_months", T.IntegerType()),
    ("renewal_due_days", T.IntegerType()),
    ("product_affinity_score", T.DoubleType()),
    ("churn_risk_score", T.DoubleType()),
)

VARIANT_ASSIGNMENTS = _schema(
    ("experiment_id", T.StringType()),
    ("owner_id", T.LongType()),
    ("variant", T.StringType()),
    ("assigned_at", T.DateType()),
)

TOUCHES = _schema(
    ("touch_id", T.LongType()),
    ("owner_id", T.LongType()),
    ("campaign_id", T.StringType()),
    ("product_id", T.StringType()),
    ("channel", T.StringType()),
    ("touch_ts", TS),
    ("touch_rank", T.IntegerType()),
    ("touch_status", T.StringType()),
    ("touch_cost", MONEY),
    ("is_high_pressure_contact", T.IntegerType()),
)

APP_EVENTS = _schema(
    ("event_id", T.LongType()),
    ("owner_id", T.LongType()),
    ("vehicle_id", T.LongType()),
    ("event_ts", TS),
    ("event_name", T.StringType()),
    ("content_id", T.StringType()),
    ("campaign_id", T.StringType()),
    ("product_id", T.StringType()),
    ("channel", T.StringType()),
    ("touch_id", T.LongType()),
    ("platform", T.StringType()),
    ("app_version", T.StringType()),
    ("props", T.StringType()),
    ("ingested_at", TS),
)

PURCHASES = _schema(
    ("purchase_id", T.LongType()),
    ("owner_id", T.LongType()),
    ("vehicle_id", T.LongType()),
    ("product_id", T.StringType()),
    ("campaign_id", T.StringType()),
    ("attributed_touch_id", T.LongType()),
    ("purchase_ts", TS),
    ("purchase_channel", T.StringType()),
    ("purchase_status", T.StringType()),
    ("discount_rate", T.DoubleType()),
    ("gross_revenue", MONEY),
    ("unit_cost", MONEY),
    ("gross_margin", MONEY),
)

SERVICE_TERMS = _schema(
    ("term_id", T.LongType()),
    ("owner_id", T.LongType()),
    ("product_id", T.StringType()),
    ("start_date", T.DateType()),
    ("expiry_date", T.DateType()),
    ("renewal_window", T.StringType()),
    ("term_status", T.StringType()),
    ("auto_renew_flag", T.IntegerType()),
)

CALL_CONTACTS = _schema(
    ("contact_id", T.LongType()),
    ("touch_id", T.LongType()),
    ("owner_id", T.LongType()),
    ("campaign_id", T.StringType()),
    ("product_id", T.StringType()),
    ("contact_ts", TS),
    ("contact_status", T.StringType()),
    ("talk_seconds", T.IntegerType()),
    ("contact_outcome", T.StringType()),
    ("agent_tier", T.StringType()),
)

DEALER_LEADS = _schema(
    ("lead_id", T.LongType()),
    ("touch_id", T.LongType()),
    ("owner_id", T.LongType()),
    ("vehicle_id", T.LongType()),
    ("campaign_id", T.StringType()),
    ("product_id", T.StringType()),
    ("lead_type", T.StringType()),
    ("created_at", TS),
    ("first_contact_at", TS),
    ("sla_hours", T.DoubleType()),
    ("lead_status", T.StringType()),
    ("converted_purchase_id", T.LongType()),
)

OFFER_CATALOG = _schema(
    ("product_id", T.StringType()),
    ("product_category", T.StringType()),
    ("product_name", T.StringType()),
    ("list_price", MONEY),
    ("unit_cost", MONEY),
    ("subscription_months", T.IntegerType()),
    ("is_bundle", T.BooleanType()),
    ("lifecycle_stage", T.StringType()),
)

CAMPAIGN_CATALOG = _schema(
    ("campaign_id", T.StringType()),
    ("campaign_name", T.StringType()),
    ("target_stage", T.StringType()),
    ("primary_product_id", T.StringType()),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
    ("primary_channel", T.StringType()),
    ("budget", MONEY),
    ("targeting_rule", T.StringType()),
    ("has_holdout", T.BooleanType()),
    ("content_ids", T.ArrayType(T.StringType(), True)),
)

# The twelve raw tables, in load order.
RAW_TABLES: dict[str, T.StructType] = {
    "owners": OWNERS,
    "owner_vehicles": OWNER_VEHICLES,
    "owner_features": OWNER_FEATURES,
    "variant_assignments": VARIANT_ASSIGNMENTS,
    "touches": TOUCHES,
    "app_events": APP_EVENTS,
    "purchases": PURCHASES,
    "service_terms": SERVICE_TERMS,
    "call_contacts": CALL_CONTACTS,
    "dealer_leads": DEALER_LEADS,
    "offer_catalog": OFFER_CATALOG,
    "campaign_catalog": CAMPAIGN_CATALOG,
}
