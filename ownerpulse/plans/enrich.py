"""Enrichment, targeting and reach jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerpulse.operators import enrichment, experiments, targeting
from ownerpulse.sources.tables import Tables


def _profile(t: Tables) -> DataFrame:
    return enrichment.owner_profile(t.owners, t.owner_features, t.owner_vehicles)


def vehicle_age_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return enrichment.vehicle_age_features(t.owner_vehicles, t.owners)


def affinity_and_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrichment.affinity_and_churn(_profile(Tables(spark, tables_dir)))


def rule_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrichment.rule_propensity(_profile(Tables(spark, tables_dir)))


def campaign_targeting(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return targeting.campaign_targeting(_profile(t), t.campaign_catalog)


def channel_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    targeted = targeting.campaign_targeting(_profile(t), t.campaign_catalog)
    arms = experiments.experiment_owners(t.variant_assignments)
    return targeting.channel_plan(targeted, arms, t.campaign_catalog)


def campaign_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return targeting.campaign_content(t.touches, t.campaign_catalog)


def contact_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return targeting.contact_policy(t.touches, t.owners)


def order_economics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return enrichment.order_economics(t.purchases, t.offer_catalog)


def subscription_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return enrichment.subscription_terms(t.purchases, t.offer_catalog, t.owners)


def renewal_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return enrichment.renewal_windows(t.owners, t.owner_features)


def sequence_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrichment.sequence_events(Tables(spark, tables_dir).app_events)


def contact_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return enrichment.contact_outcomes(t.call_contacts, t.touches, t.app_events, t.purchases)


def lead_followup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return enrichment.lead_followup(t.dealer_leads, t.purchases)


def approx_channel_reach(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of touched and delivered owners per channel."""
    t = Tables(spark, tables_dir).touches
    delivered = F.when(F.col("touch_status") == "delivered", F.col("owner_id"))
    return t.groupBy("channel").agg(
        F.approx_count_distinct("owner_id", rsd).cast("bigint").alias("touched_users_approx"),
        F.approx_count_distinct(delivered, rsd).cast("bigint").alias("delivered_users_approx"),
    )


def approx_lead_sla_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of SLA hours per lead type."""
    leads = Tables(spark, tables_dir).dealer_leads.where(F.col("sla_hours").isNotNull())
    g = leads.groupBy("lead_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("leads"),
        F.percentile_approx("sla_hours", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return g.select(
        "lead_type",
        "leads",
        F.col("q")[0].cast("double").alias("sla_p50"),
        F.col("q")[1].cast("double").alias("sla_p90"),
        F.col("q")[2].cast("double").alias("sla_p99"),
    )
