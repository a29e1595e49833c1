"""Jobs for planning and reviewing outreach: suppression, plan, visits, stage changes, increments, drift, weekly review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ownerpulse.operators import activity, contact_caps, drift, experiments, outreach, propensity
from ownerpulse.plans.experiments import experiment_user_metrics
from ownerpulse.plans.modeling import with_features
from ownerpulse.sources.tables import Tables


def contact_suppression_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return outreach.contact_suppression_list(t.owners, t.app_events, t.touches)


def outreach_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    suppressed = contact_suppression_list(spark, tables_dir)
    catalog = Tables(spark, tables_dir).offer_catalog
    return with_features(spark, tables_dir, lambda table: outreach.outreach_plan(propensity.routed(table), suppressed, catalog))


def app_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.app_sessions(Tables(spark, tables_dir).app_events)


def lifecycle_stage_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.lifecycle_stage_transitions(Tables(spark, tables_dir).owner_stage_snapshots)


def weekly_growth_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return activity.weekly_growth_review(t.owners, t.app_events, t.touches, t.purchases, t.dealer_leads)


def holdout_incrementality(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return experiments.holdout_incrementality(experiment_user_metrics(spark, tables_dir), t.variant_assignments, t.touches)


def model_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    owners = Tables(spark, tables_dir).owners
    return with_features(spark, tables_dir, lambda table: drift.model_feature_drift(table, owners))


def contact_cap_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return contact_caps.contact_cap_replay(t.touches, t.owners, t.app_events, t.purchases)
