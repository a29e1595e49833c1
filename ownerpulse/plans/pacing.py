"""Jobs added beyond the core analyses: revenue curves, budget pacing, segment lift, contact frequency, renewals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ownerpulse.operators import experiments, pacing
from ownerpulse.plans.experiments import experiment_user_metrics
from ownerpulse.sources.tables import Tables


def cohort_revenue_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pacing.cohort_revenue_curve(t.owners, t.purchases)


def campaign_budget_pacing(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pacing.campaign_budget_pacing(t.touches, t.campaign_catalog)


def experiment_segment_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return experiments.segment_significance(experiment_user_metrics(spark, tables_dir), t.owners)


def touch_frequency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pacing.touch_frequency(Tables(spark, tables_dir).touches)


def renewal_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pacing.renewal_conversion(t.service_terms, t.purchases)
