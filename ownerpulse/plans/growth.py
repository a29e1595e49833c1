"""Growth analysis jobs: funnel, north star and retention.

Each job takes a SparkSession and the folder holding the raw tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ownerpulse.operators import buying, funnel, retention
from ownerpulse.sources.tables import Tables


def owner_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return funnel.owner_milestones(t.owners, t.app_events, t.touches, t.purchases, t.service_terms)


def lifecycle_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.lifecycle_funnel(owner_milestones(spark, tables_dir))


def north_star_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return funnel.north_star_rate(t.owners, t.app_events)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return retention.cohort_retention(t.owners, t.app_events)


def retention_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.retention_average(cohort_retention(spark, tables_dir))


def retention_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.retention_matrix(cohort_retention(spark, tables_dir))


def churn_reactivation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return retention.churn_reactivation(t.owners, t.app_events)


def reactivation_by_last_touch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return retention.reactivation_by_last_touch(t.owners, t.app_events, t.touches)


def time_to_first_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return buying.time_to_first_purchase(t.owners, t.purchases)


def owner_month_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return buying.owner_month_features(t.owners, t.owner_stage_snapshots, t.app_events, t.touches, t.purchases)
