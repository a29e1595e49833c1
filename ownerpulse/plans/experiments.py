"""Experiment jobs: assignment, per-owner outcomes, arm summary, z-test and guardrails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ownerpulse.operators import experiments
from ownerpulse.sources.tables import Tables


def assign_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiments.assign_variants(Tables(spark, tables_dir).owners)


def experiment_user_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return experiments.experiment_user_metrics(
        t.variant_assignments, t.touches, t.app_events, t.purchases, t.service_terms
    )


def experiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiments.experiment_summary(experiment_user_metrics(spark, tables_dir))


def experiment_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiments.experiment_significance(experiment_summary(spark, tables_dir))


def experiment_guardrails(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return experiments.experiment_guardrails(t.variant_assignments, t.touches, t.app_events)
