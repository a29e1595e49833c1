"""Data-quality and operations jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ownerpulse.operators import operations, quality
from ownerpulse.sources.schemas import RAW_TABLES
from ownerpulse.sources.sinks import store_report
from ownerpulse.sources.tables import Tables


def _all(t: Tables) -> dict[str, DataFrame]:
    return {name: t.read(name) for name in RAW_TABLES}


def dq_users_have_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.dq_users_have_vehicle(t.owners, t.owner_vehicles)


def dq_event_after_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.dq_event_after_registration(t.app_events, t.owners)


def dq_order_touchpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.dq_order_touchpoint(t.purchases, t.touches)


def dq_order_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.dq_order_sequence(t.purchases, t.touches)


def dq_non_negative_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_non_negative_money(Tables(spark, tables_dir).purchases)


def dq_variant_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_variant_balance(Tables(spark, tables_dir).variant_assignments)


def dq_contact_pressure_guardrail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_contact_pressure_guardrail(Tables(spark, tables_dir).touches)


def dq_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_unique_key(_all(Tables(spark, tables_dir)))


def dq_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_foreign_keys(_all(Tables(spark, tables_dir)))


def dq_share_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_share_range(Tables(spark, tables_dir).variant_assignments)


def dq_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_accepted_values(_all(Tables(spark, tables_dir)))


def dq_denylist_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_denylist_scan(_all(Tables(spark, tables_dir)))


def quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven build checks, computed but not stored."""
    t = Tables(spark, tables_dir)
    return quality.data_quality_report(
        t.owners, t.owner_vehicles, t.app_events, t.touches, t.purchases, t.variant_assignments
    )


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the seven checks and store them as the data-quality table, replacing the earlier one."""
    return store_report(spark, quality_checks(spark, tables_dir), "data_quality_checks")


def call_reach_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.call_reach_rate(Tables(spark, tables_dir).call_contacts)


def lead_sla_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.lead_sla_rate(Tables(spark, tables_dir).dealer_leads)


def quality_pass_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.quality_pass_rate(quality_checks(spark, tables_dir))


def contact_pressure_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.contact_pressure_share(Tables(spark, tables_dir).touches)


def operations_scorecard(spark: SparkSession, tables_dir: str, checks: DataFrame | None = None) -> DataFrame:
    """All operations rates; ``checks`` may hold the quality checks when they are known already."""
    t = Tables(spark, tables_dir)
    checks = quality_checks(spark, tables_dir) if checks is None else checks
    return operations.operations_scorecard(
        operations.call_reach_rate(t.call_contacts),
        operations.lead_sla_rate(t.dealer_leads),
        operations.quality_pass_rate(checks),
        operations.contact_pressure_share(t.touches),
    )


def weakest_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.weakest_operations(operations_scorecard(spark, tables_dir))
