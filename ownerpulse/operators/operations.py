"""Operations scorecard: call reach, lead SLA, data-quality pass rates and contact pressure.

Every part has the columns (domain, metric, segment, numerator, denominator, rate, value).
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ownerpulse.functions.columns import count_where, exact_ratio
from ownerpulse.operators.quality import pressure_per_owner

SCORECARD_COLUMNS = ["domain", "metric", "segment", "numerator", "denominator", "rate", "value"]


def _card(df: DataFrame, domain: str, metric, segment, num, den, rate, value) -> DataFrame:
    def lit(x):
        return F.lit(x) if isinstance(x, str) else x

    return df.select(
        F.lit(domain).alias("domain"),
        lit(metric).cast("string").alias("metric"),
        lit(segment).cast("string").alias("segment"),
        num.cast("bigint").alias("numerator"),
        den.cast("bigint").alias("denominator"),
        rate.cast("double").alias("rate"),
        value.cast("double").alias("value"),
    )


def call_reach_rate(call_contacts: DataFrame) -> DataFrame:
    """Share of calls reached per campaign; value is mean talk seconds (unreached zeros included)."""
    g = call_contacts.groupBy("campaign_id").agg(
        count_where(F.col("contact_status") == "reached").alias("num"),
        F.count(F.lit(1)).alias("den"),
        F.sum("talk_seconds").alias("talk"),
        F.count("talk_seconds").alias("talk_n"),
    )
    return _card(
        g, "call_center", "reach_rate", F.col("campaign_id"), F.col("num"), F.col("den"),
        exact_ratio("num", "den", 4), exact_ratio("talk", "talk_n", 2),
    )


def lead_sla_rate(dealer_leads: DataFrame, hours: float = 24.0) -> DataFrame:
    """Share of leads first contacted within ``hours`` per lead type (null SLA is a miss); value is mean hours."""
    g = dealer_leads.groupBy("lead_type").agg(
        count_where(F.col("sla_hours") <= hours).alias("num"),
        F.count(F.lit(1)).alias("den"),
        F.avg(F.col("sla_hours").cast("decimal(18,6)")).alias("mean_hours"),
    )
    return _card(
        g, "dealer_lead", f"within_{int(hours)}h_sla_rate", F.col("lead_type"), F.col("num"), F.col("den"),
        exact_ratio("num", "den", 4), F.round("mean_hours", 2).cast("double"),
    )


def quality_pass_rate(checks: DataFrame) -> DataFrame:
    """Data-quality checks restated as pass rates (rate = 1 - rounded fail rate)."""
    rate = F.round(F.lit(Decimal(1)) - F.col("fail_rate").cast(T.DecimalType(20, 6)), 4)
    return _card(
        checks, "data_quality", F.col("check_name"), F.col("check_status"),
        F.col("checked_rows") - F.col("failed_rows"), F.col("checked_rows"), rate, F.col("failed_rows"),
    )


def contact_pressure_share(touches: DataFrame, minimum: int = 2) -> DataFrame:
    """Share of touched owners with ``minimum``+ high-pressure contacts; value is mean such contacts."""
    g = pressure_per_owner(touches).agg(
        count_where(F.col("pressure") >= minimum).alias("num"),
        F.count(F.lit(1)).alias("den"),
        F.sum("pressure").alias("total"),
    )
    return _card(
        g, "contact_policy", "high_pressure_contact_share", F.lit("all_users"), F.col("num"), F.col("den"),
        exact_ratio("num", "den", 4), exact_ratio("total", "den", 2),
    )


def operations_scorecard(*parts: DataFrame) -> DataFrame:
    """All scorecard rows stacked, unchanged."""
    return reduce(DataFrame.unionByName, [p.select(*SCORECARD_COLUMNS) for p in parts])


def weakest_operations(scorecard: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` lowest non-null rates outside contact policy, with readable labels.

    ``orderBy().limit()`` plans as a distributed top-k; the position window then
    runs over at most ``k`` rows.
    """
    order = [F.col("rate").asc(), F.col("domain").asc(), F.col("metric").asc(), F.col("segment").asc()]
    top = (
        scorecard.where((F.col("domain") != "contact_policy") & F.col("rate").isNotNull())
        .orderBy(*order)
        .limit(k)
    )
    return top.select(
        "domain",
        "metric",
        "segment",
        "rate",
        F.concat(F.col("domain"), F.lit(": "), F.col("metric"), F.lit(" / "), F.col("segment")).alias("label"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
    )
