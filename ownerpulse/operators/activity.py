"""How owners move and what they do over time: visits, stage changes and the weekly review."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ownerpulse.functions.columns import count_where, exact_ratio, money_sum

ACTIVE_EVENTS = ["app_login", "feature_use", "content_click", "purchase_intent", "order_create"]
INTENT_EVENTS = ["purchase_intent", "order_create"]


def _joined_visits(rows: DataFrame, keys: list[str], minutes: int) -> DataFrame:
    """Merge spans (start, end) of the same ``keys`` that are at most ``minutes`` apart."""
    in_order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    gap = F.col("session_start") > F.lag("session_end").over(in_order) + F.make_dt_interval(mins=F.lit(minutes))
    marked = rows.withColumn("_new", F.coalesce(gap, F.lit(False)).cast("int"))
    return (
        marked.withColumn("_visit", F.sum("_new").over(in_order))
        .groupBy(*keys, "_visit")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").cast("bigint").alias("events"),
            F.max("has_intent").alias("has_intent"),
        )
        .drop("_visit")
    )


def app_sessions(app_events: DataFrame, minutes: int = 30) -> DataFrame:
    """Visits: runs of an owner's distinct events with no gap of more than ``minutes``; deliveries of content don't count.

    Events are joined to visits per owner and day first, and those across
    midnight after that, so a shared account's log is spread over many tasks.
    """
    events = (
        app_events.where("event_name <> 'content_exposure'")
        .select("event_id", "owner_id", F.to_date("event_ts").alias("day"), "event_ts", "event_name")
        .repartition("owner_id", "day")
        .dropDuplicates(["owner_id", "day", "event_id"])
    )
    single = events.select(
        "owner_id",
        "day",
        F.col("event_ts").alias("session_start"),
        F.col("event_ts").alias("session_end"),
        F.lit(1).alias("events"),
        F.col("event_name").isin(INTENT_EVENTS).cast("int").alias("has_intent"),
    )
    daily = _joined_visits(single, ["owner_id", "day"], minutes).drop("day")
    return _joined_visits(daily, ["owner_id"], minutes).select("owner_id", "session_start", "session_end", "events", "has_intent")


def lifecycle_stage_transitions(snapshots: DataFrame) -> DataFrame:
    """Owners per month by the stage they had a month before and the one they have now; missing months aren't bridged."""
    known = snapshots.where("lifecycle_stage is not null").select("owner_id", "month", "lifecycle_stage")
    later = Window.partitionBy("owner_id").orderBy("month")
    moves = (
        known.repartition("owner_id")
        .dropDuplicates(["owner_id", "month"])
        .select(
            F.lead("month").over(later).alias("month"),
            F.add_months("month", 1).alias("next_month"),
            F.col("lifecycle_stage").alias("from_stage"),
            F.lead("lifecycle_stage").over(later).alias("to_stage"),
        )
        .where("month = next_month")
    )
    counts = moves.groupBy("month", "from_stage", "to_stage").agg(F.count(F.lit(1)).alias("owners"))
    all_from = F.sum("owners").over(Window.partitionBy("month", "from_stage")).cast("bigint")
    return counts.withColumn("from_owners", all_from).withColumn("transition_rate", exact_ratio("owners", "from_owners", 4))


def _week(when: str) -> Column:
    return F.to_date(F.trunc(F.to_date(when), "week")).alias("week_start")


def weekly_growth_review(
    owners: DataFrame, app_events: DataFrame, touches: DataFrame, purchases: DataFrame, dealer_leads: DataFrame, most_pressure: int = 3
) -> DataFrame:
    """Growth and its guardrails per week from Monday to Sunday; weeks in which nothing was counted are left out."""
    active = app_events.where(F.col("event_name").isin(ACTIVE_EVENTS)).select(_week("event_ts"), "owner_id").distinct()
    early = (
        app_events.select("event_id", "owner_id", "event_ts")
        .join(owners.select("owner_id", "register_date"), "owner_id")
        .where(F.to_date("event_ts") < F.col("register_date"))
        .dropDuplicates(["event_id"])
    )
    sent = touches.select("touch_id", "owner_id", "touch_ts", "touch_status", "is_high_pressure_contact").dropDuplicates(["touch_id"])
    in_time = Window.partitionBy("owner_id").orderBy("touch_ts", "touch_id")
    pressed = sent.where("is_high_pressure_contact = 1").withColumn("n", F.row_number().over(in_time)).where(F.col("n") <= most_pressure)
    count = F.count(F.lit(1))
    parts = [
        owners.groupBy(_week("register_date")).agg(count.alias("new_owners")),
        active.groupBy("week_start").agg(count.alias("active_owners")),
        sent.where("touch_status = 'delivered'").groupBy(_week("touch_ts")).agg(count.alias("delivered_touches")),
        purchases.groupBy(_week("purchase_ts")).agg(
            count_where(F.col("purchase_status") == "paid").alias("paid_orders"),
            money_sum(F.when(F.col("purchase_status") == "paid", F.col("gross_revenue"))).alias("paid_revenue"),
            count_where(F.least("gross_revenue", "unit_cost") < 0).alias("negative_orders"),
        ),
        dealer_leads.groupBy(_week("created_at")).agg(count.alias("leads"), count_where(F.col("sla_hours") <= 24).alias("in_time")),
        pressed.where(F.col("n") == most_pressure).groupBy(_week("touch_ts")).agg(count.alias("newly_over_contacted")),
        early.groupBy(_week("event_ts")).agg(count.alias("events_before_registration")),
    ]
    weeks = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    counts = ["new_owners", "active_owners", "delivered_touches", "paid_orders", "leads", "newly_over_contacted", "events_before_registration", "negative_orders"]
    total = weeks.where("week_start is not null").groupBy("week_start").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in [*counts, "in_time"]],
        F.coalesce(F.sum("paid_revenue"), F.lit(0)).cast("decimal(20,2)").alias("paid_revenue"),
    )
    return total.where(F.greatest(*counts) > 0).select(
        "week_start",
        *counts[:4],
        "paid_revenue",
        "leads",
        exact_ratio("in_time", "leads", 4).alias("lead_sla_rate"),
        *counts[5:],
    )

