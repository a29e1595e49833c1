"""Cohort revenue curves, campaign budget pacing, contact frequency and renewal conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ownerpulse.functions.columns import count_where, exact_ratio, money_sum


def _month_index(d) -> F.Column:
    return F.year(d) * 12 + F.month(d)


def cohort_revenue_curve(owners: DataFrame, purchases: DataFrame, horizon_months: int | None = None) -> DataFrame:
    """Paid revenue per monthly registration cohort by calendar months since registration.

    One row per cohort and month offset from 0 to the last purchase month, or to
    ``horizon_months`` where that is given and comes first.  Revenue is
    exact; ``revenue_per_owner`` is the cumulative revenue over all owners
    of the cohort, rounded half up to cents.
    """
    base = owners.select(
        "owner_id", F.date_format("register_date", "yyyy-MM").alias("cohort_month"),
        _month_index(F.col("register_date")).alias("reg_month"),
    )
    paid = purchases.where(F.col("purchase_status") == "paid").select(
        "owner_id", "gross_revenue", _month_index(F.to_date("purchase_ts")).alias("buy_month")
    )
    last = paid.agg(F.max("buy_month")).collect()[0][0]
    sizes = base.groupBy("cohort_month", "reg_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    reached = F.lit(last if last is not None else -1) - F.col("reg_month")
    if horizon_months is not None:
        reached = F.least(F.lit(horizon_months), reached)
    offsets = F.when(reached >= 0, F.sequence(F.lit(0), reached)).otherwise(F.array().cast("array<int>"))
    grid = sizes.select("cohort_month", "cohort_users", F.explode(offsets).alias("month_offset"))
    monthly = (
        paid.join(base, "owner_id")
        .withColumn("month_offset", F.col("buy_month") - F.col("reg_month"))
        .where(F.col("month_offset") >= 0)
        .groupBy("cohort_month", "month_offset")
        .agg(F.count_distinct("owner_id").alias("buyers"), money_sum("gross_revenue").alias("paid_revenue"))
    )
    upto = Window.partitionBy("cohort_month").orderBy("month_offset").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast(T.DecimalType(20, 2))
    j = grid.join(monthly, ["cohort_month", "month_offset"], "left").withColumn(
        "paid_revenue", F.coalesce("paid_revenue", zero)
    )
    j = j.withColumn("cumulative_revenue", F.sum("paid_revenue").over(upto).cast(T.DecimalType(20, 2)))
    return j.select(
        "cohort_month",
        F.col("month_offset").cast("int"),
        F.col("cohort_users").cast("bigint"),
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        "paid_revenue",
        "cumulative_revenue",
        exact_ratio("cumulative_revenue", "cohort_users", 2, in_scale=2).alias("revenue_per_owner"),
    )


def campaign_budget_pacing(touches: DataFrame, campaign_catalog: DataFrame) -> DataFrame:
    """Daily touches, deliveries and spend per campaign against its budget.

    Spend is the exact sum of touch cost over distinct touches of any status;
    the running total is cumulative over the campaign's days with touches.
    """
    t = touches.select("touch_id", "campaign_id", "touch_ts", "touch_status", "touch_cost").dropDuplicates(["touch_id"])
    daily = t.groupBy("campaign_id", F.to_date("touch_ts").alias("touch_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("touches"),
        count_where(F.col("touch_status") == "delivered").alias("delivered"),
        F.coalesce(money_sum("touch_cost"), F.lit(0).cast(T.DecimalType(20, 2))).alias("spend"),
    )
    upto = Window.partitionBy("campaign_id").orderBy("touch_date").rowsBetween(Window.unboundedPreceding, 0)
    daily = daily.withColumn("cumulative_spend", F.sum("spend").over(upto).cast(T.DecimalType(20, 2)))
    cat = campaign_catalog.select("campaign_id", "budget", "start_date", "end_date")
    j = daily.join(cat, "campaign_id", "left")
    return j.select(
        "campaign_id",
        "touch_date",
        "touches",
        "delivered",
        "spend",
        "cumulative_spend",
        "budget",
        exact_ratio("cumulative_spend", "budget", 4, in_scale=2).alias("budget_used_share"),
        F.coalesce(F.col("touch_date").between(F.col("start_date"), F.col("end_date")), F.lit(False))
        .cast("int")
        .alias("in_flight"),
    )


# Buckets of touches per owner, week and channel; the last one is open-ended.
FREQUENCY_BUCKETS = ["1", "2", "3", "4+"]


def touch_frequency(touches: DataFrame) -> DataFrame:
    """How often owners are contacted: owner-weeks by touches received in the week, per channel.

    Distinct touches (any status) are counted per (owner, ISO week starting
    Monday, channel) and bucketed 1, 2, 3, 4+; ``share`` is the bucket's owner-weeks
    over the channel's owner-weeks, rounded half up to 4 places.
    """
    t = touches.select("touch_id", "owner_id", "channel", "touch_ts").dropDuplicates(["touch_id"])
    per_week = t.groupBy("owner_id", F.date_trunc("week", "touch_ts").cast("date").alias("week"), "channel").agg(
        F.count(F.lit(1)).alias("n")
    )
    bucket = F.when(F.col("n") >= 4, F.lit("4+")).otherwise(F.col("n").cast("string"))
    g = per_week.groupBy("channel", bucket.alias("touches_in_week")).agg(
        F.count(F.lit(1)).cast("bigint").alias("owner_weeks")
    )
    totals = g.groupBy("channel").agg(F.sum("owner_weeks").alias("channel_owner_weeks"))
    return g.join(totals, "channel").select(
        "channel",
        "touches_in_week",
        "owner_weeks",
        exact_ratio("owner_weeks", "channel_owner_weeks", 4).alias("share"),
    )


def renewal_conversion(
    service_terms: DataFrame, purchases: DataFrame, before_days: int = 60, after_days: int = 30
) -> DataFrame:
    """Share of active terms in their renewal window that a paid purchase of the same product renewed.

    A term counts as renewed when its owner has a paid purchase of the term's
    product dated after the term started and from ``before_days`` before to
    ``after_days`` after its expiry.  Purchases are first reduced to distinct
    (owner, product, day), so a busy owner joins as few rows.
    """
    terms = service_terms.where(
        (F.col("term_status") == "active") & F.col("renewal_window").isin("due_soon", "renewal_due")
    ).select("term_id", "owner_id", "product_id", "start_date", "expiry_date", "renewal_window")
    bought = (
        purchases.where(F.col("purchase_status") == "paid")
        .select("owner_id", "product_id", F.to_date("purchase_ts").alias("purchase_date"))
        .distinct()
    )
    hit = (
        terms.join(bought, ["owner_id", "product_id"])
        .where(
            (F.col("purchase_date") > F.col("start_date"))
            & F.col("purchase_date").between(
                F.date_sub("expiry_date", before_days), F.date_add("expiry_date", after_days)
            )
        )
        .select("term_id")
        .distinct()
        .withColumn("renewed", F.lit(1))
    )
    g = terms.join(hit, "term_id", "left").groupBy("product_id", "renewal_window").agg(
        F.count(F.lit(1)).cast("bigint").alias("terms"),
        F.count("renewed").cast("bigint").alias("renewed_terms"),
    )
    return g.select(
        "product_id", "renewal_window", "terms", "renewed_terms",
        exact_ratio("renewed_terms", "terms", 4).alias("renewal_rate"),
    )
