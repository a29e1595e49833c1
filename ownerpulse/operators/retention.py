"""Weekly retention of monthly registration cohorts over the first 30 days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ownerpulse.functions.columns import exact_ratio

ACTIVITY_EVENTS = ["app_login", "feature_use", "content_click", "purchase_intent", "order_create"]

# Activity windows: label and inclusive day-offset range from registration.
RETENTION_WINDOWS = [
    ("W1_D0_6", 0, 6),
    ("W2_D7_13", 7, 13),
    ("W3_D14_20", 14, 20),
    ("W4_D21_30", 21, 30),
]


def _window_label(offset):
    expr = None
    for label, lo, hi in RETENTION_WINDOWS:
        cond = offset.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def cohort_retention(owners: DataFrame, app_events: DataFrame) -> DataFrame:
    """Distinct active owners per (cohort month, activity window).

    Windows without activity give no row; ``indexed_to_w1`` divides by the
    cohort's earliest window present.
    """
    base = owners.select("owner_id", "register_date")
    days = (
        app_events.where(F.col("event_name").isin(ACTIVITY_EVENTS))
        .select("owner_id", F.to_date("event_ts").alias("event_date"))
        .distinct()
    )
    active = (
        days.join(base.hint("merge"), "owner_id")
        .select(
            "owner_id",
            F.date_format("register_date", "yyyy-MM").alias("cohort_month"),
            _window_label(F.datediff("event_date", "register_date")).alias("activity_window"),
        )
        .where(F.col("activity_window").isNotNull())
        .distinct()
        .groupBy("cohort_month", "activity_window")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    sizes = base.groupBy(F.date_format("register_date", "yyyy-MM").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("cohort_users")
    )
    first = Window.partitionBy("cohort_month").orderBy("activity_window")
    return (
        active.join(sizes, "cohort_month")
        .withColumn("first_active", F.first("active_users").over(first))
        .select(
            "cohort_month",
            "activity_window",
            F.col("cohort_users").cast("bigint"),
            F.col("active_users").cast("bigint"),
            exact_ratio("active_users", "cohort_users", 4).alias("retention_rate"),
            exact_ratio("active_users", "first_active", 4).alias("indexed_to_w1"),
        )
    )


def retention_average(retention: DataFrame) -> DataFrame:
    """Unweighted mean of the cohorts' rounded rates per window (not re-rounded)."""
    return retention.groupBy("activity_window").agg(
        F.avg("retention_rate").alias("retention_rate"),
        F.count(F.lit(1)).cast("bigint").alias("cohorts"),
    )


def retention_matrix(retention: DataFrame) -> DataFrame:
    """Cohort by window; a window without a row stays null."""
    labels = [w[0] for w in RETENTION_WINDOWS]
    return (
        retention.groupBy("cohort_month")
        .pivot("activity_window", labels)
        .agg(F.first("retention_rate"))
        .select("cohort_month", *[F.col(x).cast("double").alias(x) for x in labels])
    )


def activity_gaps(app_events: DataFrame) -> DataFrame:
    """(owner_id, return_date, gap): every distinct activity day and the days since the owner's previous one.

    ``gap`` is null on an owner's first activity day.  The window runs over
    one owner's distinct activity days, so a very active owner contributes at
    most one row per day.
    """
    days = (
        app_events.where(F.col("event_name").isin(ACTIVITY_EVENTS))
        .select("owner_id", F.to_date("event_ts").alias("event_date"))
        .distinct()
    )
    prev = Window.partitionBy("owner_id").orderBy("event_date")
    gaps = days.withColumn("gap", F.datediff("event_date", F.lag("event_date").over(prev)))
    return gaps.select("owner_id", F.col("event_date").alias("return_date"), "gap")


def churn_reactivation(owners: DataFrame, app_events: DataFrame, gap_days: int = 30) -> DataFrame:
    """Owners who went ``gap_days`` or more without activity and then came back, per acquisition channel.

    Activity days are the distinct calendar days with an activity event; a
    reactivation is a gap of at least ``gap_days`` days between two
    consecutive activity days.  The window runs over one owner's distinct
    days, so a very active owner contributes at most one row per day.
    Owners with a null channel are grouped as 'unknown'; unknown owners are
    left out.
    """
    gaps = activity_gaps(app_events)
    per_owner = gaps.groupBy("owner_id").agg(
        F.count_if(F.col("gap") >= gap_days).cast("bigint").alias("reactivations")
    )
    channel = F.coalesce(F.col("acquisition_channel"), F.lit("unknown")).alias("acquisition_channel")
    j = owners.select("owner_id", channel).join(per_owner, "owner_id")
    g = j.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("active_owners"),
        F.count_if(F.col("reactivations") > 0).cast("bigint").alias("reactivated_owners"),
        F.sum("reactivations").cast("bigint").alias("reactivations"),
    )
    return g.select(
        "acquisition_channel", "active_owners", "reactivated_owners", "reactivations",
        exact_ratio("reactivated_owners", "active_owners", 4).alias("reactivation_rate"),
    )


def reactivation_by_last_touch(
    owners: DataFrame, app_events: DataFrame, touches: DataFrame, gap_days: int = 30
) -> DataFrame:
    """Reactivations of registered owners by the channel of the owner's last delivered touch before the return day.

    An as-of lookup without pairs: each owner's touch days (with the day's
    last channel by time and touch id) and return days are stacked and one
    window over the owner's distinct days carries the latest earlier touch
    channel forward.  A return with no earlier delivered touch counts under
    'none'.
    """
    returns = activity_gaps(app_events).where(F.col("gap") >= gap_days).join(owners.select("owner_id"), "owner_id", "left_semi")
    delivered = (
        touches.where(F.col("touch_status") == "delivered")
        .select("touch_id", "owner_id", "channel", "touch_ts")
        .dropDuplicates(["touch_id"])
    )
    touch_days = delivered.groupBy("owner_id", F.to_date("touch_ts").alias("d")).agg(
        F.max_by("channel", F.struct("touch_ts", "touch_id")).alias("channel")
    )
    stacked = touch_days.select("owner_id", "d", "channel", F.lit(0).alias("is_return")).unionByName(
        returns.select(
            "owner_id", F.col("return_date").alias("d"), F.lit(None).cast("string").alias("channel"),
            F.lit(1).alias("is_return"),
        )
    )
    # On a shared day the return sorts first, so only strictly earlier touch days count.
    earlier = Window.partitionBy("owner_id").orderBy("d", F.desc("is_return")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    tagged = stacked.withColumn("last_channel", F.last("channel", ignorenulls=True).over(earlier))
    r = tagged.where(F.col("is_return") == 1).select(
        "owner_id", F.coalesce("last_channel", F.lit("none")).alias("last_touch_channel")
    )
    return r.groupBy("last_touch_channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("reactivations"),
        F.count_distinct("owner_id").cast("bigint").alias("reactivated_owners"),
    )
