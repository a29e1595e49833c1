"""Owner lifecycle milestones, the eight-stage funnel and the north-star rate.

Events are first reduced to distinct (owner, event name, calendar date) rows.
That map-side aggregate removes replayed rows and collapses very active
owners (a fleet account can hold a tenth of all events) before any join on
the owner key, so no task receives one owner's raw event history.

Joins on owners and touches are told to shuffle (``hint("merge")``): compressed files
of short rows look small, and Spark would broadcast millions of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownerpulse.functions.columns import count_where, ever, exact_ratio

MILESTONES = [
    "d7_login",
    "d30_core_feature",
    "reached_by_campaign",
    "purchase_intent",
    "placed_order",
    "paid_order",
    "renewal_base",
]

# Funnel stage labels, in order; stage k > 1 requires the first k-1 milestones.
FUNNEL_STAGES = [
    "01_registered_users",
    "02_d7_login",
    "03_d30_core_feature",
    "04_campaign_reached",
    "05_purchase_intent",
    "06_order_created",
    "07_paid_order",
    "08_paid_with_active_subscription",
]

NORTH_STAR_EVENTS = ["feature_use", "purchase_intent", "order_create"]


def event_days(app_events: DataFrame, names: list[str]) -> DataFrame:
    """Distinct (owner_id, event_name, event_date) for the given event names."""
    return (
        app_events.where(F.col("event_name").isin(names))
        .select("owner_id", "event_name", F.to_date("event_ts").alias("event_date"))
        .distinct()
    )


MILESTONE_EVENTS = ["app_login", "feature_use", "purchase_intent"]
EVENT_MILESTONES = ["d7_login", "d30_core_feature", "purchase_intent"]


def event_milestones(owners: DataFrame, app_events: DataFrame) -> DataFrame:
    """(owner_id, d7_login, d30_core_feature, purchase_intent) for owners with matching events."""
    return milestones_of_days(owners, event_days(app_events, MILESTONE_EVENTS))


def milestones_of_days(owners: DataFrame, days: DataFrame) -> DataFrame:
    """``event_milestones`` from the days of ``event_days``; repeated days change nothing."""
    base = owners.select("owner_id", "register_date")
    offset = F.datediff("event_date", "register_date")
    name = F.col("event_name")
    return (
        days.join(base.hint("merge"), "owner_id")
        .groupBy("owner_id")
        .agg(
            ever((name == "app_login") & offset.between(0, 7)).alias("d7_login"),
            ever((name == "feature_use") & offset.between(0, 30)).alias("d30_core_feature"),
            ever(name == "purchase_intent").alias("purchase_intent"),
        )
    )


def account_milestones(touches: DataFrame, purchases: DataFrame, service_terms: DataFrame) -> list[DataFrame]:
    """Per-owner flags from touches, purchases and service terms (no time bound)."""
    reached = (
        touches.where(F.col("touch_status") == "delivered")
        .select("owner_id")
        .distinct()
        .withColumn("reached_by_campaign", F.lit(1))
    )
    orders = purchases.groupBy("owner_id").agg(
        F.lit(1).alias("placed_order"),
        ever(F.col("purchase_status") == "paid").alias("paid_order"),
    )
    renewals = (
        service_terms.where(
            (F.col("term_status") == "active")
            & F.col("renewal_window").isin("due_soon", "renewal_due")
        )
        .select("owner_id")
        .distinct()
        .withColumn("renewal_base", F.lit(1))
    )
    return [reached, orders, renewals]


def combine_milestones(owners: DataFrame, parts: list[DataFrame]) -> DataFrame:
    """Left-join flag parts to every owner; a missing flag is 0."""
    out = owners.select("owner_id")
    for part in parts:
        out = out.join(part.hint("merge"), "owner_id", "left")
    return out.select(
        "owner_id", *[F.coalesce(F.col(m), F.lit(0)).cast("int").alias(m) for m in MILESTONES]
    )


def owner_milestones(
    owners: DataFrame,
    app_events: DataFrame,
    touches: DataFrame,
    purchases: DataFrame,
    service_terms: DataFrame,
) -> DataFrame:
    """Seven 0/1 lifecycle flags for every owner.

    ``d7_login`` and ``d30_core_feature`` look at offsets 0..7 and 0..30 days
    from registration; the other five have no time bound.  Flags are
    independent of each other and of time order.
    """
    parts = [event_milestones(owners, app_events), *account_milestones(touches, purchases, service_terms)]
    return combine_milestones(owners, parts)


def lifecycle_funnel(milestones: DataFrame) -> DataFrame:
    """Eight funnel rows from the milestone flags, as a cumulative AND.

    All eight counts come from one aggregate pass; the step rate divides by the
    previous stage, which is carried along, so no window over the rows is needed.
    """
    conds = []
    acc = None
    for m in MILESTONES:
        c = F.col(m) == 1
        acc = c if acc is None else (acc & c)
        conds.append(acc)
    counts = milestones.agg(
        F.count(F.lit(1)).alias("s0"),
        *[count_where(c).alias(f"s{i + 1}") for i, c in enumerate(conds)],
    )
    rows = [
        F.struct(
            F.lit(label).alias("stage"),
            F.col(f"s{i}").alias("users"),
            (F.col(f"s{i - 1}") if i > 0 else F.lit(None).cast("bigint")).alias("prev_users"),
        )
        for i, label in enumerate(FUNNEL_STAGES)
    ]
    stacked = counts.select(F.col("s0").alias("registered"), F.inline(F.array(*rows)))
    return stacked.select(
        "stage",
        F.col("users").cast("bigint").alias("users"),
        exact_ratio("users", "registered", 4).alias("rate_of_registered"),
        exact_ratio("users", "prev_users", 4).alias("step_conversion_rate"),
    )


def north_star_rate(owners: DataFrame, app_events: DataFrame, days: int = 30) -> DataFrame:
    """Share of all owners with a core feature use, intent or order at offset 0..days.

    Not rounded; null when there are no owners.
    """
    base = owners.select("owner_id", "register_date")
    active = (
        event_days(app_events, NORTH_STAR_EVENTS)
        .join(base.hint("merge"), "owner_id")
        .where(F.datediff("event_date", "register_date").between(0, days))
        .select("owner_id")
        .distinct()
        .withColumn("active", F.lit(1))
    )
    return (
        base.join(active.hint("merge"), "owner_id", "left")
        .agg(F.try_divide(F.count("active").cast("double"), F.count(F.lit(1)).cast("double")).alias("north_star_rate"))
    )
