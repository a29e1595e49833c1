"""Experiment assignment, per-owner outcomes, arm summaries, z-test and guardrails.

Every arm figure is intention to treat: the denominator is assigned owners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ownerpulse.functions.columns import (
    count_where,
    exact_ratio,
    money_sum,
    stable_unit,
    two_sided_normal_p,
)
from ownerpulse.operators.funnel import event_days

DEFAULT_EXPERIMENT = "exp_owner_journey_2025"
# Arm weights of the owner-journey experiment, in assignment order.
DEFAULT_WEIGHTS = [("control", 0.43), ("treatment", 0.43), ("holdout", 0.14)]
Z_95 = 1.96


def experiment_owners(assignments: DataFrame, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """One (owner_id, variant, assigned_at) row per owner of ``experiment``.

    Rows equal in (experiment, owner) are copies, so one is kept.
    """
    return (
        assignments.where(F.col("experiment_id") == experiment)
        .select("owner_id", "variant", "assigned_at")
        .dropDuplicates(["owner_id"])
    )


def assign_variants(
    owners: DataFrame,
    experiment: str = DEFAULT_EXPERIMENT,
    weights: list[tuple[str, float]] | None = None,
    salt: str = "assign_variants",
) -> DataFrame:
    """Assign every owner to an arm by cumulative weights over a stable hash."""
    weights = weights or DEFAULT_WEIGHTS
    u = stable_unit(salt, "owner_id")
    expr = None
    cum = 0.0
    for name, w in weights[:-1]:
        cum += w
        expr = F.when(u < cum, F.lit(name)) if expr is None else expr.when(u < cum, F.lit(name))
    last = F.lit(weights[-1][0])
    variant = last if expr is None else expr.otherwise(last)
    return owners.select(
        F.lit(experiment).alias("experiment_id"),
        "owner_id",
        variant.alias("variant"),
        F.col("register_date").alias("assigned_at"),
    )


def experiment_user_metrics(
    assignments: DataFrame,
    touches: DataFrame,
    app_events: DataFrame,
    purchases: DataFrame,
    service_terms: DataFrame,
    experiment: str = DEFAULT_EXPERIMENT,
    intent_days: int = 14,
    order_days: int = 30,
) -> DataFrame:
    """Per assigned owner: reach, intent within 14 days, paid order and revenue within 30, auto-renewal, unsubscribe."""
    a = experiment_owners(assignments, experiment)
    anchors = a.select("owner_id", "assigned_at")
    reached = (
        touches.where(F.col("touch_status") == "delivered").select("owner_id").distinct()
        .withColumn("reached", F.lit(1))
    )
    intent = (
        event_days(app_events, ["purchase_intent"])
        .join(anchors.hint("merge"), "owner_id")
        .where(F.datediff("event_date", "assigned_at").between(0, intent_days))
        .select("owner_id")
        .distinct()
        .withColumn("intent_14d", F.lit(1))
    )
    paid = (
        purchases.where(F.col("purchase_status") == "paid")
        .select("owner_id", "purchase_ts", "gross_revenue")
        .join(anchors.hint("merge"), "owner_id")
        .where(F.datediff(F.to_date("purchase_ts"), "assigned_at").between(0, order_days))
        .groupBy("owner_id")
        .agg(F.lit(1).alias("paid_order_30d"), money_sum("gross_revenue").alias("revenue_30d"))
    )
    renew = (
        service_terms.where(
            F.col("renewal_window").isin("renewal_due", "new_purchase") & (F.col("auto_renew_flag") == 1)
        )
        .select("owner_id")
        .distinct()
        .withColumn("auto_renew_enabled", F.lit(1))
    )
    unsub = (
        app_events.where(F.col("event_name") == "push_unsubscribe").select("owner_id").distinct()
        .withColumn("push_unsubscribed", F.lit(1))
    )
    out = a.select("owner_id", "variant")
    for part in (reached, intent, paid, renew, unsub):
        out = out.join(part.hint("merge"), "owner_id", "left")

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c)

    return out.select(
        "owner_id",
        "variant",
        zero("reached"),
        zero("intent_14d"),
        zero("paid_order_30d"),
        F.coalesce(F.col("revenue_30d"), F.lit(0).cast("decimal(20,2)")).alias("revenue_30d"),
        zero("auto_renew_enabled"),
        zero("push_unsubscribed"),
    )


def experiment_summary(user_metrics: DataFrame) -> DataFrame:
    """Arm totals and rates over assigned owners."""
    g = user_metrics.groupBy("variant").agg(
        F.count(F.lit(1)).cast("bigint").alias("assigned_users"),
        F.sum("reached").cast("bigint").alias("reached_users"),
        F.sum("intent_14d").cast("bigint").alias("intent_14d_users"),
        F.sum("paid_order_30d").cast("bigint").alias("paid_order_30d_users"),
        money_sum("revenue_30d").alias("revenue_30d"),
        F.sum("auto_renew_enabled").cast("bigint").alias("auto_renew_users"),
        F.sum("push_unsubscribed").cast("bigint").alias("push_unsubscribed_users"),
    )
    n = "assigned_users"
    return g.select(
        "variant",
        n,
        "reached_users",
        exact_ratio("reached_users", n, 4).alias("reach_rate"),
        "intent_14d_users",
        exact_ratio("intent_14d_users", n, 4).alias("intent_14d_rate"),
        "paid_order_30d_users",
        exact_ratio("paid_order_30d_users", n, 4).alias("paid_order_30d_rate"),
        "revenue_30d",
        exact_ratio("revenue_30d", n, 2, in_scale=2).alias("revenue_per_assigned_user"),
        "auto_renew_users",
        exact_ratio("auto_renew_users", n, 4).alias("auto_renew_rate"),
        "push_unsubscribed_users",
        exact_ratio("push_unsubscribed_users", n, 4).alias("push_unsubscribe_rate"),
    )


def experiment_significance(
    summary: DataFrame, control: str = "control", treatment: str = "treatment", by: list[str] | None = None
) -> DataFrame:
    """Two-sided two-proportion z-test of 30-day paid conversion.

    z uses the pooled rate; the 95% interval uses unpooled variances.  A zero
    control rate gives relative lift 0; zero variance gives z = 0 and p = 1.
    A missing arm leaves every derived column null.
    """

    def arm(name, c):
        return F.max(F.when(F.col("variant") == name, F.col(c))).cast("bigint")

    by = list(by or [])
    counts = summary.groupBy(*by).agg(
        arm(control, "assigned_users").alias("control_users"),
        arm(treatment, "assigned_users").alias("treatment_users"),
        arm(control, "paid_order_30d_users").alias("control_conversions"),
        arm(treatment, "paid_order_30d_users").alias("treatment_conversions"),
    )
    nc, nt = F.col("control_users").cast("double"), F.col("treatment_users").cast("double")
    xc, xt = F.col("control_conversions").cast("double"), F.col("treatment_conversions").cast("double")
    pc, pt = xc / nc, xt / nt
    d = pt - pc
    pooled = (xc + xt) / (nc + nt)
    se_pooled = F.sqrt(pooled * (1 - pooled) * (F.lit(1.0) / nc + F.lit(1.0) / nt))
    se = F.sqrt(pc * (1 - pc) / nc + pt * (1 - pt) / nt)
    z = F.when(se_pooled == 0, F.lit(0.0)).otherwise(d / se_pooled)

    def derived(c: F.Column, name: str) -> F.Column:
        return F.when((nc > 0) & (nt > 0), c).alias(name)

    return counts.select(
        *by,
        "control_users",
        "treatment_users",
        "control_conversions",
        "treatment_conversions",
        derived(pc, "control_rate"),
        derived(pt, "treatment_rate"),
        derived(d, "absolute_lift"),
        derived(F.when(pc == 0, F.lit(0.0)).otherwise(d / pc), "relative_lift"),
        derived(d - F.lit(Z_95) * se, "ci_low"),
        derived(d + F.lit(Z_95) * se, "ci_high"),
        derived(two_sided_normal_p(z), "p_value"),
    )


def experiment_guardrails(
    assignments: DataFrame,
    touches: DataFrame,
    app_events: DataFrame,
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Per arm: touches per owner, unsubscribe rate and high-pressure contact shares."""
    a = experiment_owners(assignments, experiment).select("owner_id", "variant")
    per_owner = (
        touches.select("touch_id", "owner_id", "is_high_pressure_contact")
        .dropDuplicates(["touch_id"])
        .groupBy("owner_id")
        .agg(
            F.count(F.lit(1)).alias("touches"),
            count_where(F.col("is_high_pressure_contact") == 1).alias("pressure"),
        )
    )
    unsub = (
        app_events.where(F.col("event_name") == "push_unsubscribe").select("owner_id").distinct()
        .withColumn("unsub", F.lit(1))
    )
    g = (
        a.join(per_owner, "owner_id", "left")
        .join(unsub, "owner_id", "left")
        .groupBy("variant")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("assigned_users"),
            F.coalesce(F.sum("touches"), F.lit(0)).alias("arm_touches"),
            F.count("unsub").alias("unsubscribed"),
            count_where(F.col("pressure") >= 2).alias("pressure2"),
            count_where(F.col("pressure") >= 3).alias("pressure3"),
        )
    )
    n = "assigned_users"
    return g.select(
        "variant",
        n,
        exact_ratio("arm_touches", n, 4).alias("touches_per_user"),
        exact_ratio("unsubscribed", n, 4).alias("push_unsubscribe_rate"),
        exact_ratio("pressure2", n, 4).alias("high_pressure_share"),
        exact_ratio("pressure3", n, 4).alias("guardrail_3plus_share"),
    )



def segment_significance(
    user_metrics: DataFrame,
    owners: DataFrame,
    segment: str = "lifecycle_stage",
    control: str = "control",
    treatment: str = "treatment",
) -> DataFrame:
    """The 30-day paid conversion z-test of ``experiment_significance`` within each owner segment.

    Owners without a segment value form the segment 'unknown'.  Same
    definitions as the overall test, including nulls for an absent arm.
    """
    seg = F.coalesce(F.col(segment).cast("string"), F.lit("unknown")).alias("segment_value")
    m = user_metrics.join(owners.select("owner_id", seg), "owner_id", "left").withColumn(
        "segment_value", F.coalesce("segment_value", F.lit("unknown"))
    )
    summary = m.groupBy("segment_value", "variant").agg(
        F.count(F.lit(1)).cast("bigint").alias("assigned_users"),
        F.sum("paid_order_30d").cast("bigint").alias("paid_order_30d_users"),
    )
    return experiment_significance(summary, control, treatment, by=["segment_value"]).select(
        F.lit(segment).alias("segment_column"), "*"
    )


def holdout_incrementality(
    user_metrics: DataFrame,
    assignments: DataFrame,
    touches: DataFrame,
    experiment: str = DEFAULT_EXPERIMENT,
    holdout: str = "holdout",
    days: int = 30,
) -> DataFrame:
    """What each contacted arm adds over the holdout: conversions, orders, revenue, and return on contact cost.

    Without holdout owners only the arm's size and cost are known.
    """
    contacts = touches.select("touch_id", "owner_id", "touch_ts", "touch_cost").dropDuplicates(["touch_id"])
    cost = (
        contacts.join(experiment_owners(assignments, experiment), "owner_id")
        .where(F.datediff(F.to_date("touch_ts"), "assigned_at").between(0, days))
        .groupBy("variant")
        .agg(money_sum("touch_cost").alias("cost"))
    )
    arms = user_metrics.groupBy("variant").agg(
        F.count(F.lit(1)).alias("assigned_users"),
        F.avg("paid_order_30d").alias("p"),
        (F.sum("revenue_30d").cast("double") / F.count(F.lit(1))).alias("revenue"),
    )
    all_arms = Window.partitionBy(F.lit(0))  # one row per arm
    base = F.max(F.when(F.col("variant") == holdout, F.struct("assigned_users", "p", "revenue"))).over(all_arms)
    n, p, h = F.col("assigned_users"), F.col("p"), F.col("base.p")
    lift = p - h
    half = F.lit(Z_95) * F.sqrt(p * (1 - p) / n + h * (1 - h) / F.col("base.assigned_users"))
    paid = F.coalesce("cost", F.lit(0)).cast("decimal(20,2)")
    added = (F.col("revenue") - F.col("base.revenue")) * n
    return (
        arms.withColumn("base", base)
        .where(F.col("variant") != holdout)
        .join(cost, "variant", "left")
        .select(
            "variant",
            "assigned_users",
            lift.alias("conversion_lift"),
            (lift - half).alias("ci_low"),
            (lift + half).alias("ci_high"),
            (lift * n).alias("incremental_orders"),
            added.alias("incremental_revenue"),
            paid.alias("contact_cost"),
            F.try_divide(added - paid.cast("double"), paid.cast("double")).alias("incremental_roi"),
        )
    )
