"""Campaign targeting, contact planning, creative choice and contact policy.

Random-looking choices use a stable hash of (salt, owner id), so plans do not
depend on partitioning or reruns.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ownerpulse.functions.columns import stable_unit

# Cost of one touch, per channel.
CHANNEL_COSTS = {
    "organic": "0",
    "app_card": "0.03",
    "push": "0.05",
    "sms": "0.18",
    "dealer_lead": "2.80",
    "call_center": "6.50",
}
HIGH_PRESSURE_CHANNELS = ["call_center", "sms"]
HIGH_PRESSURE_RANK = 3
DEFAULT_CONTENT = "CT-0000"
MAX_PLANNED_TOUCHES = 3


def campaign_targeting(profile: DataFrame, campaign_catalog: DataFrame) -> DataFrame:
    """One campaign per profiled owner (first rule that holds) and that campaign's primary product."""
    u_ev = stable_unit("target_ev", "owner_id")
    u_adas = stable_unit("target_adas", "owner_id")
    u_fb = stable_unit("target_fallback", "owner_id")
    stage = F.col("lifecycle_stage")
    campaign = (
        F.when(stage == "new_owner", F.lit("CMP101"))
        .when(stage == "renewal_due", F.lit("CMP102"))
        .when((stage == "service_due") | (F.col("service_due_days") <= 45), F.lit("CMP104"))
        .when(F.col("is_ev") & (u_ev < 0.56), F.lit("CMP105"))
        .when((F.col("has_advanced_driver_assist") == 1) & (u_adas < 0.42), F.lit("CMP107"))
        .when(stage == "dormant", F.lit("CMP106"))
        .when(u_fb < 0.42, F.lit("CMP103"))
        .when(u_fb < 0.66, F.lit("CMP108"))
        .otherwise(F.lit("CMP106"))
    )
    cat = campaign_catalog.select("campaign_id", F.col("primary_product_id").alias("product_id"))
    return profile.select("owner_id", campaign.alias("campaign_id")).join(cat, "campaign_id", "left").select(
        "owner_id", "campaign_id", "product_id"
    )


def channel_plan(targeting: DataFrame, arms: DataFrame, campaign_catalog: DataFrame) -> DataFrame:
    """Ordered planned channels per owner from the experiment arm and the campaign's primary channel.

    Holdout: one organic touch for 20%, else none.  Control: the primary.
    Treatment: the primary, then app card, push and (renewal or service
    campaigns) a call, each by its own draw, skipping repeats of the primary
    and keeping at most three.
    """
    cat = campaign_catalog.select("campaign_id", "primary_channel")
    j = targeting.join(arms.select("owner_id", "variant"), "owner_id").join(cat, "campaign_id", "left")
    primary = F.col("primary_channel")
    extras = F.array(
        F.when(stable_unit("plan_app_card", "owner_id") < 0.55, F.lit("app_card")),
        F.when(stable_unit("plan_push", "owner_id") < 0.42, F.lit("push")),
        F.when(
            F.col("campaign_id").isin("CMP102", "CMP104") & (stable_unit("plan_call", "owner_id") < 0.20),
            F.lit("call_center"),
        ),
    )
    extras = F.filter(F.array_compact(extras), lambda c: ~c.eqNullSafe(primary))
    treatment = F.slice(F.concat(F.array_compact(F.array(primary)), extras), 1, MAX_PLANNED_TOUCHES)
    empty = F.array().cast(T.ArrayType(T.StringType()))
    plan = (
        F.when(
            F.col("variant") == "holdout",
            F.when(stable_unit("plan_organic", "owner_id") < 0.20, F.array(F.lit("organic"))).otherwise(empty),
        )
        .when(F.col("variant") == "control", F.array_compact(F.array(primary)))
        .when(F.col("variant") == "treatment", treatment)
        .otherwise(empty)
    )
    return j.select("owner_id", "campaign_id", F.posexplode(plan).alias("pos", "channel")).select(
        "owner_id", "campaign_id", (F.col("pos") + 1).cast("int").alias("touch_rank"), "channel"
    )


def campaign_content(touches: DataFrame, campaign_catalog: DataFrame, default: str = DEFAULT_CONTENT) -> DataFrame:
    """Each distinct touch with its campaign's first creative, or the default."""
    cat = (
        campaign_catalog.select("campaign_id", F.try_element_at("content_ids", F.lit(1)).alias("first_content"))
    )
    t = touches.select("touch_id", "campaign_id").dropDuplicates(["touch_id"])
    return t.join(cat, "campaign_id", "left").select(
        "touch_id", "campaign_id", F.coalesce("first_content", F.lit(default)).alias("content_id")
    )


def channel_cost(channel: F.Column, costs: dict[str, str] | None = None) -> F.Column:
    """Cost of one contact by channel; null for a channel without a price."""
    pairs = []
    for k, v in (costs or CHANNEL_COSTS).items():
        pairs += [F.lit(k), F.lit(Decimal(v)).cast(T.DecimalType(18, 2))]
    return F.try_element_at(F.create_map(*pairs), channel).cast(T.DecimalType(18, 2))


def contact_policy(touches: DataFrame, owners: DataFrame, costs: dict[str, str] | None = None) -> DataFrame:
    """Planned cost by channel, high-pressure flag (call or SMS at rank 3+), and deliverability by consent."""
    t = touches.select("touch_id", "owner_id", "channel", "touch_rank").dropDuplicates(["touch_id"])
    j = t.join(owners.select("owner_id", "marketing_consent"), "owner_id", "left")
    return j.select(
        "touch_id",
        "owner_id",
        "channel",
        "touch_rank",
        channel_cost(F.col("channel"), costs).alias("planned_cost"),
        (F.col("channel").isin(HIGH_PRESSURE_CHANNELS) & (F.col("touch_rank") >= HIGH_PRESSURE_RANK))
        .cast("int")
        .alias("is_high_pressure"),
        F.when(F.col("marketing_consent") == "opt_out", F.lit(0)).otherwise(F.lit(1)).alias("deliverable"),
    )
