"""Who may be contacted, and how: suppression rules first, then model score and margin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownerpulse.functions.columns import flag
from ownerpulse.functions.ranking import global_positions
from ownerpulse.operators.propensity import SCORE
from ownerpulse.operators.targeting import channel_cost

COSTLY_CHANNELS = ["call_center", "dealer_lead"]


def contact_suppression_list(owners: DataFrame, app_events: DataFrame, touches: DataFrame, most_pressure: int = 3) -> DataFrame:
    """Owners who opted out, unsubscribed from push, or had ``most_pressure`` distinct high-pressure contacts.

    Their number grows with the owners, so the joins are told to shuffle rather than broadcast them.
    """
    unsubscribed = app_events.where("event_name = 'push_unsubscribe'").select("owner_id").distinct().withColumn("unsubscribed", F.lit(1))
    pressed = (
        touches.where("is_high_pressure_contact = 1")
        .select("touch_id", "owner_id")
        .dropDuplicates(["touch_id"])
        .groupBy("owner_id")
        .count()
        .where(F.col("count") >= most_pressure)
    )
    flags = owners.join(unsubscribed.hint("merge"), "owner_id", "left").join(pressed.hint("merge"), "owner_id", "left").select(
        "owner_id",
        flag(F.col("marketing_consent") == "opt_out").alias("opted_out"),
        flag(F.col("unsubscribed").isNotNull()).alias("push_unsubscribed"),
        flag(F.col("count").isNotNull()).alias("over_contacted"),
    )
    return flags.where(F.greatest("opted_out", "push_unsubscribed", "over_contacted") == 1)


def outreach_plan(routed: DataFrame, suppressed: DataFrame, offer_catalog: DataFrame) -> DataFrame:
    """A channel for every routed owner who isn't suppressed.

    Calls and dealer leads go only to owners in the top tenth of all scores
    whose expected margin covers the contact; others get an app card.
    """
    scores = routed.select("owner_id", F.col(SCORE).alias("conversion_score"), "recommended_product_id", "recommended_channel")
    ranked = global_positions(scores, [F.desc("conversion_score"), "owner_id"])
    top = (ranked.count() + 9) // 10
    margins = offer_catalog.select(F.col("product_id").alias("recommended_product_id"), (F.col("list_price") - F.col("unit_cost")).alias("margin"))
    expected = F.col("conversion_score") * F.col("margin").cast("double")
    worth_it = (F.col("position") <= top) & (F.col("expected_margin") >= channel_cost(F.col("recommended_channel")).cast("double"))
    channel = F.when(F.col("recommended_channel").isin(COSTLY_CHANNELS) & ~F.coalesce(worth_it, F.lit(False)), "app_card")
    return (
        ranked.join(suppressed.hint("merge"), "owner_id", "left_anti")
        .join(margins, "recommended_product_id", "left")
        .withColumn("expected_margin", expected)
        .withColumn("planned_channel", channel.otherwise(F.col("recommended_channel")))
        .select(
            "owner_id",
            "conversion_score",
            "recommended_product_id",
            "expected_margin",
            "planned_channel",
            channel_cost(F.col("planned_channel")).alias("planned_cost"),
        )
    )
