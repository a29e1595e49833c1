"""Paid revenue by product and category, and the touch funnel per channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ownerpulse.functions.columns import (
    count_where,
    exact_ratio,
    money_sum,
)


def paid_catalog_purchases(purchases: DataFrame, offer_catalog: DataFrame) -> DataFrame:
    """Paid purchases of catalogue products, with the product's category and name."""
    catalog = offer_catalog.select("product_id", "product_category", "product_name")
    return purchases.where(F.col("purchase_status") == "paid").join(catalog, "product_id")


def product_revenue(purchases: DataFrame, offer_catalog: DataFrame) -> DataFrame:
    """Orders, buyers, revenue, cost and margin per (category, product, purchase channel).

    Cost is the purchase's own ``unit_cost``; ``margin_rate`` is a ratio of sums.
    """
    g = paid_catalog_purchases(purchases, offer_catalog).groupBy(
        "product_category", "product_name", "purchase_channel"
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_distinct("owner_id").cast("bigint").alias("buyers"),
        money_sum("gross_revenue").alias("gross_revenue"),
        money_sum("unit_cost").alias("direct_cost"),
        money_sum("gross_margin").alias("gross_margin"),
    )
    return g.select(
        "product_category",
        "product_name",
        "purchase_channel",
        "orders",
        "buyers",
        "gross_revenue",
        "direct_cost",
        "gross_margin",
        exact_ratio("gross_margin", "gross_revenue", 4, in_scale=2).alias("margin_rate"),
        exact_ratio("gross_revenue", "orders", 2, in_scale=2).alias("avg_order_value"),
    ).orderBy(F.desc("gross_revenue"), "product_category", "product_name", "purchase_channel")


def category_revenue(purchases: DataFrame, offer_catalog: DataFrame) -> DataFrame:
    """Paid revenue per product category with a gap-free rank (ties by category name)."""
    return ranked_categories(paid_catalog_purchases(purchases, offer_catalog))


def ranked_categories(revenue: DataFrame) -> DataFrame:
    """Revenue and rank of each category, from purchases or from ``product_revenue``.

    The window runs over one row per category, a set bounded by the catalogue.
    """
    g = revenue.groupBy("product_category").agg(money_sum("gross_revenue").alias("gross_revenue"))
    rank = Window.orderBy(F.desc("gross_revenue"), F.asc("product_category"))
    return g.select(
        "product_category",
        "gross_revenue",
        F.row_number().over(rank).cast("int").alias("revenue_rank"),
    )


def touch_outcomes(touches: DataFrame, app_events: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per distinct touch with click, intent and paid-order outcomes.

    Outcomes are reduced to one row per touch id before the join, so a touch
    with two clicks or several events is still counted once.
    """
    t = touches.select("touch_id", "owner_id", "channel", "touch_status", "touch_cost").dropDuplicates(
        ["touch_id"]
    )
    linked = app_events.where(
        F.col("event_name").isin("content_click", "purchase_intent") & F.col("touch_id").isNotNull()
    )
    events = linked.groupBy("touch_id").agg(
        F.max((F.col("event_name") == "content_click").cast("int")).alias("clicked"),
        F.max((F.col("event_name") == "purchase_intent").cast("int")).alias("intended"),
    )
    paid = (
        purchases.where((F.col("purchase_status") == "paid") & F.col("attributed_touch_id").isNotNull())
        .groupBy(F.col("attributed_touch_id").alias("touch_id"))
        .agg(F.sum("gross_revenue").alias("paid_revenue"), F.lit(1).alias("paid"))
    )
    return t.join(events.hint("merge"), "touch_id", "left").join(paid.hint("merge"), "touch_id", "left")


def channel_funnel(touches: DataFrame, app_events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Delivery, click, intent and paid conversion, cost, revenue and ROI per channel.

    Two-level aggregation: first per (channel, owner), then per channel, so the
    distinct-owner counts need no row expansion.
    """
    per_owner = touch_outcomes(touches, app_events, purchases).groupBy("channel", "owner_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max((F.col("touch_status") == "delivered").cast("int")).alias("delivered"),
        F.max(F.coalesce("clicked", F.lit(0))).alias("clicked"),
        F.max(F.coalesce("intended", F.lit(0))).alias("intended"),
        F.max(F.coalesce("paid", F.lit(0))).alias("paid"),
        F.sum("touch_cost").alias("cost"),
        F.sum("paid_revenue").alias("revenue"),
    )
    g = per_owner.groupBy("channel").agg(
        F.sum("n").cast("bigint").alias("touchpoints"),
        F.count(F.lit(1)).cast("bigint").alias("touched_users"),
        count_where(F.col("delivered") == 1).alias("delivered_users"),
        count_where(F.col("clicked") == 1).alias("clicked_users"),
        count_where(F.col("intended") == 1).alias("intent_users"),
        count_where(F.col("paid") == 1).alias("paid_buyers"),
        F.coalesce(money_sum("cost"), F.lit(0).cast("decimal(20,2)")).alias("touchpoint_cost"),
        F.coalesce(money_sum("revenue"), F.lit(0).cast("decimal(20,2)")).alias("gross_revenue"),
    )
    return g.select(
        "channel",
        "touchpoints",
        "touched_users",
        "delivered_users",
        "clicked_users",
        "intent_users",
        "paid_buyers",
        exact_ratio("delivered_users", "touched_users", 4).alias("delivery_rate"),
        exact_ratio("clicked_users", "delivered_users", 4).alias("click_rate"),
        exact_ratio("intent_users", "delivered_users", 4).alias("intent_rate"),
        exact_ratio("paid_buyers", "delivered_users", 4).alias("paid_conversion_rate"),
        "touchpoint_cost",
        "gross_revenue",
        exact_ratio(
            F.col("gross_revenue") - F.col("touchpoint_cost"), "touchpoint_cost", 2, in_scale=2
        ).alias("roi"),
    )
