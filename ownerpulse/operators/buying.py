"""When owners buy: time to the first purchase, and monthly training rows that know only the past."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ownerpulse.functions.columns import count_where, flag

OBSERVED_UNTIL = date(2026, 5, 5)
SNAPSHOT_DATES = [date(2025 + m // 12, m % 12 + 1, 1) for m in range(3, 16)]
RECENT_DAYS = 30
COUNTED_EVENTS = {"app_login": "logins", "feature_use": "feature_uses", "purchase_intent": "intents"}
ACTIVE_EVENTS = [*COUNTED_EVENTS, "content_click", "order_create"]


def time_to_first_purchase(owners: DataFrame, purchases: DataFrame, observed_until: date = OBSERVED_UNTIL) -> DataFrame:
    """Kaplan-Meier share of buyers by days since registration, per acquisition channel.

    Owners who haven't bought by ``observed_until`` count as at risk for as long as they
    were observed, so recent owners don't lower the shares.  A row per day on which
    someone bought first.  Owners who bought before they registered are left out.
    """
    day = F.to_date("purchase_ts")
    paid = purchases.where((F.col("purchase_status") == "paid") & (day <= F.lit(observed_until)))
    first = paid.groupBy("owner_id").agg(F.min(day).alias("bought_on"))
    watched = owners.join(first, "owner_id", "left").select(
        F.coalesce("acquisition_channel", F.lit("unknown")).alias("acquisition_channel"),
        F.datediff(F.coalesce("bought_on", F.lit(observed_until)), "register_date").alias("day"),
        "bought_on",
    )
    per_day = watched.where("day >= 0").groupBy("acquisition_channel", "day").agg(F.count(F.lit(1)).alias("owners"), F.count("bought_on").alias("buyers"))
    by_channel = Window.partitionBy("acquisition_channel")
    at_risk = per_day.withColumn("at_risk", F.sum("owners").over(by_channel.orderBy(F.desc("day"))))
    waiting = F.product(1 - F.col("buyers") / F.col("at_risk")).over(by_channel.orderBy("day"))
    return at_risk.where("buyers > 0").select("acquisition_channel", "day", "at_risk", "buyers", (1 - waiting).alias("bought_share"))


def _facts(rows: DataFrame, *facts: Column) -> DataFrame:
    """One row per owner, snapshot date and fact; each of ``facts`` is an array of (snapshot_date, fact, day)."""
    return rows.select("owner_id", F.inline(F.concat(*facts)))


def _marks(dates: Column, fact: Column, day: Column) -> Column:
    return F.transform(dates, lambda d: F.struct(d.alias("snapshot_date"), fact.alias("fact"), day.alias("day")))


def owner_month_features(
    owners: DataFrame, stages: DataFrame, app_events: DataFrame, touches: DataFrame, purchases: DataFrame, dates: list[date] | None = None
) -> DataFrame:
    """Features of every owner on every snapshot date from what was known by then, and whether a paid purchase followed.

    Events count from the day after they were ingested.  A record is dealt out to the few
    dates whose recent days hold it; what looks back without limit (last activity, earlier
    orders) is marked on the first date that knows it and carried on, so history isn't
    repeated for each date.
    """
    dates = sorted(dates or SNAPSHOT_DATES)
    all_dates = F.array(*map(F.lit, dates))

    def between(first: Column, last: Column) -> Column:
        return F.filter(all_dates, lambda d: (d >= first) & (d <= last))

    def first_from(first: Column) -> Column:
        return F.slice(F.filter(all_dates, lambda d: d >= first), 1, 1)

    day, nothing = F.col("day"), F.lit(None).cast("date")
    events = (
        app_events.where(F.col("event_name").isin(ACTIVE_EVENTS) & F.col("ingested_at").isNotNull())
        .select("event_id", "owner_id", "event_name", F.to_date("event_ts").alias("day"), F.to_date("ingested_at").alias("ingested_on"))
        .dropDuplicates(["event_id"])
        .withColumn("known", F.date_add(F.greatest("day", "ingested_on"), 1))
    )
    contacts = touches.select("touch_id", "owner_id", "touch_status", "is_high_pressure_contact", F.to_date("touch_ts").alias("day")).dropDuplicates(["touch_id"])
    orders = purchases.select("purchase_id", "owner_id", "purchase_status", F.to_date("purchase_ts").alias("day")).dropDuplicates(["purchase_id"])
    recent = between(F.date_add(day, 1), F.date_add(day, RECENT_DAYS))
    facts = (
        _facts(events, _marks(between(F.col("known"), F.date_add(day, RECENT_DAYS)), F.col("event_name"), nothing), _marks(first_from(F.col("known")), F.lit("active"), day))
        .union(_facts(contacts.where("touch_status = 'delivered'"), _marks(recent, F.lit("delivered"), nothing)))
        .union(_facts(contacts.where("is_high_pressure_contact = 1"), _marks(recent, F.lit("pressed"), nothing)))
        .union(_facts(orders, _marks(first_from(F.date_add(day, 1)), F.lit("ordered"), nothing)))
        .union(_facts(orders.where("purchase_status = 'paid'"), _marks(between(F.date_sub(day, RECENT_DAYS), day), F.lit("buys"), nothing)))
    )
    names = COUNTED_EVENTS | {"delivered": "delivered_touches", "pressed": "high_pressure_contacts", "ordered": "orders", "buys": "buys"}
    counts = [count_where(F.col("fact") == fact).alias(name) for fact, name in names.items()]
    known = facts.groupBy("owner_id", "snapshot_date").agg(*counts, F.max("day").alias("active_on"))

    grid = owners.select("owner_id", "register_date", F.explode(all_dates).alias("snapshot_date"))
    so_far = Window.partitionBy("owner_id").orderBy("snapshot_date")
    rows = (
        grid.join(known, ["owner_id", "snapshot_date"], "left")
        .withColumn("active_on", F.max("active_on").over(so_far))
        .withColumn("earlier_orders", F.sum("orders").over(so_far))
        .where("register_date < snapshot_date")
        .withColumn("month", F.trunc(F.date_sub("snapshot_date", 1), "month"))
    )
    stage = stages.select("owner_id", "month", "lifecycle_stage").dropDuplicates(["owner_id", "month"])
    filled = {c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in [*COUNTED_EVENTS.values(), "delivered_touches", "high_pressure_contacts", "earlier_orders"]}
    return rows.join(stage, ["owner_id", "month"], "left").select(
        "snapshot_date",
        "owner_id",
        "lifecycle_stage",
        F.datediff("snapshot_date", "register_date").alias("days_registered"),
        *[filled[c] for c in COUNTED_EVENTS.values()],
        F.datediff("snapshot_date", "active_on").alias("days_since_active"),
        *[filled[c] for c in ("delivered_touches", "high_pressure_contacts", "earlier_orders")],
        flag(F.col("buys") > 0).alias("paid_next_30d"),
    )
