"""Data-quality checks, each returning rows of
(check_name, check_status, checked_rows, failed_rows, fail_rate).

``fail_rate`` is failed / checked rounded half up to 6 places (0 when nothing
was checked); the status is ``pass`` when the unrounded rate is at most the
threshold.  Checks over large child tables aggregate by key before they join,
so a hot key arrives at the join as one row.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ownerpulse.functions.columns import count_where
from ownerpulse.operators.experiments import DEFAULT_EXPERIMENT, experiment_owners

DEFAULT_THRESHOLD = "0.001"
PRESSURE_THRESHOLD = "0.08"

# Documented value domains of the categorical columns, per (table, column).
ACCEPTED_VALUES: dict[tuple[str, str], list[str]] = {
    ("owners", "city_tier"): ["T1", "T2", "T3", "T4"],
    ("owners", "acquisition_channel"): [
        "dealer_qr", "app_store", "owner_message", "service_center", "referral", "brand_app",
    ],
    ("owners", "lifecycle_stage"): ["new_owner", "active_owner", "renewal_due", "dormant", "service_due"],
    ("owners", "marketing_consent"): ["opt_in", "limited", "opt_out"],
    ("variant_assignments", "variant"): ["control", "treatment", "holdout"],
    ("touches", "channel"): ["app_card", "push", "sms", "call_center", "dealer_lead", "organic"],
    ("touches", "touch_status"): ["delivered", "failed"],
    ("app_events", "event_name"): [
        "app_login", "feature_use", "remote_command", "screen_view", "content_exposure",
        "content_click", "purchase_intent", "order_create", "push_unsubscribe",
    ],
    ("purchases", "purchase_status"): ["paid", "refunded"],
    ("call_contacts", "contact_status"): ["reached", "no_answer", "invalid_window"],
    ("dealer_leads", "lead_status"): ["converted", "contacted", "open", "closed_lost"],
}

# Identifying columns checked for repeats, per table.
UNIQUE_KEYS: list[tuple[str, list[str]]] = [
    ("owners", ["owner_id"]),
    ("owner_vehicles", ["vehicle_id"]),
    ("owner_vehicles", ["owner_id"]),
    ("owner_features", ["owner_id"]),
    ("variant_assignments", ["experiment_id", "owner_id"]),
    ("touches", ["touch_id"]),
    ("app_events", ["event_id"]),
    ("purchases", ["purchase_id"]),
    ("service_terms", ["term_id"]),
    ("call_contacts", ["contact_id"]),
    ("dealer_leads", ["lead_id"]),
    ("offer_catalog", ["product_id"]),
    ("campaign_catalog", ["campaign_id"]),
]

# References checked against their parent key: (child, column, parent, parent column).
FOREIGN_KEYS = [
    ("app_events", "owner_id", "owners", "owner_id"),
    ("touches", "owner_id", "owners", "owner_id"),
    ("purchases", "owner_id", "owners", "owner_id"),
    ("purchases", "attributed_touch_id", "touches", "touch_id"),
]

DENYLIST_TERMS = ["password", "secret", "api_key"]


def check_rows(counts: DataFrame, threshold: str | Column = DEFAULT_THRESHOLD) -> DataFrame:
    """Finish rows of (check_name, checked_rows, failed_rows[, threshold]) into check results."""
    checked = F.col("checked_rows").cast("bigint")
    failed = F.col("failed_rows").cast("bigint")
    rate = F.try_divide(failed.cast(T.DecimalType(20, 0)), checked.cast(T.DecimalType(20, 0)))
    limit = threshold if isinstance(threshold, Column) else F.lit(Decimal(threshold))
    return counts.select(
        F.col("check_name").cast("string").alias("check_name"),
        F.when(F.coalesce(rate, F.lit(Decimal(0))) <= limit, F.lit("pass")).otherwise(F.lit("warn")).alias(
            "check_status"
        ),
        checked.alias("checked_rows"),
        failed.alias("failed_rows"),
        F.coalesce(F.round(rate, 6).cast("double"), F.lit(0.0)).alias("fail_rate"),
    )


def _one(name: str, df: DataFrame, checked: Column, failed: Column, threshold: str = DEFAULT_THRESHOLD) -> DataFrame:
    counts = df.agg(
        F.lit(name).alias("check_name"), checked.alias("checked_rows"), failed.alias("failed_rows")
    )
    return check_rows(counts, threshold)


def dq_users_have_vehicle(owners: DataFrame, owner_vehicles: DataFrame) -> DataFrame:
    """Owners with no vehicle on record."""
    has = owner_vehicles.select("owner_id").distinct().withColumn("has_vehicle", F.lit(1))
    j = owners.select("owner_id").join(has.hint("merge"), "owner_id", "left")
    return _one(
        "users_have_vehicle", j, F.count(F.lit(1)), count_where(F.col("has_vehicle").isNull())
    )


def dq_event_after_registration(app_events: DataFrame, owners: DataFrame) -> DataFrame:
    """Distinct events dated before their owner's registration; unknown owners do not fail."""
    per_day = (
        app_events.select("event_id", "owner_id", F.to_date("event_ts").alias("event_date"))
        .dropDuplicates(["event_id"])
        .groupBy("owner_id", "event_date")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    j = per_day.join(owners.select("owner_id", "register_date").hint("merge"), "owner_id", "left")
    early = F.col("event_date") < F.col("register_date")
    return _one(
        "event_time_after_registration",
        j,
        F.coalesce(F.sum("events"), F.lit(0)),
        F.coalesce(F.sum(F.when(early, F.col("events")).otherwise(0)), F.lit(0)),
    )


def purchase_touch_checks(purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """Two checks: the attributed touch exists (a null one doesn't), and the purchase isn't dated before it.

    Purchases are counted by touch and day before the join, so those without a
    touch arrive as one row a day.
    """
    days = purchases.groupBy("attributed_touch_id", F.to_date("purchase_ts").alias("purchase_date")).agg(F.count(F.lit(1)).alias("n"))
    known = touches.groupBy(F.col("touch_id").alias("attributed_touch_id")).agg(F.min(F.to_date("touch_ts")).alias("touch_date"), F.lit(True).alias("found"))
    joined = days.join(known.hint("merge"), "attributed_touch_id", "left")

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    counts = joined.agg(
        total(F.lit(True)).alias("checked_rows"),
        total(F.col("found").isNull()).alias("orders_have_valid_touchpoint"),
        total(F.col("purchase_date") < F.col("touch_date")).alias("order_time_after_touchpoint"),
    )
    checks = [F.struct(F.lit(c).alias("check_name"), "checked_rows", F.col(c).alias("failed_rows")) for c in counts.columns[1:]]
    return check_rows(counts.select(F.inline(F.array(*checks))))


def dq_order_touchpoint(purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """Purchases whose attributed touch is null or cannot be found."""
    return purchase_touch_checks(purchases, touches).where("check_name = 'orders_have_valid_touchpoint'")


def dq_order_sequence(purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """Purchases dated before the touch they are attributed to."""
    return purchase_touch_checks(purchases, touches).where("check_name = 'order_time_after_touchpoint'")


def dq_non_negative_money(purchases: DataFrame) -> DataFrame:
    """Purchases with negative revenue or cost."""
    neg = (F.col("gross_revenue") < 0) | (F.col("unit_cost") < 0)
    return _one("revenue_non_negative", purchases, F.count(F.lit(1)), count_where(neg))


def dq_variant_balance(
    assignments: DataFrame,
    experiment: str = DEFAULT_EXPERIMENT,
    floors: dict[str, str] | None = None,
) -> DataFrame:
    """One failed row if an arm's share is under its floor (an absent arm has share 0).

    With at most one failed row, the check can only warn below 1,000 owners.
    """
    floors = floors or {"control": "0.36", "treatment": "0.36", "holdout": "0.08"}
    a = experiment_owners(assignments, experiment)
    counts = a.agg(
        F.count(F.lit(1)).alias("n"),
        *[count_where(F.col("variant") == v).alias(f"n_{v}") for v in floors],
    )
    n = F.col("n").cast(T.DecimalType(20, 0))
    below = [
        F.coalesce(F.try_divide(F.col(f"n_{v}").cast(T.DecimalType(20, 0)), n), F.lit(Decimal(0)))
        < F.lit(Decimal(lo))
        for v, lo in floors.items()
    ]
    failed = F.when(reduce(lambda x, y: x | y, below), F.lit(1)).otherwise(F.lit(0))
    return check_rows(
        counts.select(
            F.lit("experiment_variant_balance").alias("check_name"),
            F.col("n").alias("checked_rows"),
            failed.alias("failed_rows"),
        )
    )


def pressure_per_owner(touches: DataFrame) -> DataFrame:
    """(owner_id, touches, pressure): distinct touches and those flagged high pressure."""
    return (
        touches.select("touch_id", "owner_id", "is_high_pressure_contact")
        .dropDuplicates(["touch_id"])
        .groupBy("owner_id")
        .agg(
            F.count(F.lit(1)).alias("touches"),
            count_where(F.col("is_high_pressure_contact") == 1).alias("pressure"),
        )
    )


def dq_contact_pressure_guardrail(touches: DataFrame, minimum: int = 3) -> DataFrame:
    """Touched owners with ``minimum`` or more high-pressure contacts; threshold 0.08."""
    per_owner = pressure_per_owner(touches)
    return _one(
        "high_pressure_contact_guardrail",
        per_owner,
        F.count(F.lit(1)),
        count_where(F.col("pressure") >= minimum),
        PRESSURE_THRESHOLD,
    )


def dq_unique_key(tables: dict[str, DataFrame], keys: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """Rows minus distinct key values, per (table, key); null keys count as one value."""
    parts = []
    for table, cols in keys or UNIQUE_KEYS:
        per_key = tables[table].groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
        parts.append(
            per_key.agg(
                F.lit(f"unique_key:{table}.{'+'.join(cols)}").alias("check_name"),
                F.coalesce(F.sum("c"), F.lit(0)).alias("checked_rows"),
                (F.coalesce(F.sum("c"), F.lit(0)) - F.count(F.lit(1))).alias("failed_rows"),
            )
        )
    return check_rows(reduce(DataFrame.unionByName, parts))


def dq_foreign_keys(tables: dict[str, DataFrame], references=None) -> DataFrame:
    """Non-null references whose value is absent from the parent key."""
    parts = []
    for child, column, parent, parent_column in references or FOREIGN_KEYS:
        counts = (
            tables[child].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("k"))
            .agg(F.count(F.lit(1)).alias("c"))
        )
        known = tables[parent].select(F.col(parent_column).alias("k")).distinct().withColumn("known", F.lit(1))
        j = counts.join(known, "k", "left")
        parts.append(
            j.agg(
                F.lit(f"fk:{child}.{column}").alias("check_name"),
                F.coalesce(F.sum("c"), F.lit(0)).alias("checked_rows"),
                F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("c")).otherwise(0)), F.lit(0)).alias(
                    "failed_rows"
                ),
            )
        )
    return check_rows(reduce(DataFrame.unionByName, parts))


def dq_share_range(
    assignments: DataFrame,
    experiment: str = DEFAULT_EXPERIMENT,
    bounds: dict[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """One row per arm: fails when its share lies outside its range (ends included)."""
    bounds = bounds or {
        "control": ("0.36", "0.50"),
        "treatment": ("0.36", "0.50"),
        "holdout": ("0.08", "0.20"),
    }
    a = experiment_owners(assignments, experiment)
    counts = a.agg(
        F.count(F.lit(1)).alias("n"), *[count_where(F.col("variant") == v).alias(f"n_{v}") for v in bounds]
    )
    n = F.col("n").cast(T.DecimalType(20, 0))
    rows = []
    for v, (lo, hi) in bounds.items():
        share = F.coalesce(F.try_divide(F.col(f"n_{v}").cast(T.DecimalType(20, 0)), n), F.lit(Decimal(0)))
        bad = ~share.between(F.lit(Decimal(lo)), F.lit(Decimal(hi)))
        rows.append(
            F.struct(
                F.lit(f"variant_share:{v}").alias("check_name"),
                F.lit(1).cast("bigint").alias("checked_rows"),
                F.when(bad, 1).otherwise(0).cast("bigint").alias("failed_rows"),
            )
        )
    out = counts.select(F.inline(F.array(*rows)))
    return check_rows(out, threshold="0")


def dq_accepted_values(tables: dict[str, DataFrame], domains=None) -> DataFrame:
    """Non-null values outside each column's domain (exact, case- and space-sensitive).

    One aggregate pass per table covers all of its checked columns.
    """
    domains = domains or ACCEPTED_VALUES
    by_table: dict[str, list[tuple[str, list[str]]]] = {}
    for (table, column), values in domains.items():
        by_table.setdefault(table, []).append((column, values))
    parts = []
    for table, cols in by_table.items():
        aggs = []
        for column, values in cols:
            c = F.col(column)
            aggs.append(count_where(c.isNotNull()).alias(f"{column}__checked"))
            aggs.append(count_where(c.isNotNull() & ~c.isin(values)).alias(f"{column}__failed"))
        counts = tables[table].agg(*aggs)
        rows = [
            F.struct(
                F.lit(f"accepted_values:{table}.{column}").alias("check_name"),
                F.col(f"{column}__checked").alias("checked_rows"),
                F.col(f"{column}__failed").alias("failed_rows"),
            )
            for column, _ in cols
        ]
        parts.append(counts.select(F.inline(F.array(*rows))))
    return check_rows(reduce(DataFrame.unionByName, parts))


_NUMERIC_TEXT = set("0123456789-+.:eET ")


def _could_match(dtype: T.DataType, terms: list[str]) -> bool:
    """Whether the text of a value of ``dtype`` could contain one of ``terms``."""
    if isinstance(dtype, (T.StringType, T.ArrayType, T.MapType, T.StructType, T.BinaryType)):
        return True
    if isinstance(dtype, T.BooleanType):
        return any(t in "true" or t in "false" for t in terms)
    return any(set(t) <= _NUMERIC_TEXT for t in terms)


def _cell_matches(c: Column, dtype: T.DataType, terms: list[str]) -> Column:
    def has(x):
        return reduce(lambda a, b: a | b, [x.contains(t) for t in terms])

    if isinstance(dtype, T.ArrayType):
        return F.coalesce(F.exists(c, lambda x: has(x.cast("string"))), F.lit(False))
    return F.coalesce(has(c.cast("string")), F.lit(False))


def dq_denylist_scan(tables: dict[str, DataFrame], terms: list[str] | None = None) -> DataFrame:
    """Rows of each table in which some cell's text contains a banned term (case-sensitive)."""
    terms = list(terms or DENYLIST_TERMS)
    parts = []
    for name, df in tables.items():
        cells = [
            _cell_matches(F.col(f.name), f.dataType, terms)
            for f in df.schema.fields
            if _could_match(f.dataType, terms)
        ]
        hit = reduce(lambda a, b: a | b, cells) if cells else F.lit(False)
        parts.append(
            df.agg(
                F.lit(f"denylist:{name}").alias("check_name"),
                F.count(F.lit(1)).alias("checked_rows"),
                count_where(hit).alias("failed_rows"),
            )
        )
    return check_rows(reduce(DataFrame.unionByName, parts))


def data_quality_report(
    owners: DataFrame,
    owner_vehicles: DataFrame,
    app_events: DataFrame,
    touches: DataFrame,
    purchases: DataFrame,
    assignments: DataFrame,
) -> DataFrame:
    """The seven checks of a build, stacked."""
    parts = [
        dq_users_have_vehicle(owners, owner_vehicles),
        dq_event_after_registration(app_events, owners),
        purchase_touch_checks(purchases, touches),
        dq_non_negative_money(purchases),
        dq_variant_balance(assignments),
        dq_contact_pressure_guardrail(touches),
    ]
    return reduce(DataFrame.unionByName, parts)
