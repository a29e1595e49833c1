"""Find repeated, repairable and rule-breaking records of the raw tables.

Each function returns every record of its table once, repaired, with ``findings``: an
array of (issue, action, clean_value).  Tests compare the tables as they came.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CITY_TIERS = ["T1", "T2", "T3", "T4"]
FINDINGS = "array<struct<issue: string, action: string, clean_value: string>>"


def _finding(condition: Column, issue: str, action: str = "quarantined", clean_value: Column | None = None) -> Column:
    value = F.lit(None) if clean_value is None else clean_value
    return F.when(condition, F.struct(F.lit(issue).alias("issue"), F.lit(action).alias("action"), value.cast("string").alias("clean_value")))


def _findings(*found: Column) -> Column:
    return F.array_compact(F.array(*found)).cast(FINDINGS).alias("findings")


def _once(df: DataFrame, key: str) -> DataFrame:
    """One row per key and, as ``_copies``, how many rows had it; copies are merged before they are shuffled."""
    return df.groupBy(F.col(key).alias("_key")).agg(F.any_value(F.struct(*df.columns)).alias("_row"), F.count(F.lit(1)).alias("_copies")).select("_row.*", "_copies")


def _repeated() -> Column:
    return _finding(F.col("_copies") > 1, "repeated", "dropped")


def owners(owners: DataFrame) -> DataFrame:
    """City tiers such as ``tier 1`` or `` t1`` are written T1; what names no tier becomes null."""
    spelled = F.replace(F.upper(F.regexp_replace("city_tier", r"(?U)\s", "")), F.lit("TIER"), F.lit("T"))
    tier = F.when(spelled.isin(CITY_TIERS), spelled)
    other = F.col("city_tier").isNotNull() & ~F.col("city_tier").isin(CITY_TIERS)
    return owners.select("*", _findings(_finding(other, "city_tier", "repaired", tier))).withColumn("city_tier", tier)


def app_events(app_events: DataFrame, owners: DataFrame) -> DataFrame:
    registered = owners.select("owner_id", F.col("register_date").alias("_registered"))
    early = F.to_date("event_ts") < F.col("_registered")
    rows = _once(app_events, "event_id").join(registered, "owner_id", "left")
    return rows.select(*app_events.columns, _findings(_repeated(), _finding(early, "before_registration")))


def touches(touches: DataFrame) -> DataFrame:
    return _once(touches, "touch_id").select(*touches.columns, _findings(_repeated()))


def purchases(purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """Purchases without a touch skip the join, so they don't meet in one task."""
    touched = touches.groupBy(F.col("touch_id").alias("attributed_touch_id")).agg(F.min(F.to_date("touch_ts")).alias("_touched"), F.lit(True).alias("_known"))
    credited = purchases.where("attributed_touch_id is not null").join(touched, "attributed_touch_id", "left")
    negative = _finding((F.col("gross_revenue") < 0) | (F.col("unit_cost") < 0), "negative_money")
    before = _finding(F.to_date("purchase_ts") < F.col("_touched"), "before_touch")
    found = credited.select(*purchases.columns, _findings(_finding(F.col("_known").isNull(), "missing_touch"), before, negative))
    return found.union(purchases.where("attributed_touch_id is null").select("*", _findings(negative)))


def service_terms(service_terms: DataFrame) -> DataFrame:
    return service_terms.select("*", _findings(_finding(F.col("expiry_date") < F.col("start_date"), "ends_before_start")))
