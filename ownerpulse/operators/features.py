"""Owner modelling table: touch features, conversion label, imputation, encoding, split, scaling.

Only small fitted figures (medians, category levels, cut-offs of the split, feature means
and deviations) reach the driver; everything that follows from them is an
expression over an owner's own row, so encoding and splitting need no join.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ownerpulse.functions.columns import count_where, stable_unit
from ownerpulse.functions.order_statistics import at_ranks
from ownerpulse.operators.experiments import DEFAULT_EXPERIMENT, experiment_owners

LABEL = "converted_next_30d"
CATEGORICAL = [
    "city_tier",
    "acquisition_channel",
    "lifecycle_stage",
    "marketing_consent",
    "model_segment",
    "energy_type",
    "vehicle_age_bucket",
]
OWNER_PROFILE = [
    "trips_30d",
    "app_sessions_30d",
    "remote_commands_30d",
    "driving_score",
    "energy_efficiency_score",
    "service_due_days",
    "warranty_remaining_months",
    "renewal_due_days",
    "product_affinity_score",
    "churn_risk_score",
]
TOUCH_COUNTS = ["touchpoints_14d", "delivered_calls", "dealer_lead_touches", "high_pressure_contacts"]
NUMERIC = ["has_advanced_driver_assist", *OWNER_PROFILE, *TOUCH_COUNTS]
UNKNOWN = "unknown"
IS_TEST = "is_test"
MOST_LEVELS = 5_000  # levels of all categorical columns together; each becomes a column


def touch_features(touches: DataFrame) -> DataFrame:
    """Per touched owner: all distinct touches, delivered calls and dealer leads, high-pressure contacts.

    ``touchpoints_14d`` has no date filter; the name is kept for continuity.
    """
    t = touches.select("touch_id", "owner_id", "channel", "touch_status", "is_high_pressure_contact").dropDuplicates(
        ["touch_id"]
    )
    delivered = F.col("touch_status") == "delivered"
    return t.groupBy("owner_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("touchpoints_14d"),
        count_where(delivered & (F.col("channel") == "call_center")).alias("delivered_calls"),
        count_where(delivered & (F.col("channel") == "dealer_lead")).alias("dealer_lead_touches"),
        count_where(F.col("is_high_pressure_contact") == 1).alias("high_pressure_contacts"),
    )


def conversion_label(
    assignments: DataFrame, purchases: DataFrame, experiment: str = DEFAULT_EXPERIMENT, days: int = 30
) -> DataFrame:
    """1 if a paid purchase falls 0..days after the owner's assignment, else 0."""
    a = experiment_owners(assignments, experiment).select("owner_id", "assigned_at")
    converted = (
        purchases.where(F.col("purchase_status") == "paid")
        .select("owner_id", F.to_date("purchase_ts").alias("purchase_date"))
        .join(a.hint("merge"), "owner_id")
        .where(F.datediff("purchase_date", "assigned_at").between(0, days))
        .select("owner_id")
        .distinct()
        .withColumn("hit", F.lit(1))
    )
    return a.join(converted.hint("merge"), "owner_id", "left").select(
        "owner_id", F.coalesce("hit", F.lit(0)).cast("int").alias(LABEL)
    )


def primary_vehicle(owner_vehicles: DataFrame) -> DataFrame:
    """Each owner's vehicle with the smallest vehicle_id (a fleet owner collapses to one row)."""
    cols = ["vehicle_id", "model_segment", "energy_type", "vehicle_age_bucket", "has_advanced_driver_assist",
            "warranty_remaining_months", "purchase_date", "vehicle_age_days"]
    first = owner_vehicles.groupBy("owner_id").agg(F.min(F.struct(*cols)).alias("v"))
    return first.select("owner_id", *[F.col(f"v.{c}").alias(c) for c in cols])


def model_features(
    owners: DataFrame,
    owner_vehicles: DataFrame,
    owner_features: DataFrame,
    touches: DataFrame,
    assignments: DataFrame,
    purchases: DataFrame,
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """One row per owner present in owners, owner_features, owner_vehicles and the label.

    Touch counts are zero for untouched owners.  They cover all touches, also
    those after assignment; that leak is part of the definition.

    Every side has about a row per owner.  Files of such short rows are so well compressed
    that Spark would broadcast millions of them, so the joins are told to shuffle.
    """
    vehicle = primary_vehicle(owner_vehicles).select(
        "owner_id", "model_segment", "energy_type", "vehicle_age_bucket", "has_advanced_driver_assist"
    )
    label = conversion_label(assignments, purchases, experiment)
    o = owners.select("owner_id", "city_tier", "acquisition_channel", "lifecycle_stage", "marketing_consent")
    f = owner_features.select("owner_id", *OWNER_PROFILE)
    j = (
        o.join(f.hint("merge"), "owner_id")
        .join(vehicle.hint("merge"), "owner_id")
        .join(label.hint("merge"), "owner_id")
        .join(touch_features(touches).hint("merge"), "owner_id", "left")
    )
    return j.select(
        "owner_id",
        LABEL,
        *CATEGORICAL,
        F.col("has_advanced_driver_assist").cast("int"),
        *OWNER_PROFILE,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in TOUCH_COUNTS],
    )


def numeric_long(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(owner_id, feature, value) for the non-null numeric values."""
    columns = columns or NUMERIC
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
    return features.select("owner_id", F.inline(cells)).where(F.col("value").isNotNull())


def exact_medians(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(feature, non_null, median): exact median of each column's non-null values."""
    middle = F.array(F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1)
    cells = numeric_long(features, columns).select(F.col("feature").alias("name"), "value")
    found = at_ranks(cells, [0.5], middle)
    return found.groupBy(F.col("name").alias("feature"), F.col("n").alias("non_null")).agg(F.avg("value").alias("median"))


def fitted_medians(features: DataFrame, columns: list[str] | None = None) -> dict[str, float]:
    return {r.feature: r.median for r in exact_medians(features, columns).collect()}


def imputed_columns(medians: dict[str, float]) -> dict[str, Column]:
    """Each categorical and numeric column without nulls: 'unknown' or the median stands in."""
    filled = {c: F.coalesce(F.col(c), F.lit(UNKNOWN)) for c in CATEGORICAL}
    return filled | {c: F.coalesce(F.col(c).cast("double"), F.lit(medians.get(c)).cast("double")) for c in NUMERIC}


def impute_features(features: DataFrame, medians: dict[str, float] | None = None) -> DataFrame:
    """Numeric nulls become the column median (as doubles); categorical nulls become 'unknown'.

    A column with no values at all stays null.
    """
    medians = fitted_medians(features) if medians is None else medians
    return features.select("owner_id", LABEL, *[value.alias(c) for c, value in imputed_columns(medians).items()])


def category_levels(features: DataFrame) -> dict[str, list[str]]:
    """Observed levels of each categorical column, sorted; a null counts as 'unknown'.

    Each level becomes a column of the model, so more than ``MOST_LEVELS`` are refused.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c), F.lit(UNKNOWN)).alias("level")) for c in CATEGORICAL])
    rows = features.select(F.inline(cells)).distinct().limit(MOST_LEVELS + 1).collect()
    if len(rows) > MOST_LEVELS:
        raise ValueError(f"more than {MOST_LEVELS} category levels: group rare ones first")
    levels: dict[str, list[str]] = {c: [] for c in CATEGORICAL}
    for r in rows:
        levels[r.column].append(r.level)
    return {c: sorted(v) for c, v in levels.items()}


def encoded_columns(features: DataFrame, medians: dict[str, float] | None = None) -> dict[str, Column]:
    """Every numeric column and an indicator per observed level, none dropped, as expressions over ``features``."""
    filled = imputed_columns(fitted_medians(features) if medians is None else medians)
    levels = category_levels(features)
    indicators = {f"{c}={level}": (filled[c] == F.lit(level)).cast("double") for c in CATEGORICAL for level in levels[c]}
    return {c: filled[c] for c in NUMERIC} | indicators


def standardized_columns(features: DataFrame, in_training: Column) -> dict[str, Column]:
    """Every encoded column less its mean, over its population deviation, both taken where ``in_training`` holds.

    A zero deviation becomes 1.
    """
    columns = encoded_columns(features)
    means, variances, rows = [0.0] * len(columns), [0.0] * len(columns), 0
    training = features.where(in_training)
    if not training.isEmpty():
        figures = Summarizer.metrics("mean", "variance", "count").summary(encoded_vector(columns))
        means, variances, rows = training.select(figures.alias("f")).select("f.mean", "f.variance", "f.count").first()
    deviations = [math.sqrt(v * (rows - 1) / rows) if v else 1.0 for v in variances]
    return {name: (value - F.lit(float(m))) / F.lit(s) for (name, value), m, s in zip(columns.items(), means, deviations)}


def encoded_vector(columns: dict[str, Column]) -> Column:
    """The columns as one vector; a column without any value counts as 0."""
    return array_to_vector(F.array(*[F.coalesce(value, F.lit(0.0)) for value in columns.values()]))


def cells_of(features: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """(owner_id, feature, value): one row per owner and column."""
    return features.select("owner_id", F.inline(F.array(*[F.struct(F.lit(name).alias("feature"), value.alias("value")) for name, value in columns.items()])))


def one_hot_features(features: DataFrame) -> DataFrame:
    """(owner_id, feature, value): numeric values and one indicator per observed level."""
    return cells_of(features, encoded_columns(features))


def with_split(features: DataFrame, test_fraction_tenths: int = 3, salt: str = "stratified_split") -> DataFrame:
    """Add ``is_test``: in each label class of n rows, 1 for the round-half-up(0.3 n) rows with the smallest u.

    u is a stable hash of the owner id (ties go by owner id), so the split does not depend
    on partitioning.  The cut-off of each class is found first; a row then
    tells by itself on which side it lies.
    """
    u = stable_unit(salt, "owner_id")
    wanted = F.floor((F.col("n") * test_fraction_tenths + 5) / 10)
    cuts = at_ranks(features.select(F.col(LABEL).alias("name"), u.alias("value")), [test_fraction_tenths / 10], F.array(wanted))
    tied = features.select(F.col(LABEL).alias("name"), "owner_id", u.alias("value")).join(F.broadcast(cuts), ["name", "value"])
    place = F.row_number().over(Window.partitionBy("name").orderBy("owner_id"))
    last = tied.withColumn("_place", place).where(F.col("_place") == F.col("rank") - F.col("before"))
    is_test = F.lit(False)
    for c in last.collect():
        before = (u < c.value) | ((u == c.value) & (F.col("owner_id") <= c.owner_id))
        is_test = is_test | ((F.col(LABEL) == c.name) & before)
    return features.withColumn(IS_TEST, is_test.cast("int"))


def stratified_split(features: DataFrame) -> DataFrame:
    """(owner_id, label, is_test) of every row."""
    return with_split(features).select("owner_id", LABEL, IS_TEST)


def standardize_features(split: DataFrame) -> DataFrame:
    """(owner_id, feature, value) of all encoded features, standardised by the training rows of ``split`` (see ``with_split``)."""
    return cells_of(split, standardized_columns(split, F.col(IS_TEST) == 0))
