"""How far the propensity model's features have moved between earlier and recent owners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownerpulse.functions.order_statistics import at_ranks
from ownerpulse.operators.features import CATEGORICAL, NUMERIC, numeric_long

BASELINE_BEFORE = "2025-12-01"
_SMALLEST_SHARE = 0.0001


def decile_edges(features: DataFrame) -> dict[str, list[float]]:
    """Distinct values of each numeric feature that close a tenth of its non-null values, at most nine."""
    tenths = F.transform(F.sequence(F.lit(1), F.lit(9)), lambda k: F.floor((k * F.col("n") + 9) / 10))
    found = at_ranks(numeric_long(features).select(F.col("feature").alias("name"), "value"), [k / 10 for k in range(1, 10)], tenths)
    return {r.name: sorted(r.edges) for r in found.groupBy("name").agg(F.collect_set("value").alias("edges")).collect()}


def model_feature_drift(features: DataFrame, owners: DataFrame, baseline_before: str = BASELINE_BEFORE) -> DataFrame:
    """Population stability index per feature, owners registered before ``baseline_before`` against the others.

    Numeric features are binned at the baseline's tenths; nulls form a bin of
    their own.  The index is null when either group has no owner.  ``features``
    is read several times; callers should persist it.
    """
    early = owners.select("owner_id", (F.col("register_date") < F.lit(baseline_before).cast("date")).alias("baseline"))
    rows = features.join(early, "owner_id")
    edges = decile_edges(rows.where("baseline"))

    def numeric_bin(name: str) -> Column:
        below = [(F.col(name).cast("double") > edge).cast("int") for edge in edges.get(name, [])]
        return F.when(F.col(name).isNotNull(), sum(below, F.lit(0)).cast("string"))

    bins = {c: F.col(c) for c in CATEGORICAL} | {c: numeric_bin(c) for c in NUMERIC}
    cells = F.array(*[F.struct(F.lit(name).alias("feature"), value.alias("bin")) for name, value in bins.items()])
    counts = (
        rows.select("baseline", F.inline(cells))
        .groupBy("feature", "bin")
        .agg(F.count_if("baseline").alias("old"), F.count_if(~F.col("baseline")).alias("new"))
    )
    totals = counts.groupBy("feature").agg(
        F.sum("old").alias("baseline_rows"), F.sum("new").alias("current_rows"), F.collect_list(F.struct("old", "new")).alias("bins")
    )

    def part(b: Column) -> Column:
        p, q = (F.when(b[c] == 0, _SMALLEST_SHARE).otherwise(b[c] / F.col(total)) for c, total in (("old", "baseline_rows"), ("new", "current_rows")))
        return (q - p) * F.ln(q / p)

    index = F.aggregate(F.transform("bins", part), F.lit(0.0), lambda a, b: a + b)
    names = features.sparkSession.createDataFrame([(name,) for name in bins], "feature string")
    return names.join(totals, "feature", "left").select(
        "feature",
        F.coalesce("baseline_rows", F.lit(0)).cast("bigint").alias("baseline_rows"),
        F.coalesce("current_rows", F.lit(0)).cast("bigint").alias("current_rows"),
        F.when((F.col("baseline_rows") > 0) & (F.col("current_rows") > 0), index).alias("psi"),
    )
