"""Exact values at given ranks (medians, tenths, cut-offs) without sorting the rows.

An approximate percentile with a guaranteed rank error brackets each wanted
rank.  Rows outside the brackets are only counted; those inside are counted by
distinct value, and only these counts are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ACCURACY = 10_000  # the percentile's rank is off by no more than a ten-thousandth of the values


def at_ranks(cells: DataFrame, fractions: list[float], ranks: Column) -> DataFrame:
    """``name``, ``n``, ``rank``, ``value`` and ``before`` for every wanted rank of every name.

    ``cells`` has ``name`` (few distinct ones, not null) and ``value`` (a double).  ``n`` counts
    a name's values, nulls left out.  ``ranks`` is an array expression over ``n`` of
    1-based ranks, each within one of ``n`` times one of ``fractions``; ranks outside
    1 to ``n`` give no row.  ``before`` is the number of smaller values.  ``cells`` is read twice.
    """
    margin = 3 / _ACCURACY
    edges = [min(max(f + side * margin, 0.0), 1.0) for f in fractions for side in (-1, 1)]
    known = cells.where(F.col("value").isNotNull())
    brackets = known.groupBy("name").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("_least"), F.max("value").alias("_most"), F.percentile_approx("value", edges, _ACCURACY).alias("_e")
    )
    many = F.col("n") > 10 * _ACCURACY  # of fewer values, all are counted
    edge = {
        "_low": F.when(many, F.array(*[F.col("_e")[i] for i in range(0, len(edges), 2)])).otherwise(F.array("_least")),
        "_high": F.when(many, F.array(*[F.col("_e")[i] for i in range(1, len(edges), 2)])).otherwise(F.array("_most")),
    }
    # One row per name.
    placed = known.join(F.broadcast(brackets.withColumns(edge)), "name").withColumn("_bracket", F.size(F.filter("_high", lambda h: F.col("value") > h)))
    inside = F.when(F.get("_low", F.col("_bracket")) <= F.col("value"), F.col("value"))
    counts = placed.groupBy("name", "n", "_bracket", inside.alias("value")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("name").orderBy("_bracket", F.col("value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    ordered = counts.withColumn("before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    held = F.filter(ranks, lambda r: (r > F.col("before")) & (r <= F.col("before") + F.col("_rows")))
    return ordered.withColumn("rank", F.explode(held)).select("name", "n", "rank", "value", "before")
