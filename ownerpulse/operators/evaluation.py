"""Ranking metrics of a score against a binary label: ROC AUC and decile lift."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ownerpulse.functions.ranking import global_positions

_BIG = T.DecimalType(38, 0)


def roc_auc(scored: DataFrame, score: str, label: str, key: str) -> DataFrame:
    """Exact area under the ROC curve, ties counted half (Mann-Whitney with mid-ranks).

    Rows are positioned by (score, key); the mid-rank of a score is derived from
    its first position and its count, so no pairs are formed.
    """
    rows = scored.where(F.col(score).isNotNull()).select(score, label, key)
    pos = global_positions(rows, [score, key])
    per_score = pos.groupBy(score).agg(
        F.min("position").alias("first"),
        F.count(F.lit(1)).alias("c"),
        F.sum((F.col(label) == 1).cast("long")).alias("p"),
    )
    twice_ranks = F.col("p").cast(_BIG) * (2 * (F.col("first") - 1) + F.col("c") + 1).cast(_BIG)
    g = per_score.agg(
        F.coalesce(F.sum("p"), F.lit(0)).cast("bigint").alias("positives"),
        (F.coalesce(F.sum("c"), F.lit(0)) - F.coalesce(F.sum("p"), F.lit(0))).cast("bigint").alias("negatives"),
        F.sum(twice_ranks).alias("s2"),
    )
    pp = F.col("positives").cast(_BIG)
    u2 = F.col("s2") - pp * (pp + 1)
    denom = 2 * pp * F.col("negatives").cast(_BIG)
    auc = F.when((F.col("positives") == 0) | (F.col("negatives") == 0), F.lit(None)).otherwise(
        u2.cast("double") / denom.cast("double")
    )
    return g.select("positives", "negatives", auc.cast("double").alias("roc_auc"))


def approx_roc_auc(scored: DataFrame, score: str, label: str, buckets: int = 4000, accuracy: int = 100_000) -> DataFrame:
    """ROC AUC from quantile buckets of the score: one pass for boundaries, one for counts.

    Equal scores always share a bucket, so exact ties count half as they should;
    only distinct scores merged into one bucket add error, bounded by the share
    of (positive, negative) pairs that fall in a common bucket.
    """
    rows = scored.where(F.col(score).isNotNull()).select(F.col(score).cast("double").alias("s"), F.col(label).alias("y"))
    qs = [i / buckets for i in range(1, buckets)]
    cut = rows.agg(F.percentile_approx("s", qs, accuracy).alias("b")).collect()[0].b or []
    splits = [float("-inf"), *sorted(set(cut)), float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="s", outputCol="cell").transform(rows)
    per = bucketed.groupBy("cell").agg(
        F.sum((F.col("y") == 1).cast("long")).alias("p"), F.sum((F.col("y") != 1).cast("long")).alias("n")
    )
    below = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("neg_below", F.coalesce(F.sum("n").over(below), F.lit(0)))
    g = per.agg(
        F.sum("p").cast("bigint").alias("positives"),
        F.sum("n").cast("bigint").alias("negatives"),
        F.sum(F.col("p").cast("double") * (F.col("neg_below") + 0.5 * F.col("n"))).alias("num"),
    )
    auc = F.when((F.col("positives") == 0) | (F.col("negatives") == 0), F.lit(None)).otherwise(
        F.col("num") / (F.col("positives").cast("double") * F.col("negatives").cast("double"))
    )
    return g.select(
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
        auc.cast("double").alias("roc_auc_approx"),
    )


def decile_lift(scored: DataFrame, score: str, label: str, key: str, fraction_tenths: int = 1) -> DataFrame:
    """Label means over all rows, the first k and the last k rows by (score desc, key), k = max(1, ceil(0.1 n))."""
    rows = scored.select(score, label, key)
    pos = global_positions(rows, [F.col(score).desc_nulls_last(), F.col(key).asc()])
    n = pos.count()
    k = max(1, -(-n * fraction_tenths // 10))
    y = F.col(label).cast("double")
    g = pos.agg(
        F.avg(y).alias("overall_test_conversion_rate"),
        F.avg(F.when(F.col("position") <= k, y)).alias("top_decile_conversion_rate"),
        F.avg(F.when(F.col("position") > n - k, y)).alias("bottom_decile_conversion_rate"),
    )
    overall = F.col("overall_test_conversion_rate")
    return g.select(
        "overall_test_conversion_rate",
        "top_decile_conversion_rate",
        "bottom_decile_conversion_rate",
        F.when(overall == 0, F.lit(0.0)).otherwise(F.col("top_decile_conversion_rate") / overall).alias(
            "top_decile_lift"
        ),
    )
