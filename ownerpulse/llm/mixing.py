"""Mix document sources to target weights.

Every source gets a share of a word budget by its weight, but at most a given
multiple of its own size.  Which documents make up the share is decided by a
hash of the document: whole passes over the source first, then every document
whose hash lies below a threshold.  Thresholds come from histograms of words by
source and leading hash bits; only the bucket in which the target falls is
split further, so nothing is sorted.  A larger target keeps all that a smaller one
takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ownerpulse.functions.ranking import stable_copy

_LEVEL_BITS = 12
_LEVELS = 5  # 60 bits of hash: each level looks into one bucket of the level above


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("bigint")


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """Add ``weight``: the given weights in turn to sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    return sources.withColumn("weight", F.element_at(F.lit(list(weights)), (place % len(weights) + 1).cast("int")).cast("double"))


def source_targets(sources: DataFrame, budget: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target``: words to take from each source (``source``, ``source_size``, ``weight``).

    ``budget`` times all words is shared by weight; no source gives more than
    ``most`` times its size, and what it can't give goes to the others by weight.
    That fills all sources to one level of words per weight, so sources are
    ordered by the level at which they are full.  One row per source passes
    through a single task.
    """
    full = F.col("_cap") / F.col("weight")
    by_level = Window.orderBy("_full", F.col("source").isNull(), "source")
    capped = sources.withColumn("_cap", most * F.col("source_size")).withColumn("_full", full)
    everything = Window.partitionBy()
    left = budget * F.sum("source_size").over(everything) - (F.sum("_cap").over(by_level) - F.col("_cap"))
    open_weight = F.sum("weight").over(everything) - (F.sum("weight").over(by_level) - F.col("weight"))
    level = capped.withColumn("_level", left / open_weight)
    shared = F.max(F.when(F.col("_level") <= F.col("_full"), F.col("_level"))).over(everything)
    return level.withColumn("target", F.coalesce(F.least("_cap", shared * F.col("weight")), "_cap")).drop("_cap", "_full", "_level")


def _bucket(level: int) -> Column:
    """Hash bits of one level, the leading ones at level 0."""
    return F.shiftrightunsigned("_hash", 64 - _LEVEL_BITS * (level + 1)).bitwiseAND(F.lit((1 << _LEVEL_BITS) - 1))


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, the passes over all of it and the hash threshold of the partial pass.

    A document is in the partial pass when the leading 60 bits of its hash are
    below ``_limit``.  The last bucket holds one document, or several of equal
    hash, and is taken when that brings the source nearer to its target.
    """
    state = targets.where("source_size > 0").select(
        "source",
        F.floor(F.col("target") / F.col("source_size")).alias("_passes"),
        (F.col("target") - F.floor(F.col("target") / F.col("source_size")) * F.col("source_size")).alias("_need"),
        F.lit(0).cast("bigint").alias("_limit"),
    )
    before = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    rows = sized.where("size > 0").select("source", "size", "_hash")
    for level in range(_LEVELS):
        inside = rows
        if level:
            at_limit = F.shiftrightunsigned("_hash", 64 - _LEVEL_BITS * level) == F.col("_limit")
            inside = rows.join(state.select(F.col("source").alias("_s"), "_limit"), F.col("source").eqNullSafe(F.col("_s")) & at_limit).drop("_s", "_limit")
        histogram = inside.groupBy("source", _bucket(level).alias("_bucket")).agg(F.sum("size").alias("_words"))
        filled = histogram.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
        reach = filled.join(state.select(F.col("source").alias("_s"), "_passes", "_need", "_limit"), F.col("source").eqNullSafe(F.col("_s"))).where("_before <= _need")
        last = reach.groupBy("source").agg(F.max(F.struct("_bucket", "_before", "_words", "_passes", "_need", "_limit")).alias("b"))
        state = stable_copy(
            last.select(
                "source",
                "b._passes",
                (F.col("b._need") - F.col("b._before")).alias("_need"),
                (F.shiftleft("b._limit", _LEVEL_BITS) + F.col("b._bucket")).alias("_limit"),
                F.col("b._words").alias("_words"),
            )
        )
    return state.select("source", "_passes", (F.col("_limit") + F.when(F.col("_need") * 2 > F.col("_words"), 1).otherwise(0)).alias("_limit"))


def mix(
    documents: DataFrame,
    key: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (3, 1, 2),
    budget: float = 1.5,
    most: float = 2.0,
) -> DataFrame:
    """Per document: ``key``, ``source``, ``size``, ``source_size``, ``target`` of its source, ``times`` and ``taken`` words.

    Null is a source of its own; a null text has size 0, and a document without
    words is never taken.  Rows with the same key are taken together.  The same
    documents are taken in every run.  An empty table gives an empty result.
    """
    sized = stable_copy(
        documents.select(
            F.col(key).alias("_key"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            F.xxhash64(F.lit("mix"), F.col(key)).alias("_hash"),
        )
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stable_copy(source_targets(cyclic_weights(sources, weights), budget, most))
    limits = thresholds(sized, targets).withColumnRenamed("source", "_t")
    plan = targets.join(limits, F.col("source").eqNullSafe(F.col("_t")), "left").select(F.col("source").alias("_s"), "source_size", "target", "_passes", "_limit")
    below = F.shiftrightunsigned("_hash", 64 - _LEVEL_BITS * _LEVELS) < F.col("_limit")
    times = F.when(F.col("size") > 0, F.col("_passes") + below.cast("bigint")).otherwise(0)
    return (
        sized.join(stable_copy(plan), F.col("source").eqNullSafe(F.col("_s")))
        .withColumn("times", F.coalesce(times, F.lit(0)).cast("bigint"))
        .select(F.col("_key").alias(key), "source", "size", "source_size", "target", "times", (F.col("times") * F.col("size")).alias("taken"))
    )
