"""Exact row positions in a global order without funnelling rows into one task.

``Window.orderBy`` without a partition moves every row to a single task.  Here
rows are range-partitioned on the sort key (Spark samples the key to pick the
boundaries, so a hot value of a leading column is split by the later ones),
sorted within each partition and numbered locally; a small table of
per-partition counts then gives each partition's offset.  Only that table,
whose size is bounded by the number of partitions times the number of groups,
is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ownerpulse.sources.sinks import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def _name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def default_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def global_positions(
    df: DataFrame,
    order: list[Column | str],
    groups: list[str] | None = None,
    position_col: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``position_col``: 1-based position of each row within its group in ``order``.

    ``order`` must be a total order (end it with a unique key); ``groups`` should
    have few distinct values (label classes, feature names).
    """
    groups = list(groups or [])
    spark = df.sparkSession
    n_parts = partitions or default_partitions(spark)
    keys = [F.col(g) for g in groups] + [_name(c) for c in order]
    ranged = (
        df.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_rid", _LOCAL_BITS))
        .withColumn("_local", F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    # Range boundaries come from a sample, so every consumer must read one copy.
    ranged = stable_copy(ranged)
    stats = ranked_offsets(ranged, groups)
    return (
        ranged.join(F.broadcast(stats), ["_part", *groups])
        .withColumn(position_col, (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("bigint"))
        .drop("_rid", "_part", "_local", "_offset", "_first")
    )


def stable_copy(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint and cut its lineage.

    Uses the session's checkpoint folder; when none is set, one is created
    under the job output root.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ranked_offsets(ranged: DataFrame, groups: list[str]) -> DataFrame:
    """Per (partition, group): rows before it in the group, and its first local index."""
    per_part = ranged.groupBy("_part", *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    w = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    earlier = w.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return per_part.select(
        "_part", *groups, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
