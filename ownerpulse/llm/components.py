"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownerpulse.functions.ranking import stable_copy


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is connected to, for every id in ``links`` (``a``, ``b``).

    Each link leads from a larger id down to a smaller one.  In each round a
    link's lower end moves on to the smallest neighbour of that end, and then all lower
    ends of an id are hung on its smallest one.  This keeps the components, and
    ends when each of them is a star around its smallest id.  Ids without
    links to others don't appear.
    """
    edges = stable_copy(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        nearest = edges.union(edges.select("b", "a")).groupBy(F.col("a").alias("_id")).agg(F.min("b").alias("_least"))
        down = edges.join(nearest, F.col("b") == F.col("_id")).select(
            "a", F.least("b", "_least").alias("b"), (F.col("_least") < F.col("b")).alias("moved")
        )
        lowest = down.groupBy(F.col("a").alias("_id")).agg(F.min("b").alias("_least"))
        hung = down.join(lowest, F.col("a") == F.col("_id")).select(
            F.inline(
                F.array(
                    F.struct("a", F.col("_least").alias("b"), "moved"),
                    F.struct(F.col("b").alias("a"), F.col("_least").alias("b"), F.lit(True).alias("moved")),
                )
            )
        )
        edges = stable_copy(hung.where("a <> b").groupBy("a", "b").agg(F.max("moved").alias("moved")))
        moved = edges.agg(F.max("moved")).first()[0]
        edges = edges.select("a", "b")
        if not moved:
            return edges.union(edges.select("b", "b").distinct()).toDF("id", "component")
