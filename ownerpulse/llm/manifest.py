"""A manifest of a dataset: Merkle trees over its rows, with a proof for every row.

The rows of each group (such as a source) are the leaves of a tree in the order of their
ids; every 16 neighbours hash to one node of the next level until one is left,
the subroot.  The subroots form a tree of their own, which ends in the root.
Whoever knows the root can check a single row with the row's proof.

Where a leaf stands is read from bitmaps of the ids, not found by sorting: each
group has a bit for every id, kept in words of 64 (words without ids take no
room), and a directory counts the bits before each word.  A leaf's place then
gives its slot in each level's run of 16.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ownerpulse.functions.ranking import global_positions, stable_copy
from ownerpulse.llm.running import preceding

_RUN_BITS = 4
_LOWEST = -(2**63)


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined texts, as lower-case hexadecimal digits."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def field(value: Column) -> Column:
    """A value in a form that keeps neighbours apart: its number of bytes, a colon and the value, or ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    """The leaf of a row with these values."""
    return digest(*[field(v) for v in values])


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it equals the manifest's root if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, run: digest(run["before"], node, run["after"]))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof."""
    return digest(F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), ""))


def places(rows: DataFrame, group: list[str], ids: list[str]) -> DataFrame:
    """Add ``place``: how many rows of the group come before this one in the order of ``ids``.

    ``group`` and ``ids`` hold no nulls, ids are whole numbers, and no two rows agree
    in all of them.  A later id only counts among rows with equal earlier ones.
    """
    at = ids[0]
    below = F.expr("bit_count(_bits & ~shiftleft(-1L, _bit))")
    located = rows.withColumn("_word", F.shiftright(at, 6)).withColumn("_bit", F.col(at).bitwiseAND(F.lit(63)).cast("int"))
    words = located.groupBy(*group, "_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"), F.count("*").alias("_rows"))
    index = stable_copy(preceding(stable_copy(words), group, "_word", ["_rows"]))
    placed = located.join(index, [*group, "_word"]).withColumn("place", F.col("_rows_before") + below)
    crowded = F.col("_rows") > F.expr("bit_count(_bits)")
    if index.where(crowded).isEmpty():
        return placed.select(*rows.columns, "place")
    # Some ids are repeated: they take more places than their one bit says.
    counts = placed.where(crowded).groupBy(*group, "_word", at).agg((F.count("*") - 1).alias("_more"))
    smaller = Window.partitionBy(*group, "_word").orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.withColumn("_shift", F.coalesce(F.sum("_more").over(smaller), F.lit(0))).drop("_word")
    moved = placed.join(stable_copy(shifts), [*group, at], "left").withColumn("place", F.col("place") + F.coalesce("_shift", F.lit(0)))
    single = moved.where(F.coalesce("_more", F.lit(0)) == 0).select(*rows.columns, "place")
    start = f"_start_{len(ids)}"
    repeated = moved.where("_more > 0").withColumn(start, F.col("place")).select(*rows.columns, start)
    within = places(repeated, [*group, at], ids[1:])
    return single.union(within.withColumn("place", F.col("place") + F.col(start)).select(single.columns))


def _levels(nodes: DataFrame, sizes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Runs of every level, and the one node left of each tree with its ``_depth``.

    ``nodes``: ``_tree``, ``place``, ``_digest``, ``_data``; ``sizes``: ``_tree`` and its number of ``_nodes``.
    Sizes are joined to the first runs, of which a large tree has far fewer than nodes.
    """
    slot = F.struct(F.col("place").bitwiseAND(F.lit((1 << _RUN_BITS) - 1)).alias("slot"), F.col("_digest").alias("digest"), F.col("_data").alias("data"))

    def runs(level: DataFrame, *carried: str) -> DataFrame:
        grouped = level.groupBy("_tree", F.shiftright("place", _RUN_BITS).alias("place"), *carried).agg(F.collect_list(slot).alias("_slots"))
        return grouped.withColumn("_slots", F.array_sort("_slots", lambda a, b: (a["slot"] - b["slot"]).cast("int")))

    first = stable_copy(runs(nodes).join(sizes, "_tree"))
    lone = first.where("_nodes = 1")
    tops = lone.select("_tree", "place", F.col("_slots")[0]["digest"].alias("_digest"), F.col("_slots")[0]["data"].alias("_data"), F.lit(0).alias("_depth"))
    levels = []
    left = sizes.agg(F.max("_nodes")).first()[0] or 0
    while left > 1:
        levels.append(first.where("_nodes > 1") if not levels else stable_copy(runs(above.where("_nodes > 1"), "_nodes")))
        above = levels[-1].select(
            "_tree",
            "place",
            F.ceil(F.col("_nodes") / (1 << _RUN_BITS)).alias("_nodes"),
            digest(F.array_join("_slots.digest", "")).alias("_digest"),
            F.lit(None).cast(nodes.schema["_data"].dataType).alias("_data"),
        )
        tops = tops.union(above.where("_nodes = 1").select("_tree", "place", "_digest", "_data", F.lit(len(levels))))
        left = -(-left >> _RUN_BITS)
    return levels, tops


def _with_proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves, each with the proof of its tree's top (``_proof``) extended down to it and the top's ``_kept``."""
    names = ["_tree", "place", "_digest", "_data", "_proof", "_kept"]
    nodes = tops.where(F.col("_depth") == len(levels)).select(names)
    for depth, runs in reversed(list(enumerate(levels))):
        above = nodes.select("_tree", "place", "_proof", "_kept")
        exploded = runs.join(above, ["_tree", "place"]).select("*", F.posexplode("_slots").alias("_at", "_slot"))
        digests = F.col("_slots.digest")
        others = F.struct(
            F.array_join(F.slice(digests, F.lit(1), F.col("_at")), "").alias("before"),
            F.array_join(F.slice(digests, F.col("_at") + 2, F.lit(1 << _RUN_BITS)), "").alias("after"),
        )
        nodes = exploded.select(
            "_tree",
            (F.shiftleft("place", _RUN_BITS) + F.col("_at")).alias("place"),
            F.col("_slot.digest").alias("_digest"),
            F.col("_slot.data").alias("_data"),
            F.concat(F.array(others), "_proof").alias("_proof"),
            "_kept",
        ).union(tops.where(F.col("_depth") == depth).select(names))
    return nodes


def manifest(rows: DataFrame, fields: list[str], key: str = "doc_id", group_col: str = "source", kept: list[str] | None = None) -> DataFrame:
    """Per row: ``key``, the columns ``kept``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    The leaf is the digest of ``fields``.  A proof lists, from the leaf up to the root,
    the digests before and after the row's own node in each run.  Null is a group of its own
    and comes first.  Null keys come first in their group; rows with equal keys
    stand in the order of their leaves, and repeated rows each have a leaf.  An
    empty table gives an empty result.
    """
    kept = kept or []
    leaves = stable_copy(
        rows.select(
            F.col(group_col).cast("string").alias("_group"),
            field(F.col(group_col)).alias("_tree"),
            F.coalesce(F.col(key).cast("bigint"), F.lit(_LOWEST)).alias("_id"),
            row_digest(*[F.col(f) for f in fields]).alias("_digest"),
            F.struct(F.col(key).alias("key"), *[F.col(k).alias(f"kept_{i}") for i, k in enumerate(kept)]).alias("_data"),
            F.monotonically_increasing_id().alias("_row"),
        )
    ).withColumn("_order", F.conv(F.substring("_digest", 1, 15), 16, 10).cast("bigint"))
    sizes = leaves.groupBy("_tree").agg(F.count("*").alias("_nodes"), F.first("_group").alias("_group"))
    levels, subroots = _levels(places(leaves.drop("_group"), ["_tree"], ["_id", "_order", "_row"]), sizes.select("_tree", "_nodes"))

    ordered = global_positions(subroots.join(sizes.select("_tree", "_group"), "_tree"), [F.col("_group").asc_nulls_first()], position_col="_at")
    trees = stable_copy(ordered.select("_tree", "_depth", "_digest", "_data", (F.col("_at") - 1).alias("place")))
    subtrees = trees.select(F.lit("").alias("_tree"), "place", "_digest", F.col("_tree").alias("_data"))
    above, root = _levels(subtrees, subtrees.groupBy("_tree").agg(F.count("*").alias("_nodes")))
    no_proof = F.array().cast("array<struct<before:string,after:string>>")
    proved = _with_proofs(above, root.withColumns({"_proof": no_proof, "_kept": F.col("_digest")}))
    tops = proved.select(F.col("_data").alias("_tree"), "_proof", F.struct(F.col("_digest").alias("subroot"), F.col("_kept").alias("root")).alias("_kept"))
    found = _with_proofs(levels, trees.withColumn("place", F.lit(0).cast("bigint")).join(stable_copy(tops), "_tree"))
    return found.select(
        F.col("_data.key").alias(key),
        *[F.col(f"_data.kept_{i}").alias(k) for i, k in enumerate(kept)],
        F.col("_digest").alias("leaf"),
        "_kept.subroot",
        "_kept.root",
        F.col("_proof").alias("proof"),
    )
