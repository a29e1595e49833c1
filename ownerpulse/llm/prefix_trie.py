"""A trie of conversations: what they have in common from their first turn on.

Every distinct sequence of first turns is a node.  Conversations that share a
prefix share its nodes, so a prompt cache, or a packed training batch, needs each only once.

Conversations are cut into blocks of a fixed number of turns.  They are grouped by the
digests of whole blocks first; only where blocks that follow the same prefix
differ are their turns compared, to find the turn at which they part.  Digests
are keyed by the turn's place and combined by exclusive or, so that the
digest of a prefix is a running total.

Each node belongs to its conversation with the smallest id.  A conversation's own nodes
are the last part of its path, so a total over a subtree is the total of what
the conversations that pass the node own, less what the owner has above it.  No step
goes from level to level, and none gathers a conversation or the members of a node in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownerpulse.functions.ranking import stable_copy
from ownerpulse.llm.manifest import places
from ownerpulse.llm.running import preceding

_BLOCK_BITS = 3  # turns per block: 8
_IDS_BITS = 12  # ids per piece of a list of ids
_NO_ID = -(2**63)
_NODE = ["depth", "_x", "_y"]


def _combined(column: Column) -> Column:
    return F.aggregate(column, F.lit(0).cast("bigint"), lambda a, b: a.bitwiseXOR(b))


def _blocks(turns: DataFrame) -> DataFrame:
    """One row per conversation and block: its turns, their combined digests and those of all blocks before."""
    turn = F.struct("place", F.xxhash64("place", "_x").alias("x"), F.xxhash64("place", "_y").alias("y"), "bytes")
    blocks = (
        turns.groupBy("_conv", F.shiftright("place", _BLOCK_BITS).alias("block"))
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        .withColumns({"_x": _combined(F.col("turns.x")), "_y": _combined(F.col("turns.y"))})
    )
    return stable_copy(preceding(stable_copy(blocks), ["_conv"], "block", ["_x", "_y"], xor=True))


def _nodes(groups: DataFrame, totals: dict[str, Column]) -> DataFrame:
    """Nodes of all turns in ``groups`` of equal blocks, with ``totals`` of the groups' columns.

    Blocks that nothing else follows the same prefix with are taken as they
    are; turns of all others are grouped by the prefix that ends with them.
    """

    def upto(name: str, turns: Column) -> Column:
        return F.col(f"_{name}_before").bitwiseXOR(_combined(F.slice(F.col(f"turns.{name}"), F.lit(1), turns)))

    start = ["block", "_x_before", "_y_before"]
    siblings = groups.groupBy(*start).agg(F.count("*").alias("_siblings"))
    values = list(totals)
    turns = groups.join(siblings, start).select("*", F.posexplode("turns").alias("_at", "_turn"))
    ends = turns.select(
        (F.col("_turn.place") + 1).alias("depth"),
        *[upto(n, F.col("_at") + 1).alias(f"_{n}") for n in "xy"],
        *[upto(n, F.col("_at")).alias(f"_{n}_parent") for n in "xy"],
        F.col("_turn.bytes").alias("bytes"),
        "_siblings",
        *values,
    )
    keys = [*_NODE, "_x_parent", "_y_parent", "bytes"]
    alone = ends.where("_siblings = 1").select(*keys, *values)
    return alone.union(ends.where("_siblings > 1").groupBy(*keys).agg(*[total.alias(v) for v, total in totals.items()]))


def _id_digests(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` per node: SHA-256 of the ascending ids (``_conv``) of a node, joined by commas.

    Ids are joined piece by piece before they meet, and the pieces pass through the
    hash one after the other.
    """
    known = F.when(F.col("_conv") != _NO_ID, F.col("_conv"))
    pieces = ends.groupBy(*_NODE, F.shiftright("_conv", _IDS_BITS).alias("_piece")).agg(
        F.array_join(F.array_sort(F.collect_list(known)).cast("array<string>"), ",").alias("_ids")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, None, []

        def table() -> pa.RecordBatch:
            columns = list(zip(*done)) or [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[*_NODE, "ends_sha256"])

        types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        for batch in batches:
            for *key, ids in zip(*[batch.column(c).to_pylist() for c in [*_NODE, "_ids"]]):
                if key == node:
                    state.update(("," + ids).encode())
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256(ids.encode())
            yield table()
            done.clear()
        if node:
            done.append((*node, state.hexdigest()))
            yield table()

    ordered = pieces.repartition(*_NODE).sortWithinPartitions(*_NODE, "_piece").select(*_NODE, "_ids")
    return ordered.mapInArrow(run, "depth bigint, _x bigint, _y bigint, ends_sha256 string")


def prefix_trie(
    conversations: DataFrame,
    key: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    ids: DataFrame | None = None,
) -> DataFrame:
    """One row per node of the trie of all conversations.

    ``conv_id`` (smallest id of the conversations that start with the node's turns)
    and ``depth`` (number of turns, 0 for the root) identify a node;
    ``parent_conv_id`` and ``depth - 1`` its parent.  ``n_convs`` conversations
    pass it, ``n_children`` nodes follow it and ``n_leaves`` nodes without children lie
    in its subtree, itself included.  ``saved_bytes`` is the text of the subtree that
    needn't be repeated: for each node, the bytes of its last text times the conversations
    beyond the first.  ``ends_sha256`` is the digest of the ids of the conversations that end here.

    Turns are ordered by ``turn_col``, null first; turns with the same number follow each other
    in an order that depends on their content only.  Null roles and texts count as
    empty.  Rows without an id make up one conversation, whose id is null and
    smaller than all others.  ``ids`` may name more conversations (``key``), which
    have no turns.  Without conversations there is no node, not even a root.
    """
    conv = F.coalesce(F.col(key).cast("bigint"), F.lit(_NO_ID)).alias("_conv")
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    rows = conversations.select(
        conv,
        F.coalesce(F.col(turn_col).cast("bigint"), F.lit(_NO_ID)).alias("_turn"),
        F.xxhash64(role, text).alias("_x"),
        F.xxhash64(F.lit(1), text, role).alias("_y"),
        F.octet_length(text).cast("bigint").alias("bytes"),
        F.monotonically_increasing_id().alias("_row"),
    )
    turns = places(stable_copy(rows), ["_conv"], ["_turn", "_x", "_row"])
    blocks = _blocks(turns)

    same = ["block", "_x_before", "_y_before", "_x", "_y"]
    counted = {"n_convs": F.sum("n_convs"), "_conv": F.min("_conv")}
    groups = blocks.groupBy(*same).agg(F.count("*").alias("n_convs"), F.min("_conv").alias("_conv"), F.first("turns").alias("turns"))
    lengths = blocks.groupBy("_conv").agg(F.sum(F.size("turns")).alias("depth"), *[F.bit_xor(n).alias(n) for n in ("_x", "_y")])
    if ids is not None:
        idle = ids.select(conv).distinct().join(lengths, "_conv", "left_anti")
        lengths = lengths.union(idle.select("_conv", *[F.lit(0).cast("bigint") for _ in _NODE]))
    lengths = stable_copy(lengths)
    zero = F.lit(0).cast("bigint")
    root = lengths.agg(F.count("*").alias("n_convs"), F.min("_conv").alias("_conv")).where("n_convs > 0")
    none = F.lit(None).cast("bigint")
    top = root.select(*[zero.alias(c) for c in _NODE], none.alias("_x_parent"), none.alias("_y_parent"), zero.alias("bytes"), "n_convs", "_conv")
    nodes = stable_copy(_nodes(stable_copy(groups), counted).union(top).withColumn("_saved", (F.col("n_convs") - 1) * F.col("bytes")))

    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("_x_parent").alias("_x"), F.col("_y_parent").alias("_y"))
    owned = preceding(nodes.join(children.agg(F.count("*").alias("n_children")), _NODE, "left"), ["_conv"], "depth", ["_saved"])
    owned = stable_copy(owned.withColumn("n_children", F.coalesce("n_children", zero)))
    owners = stable_copy(owned.groupBy("_conv").agg(F.sum("_saved").alias("_total"), F.count_if(F.col("n_children") == 0).alias("_leaves")))

    summed = {"_total": F.sum("_total"), "_leaves": F.sum("_leaves")}
    passing = blocks.join(owners, "_conv").groupBy(*same).agg(F.first("turns").alias("turns"), *[t.alias(v) for v, t in summed.items()])
    below = _nodes(passing, summed).select(*_NODE, *summed)
    below = below.union(owners.agg(*summed.values()).select(*[zero for _ in _NODE], "*"))
    parents = owned.select((F.col("depth") + 1).alias("depth"), F.col("_x").alias("_x_parent"), F.col("_y").alias("_y_parent"), F.col("_conv").alias("_parent"))

    def known(name: str) -> Column:
        return F.when(F.col(name) != _NO_ID, F.col(name))

    return (
        owned.join(below, _NODE)
        .join(_id_digests(lengths), _NODE, "left")
        .join(parents, ["depth", "_x_parent", "_y_parent"], "left")
        .select(
            known("_conv").alias("conv_id"),
            "depth",
            known("_parent").alias("parent_conv_id"),
            "n_convs",
            "n_children",
            F.col("_leaves").alias("n_leaves"),
            (F.col("_total") - F.col("_saved_before")).alias("saved_bytes"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
