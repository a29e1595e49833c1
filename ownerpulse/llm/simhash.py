"""Groups of documents whose 64-bit SimHash fingerprints differ in few bits.

Equal fingerprints count as one.  The 64 bits are cut into more blocks than bits
may differ, so two near fingerprints agree in whole blocks: they meet in
the group of all fingerprints with the same bits there.  Each group is searched as a
vantage-point tree: its fingerprints are dealt out by their distance from one
of them, and as distances obey the triangle inequality, only branches whose distances
differ by no more than the limit are compared.  The first level of a large
group's tree is cut into shards that meet in different tasks; fingerprints go
to every shard that their limit reaches.  No near pair is lost.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownerpulse.functions.ranking import stable_copy
from ownerpulse.llm.batches import map_texts
from ownerpulse.llm.components import components

_U = np.uint64
_SEED = 42
_AT_ONCE = 1 << 16  # shingles of a text that are counted together
_SHARD = 4096  # fingerprints of a group that are searched in one task; more are dealt out in shards
_LEAF = 128  # fingerprints that are compared without another vantage point


def fingerprint(text: bytes, width: int = 4) -> int:
    """SimHash of the runs of ``width`` words, lower-cased in A-Z: a bit is set when over half of their hashes have it.

    Words are separated by ASCII white space.  Fewer words make one run; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
    length = min(width, len(words))
    begins, ends = starts[: len(words) - length + 1], starts[length:] - 1
    ones = np.zeros(64, np.int64)
    for i in range(0, len(begins), _AT_ONCE):
        pairs = zip(begins[i : i + _AT_ONCE].tolist(), ends[i : i + _AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], _SEED) for a, b in pairs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(begins), bitorder="little").view("<u8")[0])


def near_pairs(points: np.ndarray, left: np.ndarray, right: np.ndarray, most: int) -> list[np.ndarray]:
    """Pairs (one column each) of ``left`` and ``right`` whose points differ in ``most`` bits at most.

    Both hold indexes of ``points``; when they are the same array, each pair is found once.
    """
    same = left is right
    if len(left) == 0 or len(right) == 0 or (same and len(left) == 1):
        return []
    if min(len(left), len(right)) <= _LEAF:
        return _compared(points, left, right, most)
    vantage = points[left[len(left) // 2]]
    near, far = np.bitwise_count(points[left] ^ vantage).astype(int), np.bitwise_count(points[right] ^ vantage).astype(int)
    middle = int(np.median(near))
    if middle == near.max():
        middle -= 1
    if near.min() > middle or near.max() - near.min() <= most:
        return _compared(points, left, right, most)  # all so near to each other that no branch can be left out
    inner, outer = left[near <= middle], left[near > middle]
    if same:
        across = near_pairs(points, left[(near <= middle) & (near > middle - most)], left[(near > middle) & (near <= middle + most)], most)
        return near_pairs(points, inner, inner, most) + near_pairs(points, outer, outer, most) + across
    return near_pairs(points, inner, right[far <= middle + most], most) + near_pairs(points, outer, right[far > middle - most], most)


def _compared(points: np.ndarray, left: np.ndarray, right: np.ndarray, most: int) -> list[np.ndarray]:
    """Near pairs by comparing all of ``left`` with all of ``right``, a part at a time."""
    found = []
    step = max(1, (1 << 20) // len(right))
    for i in range(0, len(left), step):
        a, b = np.nonzero(np.bitwise_count(points[left[i : i + step], None] ^ points[right]) <= most)
        if left is right:
            a, b = a[a + i < b], b[a + i < b]
        if len(a):
            found.append(np.stack([left[a + i], right[b]]))
    return found


def _spanning(pairs: list[np.ndarray], n: int) -> np.ndarray:
    """As many of the pairs as connect all that they connect."""
    root = list(range(n))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    kept = []
    for part in pairs:
        for a, b in part.T.tolist():
            x, y = top(a), top(b)
            if x != y:
                root[x] = y
                kept.append((a, b))
    return np.array(kept, np.int64).reshape(-1, 2)


def _masks(most: int, rows: int) -> list[int]:
    """Sets of bits such that two fingerprints that differ in ``most`` bits at most agree in all bits of one of the sets.

    The sets have the more bits, and there are the more of them, the more fingerprints
    there are, so that on average no more than a shard of unlike ones agree in a set.
    """
    agreeing = 1
    while rows / 2 ** (64 * agreeing / (most + agreeing)) > _SHARD:
        agreeing += 1
    edges = [64 * i // (most + agreeing) for i in range(most + agreeing + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, agreeing)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(prints: DataFrame, most: int = 4) -> DataFrame:
    """Pairs (``a``, ``b``) of distinct fingerprints (``print``) that connect all that differ in ``most`` bits at most."""
    masks = F.lit(_masks(most, prints.count())).cast("array<bigint>")
    members = prints.select("print", F.posexplode(masks).alias("block", "_mask")).select("print", "block", F.col("print").bitwiseAND(F.col("_mask")).alias("bits"))
    groups = members.groupBy("block", "bits").agg(F.count("*").alias("_size"), F.min("print").alias("_vantage")).where("_size > 1")
    placed = members.join(groups, ["block", "bits"]).withColumn("_ring", F.bit_count(F.col("print").bitwiseXOR(F.col("_vantage"))))
    small = placed.where(F.col("_size") <= _SHARD).select("block", "bits", F.lit(0).alias("low"), F.lit(0).alias("high"), F.lit(0).alias("own"), "print")
    found = small.union(_shards(placed.where(F.col("_size") > _SHARD), most))

    def search(key: tuple, table: pa.Table) -> pa.Table:
        low, high = key[2].as_py(), key[3].as_py()
        signed = table["print"].to_numpy()
        own = table["own"].to_numpy()
        left = np.flatnonzero(own == low)
        right = left if low == high else np.flatnonzero(own == high)
        links = signed[_spanning(near_pairs(signed.view(_U), left, right, most), len(signed))]
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return found.groupBy("block", "bits", "low", "high").applyInArrow(search, "a bigint, b bigint")


def _shards(placed: DataFrame, most: int) -> DataFrame:
    """Deal large groups out in shards by distance from the vantage point; ``low`` and ``high`` are two that may hold near pairs.

    A shard holds fingerprints of one distance; a distance that many have is cut in several.
    """
    rings = placed.groupBy("block", "bits", "_ring").agg(F.ceil(F.count("*") / _SHARD).cast("int").alias("_cuts"))
    reached = rings.select("block", "bits", F.col("_ring").alias("_to"), F.col("_cuts").alias("_to_cuts"))
    near = rings.join(reached, ["block", "bits"]).where(F.abs(F.col("_to") - F.col("_ring")) <= most)
    shards = F.flatten(F.collect_list(F.transform(F.sequence(F.lit(0), F.col("_to_cuts") - 1), lambda i: F.col("_to") * (1 << 24) + i)))
    partners = near.groupBy("block", "bits", "_ring", "_cuts").agg(shards.alias("_partners"))
    own = F.col("_ring") * (1 << 24) + F.pmod(F.xxhash64("print"), "_cuts").cast("int")
    met = placed.join(partners, ["block", "bits", "_ring"]).select("block", "bits", "print", own.alias("own"), F.explode("_partners").alias("_other"))
    return met.select("block", "bits", F.least("own", "_other").alias("low"), F.greatest("own", "_other").alias("high"), "own", "print")


def near_fingerprints(documents: DataFrame, key: str = "doc_id", text_col: str = "text", width: int = 4, most: int = 4) -> DataFrame:
    """Per document: ``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    ``component_id`` is the smallest key that is connected to the document by
    fingerprints that differ in ``most`` bits at most, the document itself
    included.  Null and empty texts have fingerprint 0, which is compared like any
    other.  Rows that repeat a key stay; a null key never is a ``component_id``
    unless all keys of the group are null.
    """

    def make():
        return lambda text: (int(np.array(fingerprint(text or b"", width), _U).view(np.int64)),)

    docs = stable_copy(map_texts(documents.select(F.col(key).alias("_key"), F.col(text_col).alias("_text")), "_text", make, "print bigint"))
    prints = stable_copy(docs.groupBy("print").agg(F.min("_key").alias("_first")))
    joined = components(near_links(prints, most)).toDF("_id", "_group")
    grouped = prints.join(joined, F.col("print") == F.col("_id"), "left").select("print", "_first", F.coalesce("_group", "print").alias("_group"))
    grouped = stable_copy(grouped)
    firsts = grouped.groupBy("_group").agg(F.min("_first").alias("component_id"))
    classes = grouped.join(firsts, "_group").select("print", "component_id")
    return docs.join(classes, "print").select(F.col("_key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
