"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

Candidates come from PartEnum signatures.  Sets of similar size belong to a
common size band.  Two similar sets of a band differ in few shingles, at most k.  The
domain of shingle hashes is partitioned into enough parts that one of them
holds at most one of the differences; each part is cut in three, and a signature is
made of every two of the three pieces.  Whatever the differences are, similar
sets therefore share a signature.

Equal sets are joined first and go on as one.  Sets that share a signature meet
in the group of the smallest document that has it; they are never listed in pairs.
Unlike sets share signatures too, such as those of a frequent passage.  In each group
sets of similar size are therefore compared by sketches: bit vectors whose
distance never exceeds that of the sets.  Only clusters connected by near sketches
are searched for pairs that are really similar; pairs that are already connected
aren't compared.  No similar pair is lost.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ownerpulse.functions.ranking import stable_copy
from ownerpulse.llm.batches import map_texts
from ownerpulse.llm.components import components

_U = np.uint64
_ODD = [_U(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63)]
_CHUNK_SETS = 2048  # sets of a cluster that are compared in one task, and
_CHUNK_SHINGLES = 2_000_000  # their shingles; a larger cluster is dealt out in chunks, of which every two meet
_CHUNK_SKETCHES = 8192  # sketches are small, so that more of them fit
_MOST_SENT = 1_000_000  # short rows that may be sent to every task


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(31))) * _ODD[0]
    return (x ^ (x >> _U(29))) * _ODD[1] ^ (x >> _U(32))


def shingles(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``width`` words, lower-cased in A-Z.

    Words are separated by ASCII white space.  Fewer words make one shingle; no word, none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, _U)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), _U, len(words))
    length = min(width, len(words))
    total = np.full(len(words) - length + 1, length, _U)
    for i in range(length):
        total = _mix(total + hashes[i : len(hashes) - length + 1 + i])
    return np.unique(total)


def most_differences(a: int, b: int, percent: int) -> int:
    """How many shingles can be in one of two similar sets of these sizes but not in the other."""
    return (100 - percent) * (a + b) // (100 + percent)


def signatures(hashes: np.ndarray, percent: int) -> np.ndarray:
    """PartEnum signatures of a set; sets that are similar but not equal share at least one.

    Signatures of two empty pieces would be common to unlike sets.  They are left
    out when the set has so many parts without them that one of those must still
    hold at most one difference.
    """
    n = len(hashes)
    if 100 * n < percent * (n + 1) and 100 * (n - 1) < percent * n:
        return np.zeros(0, _U)  # too small to be similar to any other set
    ratio = 100 / percent
    band = int(np.log(n) / np.log(ratio) + 1e-9)
    sums = np.concatenate([np.zeros(1, _U), np.cumsum(_mix(hashes))])
    out = []
    for tag in (band - 1, band):  # sets of a band and the next share the lower one's tag
        differences = most_differences(int(ratio ** (tag + 1)) + 1, int(ratio ** (tag + 2)) + 1, percent)
        parts = differences // 2 + 1
        parts += int(parts * min(12 * np.exp(-2 * ratio ** (tag + 1) / (3 * parts)), 0.5))  # spare ones, as some are nearly empty
        edges = np.searchsorted(hashes, (np.arange(1, 3 * parts) * (2.0**64 / (3 * parts))).astype(_U))
        starts = np.concatenate([[0], edges, [n]])
        piece = (sums[starts[1:]] - sums[starts[:-1]]).reshape(parts, 3)
        filled = np.diff(starts).reshape(parts, 3) > 0
        two_filled = filled.sum(axis=1) > 1  # no two pieces of the part are both empty
        spare = 2 * np.count_nonzero(two_filled) > differences
        place = _mix(np.arange(parts).astype(_U) * _ODD[2] + _U(tag + 2))
        for i, (a, b) in enumerate(((0, 1), (0, 2), (1, 2))):
            signature = _mix(piece[:, a] * _ODD[3] + _mix(piece[:, b] + place + _U(i)))
            out.append(signature[filled[:, a] | filled[:, b]] if spare else signature)
    return np.concatenate(out)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def sketch(hashes: np.ndarray, size: int | None = None) -> bytes:
    """For each of some bits, whether an odd number of shingles fall on it.

    There are two to four bits for each of ``size`` shingles (the set's own number by default), 4 KB at most.
    """
    bits = 1 << int(np.clip(np.ceil(np.log2(2 * (size or len(hashes)) + 1)), 7, 15))
    return np.packbits(np.bincount((hashes % _U(bits)).astype(np.int64), minlength=bits).astype(np.uint8) & 1).tobytes()


def same_length(sketches: list[bytes]) -> np.ndarray:
    """The sketches as rows of a matrix, folded to the length of the shortest."""
    shortest = min(map(len, sketches))
    rows = [np.bitwise_xor.reduce(np.frombuffer(x, _U).reshape(-1, shortest // 8), axis=0) for x in sketches]
    return np.array(rows)


def spanning_links(
    sketches: np.ndarray, sizes: np.ndarray, side: np.ndarray, percent: int, check: Callable[[int, int], bool] | None = None
) -> list[tuple[int, int]]:
    """Pairs of near sketches that pass ``check`` and connect all that such pairs connect, one less than the sets at most.

    ``side`` is 0 or 1 for two chunks, which are then only compared with each other, and 2 for one chunk.
    """
    root = np.arange(len(sizes))
    links = []
    for i in range(len(sizes) - 1):
        others = np.flatnonzero((root[i + 1 :] != root[i]) & ((side[i + 1 :] != side[i]) | (side[i] == 2))) + i + 1
        distance = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        near = distance * (100 + percent) <= (100 - percent) * (sizes[i] + sizes[others])
        for j in others[near].tolist():
            if root[i] != root[j] and (check is None or check(i, j)):
                root[root == root[j]] = root[i]
                links.append((i, j))
    return links


def near_duplicates(documents: DataFrame, key: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Per document ``key``, ``n_shingles`` and ``component_id``, the smallest key connected to it by similar pairs.

    Two documents are similar when their common shingles are at least
    ``percent`` per cent of all shingles of both.  A document without words is
    similar to none.  Rows that repeat a key count as one document.  Keys may
    have any type that can be ordered, and are not null.  ``documents`` is read several times.

    Equal sets have the same name, 64 bits of a digest, so that their texts needn't be
    moved to tell them apart.
    """
    docs = documents.select(F.col(key).alias("_key"), F.col(text_col).alias("text"))

    def summary():
        def of_text(text: bytes | None) -> tuple:
            hashes = shingles(text or b"", width)
            return (len(hashes), _name(hashes), sketch(hashes)) if len(hashes) else (0, None, None)

        return of_text

    def signer():
        def of_text(text: bytes | None) -> tuple:
            hashes = shingles(text or b"", width)
            return (_name(hashes), signatures(hashes, percent).view(np.int64)) if len(hashes) else (None, None)

        return of_text

    sets = stable_copy(map_texts(docs, "text", summary, "n_shingles bigint, id bigint, sketch binary"))
    distinct = stable_copy(
        sets.where("id is not null")
        .groupBy("id")
        .agg(F.min("_key").alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    )
    copies = stable_copy(sets.join(distinct.select("id", "first"), "id").where("_key <> first").select("_key").distinct())
    by_signature = Window.partitionBy("signature").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    candidates = (
        map_texts(docs.join(sized_side(copies), "_key", "left_anti"), "text", signer, "id bigint, signatures array<bigint>")
        .select("id", F.explode("signatures").alias("signature"))
        .withColumn("component", F.first("id").over(by_signature))
        .where("component <> id")
        .select("id", "component")
    )
    followers = stable_copy(candidates.distinct())
    groups = followers.union(followers.select("component", "component").distinct())
    clusters = components(_near_sketches(distinct, groups, percent))
    links = _compare(docs, clusters.join(distinct.select("id", "first", "n_shingles"), "id"), width, percent)
    joined = components(links).toDF("id", "_joined")
    classes = stable_copy(distinct.select("id", "first").join(joined, "id", "left").select("id", "first", F.coalesce("_joined", "id").alias("_class")))
    named = classes.join(classes.groupBy("_class").agg(F.min("first").alias("component_id")), "_class").select("id", "component_id")
    return sets.select("_key", "n_shingles", "id").join(named, "id", "left").select(F.col("_key").alias(key), "n_shingles", F.coalesce("component_id", "_key").alias("component_id"))


def _name(hashes: np.ndarray) -> int:
    return int.from_bytes(hashlib.md5(hashes.tobytes()).digest()[:8], "little", signed=True)


def sized_side(rows: DataFrame) -> DataFrame:
    """A stored side of a join; it goes to every task when it has a million rows at most, so that the other side stays where it is."""
    return F.broadcast(rows) if rows.limit(_MOST_SENT + 1).count() <= _MOST_SENT else rows


def _deal(members: DataFrame, most_sets: int) -> DataFrame:
    """Deal groups (``component``) out in chunks; ``low`` and ``high`` name the two chunks that meet, ``chunk`` the set's own."""
    chunks = F.greatest(F.ceil(F.count("*") / most_sets), F.ceil(F.sum("n_shingles") / _CHUNK_SHINGLES * _CHUNK_SETS / most_sets))
    sizes = members.groupBy("component").agg(chunks.cast("int").alias("chunks"), F.count("*").alias("_sets")).where("_sets > 1")
    return (
        members.join(sizes, "component")
        .withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks").cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .withColumn("low", F.least("chunk", "_other"))
        .withColumn("high", F.greatest("chunk", "_other"))
        .drop("chunks", "_sets", "_other")
    )


def _links(key: tuple, table: pa.Table, connect: Callable[[list[int], np.ndarray], list[tuple[int, int]]]) -> pa.Table:
    """Links between the rows of two chunks that meet; ``connect`` gets the rows in the order of ids, and their sides."""
    _, low, high = (k.as_py() for k in key)
    ids = table["id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    side = np.full(len(order), 2) if low == high else (table["chunk"].to_numpy()[order] == high).astype(int)
    links = connect(order.tolist(), side) if len(order) > 1 else []
    a, b = np.array([(ids[order[i]], ids[order[j]]) for i, j in links], np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _near_sketches(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the sets of each group whose sketches are near, similar sets among them.

    Sets of a size band meet those of the same band and the next.
    """
    band = F.floor(F.log("n_shingles") / math.log(100 / percent) + 1e-9)
    members = (
        sets.join(groups, "id")
        .select("id", "component", "n_shingles", "sketch", F.explode(F.array(band - 1, band)).alias("_band"))
        .withColumn("component", F.xxhash64("component", "_band"))
        .drop("_band")
    )

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        def connect(order: list[int], side: np.ndarray) -> list[tuple[int, int]]:
            sketches = table["sketch"].to_pylist()
            return spanning_links(same_length([sketches[i] for i in order]), table["n_shingles"].to_numpy()[order], side, percent)

        return _links(key, table, connect)

    return _deal(members, _CHUNK_SKETCHES).groupBy("component", "low", "high").applyInArrow(compare, "a bigint, b bigint")


def _compare(docs: DataFrame, clusters: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the similar sets of each cluster."""
    meetings = _deal(clusters, _CHUNK_SETS).drop("n_shingles")
    meetings = sized_side(stable_copy(meetings.withColumnRenamed("first", "_key")))
    texts = docs.join(meetings, "_key").select("component", "low", "high", "chunk", "id", "text")

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        def connect(order: list[int], side: np.ndarray) -> list[tuple[int, int]]:
            found = [shingles(t.as_py() or b"", width) for t in table["text"].cast(pa.large_binary())]
            sets = [found[i] for i in order]
            sizes = np.array([len(x) for x in sets])
            sketches = same_length([sketch(x, sizes.max()) for x in sets])
            return spanning_links(sketches, sizes, side, percent, lambda i, j: similar(sets[i], sets[j], percent))

        return _links(key, table, connect)

    return texts.groupBy("component", "low", "high").applyInArrow(compare, "a bigint, b bigint")
