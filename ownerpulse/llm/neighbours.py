"""Approximate nearest neighbours by largest inner product.

Vectors are spread over shards of bounded size.  Each shard holds a hierarchical
navigable small-world graph: every level keeps a sixteenth of the nodes of the
level below, and each node links to near nodes that lie in different directions.
A query walks down from the small top level, keeping the best nodes found so
far, and meets a few hundred vectors of a shard instead of all.  The graphs
are stored as flat neighbour arrays, one row per shard; results of all shards
are merged per query.

Inner products don't obey the triangle inequality that such graphs rely on, so
links are chosen after adding a component that gives all vectors of a shard
the same length; the order of results for a query stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ownerpulse.functions.ranking import stable_copy

_THINNING = 16  # nodes of a level for each node of the level above
_TOP = 64  # a level of at most so many nodes is searched in full
_LINKS = 16  # links that a node chooses; with those that others choose it has up to twice as many

INDEX_SCHEMA = """dim int, shard int, vectors array<float>, member_ids array<bigint>, member_starts array<int>,
    level_sizes array<int>, neighbours array<int>"""


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def link(points: np.ndarray) -> np.ndarray:
    """Neighbours of each point, nearest first, filled up with -1; points have equal length."""
    n = len(points)
    wanted = min(3 * _LINKS, n - 1)
    chosen = np.full((n, _LINKS), -1, np.int32)
    for start in range(0, n, 512):
        block = points[start : start + 512]
        near = block @ points.T
        rows = np.arange(len(block))
        near[rows, start + rows] = -np.inf
        ids = np.argpartition(-near, wanted - 1, axis=1)[:, :wanted]
        near = np.take_along_axis(near, ids, 1)
        order = np.argsort(-near, axis=1, kind="stable")
        ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
        between = np.einsum("qad,qbd->qab", points[ids], points[ids], optimize=True)
        kept = np.zeros(ids.shape, bool)
        for c in range(wanted):  # a candidate that lies nearer to a chosen one than to the point is reached through that one
            hidden = (kept[:, :c] & (between[:, c, :c] > near[:, c : c + 1])).any(axis=1)
            kept[:, c] = ~hidden & (kept[:, :c].sum(axis=1) < _LINKS)
        order = np.argsort(~kept, axis=1, kind="stable")[:, :_LINKS]  # free places go to the nearest of the others
        chosen[start : start + 512, : order.shape[1]] = np.take_along_axis(ids, order, 1)
    return _with_reverse(points, chosen)


def _with_reverse(points: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    source = np.repeat(np.arange(len(points)), _LINKS)
    target = chosen.ravel()
    source, target = source[target >= 0], target[target >= 0]
    pairs = np.unique(np.concatenate([source * len(points) + target, target * np.int64(len(points)) + source]))
    a, b = pairs // len(points), pairs % len(points)
    near = np.einsum("ij,ij->i", points[a], points[b])
    order = np.lexsort((-near, a))
    a, b = a[order], b[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    out = np.full((len(points), 2 * _LINKS), -1, np.int32)
    kept = place < 2 * _LINKS
    out[a[kept], place[kept]] = b[kept]
    return out


def build_graph(vectors: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Level sizes from the bottom up, and the neighbours of all levels below the top, one after the other.

    Upper levels are the first nodes of the lowest, so vectors must come in random order.
    """
    squares = np.einsum("ij,ij->i", vectors, vectors)
    points = np.hstack([vectors, np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))[:, None]]).astype(np.float32)
    sizes, links = [len(points)], []
    while sizes[-1] > _TOP:
        links.append(link(points[: sizes[-1]]))
        sizes.append(sizes[-1] // _THINNING)
    return sizes, np.concatenate(links) if links else np.zeros((0, 2 * _LINKS), np.int32)


def search_graph(vectors: np.ndarray, sizes: list[int], neighbours: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """For each query the ids of up to ``beam`` near vectors, filled up with -1."""
    rows = np.arange(len(queries))[:, None]
    ids = np.broadcast_to(np.arange(sizes[-1]), (len(queries), sizes[-1]))
    near = queries @ vectors[: sizes[-1]].T
    starts = np.concatenate([[0], np.cumsum(sizes)])
    for level in range(len(sizes) - 2, -1, -1):
        links = neighbours[starts[level] : starts[level] + sizes[level]]
        seen = np.zeros((len(queries), sizes[level]), bool)
        seen[rows, ids] = True
        best = np.argsort(-near, axis=1, kind="stable")[:, :beam]
        ids, near = np.take_along_axis(ids, best, 1), np.take_along_axis(near, best, 1)
        if ids.shape[1] < beam:
            fill = ((0, 0), (0, beam - ids.shape[1]))
            ids, near = np.pad(ids, fill), np.pad(near, fill, constant_values=-np.inf)
        open_ = near > -np.inf
        while open_.any():
            score = np.where(open_, near, -np.inf)
            step = np.argpartition(-score, 3, axis=1)[:, :4]
            live = np.take_along_axis(open_, step, 1)
            np.put_along_axis(open_, step, False, 1)
            found = np.where(live[:, :, None], links[np.take_along_axis(ids, step, 1)], -1).reshape(len(queries), -1)
            found.sort(axis=1)
            new = (found >= 0) & ~seen[rows, found]
            new[:, 1:] &= found[:, 1:] != found[:, :-1]
            q, c = np.nonzero(new)
            seen[q, found[q, c]] = True
            fresh = np.full(found.shape, -np.inf, np.float32)
            fresh[q, c] = np.einsum("ij,ij->i", queries[q], vectors[found[q, c]])
            near, ids = np.hstack([near, fresh]), np.hstack([ids, found])
            open_ = np.hstack([open_, new])
            best = np.argpartition(-near, beam - 1, axis=1)[:, :beam]
            near, ids, open_ = (np.take_along_axis(x, best, 1) for x in (near, ids, open_))
    return np.where(near > -np.inf, ids, -1)


def build_index(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", rows_per_shard: int = 8192) -> DataFrame:
    """One row per shard (INDEX_SCHEMA) over all usable vectors.

    Equal vectors of a shard are one node with several members, so many copies
    of one vector neither crowd a graph nor meet in one task.  Vectors of
    different dimension lie in different shards.  An id that is repeated
    stands for one of its vectors, the same in every run.  The result is stored in the
    session's checkpoint folder.
    """
    rows = vectors.where(usable(F.col(vector_col))).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<float>").alias("vector"), F.size(vector_col).alias("dim")
    )
    shards = max(1, -(-rows.count() // rows_per_shard))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64(F.lit("shard"), "id"), F.lit(shards)).cast("int"))

    def build(key: tuple, table: pa.Table) -> pa.Table:
        dim = key[0].as_py()
        table = table.combine_chunks()
        ids = table["id"].to_numpy()
        data = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
        data = np.ascontiguousarray(data + np.float32(0))
        value = np.unique(data.view(np.dtype((np.void, 4 * dim))).ravel(), return_inverse=True)[1].ravel()
        order = np.lexsort((value, ids))
        order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
        ids, data = ids[order], data[order]
        _, first, node = np.unique(data.view(np.dtype((np.void, 4 * dim))).ravel(), return_index=True, return_inverse=True)
        shuffled = np.random.default_rng(len(first)).permutation(len(first))
        place = np.empty_like(shuffled)
        place[shuffled] = np.arange(len(shuffled))
        node = place[node.ravel()]
        by_node = np.argsort(node, kind="stable")
        distinct = data[first[shuffled]]
        sizes, neighbours = build_graph(distinct)
        starts = np.searchsorted(node[by_node], np.arange(len(first) + 1))
        row = [dim, key[1].as_py(), distinct.ravel(), ids[by_node], starts.astype(np.int32), np.array(sizes, np.int32), neighbours.ravel()]
        names = ["dim", "shard", "vectors", "member_ids", "member_starts", "level_sizes", "neighbours"]
        types = [pa.int32(), pa.int32(), pa.list_(pa.float32()), pa.list_(pa.int64()), *[pa.list_(pa.int32())] * 3]
        return pa.table([pa.array([x], t) for x, t in zip(row, types)], names=names)

    return stable_copy(dealt.groupBy("dim", "shard").applyInArrow(build, INDEX_SCHEMA))


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    beam: int = 128,
    queries_per_block: int = 512,
) -> DataFrame:
    """The ``k`` nearest found for each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    A query never finds its own id, and a repeated one is searched once.  Ties go to the smaller id; fewer than
    ``k`` rows come back when there are fewer candidates.  ``score`` is the inner
    product in double precision.  Blocks of queries visit every shard.
    """
    wanted = queries.where(usable(F.col(vector_col))).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<float>").alias("vector"), F.size(vector_col).alias("dim")
    )
    wanted = wanted.groupBy("id", "dim").agg(F.min("vector").alias("vector"))
    blocks = max(1, -(-wanted.count() // queries_per_block))
    packed = (
        wanted.groupBy("dim", F.pmod(F.xxhash64(F.lit("block"), "id"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct("id", "vector")).alias("q"))
        .select("dim", F.col("q.id").alias("query_ids"), F.flatten("q.vector").alias("query_vectors"))
    )
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    # Spark's size estimates don't count the copies that ``explode`` makes: unhinted, it would broadcast them all through the driver.
    visits = packed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).join(index.hint("merge"), ["dim", "shard"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(j)[i] for j, name in enumerate(batch.schema.names)}
                dim = row["dim"].as_py()
                x = {name: row[name].values.to_numpy() for name in row if name not in ("dim", "shard")}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a) for a in _visit(x, dim, k, max(beam, k + 1))], names=["query_id", "vec_id", "score"]
                )

    found = visits.mapInArrow(run, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _visit(x: dict[str, np.ndarray], dim: int, k: int, beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Search one shard for one block of queries: up to ``k`` (query, member, score) for each query."""
    vectors, queries = x["vectors"].reshape(-1, dim), x["query_vectors"].reshape(-1, dim)
    nodes = search_graph(vectors, x["level_sizes"].tolist(), x["neighbours"].reshape(-1, 2 * _LINKS), queries, beam)
    q, c = np.nonzero(nodes >= 0)
    node = nodes[q, c]
    score = (queries[q].astype(np.float64) * vectors[node]).sum(axis=1)
    starts = x["member_starts"]
    members = np.minimum(starts[node + 1] - starts[node], k + 1)  # more members of one node can't be among the k nearest
    entry = np.repeat(np.arange(len(node)), members)
    member = x["member_ids"][starts[node][entry] + np.arange(len(entry)) - np.repeat(np.cumsum(members) - members, members)]
    q, score = q[entry], score[entry]
    other = member != x["query_ids"][q]
    q, score, member = q[other], score[other], member[other]
    order = np.lexsort((member, -score, q))
    q, score, member = q[order], score[order], member[order]
    near = np.arange(len(q)) - np.searchsorted(q, q) < k
    return x["query_ids"][q[near]], member[near], score[near]
