"""Approximate nearest neighbours: a hierarchical navigable small-world graph for each shard of the vectors.

Vectors are dealt to shards of a bounded size by a hash. A shard's graph has layers, each with about
a sixteenth of the nodes below it, and keeps the neighbours of a layer in one flat array. A search
walks from the top layer down and follows, in each, the edges of the best nodes found so far. All
queries of a block take each step together. Every query searches every shard; the results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.common import importable_on_workers
from fleetgauge.session import written

SHARD, QUERIES = 8192, 1024
DEGREE, CANDIDATES, LAYER = 32, 48, 16
#: Nodes that a search keeps in view: in the upper layers and in the lowest.
WIDTH_ABOVE, WIDTH = 8, 160


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two matrices."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T), 0)


def link(vectors: np.ndarray) -> np.ndarray:
    """Neighbours of each row, 2 * DEGREE places each, -1 where there are fewer.

    A node keeps near nodes that aren't nearer to one it has kept, so that edges leave its cluster
    too, then the nearest others; and it is linked back by the nodes that keep it.
    """
    n = len(vectors)
    width = min(CANDIDATES, n - 1)
    edges = np.full((n, 2 * DEGREE), -1, dtype=np.int32)
    if width < 1:
        return edges
    for at in range(0, n, 512):
        far = squares(vectors[at:at + 512], vectors)
        rows = np.arange(len(far))
        far[rows, at + rows] = np.inf
        near = np.argpartition(far, width - 1, axis=1)[:, :width]
        own = np.take_along_axis(far, near, 1)
        order = np.argsort(own, axis=1, kind="stable")
        near, own = np.take_along_axis(near, order, 1), np.take_along_axis(own, order, 1)
        points = vectors[near]
        norms = (points * points).sum(2)
        apart = norms[:, :, None] + norms[:, None] - 2 * points @ points.transpose(0, 2, 1)
        kept = np.zeros(near.shape, dtype=bool)
        for j in range(width):
            kept[:, j] = ~((apart[:, j] < own[:, j, None]) & kept).any(axis=1)
        first = np.argsort(~kept, axis=1, kind="stable")[:, :DEGREE]
        edges[at:at + len(far), :first.shape[1]] = np.take_along_axis(near, first, 1)
    source, place = np.nonzero(edges[:, :DEGREE] >= 0)
    target = edges[source, place]
    order = np.lexsort((place, target))
    source, target = source[order], target[order]
    rank = np.arange(len(target)) - np.searchsorted(target, target)
    fits = rank < DEGREE
    edges[target[fits], DEGREE + rank[fits]] = source[fits]
    return edges


def layers(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The graph's layers from the top down: each with its nodes (rows of ``vectors``) and their neighbours by place."""
    nodes, out = np.arange(len(vectors), dtype=np.int32), []
    generator = np.random.default_rng(11)
    while True:
        out.append((nodes, link(vectors[nodes])))
        if len(nodes) <= LAYER * 4:
            return out[::-1]
        nodes = np.sort(generator.choice(nodes, len(nodes) // LAYER, replace=False))


def walk(vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest nodes that each query reaches in a layer from its start nodes, nearest first, and their squared distances."""
    n, rows = len(vectors), np.arange(len(queries))[:, None]
    norms, own = (vectors * vectors).sum(1), (queries * queries).sum(1)[:, None]
    seen = np.zeros((len(queries), n + 1), dtype=bool)
    seen[:, n] = True

    def look(nodes: np.ndarray, who: np.ndarray) -> np.ndarray:
        nodes = np.where(nodes < 0, n, nodes)
        new = ~seen[who, nodes]
        seen[who, nodes] = True
        inside = np.minimum(nodes, n - 1)
        far = norms[inside] + own[who[:, 0]] - 2 * (vectors[inside] @ queries[who[:, 0], :, None])[:, :, 0]
        return np.where(new, far, np.inf)

    far = look(starts, rows)
    found, open_ = starts.copy(), np.isfinite(far)
    if found.shape[1] < width:
        spare = width - found.shape[1]
        found = np.pad(found, ((0, 0), (0, spare)))
        far = np.pad(far, ((0, 0), (0, spare)), constant_values=np.inf)
        open_ = np.pad(open_, ((0, 0), (0, spare)))
    while True:
        best = np.where(open_, far, np.inf)
        who = np.flatnonzero(np.isfinite(best.min(axis=1)))
        if not len(who):
            break
        turn = min(4, width)
        take = np.argpartition(best[who], turn - 1, axis=1)[:, :turn]
        usable = np.take_along_axis(open_[who], take, 1)
        open_[who[:, None], take] = False
        around = np.where(usable[:, :, None], edges[found[who[:, None], take]], -1).reshape(len(who), -1)
        around.sort(axis=1)
        around[:, 1:][around[:, 1:] == around[:, :-1]] = -1
        new = look(around, who[:, None])
        together = np.concatenate([far[who], new], axis=1)
        keep = np.argpartition(together, width - 1, axis=1)[:, :width]
        far[who] = np.take_along_axis(together, keep, 1)
        found[who] = np.take_along_axis(np.concatenate([found[who], np.maximum(around, 0)], axis=1), keep, 1)
        open_[who] = np.take_along_axis(np.concatenate([open_[who], np.isfinite(new)], axis=1), keep, 1) & np.isfinite(far[who])
    order = np.argsort(far, axis=1, kind="stable")
    return np.take_along_axis(found, order, 1), np.take_along_axis(far, order, 1)


def search(vectors: np.ndarray, graph: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest rows of ``vectors`` that the graph leads each query to; unreached places are infinitely far."""
    starts = np.zeros((len(queries), 1), dtype=np.int64)
    for k, (nodes, edges) in enumerate(graph):
        last = k == len(graph) - 1
        found, far = walk(vectors[nodes], edges, queries, starts, min(len(nodes), width if last else WIDTH_ABOVE))
        if last:
            return nodes[found], far
        found = np.where(np.isfinite(far), found, found[:, :1])
        starts = np.searchsorted(graph[k + 1][0], nodes[found])
        starts.sort(axis=1)
    raise ValueError("a graph has at least one layer")


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows with an id and a finite vector that isn't zero, as ``id`` and ``vector`` in double precision."""
    numbers = F.col(vector).cast("array<double>")
    odd = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.filter(F.col(key).isNotNull() & F.col(vector).isNotNull())
    return rows.filter(~odd & F.exists(numbers, lambda x: x != 0)).select(F.col(key).alias("id"), numbers.alias("vector"))


def build_index(rows: DataFrame, k: int, shards: int) -> DataFrame:
    """One row for each shard and dimension: ids, vectors and the graph's flat arrays.

    Rows with equal vectors share a node, which keeps their ``k + 1`` smallest ids: more can't be
    among a query's ``k`` nearest.
    """
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = (rows.withColumn("rank", smallest).filter(F.col("rank") <= k + 1)
             .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
             .withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")).withColumn("size", F.size("vector")))

    def build(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        size = table.column("size")[0].as_py()
        vectors = np.array(table.column("vector").combine_chunks().flatten(), dtype=np.float64).reshape(-1, size)
        graph = layers(vectors - vectors.mean(axis=0))
        return pa.table({
            "shard": table.column("shard").slice(0, 1), "size": table.column("size").slice(0, 1),
            "ids": pa.array([table.column("ids").to_pylist()], pa.list_(pa.list_(pa.int64()))), "vectors": [vectors.tobytes()],
            "nodes": [[n.tobytes() for n, _ in graph]], "edges": [[e.tobytes() for _, e in graph]]})

    return nodes.groupBy("shard", "size").applyInArrow(
        build, "shard int, size int, ids array<array<long>>, vectors binary, nodes array<binary>, edges array<binary>")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``, by Euclidean distance.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the distance in double precision;
    ties go to the smaller id. A row isn't its own neighbour. Rows without an id, and vectors that are
    null, zero or hold a null or a number that isn't finite, take no part. Vectors are compared with
    those of the same length only. Ids are taken to be unique; a repeated row counts once.
    """
    importable_on_workers(vectors.sparkSession)
    rows, asked = usable(vectors, key, vector), usable(queries, key, vector).dropDuplicates(["id"])
    shards = 1 + rows.count() // SHARD
    blocks = 1 + asked.count() // QUERIES
    index = written(build_index(rows, k, shards), "vector_index")
    parts = (asked.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.size("vector").alias("asked_size"))
             .agg(F.collect_list(F.struct("id", "vector")).alias("queries")))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                size = row["size"].as_py()
                if size != row["asked_size"].as_py():
                    continue
                own = np.frombuffer(row["vectors"].as_py(), dtype=np.float64).reshape(-1, size)
                graph = [(np.frombuffer(n, np.int32), np.frombuffer(e, np.int32).reshape(-1, 2 * DEGREE))
                         for n, e in zip(row["nodes"].as_py(), row["edges"].as_py())]
                ids, wanted = row["ids"].as_py(), row["queries"].as_py()
                points = np.array([q["vector"] for q in wanted])
                # Vectors far from zero would leave few digits for the differences between them.
                middle = own.mean(axis=0)
                found, far = search(own - middle, graph, points - middle, max(WIDTH, 2 * k))
                exact = np.array([np.sqrt(((own[nodes] - point) ** 2).sum(axis=1)) for nodes, point in zip(found, points)])
                rows_ = []
                for q, nodes, measured, reached in zip(wanted, found, exact, np.isfinite(far)):
                    near = sorted((float(d), v) for n, d, r in zip(nodes, measured, reached) if r for v in ids[n] if v != q["id"])
                    rows_ += [(q["id"], v, d) for d, v in near[:k]]
                if rows_:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows_))), ["query_id", "vec_id", "score"])

    # Every block meets every shard. A join by shard would need a copy of all queries for each shard, and Spark,
    # which knows only the size of one copy, could send them all through the driver.
    met = index.crossJoin(parts)
    merged = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (met.mapInArrow(find, "query_id long, vec_id long, score double").withColumn("rank", merged)
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
