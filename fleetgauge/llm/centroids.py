"""Clusters of vectors around centroids, in exact whole numbers, by the equal-average equal-variance search.

Two vectors whose components have different means, or different deviations from their means, are at
least as far apart as those differences say. Centroids are therefore kept in order of their mean. The
search for a vector starts at its own mean and goes outward: it ends where the means alone put every
further centroid beyond the nearest one found, and passes over centroids that their deviation rules
out. Only what is left is measured, in 64-bit integers, so that results don't depend on rounding or on
how the rows are partitioned.

Each round reads the written vectors and returns one sum for each task and centroid. Only the
centroids themselves come to the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.common import importable_on_workers
from fleetgauge.session import written

#: Scaled components from this size on would make the squared distances of 64 of them exceed 64 bits.
LARGEST = 2.0 ** 27
#: Vectors that a worker searches at once.
PORTION = 16_384


class Centroids(NamedTuple):
    """Centroids in order of their sum of components, with what the search compares first."""

    numbers: np.ndarray
    points: np.ndarray
    sums: np.ndarray
    deviations: np.ndarray


def deviation(points: np.ndarray) -> np.ndarray:
    """The length of each vector's difference from its own mean."""
    return np.sqrt(((points - points.mean(axis=1, keepdims=True)) ** 2).sum(axis=1))


def in_order(points: np.ndarray) -> Centroids:
    order = np.argsort(points.sum(axis=1), kind="stable")
    points = points[order]
    return Centroids(order, points, points.sum(axis=1), deviation(points))


def assign(vectors: np.ndarray, centroids: Centroids) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the smaller number among equals, and its squared distance."""
    size, k = vectors.shape[1], len(centroids.numbers)
    sums, deviations = vectors.sum(axis=1), deviation(vectors)
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    who = np.full(len(vectors), k)
    above = np.searchsorted(centroids.sums, sums)
    below, open_ = above - 1, np.arange(len(vectors))
    while len(open_):
        down, up = below[open_], above[open_]
        gap_down = np.where(down >= 0, sums[open_] - centroids.sums[down], np.inf)
        gap_up = np.where(up < k, centroids.sums[np.minimum(up, k - 1)] - sums[open_], np.inf)
        lower = gap_down <= gap_up
        place, gap = np.where(lower, down, up), np.where(lower, gap_down, gap_up)
        below[open_], above[open_] = down - lower, up + ~lower
        # The bounds are floating-point numbers; the margins keep centroids that they can't tell apart.
        limit = best[open_] * (1 + 1e-9) + 1
        within = gap ** 2 / size <= limit
        open_, place, gap, limit = open_[within], place[within], gap[within], limit[within]
        spread = np.abs(deviations[open_] - centroids.deviations[place]) - 1e-9 * (deviations[open_] + centroids.deviations[place])
        measured = gap ** 2 / size + np.maximum(spread, 0) ** 2 <= limit
        rows, place = open_[measured], place[measured]
        far = ((vectors[rows] - centroids.points[place]) ** 2).sum(axis=1)
        number = centroids.numbers[place]
        nearer = (far < best[rows]) | ((far == best[rows]) & (number < who[rows]))
        best[rows[nearer]], who[rows[nearer]] = far[nearer], number[nearer]
    return who, best


def matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Portions of the batches, each with its vectors as the rows of a matrix."""
    for batch in batches:
        for at in range(0, len(batch), PORTION):
            part = batch.slice(at, PORTION)
            yield part, np.asarray(part.column("vector").flatten(), dtype=np.int64).reshape(-1, size)


def whole_vectors(vectors: DataFrame, key: str, vector: str, size: int, scale: int) -> DataFrame:
    """``id`` and ``vector``: each component x as the integer floor(scale * x), for vectors of ``size`` usable components."""
    numbers = F.col(vector).cast("array<double>")
    odd = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x * scale) >= LARGEST))
    return (vectors.filter(F.col(vector).isNotNull() & (F.size(vector) == size)).filter(~odd)
            .select(F.col(key).alias("id"), F.transform(numbers, lambda x: F.floor(x * scale)).alias("vector")))


def first_centroids(rows: DataFrame, k: int, salt: str) -> np.ndarray:
    """The ``k`` vectors whose salted id has the smallest SHA-256, in that order."""
    code = F.sha2(F.concat(F.lit(salt), F.col("id").cast("string")), 256)
    first = rows.select(code.alias("code"), "vector").orderBy(F.col("code").asc_nulls_last(), "vector").limit(k).collect()
    return np.array([r["vector"] for r in first], dtype=np.int64)


def moved(rows: DataFrame, points: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of the vectors nearest to it, rounded down; one without vectors stays."""
    size, centroids = points.shape[1], in_order(points)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(points), dtype=np.int64), np.zeros_like(points)
        for _, vectors in matrices(batches, size):
            who, _ = assign(vectors, centroids)
            counts += np.bincount(who, minlength=len(points))
            for number in np.unique(who):
                sums[number] += vectors[who == number].sum(axis=0)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                                         ["cluster", "n", "sums"])

    parts = rows.select("vector").mapInArrow(add, "cluster long, n long, sums array<long>")
    totals = (parts.select("cluster", "n", F.posexplode("sums").alias("component", "total"))
              .groupBy("cluster", "component").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect())
    out = points.copy()
    for r in totals:
        out[r["cluster"], r["component"]] = r["total"] // r["n"]
    return out


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, key: str = "vec_id", vector: str = "embedding",
            size: int = 64, scale: int = 1024, salt: str = "3:") -> DataFrame:
    """The cluster of each vector after ``rounds`` rounds of moving ``k`` centroids to the mean of their vectors.

    Returns the id, ``cluster``, ``distance`` (squared, to its centroid), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all), and ``centroid_sha256``, the hash of
    the centroid's components as decimal numbers joined by commas. Vectors that are null, don't have
    ``size`` components or hold one that is null, not finite or so large that squared distances leave
    64 bits take no part. Repeated rows count each time. With fewer than ``k`` vectors each starts a
    cluster. An empty table gives an empty result. Other columns are left out.
    """
    spark = vectors.sparkSession
    importable_on_workers(spark)
    rows = written(whole_vectors(vectors, key, vector, size, scale), "whole_vectors")
    points = first_centroids(rows, k, salt).reshape(-1, size)
    if len(points):
        for _ in range(rounds):
            points = moved(rows, points)
    centroids = in_order(points)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, own in matrices(batches, size):
            who, far = assign(own, centroids)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(who, pa.int32()), pa.array(far)], ["id", "cluster", "distance"])

    kind = rows.schema["id"].dataType.simpleString()
    placed = written(rows.mapInArrow(place, f"id {kind}, cluster int, distance long"), "clusters")
    sums = {r["cluster"]: r["total"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = [(number, total, sum(sums.values()), hashlib.sha256(",".join(map(str, points[number].tolist())).encode()).hexdigest())
             for number, total in sums.items()]
    facts = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (placed.join(F.broadcast(facts), "cluster")
            .select(F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
