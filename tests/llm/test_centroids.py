"""Clusters against a plain computation that measures every centroid."""

import hashlib
import math
import random

import numpy as np

from fleetgauge.llm.centroids import assign, cluster, in_order

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, k, rounds, size):
    kept = []
    for vec_id, vector in rows:
        if vector is not None and len(vector) == size and all(x is not None and math.isfinite(x) for x in vector):
            kept.append((vec_id, [math.floor(1024 * float(np.float32(x))) for x in vector]))
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    points = [v for _, v in start[:k]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((far(v, p), i) for i, p in enumerate(points))
    for _ in range(rounds):
        own = [[v for _, v in kept if nearest(v)[1] == i] for i in range(len(points))]
        points = [[sum(c) // len(c) for c in zip(*vs)] if vs else p for vs, p in zip(own, points)]
    return sorted((i, *nearest(v)[::-1], hashlib.sha256(",".join(map(str, points[nearest(v)[1]])).encode()).hexdigest()) for i, v in kept)


def test_clusters_equal_a_plain_computation(spark):
    rnd = random.Random(4)
    rows = [(i, [rnd.gauss(i % 5, 0.4) for _ in range(6)]) for i in range(300)]
    rows += [(300, None), (301, [1.0] * 5), (302, [None] * 6), (303, [math.nan] * 6), (304, [math.inf] * 6)]
    rows += [(310 + i, [0.25] * 6) for i in range(40)] + rows[:3]  # equal vectors and repeated rows
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    found = cluster(df, k=7, rounds=4, size=6).collect()
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid_sha256) for r in found) == plain_clusters(rows, 7, 4, 6)
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    for r in found:
        assert r.cluster_inertia == sum(o.distance for o in found if o.cluster == r.cluster)


def test_search_is_exact_for_ties_and_large_numbers():
    generator = np.random.default_rng(5)
    for spread in (1, 3, 1000, 2 ** 26):
        vectors, points = generator.integers(-spread, spread, (400, 4)), generator.integers(-spread, spread, (30, 4))
        far = ((vectors[:, None] - points[None]) ** 2).sum(axis=2)
        who, best = assign(vectors, in_order(points))
        assert (who == far.argmin(axis=1)).all() and (best == far.min(axis=1)).all()


def test_few_vectors_and_none(spark):
    assert cluster(spark.createDataFrame([], SCHEMA), size=2).collect() == []
    two = cluster(spark.createDataFrame([(1, [0.0, 0.0], None), (2, [1.0, 0.0], None)], SCHEMA), size=2).collect()
    assert sorted(r.distance for r in two) == [0, 0] and len({r.cluster for r in two}) == 2
