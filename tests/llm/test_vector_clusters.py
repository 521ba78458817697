"""Clusters of vectors against a plain k-means in whole numbers, which compares every pair."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from inboxlake.llm import vector_clusters as V

SCHEMA = "vec_id long, embedding array<float>, cluster int, near string"


def made_up(n: int, dims: int = 64):
    """Vectors around a few centres, with copies, and unusable ones between them."""
    rng = random.Random(5)
    centres = [[rng.gauss(0, 0.4) for _ in range(dims)] for _ in range(20)]
    rows = []
    for i in range(n):
        centre = centres[0 if i % 3 == 0 else rng.randrange(20)]
        rows.append((i, [c + rng.gauss(0, 0.1) for c in centre], i, "x"))
    rows += [(n, rows[0][1], 0, None), (n + 1, [0.0] * dims, 0, None), (n + 2, None, 0, None), (n + 3, [], 0, None),
             (n + 4, [1.0] * (dims - 1), 0, None), (n + 5, [math.nan] + [0.0] * (dims - 1), 0, None),
             (n + 6, [None] + [0.0] * (dims - 1), 0, None), (n + 7, [math.inf] + [0.0] * (dims - 1), 0, None)]
    return rows


def brute_force(rows, k=16, rounds=3):
    kept = {i: [math.floor(64 * float(np.float32(c))) for c in v] for i, v, *_ in rows
            if v and len(v) == 64 and all(c is not None and math.isfinite(c) for c in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:k]]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for x in kept.values():
            groups.setdefault(nearest(x)[1], []).append(x)
        centroids = [[sum(c) // len(groups[j]) for c in zip(*groups[j])] if j in groups else old
                     for j, old in enumerate(centroids)]
    found = {i: nearest(x) for i, x in kept.items()}
    inertia = {}
    for d, j in found.values():
        inertia[j] = inertia.get(j, 0) + d
    return {(i, j, d, inertia[j], sum(inertia.values()),
             hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest()) for i, (d, j) in found.items()}


def test_equals_brute_force(spark):
    rows = made_up(400)
    got = V.cluster_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 402
    assert {tuple(r) for r in got} == brute_force(rows)


def test_few_and_no_vectors(spark):
    rows = made_up(3)[:3]
    assert {tuple(r) for r in V.cluster_vectors(spark.createDataFrame(rows, SCHEMA)).collect()} == brute_force(rows)
    assert V.cluster_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_huge_components_and_repeated_rows(spark):
    rows = [(1, [3e38] * 64, 0, None), (1, [3e38] * 64, 0, None), (None, [-3e38] * 64, 0, None)]
    got = V.cluster_vectors(spark.createDataFrame(rows, SCHEMA), clusters=2).collect()
    assert len(got) == 3 and all(r.distance >= 0 for r in got)


def test_bounds_spare_vectors_but_never_a_changed_one():
    rng = np.random.default_rng(3)
    x = rng.integers(-50, 50, (500, 64))
    history = [rng.integers(-50, 50, (8, 64))]
    for _ in range(4):
        history.append(history[-1] + rng.integers(-1, 2, (8, 64)))
    cluster, near, other = V._measured(x, history[0])
    sure = V.certain(cluster, near, other, np.zeros(len(x), int), V.moves(history))
    assert 0 < sure.sum() < len(x)
    assert (V._measured(x, history[-1])[0][sure] == cluster[sure]).all()
