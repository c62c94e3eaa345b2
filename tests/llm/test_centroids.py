"""Centroid clusters against a plain restatement with whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from bascule.llm.centroids import centroid_clusters, nearest, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, pivots string"


def plain_clusters(vectors: dict[int, list[int]], k: int, rounds: int) -> set[tuple]:
    ids = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in ids[:k]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for i, v in vectors.items()}

    for _ in range(rounds):
        near = assign()
        for n in range(len(centroids)):
            inside = [vectors[i] for i in vectors if near[i][1] == n]
            if inside:
                centroids[n] = [sum(x) // len(inside) for x in zip(*inside)]
    near = assign()
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {(i, n, d, sum(e for e, m in near.values() if m == n), sum(e for e, _ in near.values()), names[n])
            for i, (d, n) in near.items()}


def test_clusters_equal_plain_ones_on_odd_vectors(spark):
    rng = random.Random(6)
    good = [(i, [rng.gauss(i % 5, 1) for _ in range(8)]) for i in range(300)]
    good += [(1000 + i, good[3][1]) for i in range(40)]  # copies, and so ties
    bad = [(2000, None), (2001, [1.0] * 7), (2002, [1.0] * 7 + [None]), (2003, [math.nan] * 8), (2004, [math.inf] * 8), (None, [0.0] * 8)]
    df = spark.createDataFrame([(i, v, None, "x", "x") for i, v in good + bad], SCHEMA)
    vectors = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in good}
    for k in (6, 16):
        got = centroid_clusters(whole_vectors(df, size=8), k=k).collect()
        assert len(got) == len(vectors) and {tuple(r) for r in got} == plain_clusters(vectors, k, 3)


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(1, [0.5] * 8, None, "x", "x")], SCHEMA)
    assert [r["distance"] for r in centroid_clusters(whole_vectors(one, size=8)).collect()] == [0]
    assert centroid_clusters(whole_vectors(one.where("vec_id > 1"), size=8)).collect() == []


def test_pivots_spare_most_exact_distances():
    rng = np.random.default_rng(7)
    centres = rng.integers(-5000, 5000, (16, 8))
    vectors = centres[rng.integers(0, 16, 4000)] + rng.integers(-200, 200, (4000, 8))
    to_pivots = np.sqrt(((vectors[:, None] - centres[None, :8]) ** 2).sum(axis=2).astype(float))
    cluster, best, exact = nearest(vectors, to_pivots, centres, centres[:8])
    every = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
    assert (cluster == every.argmin(axis=1)).all() and (best == every.min(axis=1)).all()
    assert exact < 4000 * 16 / 4
