"""Clusters of embeddings around centroids, with exact integer distances.

The distance of every vector to a few fixed pivots is stored once.  By the
triangle inequality, the difference between a vector's and a centroid's
distances to a pivot is a lower bound of the distance between the two, so each
round computes exact distances only to centroids that the bounds leave open.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bascule.llm.tables import corpus_table, discard, stored

N_PIVOTS = 8


def whole_vectors(embeddings: DataFrame, size: int = 64, scale: int = 64) -> DataFrame:
    """(vec_id, vector) with every component as the integer floor(scale * x).

    Kept are vectors with an id and exactly ``size`` components, none null, infinite
    or not a number.  Magnitudes of ``scale * x`` are limited to 2**27, so that
    squared distances fit in a long; a larger one ends the job with an error.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(v * scale))
    return (embeddings.where("vec_id is not null").where(F.size("embedding") == size).where(finite)
            .select("vec_id", F.when(F.forall(whole, lambda v: F.abs(v) < 2**27), whole)
                    .otherwise(F.raise_error(F.lit("an embedding is too large for exact distances"))).alias("vector")))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances of each vector to each point, in integers."""
    return np.stack([((vectors - p) ** 2).sum(axis=1) for p in points], axis=1)


def with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``pivots``: the distance of each vector to each pivot."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = np.sqrt(_distances(_matrix(batch.column(1)), pivots).astype(float))
                yield pa.record_batch([*batch.columns, pa.array(list(found))], names=["vec_id", "vector", "pivots"])

    return vectors.mapInArrow(measured, "vec_id long, vector array<long>, pivots array<double>")


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each vector, its squared distance, and how many exact distances were needed.

    Of equally near centroids the one with the smallest number wins.
    """
    centre = np.sqrt(_distances(centroids, pivots).astype(float))
    bounds = np.zeros((len(vectors), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(bounds, np.abs(to_pivots[:, p, None] - centre[None, :, p]), out=bounds)
    # rounding must never exclude a centroid, so bounds are taken a little lower
    bounds = np.maximum(bounds * (1 - 1e-9) - 1e-6, 0) ** 2
    cluster = bounds.argmin(axis=1)
    best = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
    exact, first = len(vectors), cluster.copy()
    for c, point in enumerate(centroids):
        open_ = np.flatnonzero((bounds[:, c] <= best) & (first != c))
        exact += len(open_)
        d = ((vectors[open_] - point) ** 2).sum(axis=1)
        nearer = (d < best[open_]) | ((d == best[open_]) & (c < cluster[open_]))
        best[open_[nearer]], cluster[open_[nearer]] = d[nearer], c
    return cluster, best, exact


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, pivots: np.ndarray) -> tuple:
    vectors = _matrix(batch.column(1))
    return vectors, *nearest(vectors, _matrix(batch.column(2)), centroids, pivots)[:2]


def _moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of its vectors' mean; one without vectors stays."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors, cluster, _ = _assigned(batch, centroids, pivots)
                np.add.at(total, cluster, np.column_stack([vectors, np.ones(len(vectors), np.int64)]))
        cluster, at = np.nonzero(total)
        yield pa.record_batch([pa.array(cluster), pa.array(at), pa.array(total[cluster, at])], names=["cluster", "at", "total"])

    # one number for each centroid and component, whatever the number of vectors
    rows = (table.mapInArrow(sums, "cluster long, at long, total long").groupBy("cluster", "at")
            .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    total = {(r["cluster"], r["at"]): int(r["total"]) for r in rows}
    size = centroids.shape[1]
    return np.array([[total.get((c, k), 0) // total[c, size] for k in range(size)] if (c, size) in total else list(old)
                     for c, old in enumerate(centroids)], np.int64)


def centroid_clusters(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1, n_pivots: int = N_PIVOTS) -> DataFrame:
    """Assign integer vectors (vec_id, vector) to ``k`` centroids after ``rounds`` rounds of moving them.

    Centroids start as the ``k`` vectors whose ids hash lowest with ``seed``, and
    pivots are the next ones.  Returns for each vector vec_id, cluster,
    distance (squared), cluster_inertia and inertia (distances summed over its
    cluster and over all) and centroid_sha256.  Repeated vectors count each;
    with fewer than ``k`` vectors there are fewer clusters; without any, no rows.
    """
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    vectors = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector"), "vectors")
    starts = np.array([r["vector"] for r in vectors.orderBy(order, "vector").limit(k + n_pivots).collect()], np.int64)
    schema = "vec_id long, cluster int, distance long"
    if not len(starts):
        found, centroids = vectors.sparkSession.createDataFrame([], schema), starts
    else:
        centroids, pivots = starts[:k], starts[-n_pivots:]
        table = stored(with_pivot_distances(vectors, pivots), "pivot-distances")
        for _ in range(rounds):
            centroids = _moved(table, centroids, pivots)

        def assign(batches: Iterator[pa.RecordBatch], centroids=centroids) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    _, cluster, distance = _assigned(batch, centroids, pivots)
                    yield pa.record_batch([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)],
                                          names=["vec_id", "cluster", "distance"])

        found = stored(table.mapInArrow(assign, schema), "clusters")
        discard(table)
    discard(vectors)
    spread = {r["cluster"]: int(r["d"]) for r in
              found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("d")).collect()}
    clusters = found.sparkSession.createDataFrame(
        [(c, d, sum(spread.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
         for c, d in spread.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (found.join(F.broadcast(clusters), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings of a folder in 16 clusters, with the spread of each."""
    return centroid_clusters(whole_vectors(corpus_table(spark, folder, "embeddings")))
