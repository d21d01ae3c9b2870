"""Centroid clustering with exact nearest centroids by the threshold algorithm.

Each dimension keeps the centroids sorted by their value there. From a vector's own value, every list is
walked outward, one centroid a step. A centroid met in any list is compared in full. Those not yet met are at
least as far as the frontiers of all lists together, so the walk ends once that sum is larger than the
best distance. All arithmetic is on whole numbers, so results don't depend on how rows are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

#: Vectors that are compared at once.
SLICE_ROWS = 2_048
#: Components must stay below this size after scaling, so that distances fit a long.
LARGEST = 2 ** 27
_FAR = np.iinfo(np.int64).max


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; ties go to the smaller number."""
    n, k = len(vectors), len(centroids)
    order = np.argsort(centroids, axis=0, kind="stable")
    lists = np.take_along_axis(centroids, order, axis=0)
    dims = np.arange(vectors.shape[1])
    above = np.column_stack([np.searchsorted(lists[:, d], vectors[:, d]) for d in dims])
    below = above - 1
    distances = np.full((n, k), _FAR)
    active = np.arange(n)
    for _ in range(k):
        x, low, high = vectors[active], below[active], above[active]
        down = np.where(low >= 0, x - lists[np.maximum(low, 0), dims], _FAR)
        up = np.where(high < k, lists[np.minimum(high, k - 1), dims] - x, _FAR)
        take_down = down <= up
        met = np.zeros((len(active), k), bool)
        met[np.arange(len(active))[:, None], order[np.where(take_down, low, high), dims]] = True
        rows, which = np.nonzero(met & (distances[active] == _FAR))
        distances[active[rows], which] = ((vectors[active[rows]] - centroids[which]) ** 2).sum(axis=1)
        below[active] -= take_down
        above[active] += ~take_down
        frontier = (np.where(take_down, down, up) ** 2).sum(axis=1)
        active = active[frontier <= distances[active].min(axis=1)]
        if not len(active):
            break
    best = distances.argmin(axis=1)
    return best, distances[np.arange(n), best]


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dims: int = 64, scale: float = 64.0,
                    seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Cluster the rows of ``vectors`` (vec_id, embedding): (vec_id, cluster, distance) and the centroids.

    Components become ``floor(scale * x)``. The first centroids are the vectors with the least SHA-256 of
    "seed:vec_id". Each round assigns all vectors to their nearest centroid by squared Euclidean
    distance and moves every centroid that has vectors to the floor of their mean. Vectors that are NULL, not of ``dims``
    components, or hold NULL or non-finite ones are left out, as are other columns. Repeated rows and
    NULL ids take part, though rows without an id begin a cluster only if others run out. With fewer
    vectors than clusters there are fewer clusters, and an empty table gives no rows. A component of ``LARGEST`` or more
    after scaling raises an error. Only the centroids reach Spark's driver.
    """
    values = F.col("embedding").cast("array<double>")
    whole = F.when(F.forall(values, lambda x: F.abs(x * scale) < LARGEST),
                   F.transform(values, lambda x: F.floor(x * F.lit(scale)).cast("long"))).otherwise(
        F.raise_error(F.lit("a component is too large to cluster")))
    sound = (F.size(values) == dims) & F.forall(
        values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = stored(vectors.where(sound).select(F.col("vec_id").cast("long"), whole.alias("vector")), "cluster-vectors")
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(place.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, dims)

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)

    def assign(centroids: np.ndarray, sums: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for batch in batches:
                for start in range(0, batch.num_rows, SLICE_ROWS):
                    part = batch.slice(start, SLICE_ROWS)
                    x = matrix(part.column(1))
                    best, distance = nearest_centroids(x, centroids)
                    if sums:
                        np.add.at(total, best, x)
                        count += np.bincount(best, minlength=len(count))
                    else:
                        yield pa.RecordBatch.from_arrays(
                            [part.column(0), pa.array(best.astype(np.int32)), pa.array(distance)],
                            ["vec_id", "cluster", "distance"])
            if sums:
                yield pa.RecordBatch.from_pandas(pd.DataFrame({
                    "cluster": np.repeat(np.arange(len(count)), dims), "dim": np.tile(np.arange(dims), len(count)),
                    "total": total.ravel(), "count": np.repeat(count, dims)}), preserve_index=False)
        return run

    for _ in range(rounds if len(centroids) else 0):
        moved = rows.mapInArrow(assign(centroids, True), "cluster long, dim long, total long, count long") \
            .groupBy("cluster", "dim").agg(F.sum("total").alias("total"), F.sum("count").alias("count")).collect()
        centroids = centroids.copy()
        for r in moved:
            if r["count"]:
                centroids[r["cluster"], r["dim"]] = r["total"] // r["count"]
    return rows.mapInArrow(assign(centroids, False), "vec_id long, cluster int, distance long"), centroids


def described_clusters(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add to each row of ``assigned`` its cluster's and the whole table's inertia, and its centroid's digest."""
    spark = assigned.sparkSession
    assigned = stored(assigned, "cluster-rows")
    names = spark.createDataFrame(
        [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())],
        "cluster int, centroid_sha256 string")
    # One row per cluster from here on, so one window and a broadcast are enough.
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).withColumn(
        "inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    return assigned.join(F.broadcast(sums.join(names, "cluster")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
