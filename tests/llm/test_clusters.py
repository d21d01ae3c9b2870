"""Clusters of made-up vectors against plain numpy."""

import hashlib

import numpy as np

from sellerkpi.llm.clusters import cluster_vectors, described_clusters, nearest_centroids


def test_nearest_centroids_equal_brute_force_with_ties():
    rng = np.random.default_rng(1)
    for dims, k, spread in ((1, 7, 3), (2, 40, 5), (8, 16, 2), (64, 16, 40)):
        x, c = rng.integers(-spread, spread, (500, dims)), rng.integers(-spread, spread, (k, dims))
        distances = ((x[:, None] - c[None]) ** 2).sum(axis=2)
        best, found = nearest_centroids(x, c)
        assert (best == distances.argmin(axis=1)).all() and (found == distances.min(axis=1)).all()


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(0, 0.2, (300, 8)).astype(np.float32)
    x[100:140] = x[5]  # a group of equal vectors
    odd = [(900, None), (901, [0.1] * 7), (902, [None] * 8), (903, [float("inf")] * 8), (904, [float("nan")] * 8), (None, [0.0] * 8)]
    frame = spark.createDataFrame([*((i, v.tolist(), 1) for i, v in enumerate(x)), *((*o, 1) for o in odd), (7, x[7].tolist(), 1)],
                                  "vec_id long, embedding array<float>, cluster int")
    rows = described_clusters(*cluster_vectors(frame, 5, 3, 8)).collect()
    ids = [*range(300), None, 7]
    whole = np.floor(64 * np.vstack([x, np.zeros((1, 8)), x[7:8]]).astype(float)).astype(int)
    names = [hashlib.sha256(f"1:{i}".encode()).hexdigest() if i is not None else "~" for i in ids]
    centroids = whole[sorted(range(302), key=lambda i: names[i])[:5]]
    for turn in range(4):
        distances = ((whole[:, None] - centroids[None]) ** 2).sum(axis=2)
        best = distances.argmin(axis=1)
        if turn < 3:
            centroids = np.array([whole[best == c].sum(axis=0) // max(1, (best == c).sum()) if (best == c).any() else old
                                  for c, old in enumerate(centroids)])
    near = distances.min(axis=1)
    want = sorted(((i, int(b), int(d), int(near[best == b].sum()), int(near.sum()),
                    hashlib.sha256(",".join(map(str, centroids[b].tolist())).encode()).hexdigest())
                   for i, b, d in zip(ids, best, near)), key=str)
    assert sorted(map(tuple, rows), key=str) == want


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    two = described_clusters(*cluster_vectors(spark.createDataFrame([(1, [0.5, 0.5]), (2, [1.0, 1.0])], schema), dims=2)).collect()
    assert sorted((r["vec_id"], r["distance"]) for r in two) == [(1, 0), (2, 0)] and len({r["cluster"] for r in two}) == 2
    assert described_clusters(*cluster_vectors(spark.createDataFrame([], schema))).count() == 0
