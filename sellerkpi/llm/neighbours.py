"""Approximate nearest neighbours by collision counting.

Vectors are scaled to length one, so the largest cosine is the smallest distance. A block of
vectors keeps one sorted array of projections for each of ``PROJECTIONS`` random directions. Around a
query's own projections, windows widen step by step in all arrays at once. A vector that lies
inside enough of the windows is compared exactly. A query is done once its worst neighbour so far is
no farther than the radius that the windows stand for; at worst the windows cover the whole block.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 48
#: A window is this many radii wide on either side.
HALF_WIDTH = 1.4
#: Share of the windows that a vector must lie in to be compared.
COLLISIONS = 0.7
#: First radius, and its growth from step to step.
RADIUS, GROWTH = 0.3, 1.25
#: Vectors and queries that one task compares.
BLOCK, QUERY_BLOCK = 16_384, 4_096

RESULT = "query_id long, vec_id long, score double"


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its id, and the ids and cosines of its ``k`` nearest in the block."""
    norms = np.linalg.norm(vectors, axis=1)
    directions = np.random.default_rng(7).standard_normal((vectors.shape[1], PROJECTIONS))
    placed = (vectors / norms[:, None]) @ directions
    # Each direction's values lie together, as windows are read along one direction.
    order = np.asfortranarray(np.argsort(placed, axis=0, kind="stable"))
    arrays = np.asfortranarray(np.take_along_axis(placed, order, axis=0))
    lengths = np.linalg.norm(queries, axis=1)
    at = (queries / lengths[:, None]) @ directions
    place = lambda values, side: np.stack(
        [np.searchsorted(arrays[:, j], values[:, j], side) for j in range(PROJECTIONS)], axis=1)
    centres, windows = place(at, "left"), []
    for i, (query_id, query, length) in enumerate(zip(query_ids, queries, lengths)):
        low = high = centres[i]
        counts = np.zeros(len(ids), np.int64)
        scores, radius = np.full(len(ids), np.nan), RADIUS
        for step in itertools.count():
            if step == len(windows):  # the first query that gets so far places this step's windows for all
                wide = radius * HALF_WIDTH
                windows.append((place(at - wide, "left"), place(at + wide, "right")))
            start, end = windows[step][0][i], windows[step][1][i]
            new = [order[a:b, j] for side in ((start, low), (high, end)) for j, (a, b) in enumerate(zip(*side))]
            low, high = start, end
            counts += np.bincount(np.concatenate(new), minlength=len(ids))
            fresh = np.flatnonzero((counts >= COLLISIONS * PROJECTIONS) & np.isnan(scores))
            scores[fresh] = np.einsum("ij,j->i", vectors[fresh], query) / (norms[fresh] * length)
            found = np.flatnonzero(~np.isnan(scores) & (ids != query_id))
            whole = (high - low == len(ids)).all()
            if whole or len(found) >= k and \
                    np.partition(scores[found], -k)[-k] >= 1 - radius * radius / 2:
                best = found[np.lexsort((ids[found], -scores[found]))[:k]]
                yield query_id, ids[best], scores[best]
                break
            radius *= GROWTH


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (vec_id, embedding) to each row that is a query.

    Returns query_id, rank (from 1), vec_id and score (cosine in double precision), ties to the
    smaller vec_id. A row is no neighbour of its own id. NULL ids, and vectors that are NULL,
    empty, zero or hold NULL or non-finite components, take no part. All vectors must
    be equally long. Other columns are ignored.
    """
    values = F.col("embedding").cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))) \
        & F.exists(values, lambda x: x != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & sound).select(
        F.col("vec_id").cast("long"), values.alias("embedding"), is_query.alias("query"))
    n = rows.agg(F.count("*").alias("all"), F.count_if("query").alias("queries")).first()
    blocks, query_blocks = (max(1, math.ceil(x / y)) for x, y in ((n["all"], BLOCK), (n["queries"], QUERY_BLOCK)))
    block = lambda count, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    data = rows.select("vec_id", "embedding", block(blocks, 1).alias("block"), every(query_blocks).alias("part"))
    asked = rows.where("query").select("vec_id", "embedding", every(blocks).alias("block"),
                                       block(query_blocks, 2).alias("part"))

    def search(own: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(own) and len(queries):
            for query_id, ids, scores in search_block(
                    own["vec_id"].to_numpy(), np.stack(own["embedding"]),
                    queries["vec_id"].to_numpy(), np.stack(queries["embedding"]), k):
                parts.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(parts) if parts else pd.DataFrame(
            {"query_id": np.zeros(0, int), "vec_id": np.zeros(0, int), "score": np.zeros(0)})

    found = data.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInPandas(search, RESULT)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
