"""Place rows on shards by consistent hashing with bounded loads.

Each shard owns many points of a ring. A row goes to the next point clockwise from its own
place whose shard is not yet full. Capacities add up to the row count, so shard sizes differ by
at most one row, and changing the number of shards moves few rows. The driver sees only row
counts for each of ``CELLS`` equal arcs of the ring, a fixed number.
"""

from __future__ import annotations

import bisect
import hashlib
import math
from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Equal arcs of the ring; rows of one arc are ranked together.
CELLS = 16_384
#: Points that each shard owns.
POINTS = 128

QUOTAS = "_arc int, _first long, _last long, shard int, _slot long"


def ring_points(shards: int) -> list[tuple[int, int]]:
    """(place, shard) of every point, clockwise."""
    place = lambda s, i: int.from_bytes(hashlib.sha256(f"{s}:{i}".encode()).digest()[:4]) % CELLS
    return sorted((place(s, i), s) for s in range(shards) for i in range(POINTS))


def fill_shards(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Share out each arc's rows: (arc, first rank, rank after the last, shard, first slot)."""
    total, points, quotas = sum(counts.values()), ring_points(shards), []
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    points = [p for p in points if room[p[1]]]
    for arc in sorted(counts):
        rank = 0
        while rank < counts[arc]:
            _, shard = points[bisect.bisect_left(points, (arc, -1)) % len(points)]
            taken = min(room[shard] - used[shard], counts[arc] - rank)
            quotas.append((arc, rank, rank + taken, shard, used[shard]))
            used[shard] += taken
            rank += taken
            if used[shard] == room[shard]:
                points = [p for p in points if p[1] != shard]
    return quotas


def arc_tasks(quotas: list[tuple[int, int, int, int, int]], shards: int, tasks: int) -> list[tuple[int, int]]:
    """(arc, task) for each arc: about ``tasks`` tasks, each with arcs whose rows start on the same shard."""
    first = {arc: shard for arc, low, _, shard, _ in quotas if low == 0}
    rows = Counter()
    for arc, low, high, _, _ in quotas:
        rows[arc] += high - low
    whole, done, per, dealt = Counter(), Counter(), math.ceil(tasks / shards), []
    for arc, shard in first.items():
        whole[shard] += rows[arc]
    for arc, shard in first.items():
        dealt.append((arc, shard * per + done[shard] * per // whole[shard]))
        done[shard] += rows[arc]
    return dealt


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Give each row of ``docs`` (doc_id, text) a shard and a slot in it.

    Returns doc_id, text, shard and slot (from 0 without gaps). Shard sizes differ by at most one row. A
    text stays as it is, NULL too. Repeated rows and rows without an id share an arc and take slots like any
    others; other columns are ignored. ``write_shards`` stores the result shard by shard.
    """
    arc = F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int")
    counts = {r["arc"]: r["count"] for r in docs.groupBy(arc.alias("arc")).count().collect()}
    spark, filled = docs.sparkSession, fill_shards(counts, shards)
    quotas = spark.createDataFrame(filled, QUOTAS)
    tasks = spark.createDataFrame(
        arc_tasks(filled, shards, int(spark.conf.get("spark.sql.shuffle.partitions"))), "arc int, _task int")
    rows = docs.select("doc_id", "text", arc.alias("arc"), F.xxhash64("doc_id").alias("_place"),
                       F.xxhash64("text").alias("_digest"))
    # Rows of one shard travel together, so the texts are shuffled once and a shard is written as few files.
    dealt = rows.join(F.broadcast(tasks), "arc").repartition("_task")
    order = Window.partitionBy("_task", "arc").orderBy("_place", "doc_id", "_digest")
    ranked = dealt.withColumn("_rank", F.row_number().over(order) - 1)
    # At most one row per arc and one per shard filled, whatever the size of ``docs``.
    placed = ranked.join(F.broadcast(quotas), (F.col("arc") == F.col("_arc"))
                         & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_last")))
    return placed.select("doc_id", "text", "shard", (F.col("_slot") + F.col("_rank") - F.col("_first")).alias("slot"))


def write_shards(placed: DataFrame, folder: str) -> DataFrame:
    """Write the rows of ``shard_documents`` to ``folder``, a subfolder ``shard=N`` for each shard; returns them read back.

    An empty table gives an empty folder and no rows.
    """
    placed.write.partitionBy("shard").parquet(folder)
    stored = placed.sparkSession.read.schema(placed.schema).parquet(folder)
    return stored.select(*placed.columns)
