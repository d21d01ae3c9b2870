"""Pack tokenised documents into fixed-length training sequences.

Documents are cut into pieces of at most one sequence. Only the histogram of piece lengths,
at most one row per length, reaches the driver. There the lengths are placed longest first,
each into the emptiest sequences that still have room. Where the shorter pieces cannot fill the room left,
pieces are cut again to fill it. The plan goes back as ranges of ranks,
and each piece finds its sequence by its length and its rank among pieces of that length. Ranks
are taken without the token ids, which then move once, spread evenly.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import numbered, stored
from .tokens import tokenizer_text, word_tokenizer

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, _check long"
PLAN = "_length long, _first long, _last long, _from long, _part long, _sequence long, _offset long"
#: Room below this share of a sequence is left as padding rather than filled with a cut piece.
LEAST_CUT = 1 / 64


def plan_packs(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int, int]]:
    """Place ``counts`` pieces of each length into sequences of ``size``.

    Sequences filled alike are handled as one range, so the work follows the number of
    distinct lengths, not of pieces. Returns (length, first rank, rank after the last, start, part, first
    sequence, offset) rows: of piece ``first + i`` the ``part`` ids from ``start`` on go to sequence ``sequence + i``.
    """
    least = max(1, math.ceil(size * LEAST_CUT))
    plan, opened, sequences = [], [], 0
    # Pieces alike, longest first: what is left of them, their whole length, start of what is left, ranks.
    waiting = [(-length, length, 0, 0, n) for length, n in counts.items()]
    heapq.heapify(waiting)
    unplaced, fillable = sum(length * n for length, n in counts.items()), 0

    def open_up(room: int, sequence: int, alike: int) -> int:
        """Offer room in sequences alike; returns the part worth cutting a piece for."""
        if room:
            heapq.heappush(opened, (-room, sequence, alike))
        return room * alike if room >= least else 0

    while waiting:
        left, length, start, rank, last = heapq.heappop(waiting)
        left = -left
        while rank < last:
            room = -opened[0][0] if opened else 0
            if room < left and (room < least or unplaced >= fillable + size):
                # Nothing fits. Open as many sequences as what is still to come can fill.
                fresh = min(last - rank, max(1, (unplaced - fillable) // size))
                fillable += open_up(size, sequences, fresh)
                sequences, room = sequences + fresh, size
            _, sequence, alike = heapq.heappop(opened)
            taken, part = min(alike, last - rank), min(left, room)
            fillable -= room * alike if room >= least else 0
            fillable += open_up(room, sequence + taken, alike - taken) if taken < alike else 0
            fillable += open_up(room - part, sequence, taken)
            if part < left:
                heapq.heappush(waiting, (part - left, length, start + part, rank, rank + taken))
            plan.append((length, rank, rank + taken, start, part, sequence, size - room))
            unplaced, rank = unplaced - part * taken, rank + taken
    return plan


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Cut each document's ids, with ``end_id`` after them, into pieces of up to ``size``.

    ``_check`` is a checksum of a piece's ids, to order pieces by without reading them.
    """
    spec = tokenizer_text(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(spec)
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for first, ids, bounds in encoder.encode(batch.column(1)):
                rows = []
                for i in range(len(bounds) - 1):
                    whole = np.append(ids[bounds[i]:bounds[i + 1]], np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(whole), size):
                        piece = whole[start:start + size]
                        rows.append((doc_ids[first + i], start, len(piece),
                                     piece.tobytes(), len(whole), zlib.crc32(piece)))
                names = ["doc_id", "start", "length", "ids", "doc_tokens", "_check"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for c, n in zip(zip(*rows), names)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece of ``docs`` (doc_id, text) with its token ids and its place in a sequence.

    Columns: doc_id, start (ids of the document before the piece), length, ids (as
    little-endian 32-bit numbers), doc_tokens, sequence_id, offset. A NULL or empty text
    is one piece that holds ``end_id`` alone. Repeated rows and NULL ids are packed like any
    others, other columns are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    # Half the bytes of most ids are zero, which zstd makes use of and snappy does not.
    pieces = stored(token_pieces(docs, tokenizer, size, end_id).withColumn(
        "_piece", F.monotonically_increasing_id()), "packing-pieces", "zstd")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(plan_packs(counts, size), PLAN)
    ranked = numbered(pieces.select("_piece", "doc_id", "start", "length", "_check"), ["length"],
                      ["doc_id", "start", "_check"], sum(counts.values()), "_rank")
    # The plan has a few rows per distinct length, of which there are at most ``size``. A piece that is cut has several.
    placed = ranked.join(F.broadcast(plan), (F.col("length") == F.col("_length"))
                         & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_last"))).select(
        "_piece", "_from", "_part", (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"),
        F.col("_offset").alias("offset"))
    ids = F.substring("ids", (4 * F.col("_from") + 1).cast("int"), (4 * F.col("_part")).cast("int"))
    return pieces.join(placed, "_piece").select(
        "doc_id", (F.col("start") + F.col("_from")).alias("start"), F.col("_part").alias("length"), ids.alias("ids"),
        "doc_tokens", "sequence_id", "offset")
