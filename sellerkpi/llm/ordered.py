"""Ordered rows whose groups, such as one very long conversation, may be spread over many tasks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

#: A block holds up to two to this power neighbouring rows.
BLOCK_BITS = 12


def ordered(df: DataFrame, order: list[str | Column], purpose: str, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Store ``df`` sorted by ``order`` over all tasks.

    Adds ``_pos``, which grows along the order and differs for each row, and ``_block``, the number
    of the row's block. Neighbours within a block have neighbouring ``_pos``. Rows that tie come in any order,
    and even equal rows may be dealt to several tasks.
    """
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    rows = keyed.repartitionByRange(*order, "_tie").sortWithinPartitions(*order, "_tie").drop("_tie")
    return stored(rows.withColumn("_pos", F.monotonically_increasing_id())
                  .withColumn("_block", F.shiftright("_pos", block_bits)), purpose)


def running(rows: DataFrame, key: str, sums: dict[str, Column], xors: dict[str, Column] | None = None) -> DataFrame:
    """Add running totals over the rows of each ``key`` (never NULL) of an ``ordered`` table.

    ``sums`` are taken over the rows before a row, ``xors`` (bitwise exclusive or) over these and itself.
    Blocks are totalled first, so a task handles the rows of a block, or one row per block of a key.
    """
    xors = xors or {}
    found = rows.withColumns({f"_{n}": c for n, c in {**sums, **xors}.items()})
    before = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(key, "_block").orderBy("_pos")
    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
    total = lambda n: F.bit_xor(f"_{n}") if n in xors else F.sum(f"_{n}")
    zero = F.lit(0).cast("long")
    blocks = found.groupBy(key, "_block").agg(*(total(n).alias(f"_{n}") for n in [*sums, *xors])).select(
        key, "_block", *(F.coalesce(total(n).over(before), zero).alias(f"_before_{n}") for n in [*sums, *xors]))
    placed = found.withColumns({n: F.coalesce(total(n).over(earlier), zero) for n in sums}
                               | {n: total(n).over(inside) for n in xors}).join(blocks, [key, "_block"])
    return placed.withColumns({n: F.col(n) + F.col(f"_before_{n}") for n in sums}
                              | {n: F.col(n).bitwiseXOR(F.col(f"_before_{n}")) for n in xors}).select(
        *rows.columns, *sums, *xors)


def streamed_digests(rows: DataFrame, key: str, order: list[str], pieces: list[str], between: bytes = b"") -> DataFrame:
    """SHA-256 of each ``key``'s strings in order: the key, then each of ``pieces`` as lowercase hex.

    NULL strings are left out, and ``between`` stands between any two others. A task reads a key's rows
    one after the other and keeps only the state of its digests.
    """
    kind = rows.schema[key].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, states = None, None
        for batch in batches:
            names, done = batch.column(0), []
            for i, row in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]))):
                name = names[i].as_py()
                if states is None or name != current:
                    if states is not None:
                        done.append((current, *(s.hexdigest() for s, _ in states)))
                    current, states = name, [(hashlib.sha256(), False) for _ in pieces]
                for k, piece in enumerate(row):
                    if piece is not None:
                        state, begun = states[k]
                        state.update(between * begun + piece.encode())
                        states[k] = state, True
            yield as_batch(done, batch.schema.field(0).type)
        if states is not None:
            yield as_batch([(current, *(s.hexdigest() for s, _ in states))], names.type)

    def as_batch(done: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*done)) or [()] * (1 + len(pieces))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], key_type), *(pa.array(c, pa.string()) for c in columns[1:])], [key, *pieces])

    return rows.repartition(key).sortWithinPartitions(key, *order).select(key, *pieces).mapInArrow(
        digest, f"`{key}` {kind}, " + ", ".join(f"`{p}` string" for p in pieces))
