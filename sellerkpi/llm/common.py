"""Helpers shared by the corpus operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerkpi.session import new_work_dir

#: Rows that one numbering block holds on average.
BLOCK_ROWS = 200_000


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet under the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation. The files
    stay until the shared folder is cleaned, since returned frames read them lazily.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, groups: list[str], order: list[str], rows: int, name: str) -> DataFrame:
    """Add ``name``: each row's place from 0 within its group, without gaps.

    A group of any size is spread over hashed blocks, which are counted first; a row's
    number is the count of the blocks before its own plus its place inside the block. So no
    task sorts more than about ``BLOCK_ROWS`` rows of a group. ``rows`` is the table's row
    count. ``df`` must give the same rows each time it is read (see ``stored``), and
    ``order`` should tell rows apart; rows that tie are numbered in any order.
    """
    blocks = max(1, math.ceil(rows / BLOCK_ROWS))
    marked = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    keys = [*groups, "_block"]
    before = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = marked.groupBy(*keys).count().select(
        *keys, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    starts = starts.select(*(F.col(k).alias(f"_of_{k}") for k in keys), "_before")
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return (marked.withColumn("_place", place).join(starts, same)
            .withColumn(name, F.col("_before") + F.col("_place") - 1).select(*df.columns, name))


def text_or_empty(column: str = "text") -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))
