"""Row-set helpers: appending shards by column name, and a preview of an extract."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def union_shards(shards: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Append shards by column name, keeping duplicates, in ``columns`` order.

    A shard whose column names differ from ``columns`` (as a set, exactly) is
    rejected with ``ValueError``.
    """
    if not shards:
        raise ValueError("at least one shard is required")
    expected = list(columns)
    for i, shard in enumerate(shards):
        if sorted(shard.columns) != sorted(expected):
            raise ValueError(f"shard {i} has columns {shard.columns}, expected {expected}")
    out = shards[0].select(*expected)
    for shard in shards[1:]:
        out = out.unionByName(shard.select(*expected))
    return out


def preview(df: DataFrame, rows: int = 5) -> DataFrame:
    """Up to ``rows`` rows of ``df`` in no defined order."""
    return df.limit(rows)
