"""Staging: one consistent Parquet copy of every source per run.

Each source is read once with its declared schema and written to
``<staging_dir>/<name>``. A table whose copy is complete (its ``_SUCCESS``
marker exists) is skipped, so rerunning an interrupted extract neither loses nor
repeats rows: unfinished tables are rewritten whole with overwrite mode. So a folder belongs
to one run; a later run that must see new data needs a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerkpi import schemas
from sellerkpi.session import path_exists
from sellerkpi.sources.tables import SourceSet, conform, read_declared


def stage_sources(sources: SourceSet, staging_dir: str,
                  names=tuple(schemas.SOURCES), parallel: int = 4) -> SourceSet:
    """Write every source once to ``staging_dir`` and return a SourceSet over the copies.

    Up to ``parallel`` tables are copied at the same time (independent Spark jobs
    writing to separate folders).
    """
    from concurrent.futures import ThreadPoolExecutor

    spark = sources.spark
    base = staging_dir.rstrip("/")
    pending = [name for name in names if not path_exists(spark, f"{base}/{name}/_SUCCESS")]
    frames = {name: sources.table(name) for name in pending}

    def copy(name: str) -> None:
        conform(frames[name], schemas.SOURCES[name]) \
            .write.mode("overwrite").option("compression", "snappy").parquet(f"{base}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(pending) or 1))) as pool:
        list(pool.map(copy, pending))
    loaders = {name: (lambda p=f"{base}/{name}", s=schemas.SOURCES[name]:
                      read_declared(spark, p, s)) for name in names}
    return SourceSet(spark, loaders, description=f"staged:{base}")


def staged_row_counts(staged: SourceSet) -> DataFrame:
    """(table_name, row_count) of every staged table."""
    out = None
    for name in staged.names():
        part = staged.table(name).agg(F.lit(name).alias("table_name"),
                                      F.count(F.lit(1)).alias("row_count"))
        out = part if out is None else out.unionByName(part)
    return out
