"""Access to the eight source relations with their declared schemas.

A :class:`SourceSet` maps each source name to a DataFrame. Each DataFrame is
created once per set, so every KPI computed from one set sees one read of each
source, and Spark can reuse identical scans and exchanges inside a plan. A
Parquet source's files are listed when its DataFrame is created, so every scan
of it within a set reads the same files even if new ones arrive meanwhile.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerkpi import schemas


def read_declared(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema (no inference, pruned scan)."""
    return spark.read.schema(schema).parquet(path)


def conform(df: DataFrame, schema, fill_missing: bool = False) -> DataFrame:
    """Select and cast ``df`` to the declared columns, in declared order.

    With ``fill_missing``, declared columns absent from ``df`` become NULL.
    """
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present or not fill_missing:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(cols)


class SourceSet:
    """Named source DataFrames, created lazily and at most once each."""

    def __init__(self, spark: SparkSession, loaders: Mapping[str, Callable[[], DataFrame]],
                 description: str = "", directory: str | None = None, live: bool = False):
        self.spark = spark
        self._loaders = dict(loaders)
        self._frames: dict[str, DataFrame] = {}
        self.description = description
        #: Folder of the stored tables that are read with declared schemas; None for other sources.
        self.directory = directory
        #: Whether the sources may change between two reads, as databases in use do. Jobs copy them first.
        self.live = live
        #: Sources whose stored schemas were found to be as declared.
        self.checked: set[str] = set()

    @classmethod
    def parquet(cls, spark: SparkSession, directory: str) -> "SourceSet":
        """Sources stored as ``<directory>/<name>.parquet``."""
        base = directory.rstrip("/")
        loaders = {
            name: (lambda p=f"{base}/{name}.parquet", s=schema: read_declared(spark, p, s))
            for name, schema in schemas.SOURCES.items()
        }
        return cls(spark, loaders, description=f"parquet:{base}", directory=base)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "SourceSet":
        """Sources given as DataFrames (conformed to the declared schemas)."""
        loaders = {
            name: (lambda d=df, s=schemas.SOURCES[name]: conform(d, s))
            for name, df in frames.items()
        }
        return cls(spark, loaders, description="frames")

    def names(self) -> list[str]:
        return list(self._loaders)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in self._loaders:
                raise KeyError(f"unknown source {name!r}; have {sorted(self._loaders)}")
            self._frames[name] = self._loaders[name]()
        return self._frames[name]

    __getitem__ = table


def as_source_set(spark: SparkSession, sources: "SourceSet | str") -> SourceSet:
    """Accept either a SourceSet or a directory of Parquet extracts."""
    if isinstance(sources, SourceSet):
        return sources
    return SourceSet.parquet(spark, sources)
