"""Change logs of streaming aggregates.

A streaming aggregate runs in update mode; ``foreachBatch`` writes the rows it
changed in batch ``n`` to ``<changes>/batch_id=<n>`` with overwrite mode. A batch
replayed after a failure recomputes the same rows from the checkpointed state
and overwrites the same folder, so nothing is counted twice. The current table
is the latest version of every key.

Compaction (:func:`compact_changelog`) writes the current table as a base at
``<root>/<name>/base/upto=<n>``; readers take the latest base and only the
batches after it, so the cost of reading no longer grows with the stream's age.
Old batch folders can then be removed by a retention job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sellerkpi.session import ensure_dir, finished_bases, path_exists


@dataclass(frozen=True)
class StreamLayout:
    """Folders of one streaming KPI: per-aggregate change logs and checkpoints."""

    root: str

    def changes(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}/changes"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}/checkpoint"

    def base(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}/base"


def start_changelog(aggregate: DataFrame, layout: StreamLayout, name: str,
                    available_now: bool = True,
                    processing_time: str | None = None) -> StreamingQuery:
    """Start writing ``aggregate``'s updated rows to the change log ``name``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it runs on a ``processing_time`` trigger until stopped.
    """
    target = layout.changes(name)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    writer = (aggregate.writeStream.outputMode("update")
              .foreachBatch(write_batch)
              .option("checkpointLocation", layout.checkpoint(name))
              .queryName(f"{name}-{abs(hash(layout.root)) % 10**8}"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _with_long(schema: T.StructType, name: str) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(name, T.LongType())])


def _versions(spark: SparkSession, layout: StreamLayout, name: str,
              schema: T.StructType) -> DataFrame | None:
    """Every stored version of every key, with its ``batch_id``: the latest base (if any)
    as of its batch, plus the change-log batches after it."""
    changes_dir, base_dir = layout.changes(name), layout.base(name)
    changes = spark.read.schema(_with_long(schema, "batch_id")).parquet(changes_dir) \
        if path_exists(spark, changes_dir) else None
    upto = max(finished_bases(spark, base_dir), default=None)
    if upto is None:
        return changes
    base = spark.read.schema(schema).parquet(f"{base_dir}/upto={upto}").withColumn(
        "batch_id", F.lit(upto).cast("long"))
    if changes is None:
        return base
    return base.unionByName(changes.where(F.col("batch_id") > upto))


def read_current(spark: SparkSession, layout: StreamLayout, name: str, schema: T.StructType,
                 keys: Sequence[str]) -> DataFrame:
    """The latest version of every key in change log ``name`` (NULL keys are keys)."""
    versions = _versions(spark, layout, name, schema)
    if versions is None:
        return spark.createDataFrame([], schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    if not values:
        return versions.select(*keys).distinct()
    latest = versions.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def compact_changelog(spark: SparkSession, layout: StreamLayout, name: str,
                      schema: T.StructType, keys: Sequence[str]) -> int | None:
    """Write the current table of change log ``name`` as a new base; return its batch id.

    Safe while the stream runs: the base covers batches up to the last one found
    at the start, and later batches are read on top of it. Readers ignore a base until it is
    finished, and a finished base is never written again. Returns None when nothing has been written yet.
    """
    changes_dir = layout.changes(name)
    if not path_exists(spark, changes_dir):
        return None
    upto = spark.read.schema(_with_long(schema, "batch_id")).parquet(changes_dir) \
        .agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    if upto in finished_bases(spark, layout.base(name)):
        return int(upto)
    versions = _versions(spark, layout, name, schema).where(F.col("batch_id") <= upto)
    values = [f.name for f in schema.fields if f.name not in keys]
    if values:
        current = versions.groupBy(*keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")) \
            .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
    else:
        current = versions.select(*keys).distinct()
    current.write.mode("overwrite").parquet(f"{layout.base(name)}/upto={upto}")
    return int(upto)


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """An append-only stream of the Parquet files arriving under ``path``.

    The landing folder is created when it does not exist yet, so a stream can
    start before its first file arrives.
    """
    ensure_dir(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
