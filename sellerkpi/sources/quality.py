"""Extract checks: declared-schema validation and per-source quality profiles."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerkpi import schemas


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it with another type."""


def schema_report_rows(found: Mapping[str, T.StructType],
                       declared: Mapping[str, T.StructType] = schemas.SOURCES) -> list[tuple]:
    """(table_name, column_name, declared_type, found_type, ok) per declared column."""
    rows = []
    for table, schema in declared.items():
        have = {f.name: f.dataType.simpleString() for f in found[table].fields} \
            if table in found else {}
        for field in schema.fields:
            want = field.dataType.simpleString()
            got = have.get(field.name)
            rows.append((table, field.name, want, got, got == want))
    return rows


REPORT_SCHEMA = ("table_name string, column_name string, declared_type string, "
                 "found_type string, ok boolean")


def source_schema_check(spark: SparkSession, found: Mapping[str, T.StructType],
                        declared: Mapping[str, T.StructType] = schemas.SOURCES) -> DataFrame:
    """The schema report as a DataFrame (one row per declared column)."""
    return spark.createDataFrame(schema_report_rows(found, declared), REPORT_SCHEMA)


def require_declared_schemas(found: Mapping[str, T.StructType],
                             declared: Mapping[str, T.StructType] = schemas.SOURCES) -> None:
    """Raise :class:`SchemaMismatch` before any write when a declared column is off."""
    bad = [r for r in schema_report_rows(found, declared) if not r[4]]
    if bad:
        detail = ", ".join(f"{t}.{c}: want {w}, found {g}" for t, c, w, g, _ in bad)
        raise SchemaMismatch(f"sources do not match their declared schemas: {detail}")


def _columns_of_every_file(spark: SparkSession, path: str) -> set[str]:
    """Column names that all files of the Parquet table at ``path`` hold.

    One call reads all footers in parallel, through Hadoop's file systems as Spark reads them. Of each file only the schema's
    text comes to Python; columns are then listed once per different schema.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(path)
    footers = jvm.org.apache.parquet.hadoop.ParquetFileReader.readAllFootersInParallel(
        conf, folder.getFileSystem(conf).getFileStatus(folder), True)
    found = {}
    for footer in footers:
        schema = footer.getParquetMetadata().getFileMetaData().getSchema()
        found.setdefault(schema.toString(), schema)
    return set.intersection(*({f.getName() for f in schema.getFields()} for schema in found.values()))


def parquet_schemas(spark: SparkSession, directory: str,
                    names=tuple(schemas.SOURCES)) -> dict[str, T.StructType]:
    """Stored schemas of ``<directory>/<name>.parquet`` (footer metadata only).

    The tables are inspected concurrently: each inference is a small independent
    Spark job, and the scheduler runs jobs from several threads side by side.
    """
    base = directory.rstrip("/")

    def stored(name: str) -> T.StructType:
        # Footers are read on the executors; files that disagree on a type raise here.
        path = f"{base}/{name}.parquet"
        merged = spark.read.option("mergeSchema", "true").parquet(path)
        if len(merged.inputFiles()) < 2:
            return merged.schema
        everywhere = _columns_of_every_file(spark, path)
        return T.StructType([f for f in merged.schema if f.name in everywhere])

    with ThreadPoolExecutor(max_workers=max(1, min(8, len(names)))) as pool:
        found = list(pool.map(stored, names))
    return dict(zip(names, found))


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """One row: row_count, distinct_rows (NULLs equal) and null_key_rows (first column NULL).

    A single aggregation grouped by all columns: repeated rows collapse map-side
    before the shuffle, and the totals come from summing the group counts.
    """
    key = df.columns[0]
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.lit(name).alias("table_name"),
        F.sum("_n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col(key).isNull(), F.col("_n")).otherwise(0)).cast("bigint")
        .alias("null_key_rows"),
    ).select("table_name", F.coalesce("row_count", F.lit(0)).alias("row_count"),
             "distinct_rows", F.coalesce("null_key_rows", F.lit(0)).alias("null_key_rows"))


def source_profile(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Profiles of every source, one row per table."""
    out = None
    for name, df in frames.items():
        part = table_profile(name, df)
        out = part if out is None else out.unionByName(part)
    return out
