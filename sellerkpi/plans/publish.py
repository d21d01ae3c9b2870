"""Publishing daily snapshots as partitioned Parquet tables.

A snapshot is cast to its declared schema, written as Snappy Parquet under
``year=/month=/date=`` directories with dynamic partition overwrite -- only the
partitions present in the new rows are replaced, every other day is kept -- and
registered as an external table in the session catalog. Writing by path (never
``saveAsTable`` in overwrite mode) is what keeps the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerkpi.schemas import PARTITION_COLUMNS


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to their declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_partitions(df: DataFrame, path: str, partition_columns=PARTITION_COLUMNS) -> None:
    """Write ``df`` under ``path``, replacing only the partitions it holds."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .option("compression", "snappy")
       .partitionBy(*partition_columns)
       .parquet(path))


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _table_location(spark: SparkSession, table: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}").collect()
    for row in rows:
        if row[0] == "Location":
            return row[1]
    return None


def _same_location(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        p = p.rstrip("/")
        return p[len("file:"):].lstrip("/") if p.startswith("file:") else p.lstrip("/")
    return norm(a) == norm(b)


def check_table_location(spark: SparkSession, table: str, path: str) -> None:
    """Raise ``ValueError`` when ``table`` exists and reads a location other than ``path``."""
    if spark.catalog.tableExists(table):
        location = _table_location(spark, table)
        if location is not None and not _same_location(location, path):
            raise ValueError(f"table {table} points at {location}, not {path}")


def _partition_spec(values: dict) -> str:
    def lit(v):
        return f"'{v}'" if not isinstance(v, int) else str(v)
    return ", ".join(f"`{k}` = {lit(v)}" for k, v in values.items())


def register_table(spark: SparkSession, table: str, schema: T.StructType, path: str,
                   partitions: list[dict] | None = None,
                   partition_columns=PARTITION_COLUMNS) -> None:
    """Create the external partitioned table if missing and register partitions.

    A new table over existing files loads every partition found under ``path``;
    an existing table gets only ``partitions`` added (or all found ones when
    ``partitions`` is None). An existing table must point at ``path``; otherwise
    ``ValueError`` is raised rather than publishing to a table that reads
    another location.
    """
    if "." in table:
        database = table.split(".")[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if spark.catalog.tableExists(table):
        check_table_location(spark, table, path)
        created = False
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parts = ", ".join(f"`{c}`" for c in partition_columns)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({columns}) USING parquet "
                  f"PARTITIONED BY ({parts}) LOCATION '{path}'")
        created = True
    if created or partitions is None:
        # Adds every partition found under the location; registered ones stay.
        spark.sql(f"ALTER TABLE {_quote(table)} RECOVER PARTITIONS")
    else:
        for values in partitions:
            spark.sql(f"ALTER TABLE {_quote(table)} ADD IF NOT EXISTS PARTITION "
                      f"({_partition_spec(values)})")
    spark.catalog.refreshTable(table)


def read_snapshots(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a published dataset by path with its declared types, all partitions.

    The declared schema fixes the partition column types (bigint year and month,
    date) instead of inferring them from directory names.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def publish_snapshot(df: DataFrame, schema: T.StructType, path: str,
                     table: str | None = None) -> DataFrame:
    """Cast, write (replacing only the snapshot's days), register, and read back.

    The cast snapshot is cached while it is written and its partition values are
    read, so its inputs are computed once. Returns every stored row of the
    dataset, through the catalog when ``table`` is given, else by path --
    columns in declared order.
    """
    spark = df.sparkSession
    if table is not None:
        # Refuse before writing anything when the table reads another location.
        check_table_location(spark, table, path)
    out = cast_to_schema(df, schema).cache()
    try:
        write_partitions(out, path)
        if table is None:
            return read_snapshots(spark, path, schema)
        partitions = [row.asDict() for row in
                      out.select(*PARTITION_COLUMNS).distinct().collect()]
    finally:
        out.unpersist()
    register_table(spark, table, schema, path, partitions)
    return spark.table(table).select(*schema.fieldNames())
