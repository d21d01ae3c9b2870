"""JDBC sources: parallel range-split table scans and queries run at the source.

A table scan splits on a numeric column into ``num_partitions`` ranges between
``lower`` and ``upper``; the first and last ranges are open-ended (and the first
also takes NULL keys), so rows outside the bounds are still read, exactly once.
A query scan sends the caller's SQL text to the database unchanged and keeps
the column names it returns. The JDBC driver jar for the database must be on
the Spark classpath.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sellerkpi import schemas
from sellerkpi.sources.tables import SourceSet, conform

DEFAULT_FETCH_SIZE = 10_000


@dataclass(frozen=True)
class JdbcConnection:
    """Where a database is and how to log in; secrets come from the caller."""

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = {"url": self.url}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        opts.update(self.properties)
        return opts


def custom_schema(schema: T.StructType) -> str:
    """A JDBC ``customSchema`` string for the declared column types."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def table_scan_options(connection: JdbcConnection, table: str, split_column: str | None = None,
                       lower: int | None = None, upper: int | None = None,
                       num_partitions: int | None = None,
                       fetch_size: int = DEFAULT_FETCH_SIZE,
                       schema: T.StructType | None = None) -> dict[str, str]:
    """Reader options for a (possibly range-split) table scan."""
    opts = connection.options()
    opts["dbtable"] = table
    opts["fetchsize"] = str(fetch_size)
    if schema is not None:
        opts["customSchema"] = custom_schema(schema)
    if split_column is not None:
        if None in (lower, upper, num_partitions):
            raise ValueError("a split scan needs lower, upper and num_partitions")
        opts.update({"partitionColumn": split_column, "lowerBound": str(lower),
                     "upperBound": str(upper), "numPartitions": str(num_partitions)})
    return opts


def jdbc_table_scan(spark: SparkSession, connection: JdbcConnection, table: str,
                    schema: T.StructType | None = None, split_column: str | None = None,
                    lower: int | None = None, upper: int | None = None,
                    num_partitions: int | None = None,
                    fetch_size: int = DEFAULT_FETCH_SIZE) -> DataFrame:
    """Read ``table`` in parallel ranges of ``split_column``, with declared types."""
    opts = table_scan_options(connection, table, split_column, lower, upper, num_partitions,
                              fetch_size, schema)
    df = spark.read.format("jdbc").options(**opts).load()
    return conform(df, schema) if schema is not None else df


def query_scan_options(connection: JdbcConnection, query: str,
                       fetch_size: int = DEFAULT_FETCH_SIZE, split_column: str | None = None,
                       split: "SplitPlan | None" = None) -> dict[str, str]:
    """Reader options for running ``query`` at the source.

    Unsplit, the text goes to the database as is (``query`` option). Split, it is
    sent unchanged inside a derived table, ``(query) AS q``, because Spark does not
    combine the ``query`` option with range partitioning; each range adds a
    predicate on ``split_column`` of the query's result.
    """
    opts = connection.options()
    opts["fetchsize"] = str(fetch_size)
    if split_column is None or split is None:
        opts["query"] = query
        return opts
    opts["dbtable"] = f"({query}) AS q"
    opts.update({"partitionColumn": split_column, "lowerBound": str(split.lower),
                 "upperBound": str(split.upper), "numPartitions": str(split.num_partitions)})
    return opts


def jdbc_query_scan(spark: SparkSession, connection: JdbcConnection, query: str,
                    fetch_size: int = DEFAULT_FETCH_SIZE, split_column: str | None = None,
                    split: "SplitPlan | None" = None) -> DataFrame:
    """The result of ``query``, run at the source as written, with its column names;
    read in parallel ranges of ``split_column`` when a ``split`` is given."""
    opts = query_scan_options(connection, query, fetch_size, split_column, split)
    return spark.read.format("jdbc").options(**opts).load()


@dataclass(frozen=True)
class SplitPlan:
    """How to split one source read: key column, key bounds and range count."""

    lower: int
    upper: int
    num_partitions: int


def bounds_query(table: str, column: str) -> str:
    """SQL returning the minimum and maximum of ``column`` and the row count of ``table``."""
    return f"SELECT MIN({column}) AS lo, MAX({column}) AS hi, COUNT(*) AS n FROM {table}"


def discover_split(spark: SparkSession, connection: JdbcConnection, table: str, column: str,
                   rows_per_partition: int = 1_000_000) -> SplitPlan | None:
    """A split plan from the key's bounds at the source (one small query, one row back).

    Returns None for an empty table or a NULL-only key; the scan then reads in
    one range.
    """
    row = jdbc_query_scan(spark, connection, bounds_query(table, column)).first()
    if row is None:
        return None
    return split_from_bounds(row["lo"], row["hi"], row["n"], rows_per_partition)


def split_from_bounds(lo: int | None, hi: int | None, rows: int | None,
                      rows_per_partition: int = 1_000_000) -> SplitPlan | None:
    """Ranges for a key between ``lo`` and ``hi`` holding ``rows`` rows: about
    ``rows_per_partition`` rows each, however many ranges that takes."""
    if lo is None or hi is None:
        return None
    parts = max(1, -(-int(rows or 0) // rows_per_partition))
    return SplitPlan(int(lo), int(hi) + 1, parts)


def jdbc_sources(spark: SparkSession, connections: Mapping[str, JdbcConnection],
                 tables: Mapping[str, str] | None = None,
                 splits: Mapping[str, SplitPlan] | None = None,
                 fetch_size: int = DEFAULT_FETCH_SIZE) -> SourceSet:
    """A SourceSet reading each source from its database (``main``, ``sales``, ``listings``).

    ``tables`` maps a source name to its table name at the database (default: the
    same name). Each source is read in ranges of the numeric key in
    :data:`sellerkpi.schemas.SPLIT_COLUMN`: those in ``splits``, or else those that follow from one small query of the key's bounds.
    """
    tables = dict(tables or {})
    splits = dict(splits or {})

    def loader(name: str):
        def load() -> DataFrame:
            conn = connections[schemas.SOURCE_DATABASE[name]]
            table, column = tables.get(name, name), schemas.SPLIT_COLUMN[name]
            plan = splits.get(name) or discover_split(spark, conn, table, column)
            return jdbc_table_scan(
                spark, conn, table, schemas.SOURCES[name], column if plan else None,
                plan.lower if plan else None, plan.upper if plan else None,
                plan.num_partitions if plan else None, fetch_size)
        return load

    return SourceSet(spark, {name: loader(name) for name in schemas.SOURCES},
                     description="jdbc", live=True)
