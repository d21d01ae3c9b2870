"""Publishing the active and the inactive token snapshot of a day as one unit.

Both snapshots are rows of one partitioned table, and the two published datasets are views of it. A run writes to a new
folder of its own. Only when that is complete does the day's partition switch to it, in a single change of the catalog. So readers
see both old snapshots or both new ones, and a run that stops on the way changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerkpi import schemas
from sellerkpi.operators.tokens import MEASURES, snapshots_from_measures, status_measures
from sellerkpi.plans.jobs import TOKEN_DATASETS, checked_sources, ensure_database, resolve_as_of
from sellerkpi.sources.tables import SourceSet

PAIR_TABLE = "token_snapshot_pair"


def _published_names(status: str) -> dict[str, str]:
    """The column of the published snapshot for each measure of the shared table."""
    names = {"tokens": f"total_{status}_mws_tokens", "holders": f"users_with_{status}_tokens"}
    for region in ("eu", "fe", "na"):
        names |= {f"{region}_tokens": f"{status}_{region}_tokens", f"{region}_holders": f"users_with_{status}_{region}_tokens"}
    return names


def _create(spark: SparkSession, path: str, database: str) -> None:
    """Create the shared table and the two views where they are missing."""
    ensure_database(spark, database)
    table = f"`{database}`.`{PAIR_TABLE}`"
    columns = ", ".join(f"{m} bigint" for m in MEASURES)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (snapshot string, {columns}, year bigint, month bigint, date date) "
              f"USING parquet PARTITIONED BY (year, month, date) LOCATION '{path}'")
    for status, dataset in TOKEN_DATASETS.items():
        if not spark.catalog.tableExists(f"{database}.{dataset}"):
            chosen = ", ".join(f"{a} AS {b}" for a, b in _published_names(status).items())
            spark.sql(f"CREATE VIEW `{database}`.`{dataset}` AS SELECT {chosen}, year, month, date FROM {table} "
                      f"WHERE snapshot = '{status}'")


def publish_token_pair(spark: SparkSession, sources: SourceSet | str, as_of, output_dir: str, database: str,
                       on_written: Callable[[str], None] | None = None) -> None:
    """Compute both token snapshots of ``as_of`` and make them visible together in place of the day's old ones.

    ``on_written(status)`` runs after each snapshot's data is written. Other days stay as they are.
    """
    src = checked_sources(spark, sources, ("auth_tokens",))
    base = f"{output_dir.rstrip('/')}/{PAIR_TABLE}"
    _create(spark, base, database)
    measures = status_measures(src.table("auth_tokens")).cache()
    try:
        rows = snapshots_from_measures(measures, resolve_as_of(as_of))
        day = rows["active"].select(*schemas.PARTITION_COLUMNS).first()
        version = f"{base}/version-{uuid.uuid4().hex[:12]}"
        for status in TOKEN_DATASETS:
            names = {b: a for a, b in _published_names(status).items()}
            rows[status].select(F.lit(status).alias("snapshot"), *(F.col(b).cast("bigint").alias(a) for b, a in names.items())) \
                .write.mode("append").parquet(version)
            if on_written is not None:
                on_written(status)
    finally:
        measures.unpersist()
    table = f"`{database}`.`{PAIR_TABLE}`"
    part = f"PARTITION (year = {day['year']}, month = {day['month']}, date = '{day['date']}')"
    known = not spark.sql(f"SHOW PARTITIONS {table} {part}").isEmpty()
    spark.sql(f"ALTER TABLE {table} {part} SET LOCATION '{version}'" if known
              else f"ALTER TABLE {table} ADD {part} LOCATION '{version}'")
    spark.catalog.refreshTable(f"{database}.{PAIR_TABLE}")


def read_token_pair(spark: SparkSession, database: str) -> DataFrame:
    """Both published datasets, opened by name, as rows of (snapshot, tokens, holders, date)."""
    parts = [spark.table(f"{database}.{dataset}").select(
        F.lit(status).alias("snapshot"), F.col(f"total_{status}_mws_tokens").alias("tokens"),
        F.col(f"users_with_{status}_tokens").alias("holders"), "date") for status, dataset in TOKEN_DATASETS.items()]
    return parts[0].union(parts[1])
