"""Referential audit: rows whose key leads nowhere, set aside for repair.

Joins on a key silently lose rows whose key is NULL or unknown to the parent table. The audit writes these rows to a
quarantine table for each source and counts them.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerkpi.session import new_work_dir
from sellerkpi.sources.tables import SourceSet

#: For each referring table, its key and the table in which the key must occur, under the same name.
REFERENCES: dict[str, tuple[str, str]] = {
    "auth_tokens": ("client_id", "accounts"),
    "plan_subscriptions": ("client_id", "accounts"),
    "monthly_sales": ("client_id", "accounts"),
    "notification_settings": ("client_id", "accounts"),
    "tracked_products": ("client_id", "accounts"),
    "listings": ("token_id", "auth_tokens"),
    "tracked_keywords": ("product_id", "tracked_products"),
}
REASON = "quarantine_reason"
NULL_KEY, UNKNOWN_KEY = "null key", "unknown key"


#: Up to so many unknown keys are sent to every task; with more, the table's rows are shuffled.
SENT_KEYS = 2_000_000
#: Tasks over which the rows of one key are spread when they are shuffled.
SPREAD = 32


def unknown_keys(table: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """The distinct non-null keys of ``table`` that no row of ``parent`` has."""
    used = table.where(F.col(key).isNotNull()).select(key).distinct()
    return used.join(parent.select(key).distinct(), key, "left_anti")


def lost_rows(table: DataFrame, parent: DataFrame, key: str, sent_keys: int = SENT_KEYS) -> DataFrame:
    """The rows of ``table`` that a join with ``parent`` on ``key`` loses, with the reason; repeats are kept.

    Only keys meet the parent table. The unknown ones are stored and, up to ``sent_keys`` of them, sent to every task, so the
    rows stay where they are read. With more, the rows are shuffled, each key's over ``SPREAD`` tasks.
    """
    spark, folder = table.sparkSession, new_work_dir(table.sparkSession, "unknown-keys")
    unknown_keys(table, parent, key).write.parquet(folder)
    keys = spark.read.schema(table.select(key).schema).parquet(folder)
    marked = keys.withColumn("_unknown", F.lit(True))
    if keys.count() <= sent_keys:
        found = table.join(F.broadcast(marked), key, "left")
    else:
        parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long")))
        found = table.withColumn("_part", F.monotonically_increasing_id() % SPREAD).join(
            marked.withColumn("_part", parts), [key, "_part"], "left")
    return found.where(F.col(key).isNull() | F.col("_unknown")).select(
        *table.columns, F.when(F.col(key).isNull(), NULL_KEY).otherwise(UNKNOWN_KEY).alias(REASON))


def quarantine_orphans(sources: SourceSet, output_dir: str,
                       references: Mapping[str, tuple[str, str]] = REFERENCES, parallel: int = 4) -> DataFrame:
    """Write the lost rows of each table to ``<output_dir>/<table>`` and count them.

    Returns one row per referring table: table_name, key_column, parent_table, row_count, matched_rows, null_key_rows,
    orphan_rows and orphan_keys (distinct keys of the orphan rows). The sources stay as they are. Counts of lost rows come from
    the quarantine as written, so the report and the tables agree.
    """
    spark, base = sources.spark, output_dir.rstrip("/")
    frames = {name: sources.table(name) for name in {*references, *(p for _, p in references.values())}}

    def write(name: str) -> None:
        key, parent = references[name]
        lost_rows(frames[name], frames[parent], key).write.parquet(f"{base}/{name}")

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(write, references))
    report = None
    for name, (key, parent) in references.items():
        lost = spark.read.parquet(f"{base}/{name}")
        orphan = F.col(REASON) == UNKNOWN_KEY
        counts = lost.agg(F.count_if(~orphan).alias("null_key_rows"), F.count_if(orphan).alias("orphan_rows"),
                          F.count_distinct(key).alias("orphan_keys"))
        rows = frames[name].select(F.count(F.lit(1))).scalar()
        part = counts.withColumn("row_count", rows).select(
            F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), F.lit(parent).alias("parent_table"), "row_count",
            (F.col("row_count") - F.col("null_key_rows") - F.col("orphan_rows")).alias("matched_rows"),
            "null_key_rows", "orphan_rows", "orphan_keys")
        report = part if report is None else report.unionByName(part)
    return report
