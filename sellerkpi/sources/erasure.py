"""Erasure: stage the source tables without anything that belongs to given clients, and report what was left out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerkpi.sources.tables import SourceSet

#: The key by which each table's rows belong to a client.
KEYS = {
    "auth_tokens": "client_id", "plan_subscriptions": "client_id", "monthly_sales": "client_id",
    "notification_settings": "client_id", "tracked_products": "client_id",
    "listings": "token_id", "tracked_keywords": "product_id",
}
#: The tables that say whose token or product a key is.
OWNERS = {"token_id": "auth_tokens", "product_id": "tracked_products"}


def departed_clients(sources: SourceSet) -> DataFrame:
    """The distinct non-null client ids that other tables hold and ``accounts`` lacks."""
    used = reduce(DataFrame.unionByName, (sources.table(n).select("client_id") for n, key in KEYS.items() if key == "client_id"))
    return used.distinct().join(sources.table("accounts"), "client_id", "left_anti")


def erase_clients(sources: SourceSet, clients: DataFrame, output_dir: str) -> DataFrame:
    """Stage the tables of ``KEYS`` in the new folder ``<output_dir>/tables`` without the rows of ``clients`` (client_id).

    With a client go its rows, the listings of its tokens and the keywords of its tracked products. Rows with a NULL or
    unknown key stay. Erased rows are never written, so the staged tables hold none at any moment, also if a run stops
    half-way. The source tables are only read; deleting an older copy is up to its owner.

    Returns one row per table: table_name, rows_before, erased_rows, kept_rows (counted in the table as written) and
    erased_clients. The keys to erase are stored in ``<output_dir>/keys`` first; so joins with them read plain tables,
    and Spark can split a token or client with very many rows.
    """
    spark, base = sources.spark, output_dir.rstrip("/")

    def kept_as(name: str, keys: DataFrame) -> DataFrame:
        keys.write.parquet(f"{base}/keys/{name}")
        return spark.read.schema(keys.schema).parquet(f"{base}/keys/{name}")

    erased = {"client_id": kept_as("client_id", clients.where(F.col("client_id").isNotNull()).select("client_id").distinct())}
    for key, owner in OWNERS.items():
        owned = sources.table(owner).where(F.col(key).isNotNull()).join(erased["client_id"], "client_id", "left_semi")
        erased[key] = kept_as(key, owned.select(key, "client_id").distinct())

    report = []
    for name, key in KEYS.items():
        rows, path = sources.table(name), f"{base}/tables/{name}"
        rows.join(erased[key], key, "left_anti").select(rows.columns).write.parquet(path)
        gone = rows.select(key).join(erased[key].select(key), key, "left_semi")
        # Distinct keys first: a key's owners are looked up once, not for each of its rows.
        owners = gone.distinct().join(erased[key], key).agg(F.count_distinct("client_id"))
        report.append(spark.range(1).select(
            F.lit(name).alias("table_name"), rows.select(F.count(F.lit(1))).scalar().alias("rows_before"),
            gone.select(F.count(F.lit(1))).scalar().alias("erased_rows"),
            spark.read.schema(rows.schema).parquet(path).select(F.count(F.lit(1))).scalar().alias("kept_rows"),
            owners.scalar().alias("erased_clients")))
    return reduce(DataFrame.unionByName, report)
