"""The token table and its counts, kept up to date from batches of changed rows.

Counts are sums over (status, client, region) pairs. A change takes the old row out of its pair and puts the new one into its
own, so only the pairs of changed tokens are touched. State is a chain of folders, one per batch; a batch that is
already there is not applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerkpi.operators.tokens import status_counts_from_pairs
from sellerkpi.session import path_exists

PAIR = ["status", "client_id", "region"]


def _pair_changes(rows: DataFrame, sign: int) -> DataFrame:
    """What ``rows`` add to their pairs, or take from them with ``sign`` -1."""
    return rows.where(F.col("status").isNotNull()).select(
        *PAIR, F.lit(sign).alias("token_rows"), (F.col("auth_token").isNotNull().cast("int") * sign).alias("auth_rows"))


def _summed(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*PAIR).agg(F.sum("token_rows").alias("token_rows"), F.sum("auth_rows").alias("auth_rows")) \
        .where("token_rows > 0")


def start_token_state(tokens: DataFrame, folder: str) -> None:
    """Store ``tokens`` (each token_id once) and their pairs as batch 0."""
    apply_token_changes(tokens.sparkSession, folder, 0, tokens.withColumn("deleted", F.lit(False)))


def apply_token_changes(spark: SparkSession, folder: str, batch: int, changes: DataFrame) -> None:
    """Bring the state in ``folder`` from batch ``batch - 1`` to ``batch``.

    ``changes`` has the new row of each new or altered token_id, and ``deleted`` rows for those that go, each id once. A batch that is
    already complete is left as it is, so batches may arrive twice. The pairs are written last and mark it
    complete; a batch that stopped on the way is written anew.
    """
    base = f"{folder.rstrip('/')}/batch={batch}"
    if path_exists(spark, f"{base}/pairs/_SUCCESS"):
        return
    new = changes.where("not deleted").drop("deleted")
    pairs = _pair_changes(new, 1)
    if batch == 0:
        table = new
    else:
        before = f"{folder.rstrip('/')}/batch={batch - 1}"
        stored = spark.read.parquet(f"{before}/tokens")
        ids = changes.select("token_id")
        table = stored.join(ids, "token_id", "left_anti").unionByName(new)
        old = stored.join(ids, "token_id", "left_semi")
        pairs = pairs.union(_pair_changes(old, -1)).union(
            spark.read.parquet(f"{before}/pairs").select(*PAIR, "token_rows", "auth_rows"))
    table.write.mode("overwrite").parquet(f"{base}/tokens")
    _summed(pairs).write.mode("overwrite").parquet(f"{base}/pairs")


def token_state_counts(spark: SparkSession, folder: str, batch: int) -> DataFrame:
    """Token and holder counts per status after ``batch``, from its pairs alone."""
    return status_counts_from_pairs(spark.read.parquet(f"{folder.rstrip('/')}/batch={batch}/pairs"))
