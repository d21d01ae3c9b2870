"""Changes of clients between free and paid plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerkpi.functions.columns import is_paid_plan, utc_date


def plan_change_history(subscriptions: DataFrame) -> DataFrame:
    """One row per client and start day on which its paid status differs from its start day before.

    A start day is a UTC date on which subscriptions of the client start; the client is paid on it if one
    of these is on a paid plan. NULL clients are left out. Subscriptions fold into start days before the
    shuffle, and each client's few days are then compared in order.
    """
    days = subscriptions.where(F.col("client_id").isNotNull() & F.col("started_at").isNotNull()).groupBy(
        "client_id", utc_date("started_at").alias("changed_on")).agg(F.max(is_paid_plan("plan_id")).alias("paid"))
    order = Window.partitionBy("client_id").orderBy("changed_on")
    return days.withColumn("previous_on", F.lag("changed_on").over(order)) \
        .withColumn("_before", F.lag("paid").over(order)).where(F.col("paid") != F.col("_before")) \
        .select("client_id", "changed_on", "previous_on", "paid")
