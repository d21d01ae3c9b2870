"""Day-over-day changes across published snapshot days.

A snapshot table holds one row per day, so ordering all of its rows by date in
one window is bounded by the number of days, not by the source data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_changes(df: DataFrame, metrics: Sequence[str], date_col: str = "date",
                 suffix: str = "_change") -> DataFrame:
    """Add ``<metric><suffix>`` = value minus the value at the latest earlier date."""
    order = Window.orderBy(F.col(date_col).cast("date"))
    out = df
    for m in metrics:
        out = out.withColumn(f"{m}{suffix}", F.col(m) - F.lag(m).over(order))
    return out


USER_PROPERTY_METRICS = ["profit_started_rate", "cogs_adoption", "summary_email_subscriptions",
                         "avg_keyword"]


def user_property_trend(user_property: DataFrame) -> DataFrame:
    """Per stored date: the four metrics and their day-over-day change."""
    changed = with_changes(user_property.select("date", *USER_PROPERTY_METRICS),
                           USER_PROPERTY_METRICS)
    cols = ["date"]
    for m in USER_PROPERTY_METRICS:
        cols += [m, f"{m}_change"]
    return changed.select(*cols)


def token_snapshot_trend(active: DataFrame, inactive: DataFrame) -> DataFrame:
    """Per date in either dataset: active and inactive totals and their changes.

    Changes are taken within each dataset (its own latest earlier date); the two
    per-day series are then combined by a union and a group-by on date.
    """
    a = with_changes(active.select("date", F.col("total_active_mws_tokens")
                                   .alias("active_total")), ["active_total"])
    i = with_changes(inactive.select("date", F.col("total_inactive_mws_tokens")
                                     .alias("inactive_total")), ["inactive_total"])
    a = a.select("date", "active_total", F.col("active_total_change").alias("active_change"),
                 F.lit(None).cast("bigint").alias("inactive_total"),
                 F.lit(None).cast("bigint").alias("inactive_change"))
    i = i.select("date", F.lit(None).cast("bigint").alias("active_total"),
                 F.lit(None).cast("bigint").alias("active_change"), "inactive_total",
                 F.col("inactive_total_change").alias("inactive_change"))
    return a.unionByName(i).groupBy("date").agg(
        F.max("active_total").alias("active_total"),
        F.max("inactive_total").alias("inactive_total"),
        F.max("active_change").alias("active_change"),
        F.max("inactive_change").alias("inactive_change"),
    )
