"""Seller retention: of those who first sold in a month, how many sell in each later month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def seller_retention_by_month(sales: DataFrame) -> DataFrame:
    """Per first month and each month from then on: cohort_sellers, active_sellers and their ratio.

    A seller (non-null client_id) is active in a month with a row of positive sales. Every month of the whole table
    has its row, also if nobody was active. Each seller's months are gathered as a set before the shuffle, so repeated
    rows and loads cost nothing there, and the rest works on one row per seller.
    """
    active = sales.where(F.col("client_id").isNotNull() & F.col("purchase_month").isNotNull() & (F.col("gross_sales") > 0)) \
        .groupBy("client_id").agg(F.collect_set("purchase_month").alias("months"))
    counts = active.select(F.array_min("months").alias("first_month"), F.explode("months").alias("purchase_month")) \
        .groupBy("first_month", "purchase_month").agg(F.count(F.lit(1)).alias("active_sellers"))
    # From here on there are at most as many rows as pairs of months.
    months = sales.select(F.collect_set("purchase_month")).scalar()
    grid = counts.where("first_month = purchase_month").select(
        "first_month", F.col("active_sellers").alias("cohort_sellers"),
        F.explode(months).alias("purchase_month")).where("purchase_month >= first_month")
    return grid.join(counts, ["first_month", "purchase_month"], "left").select(
        "first_month", "purchase_month", "cohort_sellers",
        F.coalesce("active_sellers", F.lit(0)).cast("bigint").alias("active_sellers"),
        (F.coalesce("active_sellers", F.lit(0)) / F.col("cohort_sellers")).alias("retention"))
