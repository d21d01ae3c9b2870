"""Monthly trends: the seller funnel and the adoption rates per purchase month.

Every distinct non-null purchase month M serves as the cohort month in place of
the latest month. Seller months are reduced to one row per (month, client)
first; client-level attributes come from one aggregate per client; per-token
listing counts come from one aggregate per token. Only these reduced tables
are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerkpi.functions.columns import is_paid_plan
from sellerkpi.operators.adoption import client_counts, fanout_rate_columns
from sellerkpi.operators.cogs import client_tokens, token_listing_counts
from sellerkpi.operators.cohorts import null_safe_join


def seller_months(sales: DataFrame) -> DataFrame:
    """One row per (purchase_month, client_id) with a non-null month, and whether any of
    its rows had positive gross sales."""
    positive = F.coalesce(F.col("gross_sales") > 0, F.lit(False))
    return sales.where(F.col("purchase_month").isNotNull()) \
        .groupBy("purchase_month", "client_id") \
        .agg(F.max(positive).alias("positive"))


def cohort_sizes_by_month(sales: DataFrame, subscriptions: DataFrame,
                          accounts: DataFrame) -> DataFrame:
    """Per month: recent sellers, those on a paid plan, and paid ones that started profits."""
    paid = subscriptions.where(is_paid_plan("plan_id")) \
        .select("client_id", F.lit(1).alias("paid"), F.lit(0).alias("started"))
    started = accounts.where((F.col("profits_started") == F.lit(True))
                             & F.col("client_id").isNotNull()) \
        .select("client_id", F.lit(0).alias("paid"), F.lit(1).alias("started"))
    attrs = paid.unionByName(started).groupBy("client_id") \
        .agg(F.max("paid").alias("paid"), F.max("started").alias("started"))
    joined = null_safe_join(seller_months(sales), attrs, "left")
    is_seller = F.col("l.positive")
    is_paid = is_seller & (F.coalesce(F.col("r.paid"), F.lit(0)) == 1)
    is_started = is_paid & (F.coalesce(F.col("r.started"), F.lit(0)) == 1) \
        & F.col("l.client_id").isNotNull()

    def count_of(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return joined.groupBy(F.col("l.purchase_month").alias("purchase_month")).agg(
        count_of(is_seller).alias("recent_sellers"),
        count_of(is_paid).alias("paid_sellers"),
        count_of(is_started).alias("started_sellers"),
    )


def adoption_rates_by_month(sales: DataFrame, subscriptions: DataFrame, accounts: DataFrame,
                            notification_settings: DataFrame, listings: DataFrame,
                            tokens: DataFrame) -> DataFrame:
    """Per month: profit_started_rate, summary_email_subscriptions and cogs_adoption."""
    months = seller_months(sales)
    cohort = months.where("positive").select("purchase_month", "client_id")
    counts = client_counts(subscriptions, accounts, notification_settings) \
        .where(F.col("paid_subscriptions") > 0)
    paid_cohort = null_safe_join(cohort, counts, "inner").select(
        "l.purchase_month", "l.client_id", "r.paid_subscriptions", "r.started_rows",
        "r.settings_rows", "r.settings_on")
    rates = paid_cohort.groupBy("purchase_month").agg(*fanout_rate_columns())

    month_tokens = paid_cohort.where(F.col("client_id").isNotNull()) \
        .select("purchase_month", "client_id") \
        .join(client_tokens(tokens), "client_id", "inner") \
        .select("purchase_month", "token_id").distinct()
    cogs_rates = month_tokens.join(token_listing_counts(listings), "token_id", "inner") \
        .groupBy("purchase_month").agg(
            F.try_divide(F.sum("cogs_rows").cast("double"),
                         F.sum("listing_rows").cast("double")).alias("cogs_adoption"))

    all_months = months.select("purchase_month").distinct()
    return all_months.join(rates, "purchase_month", "left") \
        .join(cogs_rates, "purchase_month", "left") \
        .select("purchase_month", "profit_started_rate", "summary_email_subscriptions",
                "cogs_adoption")
