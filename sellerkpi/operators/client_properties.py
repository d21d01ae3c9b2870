"""One row per client with the properties behind every adoption metric."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerkpi.functions.columns import is_paid_plan, notification_on
from sellerkpi.functions.stamp import DEFAULT_REPORT_TZ, DEFAULT_SESSION_TZ, snapshot_stamp_columns
from sellerkpi.operators.cogs import client_tokens, token_listing_counts
from sellerkpi.operators.cohorts import latest_month
from sellerkpi.operators.keywords import keywords_per_client
from sellerkpi.sources.tables import SourceSet

FLAGS = ["paid", "recent_seller", "profits_started", "summary_email"]
COUNTS = ["active_tokens", "active_listings", "cogs_listings", "keywords"]


def _part(df: DataFrame, **values: Column | str) -> DataFrame:
    """client_id with some of the properties; the others are false or 0."""
    given = {n: F.col(v) if isinstance(v, str) else v for n, v in values.items()}
    return df.where(F.col("client_id").isNotNull()).select(
        "client_id", *(F.coalesce(given.get(n, F.lit(False)), F.lit(False)).alias(n) for n in FLAGS),
        *(given.get(n, F.lit(0)).cast("bigint").alias(n) for n in COUNTS))


def client_properties(sources: SourceSet, as_of=None, session_tz: str = DEFAULT_SESSION_TZ,
                      report_tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    """Per non-null client of any source: four flags, four counts and the stamp of ``as_of``.

    paid, recent_seller, profits_started and summary_email say whether any row qualifies. active_tokens counts distinct tokens in
    use, active_listings and cogs_listings listing rows on the client's tokens of any status, and keywords distinct tracked phrases.
    Each source becomes narrow rows of the same columns; one aggregation folds them all, on the map side first, so
    there is no chain of joins to go wrong on a client that one source lacks.
    """
    t = sources.table
    sales, tokens = t("monthly_sales"), t("auth_tokens")
    recent = (F.col("purchase_month") == latest_month(sales)) & (F.col("gross_sales") > 0)
    in_use = tokens.groupBy("client_id", "token_id").agg(F.max(F.coalesce("status", F.lit(False))).alias("in_use"))
    listed = client_tokens(tokens).join(token_listing_counts(t("listings")), "token_id")
    parts = [
        _part(t("plan_subscriptions"), paid=is_paid_plan("plan_id")),
        _part(sales, recent_seller=recent),
        _part(t("accounts"), profits_started="profits_started"),
        _part(t("notification_settings"), summary_email=notification_on()),
        _part(in_use, active_tokens=(F.col("in_use") & F.col("token_id").isNotNull()).cast("int")),
        _part(listed, active_listings="listing_rows", cogs_listings="cogs_rows"),
        _part(keywords_per_client(t("tracked_products"), t("tracked_keywords")), keywords="keywords"),
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("client_id").agg(
        *(F.max(n).alias(n) for n in FLAGS), *(F.sum(n).alias(n) for n in COUNTS)).select(
        "*", *snapshot_stamp_columns(as_of, session_tz, report_tz))
