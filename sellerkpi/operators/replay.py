"""The user-property metrics as of many past days, from one pass over the sources.

Rows carry the time since when they are known. That time becomes the number of the first run date that sees the row. Sources then
fold to counts per key and first run date, and running totals along the dates give the state on each of them.
So the work follows the data once, not once per day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerkpi.functions.columns import is_paid_plan, notification_on
from sellerkpi.functions.stamp import DEFAULT_REPORT_TZ, DEFAULT_SESSION_TZ, snapshot_stamp_columns
from sellerkpi.operators.adoption import PROFILE_COUNTS, fanout_rate_columns
from sellerkpi.operators.cogs import token_listing_counts
from sellerkpi.sources.tables import SourceSet


def known_from(df: DataFrame, time: str, as_of: Sequence[dt.date]) -> DataFrame:
    """Add ``day``: the number of the first date of ``as_of`` (sorted) at whose midnight, in UTC, a row is known.

    Rows known on none of the dates, or without a time, are left out.
    """
    midnights = F.array(*(F.lit(int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000)
                          for d in as_of))
    day = F.size(F.filter(midnights, lambda midnight: midnight <= F.unix_micros(time)))
    return df.where(F.col(time).isNotNull()).withColumn("day", day).where(F.col("day") < len(as_of))


def _onwards(df: DataFrame, days: int) -> DataFrame:
    """Each row once for its ``day`` and every later one; for tables of a few rows per day."""
    return df.withColumn("day", F.explode(F.sequence("day", F.lit(days - 1))))


def seller_days(sales: DataFrame, days: int) -> DataFrame:
    """Distinct (client_id, day) of the sellers with positive sales in the latest month known on each day."""
    latest = _onwards(sales.groupBy("day").agg(F.max("purchase_month").alias("purchase_month")), days) \
        .groupBy("day").agg(F.max("purchase_month").alias("purchase_month"))
    months = sales.where(F.col("gross_sales") > 0).groupBy("client_id", "purchase_month") \
        .agg(F.min("day").alias("since"))
    # One row per day, so this side can be sent to every task.
    return months.join(F.broadcast(latest), "purchase_month").where("since <= day").select("client_id", "day")


def profile_days(sellers: DataFrame, subscriptions: DataFrame, accounts: DataFrame,
                 notification_settings: DataFrame) -> DataFrame:
    """Per day and paid recent seller: its subscription, account and settings rows known by then."""
    one, none = F.lit(1), F.lit(0)
    parts = [
        sellers.select("client_id", "day", one, none, none, none, none),
        subscriptions.where(is_paid_plan("plan_id")).select("client_id", "day", none, one, none, none, none),
        accounts.where(F.col("profits_started") & F.col("client_id").isNotNull())
        .select("client_id", "day", none, none, one, none, none),
        notification_settings.select("client_id", none, none, none, none, one, notification_on().cast("int")),
    ]
    counts = reduce(DataFrame.union, parts).toDF("client_id", "day", *PROFILE_COUNTS).groupBy("client_id", "day") \
        .agg(F.max("seller").alias("seller"), *(F.sum(c).alias(c) for c in PROFILE_COUNTS[1:]))
    so_far = Window.partitionBy("client_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select("client_id", "day", "seller", *(F.sum(c).over(so_far).alias(c) for c in PROFILE_COUNTS[1:])) \
        .where((F.col("seller") == 1) & (F.col("paid_subscriptions") > 0))


def cogs_days(profile: DataFrame, tokens: DataFrame, listings: DataFrame) -> DataFrame:
    """Per day: the share of listing rows with positive cost among tokens of the profile's clients."""
    owned = tokens.where(F.col("client_id").isNotNull() & F.col("token_id").isNotNull()) \
        .groupBy("client_id", "token_id").agg(F.min("day").alias("since"))
    held = owned.join(profile.select("client_id", "day"), "client_id").where("since <= day") \
        .select("day", "token_id").distinct()
    return held.join(token_listing_counts(listings), "token_id").groupBy("day").agg(
        F.try_divide(F.sum("cogs_rows").cast("double"), F.sum("listing_rows").cast("double")).alias("cogs_adoption"))


def new_phrases(products: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per client (NULL is one) and day: how many distinct phrases it began to track; 0 on its first day at least."""
    known = keywords.where(F.col("phrase_id").isNotNull()).select("product_id", "phrase_id", F.col("day").alias("_added"))
    phrases = products.select("product_id", "client_id", "day").join(known, "product_id").groupBy(
        "client_id", "phrase_id").agg(F.min(F.greatest("day", "_added")).alias("day"))
    clients = products.groupBy("client_id").agg(F.min("day").alias("day"))
    return phrases.select("client_id", "day", F.lit(1).alias("phrases")).union(
        clients.select("client_id", "day", F.lit(0))).groupBy("client_id", "day").agg(F.sum("phrases").alias("phrases"))


def keyword_days(products: DataFrame, keywords: DataFrame, days: int) -> DataFrame:
    """Per day: the mean number of distinct phrases per tracking client."""
    first = F.row_number().over(Window.partitionBy("client_id").orderBy("day")) == 1
    began = new_phrases(products, keywords).withColumn("first", first).groupBy("day").agg(
        F.sum("phrases").alias("phrases"), F.count_if("first").alias("clients"))
    return _onwards(began, days).groupBy("day").agg(
        (F.sum("phrases").cast("double") / F.sum("clients")).alias("avg_keyword"))


def user_property_history(sources: SourceSet, as_of: Sequence[dt.date], session_tz: str = DEFAULT_SESSION_TZ,
                          report_tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    """The user-property snapshot of each date in ``as_of``, from the rows known at its midnight in UTC.

    Sales are known since they were loaded, subscriptions since they started, the others since they were created or
    added. Listings and notification settings carry no such time and count on every date, and all values are
    today's. Dates on which a rate has an empty cohort have no row.
    """
    dates = sorted(set(as_of))
    t = lambda name, time: known_from(sources.table(name), time, dates)
    profile = profile_days(seller_days(t("monthly_sales", "loaded_at"), len(dates)), t("plan_subscriptions", "started_at"),
                           t("accounts", "created_at"), sources.table("notification_settings"))
    cogs = cogs_days(profile, t("auth_tokens", "created_at"), sources.table("listings"))
    keywords = keyword_days(t("tracked_products", "created_at"), t("tracked_keywords", "added_at"), len(dates))
    run = sources.spark.createDataFrame(list(enumerate(dates)), "day int, as_of date")
    rates = profile.groupBy("day").agg(*fanout_rate_columns())
    return run.join(rates, "day").join(cogs, "day").join(keywords, "day", "left").select(
        "profit_started_rate", "cogs_adoption", "summary_email_subscriptions", "avg_keyword",
        *snapshot_stamp_columns(F.col("as_of"), session_tz, report_tz)).dropna(
        subset=["profit_started_rate", "cogs_adoption", "summary_email_subscriptions"])
