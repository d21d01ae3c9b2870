"""Streaming versions of the token, seller, keyword and COGS KPIs.

``start_*`` functions start (or resume, from the same layout) the streaming
queries; ``current_*`` functions compute the KPI from what has been processed.
State per KPI: token counts keep one row per (status, client, region); seller
KPIs one row per (month, client); COGS one row per token; keywords one row per
(product, client) and per (product, phrase). None of them keeps raw rows, and
no row is dropped for arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sellerkpi import schemas
from sellerkpi.functions.columns import cogs
from sellerkpi.operators import keywords as kw
from sellerkpi.operators.adoption import client_counts, fanout_rate_columns
from sellerkpi.operators.cogs import qualifying_tokens
from sellerkpi.operators.tokens import status_counts_from_pairs
from sellerkpi.streaming.changelog import StreamLayout, file_stream, read_current, start_changelog

PAIR_STATE = T.StructType([
    T.StructField("status", T.BooleanType()), T.StructField("client_id", T.LongType()),
    T.StructField("region", T.StringType()), T.StructField("token_rows", T.LongType()),
    T.StructField("auth_rows", T.LongType())])
SELLER_MONTH_STATE = T.StructType([
    T.StructField("purchase_month", T.DateType()), T.StructField("client_id", T.LongType()),
    T.StructField("positive", T.BooleanType())])
TOKEN_LISTING_STATE = T.StructType([
    T.StructField("token_id", T.LongType()), T.StructField("listing_rows", T.LongType()),
    T.StructField("cogs_rows", T.LongType())])
PRODUCT_STATE = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("client_id", T.LongType())])
PHRASE_STATE = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("phrase_id", T.LongType())])


# --- token counts ----------------------------------------------------------------------------

def start_token_counts(spark: SparkSession, tokens_path: str, layout: StreamLayout,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start or resume the per-(status, client, region) token aggregate."""
    rows = file_stream(spark, tokens_path, schemas.AUTH_TOKENS, max_files_per_trigger)
    pairs = rows.where(F.col("status").isNotNull()) \
        .groupBy("status", "client_id", "region") \
        .agg(F.count(F.lit(1)).alias("token_rows"), F.count("auth_token").alias("auth_rows"))
    return start_changelog(pairs, layout, "token_pairs", available_now)


def current_token_counts(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Per status: token counts and holder counts over every processed token row."""
    pairs = read_current(spark, layout, "token_pairs", PAIR_STATE,
                         ["status", "client_id", "region"])
    return status_counts_from_pairs(pairs)


# --- recent sellers and the profit-start rate --------------------------------------------

def start_seller_months(spark: SparkSession, sales_path: str, layout: StreamLayout,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start or resume the per-(month, client) positive-sales aggregate."""
    rows = file_stream(spark, sales_path, schemas.MONTHLY_SALES, max_files_per_trigger)
    positive = F.coalesce(F.col("gross_sales") > 0, F.lit(False))
    months = rows.where(F.col("purchase_month").isNotNull()) \
        .groupBy("purchase_month", "client_id").agg(F.max(positive).alias("positive"))
    return start_changelog(months, layout, "seller_months", available_now)


def current_recent_sellers(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Distinct (client, month) with positive sales in the latest processed month."""
    months = read_current(spark, layout, "seller_months", SELLER_MONTH_STATE,
                          ["purchase_month", "client_id"])
    latest = months.select(F.max("purchase_month")).scalar()
    return months.where((F.col("purchase_month") == latest) & F.col("positive")) \
        .select("client_id", "purchase_month")


def current_profit_started_rate(spark: SparkSession, layout: StreamLayout,
                                subscriptions: DataFrame, accounts: DataFrame) -> DataFrame:
    """The fan-out-weighted profit-start rate of the current recent sellers."""
    sellers = current_recent_sellers(spark, layout).select("client_id")
    profile = client_counts(subscriptions, accounts, None, sellers) \
        .where((F.col("seller") == 1) & (F.col("paid_subscriptions") > 0))
    return profile.agg(*fanout_rate_columns()).select("profit_started_rate")


# --- COGS adoption -----------------------------------------------------------------------------

def start_token_listings(spark: SparkSession, listings_path: str, layout: StreamLayout,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start or resume the per-token active listing counts."""
    rows = file_stream(spark, listings_path, schemas.LISTINGS, max_files_per_trigger)
    per_token = rows.where(F.col("is_active") == F.lit(True)).groupBy("token_id").agg(
        F.count(F.lit(1)).alias("listing_rows"),
        F.sum(F.when(cogs() > 0, 1).otherwise(0)).cast("bigint").alias("cogs_rows"))
    return start_changelog(per_token, layout, "token_listings", available_now)


def current_cogs_adoption(spark: SparkSession, layout: StreamLayout, tokens: DataFrame,
                          sales: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """The COGS rate over processed listings, for the current qualifying tokens."""
    per_token = read_current(spark, layout, "token_listings", TOKEN_LISTING_STATE, ["token_id"])
    qualifying = per_token.join(qualifying_tokens(tokens, sales, subscriptions), "token_id")
    return qualifying.agg(F.try_divide(F.sum("cogs_rows").cast("double"),
                                       F.sum("listing_rows").cast("double"))
                          .alias("cogs_adoption"))


# --- keywords ----------------------------------------------------------------------------------

def start_keyword_tracker(spark: SparkSession, products_path: str, keywords_path: str,
                          layout: StreamLayout, max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> list[StreamingQuery]:
    """Two queries: distinct (product, client) and distinct (product, phrase) pairs."""
    products = file_stream(spark, products_path, schemas.TRACKED_PRODUCTS, max_files_per_trigger) \
        .groupBy("product_id", "client_id").agg(F.count(F.lit(1)).alias("_rows"))
    phrases = file_stream(spark, keywords_path, schemas.TRACKED_KEYWORDS, max_files_per_trigger) \
        .where(F.col("phrase_id").isNotNull()) \
        .groupBy("product_id", "phrase_id").agg(F.count(F.lit(1)).alias("_rows"))
    return [
        start_changelog(products, layout, "products", available_now),
        start_changelog(phrases, layout, "phrases", available_now),
    ]


def current_avg_keyword(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Mean distinct phrases per client over processed products and keyword rows."""
    products = read_current(spark, layout, "products", PRODUCT_STATE, ["product_id", "client_id"])
    phrases = read_current(spark, layout, "phrases", PHRASE_STATE, ["product_id", "phrase_id"])
    return kw.avg_keyword(products, phrases)
