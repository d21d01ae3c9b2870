"""Cost-of-goods (COGS) adoption over active listings of paid recent sellers.

A token qualifies when an ``auth_tokens`` row of any status gives it a non-null
client that holds a paid subscription and had positive sales in the latest
month. The rate counts listing rows (repeats each time), not clients.

``listings`` is the largest table and one token may hold a large share of it, so
listings are first reduced to one row per token (``token_listing_counts``) with
map-side partial aggregation; only those per-token rows meet the qualifying
token set. Row-level results (``paid_seller_listings``) use a semi join; Spark broadcasts the
token set if it is small, and otherwise splits the partitions of large tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerkpi.functions.columns import cogs, is_paid_plan
from sellerkpi.operators.cohorts import positive_latest_sales


def active_listings(listings: DataFrame) -> DataFrame:
    """Listing rows with ``is_active`` true (false and NULL are left out)."""
    return listings.where(F.col("is_active") == F.lit(True))


def listing_cogs(listings: DataFrame) -> DataFrame:
    """Active listing rows with ``cogs`` (0 when either cost is missing)."""
    return active_listings(listings).select("token_id", "asin", cogs().alias("cogs"))


def qualifying_clients(sales: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Distinct non-null clients that hold a paid subscription and are recent sellers."""
    sellers = positive_latest_sales(sales).where(F.col("client_id").isNotNull()) \
        .select("client_id", F.lit(1).alias("seller"), F.lit(0).alias("paid"))
    paid = subscriptions.where(is_paid_plan("plan_id") & F.col("client_id").isNotNull()) \
        .select("client_id", F.lit(0).alias("seller"), F.lit(1).alias("paid"))
    return sellers.unionByName(paid).groupBy("client_id") \
        .agg(F.max("seller").alias("seller"), F.max("paid").alias("paid")) \
        .where((F.col("seller") == 1) & (F.col("paid") == 1)).select("client_id")


def client_tokens(tokens: DataFrame) -> DataFrame:
    """Distinct (token_id, client_id) pairs with both ids known, any token status."""
    return tokens.where(F.col("token_id").isNotNull() & F.col("client_id").isNotNull()) \
        .select("token_id", "client_id").distinct()


def qualifying_token_clients(tokens: DataFrame, sales: DataFrame,
                             subscriptions: DataFrame) -> DataFrame:
    """Distinct (token_id, client_id) pairs whose client qualifies."""
    return client_tokens(tokens).join(qualifying_clients(sales, subscriptions), "client_id",
                                      "left_semi")


def qualifying_tokens(tokens: DataFrame, sales: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Distinct token ids of qualifying clients."""
    return qualifying_token_clients(tokens, sales, subscriptions).select("token_id").distinct()


def token_listing_counts(listings: DataFrame) -> DataFrame:
    """Per token: active listing rows and those with positive cogs."""
    return active_listings(listings).groupBy("token_id").agg(
        F.count(F.lit(1)).alias("listing_rows"),
        F.sum(F.when(cogs() > 0, 1).otherwise(0)).cast("bigint").alias("cogs_rows"),
    )


def token_cogs_profile(listings: DataFrame, tokens: DataFrame, sales: DataFrame,
                       subscriptions: DataFrame) -> DataFrame:
    """Per qualifying token with active listings: listing_rows and cogs_rows."""
    return token_listing_counts(listings).join(
        qualifying_tokens(tokens, sales, subscriptions), "token_id", "inner") \
        .select("token_id", "listing_rows", "cogs_rows")


def cogs_adoption(listings: DataFrame, tokens: DataFrame, sales: DataFrame,
                  subscriptions: DataFrame) -> DataFrame:
    """One row: share of qualifying active listing rows with positive cogs."""
    return cogs_adoption_for_clients(listings, tokens, qualifying_clients(sales, subscriptions))


def cogs_adoption_for_clients(listings: DataFrame, tokens: DataFrame,
                              clients: DataFrame) -> DataFrame:
    """:func:`cogs_adoption` for an already computed set of qualifying ``clients``
    (non-null ``client_id``), e.g. taken from the seller adoption profile."""
    keys = client_tokens(tokens).join(clients.select("client_id"), "client_id", "left_semi") \
        .select("token_id").distinct()
    profile = token_listing_counts(listings).join(keys, "token_id", "inner")
    return profile.agg(F.try_divide(F.sum("cogs_rows").cast("double"),
                                    F.sum("listing_rows").cast("double")).alias("cogs_adoption"))


def seller_cogs_profile(listings: DataFrame, tokens: DataFrame, sales: DataFrame,
                        subscriptions: DataFrame) -> DataFrame:
    """Per qualifying client: active listing rows on its tokens and those with cogs > 0."""
    per_token = token_listing_counts(listings)
    pairs = qualifying_token_clients(tokens, sales, subscriptions)
    return pairs.join(per_token, "token_id", "inner").groupBy("client_id").agg(
        F.sum("listing_rows").cast("bigint").alias("listing_rows"),
        F.sum("cogs_rows").cast("bigint").alias("cogs_rows"),
    )


def token_cost_gaps(listings: DataFrame) -> DataFrame:
    """Per token: active listing rows, and those missing a product or a shipping cost."""
    return active_listings(listings).groupBy("token_id").agg(
        F.count(F.lit(1)).alias("listing_rows"),
        F.count_if(F.col("product_cost").isNull()).alias("missing_product_cost"),
        F.count_if(F.col("shipping_cost").isNull()).alias("missing_shipping_cost"),
        F.count_if(F.col("product_cost").isNull() | F.col("shipping_cost").isNull())
        .alias("zeroed_rows"),
    )


def listing_cogs_gaps(listings: DataFrame, tokens: DataFrame, sales: DataFrame,
                      subscriptions: DataFrame) -> DataFrame:
    """Per qualifying client: active listing rows on its tokens, those missing each cost,
    and those whose cost of goods is zeroed by a missing cost."""
    pairs = qualifying_token_clients(tokens, sales, subscriptions)
    return pairs.join(token_cost_gaps(listings), "token_id", "inner").groupBy("client_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in
          ("listing_rows", "missing_product_cost", "missing_shipping_cost", "zeroed_rows")])


def paid_seller_listings(listings: DataFrame, tokens: DataFrame, sales: DataFrame,
                         subscriptions: DataFrame) -> DataFrame:
    """Active listing rows (token_id, asin, cogs) whose token qualifies, each row once."""
    keys = qualifying_tokens(tokens, sales, subscriptions)
    return listing_cogs(listings).join(keys, "token_id", "left_semi")


def sampled_cogs_adoption(listings: DataFrame, tokens: DataFrame, sales: DataFrame,
                          subscriptions: DataFrame, sample_rows: int = 20_000,
                          seed: int = 17) -> DataFrame:
    """Estimate cogs_adoption from a random sample of listing rows.

    Rows are drawn one by one before the join, so neither the layout of the files nor a token
    that holds many rows biases the estimate. The first rate follows from the number of listings; it grows
    by what was missing until the sample has ``sample_rows`` qualifying rows or every row is in it. With 20,000 rows
    the estimate is within 0.01 of the exact rate with 99% confidence, whatever that rate is.
    """
    keys = qualifying_tokens(tokens, sales, subscriptions).cache()
    drawn = active_listings(listings).select("token_id", cogs().alias("cogs"), F.rand(seed).alias("_draw"))
    rate = min(1.0, 4 * sample_rows / max(1, listings.count()))
    try:
        while True:
            found = drawn.where(F.col("_draw") < rate).join(keys, "token_id", "left_semi").agg(
                F.count(F.lit(1)).alias("n"), F.count_if(F.col("cogs") > 0).alias("positive")).first()
            if found["n"] >= sample_rows or rate == 1:
                break
            rate = min(1.0, rate * max(2, 1.5 * sample_rows / max(1, found["n"])))
    finally:
        keys.unpersist()
    share = found["positive"] / found["n"] if found["n"] else None
    return listings.sparkSession.createDataFrame([(share, found["n"])],
                                                 "cogs_adoption double, sample_rows bigint")


def cogs_fill_candidates(listings: DataFrame, tokens: DataFrame) -> DataFrame:
    """Products for which a client entered costs on some listing rows and lacks them on active ones.

    One row per (client_id, asin): unpriced_rows (active rows without a positive cost of goods) and both costs of its
    latest priced row, active or not; ties go to the higher product cost, then the higher shipping cost. Listings are
    folded per token and product first, so a client with very many listings is spread over tasks, and the latest row
    comes out of the same aggregation as the counts.
    """
    unpriced = F.count_if(~(cogs() > 0) & F.coalesce("is_active", F.lit(False)))
    latest = F.max(F.when(cogs() > 0, F.struct("updated_at", "product_cost", "shipping_cost")))
    per_token = listings.where(F.col("token_id").isNotNull()).groupBy("token_id", "asin").agg(
        unpriced.alias("unpriced_rows"), latest.alias("latest"))
    found = per_token.join(client_tokens(tokens), "token_id").groupBy("client_id", "asin").agg(
        F.sum("unpriced_rows").alias("unpriced_rows"), F.max("latest").alias("latest"))
    return found.where((F.col("unpriced_rows") > 0) & F.col("latest").isNotNull()).select(
        "client_id", "asin", "unpriced_rows", "latest.product_cost", "latest.shipping_cost")
