"""Customer cohorts: paid subscriptions, recent sellers and their combinations.

* Paid: the plan name does not contain ``Free`` (case-sensitive); NULL is unpaid.
  Subscriptions are not de-duplicated and their state is not tested.
* Recent sellers: distinct (client_id, purchase_month) with positive gross sales
  in the latest purchase month of the whole sales table. The latest month is a
  scalar subquery over all rows, taken before the sales filter.
* Sellers meet subscriptions with NULL client ids matching each other (the
  semantics of the original cross-source merge); account joins use plain
  equality on a non-null client id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerkpi.functions.columns import is_paid_plan


def paid_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Subscription rows on paid plans: (client_id, plan_id), repeats kept."""
    return subscriptions.where(is_paid_plan("plan_id")).select("client_id", "plan_id")


def plan_mix(subscriptions: DataFrame) -> DataFrame:
    """Per stored plan_id (NULL one group): subscription rows, distinct clients, rows in
    state 'active', and whether the plan counts as paid -- an audit of the paid test."""
    return subscriptions.groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("subscription_rows"),
        F.count_distinct("client_id").alias("clients"),
        F.sum(F.when(F.col("state") == F.lit("active"), 1).otherwise(0)).cast("bigint")
        .alias("active_rows"),
    ).select("plan_id", is_paid_plan("plan_id").alias("paid"), "subscription_rows", "clients",
             "active_rows")


def latest_month(sales: DataFrame) -> Column:
    """The table-wide maximum purchase month, as a lazy scalar subquery."""
    return sales.select(F.max("purchase_month")).scalar()


def latest_sales_month(sales: DataFrame) -> DataFrame:
    """One row: ``latest_month``, NULL when no month is present."""
    return sales.agg(F.max("purchase_month").alias("latest_month"))


def latest_month_sales(sales: DataFrame) -> DataFrame:
    """Every sales row of the latest month, before any other filter."""
    return sales.where(F.col("purchase_month") == latest_month(sales))


def positive_latest_sales(sales: DataFrame) -> DataFrame:
    """Rows of the latest month with positive gross sales (tested per row)."""
    return latest_month_sales(sales).where(F.col("gross_sales") > 0)


def recent_sellers(sales: DataFrame) -> DataFrame:
    """Distinct (client_id, purchase_month) with positive sales in the latest month."""
    return positive_latest_sales(sales).select("client_id", "purchase_month").distinct()


def _paid_plan_counts(subscriptions: DataFrame) -> DataFrame:
    """Paid subscription rows per (client_id, plan_id): ``plan_rows``."""
    return paid_subscriptions(subscriptions).groupBy("client_id", "plan_id") \
        .agg(F.count(F.lit(1)).alias("plan_rows"))


def _started_account_counts(accounts: DataFrame) -> DataFrame:
    """Started account rows per non-null client: ``started_rows``."""
    return accounts.where((F.col("profits_started") == F.lit(True))
                          & F.col("client_id").isNotNull()) \
        .groupBy("client_id").agg(F.count(F.lit(1)).alias("started_rows"))


def marketplace_sales_mix(sales: DataFrame) -> DataFrame:
    """Per marketplace in the table-wide latest month: recent sellers (distinct clients with
    a positive row there, NULL one), positive rows and their gross sales in cents precision."""
    return positive_latest_sales(sales).groupBy("marketplace").agg(
        F.count_distinct(F.coalesce(F.col("client_id").cast("string"), F.lit("null")))
        .alias("recent_sellers"),
        F.count(F.lit(1)).alias("positive_rows"),
        F.round(F.sum("gross_sales"), 2).alias("gross_sales"),
    )


def started_paid_clients(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Started accounts once per paid subscription of the same non-null client.

    Each (started account row, paid subscription row) pair of a client is one
    output row. Both sides are counted per key first -- accounts per client,
    subscriptions per (client, plan) -- and the rows are generated from the
    products of the counts, so no join pairs up a client's rows.
    """
    joined = _paid_plan_counts(subscriptions).join(_started_account_counts(accounts),
                                                   "client_id", "inner")
    rows = joined.select("client_id", "plan_id",
                         (F.col("plan_rows") * F.col("started_rows")).alias("_n"))
    return repeat_rows(rows, "_n").select("client_id", F.lit(True).alias("profits_started"),
                                          "plan_id")


def null_safe_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on client_id with NULL matching NULL; columns are qualified ``l.`` and ``r.``."""
    lhs, rhs = left.alias("l"), right.alias("r")
    return lhs.join(rhs, F.col("l.client_id").eqNullSafe(F.col("r.client_id")), how)


def seller_plan_join(sales: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Recent sellers left-joined to paid subscriptions, NULL client matching NULL.

    Subscriptions are counted per client and plan before the join, so the rows of one client never meet in a task.
    """
    joined = null_safe_join(recent_sellers(sales), _paid_plan_counts(subscriptions), "left").select(
        "l.client_id", "l.purchase_month", "r.plan_id", F.coalesce("r.plan_rows", F.lit(1)).alias("_n"))
    return repeat_rows(joined, "_n").select("client_id", "purchase_month", "plan_id")


def paid_sellers(sales: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Recent sellers once per paid subscription row, NULL client matching NULL."""
    joined = null_safe_join(recent_sellers(sales), paid_subscriptions(subscriptions), "inner")
    return joined.select("l.client_id", "l.purchase_month", "r.plan_id")


def started_paid_client_ids(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Distinct non-null clients with a started account and a paid subscription."""
    started = accounts.where(F.col("profits_started") == F.lit(True)).select("client_id")
    paid = paid_subscriptions(subscriptions).select("client_id")
    return started.join(paid, "client_id", "left_semi").distinct()


def not_started_sellers(sales: DataFrame, subscriptions: DataFrame,
                        accounts: DataFrame) -> DataFrame:
    """Paid seller rows whose client has no started paid account; the NULL client stays."""
    return paid_sellers(sales, subscriptions).join(
        started_paid_client_ids(accounts, subscriptions), "client_id", "left_anti")


def paid_seller_start_join(sales: DataFrame, subscriptions: DataFrame,
                           accounts: DataFrame) -> DataFrame:
    """The literal merge of paid sellers with started paid clients (NULL matching NULL).

    Left rows: each recent seller once per paid subscription row. Right rows:
    each started account row once per paid subscription row. A seller with k
    paid subscriptions and c started account rows gives k * max(k * c, 1) rows;
    their matched share is the profit-start rate. The rows are generated from
    per-(client, plan) counts joined per client, so the join output is one row
    per pair of distinct plans, not per pair of rows.
    """
    plans = _paid_plan_counts(subscriptions)
    sellers = recent_sellers(sales)
    left = null_safe_join(sellers, plans, "inner").select(
        "l.client_id", "l.purchase_month", "r.plan_id", F.col("r.plan_rows").alias("left_rows"))
    started = _started_account_counts(accounts)
    right = plans.join(started, "client_id", "inner").select(
        "client_id", F.col("plan_id").alias("started_plan_id"),
        (F.col("plan_rows") * F.col("started_rows")).alias("right_rows"))
    joined = null_safe_join(left, right, "left").select(
        "l.client_id", "l.purchase_month", "l.plan_id",
        F.when(F.col("r.right_rows").isNotNull(), F.lit(True)).alias("profits_started"),
        "r.started_plan_id",
        (F.col("l.left_rows") * F.coalesce(F.col("r.right_rows"), F.lit(1))).alias("_n"))
    return repeat_rows(joined, "_n").select("client_id", "purchase_month", "plan_id",
                                            "profits_started", "started_plan_id")


def paid_client_tokens(subscriptions: DataFrame, tokens: DataFrame,
                       accounts: DataFrame) -> DataFrame:
    """(client_id, token_id) per paid subscription row, token row and account row.

    Subscriptions join tokens on a non-null client id (any token status); each
    pair repeats once per account row of the client, or once without one.
    Instead of joining the accounts rows, the repeat count is attached per
    client and expanded, so no join multiplies rows beyond the result.
    """
    paid = paid_subscriptions(subscriptions).where(F.col("client_id").isNotNull()) \
        .groupBy("client_id").agg(F.count(F.lit(1)).alias("paid_rows"))
    account_rows = accounts.where(F.col("client_id").isNotNull()) \
        .groupBy("client_id").agg(F.count(F.lit(1)).alias("account_rows"))
    per_client = paid.join(account_rows, "client_id", "left").select(
        "client_id",
        (F.col("paid_rows") * F.greatest(F.coalesce("account_rows", F.lit(0)), F.lit(1)))
        .alias("repeat"))
    token_rows = tokens.where(F.col("client_id").isNotNull() & F.col("token_id").isNotNull()) \
        .select("client_id", "token_id")
    return repeat_rows(token_rows.join(per_client, "client_id", "inner"), "repeat") \
        .select("client_id", "token_id")


def paid_seller_tokens(subscriptions: DataFrame, tokens: DataFrame, accounts: DataFrame,
                       sales: DataFrame) -> DataFrame:
    """:func:`paid_client_tokens` rows of clients that are recent sellers."""
    sellers = positive_latest_sales(sales).select("client_id")
    return paid_client_tokens(subscriptions, tokens, accounts) \
        .join(sellers, "client_id", "left_semi")


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 4096) -> DataFrame:
    """Repeat each row ``count_col`` times (rows with a count below 1 vanish).

    Most counts are small, and their rows are repeated where they are. A larger count is cut into chunks of ``chunk``
    copies, which are dealt to many tasks.
    """
    n = F.col(count_col)
    small = df.where((n >= 1) & (n <= chunk)).withColumn("_copies", n)
    large = df.where(n > chunk).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / chunk))))
    spread = large.repartition(*[F.col(c) for c in large.columns]).withColumn(
        "_copies", F.least(F.lit(chunk).cast("bigint"), n - F.col("_chunk") * chunk)).drop("_chunk")
    return small.unionByName(spread).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "_copies"))).drop("_copies", "_copy")
