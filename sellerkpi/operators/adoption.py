"""Adoption rates of paid recent sellers, weighted as the published KPIs define them.

The published rates were defined as shares of rows of a chain of many-to-many
merges. Per seller with ``k`` paid subscription rows, ``c`` started account rows,
``s`` notification-settings rows of which ``on`` have a summary e-mail on:

* profit_started_rate         = sum(k*k*c)    / sum(k * max(k*c, 1))
* summary_email_subscriptions = sum(k*k*c*on) / sum(k*k*c * max(s, 1))

Instead of materialising those merges (whose size grows with the square of a
client's subscriptions), every input is reduced to one row per client in a
single union + group-by -- one shuffle keyed by client_id, with map-side partial
aggregation collapsing hot clients -- and the sums are taken over that profile.
The NULL client is one group, which gives the NULL-matches-NULL semantics of the
seller/subscription merge; started accounts require a non-null client id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerkpi.functions.columns import is_paid_plan, notification_on
from sellerkpi.operators.cohorts import positive_latest_sales

PROFILE_COUNTS = ["seller", "paid_subscriptions", "started_rows", "settings_rows", "settings_on"]


def _contribution(df: DataFrame, **values: Column) -> DataFrame:
    cols = [F.col("client_id").cast("bigint").alias("client_id")]
    for name in PROFILE_COUNTS:
        cols.append(values.get(name, F.lit(0)).cast("bigint").alias(name))
    return df.select(*cols)


def client_counts(subscriptions: DataFrame, accounts: DataFrame,
                  notification_settings: DataFrame | None = None,
                  sellers: DataFrame | None = None) -> DataFrame:
    """One row per client_id (NULL one group) with k, c, s, on and a seller flag.

    ``sellers`` holds rows with a ``client_id`` column, one or more per seller; when
    given, ``seller`` is 1 for those clients.
    """
    parts = [
        _contribution(subscriptions.where(is_paid_plan("plan_id")), paid_subscriptions=F.lit(1)),
        _contribution(accounts.where((F.col("profits_started") == F.lit(True))
                                     & F.col("client_id").isNotNull()), started_rows=F.lit(1)),
    ]
    if notification_settings is not None:
        parts.append(_contribution(notification_settings, settings_rows=F.lit(1),
                                   settings_on=F.when(notification_on(), 1).otherwise(0)))
    if sellers is not None:
        parts.insert(0, _contribution(sellers, seller=F.lit(1)))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("client_id").agg(
        F.max("seller").alias("seller"),
        *[F.sum(c).alias(c) for c in PROFILE_COUNTS[1:]],
    )


def seller_adoption_profile(sales: DataFrame, subscriptions: DataFrame, accounts: DataFrame,
                            notification_settings: DataFrame | None = None) -> DataFrame:
    """One row per paid recent seller with k, c, s and on."""
    sellers = positive_latest_sales(sales).select("client_id")
    counts = client_counts(subscriptions, accounts, notification_settings, sellers)
    return counts.where((F.col("seller") == 1) & (F.col("paid_subscriptions") > 0)) \
        .select("client_id", *PROFILE_COUNTS[1:])


def fanout_rate_columns() -> list[Column]:
    """Aggregate columns computing both fan-out-weighted rates over profile rows."""
    k, c = F.col("paid_subscriptions"), F.col("started_rows")
    s, on = F.col("settings_rows"), F.col("settings_on")
    matched = k * k * c
    return [
        F.try_divide(F.sum(matched).cast("double"),
                     F.sum(k * F.greatest(k * c, F.lit(1))).cast("double"))
        .alias("profit_started_rate"),
        F.try_divide(F.sum(matched * on).cast("double"),
                     F.sum(matched * F.greatest(s, F.lit(1))).cast("double"))
        .alias("summary_email_subscriptions"),
    ]


def adoption_rates(sales: DataFrame, subscriptions: DataFrame, accounts: DataFrame,
                   notification_settings: DataFrame | None = None) -> DataFrame:
    """One row: profit_started_rate and summary_email_subscriptions."""
    profile = seller_adoption_profile(sales, subscriptions, accounts, notification_settings)
    return profile.agg(*fanout_rate_columns())


def profit_started_rate(sales, subscriptions, accounts) -> DataFrame:
    """Share of paid recent sellers that started profits, weighted by the merge fan-out."""
    return adoption_rates(sales, subscriptions, accounts).select("profit_started_rate")


def summary_email_subscriptions(sales, subscriptions, accounts,
                                notification_settings) -> DataFrame:
    """Share of started paid recent sellers with summary e-mails on (fan-out weighted)."""
    return adoption_rates(sales, subscriptions, accounts, notification_settings) \
        .select("summary_email_subscriptions")


def notification_flags(notification_settings: DataFrame) -> DataFrame:
    """Each settings row's client and whether any summary e-mail is on."""
    return notification_settings.select("client_id", notification_on().alias("notification_on"))


def started_seller_notifications(sales: DataFrame, subscriptions: DataFrame, accounts: DataFrame,
                                 notification_settings: DataFrame) -> DataFrame:
    """The literal rows of the started-seller merge joined to notification flags.

    Per seller: k*k*c rows, each repeated per settings row of the client (with
    its flag) or once with a NULL flag when the client has none. Generated from
    per-client counts, so no join multiplies rows beyond the result.
    """
    from sellerkpi.operators.cohorts import repeat_rows

    profile = seller_adoption_profile(sales, subscriptions, accounts, notification_settings) \
        .where(F.col("client_id").isNotNull() & (F.col("started_rows") > 0))
    k, c = F.col("paid_subscriptions"), F.col("started_rows")
    matched = (k * k * c).alias("matched")
    base = profile.select("client_id", matched, "settings_rows", "settings_on")
    groups = base.select(
        "client_id",
        F.explode(F.array(
            F.struct(F.lit(True).alias("notification_on"),
                     (F.col("matched") * F.col("settings_on")).alias("n")),
            F.struct(F.lit(False).alias("notification_on"),
                     (F.col("matched") * (F.col("settings_rows") - F.col("settings_on")))
                     .alias("n")),
            F.struct(F.lit(None).cast("boolean").alias("notification_on"),
                     F.when(F.col("settings_rows") == 0, F.col("matched")).otherwise(0)
                     .alias("n")),
        )).alias("g"))
    flat = groups.select("client_id", "g.notification_on", "g.n")
    return repeat_rows(flat, "n").select("client_id", "notification_on")
