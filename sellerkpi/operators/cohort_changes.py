"""How monthly seller cohorts fill up and change: load completeness and the drivers of the profit-start rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerkpi.functions.columns import utc_date
from sellerkpi.operators.adoption import client_counts
from sellerkpi.operators.cohorts import null_safe_join

MOVEMENTS = ("stayed", "joined", "left")


def _positive(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("purchase_month").isNotNull() & (F.col("gross_sales") > 0))


def seller_cohort_completeness(sales: DataFrame) -> DataFrame:
    """Per month and load day on which sellers became known: new and known sellers, and the share known.

    A seller becomes known with its earliest loaded row of positive sales. The NULL client is one seller. After one
    aggregation per month and seller, at most one row per month and load day is left to add up.
    """
    first = _positive(sales).groupBy("purchase_month", "client_id").agg(utc_date(F.min("loaded_at")).alias("loaded_on"))
    days = first.groupBy("purchase_month", "loaded_on").agg(F.count(F.lit(1)).alias("new_sellers"))
    month = Window.partitionBy("purchase_month")
    known = F.sum("new_sellers").over(month.orderBy("loaded_on"))
    return days.select("purchase_month", "loaded_on", "new_sellers", known.alias("known_sellers"),
                       (known / F.sum("new_sellers").over(month)).alias("completeness"))


def profit_start_drivers(sales: DataFrame, subscriptions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per month but the first, and per movement: sellers and both sums behind the profit-start rate.

    Paid sellers of a month and of the one before it in the table have stayed, those of one month only have joined or
    left. matched_rows / all_rows over 'stayed' and 'joined' is the month's rate, over 'stayed' and 'left' that
    of the month before. Each seller's months are gathered as a set first, so months are compared within a row, not by a join.
    """
    # At most one pair per month of the table.
    steps = F.greatest(F.size("months") - 1, F.lit(0))
    pairs = sales.agg(F.sort_array(F.collect_set("purchase_month")).alias("months")).select(F.arrays_zip(
        F.slice("months", 1, steps).alias("before"), F.slice("months", 2, steps).alias("now")).alias("pairs"))
    sellers = _positive(sales).groupBy("client_id").agg(F.collect_set("purchase_month").alias("months"))
    paid = client_counts(subscriptions, accounts).where(F.col("paid_subscriptions") > 0)
    k, c = F.col("r.paid_subscriptions"), F.col("r.started_rows")
    weighed = null_safe_join(sellers, paid, "inner").select(
        F.col("l.months").alias("months"), (k * k * c).alias("matched"), (k * F.greatest(k * c, F.lit(1))).alias("all"),
        F.explode(pairs.scalar()).alias("pair"))
    before, now = (F.array_contains("months", F.col(f"pair.{name}")) for name in ("before", "now"))
    movement = F.when(before & now, "stayed").when(now, "joined").when(before, "left")
    sums = weighed.select(F.col("pair.now").alias("purchase_month"), movement.alias("movement"), "matched", "all") \
        .where(F.col("movement").isNotNull()).groupBy("purchase_month", "movement").agg(
            F.count(F.lit(1)).alias("sellers"), F.sum("matched").alias("matched_rows"), F.sum("all").alias("all_rows"))
    grid = pairs.select(F.explode("pairs.now").alias("purchase_month")).select(
        "purchase_month", F.explode(F.array(*map(F.lit, MOVEMENTS))).alias("movement"))
    return grid.join(sums, ["purchase_month", "movement"], "left").select(
        "purchase_month", "movement", *(F.coalesce(n, F.lit(0)).cast("bigint").alias(n)
                                        for n in ("sellers", "matched_rows", "all_rows")))
