"""How likely each seller is to stop selling next month, learnt from the months before.

Sellers are put into cells by the months in which they sold during the last year and by the marketplaces that they
sold in during the last month. A seller's score is the share of its cell that stopped in earlier months. There
are at most ``HISTORY * MARKETPLACES`` cells, so learning is one aggregation over the sellers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Months of history that a cell looks at, the current one included.
HISTORY = 12
#: Sellers in this many marketplaces or more share a cell.
MARKETPLACES = 4
#: Months whose known outcomes the shares are learnt from.
LEARNT = 6
#: Weight, in sellers, of the wider group's share in a cell's own.
PRIOR = 10


def seller_months(sales: DataFrame) -> DataFrame:
    """One row per non-null client with positive sales: ``sold``, the marketplaces sold in per purchase month."""
    active = sales.where(F.col("client_id").isNotNull() & F.col("purchase_month").isNotNull() & (F.col("gross_sales") > 0))
    return active.groupBy("client_id", "purchase_month").agg(F.count_distinct("marketplace").alias("markets")) \
        .groupBy("client_id").agg(F.map_from_entries(F.collect_list(F.struct("purchase_month", "markets"))).alias("sold"))


def _sold_in(month: dt.date) -> Column:
    return F.map_contains_key("sold", F.lit(month))


def _cells(sellers: DataFrame, months: Sequence[dt.date], at: int) -> DataFrame:
    """Sellers active in ``months[at]`` with their cell, and whether they stopped in the month after (NULL if unknown)."""
    past = months[max(0, at + 1 - HISTORY):at + 1]
    stopped = ~_sold_in(months[at + 1]) if at + 1 < len(months) else F.lit(None).cast("boolean")
    return sellers.where(_sold_in(months[at])).select(
        "client_id", sum((_sold_in(m).cast("int") for m in past), F.lit(0)).alias("months"),
        F.least(F.element_at("sold", F.lit(months[at])), F.lit(MARKETPLACES)).alias("markets"), stopped.alias("dropped"))


def dropout_scores(sellers: DataFrame, months: Sequence[dt.date], last: dt.date) -> DataFrame:
    """Score the sellers active in ``last``: client_id, score (0 to 1) and dropped.

    ``sellers`` comes from :func:`seller_months` and ``months`` lists the table's purchase months in order. Scores use
    nothing after ``last``. dropped tells whether the seller was inactive in the month after ``last``, and is NULL if
    the table has no such month. Without any month to learn from, every score is 0.5.
    """
    at = months.index(last)
    now = _cells(sellers, months, at)
    seen = None
    for earlier in range(max(0, at - LEARNT), at):
        part = _cells(sellers, months, earlier)
        seen = part if seen is None else seen.unionByName(part)
    if seen is None:
        return now.select("client_id", F.lit(0.5).alias("score"), "dropped")
    # One row per cell, then per number of months, then one for all: each share leans on that of the wider group.
    sums = [F.count_if("dropped").alias("stopped"), F.count(F.lit(1)).alias("sellers")]
    totals = seen.groupBy("months", "markets").agg(*sums)
    again = [F.sum("stopped").alias("stopped"), F.sum("sellers").alias("sellers")]
    overall = totals.agg((F.sum("stopped") + 1) / (F.sum("sellers") + 2))

    def leaning(name: str, wider: Column) -> Column:
        return ((F.coalesce("stopped", F.lit(0)) + PRIOR * wider) / (F.coalesce("sellers", F.lit(0)) + PRIOR)).alias(name)

    by_months = F.broadcast(totals.groupBy("months").agg(*again))
    wide = now.join(by_months, "months", "left").select(
        "client_id", "months", "markets", "dropped", leaning("wide", overall.scalar()))
    return wide.join(F.broadcast(totals), ["months", "markets"], "left").select(
        "client_id", leaning("score", F.col("wide")), "dropped")
