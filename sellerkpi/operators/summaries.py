"""Small stored summaries that answer questions without reading the sources again.

A cohort's clients are kept as a theta sketch, from which the size of any intersection can be estimated. A day's keyword
counts are kept as a KLL sketch; the sketches of any days merge into one that gives their quantiles.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerkpi.functions.columns import is_paid_plan
from sellerkpi.operators.cohorts import positive_latest_sales
from sellerkpi.operators.replay import known_from, new_phrases
from sellerkpi.sources.tables import SourceSet

COHORTS = ("paid", "selling", "started", "connected")
#: Base-2 logarithm of the clients that a cohort's summary holds. Up to so many its answers are exact. Beyond, an
#: intersection's standard error is about sqrt(clients in any / clients in all of the cohorts) / 2**8.
COHORT_SIZE = 16
#: Accuracy of a day's keyword summary: ranks are off by less than half a percentage point.
KEYWORD_SIZE = 800
PERCENTS = (25, 50, 75, 90, 99)


def cohort_summaries(sources: SourceSet, size: int = COHORT_SIZE) -> DataFrame:
    """One row per cohort of distinct non-null clients: cohort and its summary.

    paid: on a paid plan. selling: positive sales in the latest month. started: profit dashboard set up. connected: holds
    an active token.
    """
    t = sources.table
    members = {
        "paid": t("plan_subscriptions").where(is_paid_plan("plan_id")),
        "selling": positive_latest_sales(t("monthly_sales")),
        "started": t("accounts").where("profits_started"),
        "connected": t("auth_tokens").where("status"),
    }
    return reduce(DataFrame.union, [df.agg(F.lit(name).alias("cohort"), F.theta_sketch_agg("client_id", size).alias("summary"))
                                    for name, df in members.items()])


def cohort_overlaps(summaries: DataFrame) -> DataFrame:
    """Estimated clients that are in all cohorts of each combination: cohorts (joined by ``+``) and clients."""
    row = summaries.agg(*(F.max(F.when(F.col("cohort") == c, F.col("summary"))).alias(c) for c in COHORTS))
    sizes = [F.struct(F.lit("+".join(some)).alias("cohorts"), F.theta_sketch_estimate(
        reduce(F.theta_intersection, map(F.col, some))).cast("double").alias("clients"))
        for n in range(1, len(COHORTS) + 1) for some in combinations(COHORTS, n)]
    return row.select(F.inline(F.array(*sizes)))


def keyword_summaries(products: DataFrame, keywords: DataFrame, days: Sequence[dt.date],
                      size: int = KEYWORD_SIZE) -> DataFrame:
    """One row per day with tracking clients: date, their number and a summary of their distinct keywords at its end."""
    dates = sorted(set(days))
    ends = [d + dt.timedelta(days=1) for d in dates]
    began = new_phrases(known_from(products, "created_at", ends), known_from(keywords, "added_at", ends))
    order = Window.partitionBy("client_id").orderBy("day")
    until = F.coalesce(F.lead("day").over(order), F.lit(len(dates))) - 1
    values = began.select(F.sum("phrases").over(order).alias("keywords"), "day", until.alias("until")).select(
        "keywords", F.explode(F.sequence("day", "until")).alias("day"))
    date = F.element_at(F.array(*map(F.lit, dates)), F.col("day") + 1)
    return values.groupBy(date.alias("date")).agg(
        F.count(F.lit(1)).alias("clients"), F.kll_sketch_agg_bigint("keywords", size).alias("summary"))


def keyword_quantiles(summaries: DataFrame) -> DataFrame:
    """Per quarter and percentage: client_days, and the keywords that so many of them don't exceed."""
    merged = summaries.groupBy(F.trunc("date", "quarter").alias("quarter_start")).agg(
        F.sum("clients").alias("client_days"), F.kll_merge_agg_bigint("summary").alias("summary"))
    return merged.select("quarter_start", "client_days", F.inline(F.array(*(F.struct(
        F.lit(p).cast("bigint").alias("percent"),
        F.kll_sketch_get_quantile_bigint("summary", F.lit(p / 100)).alias("keywords")) for p in PERCENTS)))).select(
        "quarter_start", "percent", "client_days", "keywords")
