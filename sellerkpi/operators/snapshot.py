"""The one-row daily user-property snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sellerkpi.functions.stamp import DEFAULT_REPORT_TZ, DEFAULT_SESSION_TZ, snapshot_stamp_columns
from sellerkpi.operators.adoption import adoption_rates
from sellerkpi.operators.cogs import cogs_adoption
from sellerkpi.operators.keywords import avg_keyword
from sellerkpi.sources.tables import SourceSet


def user_property_snapshot(sources: SourceSet, as_of=None, session_tz: str = DEFAULT_SESSION_TZ,
                           report_tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    """profit_started_rate, cogs_adoption, summary_email_subscriptions, avg_keyword and the
    stamp, in one row.

    Each metric is a global aggregate with exactly one row; the cogs and keyword
    values enter the rates row as scalar subqueries, so the row is assembled
    without a join. The COGS rate finds its clients with a lighter aggregate
    (sales and subscriptions only) than the rates' seller profile.
    """
    t = sources.table
    rates = adoption_rates(t("monthly_sales"), t("plan_subscriptions"), t("accounts"),
                           t("notification_settings"))
    cogs = cogs_adoption(t("listings"), t("auth_tokens"), t("monthly_sales"),
                         t("plan_subscriptions")).scalar()
    keywords = avg_keyword(t("tracked_products"), t("tracked_keywords")).scalar()
    return rates.select(
        "profit_started_rate",
        cogs.alias("cogs_adoption"),
        "summary_email_subscriptions",
        keywords.alias("avg_keyword"),
        *snapshot_stamp_columns(as_of, session_tz, report_tz),
    )
