"""Business predicates and derived values as Spark column expressions.

All of them are built-in expressions, so they stay inside whole-stage code
generation and can be pushed towards the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substring that marks a free plan; the test is case-sensitive, so "freemium" is paid.
FREE_PLAN_MARKER = "Free"
# Region codes reported in the token snapshots, compared exactly (case and spaces count).
REPORT_REGIONS = ("EU", "NA", "FE")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_paid_plan(plan_id: str | Column = "plan_id", marker: str = FREE_PLAN_MARKER) -> Column:
    """True when the plan name does not contain ``marker``; a NULL plan is not paid."""
    plan = _col(plan_id)
    return plan.isNotNull() & ~plan.contains(marker)


def cogs(product_cost: str | Column = "product_cost",
         shipping_cost: str | Column = "shipping_cost") -> Column:
    """Cost of goods: product plus shipping cost, or 0 when either one is missing."""
    return F.coalesce(_col(product_cost) + _col(shipping_cost), F.lit(0.0))


def notification_on(daily: str | Column = "daily", weekly: str | Column = "weekly",
                    monthly: str | Column = "monthly") -> Column:
    """False only when the three e-mail flags add up to 0; a NULL flag leaves it on."""
    total = _col(daily) + _col(weekly) + _col(monthly)
    return F.when(total == 0, F.lit(False)).otherwise(F.lit(True))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))
