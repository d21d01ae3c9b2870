"""Column expressions shared by the KPI operators."""

from sellerkpi.functions.columns import (
    FREE_PLAN_MARKER,
    REPORT_REGIONS,
    cogs,
    is_paid_plan,
    notification_on,
    utc_date,
)
from sellerkpi.functions.stamp import snapshot_stamp_columns

__all__ = [
    "FREE_PLAN_MARKER",
    "REPORT_REGIONS",
    "cogs",
    "is_paid_plan",
    "notification_on",
    "snapshot_stamp_columns",
    "utc_date",
]
