"""Declared schemas of the source extracts and of the published snapshots."""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LONG, DOUBLE, STRING = T.LongType(), T.DoubleType(), T.StringType()
BOOL, DATE, TS, INT = T.BooleanType(), T.DateType(), T.TimestampType(), T.IntegerType()

AUTH_TOKENS = _schema(
    ("token_id", LONG), ("client_id", LONG), ("auth_token", STRING), ("region", STRING),
    ("status", BOOL), ("seller_ref", STRING), ("created_at", TS), ("updated_at", TS),
)
PLAN_SUBSCRIPTIONS = _schema(
    ("client_id", LONG), ("plan_id", STRING), ("subscription_ref", STRING), ("state", STRING),
    ("started_at", TS),
)
ACCOUNTS = _schema(
    ("client_id", LONG), ("profits_started", BOOL), ("created_at", TS), ("home_region", STRING),
)
MONTHLY_SALES = _schema(
    ("client_id", LONG), ("purchase_month", DATE), ("gross_sales", DOUBLE),
    ("marketplace", STRING), ("loaded_at", TS),
)
NOTIFICATION_SETTINGS = _schema(
    ("client_id", LONG), ("daily", INT), ("weekly", INT), ("monthly", INT), ("updated_at", TS),
)
LISTINGS = _schema(
    ("token_id", LONG), ("asin", STRING), ("product_cost", DOUBLE), ("shipping_cost", DOUBLE),
    ("is_active", BOOL), ("sku", STRING), ("title", STRING), ("updated_at", TS),
)
TRACKED_PRODUCTS = _schema(
    ("product_id", LONG), ("client_id", LONG), ("asin", STRING), ("marketplace", STRING),
    ("created_at", TS),
)
TRACKED_KEYWORDS = _schema(("product_id", LONG), ("phrase_id", LONG), ("added_at", TS))

# Source relations, their declared schemas, and the operational database that holds each.
SOURCES: dict[str, T.StructType] = {
    "auth_tokens": AUTH_TOKENS,
    "plan_subscriptions": PLAN_SUBSCRIPTIONS,
    "accounts": ACCOUNTS,
    "monthly_sales": MONTHLY_SALES,
    "notification_settings": NOTIFICATION_SETTINGS,
    "listings": LISTINGS,
    "tracked_products": TRACKED_PRODUCTS,
    "tracked_keywords": TRACKED_KEYWORDS,
}
SOURCE_DATABASE = {
    "auth_tokens": "main",
    "plan_subscriptions": "main",
    "accounts": "main",
    "notification_settings": "main",
    "tracked_products": "main",
    "tracked_keywords": "main",
    "monthly_sales": "sales",
    "listings": "listings",
}
# Numeric column used to split a large source read into ranges.
SPLIT_COLUMN = {
    "auth_tokens": "token_id",
    "plan_subscriptions": "client_id",
    "accounts": "client_id",
    "monthly_sales": "client_id",
    "notification_settings": "client_id",
    "listings": "token_id",
    "tracked_products": "product_id",
    "tracked_keywords": "product_id",
}

STAMP_FIELDS = [("year", LONG), ("month", LONG), ("date", DATE)]
PARTITION_COLUMNS = ["year", "month", "date"]


def token_snapshot_schema(status: str) -> T.StructType:
    """Published schema of the ``active``/``inactive`` token snapshot."""
    fields = [(f"total_{status}_mws_tokens", LONG), (f"users_with_{status}_tokens", LONG)]
    for region in ("eu", "fe", "na"):
        fields += [(f"{status}_{region}_tokens", LONG), (f"users_with_{status}_{region}_tokens", LONG)]
    return _schema(*fields, *STAMP_FIELDS)


ACTIVE_TOKEN_SNAPSHOT = token_snapshot_schema("active")
INACTIVE_TOKEN_SNAPSHOT = token_snapshot_schema("inactive")
USER_PROPERTY_SNAPSHOT = _schema(
    ("profit_started_rate", DOUBLE), ("cogs_adoption", DOUBLE),
    ("summary_email_subscriptions", DOUBLE), ("avg_keyword", DOUBLE), *STAMP_FIELDS,
)
CLIENT_PROPERTIES = _schema(
    ("client_id", LONG), ("paid", BOOL), ("recent_seller", BOOL), ("profits_started", BOOL), ("summary_email", BOOL),
    ("active_tokens", LONG), ("active_listings", LONG), ("cogs_listings", LONG), ("keywords", LONG), *STAMP_FIELDS,
)
