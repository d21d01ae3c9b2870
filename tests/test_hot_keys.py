"""One client holding a third of the large tables: results equal plain counts.

The hot client holds a third of tokens, sales rows, tracked products and (through
one token) listings. Its subscription, account and settings rows stay few, since
the literal merge rows grow with their product.
"""

import datetime as dt
from collections import Counter

import pytest

from sellerkpi.plans import reports
from sellerkpi.schemas import SOURCES
from sellerkpi.session import new_work_dir

@pytest.fixture(scope="module")
def hot_dir(spark):
    """Made-up extracts: client 1 owns a third of the large tables, with repeats and NULLs."""
    from pyspark.sql import functions as F
    work = new_work_dir(spark, "hot-keys")
    n = 3000
    ids = spark.range(n)
    hot = F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 97 + 2)
    client = F.when(F.col("id") % 53 == 0, F.lit(None)).otherwise(hot).cast("bigint")
    ts = F.lit(dt.datetime(2024, 6, 1))
    month = F.when(F.col("id") % 4 == 0, F.lit("2024-11-01")).otherwise(F.lit("2024-12-01"))
    frames = {
        "auth_tokens": ids.select(
            F.col("id").alias("token_id"), client.alias("client_id"),
            F.when(F.col("id") % 7 == 0, None).otherwise(F.lit("t")).alias("auth_token"),
            F.element_at(F.array(*[F.lit(r) for r in ["EU", "NA", "FE", " EU", "eu"]]),
                         (F.col("id") % 5 + 1).cast("int")).alias("region"),
            F.when(F.col("id") % 11 == 0, None).otherwise(F.col("id") % 2 == 0).alias("status"),
            F.lit("S").alias("seller_ref"), ts.alias("created_at"), ts.alias("updated_at")),
        "plan_subscriptions": ids.where(F.col("id") < 60).select(
            client.alias("client_id"),
            F.element_at(F.array(*[F.lit(p) for p in ["Gold", "Free", "freemium_trial",
                                                      "Starter_Free"]]),
                         (F.col("id") % 4 + 1).cast("int")).alias("plan_id"),
            F.col("id").cast("string").alias("subscription_ref"), F.lit("active").alias("state"),
            ts.alias("started_at")),
        "accounts": ids.where(F.col("id") < 300).select(
            (F.col("id") % 97 + 1).cast("bigint").alias("client_id"),
            F.when(F.col("id") % 5 == 0, None).otherwise(F.col("id") % 3 != 1)
            .alias("profits_started"), ts.alias("created_at"), F.lit("NA").alias("home_region")),
        "monthly_sales": ids.select(
            client.alias("client_id"), F.to_date(month).alias("purchase_month"),
            (F.col("id") % 9 - 2).cast("double").alias("gross_sales"),
            F.lit("US").alias("marketplace"), ts.alias("loaded_at")),
        "notification_settings": ids.where(F.col("id") < 200).select(
            (F.col("id") % 89 + 1).cast("bigint").alias("client_id"), (F.col("id") % 2).cast("int").alias("daily"),
            F.when(F.col("id") % 6 == 0, None).otherwise(F.lit(0)).cast("int").alias("weekly"),
            F.lit(0).cast("int").alias("monthly"), ts.alias("updated_at")),
        "listings": spark.range(4 * n).select(
            F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % n).cast("bigint")
            .alias("token_id"),
            F.lit("B000000000").alias("asin"),
            F.when(F.col("id") % 10 == 0, None).otherwise((F.col("id") % 4).cast("double"))
            .alias("product_cost"),
            F.when(F.col("id") % 8 == 0, None).otherwise(F.lit(1.0)).alias("shipping_cost"),
            F.when(F.col("id") % 19 == 0, None).otherwise(F.col("id") % 5 != 0)
            .alias("is_active"), F.lit("sku").alias("sku"), F.lit("t").alias("title"),
            ts.alias("updated_at")),
        "tracked_products": ids.select(
            F.col("id").alias("product_id"), client.alias("client_id"),
            F.lit("B000000000").alias("asin"), F.lit("US").alias("marketplace"),
            ts.alias("created_at")),
        "tracked_keywords": spark.range(3 * n).select(
            (F.col("id") % (n + 50)).alias("product_id"),
            F.when(F.col("id") % 13 == 0, None).otherwise(F.col("id") % 400).alias("phrase_id"),
            ts.alias("added_at")),
    }
    for name, df in frames.items():
        df.select([F.col(f.name).cast(f.dataType) for f in SOURCES[name].fields]) \
            .union(df.limit(20).select([F.col(f.name).cast(f.dataType)
                                        for f in SOURCES[name].fields])) \
            .write.parquet(f"{work}/{name}.parquet")
    return work


def test_hot_client_in_the_seller_profile_and_its_rate(spark, hot_dir):
    rows = {n: spark.read.parquet(f"{hot_dir}/{n}.parquet").collect()
            for n in ("monthly_sales", "plan_subscriptions", "accounts", "notification_settings")}
    latest = max(r["purchase_month"] for r in rows["monthly_sales"])
    sellers = {r["client_id"] for r in rows["monthly_sales"]
               if r["purchase_month"] == latest and r["gross_sales"] > 0}
    paid = Counter(r["client_id"] for r in rows["plan_subscriptions"] if "Free" not in r["plan_id"])
    started = Counter(r["client_id"] for r in rows["accounts"] if r["profits_started"])
    settings = Counter(r["client_id"] for r in rows["notification_settings"])
    on = Counter(r["client_id"] for r in rows["notification_settings"] if r["weekly"] is None or r["daily"])
    want = {(c, paid[c], started[c], settings[c], on[c]) for c in sellers if paid[c]}
    assert {tuple(r) for r in reports.seller_adoption_profile(spark, hot_dir).collect()} == want
    matched, total = sum(k * k * c for _, k, c, _, _ in want), sum(k * max(k * c, 1) for _, k, c, _, _ in want)
    assert reports.profit_started_rate(spark, hot_dir).first()[0] == pytest.approx(matched / total)
    merged = reports.paid_seller_start_join(spark, hot_dir)
    assert (merged.where("profits_started").count(), merged.count()) == (matched, total)
