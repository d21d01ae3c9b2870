"""Approximate and sampled queries stay within their stated error of the exact queries."""

import os

import pytest
from pyspark.sql import functions as F

from sellerkpi.operators import cogs, keywords, sets, tokens
from sellerkpi.sources.tables import SourceSet


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def src(spark, data_dir, request):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return SourceSet.parquet(spark, path)


def within(estimate, exact, rel, small_abs, small_below):
    if exact is None:
        return estimate is None
    if exact == 0:
        return estimate == 0
    if exact < small_below:
        return abs(estimate - exact) <= small_abs
    return abs(estimate - exact) <= rel * exact


def test_approx_keywords_per_client(src):
    t = src.table
    exact = keywords.keywords_per_client(t("tracked_products"), t("tracked_keywords"))
    approx = keywords.approx_keywords_per_client(t("tracked_products"), t("tracked_keywords"))
    e, a = exact.alias("e"), approx.alias("a")
    joined = e.join(a, F.col("e.client_id").eqNullSafe(F.col("a.client_id")), "full_outer") \
        .select(F.col("e.keywords").alias("exact"), F.col("a.keywords").alias("est")).collect()
    assert len(joined) == exact.count() == approx.count()
    bad = [r for r in joined if not within(r["est"], r["exact"], 0.05, 2, 40)]
    assert not bad, bad[:5]


def test_approx_avg_keyword(src):
    t = src.table
    exact = keywords.avg_keyword(t("tracked_products"), t("tracked_keywords")).first()[0]
    est = keywords.approx_avg_keyword(t("tracked_products"), t("tracked_keywords")).first()[0]
    assert abs(est - exact) <= 0.03 * exact


def test_approx_token_holders(src):
    t = src.table("auth_tokens")
    exact = {r["status"]: r for r in tokens.token_holder_counts(t).collect()}
    approx = {r["status"]: r for r in tokens.approx_token_holders(t).collect()}
    assert set(approx) == {True, False}
    for status, row in exact.items():
        for col in ("holders", "eu_holders", "na_holders", "fe_holders"):
            assert within(approx[status][col], row[col], 0.05, 2, 40), (status, col)


def test_sampled_cogs_adoption(src):
    args = (src.table("listings"), src.table("auth_tokens"), src.table("monthly_sales"),
            src.table("plan_subscriptions"))
    exact = cogs.cogs_adoption(*args).first()[0]
    row = cogs.sampled_cogs_adoption(*args).first()
    qualifying = cogs.paid_seller_listings(*args).count()
    assert 0 < row["sample_rows"] <= qualifying
    assert abs(row["cogs_adoption"] - exact) <= 0.01


def _many_file_listings(spark, positive_rule):
    """Made-up listings in about 200 files; token 1 holds 70% of rows and fills files of
    its own, and each other token sits in files of its own too."""
    from sellerkpi import schemas
    from sellerkpi.session import new_work_dir
    from sellerkpi.sources.tables import read_declared

    token = F.when(F.col("id") % 10 < 7, F.lit(1)).otherwise(F.col("id") % 50 + 2)
    made = spark.range(400_000).select(
        token.cast("bigint").alias("token_id"), F.lit("A000000000").alias("asin"),
        F.when(positive_rule(token), 5.0).otherwise(0.0).alias("product_cost"),
        F.lit(0.0).alias("shipping_cost"), F.lit(True).alias("is_active"),
        F.lit(None).cast("string").alias("sku"), F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("timestamp").alias("updated_at"), F.xxhash64("id").alias("_spread"))
    path = new_work_dir(spark, "sample-files")
    made.repartitionByRange(200, "token_id", "_spread").drop("_spread").write.parquet(path)
    listings = read_declared(spark, path, schemas.LISTINGS)
    toks = spark.range(60).select(F.col("id").alias("token_id"),
                                  F.lit(7).cast("bigint").alias("client_id"))
    sales = spark.createDataFrame([(7, "2024-12-01", 10.0)],
                                  "client_id bigint, m string, g double") \
        .select("client_id", F.to_date("m").alias("purchase_month"),
                F.col("g").alias("gross_sales"))
    subs = spark.createDataFrame([(7, "Gold")], "client_id bigint, plan_id string")
    return (listings, toks, sales, subs), path


def test_sampling_a_table_of_many_files(spark):
    args, path = _many_file_listings(spark, lambda token: F.xxhash64(F.col("id")) % 3 == 0)
    work = f"{path}-others"
    for name, frame in zip(("tokens", "sales", "subscriptions"), args[1:]):
        frame.write.parquet(f"{work}/{name}")
    others = [spark.read.parquet(f"{work}/{n}") for n in ("tokens", "sales", "subscriptions")]
    assert len(args[0].inputFiles()) > 100
    exact = cogs.cogs_adoption(*args).first()[0]
    row = cogs.sampled_cogs_adoption(args[0], *others).first()
    assert 20_000 <= row["sample_rows"] < 400_000
    assert abs(row["cogs_adoption"] - exact) <= 0.01


def test_sampling_with_a_large_token_in_files_of_its_own(spark):
    # Shares of 0 or 1 per file.
    args, _ = _many_file_listings(spark, lambda token: token % 2 == 0)
    exact = cogs.cogs_adoption(*args).first()[0]
    assert abs(cogs.sampled_cogs_adoption(*args).first()["cogs_adoption"] - exact) <= 0.01


def test_listing_preview_rows_come_from_listings(src):
    listings = src.table("listings")
    preview = sets.preview(listings, 5)
    rows = preview.collect()
    assert len(rows) == min(5, listings.count())
    counts = {}
    for r in rows:
        counts[tuple(r)] = counts.get(tuple(r), 0) + 1
    for row, n in counts.items():
        cond = F.lit(True)
        for c, v in zip(listings.columns, row):
            cond = cond & F.col(c).eqNullSafe(F.lit(v))
        assert listings.where(cond).count() >= n
