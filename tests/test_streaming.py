"""Streaming KPIs equal their batch versions after all rows arrive, across restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sellerkpi.operators import cogs, cohorts, keywords, tokens
from sellerkpi.session import ensure_dir, new_work_dir
from sellerkpi.sources.tables import SourceSet
from sellerkpi.streaming import kpis
from sellerkpi.streaming.changelog import StreamLayout


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def _append(df, path, files=2):
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(files))
    for i in range(files):
        df.where(bucket == i).coalesce(1).write.mode("append").parquet(path)


@pytest.fixture(scope="module")
def src(spark, data_dir):
    return SourceSet.parquet(spark, os.path.join(data_dir, "odd"))


def test_token_counts_resume_without_double_counting(spark, src):
    work = new_work_dir(spark, "t-stream-tokens")
    layout, feed = StreamLayout(f"{work}/state"), f"{work}/in"
    rows = src.table("auth_tokens")
    first = F.col("token_id") % 3 == 0
    _append(rows.where(first), feed)
    kpis.start_token_counts(spark, feed, layout, 1).awaitTermination()
    part = _sorted(kpis.current_token_counts(spark, layout))
    assert part == _sorted(
        tokens.status_counts(rows.where(first)))
    # A restart with nothing new changes nothing.
    kpis.start_token_counts(spark, feed, layout, 1).awaitTermination()
    assert _sorted(kpis.current_token_counts(spark, layout)) == part
    _append(rows.where(~first), feed)
    kpis.start_token_counts(spark, feed, layout, 1).awaitTermination()
    assert _sorted(kpis.current_token_counts(spark, layout)) == _sorted(tokens.status_counts(rows))


def test_recent_sellers_follow_new_and_late_months(spark):
    work = new_work_dir(spark, "t-stream-sellers")
    layout, feed = StreamLayout(f"{work}/state"), f"{work}/in"
    schema = "client_id bigint, purchase_month date, gross_sales double, marketplace string, " \
             "loaded_at timestamp"
    t0 = dt.datetime(2024, 1, 1)
    # Made-up sales rows: a later month arrives, then a late load of an earlier month.
    batches = [
        [(1, dt.date(2024, 1, 1), 5.0, "US", t0), (2, dt.date(2024, 1, 1), 3.0, "US", t0)],
        [(3, dt.date(2024, 2, 1), 0.0, "US", t0), (4, dt.date(2024, 2, 1), -1.0, "US", t0),
         (4, dt.date(2024, 2, 1), 2.0, "DE", t0), (None, dt.date(2024, 2, 1), 1.0, "US", t0)],
        [(5, dt.date(2024, 1, 1), 9.0, "US", t0), (6, None, 9.0, "US", t0)],
    ]
    seen = []
    for batch in batches:
        seen += batch
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(feed)
        kpis.start_seller_months(spark, feed, layout).awaitTermination()
        got = _sorted(kpis.current_recent_sellers(spark, layout))
        want = _sorted(cohorts.recent_sellers(spark.createDataFrame(seen, schema)))
        assert got == want
    assert sorted(r[0] for r in want if r[0] is not None) == [4]


def test_cogs_and_keywords_streams_match_batch(spark, src):
    work = new_work_dir(spark, "t-stream-cogs")
    layout = StreamLayout(f"{work}/state")
    listings = src.table("listings")
    _append(listings, f"{work}/listings", files=3)
    kpis.start_token_listings(spark, f"{work}/listings", layout, 1).awaitTermination()
    args = (src.table("auth_tokens"), src.table("monthly_sales"), src.table("plan_subscriptions"))
    got = kpis.current_cogs_adoption(spark, layout, *args).first()[0]
    assert got == pytest.approx(cogs.cogs_adoption(listings, *args).first()[0])

    products, phrases = src.table("tracked_products"), src.table("tracked_keywords")
    _append(phrases, f"{work}/phrases")
    for q in kpis.start_keyword_tracker(spark, f"{work}/products", f"{work}/phrases", layout):
        q.awaitTermination()
    assert kpis.current_avg_keyword(spark, layout).first()[0] is None
    _append(products, f"{work}/products")
    for q in kpis.start_keyword_tracker(spark, f"{work}/products", f"{work}/phrases", layout):
        q.awaitTermination()
    want = keywords.avg_keyword(products, phrases).first()[0]
    assert kpis.current_avg_keyword(spark, layout).first()[0] == pytest.approx(want)


def test_compaction_keeps_the_current_table(spark, src):
    from sellerkpi.streaming.changelog import compact_changelog

    work = new_work_dir(spark, "t-stream-compact")
    layout, feed = StreamLayout(f"{work}/state"), f"{work}/in"
    rows = src.table("auth_tokens")
    first = F.col("token_id") % 2 == 0
    _append(rows.where(first), feed)
    kpis.start_token_counts(spark, feed, layout, 1).awaitTermination()
    upto = compact_changelog(spark, layout, "token_pairs", kpis.PAIR_STATE,
                             ["status", "client_id", "region"])
    assert upto is not None
    assert _sorted(kpis.current_token_counts(spark, layout)) == \
        _sorted(tokens.status_counts(rows.where(first)))
    _append(rows.where(~first), feed)
    kpis.start_token_counts(spark, feed, layout, 1).awaitTermination()
    assert _sorted(kpis.current_token_counts(spark, layout)) == _sorted(tokens.status_counts(rows))
    assert compact_changelog(spark, layout, "token_pairs", kpis.PAIR_STATE,
                             ["status", "client_id", "region"]) > upto
    assert _sorted(kpis.current_token_counts(spark, layout)) == _sorted(tokens.status_counts(rows))


def test_an_unfinished_base_is_ignored(spark, src):
    work = new_work_dir(spark, "t-stream-unfinished")
    layout, feed = StreamLayout(f"{work}/state"), f"{work}/in"
    rows = src.table("auth_tokens")
    _append(rows, feed)
    kpis.start_token_counts(spark, feed, layout, 1).awaitTermination()
    # What a reader meets while the first base is being written.
    ensure_dir(spark, f"{layout.base('token_pairs')}/upto=0/_temporary/0")
    assert _sorted(kpis.current_token_counts(spark, layout)) == _sorted(tokens.status_counts(rows))


def test_replayed_batch_is_not_counted_twice(spark, src):
    work = new_work_dir(spark, "t-stream-replay")
    layout, feed = StreamLayout(f"{work}/state"), f"{work}/in"
    rows = src.table("auth_tokens")
    _append(rows, feed)
    kpis.start_token_counts(spark, feed, layout, 1).awaitTermination()
    want = _sorted(tokens.status_counts(rows))
    assert _sorted(kpis.current_token_counts(spark, layout)) == want
    # Drop the commit record of the last batch, as after a crash before the commit:
    # the restarted query runs that batch again from its logged offsets.
    jvm = spark.sparkContext._jvm
    commits = jvm.org.apache.hadoop.fs.Path(f"{layout.checkpoint('token_pairs')}/commits")
    fs = commits.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    last = max(int(s.getPath().getName()) for s in fs.listStatus(commits)
               if s.getPath().getName().isdigit())
    fs.delete(jvm.org.apache.hadoop.fs.Path(f"{commits.toString()}/{last}"), False)
    kpis.start_token_counts(spark, feed, layout, 1).awaitTermination()
    assert _sorted(kpis.current_token_counts(spark, layout)) == want


def test_continuous_trigger_keeps_up(spark, src):
    work = new_work_dir(spark, "t-stream-continuous")
    layout, feed = StreamLayout(f"{work}/state"), f"{work}/in"
    listings = src.table("listings")
    first = F.col("asin") < F.lit("M")
    _append(listings.where(first), feed)
    query = kpis.start_token_listings(spark, feed, layout, available_now=False)
    try:
        query.processAllAvailable()
        _append(listings.where(~first), feed)
        query.processAllAvailable()
    finally:
        query.stop()
    args = (src.table("auth_tokens"), src.table("monthly_sales"), src.table("plan_subscriptions"))
    got = kpis.current_cogs_adoption(spark, layout, *args).first()[0]
    assert got == pytest.approx(cogs.cogs_adoption(listings, *args).first()[0])
