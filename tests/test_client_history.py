"""Replays, client properties, audits and summaries against the plain definitions."""

import datetime as dt
import itertools
import os

import pytest
from pyspark.sql import functions as F

from sellerkpi import schemas
from sellerkpi.functions.columns import is_paid_plan
from sellerkpi.operators import cogs, summaries
from sellerkpi.operators.replay import user_property_history
from sellerkpi.operators.snapshot import user_property_snapshot
from sellerkpi.plans import reports
from sellerkpi.plans.jobs import run_client_property_job, run_user_property_backfill, run_user_property_job
from sellerkpi.session import new_work_dir
from sellerkpi.sources.orphans import REASON, REFERENCES
from sellerkpi.sources.tables import SourceSet

from fixtures import golden_sources

#: When a source's rows become known; the other sources always are.
TIMES = {"monthly_sales": "loaded_at", "plan_subscriptions": "started_at", "accounts": "created_at",
         "auth_tokens": "created_at", "tracked_products": "created_at", "tracked_keywords": "added_at"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def src(spark, data_dir, request):
    return SourceSet.parquet(spark, os.path.join(data_dir, request.param))


def test_history_equals_a_snapshot_of_each_day(spark, src):
    days = [dt.date(2023, 3, 1), dt.date(2023, 11, 17), dt.date(2024, 9, 1), dt.date(2025, 2, 1)]
    got = {r["date"]: tuple(r) for r in user_property_history(src, days).collect()}
    want = {}
    for day in days:
        known = {n: src.table(n).where(F.col(TIMES[n]) < F.lit(f"{day} 00:00:00Z").cast("timestamp")) if n in TIMES
                 else src.table(n) for n in schemas.SOURCES}
        row = user_property_snapshot(SourceSet.from_frames(spark, known), day).first()
        if None not in row[:3]:
            want[row["date"]] = tuple(row)
    assert got.keys() == want.keys() and len(want) >= 3
    for date, row in want.items():
        assert got[date][4:] == row[4:]
        assert got[date][:4] == pytest.approx(row[:4])


def test_backfill_writes_only_missing_days(spark, data_dir):
    source_dir, work = os.path.join(data_dir, "sf0.001"), new_work_dir(spark, "backfill")
    db = "backfill_" + work.rsplit("-", 1)[-1]
    # Published from all of today's rows, so a replay of that day would differ.
    old = run_user_property_job(spark, source_dir, "2024-03-01", work, db).first()
    rows = run_user_property_backfill(spark, source_dir, ["2024-02-01", "2024-03-01", "2024-04-01"], work, db).collect()
    assert sorted(r["date"] for r in rows) == [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]
    assert old in rows and spark.table(f"{db}.user_property").count() == 3
    again = run_user_property_backfill(spark, source_dir, ["2024-02-01"], work, db).collect()
    assert again == [r for r in rows if r["date"] == dt.date(2024, 1, 31)]


def test_client_properties_worked_by_hand(spark):
    rows = {r["client_id"]: tuple(r)[1:9] for r in run_client_property_job(spark, golden_sources(spark), "2024-03-01").collect()}
    on, off = True, False
    assert rows == {
        1: (on, on, on, on, 3, 3, 1, 2), 2: (on, on, off, on, 1, 1, 1, 0), 3: (on, on, on, on, 1, 1, 1, 0),
        4: (off, on, on, off, 0, 1, 1, 2), 5: (off, on, on, off, 0, 0, 0, 0), 6: (on, off, on, off, 0, 0, 0, 0),
        7: (on, on, on, off, 0, 0, 0, 0), 8: (on, on, on, off, 0, 0, 0, 0)}


def test_client_properties_add_up_to_the_cogs_rate(spark, src):
    work = new_work_dir(spark, "client-days")
    first = run_client_property_job(spark, src, "2025-01-09", work, "cp_" + work[-8:])
    rows = run_client_property_job(spark, src, "2025-01-10", work, "cp_" + work[-8:])
    assert rows.count() == first.count() == rows.select("client_id").distinct().count()
    t = src.table
    want = cogs.cogs_adoption(t("listings"), t("auth_tokens"), t("monthly_sales"), t("plan_subscriptions")).first()[0]
    assert rows.where("paid and recent_seller").agg(F.sum("cogs_listings") / F.sum("active_listings")).first()[0] == \
        pytest.approx(want)
    assert spark.table(f"cp_{work[-8:]}.client_property").select("date").distinct().count() == 2


def test_quarantine_holds_exactly_the_lost_rows(spark, data_dir):
    source_dir, work = os.path.join(data_dir, "odd"), new_work_dir(spark, "quarantine")
    src = SourceSet.parquet(spark, source_dir)
    report = {r["table_name"]: r for r in reports.orphan_quarantine_job(spark, source_dir, work).collect()}
    assert report.keys() == REFERENCES.keys()
    for name, (key, parent) in REFERENCES.items():
        rows, known = src.table(name), {r[0] for r in src.table(parent).select(key).distinct().collect()}
        keys = [r[0] for r in rows.select(key).collect()]
        orphans = [k for k in keys if k is not None and k not in known]
        r = report[name]
        assert (r["row_count"], r["null_key_rows"], r["orphan_rows"], r["orphan_keys"]) == (
            len(keys), keys.count(None), len(orphans), len(set(orphans)))
        assert r["matched_rows"] + r["null_key_rows"] + r["orphan_rows"] == r["row_count"]
        lost = spark.read.parquet(f"{work}/{name}").drop(REASON)
        assert lost.columns == rows.columns and lost.exceptAll(rows).count() == 0


def test_cohort_overlaps(spark, src):
    t = src.table
    sales = t("monthly_sales")
    last = sales.agg(F.max("purchase_month")).first()[0]
    ids = lambda df: {r[0] for r in df.select("client_id").collect()} - {None}
    members = {"paid": ids(t("plan_subscriptions").where(is_paid_plan())),
               "selling": ids(sales.where((F.col("purchase_month") == F.lit(last)) & (F.col("gross_sales") > 0))),
               "started": ids(t("accounts").where("profits_started")), "connected": ids(t("auth_tokens").where("status"))}
    want = {"+".join(c): len(set.intersection(*(members[m] for m in c)))
            for n in range(1, 5) for c in itertools.combinations(members, n)}
    assert dict(map(tuple, summaries.cohort_overlaps(summaries.cohort_summaries(src)).collect())) == want
    small = dict(map(tuple, summaries.cohort_overlaps(summaries.cohort_summaries(src, 6)).collect()))
    assert small["paid"] == pytest.approx(want["paid"], rel=0.5)  # a sketch of 64 clients is an estimate
    none = SourceSet.from_frames(spark, {n: t(n).where("false") for n in schemas.SOURCES})
    assert {r["clients"] for r in summaries.cohort_overlaps(summaries.cohort_summaries(none)).collect()} == {0.0}


def test_keyword_quantiles(spark, src):
    days = [dt.date(2023, 6, 30), dt.date(2024, 1, 31), dt.date(2024, 3, 31)]
    products, keywords = (src.table(n).collect() for n in ("tracked_products", "tracked_keywords"))
    values = {}
    for day in days:
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        owner = {p["product_id"]: p["client_id"] for p in products if p["created_at"] < end}
        phrases = {c: set() for c in owner.values()}
        for k in keywords:
            if k["added_at"] < end and k["product_id"] in owner and k["phrase_id"] is not None:
                phrases[owner[k["product_id"]]].add(k["phrase_id"])
        values.setdefault(dt.date(day.year, day.month // 4 * 3 + 1, 1), []).extend(map(len, phrases.values()))
    stored = summaries.keyword_summaries(src.table("tracked_products"), src.table("tracked_keywords"), days)
    rows = summaries.keyword_quantiles(stored).collect()
    assert len(rows) == 5 * len(values)
    for r in rows:
        some, p = values[r["quarter_start"]], r["percent"]
        assert r["client_days"] == len(some) and r["keywords"] in some
        assert sum(v < r["keywords"] for v in some) <= (p + 1) / 100 * len(some)
        assert sum(v <= r["keywords"] for v in some) >= (p - 1) / 100 * len(some)
