"""Seller movements, drop-out scores, keyword suggestions and erasure against plain definitions."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sellerkpi.operators import dropout
from sellerkpi.operators.suggestions import keyword_suggestions
from sellerkpi.plans import reports
from sellerkpi.session import new_work_dir
from sellerkpi.sources.erasure import KEYS, erase_clients
from sellerkpi.sources.tables import SourceSet


def _area(rows):
    """Share of (dropped, stayed) pairs in which the dropped seller has the higher score; ties count half."""
    gone, there = ([r["score"] for r in rows if r["dropped"] is d] for d in (True, False))
    return sum((g > t) + (g == t) / 2 for g in gone for t in there) / (len(gone) * len(there))


def test_drivers_add_up_to_the_monthly_rates(spark, data_dir):
    source_dir = os.path.join(data_dir, "sf0.01")
    rates = {r["purchase_month"]: r["profit_started_rate"]
             for r in reports.adoption_rates_by_month(spark, source_dir).collect()}
    months = sorted(rates)
    sums = defaultdict(lambda: [0, 0])
    for r in reports.profit_start_drivers(spark, source_dir).collect():
        for month, movements in ((r["purchase_month"], ("stayed", "joined")),
                                 (months[months.index(r["purchase_month"]) - 1], ("stayed", "left"))):
            if r["movement"] in movements:
                total = sums[month, movements]
                total[0] += r["matched_rows"]
                total[1] += r["all_rows"]
    assert len(sums) == 2 * (len(months) - 1)
    for (month, _), (matched, rows) in sums.items():
        assert matched / rows == pytest.approx(rates[month])


def test_dropout_scores_rank_sellers(spark, data_dir):
    source_dir, work = os.path.join(data_dir, "sf0.01"), new_work_dir(spark, "dropout")
    rows = reports.seller_dropout_job(spark, source_dir, work).collect()
    sales = spark.read.parquet(f"{source_dir}/monthly_sales.parquet").where("gross_sales > 0 and client_id is not null")
    active = {m: {r[0] for r in sales.where(F.col("purchase_month") == m).select("client_id").collect()}
              for m in (dt.date(2024, 11, 1), dt.date(2024, 12, 1))}
    before, latest = active.values()
    assert len(rows) == len(before) and {r["client_id"] for r in rows} == before
    assert all(0 <= r["score"] <= 1 and r["dropped"] == (r["client_id"] not in latest) for r in rows)
    assert _area(rows) >= 0.7
    written = spark.read.parquet(f"{work}/purchase_month=2024-12-01").collect()
    assert len(written) == len(latest) and {r["client_id"] for r in written} == latest


def test_dropout_scores_use_nothing_of_the_next_month(spark):
    months = [dt.date(2024, m, 1) for m in range(1, 6)]
    # Made-up sellers: one sells always, one every other month, one only in April.
    sold = {1: months, 2: months[1::2], 3: months[3:4], None: months}
    rows = [(c, m, 5.0, "US") for c, when in sold.items() for m in when]

    def scores(extra):
        sales = spark.createDataFrame(rows + extra, "client_id long, purchase_month date, gross_sales double, marketplace string")
        return {r["client_id"]: r for r in dropout.dropout_scores(dropout.seller_months(sales), months, months[3]).collect()}

    plain, more = scores([]), scores([(2, months[4], 9.0, "DE"), (3, months[4], 0.0, "DE"), (9, months[4], 1.0, "US")])
    assert plain.keys() == more.keys() == {1, 2, 3}
    assert {c: r["score"] for c, r in plain.items()} == {c: r["score"] for c, r in more.items()}
    assert [plain[c]["dropped"] for c in (1, 2, 3)] == [False, True, True] and more[2]["dropped"] is False
    # Of those with one month of sales, one of two stopped; the one with two went on.
    assert plain[2]["score"] < plain[3]["score"]


def test_dropout_without_sales(spark, data_dir, tmp_path):
    src = SourceSet.parquet(spark, os.path.join(data_dir, "sf0.001"))
    frames = {n: src.table(n).limit(0) if n == "monthly_sales" else src.table(n) for n in src.names()}
    assert reports.seller_dropout_job(spark, SourceSet.from_frames(spark, frames), str(tmp_path)).count() == 0


def test_suggestions_skip_own_phrases(spark):
    products = spark.createDataFrame([(1, "A"), (2, "A"), (3, "A"), (4, "B"), (5, "A")], "product_id long, asin string")
    tracked = [(1, 10), (1, 11), (2, 10), (2, 12), (2, 12), (3, 12), (3, 13), (3, None), (4, 13), (4, 10), (99, 11)]
    keywords = spark.createDataFrame(tracked, "product_id long, phrase_id long")
    got = defaultdict(list)
    for r in keyword_suggestions(products, keywords, top=3).orderBy("product_id", "rank").collect():
        assert r["rank"] == len(got[r["product_id"]]) + 1
        got[r["product_id"]].append(tuple(r)[2:])
    # Phrases of A in order: 10 (2 here, 3 in all), 12 (2, 2), 13 (1, 2), 11 (1, 1). Product 4 has no twin.
    assert got == {1: [(12, 2, 2), (13, 1, 2)], 2: [(13, 1, 2), (11, 1, 1)], 3: [(10, 2, 3), (11, 1, 1)],
                   5: [(10, 2, 3), (12, 2, 2), (13, 1, 2)]}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("given", [None, [], [1, 2, 3, None]])
def test_erasure_leaves_exactly_the_other_rows(spark, data_dir, folder, given):
    source_dir, work = os.path.join(data_dir, folder), new_work_dir(spark, "erased")
    src = SourceSet.parquet(spark, source_dir)
    rows = {n: src.table(n).collect() for n in src.names()}
    if given is None:
        known = {r["client_id"] for r in rows["accounts"]}
        clients = {r["client_id"] for n, key in KEYS.items() if key == "client_id" for r in rows[n]} - known - {None}
        report = reports.client_erasure_job(spark, source_dir, output_dir=work)
    else:
        clients = set(given) - {None}
        report = erase_clients(src, spark.createDataFrame([(c,) for c in given], "client_id long"), work)
    owners = {"client_id": {c: {c} for c in clients}, "token_id": defaultdict(set), "product_id": defaultdict(set)}
    for key, table in (("token_id", "auth_tokens"), ("product_id", "tracked_products")):
        for r in rows[table]:
            if r["client_id"] in clients:
                owners[key][r[key]].add(r["client_id"])
    report = {r["table_name"]: tuple(r)[1:] for r in report.collect()}
    assert report.keys() == KEYS.keys()
    for name, key in KEYS.items():
        gone = [r for r in rows[name] if r[key] in owners[key]]
        assert report[name] == (len(rows[name]), len(gone), len(rows[name]) - len(gone),
                                len(set().union(*(owners[key][r[key]] for r in gone))))
        kept = spark.read.parquet(f"{work}/tables/{name}")
        assert kept.columns == src.table(name).columns
        assert sorted(map(repr, kept.collect())) == sorted(repr(r) for r in rows[name] if r[key] not in owners[key])
