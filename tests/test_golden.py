"""Hand-derived answers on a tiny source set; each rules out a plausible wrong reading."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sellerkpi.operators import adoption, cogs, cohorts, keywords, monthly, tokens
from sellerkpi.operators.snapshot import user_property_snapshot
from sellerkpi.plans.jobs import run_token_snapshot_job

from fixtures import golden_sources


@pytest.fixture(scope="module")
def src(spark):
    return golden_sources(spark)


def rows_by_status(df):
    return {r["status"]: tuple(r)[1:] for r in df.collect()}


def test_token_counts(src):
    got = rows_by_status(tokens.token_counts(src.table("auth_tokens")))
    assert got[True] == (5, 2, 2, 1)
    assert got[False] == (2, 1, 0, 0)


def test_token_holder_counts(src):
    got = rows_by_status(tokens.token_holder_counts(src.table("auth_tokens")))
    assert got[True] == (4, 1, 2, 1)
    assert got[False] == (2, 1, 0, 0)


def test_cohort_row_counts(src):
    t = src.table
    assert cohorts.paid_subscriptions(t("plan_subscriptions")).count() == 8
    assert cohorts.recent_sellers(t("monthly_sales")).count() == 8
    assert cohorts.started_paid_clients(t("accounts"), t("plan_subscriptions")).count() == 6
    assert cohorts.paid_sellers(t("monthly_sales"), t("plan_subscriptions")).count() == 7
    assert cohorts.not_started_sellers(t("monthly_sales"), t("plan_subscriptions"),
                                       t("accounts")).count() == 2
    assert cogs.listing_cogs(t("listings")).count() == 7
    assert cohorts.paid_seller_tokens(t("plan_subscriptions"), t("auth_tokens"), t("accounts"),
                                      t("monthly_sales")).count() == 9


def test_literal_merge_matches_formula(src):
    t = src.table
    merged = cohorts.paid_seller_start_join(t("monthly_sales"), t("plan_subscriptions"),
                                            t("accounts"))
    total = merged.count()
    matched = merged.where(F.col("profits_started").isNotNull()).count()
    assert (matched, total) == (7, 9)
    rate = adoption.profit_started_rate(t("monthly_sales"), t("plan_subscriptions"),
                                        t("accounts")).first()[0]
    assert rate == pytest.approx(7 / 9)


def test_summary_email(src):
    t = src.table
    rate = adoption.summary_email_subscriptions(
        t("monthly_sales"), t("plan_subscriptions"), t("accounts"),
        t("notification_settings")).first()[0]
    assert rate == pytest.approx(5 / 7)
    literal = adoption.started_seller_notifications(
        t("monthly_sales"), t("plan_subscriptions"), t("accounts"), t("notification_settings"))
    assert literal.count() == 7
    assert literal.where("notification_on").count() == 5


def test_cogs_adoption(src):
    t = src.table
    rate = cogs.cogs_adoption(t("listings"), t("auth_tokens"), t("monthly_sales"),
                              t("plan_subscriptions")).first()[0]
    assert rate == pytest.approx(3 / 5)
    rows = cogs.paid_seller_listings(t("listings"), t("auth_tokens"), t("monthly_sales"),
                                     t("plan_subscriptions"))
    assert rows.count() == 5


def test_avg_keyword(src):
    t = src.table
    value = keywords.avg_keyword(t("tracked_products"), t("tracked_keywords")).first()[0]
    assert value == pytest.approx(5 / 4)


def test_user_property_snapshot(src):
    row = user_property_snapshot(src, as_of=dt.date(2024, 3, 1)).first()
    assert row["profit_started_rate"] == pytest.approx(7 / 9)
    assert row["cogs_adoption"] == pytest.approx(3 / 5)
    assert row["summary_email_subscriptions"] == pytest.approx(5 / 7)
    assert row["avg_keyword"] == pytest.approx(5 / 4)
    assert (row["year"], row["month"], row["date"]) == (2024, 2, dt.date(2024, 2, 29))


def test_empty_inputs_give_null(spark, src):
    empty = src.table("auth_tokens").where("false")
    got = rows_by_status(tokens.token_counts(empty))
    assert got[True] == (None, None, None, None)
    assert got[False] == (None, None, None, None)
    none_sales = src.table("monthly_sales").where("false")
    t = src.table
    assert adoption.profit_started_rate(none_sales, t("plan_subscriptions"),
                                        t("accounts")).first()[0] is None
    assert keywords.avg_keyword(t("tracked_products").where("false"),
                                t("tracked_keywords")).first()[0] is None


@pytest.mark.parametrize("as_of,session_tz,expected", [
    ("2024-03-01", "UTC", (2024, 2, dt.date(2024, 2, 29))),
    ("2024-01-01", "UTC", (2023, 12, dt.date(2023, 12, 31))),
    ("2024-07-01", "UTC", (2024, 6, dt.date(2024, 6, 30))),
    ("2024-03-01", "America/Los_Angeles", (2024, 3, dt.date(2024, 3, 1))),
])
def test_snapshot_stamp(spark, as_of, session_tz, expected):
    from sellerkpi.functions.stamp import snapshot_stamp_columns
    row = spark.range(1).select(*snapshot_stamp_columns(as_of, session_tz)).first()
    assert tuple(row) == expected


def test_semi_join_without_broadcast_gives_the_same_rows(spark, src):
    t = src.table
    args = (t("listings"), t("auth_tokens"), t("monthly_sales"), t("plan_subscriptions"))
    broadcast = cogs.paid_seller_listings(*args).collect()
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    try:
        for name in names:
            spark.conf.set(name, "-1")
        shuffled = cogs.paid_seller_listings(*args).collect()
    finally:
        for name in names:
            spark.conf.unset(name)
    assert sorted(map(tuple, broadcast), key=str) == sorted(map(tuple, shuffled), key=str)


def test_shared_token_counts_for_each_client_but_once_in_the_rate(spark):
    import datetime as dt
    # Made-up rows: token 1 is held by clients 1 and 2, both paid recent sellers.
    listings = spark.createDataFrame(
        [(1, "A", 1.0, 1.0, True), (1, "B", None, 1.0, True), (2, "C", 1.0, 0.0, True)],
        "token_id bigint, asin string, product_cost double, shipping_cost double, "
        "is_active boolean")
    toks = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (2, 2)],
                                 "token_id bigint, client_id bigint")
    sales = spark.createDataFrame([(1, dt.date(2024, 5, 1), 3.0), (2, dt.date(2024, 5, 1), 1.0)],
                                  "client_id bigint, purchase_month date, gross_sales double")
    subs = spark.createDataFrame([(1, "Gold"), (2, "Gold"), (2, "Gold")],
                                 "client_id bigint, plan_id string")
    profile = {r["client_id"]: (r["listing_rows"], r["cogs_rows"]) for r in
               cogs.seller_cogs_profile(listings, toks, sales, subs).collect()}
    assert profile == {1: (2, 1), 2: (3, 2)}
    rate = cogs.cogs_adoption(listings, toks, sales, subs).first()[0]
    assert rate == pytest.approx(2 / 3)


def _set(df):
    return {tuple(r) for r in df.collect()}


def test_cohort_rows(src):
    t, feb = src.table, dt.date(2024, 2, 1)
    sales, subs, accounts = t("monthly_sales"), t("plan_subscriptions"), t("accounts")
    paid = {(1, "Gold"), (1, "Silver"), (2, "Gold"), (3, "freemium"), (7, "Gold"), (8, "Gold"), (None, "Gold")}
    assert _set(cohorts.recent_sellers(sales)) == {(c, feb) for c in (1, 2, 3, 4, 5, 7, 8, None)}
    assert _set(cohorts.paid_sellers(sales, subs)) == {(c, feb, p) for c, p in paid}
    assert _set(cohorts.seller_plan_join(sales, subs)) == {(c, feb, p) for c, p in paid | {(4, None), (5, None)}}
    assert _set(cohorts.not_started_sellers(sales, subs, accounts).select("client_id", "plan_id")) == {
        (2, "Gold"), (None, "Gold")}
    assert _set(cohorts.started_paid_clients(accounts, subs)) == {
        (c, True, p) for c, p in paid - {(2, "Gold"), (None, "Gold")} | {(6, "Gold")}}
    assert _set(adoption.seller_adoption_profile(sales, subs, accounts, t("notification_settings"))) == {
        (1, 2, 1, 1, 1), (2, 1, 0, 1, 1), (3, 1, 1, 1, 1), (7, 1, 1, 1, 0), (8, 1, 1, 0, 0), (None, 1, 0, 0, 0)}


def test_token_snapshots(src):
    stamp = (2024, 2, dt.date(2024, 2, 29))
    toks = src.table("auth_tokens")
    assert tuple(tokens.active_token_snapshot(toks, "2024-03-01").first()) == (5, 4, 2, 1, 1, 1, 2, 2, *stamp)
    assert tuple(tokens.inactive_token_snapshot(toks, "2024-03-01").first()) == (2, 2, 1, 1, 0, 0, 0, 0, *stamp)


def test_token_job_publishes_these_counts(spark, src):
    rows = {r["snapshot"]: (r["tokens"], r["holders"], r["eu_tokens"], r["na_holders"])
            for r in run_token_snapshot_job(spark, src, "2024-03-01").collect()}
    assert rows == {"active": (5, 4, 2, 2), "inactive": (2, 2, 1, 0)}


def test_histogram_token_profile_and_monthly_rates(src):
    t = src.table
    assert _set(keywords.keyword_count_histogram(t("tracked_products"), t("tracked_keywords"))) == {(0, 1), (1, 1), (2, 2)}
    assert _set(cogs.token_cogs_profile(t("listings"), t("auth_tokens"), t("monthly_sales"), t("plan_subscriptions"))) == {
        (1, 2, 1), (3, 1, 0), (6, 1, 1), (7, 1, 1)}
    rates = monthly.adoption_rates_by_month(t("monthly_sales"), t("plan_subscriptions"), t("accounts"),
                                            t("notification_settings"), t("listings"), t("auth_tokens"))
    assert _set(rates) == {(dt.date(2024, 1, 1), 1.0, 0.0, None), (dt.date(2024, 2, 1), 7 / 9, 5 / 7, 3 / 5)}
