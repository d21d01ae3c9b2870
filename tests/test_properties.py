"""Property tests: the per-client formulas equal the literal many-to-many merges, and
results do not depend on how the input is partitioned."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sellerkpi.operators import adoption, cohorts
from sellerkpi.schemas import SOURCES
from sellerkpi.sources.tables import SourceSet, conform

CLIENT = st.one_of(st.none(), st.integers(1, 4))
PLAN = st.sampled_from(["Gold", "Free", "freemium", "Pro_FREE", None])

# Small made-up extracts with NULL keys and repeated rows.
subs = st.lists(st.tuples(CLIENT, PLAN), max_size=8)
accts = st.lists(st.tuples(st.integers(1, 4), st.sampled_from([True, False, None])), max_size=6)
sales = st.lists(st.tuples(CLIENT, st.sampled_from([1, 2]),
                           st.sampled_from([5.0, 0.0, -1.0, None])), min_size=1, max_size=8)
flags = st.lists(st.tuples(st.integers(1, 4), st.sampled_from([0, 1, None]),
                           st.sampled_from([0, 1]), st.sampled_from([0, None])), max_size=6)


def _sources(spark, s, a, m, n):
    import datetime as dt
    frames = {
        "plan_subscriptions": spark.createDataFrame(s, "client_id bigint, plan_id string"),
        "accounts": spark.createDataFrame(a, "client_id bigint, profits_started boolean"),
        "monthly_sales": spark.createDataFrame(
            [(c, dt.date(2024, mth, 1), g) for c, mth, g in m],
            "client_id bigint, purchase_month date, gross_sales double"),
        "notification_settings": spark.createDataFrame(
            n, "client_id bigint, daily int, weekly int, monthly int"),
    }
    return SourceSet.from_frames(spark, {
        name: conform(frame, SOURCES[name], fill_missing=True) for name, frame in frames.items()})


def _literal_rates(spark, src):
    t = src.table
    merged = cohorts.paid_seller_start_join(t("monthly_sales"), t("plan_subscriptions"),
                                            t("accounts"))
    total = merged.count()
    matched_rows = merged.where(F.col("profits_started").isNotNull())
    matched = matched_rows.count()
    flags_df = adoption.notification_flags(t("notification_settings"))
    joined = matched_rows.alias("m").join(
        flags_df.alias("f"), F.col("m.client_id").eqNullSafe(F.col("f.client_id")), "left")
    on = joined.where(F.col("f.notification_on") == F.lit(True)).count()
    rows = joined.count()
    return (matched / total if total else None, on / rows if rows else None)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(s=subs, a=accts, m=sales, n=flags)
def test_rates_equal_literal_merges(spark, s, a, m, n):
    src = _sources(spark, s, a, m, n)
    t = src.table
    row = adoption.adoption_rates(t("monthly_sales"), t("plan_subscriptions"), t("accounts"),
                                  t("notification_settings")).first()
    want_profit, want_email = _literal_rates(spark, src)
    assert row["profit_started_rate"] == pytest.approx(want_profit)
    assert row["summary_email_subscriptions"] == pytest.approx(want_email)
    literal = adoption.started_seller_notifications(
        t("monthly_sales"), t("plan_subscriptions"), t("accounts"), t("notification_settings"))
    if want_email is not None:
        assert literal.where("notification_on").count() / literal.count() == \
            pytest.approx(want_email)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(s=subs, a=accts, m=sales, n=flags, parts=st.integers(1, 7))
def test_partitioning_does_not_change_results(spark, s, a, m, n, parts):
    src = _sources(spark, s, a, m, n)
    t = src.table
    base = adoption.seller_adoption_profile(t("monthly_sales"), t("plan_subscriptions"),
                                            t("accounts"), t("notification_settings"))
    spread = adoption.seller_adoption_profile(
        t("monthly_sales").repartition(parts), t("plan_subscriptions").repartition(parts),
        t("accounts").repartition(parts), t("notification_settings").repartition(parts))
    assert sorted(map(tuple, base.collect()), key=str) == \
        sorted(map(tuple, spread.collect()), key=str)
