"""Day-over-day changes: within each dataset, by date order, NULL-aware."""

import datetime as dt

from sellerkpi.operators.history import token_snapshot_trend, user_property_trend

D = dt.date


def test_token_trend_takes_each_datasets_own_previous_day(spark):
    # Made-up snapshot rows: the inactive dataset misses Jan 2, and has a NULL total.
    active = spark.createDataFrame(
        [(D(2024, 1, 1), 10), (D(2024, 1, 2), 12), (D(2024, 1, 3), 9)],
        "date date, total_active_mws_tokens bigint")
    inactive = spark.createDataFrame(
        [(D(2024, 1, 1), 5), (D(2024, 1, 3), 7), (D(2024, 1, 4), None)],
        "date date, total_inactive_mws_tokens bigint")
    got = {r["date"]: tuple(r)[1:] for r in token_snapshot_trend(active, inactive).collect()}
    assert got == {
        D(2024, 1, 1): (10, 5, None, None),
        D(2024, 1, 2): (12, None, 2, None),
        D(2024, 1, 3): (9, 7, -3, 2),
        D(2024, 1, 4): (None, None, None, None),
    }


def test_user_property_trend_orders_by_date(spark):
    # Made-up published rows, given out of date order across a month boundary.
    rows = [(D(2024, 10, 1), 0.5, 0.2, 0.1, 3.0), (D(2024, 9, 30), 0.4, None, 0.1, 2.0)]
    df = spark.createDataFrame(
        rows, "date date, profit_started_rate double, cogs_adoption double, "
              "summary_email_subscriptions double, avg_keyword double")
    got = {r["date"]: r for r in user_property_trend(df).collect()}
    first, second = got[D(2024, 9, 30)], got[D(2024, 10, 1)]
    assert first["profit_started_rate_change"] is None
    assert abs(second["profit_started_rate_change"] - 0.1) < 1e-12
    assert second["cogs_adoption_change"] is None
    assert second["summary_email_subscriptions_change"] == 0.0
    assert second["avg_keyword_change"] == 1.0
    assert user_property_trend(df).columns == [
        "date", "profit_started_rate", "profit_started_rate_change", "cogs_adoption",
        "cogs_adoption_change", "summary_email_subscriptions",
        "summary_email_subscriptions_change", "avg_keyword", "avg_keyword_change"]
