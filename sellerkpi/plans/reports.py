"""Report entry points: one function per named query, each taking ``(spark, source_dir)``.

``source_dir`` holds the source extracts as ``<name>.parquet``. Every function
returns a lazy DataFrame over the whole tables; nothing is collected except
where noted (size checks and the sampling pilot read single numbers).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerkpi.functions.columns import utc_date
from sellerkpi.functions.stamp import snapshot_stamp_columns
from sellerkpi.operators import (
    adoption,
    cogs,
    cohort_changes,
    cohorts,
    dropout,
    keywords,
    monthly,
    plan_changes,
    retention,
    sets,
    suggestions,
    summaries,
    tokens,
)
from sellerkpi.operators.snapshot import user_property_snapshot as _user_property_snapshot
from sellerkpi.plans.jobs import (
    checked_sources,
    run_client_property_job,
    run_token_snapshot_job,
    run_user_property_backfill,
    run_user_property_job,
)
from sellerkpi.session import new_work_dir
from sellerkpi.sources import erasure, orphans, quality, staging
from sellerkpi.sources.tables import SourceSet


def _src(spark: SparkSession, source_dir: str) -> SourceSet:
    return SourceSet.parquet(spark, source_dir)


# --- cohorts -----------------------------------------------------------------------------

def paid_subscriptions(spark, source_dir) -> DataFrame:
    """Subscription rows on paid plans: the paying-customer cohort of every adoption rate."""
    return cohorts.paid_subscriptions(_src(spark, source_dir).table("plan_subscriptions"))


def plan_mix(spark, source_dir) -> DataFrame:
    """Per stored plan name: whether it counts as paid, with its rows, clients and active rows."""
    return cohorts.plan_mix(_src(spark, source_dir).table("plan_subscriptions"))


def latest_sales_month(spark, source_dir) -> DataFrame:
    """The latest purchase month of the sales table, which defines the recent sellers."""
    return cohorts.latest_sales_month(_src(spark, source_dir).table("monthly_sales"))


def latest_month_sales(spark, source_dir) -> DataFrame:
    """Every sales row of the table-wide latest month, before any other filter."""
    return cohorts.latest_month_sales(_src(spark, source_dir).table("monthly_sales"))


def recent_sellers(spark, source_dir) -> DataFrame:
    """Sellers with a positive sales row in the latest month, once each."""
    return cohorts.recent_sellers(_src(spark, source_dir).table("monthly_sales"))


def marketplace_sales_mix(spark, source_dir) -> DataFrame:
    """Per marketplace in the latest month: recent sellers, positive rows and gross sales."""
    return cohorts.marketplace_sales_mix(_src(spark, source_dir).table("monthly_sales"))


def started_paid_clients(spark, source_dir) -> DataFrame:
    """Accounts that started the profit dashboard, once per paid subscription."""
    t = _src(spark, source_dir).table
    return cohorts.started_paid_clients(t("accounts"), t("plan_subscriptions"))


def seller_plan_join(spark, source_dir) -> DataFrame:
    """Recent sellers left-joined to paid subscriptions, NULL client matching NULL."""
    t = _src(spark, source_dir).table
    return cohorts.seller_plan_join(t("monthly_sales"), t("plan_subscriptions"))


def paid_sellers(spark, source_dir) -> DataFrame:
    """Recent sellers once per paid subscription row."""
    t = _src(spark, source_dir).table
    return cohorts.paid_sellers(t("monthly_sales"), t("plan_subscriptions"))


def not_started_sellers(spark, source_dir) -> DataFrame:
    """Paid recent seller rows whose client has not started the profit dashboard."""
    t = _src(spark, source_dir).table
    return cohorts.not_started_sellers(t("monthly_sales"), t("plan_subscriptions"), t("accounts"))


def paid_client_tokens(spark, source_dir) -> DataFrame:
    """(client, token) rows of paid subscriptions, tokens of any status and accounts."""
    t = _src(spark, source_dir).table
    return cohorts.paid_client_tokens(t("plan_subscriptions"), t("auth_tokens"), t("accounts"))


def paid_seller_tokens(spark, source_dir) -> DataFrame:
    """(client, token) rows of paid clients that are recent sellers."""
    t = _src(spark, source_dir).table
    return cohorts.paid_seller_tokens(t("plan_subscriptions"), t("auth_tokens"), t("accounts"),
                                      t("monthly_sales"))


def paid_seller_start_join(spark, source_dir) -> DataFrame:
    """The row set whose matched share is the profit-start rate."""
    t = _src(spark, source_dir).table
    return cohorts.paid_seller_start_join(t("monthly_sales"), t("plan_subscriptions"),
                                          t("accounts"))


def cohort_sizes_by_month(spark, source_dir) -> DataFrame:
    """Monthly funnel: sellers with positive sales, on a paid plan, and started."""
    t = _src(spark, source_dir).table
    return monthly.cohort_sizes_by_month(t("monthly_sales"), t("plan_subscriptions"),
                                         t("accounts"))


# --- adoption rates ------------------------------------------------------------------------

def profit_started_rate(spark, source_dir) -> DataFrame:
    """Share of paid recent sellers that started profits, fan-out weighted."""
    t = _src(spark, source_dir).table
    return adoption.profit_started_rate(t("monthly_sales"), t("plan_subscriptions"),
                                        t("accounts"))


def notification_flags(spark, source_dir) -> DataFrame:
    """Whether each settings row has any summary e-mail on (a NULL flag counts as on)."""
    return adoption.notification_flags(_src(spark, source_dir).table("notification_settings"))


def summary_email_subscriptions(spark, source_dir) -> DataFrame:
    """Share of started paid recent sellers with summary e-mails on."""
    t = _src(spark, source_dir).table
    return adoption.summary_email_subscriptions(t("monthly_sales"), t("plan_subscriptions"),
                                                t("accounts"), t("notification_settings"))


def started_seller_notifications(spark, source_dir) -> DataFrame:
    """The row set whose share with the flag on is the summary-email rate."""
    t = _src(spark, source_dir).table
    return adoption.started_seller_notifications(t("monthly_sales"), t("plan_subscriptions"),
                                                 t("accounts"), t("notification_settings"))


def seller_adoption_profile(spark, source_dir) -> DataFrame:
    """Per paid recent seller: the counts that define both fan-out rates."""
    t = _src(spark, source_dir).table
    return adoption.seller_adoption_profile(t("monthly_sales"), t("plan_subscriptions"),
                                            t("accounts"), t("notification_settings"))


def adoption_rates_by_month(spark, source_dir) -> DataFrame:
    """The three adoption rates with each purchase month as the cohort month."""
    t = _src(spark, source_dir).table
    return monthly.adoption_rates_by_month(t("monthly_sales"), t("plan_subscriptions"),
                                           t("accounts"), t("notification_settings"),
                                           t("listings"), t("auth_tokens"))


# --- cost of goods ---------------------------------------------------------------------------

def _cogs_inputs(spark, source_dir):
    t = _src(spark, source_dir).table
    return t("listings"), t("auth_tokens"), t("monthly_sales"), t("plan_subscriptions")


def listing_cogs(spark, source_dir) -> DataFrame:
    """Active listings with their cost of goods."""
    return cogs.listing_cogs(_src(spark, source_dir).table("listings"))


def paid_seller_listings(spark, source_dir) -> DataFrame:
    """Active listings on tokens of paid recent sellers, each row once."""
    return cogs.paid_seller_listings(*_cogs_inputs(spark, source_dir))


def cogs_adoption(spark, source_dir) -> DataFrame:
    """Share of paid recent sellers' active listing rows with a positive cost of goods."""
    return cogs.cogs_adoption(*_cogs_inputs(spark, source_dir))


def token_cogs_profile(spark, source_dir) -> DataFrame:
    """Per qualifying token: active listing rows and those with cost of goods."""
    return cogs.token_cogs_profile(*_cogs_inputs(spark, source_dir))


def seller_cogs_profile(spark, source_dir) -> DataFrame:
    """Per paid recent seller: active listing rows on its tokens and those with cost of goods."""
    return cogs.seller_cogs_profile(*_cogs_inputs(spark, source_dir))


def listing_cogs_gaps(spark, source_dir) -> DataFrame:
    """Per paid recent seller: active listing rows missing a product or shipping cost."""
    return cogs.listing_cogs_gaps(*_cogs_inputs(spark, source_dir))


def sampled_cogs_adoption(spark, source_dir) -> DataFrame:
    """The COGS rate estimated from a random sample of listing rows (±0.01 at 99%)."""
    return cogs.sampled_cogs_adoption(*_cogs_inputs(spark, source_dir))


def listing_preview(spark, source_dir) -> DataFrame:
    """Five listing rows, in no defined order, to inspect an extract."""
    return sets.preview(_src(spark, source_dir).table("listings"), 5)


# --- keyword tracker -------------------------------------------------------------------------

def _kw_inputs(spark, source_dir):
    t = _src(spark, source_dir).table
    return t("tracked_products"), t("tracked_keywords")


def keywords_per_client(spark, source_dir) -> DataFrame:
    """Distinct tracked phrases per client with a tracked product."""
    return keywords.keywords_per_client(*_kw_inputs(spark, source_dir))


def avg_keyword(spark, source_dir) -> DataFrame:
    """Mean distinct tracked phrases per tracking client."""
    return keywords.avg_keyword(*_kw_inputs(spark, source_dir))


def keyword_count_histogram(spark, source_dir) -> DataFrame:
    """How many clients track each number of distinct phrases."""
    return keywords.keyword_count_histogram(*_kw_inputs(spark, source_dir))


def approx_keywords_per_client(spark, source_dir) -> DataFrame:
    """Sketch estimate of distinct tracked phrases per client."""
    return keywords.approx_keywords_per_client(*_kw_inputs(spark, source_dir))


def approx_avg_keyword(spark, source_dir) -> DataFrame:
    """Mean of the per-client sketch estimates of distinct phrases."""
    return keywords.approx_avg_keyword(*_kw_inputs(spark, source_dir))


# --- tokens ----------------------------------------------------------------------------------

def _tokens(spark, source_dir) -> DataFrame:
    return _src(spark, source_dir).table("auth_tokens")


def token_counts(spark, source_dir) -> DataFrame:
    """Per status: tokens with an auth token and token rows in EU, NA and FE."""
    return tokens.token_counts(_tokens(spark, source_dir))


def token_holder_counts(spark, source_dir) -> DataFrame:
    """Per status: distinct (client, region) holders, in total and per region."""
    return tokens.token_holder_counts(_tokens(spark, source_dir))


def token_holder_pairs(spark, source_dir) -> DataFrame:
    """Distinct (status, client, region) with their token rows."""
    return tokens.token_holder_pairs(_tokens(spark, source_dir)).drop("auth_rows")


def token_region_matrix(spark, source_dir) -> DataFrame:
    """Per stored (status, region): rows, rows with auth, holders, NULL-client rows."""
    return tokens.token_region_matrix(_tokens(spark, source_dir))


def approx_token_holders(spark, source_dir) -> DataFrame:
    """Per status: sketch estimates of the holder counts."""
    return tokens.approx_token_holders(_tokens(spark, source_dir))


def active_token_snapshot(spark, source_dir, as_of=None) -> DataFrame:
    """The one-row active-token snapshot for a run date (default today, UTC)."""
    return tokens.active_token_snapshot(_tokens(spark, source_dir), as_of)


def inactive_token_snapshot(spark, source_dir, as_of=None) -> DataFrame:
    """The one-row inactive-token snapshot for a run date (default today, UTC)."""
    return tokens.inactive_token_snapshot(_tokens(spark, source_dir), as_of)


def snapshot_stamp(spark, source_dir) -> DataFrame:
    """The stamp for every UTC calendar date of token updates, each used as a run date."""
    runs = _tokens(spark, source_dir).select(utc_date("updated_at").alias("as_of")).distinct()
    return runs.select("as_of", *snapshot_stamp_columns(F.col("as_of")))


# --- snapshots and jobs ----------------------------------------------------------------------

def user_property_snapshot(spark, source_dir, as_of=None) -> DataFrame:
    """The one-row user-property snapshot for a run date (default today, UTC)."""
    return _user_property_snapshot(_src(spark, source_dir), as_of)


def token_snapshot_job(spark, source_dir, as_of=None, output_dir=None,
                       database=None) -> DataFrame:
    """Run the token snapshot job (publish both datasets) and return the two rows published.

    Without ``output_dir`` the datasets go to a new folder under the shared
    checkpoint folder, registered in a new catalog database.
    """
    return run_token_snapshot_job(spark, source_dir, as_of, output_dir, database)


def user_property_job(spark, source_dir, as_of=None, output_dir=None,
                      database=None) -> DataFrame:
    """Run the user-property job (publish the day's row) and return the row published.

    Without ``output_dir`` the dataset goes to a new folder under the shared
    checkpoint folder, registered in a new catalog database.
    """
    return run_user_property_job(spark, source_dir, as_of, output_dir, database)


# --- sources ---------------------------------------------------------------------------------

def source_profile(spark, source_dir) -> DataFrame:
    """Per source: rows, distinct rows and rows missing their key."""
    src = _src(spark, source_dir)
    return quality.source_profile({name: src.table(name) for name in src.names()})


def source_schema_check(spark, source_dir) -> DataFrame:
    """Each declared source column with the type found in the stored table."""
    return quality.source_schema_check(spark, quality.parquet_schemas(spark, source_dir))


def source_staging_extract(spark, source_dir, staging_dir=None) -> DataFrame:
    """Stage every source once as Parquet; rows staged per source."""
    target = staging_dir or new_work_dir(spark, "staging")
    staged = staging.stage_sources(checked_sources(spark, source_dir), target)
    return staging.staged_row_counts(staged)


# --- history and drill-downs -------------------------------------------------------------------

def _month_ends(src: SourceSet) -> list[dt.date]:
    """The day after each month from the first to the last one that has sales."""
    first, last = src.table("monthly_sales").agg(F.min("purchase_month"), F.max("purchase_month")).first()
    if first is None:
        return []
    months = range(first.year * 12 + first.month, last.year * 12 + last.month + 1)
    return [dt.date(m // 12, m % 12 + 1, 1) for m in months]


def user_property_backfill_job(spark, source_dir, as_of=None, output_dir=None, database=None) -> DataFrame:
    """Publish the missing user-property rows of past run dates (default: the day after each month with sales)."""
    dates = as_of or _month_ends(_src(spark, source_dir))
    return run_user_property_backfill(spark, source_dir, dates, output_dir, database)


def client_property_job(spark, source_dir, as_of=None, output_dir=None, database=None) -> DataFrame:
    """Publish one row per client with its properties, for the day of the latest sales load unless told otherwise."""
    if as_of is None:
        as_of = _src(spark, source_dir).table("monthly_sales").agg(F.max(utc_date("loaded_at"))).first()[0]
    return run_client_property_job(spark, source_dir, as_of, output_dir, database)


def seller_retention_by_month(spark, source_dir) -> DataFrame:
    """Per month in which sellers first sold: how many of them sell in each later month."""
    return retention.seller_retention_by_month(_src(spark, source_dir).table("monthly_sales"))


def plan_change_history(spark, source_dir) -> DataFrame:
    """Clients that went from free to paid plans or back, with the dates."""
    return plan_changes.plan_change_history(_src(spark, source_dir).table("plan_subscriptions"))


def cogs_fill_candidates(spark, source_dir) -> DataFrame:
    """Listings without cost of goods for which the client entered costs elsewhere."""
    t = _src(spark, source_dir).table
    return cogs.cogs_fill_candidates(t("listings"), t("auth_tokens"))


def orphan_quarantine_job(spark, source_dir, output_dir=None) -> DataFrame:
    """Set aside the rows that joins lose for a missing or unknown key, and count them per source."""
    return orphans.quarantine_orphans(checked_sources(spark, source_dir), output_dir or new_work_dir(spark, "quarantine"))


def cohort_overlaps(spark, source_dir, summary_dir=None) -> DataFrame:
    """Store a summary of each cohort and estimate the size of every combination from them."""
    path = summary_dir or new_work_dir(spark, "cohort-summaries")
    summaries.cohort_summaries(_src(spark, source_dir)).write.mode("overwrite").parquet(path)
    return summaries.cohort_overlaps(spark.read.parquet(path))


def keyword_quantiles(spark, source_dir, days=None, summary_dir=None) -> DataFrame:
    """Store a summary of keyword counts per day (default: month ends) and answer quarters from them."""
    src, path = _src(spark, source_dir), summary_dir or new_work_dir(spark, "keyword-summaries")
    days = days or [d - dt.timedelta(days=1) for d in _month_ends(src)]
    summaries.keyword_summaries(src.table("tracked_products"), src.table("tracked_keywords"), days) \
        .write.mode("overwrite").parquet(path)
    return summaries.keyword_quantiles(spark.read.parquet(path))


def seller_cohort_completeness(spark, source_dir) -> DataFrame:
    """How complete each month's seller cohort was after each load day."""
    return cohort_changes.seller_cohort_completeness(_src(spark, source_dir).table("monthly_sales"))


def profit_start_drivers(spark, source_dir) -> DataFrame:
    """Each month's profit-start rate by the sellers who stayed in, joined or left the cohort."""
    t = _src(spark, source_dir).table
    return cohort_changes.profit_start_drivers(t("monthly_sales"), t("plan_subscriptions"), t("accounts"))


def keyword_suggestions(spark, source_dir) -> DataFrame:
    """Up to ten phrases per tracked product that other trackers of the same product use."""
    t = _src(spark, source_dir).table
    return suggestions.keyword_suggestions(t("tracked_products"), t("tracked_keywords"))


def seller_dropout_job(spark, source_dir, output_dir=None) -> DataFrame:
    """Write how likely the latest month's sellers are to stop, and return the judged scores of the month before.

    The scores for the customer team (client_id, score) go to ``<output_dir>/purchase_month=<latest>``, in a new folder of the
    shared work folder unless told otherwise. The scores returned were made in the same way from the months before the
    latest one, whose sales then tell who dropped out.
    """
    base = (output_dir or new_work_dir(spark, "seller-dropout")).rstrip("/")
    sales = checked_sources(spark, source_dir).table("monthly_sales")
    # One value per calendar month.
    months = sorted(r[0] for r in sales.select("purchase_month").distinct().collect() if r[0])
    sellers = dropout.seller_months(sales)
    history = new_work_dir(spark, "seller-months")
    sellers.write.parquet(history)
    sellers = spark.read.schema(sellers.schema).parquet(history)
    if months:
        dropout.dropout_scores(sellers, months, months[-1]).drop("dropped") \
            .write.mode("overwrite").parquet(f"{base}/purchase_month={months[-1]}")
    if len(months) < 2:
        return spark.createDataFrame([], "client_id bigint, score double, dropped boolean")
    return dropout.dropout_scores(sellers, months, months[-2])


def client_erasure_job(spark, source_dir, clients=None, output_dir=None) -> DataFrame:
    """Stage the tables without the given clients (default: those without an account) and report what was erased."""
    sources = checked_sources(spark, source_dir)
    return erasure.erase_clients(sources, erasure.departed_clients(sources) if clients is None else clients,
                                 output_dir or new_work_dir(spark, "erasure"))
