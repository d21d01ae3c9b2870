"""The two daily jobs: token snapshots and the user-property snapshot.

Each job fixes its run date (``as_of``) once, so every dataset it writes carries
the same stamp, publishes with dynamic partition overwrite (a rerun replaces
only that day) and registers its tables in the catalog.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerkpi import schemas
from sellerkpi.functions.stamp import (
    DEFAULT_REPORT_TZ,
    DEFAULT_SESSION_TZ,
    snapshot_date,
    today_utc,
)
from sellerkpi.operators.client_properties import client_properties
from sellerkpi.operators.replay import user_property_history
from sellerkpi.operators.snapshot import user_property_snapshot
from sellerkpi.operators.tokens import snapshots_from_measures, status_measures
from sellerkpi.plans.publish import (
    check_table_location,
    publish_snapshot,
    read_snapshots,
)
from sellerkpi.session import new_work_dir, path_exists
from sellerkpi.sources.quality import parquet_schemas, require_declared_schemas
from sellerkpi.sources.staging import stage_sources
from sellerkpi.sources.tables import SourceSet, as_source_set

TOKEN_DATASETS = {"active": "active_mws_tokens", "inactive": "inactive_mws_tokens"}
USER_PROPERTY_DATASET = "user_property"
CLIENT_PROPERTY_DATASET = "client_property"


class EmptyCohortError(RuntimeError):
    """A published rate has an empty cohort; nothing is written for that day."""


def resolve_as_of(as_of: dt.date | str | None) -> dt.date:
    """The run date as a ``date``; None means today in UTC."""
    if as_of is None:
        return today_utc()
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of))


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create a catalog database if missing, optionally at ``location``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def _output(spark: SparkSession, output_dir: str | None, database: str | None,
            purpose: str) -> tuple[str, str]:
    """Output folder and catalog database; new ones under the shared folder when not given."""
    if output_dir is None:
        output_dir = new_work_dir(spark, purpose)
    if database is None:
        database = "sellerkpi_" + output_dir.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
        ensure_database(spark, database, f"{output_dir.rstrip('/')}/_catalog")
    else:
        ensure_database(spark, database)
    return output_dir.rstrip("/"), database


def checked_sources(spark: SparkSession, sources: SourceSet | str,
                    names=tuple(schemas.SOURCES), staging_dir: str | None = None) -> SourceSet:
    """A SourceSet, after checking the schemas of ``names``.

    Reading with a declared schema silently yields NULLs for a missing column. So for Parquet files, given as a
    folder or as a SourceSet, the stored schemas are compared with the declared ones (footers only), and a
    mismatch stops the job before anything is written. A SourceSet keeps reading the files that it listed first, so several
    jobs over one set check each of its tables once.

    Live sources are then copied once, so that everything a run computes comes from the same rows. The copy goes to a
    new folder under ``staging_dir``, or else under the shared folder. Given a ``staging_dir``, other sources are copied too.
    """
    src = as_source_set(spark, sources)
    names = [n for n in names if n in src.names()]
    unchecked = [n for n in names if n not in src.checked]
    # Listed before the check, so that no file comes in unchecked later.
    tables = {n: src.table(n) for n in unchecked}
    found = parquet_schemas(spark, src.directory, unchecked) if src.directory is not None \
        else {n: table.schema for n, table in tables.items()}
    require_declared_schemas(found, {n: schemas.SOURCES[n] for n in unchecked})
    src.checked.update(unchecked)
    if staging_dir is not None:
        return stage_sources(src, f"{staging_dir.rstrip('/')}/run-{uuid.uuid4().hex[:12]}", names)
    return stage_sources(src, new_work_dir(spark, "staged-sources"), names) if src.live else src


def _token_rows(published: DataFrame, status: str, day) -> DataFrame:
    s = status
    cols = [F.lit(s).alias("snapshot"),
            F.col(f"total_{s}_mws_tokens").alias("tokens"),
            F.col(f"users_with_{s}_tokens").alias("holders")]
    for code in ("eu", "fe", "na"):
        cols.append(F.col(f"{s}_{code}_tokens").alias(f"{code}_tokens"))
        cols.append(F.col(f"users_with_{s}_{code}_tokens").alias(f"{code}_holders"))
    return published.where(F.col("date") == day).select(*cols, "year", "month", "date")


def run_token_snapshot_job(spark: SparkSession, sources: SourceSet | str, as_of=None,
                           output_dir: str | None = None, database: str | None = None,
                           session_tz: str = DEFAULT_SESSION_TZ,
                           report_tz: str = DEFAULT_REPORT_TZ,
                           on_published: Callable[[str], None] | None = None) -> DataFrame:
    """Compute and publish ``active_mws_tokens`` and ``inactive_mws_tokens`` for ``as_of``.

    Both snapshot rows come from one cached one-row aggregate, so ``auth_tokens``
    is scanned once. ``on_published(dataset)`` runs after each write. Returns the
    two published rows for the day, read back through the catalog.
    """
    src = checked_sources(spark, sources, ("auth_tokens",))
    day_of = resolve_as_of(as_of)
    out, db = _output(spark, output_dir, database, "token-snapshots")
    for dataset in TOKEN_DATASETS.values():
        check_table_location(spark, f"{db}.{dataset}", f"{out}/{dataset}")
    measures = status_measures(src.table("auth_tokens")).cache()
    try:
        rows = snapshots_from_measures(measures, day_of, session_tz, report_tz)
        published = {}
        for status, dataset in TOKEN_DATASETS.items():
            schema = schemas.token_snapshot_schema(status)
            published[status] = publish_snapshot(rows[status], schema, f"{out}/{dataset}",
                                                 f"{db}.{dataset}")
            if on_published is not None:
                on_published(dataset)
    finally:
        measures.unpersist()
    day = snapshot_date(day_of, session_tz, report_tz)
    return _token_rows(published["active"], "active", day).unionByName(
        _token_rows(published["inactive"], "inactive", day))


def run_user_property_job(spark: SparkSession, sources: SourceSet | str, as_of=None,
                          output_dir: str | None = None, database: str | None = None,
                          staging_dir: str | None = None,
                          session_tz: str = DEFAULT_SESSION_TZ,
                          report_tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    """Compute and publish the ``user_property`` row for ``as_of``.

    With ``staging_dir``, and always for live databases, every source is first copied once (see
    :func:`checked_sources`), so all metrics read one consistent copy. Raises
    :class:`EmptyCohortError` without writing when a rate is NULL. Returns the
    published row of the day.
    """
    src = checked_sources(spark, sources, staging_dir=staging_dir)
    day_of = resolve_as_of(as_of)
    snapshot = user_property_snapshot(src, day_of, session_tz, report_tz).cache()
    try:
        values = snapshot.first()
        empty = [name for name in ("profit_started_rate", "cogs_adoption",
                                   "summary_email_subscriptions") if values[name] is None]
        if empty:
            raise EmptyCohortError(f"empty cohort for {', '.join(empty)}; nothing published")
        out, db = _output(spark, output_dir, database, "user-property")
        published = publish_snapshot(snapshot, schemas.USER_PROPERTY_SNAPSHOT,
                                     f"{out}/{USER_PROPERTY_DATASET}",
                                     f"{db}.{USER_PROPERTY_DATASET}")
    finally:
        snapshot.unpersist()
    return published.where(F.col("date") == snapshot_date(day_of, session_tz, report_tz))


def run_user_property_backfill(spark: SparkSession, sources: SourceSet | str, as_of: Sequence[dt.date | str],
                               output_dir: str | None = None, database: str | None = None,
                               session_tz: str = DEFAULT_SESSION_TZ, report_tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    """Publish the ``user_property`` rows of past run dates that are not published yet.

    Days already published stay as they are and are not computed again. A run date on which a rate has an empty cohort
    is skipped. Returns the published rows of the wanted dates.
    """
    src = checked_sources(spark, sources)
    out, db = _output(spark, output_dir, database, "user-property")
    path = f"{out}/{USER_PROPERTY_DATASET}"
    wanted = spark.createDataFrame([(resolve_as_of(d),) for d in as_of], "as_of date").distinct().withColumn(
        "date", snapshot_date(F.col("as_of"), session_tz, report_tz))
    missing = wanted if not path_exists(spark, path) else wanted.join(
        read_snapshots(spark, path, schemas.USER_PROPERTY_SNAPSHOT), "date", "left_anti")
    dates = [r["as_of"] for r in missing.collect()]
    if dates:
        publish_snapshot(user_property_history(src, dates, session_tz, report_tz), schemas.USER_PROPERTY_SNAPSHOT,
                         path, f"{db}.{USER_PROPERTY_DATASET}")
    return spark.table(f"{db}.{USER_PROPERTY_DATASET}").join(F.broadcast(wanted.select("date")), "date", "left_semi") \
        .select(*schemas.USER_PROPERTY_SNAPSHOT.fieldNames())


def run_client_property_job(spark: SparkSession, sources: SourceSet | str, as_of=None, output_dir: str | None = None,
                            database: str | None = None, session_tz: str = DEFAULT_SESSION_TZ,
                            report_tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    """Publish one ``client_property`` row per client for ``as_of``, in place of that day's rows; returns them."""
    src = checked_sources(spark, sources)
    day_of = resolve_as_of(as_of)
    out, db = _output(spark, output_dir, database, "client-property")
    published = publish_snapshot(client_properties(src, day_of, session_tz, report_tz), schemas.CLIENT_PROPERTIES,
                                 f"{out}/{CLIENT_PROPERTY_DATASET}", f"{db}.{CLIENT_PROPERTY_DATASET}")
    return published.where(F.col("date") == snapshot_date(day_of, session_tz, report_tz))
