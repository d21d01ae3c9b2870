"""The daily jobs: staged reads, refusal to publish an empty cohort, staging resume."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sellerkpi import schemas
from sellerkpi.plans.jobs import EmptyCohortError, checked_sources, run_token_snapshot_job, run_user_property_job
from sellerkpi.session import new_work_dir, path_exists
from sellerkpi.sources.quality import SchemaMismatch
from sellerkpi.sources.staging import stage_sources, staged_row_counts
from sellerkpi.sources.tables import SourceSet


def test_staged_user_property_job_equals_direct_read(spark, data_dir):
    source_dir = os.path.join(data_dir, "sf0.001")
    work = new_work_dir(spark, "job-staged")
    direct = run_user_property_job(spark, source_dir, "2025-01-10", f"{work}/direct").collect()
    staged = run_user_property_job(spark, source_dir, "2025-01-10", f"{work}/staged",
                                   staging_dir=f"{work}/stage").collect()
    assert len(direct) == 1 and direct == staged
    assert direct[0]["date"] == dt.date(2025, 1, 9)
    assert spark.read.parquet(f"{work}/stage/*/listings").count() > 0


def test_empty_cohort_is_not_published(spark, data_dir):
    src = SourceSet.parquet(spark, os.path.join(data_dir, "sf0.001"))
    frames = {name: src.table(name) for name in src.names()}
    frames["monthly_sales"] = frames["monthly_sales"].where(F.col("gross_sales") < 0)
    work = new_work_dir(spark, "job-empty")
    with pytest.raises(EmptyCohortError):
        run_user_property_job(spark, SourceSet.from_frames(spark, frames), "2025-01-10",
                              f"{work}/out")
    assert not path_exists(spark, f"{work}/out/user_property")


def test_token_job_returns_both_snapshots(spark, data_dir):
    work = new_work_dir(spark, "job-tokens")
    rows = {r["snapshot"]: r for r in
            run_token_snapshot_job(spark, os.path.join(data_dir, "sf0.001"), "2024-03-01",
                                   f"{work}/out").collect()}
    assert set(rows) == {"active", "inactive"}
    assert all((r["year"], r["month"], r["date"]) == (2024, 2, dt.date(2024, 2, 29))
               for r in rows.values())


def test_staging_resumes_without_rewriting_finished_tables(spark, data_dir):
    src = SourceSet.parquet(spark, os.path.join(data_dir, "odd"))
    work = new_work_dir(spark, "stage-resume")
    # An extract interrupted after two tables.
    stage_sources(src, work, names=("auth_tokens", "listings"))
    before = sorted(spark.read.parquet(f"{work}/listings").inputFiles())
    staged = stage_sources(src, work)
    assert sorted(spark.read.parquet(f"{work}/listings").inputFiles()) == before
    counts = {r["table_name"]: r["row_count"] for r in staged_row_counts(staged).collect()}
    assert counts == {name: src.table(name).count() for name in schemas.SOURCES}
    for name in schemas.SOURCES:
        assert staged.table(name).exceptAll(src.table(name)).count() == 0
        assert staged.table(name).schema == schemas.SOURCES[name]


def test_token_job_writes_nothing_when_a_table_points_elsewhere(spark, data_dir):
    from sellerkpi.plans.jobs import ensure_database

    work = new_work_dir(spark, "job-elsewhere")
    db = "jx_" + work.rsplit("-", 1)[-1]
    ensure_database(spark, db, f"{work}/_catalog")
    source_dir = os.path.join(data_dir, "sf0.001")
    run_token_snapshot_job(spark, source_dir, "2025-01-09", f"{work}/other", db)
    # Both tables now read another folder than the next run's output.
    with pytest.raises(ValueError):
        run_token_snapshot_job(spark, source_dir, "2025-01-10", f"{work}/out", db)
    assert not path_exists(spark, f"{work}/out/active_mws_tokens")


def test_each_run_stages_anew(spark):
    """With one staging folder, the second day's job sees the second day's source."""
    from fixtures import golden_frames

    work = new_work_dir(spark, "staging-days")
    frames = golden_frames(spark)
    first = run_user_property_job(spark, SourceSet.from_frames(spark, frames), "2025-01-10",
                                  f"{work}/out", staging_dir=f"{work}/stage").first()
    frames["listings"] = frames["listings"].withColumn("product_cost", F.lit(None).cast("double"))
    second = run_user_property_job(spark, SourceSet.from_frames(spark, frames), "2025-01-11",
                                   f"{work}/out2", staging_dir=f"{work}/stage").first()
    assert first["cogs_adoption"] > 0 and second["cogs_adoption"] == 0


def test_live_sources_are_copied_once_before_a_run(spark, data_dir):
    stored = SourceSet.parquet(spark, f"{data_dir}/sf0.001")
    loaders = {name: (lambda n=name: stored.table(n)) for name in schemas.SOURCES}
    names = ("auth_tokens", "accounts")
    copied = checked_sources(spark, SourceSet(spark, loaders, live=True), names)
    assert copied.names() == list(names)
    for name in names:
        assert all("/staged-sources-" in file for file in copied.table(name).inputFiles())
        assert copied.table(name).exceptAll(stored.table(name)).isEmpty()
        assert copied.table(name).count() == stored.table(name).count()
    assert checked_sources(spark, stored, names) is stored


def test_a_file_without_a_declared_column_stops_the_job(spark, data_dir):
    from sellerkpi.sources.quality import parquet_schemas

    work = new_work_dir(spark, "partly-missing")
    tokens = spark.read.parquet(f"{data_dir}/sf0.001/auth_tokens.parquet")
    tokens.write.parquet(f"{work}/auth_tokens.parquet")
    tokens.drop("region").write.mode("append").parquet(f"{work}/auth_tokens.parquet")
    found = parquet_schemas(spark, work, ("auth_tokens",))["auth_tokens"]
    assert set(tokens.columns) - set(found.names) == {"region"}


def test_the_schema_check_opens_each_table_once(spark, data_dir, monkeypatch):
    """However many columns a table has, its files are opened once."""
    from sellerkpi.sources.quality import parquet_schemas

    work, listed = new_work_dir(spark, "footers"), []
    tokens = spark.read.parquet(f"{data_dir}/sf0.001/auth_tokens.parquet")
    tokens.repartition(3).write.parquet(f"{work}/auth_tokens.parquet")
    kind = type(tokens)
    monkeypatch.setattr(kind, "inputFiles", lambda self, f=kind.inputFiles: listed.append(1) or f(self))
    found = parquet_schemas(spark, work, ("auth_tokens",))["auth_tokens"]
    assert found.names == tokens.columns and len(listed) == 1


def test_jobs_over_one_source_set_check_each_table_once(spark, data_dir, monkeypatch):
    from sellerkpi.plans import jobs

    read, inspect = [], jobs.parquet_schemas
    monkeypatch.setattr(jobs, "parquet_schemas", lambda s, d, names: read.extend(names) or inspect(s, d, names))
    sources = SourceSet.parquet(spark, f"{data_dir}/sf0.001")
    for names in (("auth_tokens",), ("auth_tokens", "accounts"), ("accounts",)):
        assert checked_sources(spark, sources, names) is sources
    assert read == ["auth_tokens", "accounts"]
    checked_sources(spark, f"{data_dir}/sf0.001", ("accounts",))
    assert read[2:] == ["accounts"]  # a new set is checked anew


@pytest.mark.parametrize("form", [str, SourceSet.parquet])
def test_a_missing_column_stops_both_jobs(spark, data_dir, form):
    work = new_work_dir(spark, "missing-column")
    for name in schemas.SOURCES:
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        table.drop("region").write.parquet(f"{work}/in/{name}.parquet")
    sources = f"{work}/in" if form is str else form(spark, f"{work}/in")
    for job, dataset in ((run_token_snapshot_job, "active_mws_tokens"), (run_user_property_job, "user_property")):
        with pytest.raises(SchemaMismatch, match="auth_tokens.region"):
            job(spark, sources, "2025-01-10", f"{work}/out")
        assert not path_exists(spark, f"{work}/out/{dataset}")
