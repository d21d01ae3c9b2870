"""Publishing keeps every other day, replaces a rerun day and keeps declared types."""

import datetime as dt

from pyspark.sql import types as T

from sellerkpi.plans.jobs import ensure_database
from sellerkpi.plans.publish import publish_snapshot, read_snapshots
from sellerkpi.session import new_work_dir

SCHEMA = T.StructType([
    T.StructField("value", T.LongType()), T.StructField("year", T.LongType()),
    T.StructField("month", T.LongType()), T.StructField("date", T.DateType())])


def _day(spark, value, day):
    return spark.createDataFrame([(value, day.year, day.month, day)],
                                 "value int, year int, month int, date date")


def test_rerun_replaces_only_its_day(spark):
    work = new_work_dir(spark, "publish-test")
    db = "pub_" + work.rsplit("-", 1)[-1]
    ensure_database(spark, db, f"{work}/_catalog")
    table = f"{db}.snap"
    d10, d11 = dt.date(2024, 1, 10), dt.date(2024, 1, 11)
    publish_snapshot(_day(spark, 1, d10), SCHEMA, f"{work}/snap", table)
    publish_snapshot(_day(spark, 2, d11), SCHEMA, f"{work}/snap", table)
    out = publish_snapshot(_day(spark, 3, d11), SCHEMA, f"{work}/snap", table)
    assert sorted((r["value"], r["date"]) for r in out.collect()) == [(1, d10), (3, d11)]
    assert out.schema == SCHEMA
    by_path = read_snapshots(spark, f"{work}/snap", SCHEMA)
    assert by_path.schema == SCHEMA
    assert sorted(r["value"] for r in by_path.collect()) == [1, 3]
    files = spark.read.parquet(f"{work}/snap").inputFiles()
    assert files and all(".snappy.parquet" in f for f in files)
    assert set(spark.read.parquet(f"{work}/snap").columns) == {"value", "year", "month", "date"}


def test_job_stops_before_writing_when_a_column_is_missing(spark, data_dir):
    import os

    import pytest

    from sellerkpi.plans.jobs import run_token_snapshot_job
    from sellerkpi.sources.quality import SchemaMismatch

    work = new_work_dir(spark, "schema-stop")
    src = spark.read.parquet(os.path.join(data_dir, "sf0.001", "auth_tokens.parquet"))
    src.drop("status").write.parquet(f"{work}/in/auth_tokens.parquet")
    with pytest.raises(SchemaMismatch):
        run_token_snapshot_job(spark, f"{work}/in", "2025-01-10", f"{work}/out")
    from sellerkpi.session import path_exists
    assert not path_exists(spark, f"{work}/out/active_mws_tokens")


def test_repeat_rows_expands_large_counts(spark):
    from sellerkpi.operators.cohorts import repeat_rows

    df = spark.createDataFrame([(1, 10_000), (2, 1), (3, 0), (4, 4096), (5, 4097)],
                               "k int, n long")
    counts = {r["k"]: r["c"] for r in
              repeat_rows(df, "n", chunk=4096).groupBy("k").count()
              .withColumnRenamed("count", "c").collect()}
    assert counts == {1: 10_000, 2: 1, 4: 4096, 5: 4097}


def test_table_pointing_elsewhere_is_refused(spark):
    import pytest

    work = new_work_dir(spark, "publish-elsewhere")
    db = "pubx_" + work.rsplit("-", 1)[-1]
    ensure_database(spark, db, f"{work}/_catalog")
    day = dt.date(2024, 1, 10)
    publish_snapshot(_day(spark, 1, day), SCHEMA, f"{work}/first", f"{db}.snap")
    with pytest.raises(ValueError):
        publish_snapshot(_day(spark, 2, day), SCHEMA, f"{work}/second", f"{db}.snap")
    assert [r["value"] for r in spark.table(f"{db}.snap").collect()] == [1]
    from sellerkpi.session import path_exists
    assert not path_exists(spark, f"{work}/second")
