"""Source readers: CSV round trips with awkward text, shards, schema checks, JDBC options."""

import datetime as dt
import os

import pytest

from sellerkpi import schemas
from sellerkpi.operators.sets import union_shards
from sellerkpi.sources import quality
from sellerkpi.sources.csv import csv_scan, write_csv
from sellerkpi.sources.jdbc import (
    JdbcConnection,
    query_scan_options,
    table_scan_options,
)
from sellerkpi.session import new_work_dir
from sellerkpi.sources.tables import SourceSet

TS = dt.datetime(2024, 5, 1, 12, 30, 15, 123456)


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up token rows (the secrets are invented): commas, quotes, line breaks,
    # the region NA, a padded region, an empty string and NULLs.
    rows = [
        (1, 10, 'tok,with"quote', "NA", True, "S1", TS, TS),
        (2, None, "line\nbreak", " EU", False, "S2", TS, TS),
        (3, 11, None, None, None, "", TS, TS),
        (3, 11, None, None, None, "", TS, TS),
        (4, 12, "plain", "Na", True, "S4", TS, TS),
    ]
    df = spark.createDataFrame(rows, schemas.AUTH_TOKENS)
    path = new_work_dir(spark, "csv-test")
    write_csv(df, path)
    back = csv_scan(spark, path, schemas.AUTH_TOKENS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_csv_round_trip_of_the_token_table(spark, data_dir):
    src = SourceSet.parquet(spark, os.path.join(data_dir, "odd"))
    tokens = src.table("auth_tokens")
    path = new_work_dir(spark, "csv-odd")
    write_csv(tokens, path)
    back = csv_scan(spark, path, schemas.AUTH_TOKENS)
    assert back.exceptAll(tokens).count() == 0
    assert tokens.exceptAll(back).count() == 0


def test_union_shards_keeps_repeats_and_rejects_other_columns(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k bigint, v string")
    b = spark.createDataFrame([("y", 2)], "v string, k bigint")
    out = union_shards([a, b, a.where("false")], ["k", "v"])
    assert out.columns == ["k", "v"]
    assert sorted(map(tuple, out.collect())) == [(1, "x"), (1, "x"), (2, "y")]
    c = spark.createDataFrame([(1, "x")], "K bigint, v string")
    with pytest.raises(ValueError):
        union_shards([a, c], ["k", "v"])


def test_schema_check_passes_on_sources_and_catches_mismatch(spark, data_dir):
    found = quality.parquet_schemas(spark, os.path.join(data_dir, "sf0.001"))
    report = quality.schema_report_rows(found)
    assert all(r[4] for r in report)
    assert len(report) == sum(len(s.fields) for s in schemas.SOURCES.values())
    broken = dict(found)
    broken["accounts"] = spark.createDataFrame([], "client_id string, profits_started boolean") \
        .schema
    with pytest.raises(quality.SchemaMismatch):
        quality.require_declared_schemas(broken)
    rows = {(r[0], r[1]): r for r in quality.schema_report_rows(broken)}
    assert rows[("accounts", "client_id")][3] == "string"
    assert rows[("accounts", "created_at")][3] is None


def test_jdbc_scan_options_split_and_fetch():
    # Made-up connection details; nothing connects to them.
    conn = JdbcConnection("jdbc:postgresql://db.example/main", user="reader", password="pw")
    opts = table_scan_options(conn, "auth_tokens", "token_id", 1, 1000, 16, 500,
                              schemas.AUTH_TOKENS)
    assert opts["partitionColumn"] == "token_id"
    assert (opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == ("1", "1000", "16")
    assert opts["fetchsize"] == "500"
    assert opts["customSchema"].startswith("token_id BIGINT, client_id BIGINT")
    with pytest.raises(ValueError):
        table_scan_options(conn, "auth_tokens", "token_id", 1, None, 16)
    q = query_scan_options(conn, "SELECT 1 AS one")
    assert q["query"] == "SELECT 1 AS one" and "dbtable" not in q


def test_source_profile_on_odd_extract(spark, data_dir):
    src = SourceSet.parquet(spark, os.path.join(data_dir, "odd"))
    prof = {r["table_name"]: r for r in
            quality.source_profile({n: src.table(n) for n in src.names()}).collect()}
    for name in src.names():
        df = src.table(name)
        assert prof[name]["row_count"] == df.count()
        assert prof[name]["distinct_rows"] == df.distinct().count()


def test_bounds_query_text():
    from sellerkpi.sources.jdbc import bounds_query
    assert bounds_query("listings", "token_id") == \
        "SELECT MIN(token_id) AS lo, MAX(token_id) AS hi, COUNT(*) AS n FROM listings"


def test_split_query_scan_wraps_the_text_unchanged():
    from sellerkpi.sources.jdbc import SplitPlan
    # A made-up address; nothing connects to it.
    conn = JdbcConnection("jdbc:postgresql://db.example/main")
    query = "SELECT token_id, region FROM auth_tokens"
    opts = query_scan_options(conn, query, 100, "token_id",
                              SplitPlan(1, 10_000, 8))
    assert opts["dbtable"] == f"({query}) AS q"
    assert "query" not in opts and opts["partitionColumn"] == "token_id"
    assert opts["numPartitions"] == "8" and opts["fetchsize"] == "100"


def test_split_from_bounds():
    from sellerkpi.sources.jdbc import SplitPlan, split_from_bounds
    assert split_from_bounds(1, 5_000_000, 3_500_000) == SplitPlan(1, 5_000_001, 4)
    assert split_from_bounds(10, 10, 1) == SplitPlan(10, 11, 1)
    assert split_from_bounds(None, None, 0) is None
    assert split_from_bounds(0, 10**12, 10**11).num_partitions == 100_000


def test_databases_are_read_in_ranges_unless_told_otherwise(spark, monkeypatch):
    """Without a database: the bounds query and the reader are replaced."""
    from sellerkpi.sources import jdbc

    asked, scans = [], {}

    def query(session, connection, text, *rest):
        asked.append(text)
        return spark.createDataFrame([(5, 99, 2_500_000)], "lo long, hi long, n long")

    def scan(session, connection, table, schema, column, lower, upper, parts, fetch_size):
        scans[table] = (column, lower, upper, parts)
        return spark.createDataFrame([], schema)

    monkeypatch.setattr(jdbc, "jdbc_query_scan", query)
    monkeypatch.setattr(jdbc, "jdbc_table_scan", scan)
    places = {n: jdbc.JdbcConnection("jdbc:none") for n in ("main", "sales", "listings")}
    src = jdbc.jdbc_sources(spark, places, {"listings": "shop.listings"}, {"accounts": jdbc.SplitPlan(1, 9, 2)})
    for name in ("listings", "accounts"):
        src.table(name)
    assert scans == {"shop.listings": ("token_id", 5, 100, 3), "accounts": ("client_id", 1, 9, 2)}
    assert len(asked) == 1 and "shop.listings" in asked[0]
    assert src.live
