"""Physical plans: no cartesian products or nested-loop joins, filters and column pruning
reach the Parquet scans."""

import inspect
import os

import pytest

from sellerkpi.plans import reports

BATCH_REPORTS = [
    name for name, fn in inspect.getmembers(reports, inspect.isfunction)
    if fn.__module__ == reports.__name__ and not name.startswith("_")
    and name not in {"token_snapshot_job", "user_property_job", "source_staging_extract",
                     "sampled_cogs_adoption", "source_schema_check"}
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_cartesian_or_nested_loop_join(spark, data_dir, name):
    df = getattr(reports, name)(spark, os.path.join(data_dir, "sf0.01"))
    text = plan_text(df)
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = reports.cogs_adoption(spark, os.path.join(data_dir, "sf0.01"))
    df.collect()
    text = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "PushedFilters: [IsNotNull(is_active), EqualTo(is_active,true)" in text
    listing_schema = [line for line in text.splitlines()
                      if line.startswith("ReadSchema") and "product_cost" in line]
    assert listing_schema and "title" not in listing_schema[0] and "sku" not in listing_schema[0]
    assert "EqualTo(purchase_month,ScalarSubquery" in text


def _ancestors(tree: str, *markers: str) -> list[str]:
    """Operators above the first plan line containing every marker, nearest first."""
    lines = tree.splitlines()
    idx = next(i for i, line in enumerate(lines) if all(m in line for m in markers))

    def indent(line: str) -> int:
        return len(line) - len(line.lstrip(" :+-"))

    chain, level = [], indent(lines[idx])
    for line in reversed(lines[:idx]):
        if indent(line) < level:
            chain.append(line.strip(" :+-"))
            level = indent(line)
    return chain


@pytest.mark.parametrize("name", ["cogs_adoption", "token_cogs_profile", "seller_cogs_profile"])
def test_listings_are_reduced_per_token_before_any_shuffle(spark, data_dir, name):
    df = getattr(reports, name)(spark, os.path.join(data_dir, "sf0.01"))
    df.collect()
    tree = df._jdf.queryExecution().executedPlan().toString()
    chain = _ancestors(tree, "FileScan parquet", "product_cost")
    first_exchange = next(i for i, op in enumerate(chain) if "Exchange" in op)
    below = chain[:first_exchange]
    assert any("HashAggregate" in op and "partial_count" in op for op in below), chain


def test_token_counts_scan_tokens_once(spark, data_dir):
    df = reports.token_counts(spark, os.path.join(data_dir, "sf0.01"))
    tree = df._jdf.queryExecution().executedPlan().toString()
    assert tree.count("FileScan parquet") == 1
