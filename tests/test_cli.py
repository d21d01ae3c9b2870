"""The command line runs both jobs and SQL over the published tables."""

import os

from sellerkpi.__main__ import main
from sellerkpi.session import new_work_dir


def test_cli_jobs_and_sql(spark, data_dir, capsys):
    work = new_work_dir(spark, "cli")
    db = "cli_" + work.rsplit("-", 1)[-1]
    sources = os.path.join(data_dir, "sf0.001")
    common = ["--sources", sources, "--output", work, "--database", db, "--as-of", "2025-01-10"]
    assert main(["token-snapshot", *common], spark) == 0
    assert main(["user-property", *common], spark) == 0
    assert main(["sql", "--database", db,
                 "SELECT date, count(*) AS n FROM user_property GROUP BY date"], spark) == 0
    out = capsys.readouterr().out
    assert "2025-01-09" in out
    assert spark.table(f"{db}.active_mws_tokens").count() == 1


def test_catalog_sql_leaves_the_current_database(spark, data_dir):
    from sellerkpi.plans.jobs import run_token_snapshot_job
    from sellerkpi.sources.catalog import catalog_sql

    work = new_work_dir(spark, "catalog")
    db = "cat_" + work.rsplit("-", 1)[-1]
    run_token_snapshot_job(spark, os.path.join(data_dir, "sf0.001"), "2025-01-10", work, db)
    before = spark.catalog.currentDatabase()
    df = catalog_sql(spark, "SELECT total_active_mws_tokens, date FROM active_mws_tokens", db)
    assert spark.catalog.currentDatabase() == before
    assert df.count() == 1
