"""SQL over published lake tables by name, in a default database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Daily KPI overview: one row per date present in any of the three snapshot tables,
# with the stored token totals and user-property metrics of that date.
DAILY_KPI_OVERVIEW_SQL = """
WITH days AS (
  SELECT date FROM active_mws_tokens
  UNION SELECT date FROM inactive_mws_tokens
  UNION SELECT date FROM user_property
)
SELECT d.date,
       CAST(year(d.date) AS BIGINT) AS year,
       CAST(month(d.date) AS BIGINT) AS month,
       a.total_active_mws_tokens, a.users_with_active_tokens,
       i.total_inactive_mws_tokens, i.users_with_inactive_tokens,
       u.profit_started_rate, u.cogs_adoption, u.summary_email_subscriptions, u.avg_keyword
FROM days d
LEFT JOIN active_mws_tokens a ON a.date = d.date
LEFT JOIN inactive_mws_tokens i ON i.date = d.date
LEFT JOIN user_property u ON u.date = d.date
"""


def catalog_sql(spark: SparkSession, query: str, database: str | None = None) -> DataFrame:
    """Run Spark SQL ``query`` with ``database`` as the current database.

    Table names are resolved when the query is parsed and analysed, so the
    session's previous current database is restored before returning.
    """
    if database is None:
        return spark.sql(query)
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(query)
    finally:
        spark.catalog.setCurrentDatabase(previous)


def daily_kpi_overview(spark: SparkSession, database: str) -> DataFrame:
    """The daily KPI overview over the three snapshot tables of ``database``."""
    return catalog_sql(spark, DAILY_KPI_OVERVIEW_SQL, database)
