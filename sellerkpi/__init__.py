"""Seller KPI engine on Spark.

Daily product and customer KPIs for a seller-tools product, computed with Spark
DataFrames from operational extracts (API tokens, plan subscriptions, accounts,
monthly sales, notification settings, listings and the keyword tracker) and
published as typed, date-partitioned Parquet snapshot tables.

Subpackages:

* ``functions`` -- reusable column expressions (paid plan test, cost of goods,
  notification flag, snapshot stamp).
* ``sources`` -- readers for Parquet, JDBC, CSV and catalog tables, staging,
  schema checks and extract profiles.
* ``operators`` -- the KPI building blocks, each a function from DataFrames to a
  lazy DataFrame.
* ``plans`` -- the daily jobs, snapshot publishing and one report function per
  named query taking ``(spark, source_dir)``.
* ``streaming`` -- incremental versions of the KPIs over append-only streams.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
