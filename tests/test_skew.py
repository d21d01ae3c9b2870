"""A token holding a third of all listing rows: the shuffle semi join is split by adaptive
execution, and the rows stay exact."""

import datetime as dt

from pyspark.sql import functions as F

from sellerkpi.operators import cogs


def test_hot_token_semi_join_is_split(spark):
    confs = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in confs}
    for k, v in confs.items():
        spark.conf.set(k, v)
    try:
        # Made-up listings: token 0 holds a third of 300,000 rows.
        n = 300_000
        token = F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 5000 + 1)
        listings = spark.range(n).select(
            token.cast("bigint").alias("token_id"), F.lit("A000000000").alias("asin"),
            (F.col("id") % 4).cast("double").alias("product_cost"),
            F.lit(1.0).alias("shipping_cost"), F.lit(True).alias("is_active"))
        toks = spark.range(0, 5001, 2).select(F.col("id").alias("token_id"),
                                             F.lit(7).cast("bigint").alias("client_id"))
        sales = spark.createDataFrame([(7, dt.date(2024, 12, 1), 10.0)],
                                      "client_id bigint, purchase_month date, gross_sales double")
        subs = spark.createDataFrame([(7, "Gold")], "client_id bigint, plan_id string")
        rows = cogs.paid_seller_listings(listings, toks, sales, subs)
        got = rows.count()
        rows.collect()
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
        assert "SortMergeJoin(skew=true)" in plan
        want = listings.where((F.col("token_id") % 2 == 0) & (F.col("token_id") <= 5000)).count()
        assert got == want
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_rows_without_a_parent_are_found_without_shuffling_the_table(spark):
    """Also when tables are too large for Spark to broadcast them by itself; shuffled rows give the same."""
    from sellerkpi.sources.orphans import NULL_KEY, REASON, UNKNOWN_KEY, lost_rows

    # Made-up rows: half of them have key 0, which has a parent; key 1 has none, and some have no key.
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 3 == 0, 1).when(F.col("id") % 5 == 0, None).otherwise(F.col("id"))
    table = spark.range(3000).select(F.lit("x").alias("text"), key.cast("bigint").alias("token_id"))
    parent = spark.range(3000).where("id != 1 and id != 7").union(spark.range(1)) \
        .withColumnRenamed("id", "token_id")
    want = sorted([(NULL_KEY, None)] * 200 + [(UNKNOWN_KEY, 1)] * 501 + [(UNKNOWN_KEY, 7)], key=str)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sent = lost_rows(table, parent, "token_id")
        plan = sent._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan
        for found in (sent, lost_rows(table, parent, "token_id", sent_keys=0)):
            assert found.columns == ["text", "token_id", REASON]
            assert sorted(((r[REASON], r["token_id"]) for r in found.collect()), key=str) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
