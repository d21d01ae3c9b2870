"""Keyword suggestions: phrases that other trackers of the same product use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keyword_suggestions(products: DataFrame, keywords: DataFrame, top: int = 10) -> DataFrame:
    """Up to ``top`` phrases per tracked product that products of the same asin track and it does not.

    Best are phrases that most of these twins track (twin_products), then those most tracked anywhere (all_products), then the
    lowest phrase_id. Products are never paired with their twins or with all their phrases. The phrases of an asin are placed
    in order once, and a product's suggestions are the first places that its own phrases leave free. These follow
    from counts, so each product looks up ``top`` places, however many twins it has.
    """
    owner = products.select("product_id", "asin")
    tracked = keywords.where(F.col("phrase_id").isNotNull()).select("product_id", "phrase_id").distinct() \
        .join(owner, "product_id")
    # A product does not track what is suggested to it, so counts over the whole asin are counts of its twins.
    counts = tracked.groupBy("asin", "phrase_id").agg(F.count(F.lit(1)).alias("twin_products"))
    everywhere = counts.groupBy("phrase_id").agg(F.sum("twin_products").alias("all_products"))
    best = Window.partitionBy("asin").orderBy(F.desc("twin_products"), F.desc("all_products"), "phrase_id")
    placed = counts.join(everywhere, "phrase_id").withColumn("place", F.row_number().over(best))

    own = tracked.join(placed.select("asin", "phrase_id", "place"), ["asin", "phrase_id"])
    # Free places before each of the product's own phrases.
    free = F.col("place") - F.row_number().over(Window.partitionBy("product_id").orderBy("place"))
    ranks = range(1, top + 1)
    passed = own.select("product_id", free.alias("free")).groupBy("product_id").agg(
        F.array(*(F.count_if(F.col("free") < rank) for rank in ranks)).alias("passed"))
    wanted = owner.join(passed, "product_id", "left").select(
        "product_id", "asin", F.posexplode(F.coalesce("passed", F.array(*(F.lit(0).cast("bigint") for _ in ranks)))))
    return wanted.select("product_id", "asin", (F.col("pos") + 1).cast("bigint").alias("rank"),
                         (F.col("pos") + 1 + F.col("col")).alias("place")) \
        .join(placed, ["asin", "place"]).select("product_id", "rank", "phrase_id", "twin_products", "all_products")
