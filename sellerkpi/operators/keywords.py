"""Keyword-tracker metrics: distinct tracked phrases per client.

Each client that tracks a product is one group (the NULL client is one group).
Its count is the number of distinct non-null phrase ids of keyword rows whose
product belongs to it; clients without phrases count 0. Keyword rows of
untracked products are ignored.

Plan: keyword rows join tracked products on the unique ``product_id`` (no
fan-out), then union with one phrase-less row per product so that every client
appears, then one exact distinct count per client. Spark plans the distinct
count as two aggregations -- shuffled on (client, phrase), then on client -- so
a client holding a large share of products is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def client_phrases(products: DataFrame, keywords: DataFrame) -> DataFrame:
    """(client_id, phrase_id) rows, plus (client_id, NULL) once per tracked product."""
    owner = products.select("product_id", "client_id")
    tracked = keywords.where(F.col("phrase_id").isNotNull()).select("product_id", "phrase_id") \
        .join(owner, "product_id", "inner").select("client_id", "phrase_id")
    every_client = owner.select("client_id", F.lit(None).cast("bigint").alias("phrase_id"))
    return tracked.unionByName(every_client)


def keywords_per_client(products: DataFrame, keywords: DataFrame) -> DataFrame:
    """One row per tracking client: ``keywords`` = distinct phrases, 0 when none."""
    return client_phrases(products, keywords).groupBy("client_id") \
        .agg(F.count_distinct("phrase_id").alias("keywords"))


def avg_keyword(products: DataFrame, keywords: DataFrame) -> DataFrame:
    """One row: the unweighted mean of distinct phrases per client, as a double."""
    return keywords_per_client(products, keywords) \
        .agg(F.avg("keywords").cast("double").alias("avg_keyword"))


def keyword_count_histogram(products: DataFrame, keywords: DataFrame) -> DataFrame:
    """How many clients track each number of distinct phrases."""
    return keywords_per_client(products, keywords).groupBy("keywords") \
        .agg(F.count(F.lit(1)).alias("clients"))


def approx_keywords_per_client(products: DataFrame, keywords: DataFrame,
                               lg_config_k: int = 14) -> DataFrame:
    """HLL sketch estimate of distinct phrases per client.

    Apache DataSketches HLL (``hll_sketch_agg``): a small client's sketch is a
    short list of hashed phrases, so its estimate is exact and its buffer small;
    a large client's sketch has at most 2^lg_config_k buckets (relative standard
    error about 0.8% at the default). One shuffle keyed by client carries the
    partial sketches instead of every distinct (client, phrase) pair. Clients
    without phrases get exactly 0.
    """
    sketch = F.hll_sketch_agg("phrase_id", lg_config_k)
    return client_phrases(products, keywords).groupBy("client_id") \
        .agg(F.hll_sketch_estimate(sketch).cast("double").alias("keywords"))


def approx_avg_keyword(products: DataFrame, keywords: DataFrame,
                       lg_config_k: int = 14) -> DataFrame:
    """Mean of the per-client estimates of :func:`approx_keywords_per_client`."""
    return approx_keywords_per_client(products, keywords, lg_config_k) \
        .agg(F.avg("keywords").cast("double").alias("avg_keyword"))
