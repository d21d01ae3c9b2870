"""Token and token-holder counts by status and region.

A token holder is a distinct (client_id, region) pair, NULLs equal. All counts
come from a single aggregate of ``auth_tokens`` grouped by (status, client_id,
region) -- one scan and one shuffle whose size is the number of pairs -- then
a global aggregate over those pairs. Counts are sums, so a status without rows
gives NULL counts rather than 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerkpi.functions.columns import REPORT_REGIONS
from sellerkpi.functions.stamp import (
    DEFAULT_REPORT_TZ,
    DEFAULT_SESSION_TZ,
    snapshot_stamp_columns,
)

STATUSES = (("active", True), ("inactive", False))


def token_holder_pairs(tokens: DataFrame) -> DataFrame:
    """One row per distinct (status, client_id, region) with a known status.

    ``token_rows`` counts input rows, repeats included; ``auth_rows`` those with
    an auth token.
    """
    return (
        tokens.where(F.col("status").isNotNull())
        .groupBy("status", "client_id", "region")
        .agg(F.count(F.lit(1)).alias("token_rows"), F.count("auth_token").alias("auth_rows"))
    )


def _status_measures(pairs: DataFrame) -> DataFrame:
    """Both statuses' token and holder counts as one row of sums over the pairs."""
    region_of = F.col("region")
    cols: list[Column] = []
    for label, value in STATUSES:
        of_status = F.col("status") == F.lit(value)

        def total(expr: Column, name: str) -> Column:
            return F.sum(F.when(of_status, expr)).cast("bigint").alias(f"{label}_{name}")

        cols.append(total(F.col("auth_rows"), "tokens"))
        cols.append(total(F.when(F.col("client_id").isNotNull(), 1).otherwise(0), "holders"))
        for region in REPORT_REGIONS:
            code = region.lower()
            in_region = region_of == F.lit(region)
            cols.append(total(F.when(in_region, F.col("token_rows")).otherwise(0), f"{code}_tokens"))
            cols.append(total(F.when(in_region, 1).otherwise(0), f"{code}_holders"))
    return pairs.agg(*cols)


MEASURES = ["tokens", "eu_tokens", "na_tokens", "fe_tokens",
            "holders", "eu_holders", "na_holders", "fe_holders"]


def status_counts(tokens: DataFrame) -> DataFrame:
    """One row per status (true, false): token counts and holder counts."""
    return status_counts_from_pairs(token_holder_pairs(tokens))


def status_counts_from_pairs(pairs: DataFrame) -> DataFrame:
    """:func:`status_counts` from (status, client_id, region, token_rows, auth_rows) rows."""
    row = _status_measures(pairs)
    per_status = [
        F.struct(F.lit(value).alias("status"),
                 *[F.col(f"{label}_{m}").alias(m) for m in MEASURES])
        for label, value in STATUSES
    ]
    return row.select(F.inline(F.array(*per_status)))


def token_counts(tokens: DataFrame) -> DataFrame:
    """Per status: tokens with an auth token, and token rows in EU, NA and FE."""
    # Rows need no grouping by holder for plain sums, so only one partial sum per task is shuffled.
    rows = tokens.where(F.col("status").isNotNull()).select(
        "status", "client_id", "region", F.lit(1).alias("token_rows"),
        F.col("auth_token").isNotNull().cast("int").alias("auth_rows"))
    return status_counts_from_pairs(rows).select(
        "status", "tokens", "eu_tokens", "na_tokens", "fe_tokens")


def token_holder_counts(tokens: DataFrame) -> DataFrame:
    """Per status: holders with a client, and holders in EU, NA and FE (NULL client included)."""
    return status_counts(tokens).select("status", "holders", "eu_holders", "na_holders",
                                        "fe_holders")


def token_snapshot_row(tokens: DataFrame, status: str, as_of: dt.date | str | None,
                       session_tz: str = DEFAULT_SESSION_TZ,
                       report_tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    """The one-row published snapshot for ``status`` ('active' or 'inactive')."""
    rows = tokens.where(F.col("status") == F.lit(status == "active"))
    counts = _status_measures(token_holder_pairs(rows))
    return _snapshot_from_measures(counts, status, as_of, session_tz, report_tz)


def _snapshot_from_measures(counts: DataFrame, status: str, as_of, session_tz: str,
                            report_tz: str) -> DataFrame:
    s = status
    cols = [
        F.col(f"{s}_tokens").alias(f"total_{s}_mws_tokens"),
        F.col(f"{s}_holders").alias(f"users_with_{s}_tokens"),
    ]
    for code in ("eu", "fe", "na"):
        cols.append(F.col(f"{s}_{code}_tokens").alias(f"{s}_{code}_tokens"))
        cols.append(F.col(f"{s}_{code}_holders").alias(f"users_with_{s}_{code}_tokens"))
    return counts.select(*cols, *snapshot_stamp_columns(as_of, session_tz, report_tz))


def active_token_snapshot(tokens: DataFrame, as_of=None, session_tz: str = DEFAULT_SESSION_TZ,
                          report_tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    """The published one-row snapshot of active tokens for ``as_of``."""
    return token_snapshot_row(tokens, "active", as_of, session_tz, report_tz)


def inactive_token_snapshot(tokens: DataFrame, as_of=None, session_tz: str = DEFAULT_SESSION_TZ,
                            report_tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    """The published one-row snapshot of inactive tokens for ``as_of``."""
    return token_snapshot_row(tokens, "inactive", as_of, session_tz, report_tz)


def status_measures(tokens: DataFrame) -> DataFrame:
    """One row with every status's token and holder counts (the shared aggregate)."""
    return _status_measures(token_holder_pairs(tokens))


def snapshots_from_measures(measures: DataFrame, as_of=None,
                            session_tz: str = DEFAULT_SESSION_TZ,
                            report_tz: str = DEFAULT_REPORT_TZ) -> dict[str, DataFrame]:
    """Both published snapshot rows from :func:`status_measures` output."""
    return {label: _snapshot_from_measures(measures, label, as_of, session_tz, report_tz)
            for label, _ in STATUSES}


def token_region_matrix(tokens: DataFrame) -> DataFrame:
    """Per stored (status, region) cell, NULLs included: rows, rows with auth, distinct
    non-null clients and rows without a client."""
    return tokens.groupBy("status", "region").agg(
        F.count(F.lit(1)).alias("token_rows"),
        F.count("auth_token").alias("tokens_with_auth"),
        F.count_distinct("client_id").alias("holders"),
        F.sum(F.when(F.col("client_id").isNull(), 1).otherwise(0)).cast("bigint")
        .alias("null_client_rows"),
    )


def approx_token_holders(tokens: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per status, HLL sketch estimates of the holder counts.

    Apache DataSketches HLL sketches (``hll_sketch_agg``) with 2^lg_config_k
    buckets: relative standard error about 1.04 / 2^(lg_config_k / 2), i.e. 0.8%
    at the default, and exact for small sets, where the sketch keeps a list of
    hashed items. One scan and a single-row aggregate of compact sketches: no
    shuffle by client. A pair is keyed by a 64-bit hash of (client_id, region),
    so the NULL client is a value of its own.
    """
    pair = F.xxhash64("client_id", "region")
    cols: list[Column] = []
    for label, value in STATUSES:
        of_status = F.col("status") == F.lit(value)
        seen = F.count(F.when(of_status, 1)) > 0

        def estimate(cond: Column, name: str) -> Column:
            sketch = F.hll_sketch_agg(F.when(of_status & cond, pair), lg_config_k)
            return F.when(seen, F.hll_sketch_estimate(sketch).cast("double")) \
                .alias(f"{label}_{name}")

        cols.append(estimate(F.col("client_id").isNotNull(), "holders"))
        for region in REPORT_REGIONS:
            cols.append(estimate(F.col("region") == F.lit(region), f"{region.lower()}_holders"))
    names = ["holders", "eu_holders", "na_holders", "fe_holders"]
    row = tokens.agg(*cols)
    per_status = [
        F.struct(F.lit(value).alias("status"), *[F.col(f"{label}_{n}").alias(n) for n in names])
        for label, value in STATUSES
    ]
    return row.select(F.inline(F.array(*per_status)))
