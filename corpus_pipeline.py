"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir), with ``docs`` as read from Parquet files. All but the last return the rows of
``docs`` that stay, with their columns unchanged. ``run`` writes each stage's result to the cluster's shared folder and
reads it back, so a lost executor never costs more than one stage.

Rows are told apart by where they are stored, so rows that are repeated or share an id, or have none, are decided on one by one.
NULL texts count as empty, and empty texts are equal to each other. An empty table passes through every stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerkpi.llm.common import stored
from sellerkpi.llm.exact_dedup import exact_duplicates
from sellerkpi.llm.near_dedup import near_duplicates
from sellerkpi.llm.packing import pack_documents
from sellerkpi.llm.quality import quality_scores
from sellerkpi.llm.queries import HELD_OUT


def _kept(docs: DataFrame, decide: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``decide`` returns, given the rows and the name of their key.

    The key is the file and the place in it that a row was read from, under a name that ``docs`` lacks.
    """
    key = "_row"
    while key in docs.columns:
        key += "_"
    rows = docs.withColumn(key, F.concat_ws(":", "_metadata.row_index", "_metadata.file_path"))
    return rows.join(decide(rows, key).select(key), key, "left_semi").drop(key)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, learnt from the labels of ``sf_dir``."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _kept(docs, lambda rows, key: quality_scores(rows, labels, f"not ({HELD_OUT})", key=key).where("predicted = 1"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of texts that are equal but for white space."""
    return _kept(docs, lambda rows, key: exact_duplicates(rows, key=key).where("kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return _kept(docs, lambda rows, key: near_duplicates(rows, width=5, percent=80, key=key).where("kept"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the remaining documents into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", good_quality),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
