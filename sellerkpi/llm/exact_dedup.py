"""Exact deduplication by chunk recipes.

White space is removed and the rest is cut into chunks whose ends depend only on the characters
around them. A text's recipe is the ordered list of its chunks' identifiers. Texts are read
once and never shuffled; all comparing is done on recipes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored, text_or_empty

WHITE_SPACE = r"[ \t\n\x0B\f\r]+"
#: A chunk ends behind one of these pairs once it has 500 characters, at 4,000 at the latest.
CHUNK = r"(?s).{500,4000}?[aeiou0-9\p{Lo}][dstr.]|.{1,4000}"


def text_recipes(docs: DataFrame, keys: list[str]) -> DataFrame:
    """doc_id, length in characters, digest of the bare text, its chunks and ``keys``, per row."""
    bare = docs.select("doc_id", F.char_length(text_or_empty()).cast("long").alias("n_chars"),
                       F.regexp_replace(text_or_empty(), WHITE_SPACE, "").alias("bare"), *keys)
    chunks = F.transform(F.regexp_extract_all("bare", F.lit(CHUNK), F.lit(0)),
                         lambda c: F.struct(F.xxhash64(c).alias("id"), F.md5(c).alias("check")))
    return bare.select("doc_id", "n_chars", F.sha2(F.col("bare").cast("binary"), 256).alias("text_sha256"),
                       chunks.alias("chunks"), F.monotonically_increasing_id().alias("row"), *keys)


def exact_duplicates(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose texts are equal but for white space.

    Returns one row per row: doc_id, keep_id (the document that stays: the longest original text,
    then the smallest id), group_size, kept and text_sha256 (of the text without white space).
    NULL counts as the empty text, and all empty texts are one group. A NULL id counts as the
    smallest. Of repeated rows exactly one is kept. ``key`` names a column of ``docs`` to
    return as well; other columns are ignored.
    """
    keys = [key] if key else []
    rows = stored(text_recipes(docs, keys), "dedup-recipes")
    # An identifier is verified if only one chunk content bears it. Two in 2^64 meet by chance, so
    # this list is empty in practice; texts that hold such a chunk are told apart by digest.
    distinct = rows.select(F.explode("chunks").alias("c")).groupBy("c.id").agg(
        F.min("c.check").alias("low"), F.max("c.check").alias("high"))
    shared = [r["id"] for r in distinct.where("low <> high").select("id").collect()]
    recipe = F.col("chunks.id")
    doubt = F.when(F.arrays_overlap(recipe, F.array(*map(F.lit, shared))), F.col("text_sha256")) \
        if shared else F.lit(None).cast("string")
    rows = rows.select("doc_id", "n_chars", "text_sha256", "row", *keys,
                       F.struct(recipe.alias("ids"), F.coalesce(doubt, F.lit("")).alias("doubt")).alias("recipe"))
    # Stored first, the groups are a plain table, and Spark can split the rows of a very large group in the join.
    groups = stored(rows.groupBy("recipe").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct(-F.col("n_chars"), F.col("doc_id"), F.col("row"))).alias("keep")), "dedup-groups")
    return rows.join(groups, "recipe").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256", *keys)
