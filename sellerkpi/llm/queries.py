"""The corpus operators applied to the tables of a folder, with production parameters.

Each function takes a session and a folder that holds Parquet tables (``documents.parquet`` and so
on). Tokenizer files are read from the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerkpi.session import new_work_dir

from .chat_repair import DELETE, INSERT, repair_conversations
from .chat_tree import format_conversations, read_conversations
from .clusters import cluster_vectors, described_clusters
from .common import stored, text_or_empty
from .exact_dedup import exact_duplicates
from .id_files import read_id_files, write_id_files
from .licences import scan_licences
from .near_dedup import near_duplicates
from .neighbours import nearest_neighbours
from .ordered import streamed_digests
from .packing import pack_documents
from .pieces import decode_pieces, encode_pieces
from .quality import quality_scores
from .sharding import shard_documents, write_shards

#: Documents whose labels are kept for measuring; the classifier never learns from them.
HELD_OUT = "crc32(cast(cast(doc_id as string) as binary)) % 3 = 1"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens; a checksum stands for each piece's ids."""
    pieces = pack_documents(_table(spark, sf_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each that stays."""
    return exact_duplicates(_table(spark, sf_dir, "documents"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents written to 24 shards of equal row counts, and what each shard holds."""
    placed = write_shards(shard_documents(_table(spark, sf_dir, "documents"), 24), new_work_dir(spark, "shards"))
    text = text_or_empty()
    return placed.select("doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of each document, and whether its label was held out."""
    scores = quality_scores(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"),
                            f"not ({HELD_OUT})")
    return scores.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", "predicted")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of each document, and the checksum of the text that they decode to."""
    model = _tokenizer("piece_bpe_32k.model")
    # Stored in between, so that a task never runs the encoder and the decoder side by side.
    ids = stored(encode_pieces(_table(spark, sf_dir, "documents"), model), "piece-ids")
    decoded = decode_pieces(ids, model)
    return decoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids",
                          F.crc32(F.col("text").cast("binary")).alias("text_crc32"))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence names and licence texts found in each document, without the places of the texts."""
    return scan_licences(_table(spark, sf_dir, "documents")).drop("matches")


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share most of their word pairs, and the one of each that stays."""
    return near_duplicates(_table(spark, sf_dir, "documents"), width=2)


def document_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids to binary files and list what the files hold."""
    folder = new_work_dir(spark, "id-files")
    write_id_files(_table(spark, sf_dir, "documents"), _tokenizer("word_bpe_49k.json"), folder, 1)
    return read_id_files(spark, folder)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth vector."""
    return nearest_neighbours(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def clustered_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All vectors in 16 clusters after three rounds, with the clusters' inertia."""
    return described_clusters(*cluster_vectors(_table(spark, sf_dir, "embeddings")))


def _beside(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on conv_id, NULL matching NULL."""
    right = right.withColumnRenamed("conv_id", "_conv")
    return left.join(right, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` as prefix trees, read them back and describe what was read."""
    tokenizer = _tokenizer("byte_bpe_50k.json")
    turns = stored(read_conversations(format_conversations(conversations, tokenizer), tokenizer), "chat-read")
    sizes = turns.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"), F.coalesce(F.sum(F.char_length("learnt")), F.lit(0)).cast("long").alias("loss_chars"),
        F.sum(F.char_length("formatted")).cast("long").alias("formatted_chars"))
    digests = streamed_digests(turns.select(
        "conv_id", "position", F.concat("role", F.lit("\n"), "text", F.lit("\n")).alias("turns_sha256"),
        F.col("learnt").alias("loss_sha256")), "conv_id", ["position"], ["turns_sha256", "loss_sha256"])
    return _beside(sizes, digests).select(
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Repair ``turns`` and describe, for every conv_id of ``conversations``, what was wrong and the result."""
    edits, costs = repair_conversations(turns)
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = turns.groupBy("conv_id").agg(F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"))
    faults = edits.where(F.col("edit") != INSERT).groupBy("conv_id").agg(
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")))
    digests = streamed_digests(edits.where(F.col("edit") != DELETE).select(
        "conv_id", "place", "step", F.concat("role", F.lit(":"), "text").alias("repaired_sha256")),
        "conv_id", ["place", "step"], ["repaired_sha256"], b"\n")
    out = conversations.select(F.col("conv_id").cast("long")).distinct()
    for part in (gaps, faults, costs, digests):
        out = _beside(out, part)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return out.select("conv_id", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts),
                      F.coalesce("audit", F.lit("")).alias("audit"),
                      F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
