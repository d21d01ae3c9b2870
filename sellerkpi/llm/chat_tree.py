"""Format conversations as prefix trees, so that shared beginnings are trained on once.

Conversations that begin with the same turns share these turns' nodes. A tree is written depth-first as one run of
tokens, each node once. Position ids count along a node's own path, and attention intervals name its ancestors'
tokens, so that each path is read like a conversation of its own.

Every turn is written as ``<|turn|>role<|text|>text<|end|>``. The three marks have token ids of their own, behind those of
the tokenizer. Control strings inside roles and texts get a backslash behind their first character, and one more if
they have some already, which can be undone exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored
from .ordered import BLOCK_BITS, ordered, running
from .tokens import tokenizer_text, word_tokenizer

MARKS = ("<|turn|>", "<|text|>", "<|end|>")
#: First character, backslashes and rest of what could pass for a control string of common chat templates.
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?SYS>|/?INST\])"
_ESCAPED = _CONTROL.replace(r"(\\*)", r"\\(\\*)")


def escaped(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


class ChatForest(NamedTuple):
    """Formatted conversations.

    ``turns`` has one row per node: tree, start (its first token's place in the tree), ids (little-endian 32-bit token
    ids), position (position id of its first token), loss_start and loss_end (the tokens to learn, counted from the node's
    first one; equal if there are none), branch (where its run of first children begins) and attends (intervals of
    places before the node that its tokens see). ``conversations`` has conv_id, tree and spans (the intervals that
    hold the conversation).
    """

    turns: DataFrame
    conversations: DataFrame


def _encoded(rows: DataFrame, tokenizer: str) -> DataFrame:
    """node -> node, ids, n_tokens, loss_start, loss_end; ``rows`` has node, role and text."""
    spec = tokenizer_text(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(spec)
        turn, text, end = range(first := encoder.library.get_vocab_size(), first + 3)
        for batch in batches:
            roles = batch.column(1).dictionary_encode()
            names = [np.array(encoder.library.encode(r, add_special_tokens=False).ids) for r in roles.dictionary.to_pylist()]
            learnt = [r == "assistant" for r in roles.dictionary.to_pylist()]
            which = roles.indices.to_pylist()
            for at, ids, bounds in encoder.encode(batch.column(2)):
                done = []
                for i, (a, b) in enumerate(zip(bounds, bounds[1:]), at):
                    name = names[which[i]]
                    whole = np.concatenate([[turn], name, [text], ids[a:b], [end]]).astype("<u4")
                    begin = len(name) + 2
                    done.append((whole.tobytes(), len(whole), begin, begin + (b - a if learnt[which[i]] else 0)))
                columns = zip(*done)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(done)), *(pa.array(c, t) for c, t in zip(
                        columns, (pa.binary(), pa.int64(), pa.int64(), pa.int64())))],
                    ["node", "ids", "n_tokens", "loss_start", "loss_end"])

    return rows.select("node", escaped(F.col("role")), escaped(F.col("text"))).mapInArrow(
        encode, "node long, ids binary, n_tokens long, loss_start long, loss_end long")


def format_conversations(conversations: DataFrame, tokenizer: str, block_bits: int = BLOCK_BITS) -> ChatForest:
    """Merge ``conversations`` (conv_id, turn, role, text) into prefix trees of tokens.

    Turns are taken by ``turn``, NULL first, ties by role and text. NULL roles and texts are empty, NULL ids are one conversation, and
    repeated rows are turns like any others. The texts of turns with the role "assistant" are to be learnt. Other
    columns are ignored, and an empty table gives no rows.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = conversations.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("chat"),
                                F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    same = F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))
    rows = ordered(rows.withColumn("same", same), ["chat", F.col("turn").asc_nulls_first(), "role", "same"],
                   "chat-turns", block_bits)

    # A path is known by two 64-bit digests of its turns and their places. Its first row names the node.
    turns = running(rows.select("chat", "same", "_pos", "_block"), "chat", {"depth": F.lit(1).cast("long")})
    turns = stored(running(turns, "chat", {}, {f"path{i}": F.xxhash64("depth", "same", F.lit(i)) for i in (1, 2)}), "chat-paths")
    nodes = turns.groupBy("path1", "path2").agg(F.min("_pos").alias("node"))
    turns = stored(turns.join(nodes, ["path1", "path2"]).select("chat", "depth", "node", "_pos", "_block"),
                   "chat-nodes")
    tokens = stored(_encoded(rows.withColumnRenamed("_pos", "node").join(
        turns.select("node").distinct(), "node", "left_semi"), tokenizer), "chat-tokens")

    # Conversations with the same last node are one leaf; the first of them stands for all.
    chats = turns.groupBy("chat").agg(F.max_by("node", "depth").alias("leaf"), F.min_by("node", "depth").alias("tree"))
    shown = chats.groupBy("leaf").agg(F.min("chat").alias("chat"), F.min("tree").alias("tree"))
    paths = turns.join(shown, "chat").join(tokens.select("node", "n_tokens"), "node")
    paths = stored(running(paths, "chat", {"position": F.col("n_tokens")}), "chat-positions")

    # Leaves are sorted by the nodes they chose wherever a path forks, so that each subtree's leaves are neighbours.
    parents = paths.select("chat", "node", (F.col("depth") + 1).alias("depth")).withColumnRenamed("node", "parent")
    links = stored(paths.select("chat", "node", "depth").join(parents, ["chat", "depth"], "left"), "chat-links")
    edges = links.select("node", "parent").distinct()
    forks = edges.where("parent is not null").groupBy("parent").count().where("count > 1").select("parent")
    choices = links.join(forks, "parent", "left_semi").select("chat", "depth", "node").union(
        links.where("parent is null").select("chat", "depth", "node"))
    keys = choices.groupBy("chat").agg(F.array_sort(F.collect_list(F.struct("depth", "node"))).alias("key"))
    leaves = ordered(keys, ["key", "chat"], "chat-leaves", block_bits).select("chat", F.col("_pos").alias("rank"))

    # Depth-first, a node comes with the first leaf below it, behind the nodes above it.
    paths = stored(paths.join(leaves, "chat"), "chat-ranked")
    placed = ordered(paths.groupBy("node").agg(
        F.min("rank").alias("run"), *(F.min(c).alias(c) for c in ("tree", "depth", "position", "n_tokens"))),
        ["tree", "run", "depth"], "chat-places", block_bits)
    placed = stored(running(placed, "tree", {"start": F.col("n_tokens")}), "chat-starts")

    # The nodes of a leaf's path that came with one run stand side by side.
    ends = placed.select("node", "run", "start", (F.col("start") + F.col("n_tokens")).alias("end"))
    spans = paths.select("rank", "node").join(ends, "node").groupBy("rank", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"))
    spans = stored(spans.groupBy("rank").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"), F.max("run").alias("run"),
        F.max("start").alias("branch")), "chat-spans")
    above = spans.where("run = rank").select("run", "branch", F.slice("spans", 1, F.size("spans") - 1).alias("above"))
    before = F.filter(F.array(F.struct(F.col("branch").alias("start"), F.col("start").alias("end"))),
                      lambda span: span["start"] < span["end"])
    out = placed.join(above, "run").join(tokens.drop("n_tokens"), "node").select(
        "tree", "start", "ids", "position", "loss_start", "loss_end", "branch", F.concat("above", before).alias("attends"))
    ranks = shown.select("leaf", "chat").join(leaves, "chat").select("leaf", "rank")
    whole = chats.join(ranks, "leaf").join(spans.select("rank", "spans"), "rank")
    return ChatForest(out, whole.select(F.expr("try_cast(chat as long)").alias("conv_id"), "tree", "spans"))


def read_conversations(forest: ChatForest, tokenizer: str) -> DataFrame:
    """Read the turns of every conversation back from its tokens.

    Returns conv_id, position, formatted (the turn with its marks), role, text and learnt (what the loss covers, NULL if
    nothing). Only the intervals of a conversation are read, in their order.
    """
    spec = tokenizer_text(tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = word_tokenizer(spec).library
        first = library.get_vocab_size()
        for batch in batches:
            parts, masked = [], []
            for ids, a, b in zip(*(c.to_pylist() for c in batch.columns[4:])):
                ids = np.frombuffer(ids, "<u4")
                marks = np.flatnonzero(ids >= first)
                parts += [ids[x + 1:y].tolist() for x, y in zip(marks, marks[1:])]
                masked.append(ids[a:b].tolist())
            texts = library.decode_batch([*parts, *masked], skip_special_tokens=False)
            roles, bodies, learnt = texts[:len(parts):2], texts[1:len(parts):2], texts[len(parts):]
            whole = [f"{MARKS[0]}{r}{MARKS[1]}{t}{MARKS[2]}" for r, t in zip(roles, bodies)]
            learnt = [t if ids else None for t, ids in zip(learnt, masked)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], *(pa.array(c, pa.string()) for c in (whole, roles, bodies, learnt))],
                ["tree", "branch", "start", "position", "formatted", "role", "text", "learnt"])

    turns = forest.turns.select("tree", "branch", "start", "position", "ids", "loss_start", "loss_end").mapInArrow(
        decode, "tree long, branch long, start long, position long, formatted string, role string, text string, learnt string")
    spans = forest.conversations.select("conv_id", "tree", F.explode("spans").alias("span")).select(
        "conv_id", "tree", F.col("span.start").alias("branch"), "span.end")
    return spans.join(turns, ["tree", "branch"]).where("start < end").select(
        "conv_id", "position", "formatted", *(unescaped(F.col(c)).alias(c) for c in ("role", "text", "learnt")))
