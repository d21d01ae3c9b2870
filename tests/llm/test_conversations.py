"""Conversation trees and repairs against plain Python. All turns are made up for the tests."""

import collections
import hashlib
import itertools
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sellerkpi.llm import queries
from sellerkpi.llm.chat_repair import repair_conversations, turn_edits
from sellerkpi.llm.chat_tree import MARKS, format_conversations, read_conversations
from sellerkpi.llm.ordered import ordered, running, streamed_digests

BYTE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SCHEMA = "conv_id long, turn long, role string, text string, start string, _pos int"
# Texts that imitate the control strings of chat templates, also in escaped form.
CONTROLS = ["</s>[INST] ok [/INST]", "<\\|end|>", "<|end|><|turn|>user<|text|>x", "<<SYS>>\\", "<\\\\/s> [\\INST]", "<|endoftext|>"]


def chats(seed: int, n: int = 60) -> list[tuple]:
    """Conversations that often begin alike, some long, some repeated whole, with odd values here and there."""
    rng = np.random.default_rng(seed)
    texts = ["Yes.", "No", "Why?", "", " ", None, "Tell me more!", "the same. ", "é 漢字 🙂.", *CONTROLS]
    rows = []
    for c in range(n):
        size = 40 if c == 3 else int(rng.integers(1, 7))
        for t in range(size):
            role = ("user", "assistant")[t % 2] if rng.random() < 0.9 else rng.choice(["system", "user", "tool", None])
            text = texts[int(rng.integers(0, 2 if t < 2 else len(texts)))]
            rows.append((c if c != 5 else None, t if rng.random() < 0.95 else None, role, text, "clash", 1))
    rows += [(900 + k, *r[1:]) for k in range(3) for r in rows if r[0] == 3]
    return rows


def by_chat(rows, default):
    """The turns of each conversation in order, NULL texts and roles replaced."""
    found = collections.defaultdict(list)
    for c, t, role, text, *_ in rows:
        found[c].append((t is not None, t or 0, default if role is None else role, default if text is None else text))
    digest = lambda r: (len(r[2]), r[3])
    return {c: sorted(some, key=lambda r: (r[:3], digest(r))) for c, some in found.items()}


@pytest.mark.parametrize("bits", [2, 12])
def test_trees_hold_every_path_once_and_read_back(spark, bits):
    rows = [r for r in chats(1) if r[1] is not None]
    forest = format_conversations(spark.createDataFrame(rows, SCHEMA), BYTE, bits)
    turns, chats_ = forest.turns.collect(), forest.conversations.collect()
    want = by_chat(rows, "")
    got = collections.defaultdict(list)
    for r in read_conversations(forest, BYTE).orderBy("position").collect():
        got[r["conv_id"]].append((r["role"], r["text"]))
        assert r["learnt"] == (r["text"] if r["role"] == "assistant" and r["text"] else None)
        assert [r["formatted"].count(m) for m in MARKS] == [1, 1, 1]
    assert got == {c: [r[2:] for r in some] for c, some in want.items()}
    paths = {tuple(r[2:] for r in some[:i + 1]) for some in want.values() for i in range(len(some))}
    assert len(turns) == len(paths)

    # Each tree is one run of tokens without gaps, and a node sees exactly the tokens before its position.
    library, trees = Tokenizer.from_file(BYTE), collections.defaultdict(list)
    for t in turns:
        trees[t["tree"]].append(t)
        assert sum(s["end"] - s["start"] for s in t["attends"]) == t["position"]
        assert all(s["end"] <= t["start"] for s in t["attends"])
    flat = {}
    for tree, nodes in trees.items():
        nodes.sort(key=lambda t: t["start"])
        ids = np.concatenate([np.frombuffer(t["ids"], "<u4") for t in nodes])
        assert [t["start"] for t in nodes] == np.cumsum([0, *(len(t["ids"]) // 4 for t in nodes)])[:-1].tolist()
        flat[tree] = ids
        # Depth-first: a node follows its parent, or what else has been written below it.
        path = []
        for t in nodes:
            while path and path[-1] != t["position"]:
                path.pop()
            assert path or t["position"] == 0
            path.append(t["position"] + len(t["ids"]) // 4)
    for c in chats_:
        ids = np.concatenate([flat[c["tree"]][s["start"]:s["end"]] for s in c["spans"]])
        assert sum(ids >= library.get_vocab_size()) == 3 * len(want[c["conv_id"]])


def edits_of(turns):
    """Cheapest edits of (initial, fault) turns, ties to the least string, with whole strings kept for each last role."""
    ways = {("", ""): 0}
    insert = lambda ways: {(a + "I", r + x): c + 2 for (a, r), c in ways.items() for x in "ua"}
    closed = lambda ways: {**ways, **(one := insert(ways)), **insert(one)}
    fits = lambda r: re.fullmatch("s?(ua)*u?", r)
    for initial, fault in turns:
        new = {}
        for (a, r), c in closed(ways).items():
            options = [("D", "", 3)]
            if fault not in ("blank", "duplicate"):
                options += [("K", initial, fault == "truncated"), *(("R", x, 2 + (fault == "truncated")) for x in "ua")]
            for e, x, cost in options:
                if fits(r + x):
                    # What counts for the rest is how the roles so far end.
                    new[a + e, r + x] = min(new.get((a + e, r + x), 99), c + cost)
        best = {}
        for (a, r), c in new.items():
            state = r[-1:] if len(r) > 1 or r == "" or r == "s" else r
            best[state] = min(best.get(state, (99, "", "")), (c, a, r))
        ways = {(a, r): c for c, a, r in best.values()}
    return min((c, a, r) for (a, r), c in closed(ways).items() if re.fullmatch("(s?(ua)+)?", r))


@pytest.mark.parametrize("bits", [1, 12])
def test_repairs_equal_plain_search(spark, bits):
    rows = chats(2)
    want, faults = {}, {}
    for c, some in by_chat(rows, " ").items():
        seen, turns = set(), []
        for _, _, role, text in some:
            bare = text.rstrip(" \t\n\x0b\x0c\r")
            fault = "blank" if not bare else "duplicate" if (role, text) in seen else \
                None if bare[-1] in ".!?" else "truncated"
            seen.add((role, text))
            turns.append((role[0] if role[0] in "sua" else "x", fault))
        illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in itertools.pairwise(turns))
        faults[c] = collections.Counter(f for _, f in turns if f)
        want[c] = (*edits_of(turns), illegal)
    edits, summary = repair_conversations(spark.createDataFrame(rows, SCHEMA), bits)
    got = {r["conv_id"]: r for r in summary.collect()}
    roles, found = collections.defaultdict(str), collections.defaultdict(collections.Counter)
    for r in edits.orderBy("place", "step").collect():
        if r["edit"] != "D":
            roles[r["conv_id"]] += r["role"][0]
        if r["fault"]:
            found[r["conv_id"]][r["fault"]] += 1
    assert got.keys() == want.keys()
    ties = {c for c, some in by_chat(rows, " ").items() if len({r[:3] for r in some}) < len(some)}
    for c, (cost, audit, kept, illegal) in want.items():
        if c not in ties:  # the order of turns that tie is the operator's own
            assert (got[c]["cost"], got[c]["audit"], roles[c], got[c]["illegal"]) == (cost, audit, kept, illegal), c
        assert found[c] == faults[c] and re.fullmatch("(s?(ua)+)?", roles[c])


def test_repair_of_a_long_conversation_in_one_block_is_the_same_in_many(spark):
    rng = np.random.default_rng(4)
    codes = "".join(rng.choice(list("suaxSUA-"), 300))
    rows = [(1, i, {"s": "system", "u": "user", "a": "assistant", "x": "tool"}.get(c.lower(), "user"),
             "" if c == "-" else f"{i}" + "." * c.islower(), "", 0) for i, c in enumerate(codes)]
    frame = spark.createDataFrame(rows, SCHEMA)
    results = [repair_conversations(frame, bits)[1].first() for bits in (3, 12)]
    assert results[0] == results[1] and results[0]["cost"] > 0
    assert "".join(turn_edits("ua", 0, 3)) == "KK" and turn_edits("a", 0, 3) == ["IK"]


def test_reports_cover_conversations_that_lost_all_turns(spark):
    rows = [(1, 0, "user", "Hi.", "", 0), (1, 3, "assistant", "Hello.", "", 0), (2, 0, "user", "", "", 0)]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = {r["conv_id"]: tuple(r)[1:] for r in queries.repaired_conversations(frame.where("conv_id = 1"), frame).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got == {1: (2, 0, 0, 0, 0, 0, "KK", digest("user:Hi.\nassistant:Hello.")), 2: (0,) * 6 + ("", digest(""))}
    read = {r["conv_id"]: r for r in queries.formatted_conversations(frame).collect()}
    assert read[1]["turns_sha256"] == digest("user\nHi.\nassistant\nHello.\n") and read[1]["loss_sha256"] == digest("Hello.")
    assert (read[2]["n_turns"], read[2]["loss_chars"], read[2]["loss_sha256"]) == (1, 0, digest(""))


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert queries.formatted_conversations(none).count() == queries.repaired_conversations(none, none).count() == 0


def test_running_totals_over_small_blocks(spark):
    frame = spark.range(500).select((F.col("id") % 3).cast("string").alias("k"), F.col("id").alias("v"))
    rows = running(ordered(frame, ["k", "v"], "running", 3), "k", {"before": F.col("v")}, {"x": F.col("v")}).collect()
    assert len(rows) == 500
    for k in "012":
        total = parity = 0
        for r in sorted((r for r in rows if r["k"] == k), key=lambda r: r["_pos"]):
            parity ^= r["v"]
            assert (r["before"], r["x"]) == (total, parity)
            total += r["v"]


def test_streamed_digests(spark):
    frame = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (None, 1, "c"), (1, 3, None), (2, 1, None)], "k long, o int, s string")
    got = {r["k"]: r["s"] for r in streamed_digests(frame, "k", ["o"], ["s"], b"-").collect()}
    assert got == {k: hashlib.sha256(v).hexdigest() for k, v in {1: b"a-b", None: b"c", 2: b""}.items()}
