"""Repair the turns of conversations at the least cost, by divide and conquer.

A sound conversation is an optional system turn and then user and assistant turns in alternation. What was last
emitted is one of four states. Each turn offers a few moves between states, each with a cost and a string of
edits. To choose among the cheapest ways, cost vectors run forward from the start and backward from the end and meet in
the middle; the best crossing splits the conversation into two smaller ones. Only the vectors of the meeting point are
kept. A forward vector also ranks the edit strings that lead to its states, which settles ties.

A long conversation is cut into blocks. A block is summed up as its cheapest moves between any two states, and
the same search over these summaries tells where the blocks start and end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored
from .ordered import BLOCK_BITS, ordered

#: States: nothing yet, system, user, assistant. A conversation may end in the first or the last.
START, SYSTEM, USER, ASSISTANT = range(4)
KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: Inserted turns that end a conversation in each state.
ENDING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
NAMES = {USER: "user", ASSISTANT: "assistant"}

#: A move: from state, to state, cost, and what orders it among moves from the same state.
Moves = Sequence[tuple[int, int, int, object]]


def _next(state: int) -> int:
    """The state behind a new user or assistant turn, whichever may follow."""
    return ASSISTANT if state == USER else USER


@lru_cache(None)
def turn_moves(code: str) -> Moves:
    """The cheapest move between each two states over one turn, for its code.

    A code is the letter of its role (s, u, a or x), in upper case if the turn is cut short, or ``-`` if it must go.
    """
    best = {}
    for start in range(4):
        state, before = start, ""
        for _ in range(3):
            after = {DELETE: state}
            if code != "-":
                after[REROLE] = _next(state)
                role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(code.lower())
                if role == SYSTEM and state == START or role == _next(state):
                    after[KEEP] = role
            for edit, end in after.items():
                cost = len(before) * COST[INSERT] + COST[edit] + (code.isupper() and edit != DELETE)
                best[start, end] = min(best.get((start, end), (math.inf, "")), (cost, before + edit))
            state, before = _next(state), before + INSERT
    return [(a, b, cost, edits) for (a, b), (cost, edits) in best.items()]


def forward(moves: Sequence[Moves], start: int) -> tuple[list, list]:
    """Least cost of each state behind all ``moves``, and the rank of its edits among the four states."""
    costs, ranks = [math.inf] * 4, [0] * 4
    costs[start] = 0
    for step in moves:
        best = [(math.inf, (4, ""))] * 4
        for a, b, cost, order in step:
            if costs[a] + cost <= best[b][0] and costs[a] < math.inf:
                best[b] = min(best[b], (costs[a] + cost, (ranks[a], order)))
        costs = [c for c, _ in best]
        # No edit string begins another one, so the first difference decides and ranks can be carried on.
        ranked = sorted((key, state) for state, (c, key) in enumerate(best) if c < math.inf)
        for rank, (_, state) in enumerate(ranked):
            ranks[state] = rank
    return costs, ranks


def backward(moves: Sequence[Moves], end: int) -> list:
    """Least cost from each state, before all ``moves``, to ``end``."""
    costs = [math.inf] * 4
    costs[end] = 0
    for step in reversed(moves):
        before = [math.inf] * 4
        for a, b, cost, _ in step:
            before[a] = min(before[a], cost + costs[b])
        costs = before
    return costs


def crossings(moves: Sequence[Moves], start: int, end: int) -> list[int]:
    """The states between ``moves`` on the cheapest way, ``start`` and ``end`` included."""
    if len(moves) < 2:
        return [start, end] if moves else [start]
    middle = len(moves) // 2
    (costs, ranks), rest = forward(moves[:middle], start), backward(moves[middle:], end)
    cross = min(range(4), key=lambda s: (costs[s] + rest[s], ranks[s]))
    return crossings(moves[:middle], start, cross)[:-1] + crossings(moves[middle:], cross, end)


def last_state(moves: Sequence[Moves]) -> tuple[int, int]:
    """Where the cheapest way is behind all ``moves``, and its cost with the inserted ending."""
    costs, ranks = forward(moves, START)
    total = [c + len(ENDING[s]) * COST[INSERT] for s, c in enumerate(costs)]
    end = min(range(4), key=lambda s: (total[s], ranks[s]))
    return end, total[end]


def block_moves(codes: str) -> Moves:
    """The moves of a whole block of turns."""
    moves = [turn_moves(c) for c in codes]
    found = [(a, *forward(moves, a)) for a in range(4)]
    return [(a, b, costs[b], ranks[b]) for a, costs, ranks in found for b in range(4) if costs[b] < math.inf]


def turn_edits(codes: str, start: int, end: int) -> list[str]:
    """The edits of each turn of a block between two states."""
    moves = [turn_moves(c) for c in codes]
    states = crossings(moves, start, end)
    return [next(e for x, y, _, e in step if (x, y) == (a, b)) for step, a, b in zip(moves, states, states[1:])]


def _marked(conversations: DataFrame, block_bits: int) -> DataFrame:
    """Ordered turns with their fault (blank, duplicate, truncated or NULL) and code."""
    text, role = (F.coalesce(F.col(c), F.lit(" ")) for c in ("text", "role"))
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"),
                                text.alias("text"))
    same = F.md5(F.concat(F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.lit(":"),
                          F.char_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))
    rows = ordered(rows.withColumn("_same", same), ["conv_id", F.col("turn").asc_nulls_first(), "role", "_same"],
                   "chat-turns", block_bits)
    again = rows.groupBy("_same").agg(F.min("_pos").alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    bare = F.regexp_replace("text", r"[\x20\x09-\x0D]+$", "")
    fault = F.when(bare == "", "blank").when(F.col("_pos") > F.col("_first"), "duplicate").when(
        ~F.substring(bare, -1, 1).isin(".", "!", "?"), "truncated")
    letter = F.substring("role", 1, 1)
    letter = F.when(letter.isin("s", "u", "a"), letter).otherwise("x")
    return rows.join(again, "_same", "left").withColumn("fault", fault).withColumn("_letter", letter).withColumn(
        "_code", F.when(F.col("fault").isin("blank", "duplicate"), "-").when(
            F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)).drop("_same", "_first", "_n")


def _in_order(order: str, value: str) -> Column:
    """Aggregate: the strings of ``value`` put together by ``order``."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, value))), lambda x: x[value]), "")


def repair_conversations(conversations: DataFrame, block_bits: int = BLOCK_BITS) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest edits that make every conversation sound: its edits, and a summary of each.

    ``conversations`` has conv_id, turn, role and text. The edits have one row per edit in order (``place``, ``step``):
    conv_id, place, step, edit (K keep, R change the role, D delete, I insert), turn, role, text and fault. Without
    the deleted ones they are the repaired conversations. The summary has conv_id, cost, audit (the edits in a string) and
    illegal (neighbours that may not follow each other), from the turns as they came.

    Turns are taken by ``turn``, NULL first, ties by role and text. NULL roles and texts are one space. NULL ids are one
    conversation. Each turn's first fault counts: blank, duplicate (an earlier turn has its role and text) or
    truncated (no ``.``, ``!`` or ``?`` at the end). Blank turns and duplicates are deleted. Roles are told by their first letter.
    Among equally cheap edits the least audit wins. Other columns are ignored, and an empty table gives no rows.
    """
    rows = stored(_marked(conversations, block_bits), "chat-faults")
    # Neighbours in a block that belong to one conversation; the first place names them.
    parts = rows.groupBy("conv_id", "_block").agg(
        F.min("_pos").alias("first"), _in_order("_pos", "_code").alias("codes"),
        _in_order("_pos", "_letter").alias("letters"))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moves = [[int(x) for m in block_moves(c) for x in m] for c in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(moves, pa.list_(pa.int64()))],
                                             ["conv_id", "first", "codes", "letters", "moves"])

    parts = stored(parts.select("conv_id", "first", "codes", "letters").mapInArrow(
        summarise, "conv_id long, first long, codes string, letters string, moves array<long>"), "chat-blocks")

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs, ways = [], []
            for blocks in batch.column(2).to_pylist():
                moves = [list(zip(*[iter(b["moves"])] * 4)) for b in blocks]
                end, cost = last_state(moves)
                states = crossings(moves, START, end)
                costs.append(cost)
                ways.append([{"first": b["first"], "start": s, "end": e, "last": i == len(blocks)}
                             for i, (b, s, e) in enumerate(zip(blocks, states, states[1:]), 1)])
            way = pa.struct([("first", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("last", pa.bool_())])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(costs, pa.int64()), pa.array(ways, pa.list_(way))],
                ["conv_id", "illegal", "cost", "ways"])

    # Here one row per block of a conversation meets.
    letters = _in_order("first", "letters")
    legal = F.size(F.regexp_extract_all(letters, F.lit("s(?=u)|u(?=a)|a(?=u)"), F.lit(0)))
    joined = stored(parts.groupBy("conv_id").agg(
        (F.sum(F.char_length("letters")) - 1 - legal).alias("illegal"),
        F.array_sort(F.collect_list(F.struct("first", "moves"))).alias("blocks")).mapInArrow(
        connect, "conv_id long, illegal long, cost long, ways array<struct<first:long,start:int,end:int,last:boolean>>"),
        "chat-ways")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = []
            for first, codes, start, end, last in zip(*(c.to_pylist() for c in batch.columns)):
                state = start
                edits = turn_edits(codes, start, end)
                if last:
                    edits[-1] += ENDING[end]
                for i, (code, some) in enumerate(zip(codes, edits)):
                    for step, e in enumerate(some):
                        if e != DELETE:
                            state = SYSTEM if e == KEEP and code in "sS" else _next(state)
                        done.append((first + i, step, e, NAMES[state] if e in (REROLE, INSERT) else None))
            columns = zip(*done) if done else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.string(), pa.string()))],
                ["place", "step", "edit", "new_role"])

    ways = joined.select(F.explode("ways").alias("w")).select("w.*")
    edits = parts.select("first", "codes").join(ways, "first").mapInArrow(
        edit, "place long, step int, edit string, new_role string")
    added = F.col("edit") == INSERT
    edits = stored(edits.join(rows.withColumnRenamed("_pos", "place"), "place").select(
        "conv_id", "place", "step", "edit", F.when(~added, F.col("turn")).alias("turn"),
        F.coalesce("new_role", "role").alias("role"), F.when(added, "").otherwise(F.col("text")).alias("text"),
        F.when(~added, F.col("fault")).alias("fault"), "_block"), "chat-edits")

    audits = edits.withColumn("_step", F.struct("place", "step")).groupBy("conv_id", "_block").agg(
        F.min("place").alias("first"), _in_order("_step", "edit").alias("audit")).groupBy("conv_id").agg(
        _in_order("first", "audit").alias("audit"))
    found = joined.select(F.col("conv_id").alias("_conv"), "cost", "illegal")
    return edits.drop("_block"), audits.join(found, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")
