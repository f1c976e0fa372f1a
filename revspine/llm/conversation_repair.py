"""Faults in chat transcripts, and the cheapest edits that make them well formed.

A well-formed conversation is empty, or an optional system turn followed by
user and assistant turns in pairs. Turns may be kept, get another role, be
deleted, or be inserted. The cheapest edits are a shortest path through four
states (nothing yet, after system, after user, after assistant).

The path is found with tables over blocks of turns. What remains to be paid from
each state is a vector of four costs; less its smallest entry, it takes few
values. A table says for every such vector and every block of ``BLOCK`` turns what
the vector before the block is, so a conversation is walked backward by
lookups, block by block. The edits follow forward: each block is expanded once more,
with the vector known behind it, and of equally cheap edits the first in the
alphabet wins.

Conversations are cut into segments of at most 65,536 turns, so a huge one is
spread over tasks. A segment is summed up by the costs between its ends; only these
sums of a conversation meet in one row.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revspine.llm.storage import stored
from revspine.llm.texts import limit_batches

DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
BLOCK = 3
NEVER = 1 << 40

# A turn's letter: its role (system, user, assistant, other), as a capital if it breaks off.
TURNS = "suaxSUAX-"
# Turns that must go keep their role in these letters; for the edits they are all the same.
DOOMED = "ijkl"
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
KEPT = {"s": {START: AFTER_SYSTEM}, "u": dict.fromkeys((START, AFTER_SYSTEM, AFTER_ASSISTANT), AFTER_USER),
        "a": {AFTER_USER: AFTER_ASSISTANT}}
# The state after a new or renamed turn, which is whatever may follow.
FOLLOWS = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
END = (0, 2 * INSERT, INSERT, 0)

# Edits as letters: K keep, D delete, u and a rename to user and assistant, U and A insert them.
RENAMED, INSERTED = {AFTER_USER: "u", AFTER_ASSISTANT: "a"}, {AFTER_USER: "U", AFTER_ASSISTANT: "A"}
TOKEN = "[UA]*[KDua](?:[UA]+$)?"


def edits(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """``(edit, cost, next state)`` of what may be done with a turn, alphabetically by the edits' initials."""
    yield "D", DELETE, state
    if turn == "-":
        return
    broken = TRUNCATED * turn.isupper()
    if state in KEPT.get(turn.lower(), {}):
        yield "K", broken, KEPT[turn.lower()][state]
    yield RENAMED[FOLLOWS[state]], REROLE + broken, FOLLOWS[state]


def before(turn: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """What remains to be paid from each state before a turn, given the same behind it."""
    costs = [min(cost + after[to] for _, cost, to in edits(turn, state)) for state in range(4)]
    for _ in range(3):
        costs = [min(costs[state], INSERT + costs[FOLLOWS[state]]) for state in range(4)]
    return tuple(min(c, NEVER) for c in costs)


def reduced(costs: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    least = min(costs)
    return tuple(NEVER if c >= NEVER else c - least for c in costs), least


@functools.cache
def tables() -> tuple[dict[tuple[int, ...], int], list[tuple[int, ...]], list[np.ndarray], list[np.ndarray]]:
    """All cost vectors with their numbers, and for blocks of 0 to ``BLOCK`` turns the vector before and the cost.

    A block's number reads its letters as digits, the first turn as the highest.
    """
    units = [tuple(NEVER * (i != k) for i in range(4)) for k in range(4)]
    vectors = [*units, reduced(END)[0]]
    number = {v: i for i, v in enumerate(vectors)}
    steps = []
    for vector in vectors:  # grows while new vectors turn up
        row = [reduced(before(turn, vector)) for turn in TURNS]
        for found, _ in row:
            if found not in number:
                number[found] = len(vectors)
                vectors.append(found)
        steps.append([(number[found], cost) for found, cost in row])
    step, cost = np.moveaxis(np.array(steps), 2, 0)
    to, paid = [np.arange(len(vectors))[:, None]], [np.zeros((len(vectors), 1), int)]
    for _ in range(BLOCK):
        last, so_far = to[-1], paid[-1]
        to.append(np.moveaxis(step[last], 2, 1).reshape(len(vectors), -1))
        paid.append(np.moveaxis(cost[last] + so_far[:, :, None], 2, 1).reshape(len(vectors), -1))
    return number, vectors, [t.tolist() for t in to], [p.tolist() for p in paid]


@functools.cache
def block_number(turns: str) -> int:
    return functools.reduce(lambda n, turn: n * len(TURNS) + TURNS.index(turn), turns, 0)


def blocks(turns: str) -> list[str]:
    return [turns[i:i + BLOCK] for i in range(0, len(turns), BLOCK)]


def backward(turns: str, vector: int) -> tuple[list[int], int]:
    """The numbers of the cost vectors before each block and behind the last one, and what was taken off them."""
    _, _, to, paid = tables()
    passed, total = [vector], 0
    for block in reversed(blocks(turns)):
        n = block_number(block)
        total += paid[len(block)][vector][n]
        vector = to[len(block)][vector][n]
        passed.append(vector)
    return passed[::-1], total


def through(turns: str) -> list[int]:
    """The cheapest way through a segment from each state (rows) to each state (columns), as 16 numbers."""
    vectors, columns = tables()[1], []
    for state in range(4):
        passed, total = backward(turns, state)
        columns.append([min(c + total, NEVER) for c in vectors[passed[0]]])
    return [columns[to][state] for state in range(4) for to in range(4)]


@functools.lru_cache(1 << 18)
def expanded(turns: str, vector: int, state: int) -> tuple[str, int]:
    """The edits of one block from a state, given the cost vector behind it, and the state reached."""
    costs = [tables()[1][vector]]
    for turn in reversed(turns):
        costs.append(before(turn, costs[-1]))
    costs.reverse()
    done = ""
    for i, turn in enumerate(turns):
        while True:
            options = [(edit, to, cost + costs[i + 1][to]) for edit, cost, to in edits(turn, state)]
            options.insert(1, (INSERTED[FOLLOWS[state]], FOLLOWS[state], INSERT + costs[i][FOLLOWS[state]]))
            edit, state = next((edit, to) for edit, to, cost in options if cost == costs[i][state])
            done += edit
            if edit not in "UA":
                break
    return done, state


def traced(turns: str, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The edits of a segment from a state, given what remains to be paid behind it, and the state reached."""
    passed, _ = backward(turns, tables()[0][reduced(after)[0]])
    done = []
    for block, vector in zip(blocks(turns), passed[1:]):
        made, state = expanded(block, vector, state)
        done.append(made)
    return "".join(done), state


def remaining(segments: list[np.ndarray]) -> list[list[int]]:
    """What remains to be paid behind each segment of a conversation, and before the first one as the last entry."""
    after = [list(END)]
    for costs in reversed(segments):
        after.append([min(min(costs[4 * s + t] + after[-1][t] for t in range(4)), NEVER) for s in range(4)])
    return after[-2::-1] + after[-1:]  # the last entry is what the whole conversation costs


def one_text(column: Column) -> Column:
    """The column with null as one space."""
    return F.coalesce(column, F.lit(" "))


def numbered(turns: DataFrame) -> DataFrame:
    """The turns in order with a rising number ``at``, stored; huge conversations spread over tasks.

    Turns with the same number go by role, then text; those without a number come first.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), one_text(F.col("role")).alias("role"),
                        one_text(F.col("text")).alias("text"))
    return stored(rows.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(32))).sortWithinPartitions(
        "conv_id", "turn", "role", "text").withColumn("at", F.monotonically_increasing_id()), "turns")


def find_faults(rows: DataFrame) -> DataFrame:
    """``conv_id, turn, at, initial, fault`` of numbered turns; ``fault`` is blank, duplicate, truncated or null."""
    last = F.substring(F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", ""), -1, 1)
    narrow = rows.select("conv_id", "turn", "at", "role", F.md5("text").alias("digest"), last.alias("last"))
    first = narrow.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    return narrow.join(first, "at", "left").select("conv_id", "turn", "at", F.left("role", F.lit(1)).alias("initial"),
                                                   fault.alias("fault"))


LEGAL = "(?=su|ua|au)"


def find_edits(faults: DataFrame) -> DataFrame:
    """The cheapest edits, per segment of a conversation: ``conv_id, key, ats, edits, n_turns, n_legal, cost``.

    ``ats`` numbers the segment's turns, and ``edits`` has one text per turn: what is
    inserted before it, its own edit, and for a conversation's last turn what follows
    it. ``key`` orders the segments. A conversation's first segment also has the
    cost of all its edits, and how many turns may follow their predecessor as they are.
    """
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), F.translate(known, "suax", DOOMED))
              .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    letters = F.array_join("turns.letter", "")
    segments = stored(faults.groupBy("conv_id", F.shiftright("at", 16)).agg(
        F.min("at").alias("key"), F.sort_array(F.collect_list(F.struct("at", letter.alias("letter")))).alias("turns")).select(
        "conv_id", "key", F.col("turns.at").alias("ats"), F.translate(letters, DOOMED, "----").alias("turns"),
        F.translate(F.lower(letters), DOOMED, "suax").alias("roles")), "segments")

    ways = F.pandas_udf(lambda turns: turns.map(through), "array<long>")
    behind = F.pandas_udf(lambda segments: segments.map(remaining), "array<array<long>>")
    sums = segments.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "key", ways("turns").alias("ways"), F.left("roles", F.lit(1)).alias("first"), F.right("roles", F.lit(1)).alias("last"),
        F.regexp_count("roles", F.lit(LEGAL)).alias("legal")))).alias("all"))
    joints = F.array_join(F.transform("all", lambda x: F.concat(x["first"], F.lit(" "), x["last"])), "")
    ends = sums.select("all.key", behind("all.ways").alias("behind"), (
        F.aggregate("all.legal", F.lit(0), lambda n, x: n + x) + F.regexp_count(joints, F.lit(LEGAL))).alias("legal"))
    first, last = F.col("i") == 0, F.col("i") == F.size("behind") - 2
    ends = ends.select(F.posexplode("key").alias("i", "key"), "behind", "legal").select(
        "key", F.get("behind", F.col("i")).alias("behind"), last.alias("last"), F.when(first, F.col("legal")).alias("n_legal"),
        F.when(first, F.element_at(F.element_at("behind", -1), 1)).alias("cost"))

    @F.pandas_udf("array<struct<edits: string, state: int>>")
    def from_each_state(turns: pd.Series, behind: pd.Series) -> pd.Series:
        return pd.Series([[traced(t, tuple(map(int, b)), state) for state in range(4)] for t, b in zip(turns, behind)])

    paths = stored(segments.join(ends, "key").select(
        "conv_id", "key", "ats", "last", "n_legal", "cost", from_each_state("turns", "behind").alias("paths")), "paths")
    states = F.aggregate("all.states", F.array(F.lit(START)), lambda passed, to: F.concat(
        passed, F.array(F.get(to, F.element_at(passed, -1)))))
    entered = paths.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "key", F.col("paths.state").alias("states")))).alias("all")).select(
        F.explode(F.arrays_zip("all.key", states.alias("state"))).alias("x")).select("x.key", "x.state").where("key is not null")
    path = F.get("paths", F.col("state"))
    missing = F.when(F.col("last"), F.get(F.array(*map(F.lit, ("", "UA", "A", ""))), path["state"])).otherwise("")
    return paths.join(entered, "key").select(
        "conv_id", "key", "ats", F.regexp_extract_all(F.concat(path["edits"], missing), F.lit(TOKEN), F.lit(0)).alias("edits"),
        F.size("ats").cast("long").alias("n_turns"), "n_legal", "cost")


def edited_turns(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns that the edits leave or insert: ``conv_id, at, i, role, text``, in order of ``at, i``."""
    each = edits.select(F.explode(F.arrays_zip("ats", "edits")).alias("x")).select("x.ats", "x.edits").where("edits <> 'D'")
    made = rows.join(each, rows["at"] == each["ats"]).select("conv_id", "at", "role", "text", F.posexplode(
        F.split("edits", "")).alias("i", "edit")).where("edit not in ('D', '')")
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.lower("edit") == "u", "user").otherwise("assistant")
    return made.select("conv_id", "at", "i", role.alias("role"), F.when(F.col("edit").isin("U", "A"), "").otherwise(
        F.col("text")).alias("text"))


def running_digests(lines: DataFrame) -> DataFrame:
    """``conv_id, sha256`` over the lines of each conversation, newline-joined in order of ``at, i``.

    A digest is serial by nature. The lines pass through one at a time, so memory stays flat.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, value = None, None
        for batch in batches:
            done = []
            for conv, line in zip(batch["conv_id"], batch["line"]):
                if value is None or conv != now:
                    if value is not None:
                        done.append((now, value.hexdigest()))
                    now, value = conv, hashlib.sha256()
                else:
                    value.update(b"\n")
                value.update(line.as_buffer())
            yield made(done, batch.schema)
            kind = batch.schema
        if value is not None:
            yield made([(now, value.hexdigest())], kind)

    def made(done: list, schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([c.as_py() for c, _ in done], schema.field("conv_id").type),
                                           pa.array([d for _, d in done], pa.string())], names=["conv_id", "sha256"])

    limit_batches(lines.sparkSession)
    kind = lines.schema["conv_id"].dataType.simpleString()
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "at", "i").select("conv_id", "line").mapInArrow(
        digest, f"conv_id {kind}, sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns, one row per conversation.

    ``turns`` has ``conv_id, turn, role, text``. ``gaps`` counts missing turn numbers;
    ``blank``, ``duplicate`` (same role and text earlier on) and ``truncated`` (no
    ``.``, ``!`` or ``?`` at the end) count each turn's first fault; ``illegal`` counts turns
    whose role cannot follow the one before. ``cost`` is that of the cheapest
    edits, ``audit`` their initials in order (Keep, Rerole, Delete, Insert), and
    ``repaired_sha256`` is taken over the repaired ``role:text`` lines.

    A null role or text is one space. Turns without a number come first, and turns
    with equal numbers go by role, then text. Without turns there are no rows.
    """
    rows = numbered(turns)
    faults = stored(find_faults(rows), "faults")
    edits = stored(find_edits(faults), "edits")
    counted = faults.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")])
    initials = F.translate(F.array_join("edits", ""), "uaUA", "RRII")
    path = edits.groupBy("conv_id").agg(
        (F.sum("n_turns") - 1 - F.sum("n_legal")).alias("illegal"), F.sum("cost").alias("cost"), F.array_join(F.sort_array(
            F.collect_list(F.struct("key", initials.alias("audit"))))["audit"], "").alias("audit"))
    lines = edited_turns(rows, edits).select("conv_id", "at", "i", F.concat_ws(":", "role", "text").alias("line"))
    digests = running_digests(lines)
    return counted.join(path, counted["conv_id"].eqNullSafe(path["conv_id"])).join(
        digests, counted["conv_id"].eqNullSafe(digests["conv_id"]), "left").select(
        counted["conv_id"], "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
