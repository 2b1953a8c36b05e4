"""Repair of broken conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn. Turns are
kept, given another role, deleted, or inserted between others, each at a price. The cheapest way follows from the
last turn backward: for every point there is a vector with the cost of repairing the rest from each of the
four states a conversation can be in. Only a few such vectors exist when their smallest entry is subtracted.

So the vectors are stepped through in blocks, by the method of the Four Russians: a table tells for every vector and every
possible block of turns the vector before that block and what it costs. Then the edits are read off from the
first turn on. Only there is a block expanded into its turns, so that of equally cheap edits the
alphabetically first can be taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"

# What a turn can be: the initial of its role (the last is any other), or that and cut off, or to be deleted.
INITIALS = "sua"
SYMBOLS = 2 * (len(INITIALS) + 1) + 1
MUST_GO = SYMBOLS - 1
BLOCK = 4

# States: nothing yet, then after a system, user or assistant turn. Where a turn leads, and the role that can be given.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
WANTED = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
NEXT = [AFTER[state, role[0]] for state, role in sorted(WANTED.items())]

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
NEVER = 10_000

Vector = tuple[int, ...]


def with_inserts(costs: list[int]) -> Vector:
    """The cost from each state when empty turns may be inserted first."""
    for _ in costs:
        costs = [min(c, INSERT + costs[NEXT[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


def turn_costs(symbol: int, state: int, rest: Vector) -> dict[str, int]:
    """The cost of each possible edit of a turn, given the costs of the rest."""
    found = {"D": DELETE + rest[state]}
    if symbol != MUST_GO:
        cut_off, role = divmod(symbol, len(INITIALS) + 1)
        kept = AFTER.get((state, INITIALS[role])) if role < len(INITIALS) else None
        if kept is not None:
            found["K"] = CUT_OFF * cut_off + rest[kept]
        found["R"] = REROLE + CUT_OFF * cut_off + rest[NEXT[state]]
    return found


def before(symbol: int, rest: Vector) -> Vector:
    """The costs from each state just before a turn."""
    return with_inserts([min(turn_costs(symbol, s, rest).values()) for s in range(4)])


class BlockTables(NamedTuple):
    """``vectors`` are all cost vectors with a smallest entry of 0. For a vector and a turn or a
    block of turns, the tables hold the number of the vector before it and the cost to add."""

    vectors: list[Vector]
    turn: np.ndarray
    turn_cost: np.ndarray
    block: np.ndarray
    block_cost: np.ndarray


@cache
def block_tables() -> BlockTables:
    vectors, steps = [with_inserts([0, NEVER, NEVER, 0])], []
    for vector in vectors:  # grows until no step leads to a new one
        for symbol in range(SYMBOLS):
            costs = before(symbol, vector)
            base = tuple(c - min(costs) for c in costs)
            if base not in vectors:
                vectors.append(base)
            steps.append((vectors.index(base), min(costs)))
    turn, turn_cost = (np.array(x).reshape(len(vectors), SYMBOLS) for x in zip(*steps))
    # The number of a block has its first turn as the highest digit, and the last turn is stepped through first.
    block = np.repeat(np.arange(len(vectors))[:, None], SYMBOLS**BLOCK, axis=1)
    block_cost = np.zeros_like(block)
    numbers = np.arange(SYMBOLS**BLOCK)
    for place in range(BLOCK):
        symbol = numbers // SYMBOLS**place % SYMBOLS
        block_cost += turn_cost[block, symbol]
        block = turn[block, symbol]
    return BlockTables(vectors, turn, turn_cost, block, block_cost)


def expand(vector: int, turns: bytes) -> tuple[int, int, list[int]]:
    """Step back through turns: the vector before them, the cost to add, and the vectors behind each."""
    t, cost, behind = block_tables(), 0, []
    for symbol in reversed(turns):
        behind.append(vector)
        cost += int(t.turn_cost[vector, symbol])
        vector = int(t.turn[vector, symbol])
    return vector, cost, behind[::-1]


@cache
def first_edits(symbol: int, vector: int, state: int) -> tuple[str, int]:
    """The edits up to and including that of one turn, and the state after it."""
    rest = block_tables().vectors[vector]
    here, edits = before(symbol, rest), ""
    while True:
        costs = turn_costs(symbol, state, rest) | {"I": INSERT + here[NEXT[state]]}
        edit = min(e for e, c in costs.items() if c == here[state])
        edits += edit
        if edit != "D":
            state = AFTER[state, INITIALS[symbol % (len(INITIALS) + 1)]] if edit == "K" else NEXT[state]
        if edit != "I":
            return edits, state


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """The lowest cost of a repair and the initials of its edits, the alphabetically first of equally cheap ones.

    K keeps a turn, R gives it the other role, D deletes it, I inserts an empty turn.
    """
    t = block_tables()
    whole = len(symbols) // BLOCK * BLOCK
    vector, cost, _ = expand(0, symbols[whole:])
    blocks = np.frombuffer(symbols, np.uint8, whole).reshape(-1, BLOCK) @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)
    ends = []
    for number in reversed(blocks.tolist()):
        ends.append(vector)
        cost += int(t.block_cost[vector, number])
        vector = int(t.block[vector, number])
    cost += t.vectors[vector][START]

    audit, state = [], START
    for start, end in [*zip(range(0, whole, BLOCK), reversed(ends)), (whole, 0)]:
        turns = symbols[start : start + BLOCK]
        for symbol, behind in zip(turns, expand(end, turns)[2]):
            edits, state = first_edits(symbol, behind, state)
            audit.append(edits)
    while state not in (START, ASSISTANT):
        audit.append("I")
        state = NEXT[state]
    return cost, "".join(audit)


# The order of a conversation's turns, those without a number first. Those of the same number are ordered by role and text.
ORDER = ["turn", "role", "head", "digest"]


def known_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with one space for a missing role or text, and the columns that put them in order."""
    blank = F.lit(" ")
    known = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", blank).alias("role"), F.make_valid_utf8(F.coalesce("text", blank)).alias("text"))
    return known.withColumn("head", F.substring("text", 1, 32)).withColumn("digest", F.unhex(F.md5(F.col("text").cast("binary"))))


AUDIT = [(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string())]
TURN = [("position", pa.int64()), ("role", pa.string()), ("text", pa.string())]


def audit_conversations(turns: DataFrame, every: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that repair it.

    ``turns`` has conv_id, turn (a number), role and text. Returns one row per ``conv_id`` with ``gaps`` (missing numbers),
    the number of ``blank``, ``duplicate`` (role and text occurred before) and ``truncated`` turns (the last sign is none
    of ``.!?``), each turn counted for the first that fits; ``illegal`` neighbours; and ``cost`` and ``audit`` of
    the repair. Blank turns and duplicates must be deleted.

    A missing role or text counts as one space, and turns without a number come first. Turns without a conv_id
    are one conversation. Conversations that only ``every``, a table with conv_id, has are empty. Of every
    turn only a digest is shuffled, and a conversation takes one byte of memory for each of its turns.
    """
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn"))
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    slim = known_turns(turns).withColumn("last", last).drop("text").withColumn("again", again)
    fault = F.when(F.col("last") == "", 1).when(F.col("again") > 1, 2).when(~F.col("last").isin(*".!?"), 3).otherwise(0)
    judged = slim.select("conv_id", "turn", "role", "head", "digest", "again", fault.alias("fault"), F.left("role", F.lit(1)).alias("initial"))
    known = (turns if every is None else every.select("conv_id").union(turns.select("conv_id"))).select("conv_id").distinct()
    rows = judged.unionByName(known, allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("fault").isNotNull(), *ORDER, "again")
    kind = turns.schema["conv_id"].dataType.simpleString()

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: Conversation | None = None
        for batch in batches:
            done = []
            for conv, turn, fault, initial in zip(*(c.to_pylist() for c in batch.columns)):
                if fault is None:  # each conversation starts with a row of its own
                    done += [current.result()] if current else []
                    current = Conversation(conv)
                else:
                    current.add(turn, fault, initial)
            yield as_batch(done, batch.column(0).type, *AUDIT)
        if current:
            yield as_batch([current.result()], batch.column(0).type, *AUDIT)

    return rows.select("conv_id", "turn", "fault", "initial").mapInArrow(
        audit, f"conv_id {kind}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
    )


class Conversation:
    """What is known of the turns of a conversation so far."""

    def __init__(self, conv_id):
        self.conv_id, self.symbols, self.faults = conv_id, bytearray(), [0, 0, 0, 0]
        self.first = self.latest = self.initial = None
        self.numbers = self.illegal = 0

    def add(self, turn: int | None, fault: int, initial: str) -> None:
        if turn is not None and turn != self.latest:
            self.first = turn if self.first is None else self.first
            self.latest, self.numbers = turn, self.numbers + 1
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        self.faults[fault] += 1
        role = INITIALS.find(initial) if initial else -1
        self.symbols.append(MUST_GO if fault in (1, 2) else role % (len(INITIALS) + 1) + (len(INITIALS) + 1) * (fault == 3))

    def result(self) -> tuple:
        gaps = self.latest - self.first + 1 - self.numbers if self.numbers else 0
        return self.conv_id, gaps, *self.faults[1:], self.illegal, *cheapest_edits(bytes(self.symbols))


def as_batch(rows: list[tuple], key: pa.DataType, *others: tuple[str, pa.DataType]) -> pa.RecordBatch:
    """Rows whose first value is the ``conv_id``, as an Arrow batch."""
    fields = pa.schema([("conv_id", key), *others])
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(fields)], schema=fields)


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of each conversation after the edits that its row in ``audits`` names.

    Returns ``conv_id``, ``position`` (from 1), ``role`` and ``text``, with the rows of a conversation next to each other
    and in order. ``turns`` and ``audits`` are those of ``audit_conversations``. A task passes over the turns without holding them.
    """
    rows = known_turns(turns).unionByName(audits.select("conv_id", "audit"), allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
    kind = turns.schema["conv_id"].dataType.simpleString()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, edits, state, position = None, iter(""), START, 0
        for batch in batches:
            out: list[tuple] = []

            def put(role: str, text: str) -> None:
                nonlocal state, position
                state, position = AFTER[state, role[0]], position + 1
                out.append((conv, position, role, text))

            for key, role, text, audit in zip(*(c.to_pylist() for c in batch.columns)):
                if audit is not None:
                    for _ in edits:  # turns inserted at the end of the conversation before
                        put(WANTED[state], "")
                    conv, edits, state, position = key, iter(audit), START, 0
                    continue
                while (edit := next(edits)) == "I":
                    put(WANTED[state], "")
                if edit != "D":
                    put(role if edit == "K" else WANTED[state], text)
            yield as_batch(out, batch.column(0).type, *TURN)
        out = []
        for _ in edits:
            position += 1
            out.append((conv, position, WANTED[state], ""))
            state = NEXT[state]
        if out:
            yield as_batch(out, batch.column(0).type, *TURN)

    return rows.select("conv_id", "role", "text", "audit").mapInArrow(repair, f"conv_id {kind}, position bigint, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation as text: its turns as ``role:text``, one per line.

    Takes the result of ``repair_conversations`` as it is, since it relies on its order.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, running = None, None
        for batch in batches:
            done = []
            for key, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 1:
                    done += [(conv, running.hexdigest())] if running else []
                    conv, running = key, hashlib.sha256()
                running.update(f"{chr(10) * (position > 1)}{role}:{text}".encode())
            yield as_batch(done, batch.column(0).type, ("sha256", pa.string()))
        if running:
            yield as_batch([(conv, running.hexdigest())], batch.column(0).type, ("sha256", pa.string()))

    return repaired.mapInArrow(digest, f"conv_id {kind}, sha256 string")

