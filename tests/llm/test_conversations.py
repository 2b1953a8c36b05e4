"""Conversation repairs against a search through all edits. All turns here are invented for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from paycurrent.llm.conversations import (
    INITIALS, MUST_GO, SYMBOLS, audit_conversations, cheapest_edits, conversation_digests, repair_conversations,
)

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit int, head string"
SOUND = re.compile(r"(s?(ua)+)?")


def all_repairs(symbols, inserts=4):
    """Cost and edits of every way to make the roles sound with at most so many inserts."""
    ways = {("", ""): 0}
    for symbol in [*symbols, None]:
        for _ in range(inserts):  # empty turns before this one
            more = {(e + "I", r + c): cost + 5 for (e, r), cost in ways.items() for c in "ua" if e.count("I") < inserts}
            ways = more | ways
        if symbol is None:
            break
        found = {}
        for (edits, roles), cost in ways.items():
            options = [("D", "", 2)]
            if symbol != MUST_GO:
                cut_off, role = divmod(symbol, 4)
                options += [("K", (INITIALS + "x")[role], 5 * cut_off), *(("R", r, 1 + 5 * cut_off) for r in "ua")]
            for edit, role, price in options:
                key = (edits + edit, roles + role)
                found[key] = min(cost + price, found.get(key, 999))
        ways = found
    return min((cost, edits) for (edits, roles), cost in ways.items() if SOUND.fullmatch(roles))


def test_short_repairs_equal_a_full_search():
    for length in range(4):
        for symbols in itertools.product(range(SYMBOLS), repeat=length):
            assert cheapest_edits(bytes(symbols)) == all_repairs(symbols, 2), symbols


def plain_repair(symbols):
    """The same by dynamic programming over one turn at a time, with the edits themselves as part of the cost."""
    moves = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "")}

    def insert(best):
        for _ in range(4):
            for state, (cost, edits) in list(best.items()):
                new = moves[state][-1]
                best[new] = min(best.get(new, (999, "")), (cost + 5, edits + "I"))
        return best

    for symbol in symbols:
        found = {}
        for state, (cost, edits) in insert(best).items():
            options = [("D", state, 2)]
            if symbol != MUST_GO:
                cut_off, role = divmod(symbol, 4)
                options += [("K", (INITIALS + "x")[role], 5 * cut_off)] if (INITIALS + "x")[role] in moves[state] else []
                options += [("R", moves[state][-1], 1 + 5 * cut_off)]
            for edit, new, price in options:
                found[new] = min(found.get(new, (9**9, "")), (cost + price, edits + edit))
        best = found
    return min(v for k, v in insert(best).items() if k in ("", "a"))


def test_long_repairs_equal_single_steps():
    draw = random.Random(3)
    for _ in range(400):
        symbols = bytes(draw.choices(range(SYMBOLS), [2, 8, 8, 1, 1, 2, 2, 1, 2], k=draw.randrange(40)))
        assert cheapest_edits(symbols) == plain_repair(symbols)


def test_turns_are_judged_and_repaired(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hello?"), (2, 3, "user", "Hello?"), (2, 5, "user", "Who are you? "), (2, None, "assistant", "I"),
        (3, 4, None, None), (4, 1, "assistant", "Yes."), (4, 1, "assistant", "Yes."), (None, 1, "user", "Lost."),
    ]
    df = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA)
    every = spark.createDataFrame([(9,), (1,)], "conv_id bigint")
    audits = audit_conversations(df, every)
    assert {r["conv_id"]: tuple(r)[1:] for r in audits.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 0, 1, 1, 2, 5, "DKDR"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        4: (0, 0, 1, 0, 1, 4, "DD"),
        None: (0, 0, 0, 0, 0, 2, "D"),
        9: (0, 0, 0, 0, 0, 0, ""),
    }
    repaired = repair_conversations(df, audits)
    texts = {}
    for r in repaired.collect():
        texts.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert texts == {1: ["system:Be kind.", "user:Hello?", "assistant:Hello."], 2: ["user:Hello?", "assistant:Who are you? "]}
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(t).encode()).hexdigest() for k, t in texts.items()}


def test_no_turns(spark):
    df = spark.createDataFrame([], SCHEMA)
    audits = audit_conversations(df)
    assert audits.count() == 0 and conversation_digests(repair_conversations(df, audits)).count() == 0


def test_a_long_conversation(spark):
    turns = spark.range(30_000).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text")
    row = audit_conversations(turns).first()
    assert (row["cost"], row["audit"]) == (0, "K" * 30_000)
