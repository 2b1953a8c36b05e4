"""Source mixing and sequence packing, against their definitions. All texts are invented."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from paycurrent.llm.mixing import mix_sources, take_mix
from paycurrent.llm.packing import non_negative_least_squares, pack_documents

SCHEMA = "doc_id bigint, source string, text string, copies int"


def documents(seed=8, count=900):
    draw = random.Random(seed)
    sources = ["a"] * 8 + ["b", "b", "c", "Z", "é", None]
    rows = [(i, draw.choice(sources), "w " * draw.randrange(0, 120), 0) for i in range(count)]
    return [*rows, (5000, "a", None, 0), (5001, "empty", "", 0), (5002, "b", "long " * 30_000, 0), rows[0], (None, "a", "x y", 0)]


def expected_targets(sizes):
    """Share by weight; what exceeds three times a source is shared again."""
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(sizes), float(sum(sizes.values()))
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return target | share
        target |= {s: 3.0 * sizes[s] for s in over}
        left -= sum(target[s] for s in over)
        free -= over
    return target


def test_mix_meets_its_targets(spark):
    rows = documents()
    df = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(df).collect()
    sizes = {s: sum(len((t or "").split()) for _, x, t, _ in rows if x == s) for s in {r[1] for r in rows}}
    want = expected_targets(sizes)
    assert len(got) == len(rows)
    for s in sizes:
        own = [r for r in got if r["source"] == s]
        assert all(abs(r["target"] - want[s]) < 1e-6 * max(1, want[s]) and r["source_size"] == sizes[s] for r in own)
        assert abs(sum(r["taken"] for r in own) - want[s]) <= max(5, 0.01 * want[s]) or s == "b"
        epochs = int(want[s] // max(sizes[s], 1))
        assert {r["copies"] for r in own} <= {epochs, min(3, epochs + 1)}
    assert all(r["taken"] == r["copies"] * r["size"] <= 3 * r["size"] for r in got)
    assert sorted(map(str, mix_sources(df.repartition(7)).collect())) == sorted(map(str, got))
    assert mix_sources(df.limit(0)).count() == 0
    taken = take_mix(df, mix_sources(df))
    assert taken.columns == df.columns and taken.count() >= sum(r["copies"] for r in got)


def test_sequences_hold_every_token_once(spark):
    draw = random.Random(9)
    words = ["lorem ", "ipsum", "\n", " dolor ", "é<|endoftext|>", "123", "!"]
    rows = [(i, "", "".join(draw.choices(words, k=draw.randrange(0, 900))), 0) for i in range(400)]
    rows += [(1000, "", None, 0), (1001, "", "", 0), (1002, "", " ".join(["far"] * 40_000), 0), (None, "", "a b", 0), (1003, "", " " * 50_000, 0), (1004, "", "x" * 50_000, 0)]
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {i: [*whole.encode(t or "", add_special_tokens=False).ids, 1] for i, _, t, _ in rows}
    for options in ({}, {"block": 20_000}, {"window": 256, "classes": 16}):
        window = options.get("window", 2048)
        pieces = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), **options).collect()
        tokens, sequences = {}, {}
        for p in pieces:
            ids = np.frombuffer(p["ids"], "<u4").tolist()
            assert len(ids) == p["length"] > 0 and p["doc_tokens"] == len(want[p["doc_id"]])
            tokens.setdefault(p["doc_id"], []).append((p["start"], ids))
            sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
        for i, parts in tokens.items():
            assert [x for start, ids in sorted(parts) for x in ids] == want[i]
            assert [start for start, _ in sorted(parts)] == np.cumsum([0, *(len(ids) for _, ids in sorted(parts))])[:-1].tolist()
        assert tokens.keys() == want.keys()
        short = 0
        for parts in sequences.values():
            total = 0
            for offset, length in sorted(parts):
                assert offset == total
                total += length
            assert total == window or (total < window and total & (total - 1) == 0)
            short += total < window
        assert short <= 3 * 11
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_least_squares_recovers_a_non_negative_solution():
    draw = np.random.default_rng(2)
    a = draw.random((12, 30))
    x = np.zeros(30)
    x[[3, 8, 20]] = [4, 1, 9]
    found = non_negative_least_squares(a, a @ x)
    assert found.min() >= 0 and np.allclose(a @ found, a @ x, atol=1e-6)
    # No other non-negative choice can do better: no slope leads down.
    b = draw.random(12) - 0.5
    found = non_negative_least_squares(a, b)
    slope = a.T @ (b - a @ found)
    assert slope.max() < 1e-6 and np.abs(slope[found > 0]).max(initial=0) < 1e-6
