"""Multi-index search against distances to all codes."""

from __future__ import annotations

import numpy as np
import pytest

from paycurrent.llm.hamming_search import nearest_codes


def brute_force(rows, queries, k):
    distance = lambda a, b: sum((x ^ y).bit_count() for x, y in zip(a, b))
    found = []
    for q, code in queries:
        best = sorted((distance(code, c), i) for i, c in set(rows))[:k]
        found += [(q, i, d, n) for n, (d, i) in enumerate(best, 1)]
    return sorted(found)


@pytest.mark.parametrize("size", [4, 8])
def test_equals_brute_force(spark, size):
    draw = np.random.default_rng(size)
    centres = draw.integers(0, 256, (6, size), np.uint8)
    noise = np.packbits(draw.random((300, size * 8)) < 0.12, axis=1)
    codes = [bytes(c) for c in centres[draw.integers(0, 6, 300)] ^ noise] + [bytes(centres[0])] * 60
    rows = [(int(i), c) for i, c in enumerate(codes)]
    rows += rows[:5]  # repeated rows
    odd = [(None, codes[0]), (999, None)]
    df = spark.createDataFrame(rows + odd, "id bigint, code binary")
    queries = rows[::17]
    asked = spark.createDataFrame(queries + odd, "id bigint, code binary")
    want = brute_force(rows, set(queries), 7)
    for block in (100_000, 50):
        got = nearest_codes(df, asked, 7, block=block).collect()
        assert sorted((r["query_id"], r["neighbor_id"], r["distance"], r["rank"]) for r in got) == want


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(1, b"\0\0"), (2, b"\0\1")], "id bigint, code binary")
    assert nearest_codes(df, df, 5).count() == 4
    assert nearest_codes(df.limit(0), df, 5).count() == 0
    assert nearest_codes(df, df.limit(0), 5).count() == 0
