"""Near-duplicate groups against an all-pairs comparison of whole shingle sets."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from paycurrent.llm.components import connected_components
from paycurrent.llm.near_duplicates import Signatures, drop_near_duplicates, near_duplicates

SCHEMA = "doc_id bigint, text string, kept int, digest string"


def shingles(text):
    words = (text or "").encode().lower().split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def expected(rows):
    """Component of every id, by comparing all pairs of different sets."""
    sets = {}
    for key, text in rows:
        sets.setdefault(shingles(text), []).append(key)
    distinct = [s for s in sets if s]
    parent = {s: s for s in distinct}

    def find(s):
        while parent[s] is not s:
            s = parent[s]
        return s

    for i, a in enumerate(distinct):
        for b in distinct[:i]:
            common = len(a & b)
            if 100 * common >= 75 * (len(a) + len(b) - common):
                parent[find(a)] = find(b)
    lowest = {}
    for s in distinct:
        lowest[find(s)] = min([lowest.get(find(s), min(sets[s])), *sets[s]])
    return {k: lowest[find(s)] if s else k for s, keys in sets.items() for k in keys}


def varied_rows():
    """Invented texts: families of edited copies, texts that share a passage, and odd rows."""
    draw = random.Random(5)
    word = lambda: draw.choice("abcdefghij") + draw.choice("klmnop") + str(draw.randrange(60))
    passage = [word() for _ in range(40)]
    texts = []
    for _ in range(12):
        base = [word() for _ in range(draw.randrange(6, 160))]
        for _ in range(draw.randrange(1, 14)):
            copy = list(base)
            for _ in range(draw.randrange(0, 1 + len(base) // 25)):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    for _ in range(60):
        own = [word() for _ in range(draw.randrange(5, 45))]
        texts.append(" ".join(passage + own))
    texts += [None, "", " \n\t ", "One two", "one TWO", "one two three", "É a b c d", "é a b c d", "x" * 200_000, "a " * 30_000]
    rows = list(enumerate(texts))
    draw.shuffle(rows)
    return rows


def test_groups_equal_an_all_pairs_comparison(spark):
    rows = varied_rows()
    df = spark.createDataFrame([(k, t, 1, "x") for k, t in rows], SCHEMA)
    got = {r["doc_id"]: r for r in near_duplicates(df).collect()}
    want = expected(rows)
    assert {k: r["component_id"] for k, r in got.items()} == want
    assert all(r["kept"] == (r["component_id"] == k) for k, r in got.items())
    assert {k: r["n_shingles"] for k, r in got.items()} == {k: len(shingles(t)) for k, t in rows}


def test_large_clusters_are_compared_in_blocks(spark):
    rows = varied_rows()
    df = spark.createDataFrame([(k, t, 1, "x") for k, t in rows], SCHEMA)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(df, block_sets=2).collect()}
    assert got == expected(rows)


def test_stored_documents_equal_an_all_pairs_comparison(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    want = expected([(r["doc_id"], r["text"]) for r in docs.collect()])
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()} == want


def test_odd_rows(spark):
    same = "one two three four five six"
    df = spark.createDataFrame([(1, same, 0, ""), (1, same, 0, ""), (None, same, 0, ""), (3, None, 0, "")], SCHEMA)
    got = sorted((str(r["doc_id"]), r["component_id"], r["kept"]) for r in near_duplicates(df).collect())
    assert got == [("1", 1, True), ("1", 1, True), ("3", 3, True), ("None", None, True)]
    assert near_duplicates(df.limit(0)).count() == 0


def test_components_of_long_paths_and_stars(spark, tmp_path):
    path = [(i, i + 1) for i in range(0, 60)]
    star = [(1000, k) for k in range(1001, 1400)] + [(900, 1399)]
    edges = spark.createDataFrame([*path, *star, (5, 5)], "a bigint, b bigint")
    found = connected_components(edges, str(tmp_path / "graph"))
    got = {r["node"]: r["root"] for r in found.collect()}
    assert got == {k: 0 for k in range(1, 61)} | {k: 900 for k in range(1000, 1400)}
    assert found.where(F.col("node") < F.col("root")).count() == 0


def test_one_document_of_each_group_stays(spark):
    rows = varied_rows()
    df = spark.createDataFrame([(k, t, 1, "x") for k, t in rows] + [(None, "no id", 1, "x"), (*rows[0], 1, "x")], SCHEMA)
    left = drop_near_duplicates(df)
    assert left.columns == df.columns
    want = sorted({c for c in expected(rows).values()})
    assert sorted((r["doc_id"] for r in left.collect()), key=lambda k: -1 if k is None else k) == [None, *want]
    assert drop_near_duplicates(df.limit(0)).count() == 0


def test_rows_that_share_an_id_lose_no_text(spark):
    a, b = "one two three four five six", "seven eight nine ten eleven twelve"
    rows = [(3, b), (5, a), (5, b), (7, a.upper()), (7, None), (7, None), (7, "")]
    df = spark.createDataFrame([(k, t, k, "x") for k, t in rows], "doc_id bigint, text string, _id bigint, first string")
    left = drop_near_duplicates(df)
    assert left.columns == df.columns
    assert sorted(map(str, left.select("doc_id", "text").collect())) == sorted(
        map(str, df.select("doc_id", "text").where("doc_id = 3 or text = 'one two three four five six' or text = ''").collect())
    ) + [str(df.where("text is null").select("doc_id", "text").first())]


def test_small_sets_that_share_three_of_four_shingles_meet():
    how = Signatures()
    draw = np.random.default_rng(8)
    missed = 0
    for _ in range(4000):
        larger = np.unique(draw.integers(0, 2**64, 4, np.uint64))
        missed += not (how.buckets(larger) == how.buckets(np.delete(larger, draw.integers(4)))).any()
    assert missed <= 2
