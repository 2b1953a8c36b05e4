"""Fingerprint groups against a comparison of all pairs of fingerprints."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from paycurrent.llm.components import connected_components
from paycurrent.llm.simhash import fingerprint, fingerprint_groups, links_within_radius

SCHEMA = "doc_id bigint, text string, fingerprint int, variant string"


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """The smallest fingerprint that each can reach, by comparing all pairs."""
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if a < b and (a ^ b).bit_count() <= 3:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {p: find(p) for p in prints}


def test_fingerprints_equal_plain_counting():
    draw = random.Random(1)
    texts = [None, "", " \n", "Word", "two WORDS", "a a a a a a", "É é\x1cx\x85y z", "x " * 250_000]
    texts += [" ".join(draw.choice("abcdefgh") * draw.randrange(1, 4) for _ in range(draw.randrange(1, 60))) for _ in range(40)]
    assert [fingerprint(t.encode() if t is not None else None) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_links_equal_an_all_pairs_comparison(spark, tmp_path):
    draw = random.Random(7)
    prints = {0, 7, 15, (1 << 64) - 1}
    for distance in (1, 2, 3, 4):  # pairs at an exact distance, with the bits anywhere
        for _ in range(150):
            a = draw.getrandbits(64)
            prints |= {a, a ^ sum(1 << b for b in draw.sample(range(64), distance))}
    for _ in range(8):  # crowds around a centre, and chains with steps of three bits
        centre = step = draw.getrandbits(64)
        for _ in range(40):
            prints.add(centre ^ sum(1 << b for b in draw.sample(range(20), draw.randrange(5))))
            step ^= sum(1 << b for b in draw.sample(range(64), 3))
            prints.add(step)
    as_long = lambda p: p - (1 << 64) if p >> 63 else p
    df = spark.createDataFrame([(as_long(p),) for p in prints], "fingerprint bigint")
    links = links_within_radius(df, str(tmp_path / "links")).collect()
    assert all(((r["a"] ^ r["b"]) & (1 << 64) - 1).bit_count() <= 3 for r in links)
    found = connected_components(spark.createDataFrame(links), str(tmp_path / "graph")).collect()
    groups = {r["node"]: r["root"] for r in found}
    got, want = {}, {}
    for p, root in components(prints).items():
        got.setdefault(groups.get(as_long(p), as_long(p)), set()).add(p)
        want.setdefault(root, set()).add(p)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_stored_documents_equal_an_all_pairs_comparison(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    prints = {r["doc_id"]: plain_fingerprint(r["text"]) for r in docs.collect()}
    root = components(set(prints.values()))
    lowest = {}
    for key, p in sorted(prints.items(), reverse=True):
        lowest[root[p]] = key
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in fingerprint_groups(docs).collect()}
    assert got == {k: (f"{p:016x}", lowest[root[p]]) for k, p in prints.items()}


def test_odd_rows(spark):
    text = "one two three four five"
    rows = [(5, text, 1, ""), (5, text, 1, ""), (2, text.upper(), 1, ""), (None, text, 1, ""), (9, None, 1, ""), (8, " ", 1, "")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = fingerprint_groups(df)
    assert sorted((str(r["doc_id"]), r["component_id"]) for r in got.collect()) == [
        ("2", 2), ("5", 2), ("5", 2), ("8", 8), ("9", 8), ("None", None)
    ]
    assert got.where(F.col("doc_id") > 7).select("fingerprint").distinct().collect() == [("0" * 16,)]
    assert fingerprint_groups(df.limit(0)).count() == 0
