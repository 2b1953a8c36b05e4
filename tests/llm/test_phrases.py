"""Mined phrases against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from paycurrent.llm import phrases
from paycurrent.llm.phrases import PhraseTrie, frequent_filter, lowest_cuts, mine_phrases, passing

SCHEMA = "doc_id bigint, text string, lang string, n bigint, words string"


def expected(rows, min_count, top):
    found = []
    by_lang = defaultdict(list)
    for text, lang in rows:
        by_lang["und" if lang is None else lang].append(text or "")
    for lang, texts in by_lang.items():
        f, n = Counter(), 0
        for text in texts:
            text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            for piece in re.split("[.,;:!?\n-\r]", text):
                words = re.findall("[^ \t]+", piece)
                n += len(words)
                f.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
        kept = {p: c for p, c in f.items() if len(p) > 1 and c >= min_count}
        inside = Counter()
        for p, c in kept.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i : i + k]] = max(inside[p[i : i + k]], c)
        rows = []
        for p, a in kept.items():
            if 100 * inside[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


def test_phrases_equal_plain_counting(spark):
    draw = random.Random(4)
    words = [w + e for w in ("new", "York", "é", "of", "the", "a\x1cb") for e in ("", "s", "S", "É")]
    texts = []
    for _ in range(500):
        text = "".join(draw.choices(words, range(1, 25))[0] + draw.choice([" ", " ", "  ", "\t", ", ", "\n", "."] ) for _ in range(draw.randrange(60)))
        texts.append((text + draw.choice(["the United States of America", "at the end of the day", ""]), draw.choice(["en", "de", "und", None])))
    texts += [(None, "en"), ("", None), (" ,. ", "fr"), ("one two", "fr"), ("x " * 50_000, "xx")]
    df = spark.createDataFrame([(i, t, l, 1, "x") for i, (t, l) in enumerate(texts)], SCHEMA)
    got = mine_phrases(df, min_count=12, top=150)
    assert sorted(map(tuple, got.collect())) == expected(texts, 12, 150)
    assert mine_phrases(df.limit(0)).count() == 0


def test_stored_documents_equal_plain_counting(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    want = expected([(r["text"], r["lang"]) for r in docs.collect()], 5, 2000)
    assert sorted(map(tuple, mine_phrases(docs, min_count=5).collect())) == want and want


def test_scores_are_exact_beyond_64_bits(spark):
    counts = spark.createDataFrame([([1], 9 * 10**18), ([2], 9 * 10**18 - 1), ([1, 2], 9 * 10**18 - 2)], "words array<bigint>, f bigint")
    row = lowest_cuts(counts.where("size(words) = 2"), counts).first()
    assert row["score"] == 2_000_000 * (9 * 10**18 - 2) // (18 * 10**18 - 1) == 999_999


def test_the_trie_holds_what_was_added():
    draw = np.random.default_rng(2)
    trie = PhraseTrie(draw.integers(1, 2**63, 3000).astype(np.uint64))
    states = np.minimum(draw.zipf(1.3, 30_000), 3000)
    pairs = np.unique(np.stack([states, draw.integers(1, 3001, 30_000)]), axis=1)
    longer = trie.extended(*pairs)
    ends = longer.step(*pairs)
    assert (ends > 0).all() and len(np.unique(ends)) == pairs.shape[1]
    every = np.stack(np.meshgrid(np.arange(1, 200), np.arange(1, 3001))).reshape(2, -1)
    held = set(zip(*pairs.tolist()))
    assert (longer.step(*every) > 0).tolist() == [p in held for p in zip(*every.tolist())]
    assert (longer.phrases(*pairs) == trie.words[pairs.T - 1]).all()


def test_filters_keep_their_size_and_every_phrase(spark):
    few, many = (spark.range(n).selectExpr("xxhash64(id) as key") for n in (10, 200_000))
    small, large = frequent_filter(few), frequent_filter(many)
    assert small.nbytes == large.nbytes == 2**24
    hashes = np.array([r["key"] for r in many.collect()], np.int64).view(np.uint64)
    assert passing(large, hashes).all()
    assert passing(small, hashes).sum() < 100


def test_each_phrase_is_spelled_once_however_many_blocks_hold_it(spark, monkeypatch):
    monkeypatch.setattr(phrases, "POSITIONS", 50)
    docs = spark.createDataFrame([(b"en", b"the end of the day")] * 400, "lang binary, text binary").coalesce(2)
    share = spark.sparkContext.broadcast
    words = phrases.count_words(docs)
    hashed = phrases.hashed_words(docs, share(frequent_filter(words.select("hash")))).localCheckpoint()
    assert hashed.select("block").distinct().count() >= 40
    found = phrases.count_candidates(hashed, []).localCheckpoint()
    assert [r["n"] for r in found.collect()] == [400] * 4
    spelled = phrases.spellings(hashed, [share(frequent_filter(phrases.filter_keys(found)))])
    assert spelled.count() == 4
