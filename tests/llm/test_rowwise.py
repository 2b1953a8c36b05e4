"""Operators that judge one document at a time, against plain Python. All texts are invented."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from paycurrent.llm.language import identify_language, train_language_model
from paycurrent.llm.quality import quality_verdicts
from paycurrent.llm.sharding import assign_shards, jump_hash, write_shards
from paycurrent.llm.url_rules import ALLOW, BLOCK, Rule, judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def odd_texts():
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdeéß#") for _ in range(draw.randrange(1, 8)))
    texts = [" ".join(word() for _ in range(draw.randrange(0, 400))) for _ in range(30)]
    texts += ["line one\nline one\n\n \nline two\nline one", "a b c a b c a b c", "a a a a", "x\x1cy\xa0z q", "\t\n ", "", None]
    return [*texts, "a b c " * 3000, bytes(draw.randrange(33, 127) for _ in range(20_000)).decode(), texts[0]]


def test_quality_counts_equal_plain_python(spark):
    rows = list(enumerate(odd_texts()))
    got = quality_verdicts(spark.createDataFrame([(i, t, 1) for i, t in rows], "id int, text string, Quality int")).collect()
    for r, (_, text) in zip(sorted(got), rows):
        q, text = r["quality_"], text or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        assert (q["n_words"], q["word_chars"]) == (len(words), sum(map(len, words)))
        assert q["n_symbols"] == sum(text.count(c) for c in "#*$%&|<>")
        assert (q["n_dup_lines"], q["n_repeat_words"]) == (len(lines) - len(set(lines)), len(repeated))
        assert q["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (q["base_failed"] and q["kept"])


def test_compression_bands(spark):
    draw = random.Random(4)
    syllables = ["ra", "lo", "mi", "ten", "su", "dor", "ke", "vi", "an", "po", "gri", "mal"]
    prose = " ".join("".join(draw.choices(syllables, k=draw.randrange(1, 4))) for _ in range(800))
    few = [f"{a}{b}" for a in syllables for b in "xyz"]
    repetitive = " ".join(few[(i * i) % 36] for i in range(3000))
    noise = " ".join("".join(chr(draw.randrange(33, 127)) for _ in range(12)) for _ in range(300))
    df = spark.createDataFrame([(1, prose), (2, repetitive), (3, noise), (4, prose + " " + repetitive)], "id int, text string")
    got = {r["id"]: r["quality"] for r in quality_verdicts(df).collect()}
    assert [got[i]["kept"] for i in (1, 2, 3, 4)] == [True, False, False, False]
    assert quality_verdicts(df.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark):
    draw = random.Random(6)
    parts = {"xx": ["ka", "to", "mi", "ra"], "yy": ["sch", "ung", "ein", "mi"], "zz": ["éau", "oi", "tre", "ra"]}
    make = lambda lang: " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(draw.randrange(8, 60)))
    rows = [(i, lang, make(lang)) for i in range(150) for lang in parts]
    schema = "id int, lang string, text string"
    model = train_language_model(spark.createDataFrame([*rows[:300], (1, None, "ka"), (2, "xx", None)], schema))
    assert model.languages == ("xx", "yy", "zz")
    odd = [(900, "", None), (901, "", ""), (902, "", "12 !? \n"), (903, "", "éauoitre " * 100_000)]
    found = identify_language(spark.createDataFrame(rows[300:] + odd, schema), model)
    got = [(r["id"], r["lang"], *r["language"]) for r in found.collect()]
    assert np.mean([lang == pred for i, lang, pred, _ in got if i < 900]) > 0.98
    assert {i: pred for i, _, pred, _ in got if i >= 900} == {900: "und", 901: "und", 902: "und", 903: "zz"}
    assert all(0 <= score <= 1 for *_, score in got)
    nothing = train_language_model(spark.createDataFrame([], schema))
    assert identify_language(spark.createDataFrame(rows[:2], schema), nothing).first()["language"]["lang_pred"] == "und"


def test_shards_and_slots(spark, tmp_path):
    texts = odd_texts()
    rows = [(i, texts[i % len(texts)], "clash") for i in range(3000)] + [(5, "again", ""), (None, "no id", "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, slot string")
    got = assign_shards(docs, 5).collect()
    for shard in range(5):
        own = [r for r in got if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own))) and 480 < len(own) < 720
    assert len({r["shard"] for r in got if r["doc_id"] == 5}) == 1
    assert all(r["grown_shard"] in (r["shard"], 5) for r in got)
    by_id = {r["doc_id"]: r for r in got}
    for i in range(40):
        raw = (texts[i % len(texts)] or "").encode() if i != 5 else None
        assert raw is None or (by_id[i]["size"], by_id[i]["text_crc32"]) == (len(raw) + 1, zlib.crc32(raw))
    write_shards(docs, str(tmp_path / "out"), 5)
    stored = spark.read.parquet(str(tmp_path / "out")).groupBy("shard").count().collect()
    assert {r["shard"]: r["count"] for r in stored} == Counter(r["shard"] for r in got)
    assert assign_shards(docs.limit(0), 5).count() == 0


def test_jump_hash_follows_the_published_rule():
    def one(key, shards):
        found, after = -1, 0
        while after < shards:
            found = after
            key = (key * 2862933555777941757 + 1) % 2**64
            after = int((found + 1) * (2**31 / ((key >> 33) + 1)))
        return found

    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 500)
    for shards in (1, 2, 16, 1000):
        assert jump_hash(keys, shards).tolist() == [one(int(k) % 2**64, shards) for k in keys]


def test_urls(spark):
    rules = [Rule("org", "/", ALLOW), Rule("shop.org", "/buy", BLOCK), Rule("org", "/buy/now", ALLOW)]
    listed = {
        "http://A.Shop.ORG/buy?x=/y": ("a.shop.org", "/buy", "shop.org/buy", BLOCK),
        "https://myshop.org/buy": ("myshop.org", "/buy", "org/", ALLOW),
        "http://org#top": ("org", "", None, ALLOW),
        "no scheme.org/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        "a://b://c/d": ("b:", "//c/d", None, ALLOW),
    }
    mined = [f"http://s{i}.shop.org/buy/{i}" for i in range(40)] + [f"http://s{i}.org/read/{i}" for i in range(40)]
    more = {"http://x.net/buy/7": BLOCK, "http://x.net/read/7": ALLOW, "http://x.net/other": ALLOW}
    urls = [*listed, *mined, *more, None, "http://x.net/buy/7"]
    df = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, verdict string")
    got = {r["page_id"]: r for r in judge_urls(df, rules).collect()}
    assert len(got) == len(urls)
    for i, want in enumerate(listed.values()):
        assert tuple(got[i][c] for c in ("host", "path", "rule", "verdict")) == want
    assert [got[urls.index(u)]["verdict"] for u in more] == list(more.values())
    assert tuple(got[len(urls) - 2])[1:5] == ("", "", None, ALLOW) and got[len(urls) - 1]["verdict"] == BLOCK
    assert judge_urls(df.limit(0), rules).count() == 0
    assert judge_urls(df.where(F.col("url").isNull()), rules).count() == 1
