"""Toxicity scores on held-out texts, with words that training never saw. All texts are invented."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from paycurrent.llm.language import train_language_model
from paycurrent.llm.toxicity import balanced_sample, score_toxicity, train_toxicity_model

SCHEMA = "id int, text string, toxic int, toxicity string"


def made_up_texts(count, seed, insults):
    draw = random.Random(seed)
    syllables = ["ra", "lo", "mi", "ten", "su", "dor", "ke", "vi", "an", "po"]
    word = lambda: "".join(draw.choice(syllables) for _ in range(draw.randrange(1, 5)))
    rows = []
    for i in range(count):
        words = [word() for _ in range(draw.randrange(20, 300))]
        if i % 4 == 0:
            for _ in range(4):
                words[draw.randrange(len(words))] = draw.choice(insults)
        rows.append((i, " ".join(words), int(i % 4 == 0), "clash"))
    return rows


def test_held_out_texts_with_misspelt_insults(spark):
    model = train_toxicity_model(spark.createDataFrame(made_up_texts(600, 1, ["grumbleface", "wickerskull", "zoptard"]), SCHEMA))
    unseen = made_up_texts(200, 2, ["grumblefaces", "GRUMBLEFACED", "wickerskul", "zoptards!"])
    odd = [(900, None, None, ""), (901, "", None, ""), (902, "lo " * 200_000, None, "")]
    scored = score_toxicity(spark.createDataFrame(unseen + odd, SCHEMA), model)
    rows = {r["id"]: r["toxicity_"]["score"] for r in scored.collect()}
    right = sum((rows[i] >= 0.7) == bool(toxic) for i, _, toxic, _ in unseen)
    assert right >= 194
    assert all(0 <= s <= 1 for s in rows.values()) and rows[900] == rows[901] < 0.7 and rows[902] < 0.7


def test_one_label_or_no_rows(spark):
    rows = spark.createDataFrame([(1, "a b", 0, ""), (2, None, 1, ""), (3, "c", None, "")], SCHEMA)
    model = train_toxicity_model(rows)
    assert score_toxicity(rows, model).where(F.col("toxicity_.score") > 0.01).count() == 0
    assert score_toxicity(rows.limit(0), train_toxicity_model(rows.limit(0))).count() == 0


def test_samples_of_repeated_texts_keep_their_size(spark):
    rows = [(i, f"text number {i % 3} of label {i % 2}", i % 2, "") for i in range(600)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("place", F.monotonically_increasing_id())
    counts = dict(balanced_sample(df, "place", "toxic", 100).groupBy("toxic").count().collect())
    assert all(60 <= counts[label] <= 140 for label in (0, 1))
    langs = spark.createDataFrame([("der die das", "de"), ("the of and", "en"), ("les des une", "fr"), ("los las una", "es")] * 250, "text string, lang string")
    assert train_language_model(langs, max_rows=100).languages == ("de", "en", "es", "fr")
