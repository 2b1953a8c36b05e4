"""Token counts after edits against encoding the whole edited text with another library."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paycurrent.llm.token_counts import apply_edits, count_tokens

SCHEMA = "id int, text string, edits array<struct<start: int, length: int, replacement: string>>, Counted string"


def made_up_rows():
    """Invented texts with random edits, among them ones that join words and split white space."""
    draw = random.Random(11)
    pieces = ["word", "it's", " ", "  ", "\n", "\n\n ", "\t", "éa", "123", "!?", "<|endoftext|>", " ", "\x1c", "x" * 40, " the", " of"]
    make = lambda n: "".join(draw.choice(pieces) for _ in range(n))
    texts = [make(draw.randrange(0, 3000)) for _ in range(40)] + [None, "", " ", "y" * 9000, " " * 5000]
    rows = []
    for i, text in enumerate(texts):
        edits = []
        for _ in range(draw.randrange(0, 12)):
            size = draw.choice([0, 1, 3, 40, 3000])
            edits.append((draw.randrange(-2, len(text or "") + 20), size, make(draw.choice([0, 1, 2, 900]))))
        rows.append((i, text, edits, "clash"))
    return [*rows, (98, "a b", None, ""), (99, "a b", [None, (1, 1, None)], "")]


def edited(text, edits):
    text = text or ""
    for edit in edits or []:
        if edit:
            start = min(max(edit[0], 0), len(text))
            text = text[:start] + (edit[2] or "") + text[start + edit[1] :]
    return text


def test_counts_equal_those_of_the_whole_edited_text(spark):
    rows = made_up_rows()
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = lambda text: len(whole.encode(text, add_special_tokens=False).ids)
    counted = count_tokens(spark.createDataFrame(rows, SCHEMA))
    got = apply_edits(counted, leaves="counted_.leaves").orderBy("id").collect()
    for (_, text, edits, _), r in zip(rows, got):
        want = edited(text, edits)
        assert r["edited"]["text"] == want
        assert r["counted_"]["tokens"] == tokens(text or "")
        assert r["edited"]["tokens"] == tokens(want) == sum(x["tokens"] for x in r["edited"]["leaves"])


def test_a_small_edit_encodes_a_small_region(spark):
    df = spark.range(1).select(F.expr("repeat('some words of text ', 20000)").alias("text")).withColumn(
        "edits", F.expr("array(struct(5000 as start, 3 as length, 'new' as replacement))")
    )
    r = apply_edits(count_tokens(df)).first()["edited"]
    assert 0 < r["encoded"] < 5000
    assert apply_edits(count_tokens(df.limit(0))).count() == 0
