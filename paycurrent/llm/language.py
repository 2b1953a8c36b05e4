"""Language identification: multinomial naive Bayes over hashed character n-grams.

Letters are lower-cased, everything between them becomes one space, and the n-grams of
one to ``max_n`` characters are hashed into a fixed number of buckets. Spark sums
their counts per language; the matrix of log-probabilities (buckets x languages) is small
and of fixed width, so every task gets it by broadcast and scores texts in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycurrent.llm.common import free_name, per_text

UNDETERMINED = "und"
# Characters hashed at a time, which bounds the memory that a very long text needs.
BLOCK = 1 << 19


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or a space where it is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def ngram_buckets(text: bytes, buckets: int, max_n: int) -> Iterator[np.ndarray]:
    """The buckets of all n-grams of a text, in blocks. Nothing for a text without letters."""
    codes = letter_table()[np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
    keep = codes != 32
    keep[1:] |= codes[:-1] != 32  # the first space after a word stays
    codes = codes[keep]
    if not (codes != 32).any():
        return
    codes = np.concatenate(([32], codes)).astype(np.uint32)
    for start in range(0, len(codes), BLOCK):
        part = codes[start : start + BLOCK + max_n - 1]
        own = min(BLOCK, len(codes) - start)
        mixed = np.zeros(len(part), np.uint32)
        for n in range(1, max_n + 1):
            # Extend every (n-1)-gram by the character behind it.
            tail = part[n - 1 :]
            mixed = (mixed[: len(tail)] ^ tail) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
            yield (mixed[:own] + np.uint32(n)) % np.uint32(buckets)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in code-point order, with a row of log-probabilities for each bucket."""

    languages: tuple[str, ...]
    log_prob: np.ndarray  # buckets x languages
    prior: np.ndarray
    max_n: int


def train_language_model(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    buckets: int = 1 << 16,
    max_n: int = 4,
    max_rows: int = 40_000,
    smoothing: float = 0.5,
) -> LanguageModel:
    """Count n-grams per language over labelled rows.

    Rows without a text or label are left out. When more than ``max_rows`` remain, a
    sample of about that many, picked by a hash of the text and the row's place, is counted. A table without
    labelled rows gives a model without languages. What returns to the
    driver is one number for each bucket and language.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).cast("binary").alias("text")
    )
    share = max_rows / max(rows.count(), 1)
    if share < 1:
        # Equal texts are picked one by one, or a sample of few different texts could be empty.
        rows = rows.withColumn("place", F.monotonically_increasing_id())
        rows = rows.where(F.pmod(F.xxhash64("text", "place"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in batches:
            for name, body in zip(batch["lang"].to_pylist(), batch["text"]):
                sums = found.setdefault(name, np.zeros(buckets, np.int64))
                texts[name] = texts.get(name, 0) + 1
                for ids in ngram_buckets(body.as_buffer().to_pybytes(), buckets, max_n):
                    sums += np.bincount(ids, minlength=buckets)
        for name, sums in found.items():
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": pa.array([name] * (buckets + 1), pa.string()),
                    "bucket": pa.array(range(-1, buckets), pa.int32()),
                    "n": pa.array(np.concatenate(([texts[name]], sums)), pa.int64()),
                }
            )

    totals = (
        rows.mapInArrow(count, "lang string, bucket int, n bigint")
        .where("n > 0").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = tuple(sorted(totals["lang"].unique()))
    counts = np.zeros((buckets + 1, len(languages)))
    counts[totals["bucket"] + 1, [languages.index(x) for x in totals["lang"]]] = totals["n"]
    texts, grams = counts[0], counts[1:] + smoothing
    return LanguageModel(
        languages,
        np.log(grams / grams.sum(axis=0)).astype(np.float32) if languages else grams.astype(np.float32),
        np.log(texts / texts.sum()) if languages else texts,
        max_n,
    )


def predict(text: bytes | None, model: LanguageModel) -> tuple[str, float]:
    """The likeliest language of a text and its probability; ties go to the first language."""
    total, grams = model.prior.astype(np.float64), 0
    if text and model.languages:
        for ids in ngram_buckets(text, len(model.log_prob), model.max_n):
            total = total + model.log_prob[ids].sum(axis=0, dtype=np.float64) / model.max_n
            grams += len(ids)
    if not grams:
        return UNDETERMINED, 0.0
    # N-grams of different lengths overlap, so each length counts for its share only.
    odds = np.exp(total - total.max())
    best = int(np.argmax(total))
    return model.languages[best], float(odds[best] / odds.sum())


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with one more column, a struct of ``lang_pred`` and ``score`` (0 to 1).

    The struct is named ``language`` (or ``language_`` and so on when taken). A null text or one
    without a letter is ``und`` with score 0, and so is every text when the model
    knows no language. Whole texts are scored, in blocks when long. Repeated rows get equal
    results, an empty table gives an empty one, and other columns pass unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    score = per_text(predict, "struct<lang_pred: string, score: double>", lambda: shared.value)
    return docs.withColumn(free_name(docs, "language"), score(F.col(text)))
