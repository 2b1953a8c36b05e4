"""Toxicity of texts: averaged subword embeddings with a softmax on top.

A word is the bag of its character n-grams, so a misspelt or inflected word that was never seen
still gets most of its vector from the n-grams it shares with known ones. A text is the average
of its few most telling words: a handful of insults marks a long text as well as a short one. The
embedding of every n-gram and the softmax weights are trained together in numpy.

Training uses a bounded sample of labelled texts. The trained model reduces to one number for
each n-gram bucket, which tasks get by broadcast to score whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycurrent.llm.common import free_name, per_text

# Words handled at a time, which bounds the memory that a very long text needs.
BLOCK = 50_000
SPACE = 32
SIZES = (3, 4, 5)


def words_of(text: bytes) -> list[bytes]:
    return text.decode("utf-8", "replace").lower().encode().split()


def subwords(words: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of ``words`` and, for each, the position of its word.

    A word's start and end belong to its n-grams.
    """
    codes = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    word = np.cumsum(codes == SPACE, dtype=np.int32) - 1
    mixed = np.zeros(len(codes), np.uint32)
    found, owners = [], []
    for n in range(1, max(SIZES) + 1):
        count = len(codes) - n + 1
        if count <= 0:
            break
        # Extend every (n-1)-gram by the byte behind it.
        mixed = (mixed[:count] ^ codes[n - 1 :]) * np.uint32(0x01000193)
        mixed ^= mixed >> np.uint32(13)
        if n in SIZES:
            # Spaces may stand at either end only: none from the second place to the last but one.
            inside = word[n - 2 : n - 2 + count] == word[:count]
            found.append((mixed[inside] + np.uint32(n)) % np.uint32(buckets))
            owners.append(word[:count][inside])
    return np.concatenate(found).astype(np.int64), np.concatenate(owners)


def word_averages(values: np.ndarray, owners: np.ndarray, words: int) -> np.ndarray:
    """Average of the n-gram values of each word."""
    return np.bincount(owners, values, words) / np.maximum(np.bincount(owners, minlength=words), 1)


@dataclass(frozen=True)
class ToxicityModel:
    """The log-odds of each n-gram bucket, those of a text without words, and the words averaged."""

    odds: np.ndarray
    bias: float
    telling: int


class _Adam:
    """Adam steps on a list of arrays, in place."""

    def __init__(self, values: list[np.ndarray], rate: float):
        self.values, self.rate, self.step = values, rate, 0
        self.means = [np.zeros_like(v) for v in values]
        self.squares = [np.zeros_like(v) for v in values]

    def update(self, slopes: list[np.ndarray]) -> None:
        self.step += 1
        for value, slope, mean, square in zip(self.values, slopes, self.means, self.squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= self.rate * (mean / (1 - 0.9**self.step)) / (np.sqrt(square / (1 - 0.99**self.step)) + 1e-6)


def balanced_sample(rows: DataFrame, key: str, label: str = "toxic", max_rows: int = 1500) -> DataFrame:
    """About ``max_rows`` rows of each label (0 and 1) at most, picked by a hash of ``key``.

    Taken of a table of labels, the sample is small enough to be broadcast to the texts.
    """
    share = F.lit(0.0)
    for r in rows.where(F.col(label).isin(0, 1)).groupBy(label).count().collect():
        share = F.when(F.col(label) == r[label], min(1.0, max_rows / r["count"])).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000)


def train_toxicity_model(
    labelled: DataFrame,
    text: str = "text",
    label: str = "toxic",
    buckets: int = 1 << 17,
    width: int = 8,
    telling: int = 4,
    max_rows: int = 1500,
    epochs: int = 8,
    rate: float = 0.02,
    seed: int = 3,
) -> ToxicityModel:
    """Learn embeddings and softmax from texts labelled 0 or 1.

    In the first two epochs a text stands for random groups of ``telling`` of its words. Then it
    stands for the words that the model finds most toxic, one group of a toxic text and two of a clean one, so
    that clean texts correct what the model holds against them.

    ``max_rows`` bounds the texts used of each label (see ``balanced_sample``). Rows with a null text or
    label are left out. With only one label, or none, every text gets the same score: 1 if all are toxic, else 0.
    """
    rows = labelled.select(F.col(label).alias("toxic"), F.col(text).cast("binary").alias("text")).dropna()
    # Each row counts for itself, or equal texts would all be taken or left together.
    rows = rows.withColumn("place", F.monotonically_increasing_id())
    picked = balanced_sample(rows, "place", "toxic", max_rows).select("toxic", "text").limit(3 * max_rows).collect()
    sample = [(toxic, words) for toxic, body in sorted(picked) if (words := words_of(bytes(body)))]
    labels = np.array([toxic for toxic, _ in sample], int)
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(buckets, np.float32), 30.0 if labels.any() else -30.0, telling)
    vocabulary: dict[bytes, int] = {}
    texts = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words]) for _, words in sample]
    grams, owners = subwords(list(vocabulary), buckets)
    grams, sizes = grams[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(vocabulary))
    owners, starts = np.sort(owners), np.cumsum(sizes) - sizes

    draw = np.random.default_rng(seed)
    embedding, softmax, bias = draw.normal(0, 0.1, (buckets, width)), draw.normal(0, 0.3, (width, 2)), np.zeros(2)
    steps = _Adam([embedding, softmax, bias], rate)
    # Either label weighs as much as the other, however rare it is.
    balance = (len(labels) / 2 / np.bincount(labels))[labels]
    for epoch in range(epochs):
        for batch in np.array_split(draw.permutation(len(labels)), -(-len(labels) // 64)):
            if steps.step % 4 == 0:
                odds = embedding @ (softmax[:, 1] - softmax[:, 0])
                toxic_words = word_averages(odds[grams], owners, len(vocabulary))
            groups, members, weights = [], [], []
            for i in batch:
                if epoch < 2:
                    chosen = draw.permutation(texts[i])[: 32 * telling]
                else:
                    chosen = texts[i][np.argsort(-toxic_words[texts[i]])[: telling * (2 - labels[i])]]
                parts = [chosen[k : k + telling] for k in range(0, len(chosen), telling)]
                groups += parts
                members += [i] * len(parts)
                weights += [balance[i] / len(parts) / len(batch)] * len(parts)
            words, lengths = np.concatenate(groups), np.array([len(g) for g in groups])
            # One entry for each n-gram of each word of each group.
            count = sizes[words]
            entry = np.repeat(starts[words] - (np.cumsum(count) - count), count) + np.arange(count.sum())
            used = grams[entry]
            group = np.repeat(np.repeat(np.arange(len(groups)), lengths), count)
            share = np.repeat(1 / np.repeat(lengths, lengths) / np.maximum(count, 1), count)
            near = embedding[used] * share[:, None]
            average = np.stack([np.bincount(group, near[:, d], len(groups)) for d in range(width)], axis=1)
            logits = average @ softmax + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            error = (chance - np.eye(2)[labels[members]]) * np.array(weights)[:, None]
            back = error @ softmax.T
            slope = np.stack([np.bincount(used, back[group, d] * share, buckets) for d in range(width)], axis=1)
            steps.update([slope, average.T @ error, error.sum(axis=0)])
    odds = embedding @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(odds.astype(np.float32), float(bias[1] - bias[0]), telling)


def toxic_chance(text: bytes | None, model: ToxicityModel) -> tuple[float]:
    """The probability that a text is toxic."""
    words, most = words_of(text or b""), np.empty(0)
    for start in range(0, len(words), BLOCK):
        part = words[start : start + BLOCK]
        found, owners = subwords(part, len(model.odds))
        most = np.sort(np.append(most, word_averages(model.odds[found], owners, len(part))))[-model.telling :]
    logit = model.bias + (float(most.mean()) if len(most) else 0.0)
    return (float(1 / (1 + np.exp(-np.clip(logit, -700, 700)))),)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with one more column, a struct with the ``score`` (0 to 1) of each whole text.

    The struct is named ``toxicity`` (or ``toxicity_`` and so on when taken). Null and empty texts get
    the score of a text without words. Repeated rows get equal scores, an empty table
    gives an empty one, and other columns pass unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    score = per_text(toxic_chance, "struct<score: double>", lambda: shared.value)
    return docs.withColumn(free_name(docs, "toxicity"), score(F.col(text)))
