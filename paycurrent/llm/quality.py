"""Document quality: basic word counts, and compression ratios within bands.

Text that repeats itself compresses far better than prose, and encoded or random
data hardly at all. Ratios fall as texts get longer, because the compressor finds
more to refer back to, so every length class has limits of its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycurrent.llm.common import free_name, per_text

SPACE = b" \t\n\r\x0b\x0c"
# Continuation bytes of UTF-8: dropping them leaves one byte for each code point.
CONTINUATION = bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"

VERDICT = (
    "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint,"
    " n_repeat_words: bigint, ratio: double, odd_chunks: double, base_failed: boolean, kept: boolean>"
)


@dataclass(frozen=True)
class Bands:
    """Limits of the compression ratio (compressed size / size).

    ``limits`` lists (size in bytes up to which it holds, lowest, highest ratio).
    ``chunk`` is the size of the fixed chunks, judged by the limits for their own
    size; a text fails when more than ``max_odd`` of its chunks lie outside them.
    """

    limits: tuple[tuple[float, float, float], ...] = field(
        default=(
            (512, 0.36, 0.98),
            (1024, 0.34, 0.90),
            (2048, 0.33, 0.84),
            (4096, 0.32, 0.78),
            (8192, 0.30, 0.74),
            (16384, 0.28, 0.72),
            (65536, 0.25, 0.70),
            (float("inf"), 0.18, 0.70),
        )
    )
    chunk: int = 4096
    max_odd: float = 0.34
    level: int = 3

    def outside(self, size: int, ratio: float) -> bool:
        low, high = next((a, b) for most, a, b in self.limits if size <= most)
        return not low <= ratio <= high


def repeated_words(words: list[bytes]) -> int:
    """Number of words that lie in a three-word window which occurs twice or more."""
    if len(words) < 4:
        return 0
    ids: dict[bytes, int] = {}
    seq = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    pairs = seq[:-1] * len(ids) + seq[1:]
    if len(ids) > 2_000_000:  # the product of three ids would not fit in 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, which, times = np.unique(pairs[:-1] * len(ids) + seq[2:], return_inverse=True, return_counts=True)
    again = times[which] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift : shift + len(again)] |= again
    return int(inside.sum())


def repeated_lines(text: bytes) -> int:
    """Number of lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def judge(text: bytes | None, tools: tuple[Bands, zstandard.ZstdCompressor, int, int]) -> tuple:
    """The counts and the verdict of one text, in the order of ``VERDICT``."""
    bands, press, min_words, max_repeat = tools
    text = text or b""
    words = text.split()
    chars = len(text.translate(None, SPACE + CONTINUATION))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    repeats = repeated_words(words)
    failed = len(words) < min_words or 100 * repeats > max_repeat * len(words)
    ratio, odd = 0.0, 0.0
    if text:
        ratio = len(press.compress(text)) / len(text)
        # The rest after the last full chunk counts with it, so no chunk is very short.
        starts = range(0, max(len(text) - bands.chunk + 1, 1), bands.chunk)
        ends = [*list(starts)[1:], len(text)]
        chunks = [text[a:b] for a, b in zip(starts, ends)]
        if len(chunks) > 1:
            odd = sum(bands.outside(len(c), len(press.compress(c)) / len(c)) for c in chunks) / len(chunks)
    kept = bool(text) and not failed and not bands.outside(len(text), ratio) and odd <= bands.max_odd
    return len(words), chars, symbols, repeated_lines(text), repeats, ratio, odd, failed, kept


def quality_verdicts(
    docs: DataFrame, text: str = "text", bands: Bands = Bands(), min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """``docs`` with one more column, a struct of counts, compression figures and verdict.

    The struct is named ``quality`` (or ``quality_`` and so on when taken). A text fails the
    basic rules with fewer than ``min_words`` words or with more than ``max_repeat_percent``
    percent of its words in repeated three-word windows. Of the others, those with a
    compression ratio outside their ``bands``, as a whole or in too many chunks, are not kept.

    Every row gets one verdict: null and empty texts have no words and fail, repeated rows
    are judged alike, an empty table gives an empty one, and other columns pass unchanged.
    """

    def tools():
        return bands, zstandard.ZstdCompressor(level=bands.level), min_words, max_repeat_percent

    return docs.withColumn(free_name(docs, "quality"), per_text(judge, VERDICT, tools)(F.col(text)))
