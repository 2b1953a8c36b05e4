"""Packing documents into training sequences of a fixed number of tokens.

Documents longer than a sequence fill whole ones first. What remains of each is sorted
into length classes. All combinations of up to three classes that fill a sequence are
enumerated, and non-negative least squares finds how often to repeat each one so that
together they use up the histogram of lengths. Documents enter these sequences uncut. The
few that rounding leaves over are cut to fill the gaps and, end to end, further sequences.

Each task packs its own documents, a bounded number of tokens at a time, so nothing is
shuffled and a lost task is simply run again.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from paycurrent.llm.bpe import default_ranks, load_encoding


@dataclass(frozen=True)
class Piece:
    """Consecutive tokens of one document."""

    doc: Any
    start: int
    ids: np.ndarray
    doc_tokens: int

    def split(self, at: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.doc, self.start, self.ids[:at], self.doc_tokens),
            Piece(self.doc, self.start + at, self.ids[at:], self.doc_tokens),
        )


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |a x - b|, by the active-set method of Lawson and Hanson.

    At most as many entries as ``a`` has rows are above zero.
    """
    x = np.zeros(a.shape[1])
    used = np.zeros(a.shape[1], bool)
    small = 1e-9 * max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(3 * a.shape[0]):
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= small:
            break
        used[gain.argmax()] = True
        while True:
            trial = np.zeros(a.shape[1])
            trial[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            below = used & (trial <= small)
            if not below.any():
                break
            # Go towards the trial until the first entry reaches zero, and drop that entry.
            steps = x[below] / np.maximum(x[below] - trial[below], small)
            x = x + steps.min() * (trial - x)
            used &= x > small
            x[~used] = 0
        x = trial
    return x


@lru_cache(maxsize=4)
def combinations(classes: int) -> tuple[list[tuple[int, ...]], np.ndarray]:
    """All groups of one to three length classes that add up to ``classes``, and their count matrix."""
    groups = [(classes,)]
    groups += [(a, classes - a) for a in range(1, classes // 2 + 1)]
    groups += [(a, b, classes - a - b) for a in range(1, classes) for b in range(a, classes) if classes - a - b >= b]
    uses = np.zeros((classes, len(groups)))
    for column, group in enumerate(groups):
        for c in group:
            uses[c - 1, column] += 1
    return groups, uses


class Leftovers:
    """Pieces that may be cut, read as one stream of tokens."""

    def __init__(self, pieces: list[Piece]):
        self.pieces = deque(pieces)
        self.tokens = sum(len(p.ids) for p in pieces)

    def add(self, pieces: list[Piece]) -> None:
        self.pieces.extend(pieces)
        self.tokens += sum(len(p.ids) for p in pieces)

    def take(self, tokens: int) -> list[Piece]:
        taken = []
        self.tokens -= tokens
        while tokens:
            piece = self.pieces.popleft()
            if len(piece.ids) > tokens:
                piece, rest = piece.split(tokens)
                self.pieces.appendleft(rest)
            taken.append(piece)
            tokens -= len(piece.ids)
        return taken


def pack_block(pieces: list[Piece], window: int, classes: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences made of ``pieces``, all shorter than ``window``, and the pieces left, less than one sequence."""
    width = -(-window // classes)
    by_class: list[list[Piece]] = [[] for _ in range(classes)]
    for piece in sorted(pieces, key=lambda p: len(p.ids)):
        by_class[-(-len(piece.ids) // width) - 1].append(piece)
    groups, uses = combinations(classes)
    repeats = non_negative_least_squares(uses, np.array([len(c) for c in by_class], float))
    sequences = []
    for column in np.flatnonzero(repeats >= 1):
        for _ in range(int(repeats[column])):
            if all(len(by_class[c - 1]) >= groups[column].count(c) for c in groups[column]):
                sequences.append([by_class[c - 1].pop() for c in groups[column]])
    rest = Leftovers([piece for own in reversed(by_class) for piece in own])
    gaps = [window - sum(len(p.ids) for p in sequence) for sequence in sequences]
    while sum(gaps) > rest.tokens:
        gaps.pop()
        rest.add(sequences.pop())
    for sequence, gap in zip(sequences, gaps):
        sequence += rest.take(gap)
    while rest.tokens >= window:
        sequences.append(rest.take(window))
    return sequences, list(rest.pieces)


def pack_stream(
    documents: Iterator[tuple[Any, np.ndarray]], window: int, classes: int, block: int
) -> Iterator[list[Piece]]:
    """Pack (document, token ids) pairs, holding about ``block`` tokens at a time.

    The end is cut into sequences whose lengths are powers of two, which need no padding.
    """
    held: list[Piece] = []
    tokens = 0
    for doc, ids in documents:
        piece = Piece(doc, 0, ids, len(ids))
        while len(piece.ids) >= window:
            full, piece = piece.split(window)
            yield [full]
        if len(piece.ids):
            held.append(piece)
            tokens += len(piece.ids)
        if tokens >= block:
            sequences, held = pack_block(held, window, classes)
            tokens = sum(len(p.ids) for p in held)
            yield from sequences
    sequences, held = pack_block(held, window, classes)
    yield from sequences
    end = Leftovers(held)
    while end.tokens:
        yield end.take(1 << (end.tokens.bit_length() - 1))


def pack_documents(
    docs: DataFrame,
    doc: str = "doc_id",
    text: str = "text",
    window: int = 2048,
    end_id: int = 1,
    ranks: str | None = None,
    classes: int = 64,
    block: int = 2_000_000,
) -> DataFrame:
    """Encode all documents and pack them into sequences of ``window`` tokens without padding.

    A document is the ids of its text followed by ``end_id``. Returns one row per piece:
    ``doc_id``, ``start`` (tokens of the document before it), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (place in the sequence, gapless from 0) and ``ids`` (its tokens as
    little-endian unsigned 32-bit integers). Only the last few sequences of a task are shorter
    than ``window``; their lengths are powers of two.

    ``ranks`` is the path of the BPE rank file, by default the 50k one in TOKENIZER_DIR. A null or
    empty text is a document of ``end_id`` alone. Rows that repeat a document, its id or a null id are
    packed as documents of their own. An empty table gives an empty result.
    """
    path = ranks or default_ranks()
    rows = docs.select(F.col(doc).alias("doc_id"), F.make_valid_utf8(text).alias("text"))
    id_type = to_arrow_type(rows.schema["doc_id"].dataType)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoding(path).encode_to_numpy

        def documents() -> Iterator[tuple[Any, np.ndarray]]:
            for batch in batches:
                for key, body in zip(batch["doc_id"], batch["text"]):
                    yield key.as_py(), np.append(encode(body.as_py() or "", allowed_special="all"), np.uint32(end_id)).astype("<u4")

        first = TaskContext.get().partitionId() << 36
        columns: list[list] = [[] for _ in range(7)]
        for number, sequence in enumerate(pack_stream(documents(), window, classes, block)):
            offset = 0
            for p in sequence:
                row = (p.doc, p.start, len(p.ids), p.doc_tokens, first + number, offset, p.ids.tobytes())
                for column, value in zip(columns, row):
                    column.append(value)
                offset += len(p.ids)
            if len(columns[0]) >= 2000:
                yield batch_of(columns)
                columns = [[] for _ in range(7)]
        yield batch_of(columns)

    def batch_of(columns: list[list]) -> pa.RecordBatch:
        kinds = [id_type, *[pa.int64()] * 5, pa.binary()]
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        pack,
        f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary",
    )
