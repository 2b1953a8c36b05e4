"""Token counts that follow edits without encoding a text anew.

A text is cut into leaves where a word ends before a space or line break. No token of a byte-level
BPE spans such a place, and nothing before it changes what follows, so the counts of leaves add up to
that of the text. A binary tree over the leaves sums characters and tokens. An edit goes down the tree
to the leaves that it touches, joins them (with a neighbour, where it has upset the place between
them), encodes only that region and updates the sums above it.

The leaves of a text are stored as a small column beside it, so later edits start from there.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from paycurrent.llm.bpe import default_ranks, load_encoding
from paycurrent.llm.common import free_name

# Characters after which a leaf ends at the next safe place.
LEAF = 1024
SAFE = re.compile(r"\S(?=[ \n])")
LEAVES = "array<struct<chars: int, tokens: int>>"


def cut_leaves(text: str) -> list[str]:
    """The leaves of a text; one that has no safe place is a single leaf."""
    leaves, start = [], 0
    while len(text) - start > LEAF and (place := SAFE.search(text, start + LEAF)):
        leaves.append(text[start : place.end()])
        start = place.end()
    return [*leaves, text[start:]]


def safe_between(left: str, right: str) -> bool:
    return not left[-1].isspace() and right[0] in " \n"


class CountTree:
    """Sums of characters and tokens over the leaves of one text."""

    def __init__(self, leaves: list[str], tokens: list[int], count: Callable[[str], int]):
        self.count = count
        self.encoded = 0  # characters encoded because of edits
        self._build(leaves, tokens)

    def _build(self, leaves: list[str], tokens: list[int]) -> None:
        self.width = 1 << (len(leaves) - 1).bit_length()
        self.leaves = leaves + [""] * (self.width - len(leaves))
        blank = [0] * self.width
        self.chars = blank + [len(leaf) for leaf in self.leaves]
        self.tokens = blank + tokens + [0] * (self.width - len(tokens))
        for node in range(self.width - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        node = leaf + self.width
        self.leaves[leaf], self.chars[node], self.tokens[node] = text, len(text), tokens
        while node := node // 2:
            self._sum(node)

    def _find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a position, and the position in it. The end belongs to the last leaf."""
        node = 1
        while node < self.width:
            node *= 2
            if position >= self.chars[node] and self.chars[node + 1]:
                position -= self.chars[node]
                node += 1
        return node - self.width, position

    def _beside(self, leaf: int, step: int) -> int | None:
        """The next leaf with text on one side."""
        leaf += step
        while 0 <= leaf < self.width:
            if self.leaves[leaf]:
                return leaf
            leaf += step
        return None

    def edit(self, start: int, length: int, replacement: str) -> None:
        """Replace ``length`` characters from ``start`` on. Both are cut to the text."""
        start = min(max(start, 0), self.chars[1])
        end = min(start + max(length, 0), self.chars[1])
        low, before = self._find(start)
        high, after = self._find(end)
        region = self.leaves[low][:before] + replacement + self.leaves[high][after:]
        while (left := self._beside(low, -1)) is not None and not (region and safe_between(self.leaves[left], region)):
            low, region = left, self.leaves[left] + region
        while (right := self._beside(high, 1)) is not None and not (region and safe_between(region, self.leaves[right])):
            high, region = right, region + self.leaves[right]
        self.encoded += len(region)
        if len(region) <= 4 * LEAF:
            self._set(low, region, self.count(region))
            for leaf in range(low + 1, high + 1):
                if self.leaves[leaf]:
                    self._set(leaf, "", 0)
        else:  # a long insertion gets leaves of its own; the counts of the others are kept
            parts, tokens = cut_leaves(region), self.tokens[self.width :]
            self._build(
                self.leaves[:low] + parts + self.leaves[high + 1 :],
                tokens[:low] + [self.count(p) for p in parts] + tokens[high + 1 :],
            )

    def stored(self) -> list[tuple[int, int]]:
        return [(len(leaf), n) for leaf, n in zip(self.leaves, self.tokens[self.width :]) if leaf]


def token_counter(ranks: str) -> Callable[[str], int]:
    encode = load_encoding(ranks).encode_to_numpy
    return lambda text: len(encode(text, allowed_special="all")) if text else 0


def count_tokens(docs: DataFrame, text: str = "text", ranks: str | None = None) -> DataFrame:
    """``docs`` with one more column, a struct of ``tokens`` and ``leaves`` for later edits.

    The struct is named ``counted`` (or ``counted_`` and so on when taken). A null or empty text has no
    tokens and no leaves. ``ranks`` is the path of the BPE rank file, by default the 50k one in TOKENIZER_DIR.
    """
    path = ranks or default_ranks()
    returns = f"struct<tokens: bigint, leaves: {LEAVES}>"
    kind = to_arrow_type(DataType.fromDDL(returns))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = token_counter(path)
        for texts in batches:
            leaves = [[{"chars": len(x), "tokens": count(x)} for x in cut_leaves(t or "") if x] for t in texts.to_pylist()]
            totals = [sum(x["tokens"] for x in own) for own in leaves]
            yield pa.StructArray.from_arrays([pa.array(totals, kind[0].type), pa.array(leaves, kind[1].type)], fields=list(kind))

    return docs.withColumn(free_name(docs, "counted"), F.arrow_udf(run, returns).asNondeterministic()(F.make_valid_utf8(text)))


def apply_edits(
    docs: DataFrame, text: str = "text", leaves: str = "counted.leaves", edits: str = "edits", ranks: str | None = None
) -> DataFrame:
    """``docs`` with one more column, a struct that describes each text after its edits.

    ``leaves`` is what ``count_tokens`` stored. ``edits`` is an array of structs (start, length, replacement), applied
    one after the other, each to the text that the one before it left. The struct, named ``edited``
    (or ``edited_`` and so on), holds the new ``text``, ``tokens`` and ``leaves``, and in ``encoded`` the number of
    characters that had to be encoded.

    Edits that reach beyond a text are cut to it. Null edits and null lists change nothing; a null
    replacement or text is empty. Repeated rows get equal results, and an empty table gives an empty one.
    """
    path = ranks or default_ranks()
    returns = f"struct<text: string, tokens: bigint, leaves: {LEAVES}, encoded: bigint>"
    kind = to_arrow_type(DataType.fromDDL(returns))

    def run(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        count = token_counter(path)
        for columns in batches:
            rows = []
            for body, stored, changes in zip(*(c.to_pylist() for c in columns)):
                parts, start = [], 0
                for leaf in stored or []:
                    parts.append((body or "")[start : start + leaf["chars"]])
                    start += leaf["chars"]
                tree = CountTree(parts or [""], [leaf["tokens"] for leaf in stored or []] or [0], count)
                for change in changes or []:
                    if change is not None:
                        tree.edit(change["start"] or 0, change["length"] or 0, change["replacement"] or "")
                own = [{"chars": c, "tokens": n} for c, n in tree.stored()]
                rows.append(("".join(tree.leaves), tree.tokens[1], own, tree.encoded))
            values = zip(*rows) if rows else [[]] * len(kind)
            yield pa.StructArray.from_arrays([pa.array(v, f.type) for v, f in zip(values, kind)], fields=list(kind))

    change = F.arrow_udf(run, returns).asNondeterministic()
    return docs.withColumn(free_name(docs, "edited"), change(F.make_valid_utf8(text), F.col(leaves), F.col(edits)))
