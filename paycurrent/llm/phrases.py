"""Phrases: words that occur together more often than apart, mined level by level in each language.

A phrase can only be frequent if everything in it is (the Apriori rule). So after the frequent words come the pairs of
them, then the phrases of three words whose first and last two are frequent, and so on. Words and phrases go by 64-bit
hashes. Every task gets filters of the frequent ones found so far. A filter keeps one bit for each of 2 ** 27 places, so its
size is fixed, however much text there is. It lets every frequent phrase pass and few others, more of them the more
phrases there are. These cost time but change nothing, as Spark counts all candidates and keeps those that occur often enough.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paycurrent.llm.common import shared_folder, stored

LONGEST = 4
# Signs that end a piece of text become a byte that UTF-8 doesn't use; phrases don't reach across it.
END = b"\xff"
ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", END * 10)
# Words counted at once in a task.
POSITIONS = 2_000_000


def plain(text: pa.Scalar) -> bytes:
    """The UTF-8 bytes of a text, A-Z in lower case and with marked ends."""
    return text.as_buffer().to_pybytes().lower().translate(ENDS) if text.is_valid else b""


def word_hash(lang: bytes, word: bytes) -> int:
    """64-bit hash of a word in a language."""
    return xxhash.xxh3_64_intdigest(word, xxhash.xxh3_64_intdigest(lang))


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word``, ``hash`` and ``n`` of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[bytes, Counter] = {}

        def result() -> pa.RecordBatch:
            rows = [(lang, w, word_hash(lang, w), n) for lang, c in totals.items() for w, n in c.items()]
            langs, words, hashes, counts = zip(*rows) if rows else ([], [], [], [])
            totals.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.binary()), pa.array(words, pa.binary()), pa.array(np.array(hashes, np.uint64).view(np.int64)), pa.array(counts, pa.int64())],
                ["lang", "word", "hash", "n"],
            )

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                totals.setdefault(lang, Counter()).update(plain(text).replace(END, b" ").split())
            if sum(map(len, totals.values())) > POSITIONS // 4:
                yield result()
        yield result()

    return docs.mapInArrow(count, "lang binary, word binary, hash bigint, n bigint").groupBy("lang", "word", "hash").agg(F.sum("n").alias("n"))


class PhraseTrie:
    """Phrases as a double-array trie over the numbers of their words, for as many as fit in memory.

    State 0 is the root. ``offset[s] + w`` is the state after word ``w`` in state ``s``, if ``parent`` says so.
    """

    def __init__(self, hashes: np.ndarray):
        self.words = np.sort(hashes)
        self.offset = np.zeros(len(hashes) + 1, np.int64)
        self.parent = np.zeros(len(hashes) + 1, np.int64)  # words follow the root, at offset 0
        self.parent[0] = -1

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The states one word on, 0 where the trie has none."""
        cells = np.minimum(self.offset[states] + words, len(self.parent) - 1)
        return np.where((states > 0) & (words > 0) & (self.parent[cells] == states), cells, 0)

    def candidates(self, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """State and next word of each possible phrase of ``size`` words whose parts are frequent."""
        states = words
        for depth in range(1, size - 1):
            states = self.step(states[:-1], words[depth:])
        found = np.flatnonzero((states[:-1] > 0) & (states[1:] > 0))
        return states[found], words[found + size - 1]

    def extended(self, states: np.ndarray, words: np.ndarray) -> PhraseTrie:
        """This trie with ``words`` after ``states``, which have had no followers so far."""
        new = copy(self)
        new.add(states, words)
        return new

    def add(self, states: np.ndarray, words: np.ndarray) -> None:
        order = np.lexsort((words, states))
        states, words = states[order], words[order]
        parents, starts, sizes = np.unique(states, return_index=True, return_counts=True)
        top = len(self.parent)
        room = top + len(self.words) + 4 * len(words) + 1
        self.parent = np.concatenate([self.parent, np.full(room - top, -1)])
        self.offset = np.concatenate([self.offset, np.zeros(room - top, np.int64)])
        draw = np.random.default_rng(len(words))
        for k in np.argsort(-sizes, kind="stable"):
            follow = words[starts[k] : starts[k] + sizes[k]]
            cells = self.free_cells(follow, draw, top)
            self.parent[cells] = parents[k]
            self.offset[parents[k]] = cells[0] - follow[0]
        used = max(top, int(np.flatnonzero(self.parent >= 0).max(initial=0)) + 1)
        self.parent, self.offset = self.parent[:used].copy(), self.offset[:used].copy()

    def free_cells(self, follow: np.ndarray, draw: np.random.Generator, top: int) -> np.ndarray:
        """Free cells for the followers of one state, at the distances of their numbers."""
        follow = follow - follow[0]
        places = len(self.parent) - int(follow[-1]) - top
        for width in (1, 1, 1, 64, 4096, 65536):
            first = top + int(draw.integers(max(1, places - width)))
            width = min(width, places)
            taken = np.zeros(width, bool)
            for cell in follow:
                taken |= self.parent[first + cell : first + cell + width] >= 0
            if not taken.all():
                return follow + first + int(taken.argmin())
        end = len(self.parent)
        self.parent = np.concatenate([self.parent, np.full(follow[-1] + 1, -1)])
        self.offset = np.concatenate([self.offset, np.zeros(follow[-1] + 1, np.int64)])
        return follow + end

    def phrases(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Word hashes of the phrases that end with ``words`` after ``states``, with zeros in front of short ones."""
        rows = [words]
        while states.any():
            before = np.maximum(self.parent[states], 0)
            rows.append(np.where(states > 0, states - self.offset[before], 0))
            states = before
        numbers = np.stack(rows[::-1], axis=1)
        return np.where(numbers > 0, self.words[numbers - 1], 0).astype(np.uint64)


# A filter has this many parts, each made in a task of its own, of this many places.
PARTS, PLACES = 256, 1 << 19


def frequent_filter(keys: DataFrame) -> np.ndarray:
    """16 MB with a bit for the place of every hash in the single column of ``keys``."""

    def part(rows: pa.Table) -> pa.Table:
        hashes = rows["key"].to_numpy().view(np.uint64)
        taken = np.zeros(PLACES, bool)
        taken[(hashes >> np.uint64(37)) % np.uint64(PLACES)] = True
        return pa.table({"part": pa.array([int(hashes[0] >> np.uint64(56))], pa.int32()), "bits": pa.array([np.packbits(taken, bitorder="little").tobytes()])})

    keys = keys.select(F.col(keys.columns[0]).alias("key"))
    parts = keys.groupBy(F.shiftrightunsigned("key", 56)).applyInArrow(part, "part int, bits binary")
    table = np.zeros((PARTS, PLACES // 8), np.uint8)
    # 256 rows at most, however many keys there are.
    for row in parts.collect():
        table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return table.reshape(-1)


def passing(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether a filter has the places of ``hashes``."""
    places = hashes >> np.uint64(37)
    return (table[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1


def longer_hashes(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of ``phrases`` with one more of ``words`` each."""
    mixed = phrases * np.uint64(0x9E3779B97F4A7C15) + words
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def candidates(words: np.ndarray, filters: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of all phrases whose parts pass ``filters``: one for pairs, one for three words, and so on.

    Phrases are one word longer than those of the last filter. ``words`` has zeros where phrases end.
    """
    places = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0))
    hashes = longer_hashes(words[places], words[places + 1])
    for size, table in enumerate(filters, 3):
        frequent = passing(table, hashes)
        places, hashes = places[frequent], hashes[frequent]
        followed = np.flatnonzero(places[1:] == places[:-1] + 1)
        places = places[followed]
        hashes = longer_hashes(hashes[followed], words[places + size - 1])
    return places, hashes


class FrequentWords(dict):
    """Hashes of the words of a language that pass a filter, else 0, remembered for the words seen lately."""

    def __init__(self, lang: bytes, table: np.ndarray):
        self.lang, self.table = lang, table

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        value = word_hash(self.lang, word)
        place = value >> 37
        found = self[word] = value if self.table[place >> 3] >> (place & 7) & 1 else 0
        return found


def hashed_words(docs: DataFrame, shared: Broadcast[np.ndarray]) -> DataFrame:
    """``hashes`` of the words of each text, with 0 for ends and for words that are not frequent.

    ``block`` numbers blocks of successive texts with some ``POSITIONS`` words each.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, FrequentWords] = {}
        seen, first = 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            blocks = []
            found = []
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                of_lang = known.setdefault(lang, FrequentWords(lang, shared.value))
                words = plain(text).replace(END, b" \xff ").split()
                hashes = np.fromiter((0 if w == END else of_lang[w] for w in words), np.uint64, len(words))
                hashes = np.append(hashes, np.uint64(0))
                # One zero is enough to part phrases.
                found.append(hashes[(hashes > 0) | (np.append(np.uint64(0), hashes[:-1]) > 0)].view(np.int64))
                blocks.append(first + seen // POSITIONS)
                seen += len(found[-1])
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["block", "hashes"])

    return docs.mapInArrow(find, "block bigint, hashes array<bigint>")


def joined_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Each block's number and the word hashes of its texts, with a zero at the end."""
    held: list[np.ndarray] = []
    current = None
    for batch in batches:
        blocks = batch["block"].to_numpy()
        starts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for start, end in zip(starts, starts[1:]):
            if start == end:
                continue
            if held and blocks[start] != current:
                yield current, np.concatenate([*held, np.zeros(1, np.uint64)])
                held.clear()
            current = int(blocks[start])
            held.append(batch["hashes"].slice(start, end - start).flatten().to_numpy().view(np.uint64))
    if held:
        yield current, np.concatenate([*held, np.zeros(1, np.uint64)])


def count_candidates(hashed: DataFrame, filters: list[Broadcast[np.ndarray]]) -> DataFrame:
    """``phrase`` (its hash), ``n`` and the first ``block`` of all phrases whose parts pass ``filters``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, words in joined_texts(batches):
            keys, counts = np.unique(candidates(words, [f.value for f in filters])[1], return_counts=True)
            columns = keys.view(np.int64), counts.astype(np.int64), np.full(len(keys), block)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["phrase", "n", "block"])

    counted = hashed.mapInArrow(count, "phrase bigint, n bigint, block bigint")
    # Tasks have counted for themselves, so there is little left to add up before the shuffle.
    return counted.repartition("phrase").groupBy("phrase").agg(F.sum("n").alias("n"), F.min("block").alias("block"))


def filter_keys(found: DataFrame) -> DataFrame:
    """``key``: each phrase in ``found`` on its own and together with its first block."""

    def mix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrases, blocks = (batch[c].to_numpy().view(np.uint64) for c in ("phrase", "block"))
            keys = np.concatenate([phrases, longer_hashes(phrases, blocks)])
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["key"])

    return found.select("phrase", "block").mapInArrow(mix, "key bigint")


def spellings(hashed: DataFrame, filters: list[Broadcast[np.ndarray]]) -> DataFrame:
    """``phrase`` and the hashes ``word0``, ``word1`` and so on of its words, for the phrases in the last filter and few others.

    However many blocks a phrase occurs in, only the first one spells it.
    """
    size = len(filters) + 1

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, words in joined_texts(batches):
            places, hashes = candidates(words, [f.value for f in filters[:-1]])
            frequent = passing(filters[-1].value, hashes)
            places, hashes = places[frequent], hashes[frequent]
            here = passing(filters[-1].value, longer_hashes(hashes, np.uint64(block)))
            keys, first = np.unique(hashes[here], return_index=True)
            places = places[here][first]
            spelled = [words[places + i] for i in range(size)]
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (keys, *spelled)], ["phrase", *parts])

    parts = [f"word{i}" for i in range(size)]
    return hashed.mapInArrow(spell, ", ".join(f"{c} bigint" for c in ["phrase", *parts]))


def spelled_out(found: DataFrame, hashed: DataFrame, filters: list[Broadcast[np.ndarray]]) -> DataFrame:
    """``words`` (an array of word hashes) and ``f`` of the counted phrases in ``found``, which the last of ``filters`` holds."""
    parts = [f"word{i}" for i in range(len(filters) + 1)]
    named = spellings(hashed, filters).groupBy("phrase").agg(*[F.first(c).alias(c) for c in parts])
    return named.join(found, "phrase").select(F.array(*parts).alias("words"), F.col("n").alias("f"))


def frequent_phrases(docs: DataFrame, words: DataFrame, min_count: int, folder: str) -> DataFrame:
    """``words`` (an array of word hashes) and ``f`` of all phrases of two to four words that occur often enough."""
    context = docs.sparkSession.sparkContext
    often = frequent_filter(words.where(F.col("n") >= min_count).select("hash"))
    hashed = stored(hashed_words(docs, context.broadcast(often)), folder, "hashed")
    phrases, filters = None, []
    for size in range(2, LONGEST + 1):
        found = stored(count_candidates(hashed, filters).where(F.col("n") >= min_count), folder, f"phrases{size}")
        filters = [*filters, context.broadcast(frequent_filter(filter_keys(found)))]
        level = spelled_out(found, hashed, filters)
        phrases = level if phrases is None else phrases.union(level)
    return stored(phrases, folder, "phrases")


def lowest_cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` with ``l``, ``r`` and ``score`` of the cut into two parts that holds them together least.

    The score is 2,000,000 times the phrase's count by the sum of those of its parts, rounded down. Of equal
    scores the first cut counts. Decimals keep it exact where products pass 64 bits.
    """
    cuts = phrases.select("words", "f", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.slice("words", 1, F.col("k"))).withColumn("right", F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")))
    parts = cuts.join(counts.select(F.col("words").alias("left"), F.col("f").alias("l")), "left")
    parts = parts.join(counts.select(F.col("words").alias("right"), F.col("f").alias("r")), "right")
    score = F.expr("(cast(f as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + cast(r as decimal(20, 0)))")
    lowest = parts.withColumn("score", score).groupBy("words", "f").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return lowest.select("words", "f", "cut.l", "cut.r", "cut.score")


def not_contained(phrases: DataFrame, percent: int = 80) -> DataFrame:
    """``phrases`` without those that mostly occur inside a longer one."""
    sizes = F.sequence(F.lit(2), F.size("words") - 1)
    inner = F.flatten(F.transform(sizes, lambda s: F.transform(F.sequence(F.lit(1), F.size("words") - s + 1), lambda i: F.slice("words", i, s))))
    longer = phrases.where(F.size("words") > 2).select(F.explode(inner).alias("words"), F.col("f").alias("longer"))
    longest = longer.groupBy("words").agg(F.max("longer").alias("longer"))
    mostly = 100 * F.col("longer").cast("decimal(20,0)") >= percent * F.col("f").cast("decimal(20,0)")
    return phrases.join(longest.withColumnRenamed("words", "inside"), F.col("words") == F.col("inside"), "left").where(
        F.col("longer").isNull() | ~mostly
    ).select(*phrases.columns)


def mine_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = 30, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words belong together most.

    Words are separated by spaces and tabs, A-Z counts as lower case, and phrases don't reach across ``.,;:!?`` or line
    ends. Phrases have two to four words and occur ``min_count`` times or more. Each is cut in two where its parts hold together
    least; see ``lowest_cuts`` for the score. A phrase is left out when a longer one has 80 % of its occurrences.

    Returns the first ``top`` phrases of each ``lang``, by score, count and text: ``rank``, ``phrase``, its count ``a``, those of its parts
    ``l`` and ``r``, the number ``n`` of words in the language, and ``score``. Rows without a language
    count as ``und``; null and empty texts have no words. Repeated rows count each time. An empty table gives an empty result.
    """
    folder = shared_folder(docs.sparkSession)
    rows = docs.select(F.coalesce(lang, F.lit("und")).cast("binary").alias("lang"), F.make_valid_utf8(text).cast("binary").alias("text"))
    words = stored(count_words(rows), folder, "words")
    phrases = frequent_phrases(rows, words, min_count, folder)
    often = words.where(F.col("n") >= min_count)
    counts = phrases.union(often.select(F.array("hash"), "n"))

    spelled = (
        phrases.select("words", F.posexplode("words").alias("place", "hash")).join(often.select("hash", "lang", "word"), "hash")
        .groupBy("words").agg(F.min("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("spelled"))
    )
    phrase = F.array_join(F.transform("spelled", lambda w: w["word"].cast("string")), " ")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    kept = lowest_cuts(not_contained(phrases), counts)
    named = kept.join(spelled, "words").withColumn("phrase", phrase).join(F.broadcast(totals), "lang")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("f"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select(
        F.col("lang").cast("string").alias("lang"), F.col("rank").cast("bigint").alias("rank"), "phrase", F.col("f").alias("a"), "l", "r", "n", "score"
    )
