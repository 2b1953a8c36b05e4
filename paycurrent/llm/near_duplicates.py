"""Near-duplicate documents: MinHash candidates, confirmed on whole sets of word shingles.

Every distinct set of shingles gets one signature by one-permutation hashing: each shingle is hashed
once, the hashes are dealt into bins, and the smallest of each bin is kept. Empty bins copy
a random filled one (optimal densification), the same for all sets. Bands of bins that
agree put sets into a common bucket.

Within a bucket, candidate edges form a star: every member is tied to one of them, which bounds
the number of edges by the number of members. The connected components of these stars are small clusters
that hold every candidate pair. Each cluster is compared exactly, on whole sets, in one task, or in
blocks when it is large, and returns no more links than it takes to connect its similar members.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from paycurrent.llm.common import likely_among, shared_folder, stored
from paycurrent.llm.components import connected_components

# Most sets, and most shingles in them, that are compared with each other in one block.
BLOCK_SETS = 1000
BLOCK_SHINGLES = 4_000_000


class WordHashes(dict):
    """64-bit hashes of words, remembered for the words seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Signatures:
    """How shingles and signatures are made. A pair of sets with similarity s meets in no
    bucket with probability (1 - s ** rows) ** bands, 0.00002 for the defaults at 0.75."""

    words: int = 5
    bands: int = 40
    rows: int = 5

    @cached_property
    def edges(self) -> np.ndarray:
        """The first hash of each bin, and the end of the last one."""
        bins = self.bands * self.rows
        return np.array([-(-(k << 64) // bins) for k in range(bins)], np.uint64)

    @cached_property
    def draws(self) -> np.ndarray:
        """For each bin the bins to copy from, in the order in which they are tried. With a single filled
        bin, all draws miss it with a probability of one in a billion."""
        bins = self.bands * self.rows
        return np.random.default_rng(20).integers(0, bins, (bins, 20 * bins))

    def shingles(self, text: bytes | None, hashes: WordHashes) -> np.ndarray:
        """Sorted distinct hashes of a text's shingles; of all its words when they are too few for one."""
        words = (text or b"").lower().split()
        if not words:
            return np.empty(0, np.uint64)
        hashed = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        size = min(self.words, len(words))
        total = np.full(len(words) - size + 1, size, np.uint64)
        for k in range(size):
            total = mix(total + hashed[k : len(words) - size + 1 + k])
        return np.unique(total)

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """The bucket of each band for a set that is not empty."""
        starts = np.searchsorted(shingles, self.edges)
        filled = starts < np.append(starts[1:], len(shingles))
        values = shingles[np.minimum(starts, len(shingles) - 1)]
        empty = np.flatnonzero(~filled)
        source = np.full(len(empty), np.flatnonzero(filled)[0])
        waiting, tried = np.arange(len(empty)), 0
        while len(waiting) and tried < self.draws.shape[1]:
            # Most sets need few draws, very small ones many.
            tries = self.draws[empty[waiting], tried : 64 + 8 * tried]
            hits = filled[tries]
            found = hits.any(axis=1)
            source[waiting[found]] = tries[found, hits[found].argmax(axis=1)]
            waiting, tried = waiting[~found], 64 + 8 * tried
        values[empty] = values[source]
        bands = values.reshape(self.bands, self.rows)
        total = np.arange(self.bands, dtype=np.uint64)
        for k in range(self.rows):
            total = mix(total + bands[:, k])
        return total.view(np.int64)


def sign_documents(docs: DataFrame, how: Signatures) -> DataFrame:
    """``doc_id``, ``copy``, ``n_shingles``, ``digest`` (of the whole set) and ``buckets`` of each document."""
    kind = to_arrow_type(docs.schema["doc_id"].dataType)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            counts, digests, buckets = [], [], []
            for text in batch["text"]:
                found = how.shingles(text.as_buffer().to_pybytes() if text.is_valid else None, hashes)
                counts.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                buckets.append(how.buckets(found) if len(found) else None)
            columns = [batch["doc_id"].cast(kind), batch["copy"], pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "copy", "n_shingles", "digest", "buckets"])

    return docs.mapInArrow(
        sign, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, copy bigint, n_shingles bigint, digest binary, buckets array<bigint>"
    )


def shingle_sets(rows: DataFrame, how: Signatures) -> DataFrame:
    """``node`` and ``shingles`` for rows with node, digest and text, where the text has that digest."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            nodes, sets = [], []
            for node, digest, text in zip(batch["node"], batch["digest"], batch["text"]):
                found = how.shingles(text.as_buffer().to_pybytes() if text.is_valid else None, hashes)
                if xxhash.xxh3_128_digest(found.tobytes()) == digest.as_py():
                    nodes.append(node.as_py())
                    sets.append(found.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"]
            )

    return rows.select("node", "digest", "text").mapInArrow(collect, "node bigint, shingles array<bigint>")


def similar_links(shingles: list[np.ndarray], parts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect the similar sets among ``shingles``, as pairs of positions.

    When the sets come from two different ``parts``, only those of different parts are compared.
    """
    ends = np.cumsum([len(s) for s in shingles])
    starts, sizes = ends - [len(s) for s in shingles], np.array([len(s) for s in shingles])
    words, flat = np.unique(np.concatenate(shingles), return_inverse=True)
    root, links, present = np.arange(len(shingles)), [], np.zeros(len(words), np.int64)
    across = parts.min() != parts.max()
    for i in range(len(shingles)):
        if across and parts[i] != parts.min():
            continue
        present[flat[starts[i] : ends[i]]] = 1
        common = np.add.reduceat(present[flat], starts)
        present[flat[starts[i] : ends[i]]] = 0
        similar = 100 * common >= percent * (sizes + sizes[i] - common)
        similar &= parts != parts[i] if across else np.arange(len(root)) > i
        for j in np.flatnonzero(similar):
            if root[i] != root[j]:
                links.append((i, int(j)))
                root[root == root[j]] = root[i]
    return links


def compare_groups(rows: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between the similar sets of each (group, low, high)."""
    keys = ["group", "low", "high"]

    def links_of(held: list[tuple]) -> list[tuple[int, int]]:
        found = similar_links([h[2] for h in held], np.array([h[1] for h in held]), percent) if len(held) > 1 else []
        return [(held[i][0], held[j][0]) for i, j in found]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for batch in batches:
            links: list[tuple[int, int]] = []
            for *key, node, part, shingles in zip(*(batch[k].to_pylist() for k in [*keys, "node", "part"]), batch["shingles"]):
                if key != current:
                    links += links_of(held)
                    current, held = key, []
                held.append((node, part, shingles.values.to_numpy()))
            yield pa.RecordBatch.from_pydict({k: pa.array([x[i] for x in links], pa.int64()) for i, k in enumerate("ab")})
        links = links_of(held)
        yield pa.RecordBatch.from_pydict({k: pa.array([x[i] for x in links], pa.int64()) for i, k in enumerate("ab")})

    sorted_rows = rows.select(*keys, "node", "part", "shingles").repartition(*keys).sortWithinPartitions(*keys)
    return sorted_rows.mapInArrow(compare, "a bigint, b bigint")


def in_blocks(rows: DataFrame, block_sets: int) -> DataFrame:
    """Deal the members of each group (group, node, n_shingles) into blocks that meet in pairs.

    Small groups are one block. In larger ones every member meets those of each other block
    in a group of its own, named by the ``low`` and ``high`` number of the two blocks.
    """
    needed = F.greatest(F.count(F.lit(1)) / block_sets, F.sum("n_shingles") / BLOCK_SHINGLES)
    blocks = rows.groupBy("group").agg(F.ceil(needed).cast("int").alias("blocks"))
    dealt = rows.join(blocks, "group").withColumn("part", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))


def grouped_documents(rows: DataFrame, percent: int, how: Signatures, block_sets: int) -> DataFrame:
    """The group of each row of ``doc_id``, ``text`` and ``copy``, a hash of the text.

    Returns ``doc_id``, ``copy``, ``n_shingles``, ``root`` (a number of the group, null without shingles) and ``component_id``.
    """
    folder = shared_folder(rows.sparkSession)
    signed = stored(sign_documents(rows, how), folder, "signatures")
    nodes = stored(
        signed.where("doc_id is not null and n_shingles > 0")
        .groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets"), F.first("n_shingles").alias("n_shingles"))
        .withColumn("node", F.monotonically_increasing_id()),
        folder, "nodes",
    )
    placed = nodes.select("node", F.explode("buckets").alias("bucket"))
    hubs = placed.groupBy("bucket").agg(F.min("node").alias("hub"), F.max("node").alias("other")).where("hub < other")
    stars = placed.join(hubs, "bucket").where("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b"))
    tied = connected_components(stars, f"{folder}/clusters")
    clusters = tied.union(tied.select(F.col("root").alias("node"), "root").distinct())
    clusters = clusters.join(nodes.select("node", "digest", "doc_id", "n_shingles"), "node")

    # A cluster of very many sets is compared bucket by bucket instead of as a whole.
    large = clusters.groupBy("root").count().where(F.col("count") > 4 * block_sets).select("root")
    members = clusters.join(large, "root", "left_anti").select(F.col("root").alias("group"), "node", "n_shingles").union(
        clusters.join(large, "root").join(placed, "node").select(F.col("bucket").alias("group"), "node", "n_shingles")
    )
    # Most texts are in no cluster and needn't be shuffled.
    likely = rows.where(likely_among(F.col("doc_id"), clusters.select("doc_id")))
    sets = shingle_sets(likely.join(clusters.select("node", "digest", "doc_id"), "doc_id"), how)
    links = compare_groups(in_blocks(members, block_sets).join(sets, "node"), percent)
    roots = connected_components(links, f"{folder}/links")

    rooted = nodes.select("node", "digest", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("digest", "root", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return signed.select("doc_id", "copy", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "copy", "n_shingles", "root", component.alias("component_id")
    )


def with_copies(docs: DataFrame, doc: str, text: str) -> DataFrame:
    body = F.col(text).cast("binary")
    return docs.select(F.col(doc).alias("doc_id"), F.xxhash64(body).alias("copy"), body.alias("text"))


def near_duplicates(
    docs: DataFrame, doc: str = "doc_id", text: str = "text", percent: int = 75, how: Signatures = Signatures(),
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Groups of documents that near-duplicate links connect.

    Two documents are linked when they share at least ``percent`` percent of the union of their
    word shingles (A-Z in lower case, words between ASCII white space). Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id among the documents it is connected with, itself included) and
    ``kept``, true where both are equal.

    Null, empty and blank texts have no shingles and stay alone, as do rows with a null id,
    which are kept with a null ``component_id``. Repeated rows get equal results. Texts with equal
    sets are one node of the graph, however many there are. Only texts that share a bucket are
    read again to confirm links, at most ``block_sets`` of them in one block. An empty table gives an empty result.
    """
    return grouped_documents(with_copies(docs, doc, text), percent, how, block_sets).select(
        "doc_id", "n_shingles", "component_id",
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, doc: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """``docs`` without near-duplicates: of each group, the document with the smallest id stays.

    Rows may share an id. Of those in one group, one text stays, and of rows that repeat both id and text,
    one row. Texts without words are only copies of equal ones. Rows with a null id all stay. Columns are unchanged.
    """
    found = grouped_documents(with_copies(docs, doc, text), percent, Signatures(), BLOCK_SETS)
    found = stored(found.where("doc_id is not null"), shared_folder(docs.sparkSession), "groups")
    group = F.coalesce("root", "copy").alias("group")
    several = (
        found.where("doc_id = component_id").groupBy("doc_id", F.col("root").isNull().alias("blank"), group)
        .agg(F.min("copy").alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    )
    first = several.select("doc_id", "blank", "group", "first")
    more = found.where("doc_id = component_id").select("doc_id", F.col("root").isNull().alias("blank"), group, "copy").join(
        first, ["doc_id", "blank", "group"]
    )
    dropped = found.where("doc_id != component_id").select("doc_id", "copy").union(more.where("copy != first").select("doc_id", "copy"))
    likely = likely_among(F.col(doc), dropped.select("doc_id"))
    own = F.xxhash64(docs[text].cast("binary"))

    def among(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return rows.join(keys, (docs[doc] == keys[keys.columns[0]]) & (own == keys[keys.columns[1]]), how)

    unique = docs.where(~F.coalesce(likely, F.lit(False))).unionByName(among(docs.where(likely), dropped, "left_anti"))
    repeated = several.select("doc_id", "first")
    if repeated.isEmpty():
        return unique
    once = among(unique, repeated, "left_semi").dropDuplicates([doc, text])
    return among(unique, repeated, "left_anti").unionByName(once)
