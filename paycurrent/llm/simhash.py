"""Near-duplicate texts by SimHash fingerprints, found by ball hashing that meets in the middle.

Two fingerprints that differ in three bits or fewer are linked. Each one emits all variants of itself
within half that radius, one flipped bit, and equal variants meet in a bucket. As three is
odd, one differing bit may be left over. So every fingerprint does this in three views, each of which
leaves out a third of the bits: one view leaves out the bit too many.

A view also brings together fingerprints that differ in many of the bits that it leaves out. So what
met is verified. Where all members of a bucket are near its smallest one, links to that one connect them.
The members of the other buckets, few in most tables, meet again without views: each emits its
variants up to one flipped bit, those with an odd number of set bits up to two. All that then share a variant with
one at most one bit away from it are linked. No step pairs the members of a bucket with each other, so the work grows
with the number of fingerprints, not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from paycurrent.llm.common import shared_folder, stored
from paycurrent.llm.components import connected_components

BITS = 64
RADIUS = 3
WORDS = 3
SEED = 42


def fingerprint(text: bytes | None) -> int:
    """The SimHash of a text: each bit is the majority among the hashes of its three-word shingles.

    A-Z counts as lower case. Repeated shingles count each time. Fewer words are one shingle; no words give 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(WORDS, len(words))
    ends = list(accumulate((len(w) + 1 for w in words)))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[size - 1 :])], "<u8")
    counts = np.zeros(BITS, np.int64)
    # In slices, so that a very long text needs no more memory for its bits.
    for part in np.split(hashes, range(100_000, len(hashes), 100_000)):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def sign_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a bigint) of each document."""
    kind = docs.schema["doc_id"].dataType

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else None) for t in batch["text"]]
            columns = [batch["doc_id"].cast(to_arrow_type(kind)), pa.array(np.array(prints, np.uint64).view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "fingerprint"])

    return docs.mapInArrow(sign, f"doc_id {kind.simpleString()}, fingerprint bigint")


def signed(mask: int) -> int:
    """A 64-bit mask as the bigint with the same bits."""
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def variants(radius: int, among: range = range(BITS)) -> list[int]:
    """Masks that flip exactly ``radius`` of the given bits."""
    return [sum(1 << b for b in bits) for bits in combinations(among, radius)]


def every_view() -> list[tuple[int, int]]:
    """The bits that each view keeps, with each flip of at most one of them."""
    edges = [BITS * k // RADIUS for k in range(RADIUS + 1)]
    found = []
    for low, high in zip(edges, edges[1:]):
        kept = [b for b in range(BITS) if not low <= b < high]
        keep = sum(1 << b for b in kept)
        found += [(keep, flip) for flip in [0, *(1 << b for b in kept)]]
    return found


def flipped(masks: list[int]) -> Column:
    """All variants of ``fingerprint`` under the given masks, as an array."""
    return F.transform(F.lit([signed(m) for m in masks]), lambda m: F.col("fingerprint").bitwiseXOR(m))


def links_within_radius(prints: DataFrame, folder: str) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints at most three bits apart."""
    views = F.arrays_zip(F.lit([signed(k) for k, _ in every_view()]).alias("keep"), F.lit([signed(f) for _, f in every_view()]).alias("flip"))
    seen = F.transform(views, lambda v: F.col("fingerprint").bitwiseAND(v["keep"]).bitwiseXOR(v["flip"]))
    bucket = Window.partitionBy("variant")
    low = F.min("fingerprint").over(bucket)
    met = (
        prints.select("fingerprint", F.explode(seen).alias("variant"))
        .withColumn("low", low).withColumn("high", F.max("fingerprint").over(bucket)).where("low != high")
        .withColumn("apart", F.bit_count(F.col("low").bitwiseXOR(F.col("fingerprint"))))
        .withColumn("spread", F.max("apart").over(bucket))
        .select("fingerprint", "low", "apart", (F.col("spread") > RADIUS).alias("wide")).distinct()
    )
    met = stored(met, folder, "met")
    near = met.where((F.col("apart") <= RADIUS) & (F.col("low") != F.col("fingerprint"))).select(F.col("low").alias("a"), F.col("fingerprint").alias("b"))

    again = met.where("wide").select("fingerprint").distinct()
    close = again.select("fingerprint", F.explode(flipped([0, *variants(1)])).alias("variant"), F.col("fingerprint").alias("hub"))
    odd = again.where(F.bit_count("fingerprint") % 2 == 1)
    far = odd.select("fingerprint", F.explode(flipped(variants(2))).alias("variant"), F.lit(None).cast("bigint").alias("hub"))
    around = close.union(far).withColumn("hub", F.min("hub").over(bucket)).where("hub != fingerprint")
    return near.union(around.select(F.col("hub").alias("a"), F.col("fingerprint").alias("b"))).distinct()


def fingerprint_groups(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents that links between their fingerprints connect.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id among the
    documents that it is connected with, itself included. Null, empty and blank texts have
    fingerprint zero and are linked like any other. Rows with a null id are in no group and get a null
    ``component_id``; repeated rows get equal results. Equal fingerprints are one node, however many there are.
    An empty table gives an empty result.
    """
    folder = shared_folder(docs.sparkSession)
    rows = docs.select(F.col(doc).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    signs = stored(sign_documents(rows), folder, "fingerprints")
    nodes = signs.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    nodes = stored(nodes, folder, "nodes")
    roots = connected_components(links_within_radius(nodes, folder), f"{folder}/links")
    rooted = nodes.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return signs.join(named, "fingerprint", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
