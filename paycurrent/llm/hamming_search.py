"""Exact nearest neighbours among binary codes, by incremental multi-index hashing.

A code is cut into segments of 16 bits, each with a table of the codes that hold a given value. Two codes
that differ in few bits differ in very few bits of at least one segment. A query looks up its
own segment values, then all values one bit away, and so on, and verifies what it finds. It stops as soon as
its k-th best distance lies within the distance up to which nothing can have been missed.

The codes are dealt into blocks that one task searches for all queries; the best of every
block are merged. So neither the codes nor the queries need to fit in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT = 16


def sign_codes(vectors: pd.Series) -> pd.Series:
    """One bit per dimension, set where the value is above 0, padded with zeros to whole segments."""
    bits = [np.asarray(v, float) > 0 for v in vectors]
    return pd.Series([np.packbits(np.pad(b, (0, -len(b) % SEGMENT))).tobytes() for b in bits], dtype=object)


def binary_code(vector: Column) -> Column:
    """The sign code of an array column without nulls in it."""
    return F.pandas_udf(sign_codes, "binary")(vector)


@lru_cache(maxsize=None)
def flips(radius: int) -> np.ndarray:
    """All segment values with exactly ``radius`` bits set."""
    values = np.arange(1 << SEGMENT, dtype=np.uint32)
    return values[np.bitwise_count(values) == radius]


class SegmentIndex:
    """Distinct codes with, for each segment, their positions sorted by its value."""

    def __init__(self, codes: list[bytes], copies: list[int]):
        self.segments = np.frombuffer(b"".join(codes), ">u2").reshape(len(codes), -1).astype(np.uint32)
        self.copies = np.array(copies)
        self.orders = [np.argsort(column, kind="stable") for column in self.segments.T]
        values = np.arange((1 << SEGMENT) + 1)
        self.starts = [np.searchsorted(column[o], values) for column, o in zip(self.segments.T, self.orders)]

    def nearest(self, code: bytes, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of all codes no farther than the k-th neighbour."""
        query = np.frombuffer(code, ">u2").astype(np.uint32)
        parts = len(query)
        distance = np.full(len(self.segments), -1)
        found = np.zeros(parts * SEGMENT + 1, np.int64)
        for radius in range(SEGMENT + 1):
            for s in range(parts):
                probes = flips(radius) ^ query[s]
                first, count = self.starts[s][probes], self.starts[s][probes + 1] - self.starts[s][probes]
                at = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
                new = self.orders[s][at]
                new = new[distance[new] < 0]
                distance[new] = np.bitwise_count(self.segments[new] ^ query).sum(axis=1)
                found += np.bincount(distance[new], self.copies[new], len(found)).astype(np.int64)
                # A code farther than this in no segment's reach would differ in more bits altogether.
                covered = parts * radius + s
                if found[: covered + 1].sum() >= k:
                    limit = int(np.searchsorted(np.cumsum(found), k))
                    near = np.flatnonzero((distance >= 0) & (distance <= limit))
                    return near, distance[near]
        near = np.flatnonzero(distance >= 0)
        return near, distance[near]


def nearest_codes(
    codes: DataFrame, queries: DataFrame, k: int, row: str = "id", code: str = "code", block: int = 100_000
) -> DataFrame:
    """The ``k`` nearest rows of ``codes`` for every row of ``queries``, by Hamming distance.

    Both tables have an integer id and a binary code; codes must be equally long. Returns ``query_id``,
    ``neighbor_id``, ``distance`` and ``rank`` (from 1). Ties go to the smaller id. A query that is also a
    row of ``codes`` counts among its own neighbours. With fewer than ``k`` rows all are returned.

    Rows with a null id or code are left out, and repeated rows count once. Of rows with equal
    codes, only the ``k`` smallest ids can be neighbours, so no more are kept, however
    many there are. An empty table gives an empty result. ``block`` is the number of codes searched by one task.
    """
    known = codes.select(F.col(row).cast("long").alias("id"), F.col(code).alias("code")).dropna().distinct()
    among_equals = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    groups = known.withColumn("n", among_equals).where(F.col("n") <= k).groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    blocks = known.select("code").distinct().count() // block + 1
    index = groups.select(F.pmod(F.xxhash64("code"), F.lit(blocks)).alias("block"), F.lit(None).cast("long").alias("query"), "code", "ids")
    asked = queries.select(F.col(row).cast("long").alias("query"), F.col(code).alias("code")).dropna().distinct()
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        F.col("block").cast("long"), "query", "code", F.lit(None).cast("array<bigint>").alias("ids")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, stored, tables = None, [], None
        for batch in batches:
            rows: list[tuple[int, int, int]] = []
            for number, query, code_, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if number != current:
                    current, stored, tables = number, [], None
                if query is None:
                    stored.append((code_, ids))
                elif stored:
                    tables = tables or SegmentIndex([c for c, _ in stored], [len(i) for _, i in stored])
                    near, distances = tables.nearest(code_, k)
                    best = sorted((int(d), i) for p, d in zip(near, distances) for i in stored[p][1])
                    rows += [(query, i, d) for d, i in best[:k]]
            yield pa.RecordBatch.from_pydict(
                {n: pa.array([r[c] for r in rows], t) for c, (n, t) in enumerate((("query_id", pa.int64()), ("neighbor_id", pa.int64()), ("distance", pa.int32())))}
            )

    # In each block the codes come first, as their query is null, then the queries.
    found = (
        index.union(asked).repartition("block").sortWithinPartitions("block", F.col("query").asc_nulls_first())
        .mapInArrow(search, "query_id bigint, neighbor_id bigint, distance int")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbor_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)
