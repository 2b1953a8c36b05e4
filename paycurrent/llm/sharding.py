"""Stable shards by jump consistent hashing, with gapless slots inside each shard.

The shard of a key follows from the key and the number of shards alone. No table of
ranges or ring is kept, and when shards are appended only the share of keys that
the new shards need moves, always into them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Multiplier of the 64-bit linear congruential generator that the jump hash draws from.
STEP = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (0 to ``shards`` - 1) of each 64-bit key, for all keys at once."""
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard = np.zeros(len(state), np.int64)
    after = np.zeros(len(state), np.int64)
    live = np.arange(len(state))
    while len(live):
        shard[live] = after[live]
        with np.errstate(over="ignore"):
            state[live] = state[live] * STEP + np.uint64(1)
        draw = (state[live] >> np.uint64(33)).astype(np.float64) + 1.0
        after[live] = ((shard[live] + 1) * (2.0**31 / draw)).astype(np.int64)
        live = live[after[live] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard of a key of any type; null is a key like any other."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(), shards))

    return jump(F.xxhash64(key))


def with_slots(rows: DataFrame, shard: str, order: list[str], lanes: int = 1024) -> DataFrame:
    """``rows`` with a ``slot``: their position in the shard, from 0 without gaps.

    Each shard is dealt into ``lanes`` by a hash of the ``order`` columns. Rows are numbered
    within a lane, after the rows of the lanes before it, so a large shard is
    never sorted in one task. The table of lane sizes has at most shards x lanes rows.
    """
    laned = rows.withColumn("_lane", F.pmod(F.xxhash64(F.lit("lane"), *order), F.lit(lanes)))
    sizes = laned.groupBy(shard, "_lane").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(shard).orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "_lane", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(shard, "_lane").orderBy(*order)) - 1
    return (
        laned.withColumn("_inside", inside)
        .join(starts, [shard, "_lane"])
        .withColumn("slot", F.col("_start") + F.col("_inside"))
        .drop("_lane", "_inside", "_start")
    )


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The shard and slot of every document, with its size and a checksum of its text.

    Returns ``key``, ``size`` (UTF-8 bytes plus one separator), ``text_crc32``, ``shard``,
    ``slot`` and ``grown_shard``, the shard after one more is appended. Null texts count as
    empty. Rows that repeat a key share its shard and get slots of their own. Other columns
    of ``docs`` are not read, and an empty table gives an empty result.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(key),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        shard_of(F.col(key), shards).alias("shard"),
        shard_of(F.col(key), shards + 1).alias("grown_shard"),
    )
    return with_slots(rows, "shard", [key, "text_crc32", "size"])


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write ``docs`` with one folder per shard, named ``shard=<number>``.

    A shard's rows are spread over several tasks and files, so a large one is not
    written by a single task.
    """
    spread = F.pmod(F.xxhash64(F.lit("file"), key), F.lit(16))
    docs.withColumn("shard", shard_of(F.col(key), shards)).repartition("shard", spread).write.partitionBy("shard").parquet(path)
