"""Micro-batch bookkeeping shared by the streaming jobs.

Each micro-batch of a ``foreachBatch`` sink writes its outputs under
``<root>/<table>/batch=<id>`` (overwriting a half-written attempt) and then a
commit marker. Readers only see committed batches, so a batch retried after a
failure, or replayed after a restart, never shows twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paycurrent.settings import store_root
from paycurrent.sources.store import hadoop_fs, path_exists


class BatchStore:
    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        self.root = f"{(root or store_root(spark)).rstrip('/')}/streams/{job}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def _commit_path(self, batch_id: int) -> str:
        return f"{self.root}/_commits/{int(batch_id):012d}"

    def committed_ids(self) -> list[int]:
        path = f"{self.root}/_commits"
        if not path_exists(self.spark, path):
            return []
        fs, p = hadoop_fs(self.spark, path)
        return sorted(int(s.getPath().getName()) for s in fs.listStatus(p))

    def is_committed(self, batch_id: int) -> bool:
        return path_exists(self.spark, self._commit_path(batch_id))

    def write(self, name: str, batch_id: int, df: DataFrame, partition_by: list[str] | None = None) -> None:
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{self.root}/{name}/batch={int(batch_id)}")

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """Rows of ``name`` from committed batches only (None when there are none)."""
        ids = [b for b in self.committed_ids() if path_exists(self.spark, f"{self.root}/{name}/batch={b}")]
        if not ids:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.root}/{name}/batch={b}" for b in ids]
        return self.spark.read.option("basePath", f"{self.root}/{name}").parquet(*paths)

    def read_batch(self, name: str, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}/batch={int(batch_id)}")

    def latest(self) -> int | None:
        ids = self.committed_ids()
        return ids[-1] if ids else None

    def commit(self, batch_id: int) -> None:
        fs, p = hadoop_fs(self.spark, self._commit_path(batch_id))
        out = fs.create(p, True)
        out.write(bytearray(str(batch_id).encode("ascii")))
        out.close()


def read_feed(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A parquet folder (or single file) read as a stream with the table's declared schema.

    A stream source watches a folder, so a single file is read as its folder
    filtered to that file name.
    """
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", int(max_files))
    fs, p = hadoop_fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return r.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return r.parquet(path)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Let queries started meanwhile keep their state in RocksDB, which timers and keyed state need."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def run_available(df: DataFrame, checkpoint: str, handler, mode: str = "append") -> None:
    """Process everything available now through ``handler(batch_df, batch_id)``, then stop."""
    q = (
        df.writeStream.outputMode(mode).foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def anti(df: DataFrame, seen: DataFrame | None, col: str = "event_id") -> DataFrame:
    return df if seen is None else df.join(seen, col, "left_anti")


def seen_in_range(stored: DataFrame | None, batch: DataFrame, time_col: str, key: str = "event_id") -> DataFrame | None:
    """Stored keys whose time lies in the batch's time range.

    A redelivery or copy keeps the original's time, so a micro-batch only needs
    the stored keys within its own time range; the range filter lets parquet
    statistics skip the rest of the stored table.
    """
    if stored is None:
        return None
    lo, hi = batch.agg(F.min(time_col), F.max(time_col)).first()
    if lo is None:
        return None
    return stored.filter((F.col(time_col) >= F.lit(lo)) & (F.col(time_col) <= F.lit(hi))).select(key).distinct()
