"""Stored outputs: versioned folders that become visible only when complete.

Parquet has no ``MERGE`` or ``UPDATE``, so a job that changes the ledger writes
every output of a batch (snapshot, log rows, outboxes, outcomes) under
``<store>/<job>/<batch_id>/`` and then writes a commit marker. Readers only
trust committed versions, and a rerun of a committed batch id writes nothing.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paycurrent.settings import store_root

COMMIT_MARKER = "_COMMITTED"
# Names the current version of a published job.
CURRENT = "CURRENT"
# Lists the batches of a series in their order.
SERIES = "_series"


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = hadoop_fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def data_state(spark: SparkSession, folder: str) -> str:
    """Names, sizes and times of the files in a data folder; it changes whenever the data does."""
    fs, p = hadoop_fs(spark, folder)
    files = fs.listFiles(p, True)
    seen = []
    while files.hasNext():
        f = files.next()
        seen.append(f"{f.getPath().toString()}:{f.getLen()}:{f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(seen)).encode("utf-8")).hexdigest()


def data_root(spark: SparkSession, folder: str) -> str:
    """Where jobs keep what they append for one data folder, apart from that of others."""
    return f"{store_root(spark)}/data/{hashlib.sha256(folder.rstrip('/').encode('utf-8')).hexdigest()[:16]}"


def batch_id_for(*parts: object) -> str:
    """Stable id of a batch, derived from its parameters, the state of its input and the library version.

    A retry reuses the id. Jobs that read a data folder pass ``data_state`` of it, so changed data
    make a new batch.
    """
    from paycurrent import __version__

    h = hashlib.sha256("|".join(str(p) for p in (__version__, *parts)).encode("utf-8")).hexdigest()
    return h[:16]


class Version:
    """One batch's output folder."""

    def __init__(self, spark: SparkSession, job: str, batch_id: str, root: str | None = None):
        self.spark = spark
        self.job = job
        self.batch_id = batch_id
        self.path = f"{(root or store_root(spark)).rstrip('/')}/{job}/{batch_id}"

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def committed(self) -> bool:
        return path_exists(self.spark, f"{self.path}/{COMMIT_MARKER}")

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.table_path(name))

    def write_json(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").option("ignoreNullFields", "false").json(self.table_path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(name))

    def commit(self) -> None:
        write_text(self.spark, f"{self.path}/{COMMIT_MARKER}", self.batch_id)


def publish(spark: SparkSession, job: str, outputs: dict[str, DataFrame], json: tuple[str, ...] = ()) -> Version:
    """Compute a new version of a job's outputs, then make it the current one.

    Readers of ``current_version`` see the previous outputs until all new ones are complete. Those named
    in ``json`` are also written as JSON lines, next to the stored rows.
    """
    v = Version(spark, job, uuid.uuid4().hex[:16])
    for name, df in outputs.items():
        v.write(name, df)
    for name in json:
        v.write_json(f"{name}_json", v.read(name))
    v.commit()
    write_text(spark, f"{store_root(spark)}/{job}/{CURRENT}", v.batch_id)
    return v


def current_version(spark: SparkSession, job: str) -> Version | None:
    """The version that ``publish`` made current last."""
    path = f"{store_root(spark)}/{job}/{CURRENT}"
    return Version(spark, job, spark.read.text(path).first()[0]) if path_exists(spark, path) else None


@dataclass(frozen=True)
class Batch:
    """A batch of commands in a series that builds on the changes of those before it.

    ``chain`` is the folder of the series, ``requests`` the feed of this batch (by default the one in the data
    folder) and ``id`` its name, which a retry must repeat. With ``day``, only requests made on that date (UTC) belong to
    the batch. One batch of a series runs at a time.
    """

    chain: str
    id: str
    requests: str | None = None
    day: dt.date | None = None


def chain_versions(spark: SparkSession, chain: str) -> list[str]:
    """Folders of the committed batches of a series, oldest first."""
    path = f"{chain.rstrip('/')}/{SERIES}"
    if not path_exists(spark, path):
        return []
    fs, p = hadoop_fs(spark, path)
    names = sorted(s.getPath().getName() for s in fs.listStatus(p))
    return [f"{chain.rstrip('/')}/{n.split('.', 1)[1].replace('.', '/')}" for n in names]


def add_to_chain(spark: SparkSession, chain: str, v: Version) -> None:
    """Put a committed version at the end of its series, unless it is in it."""
    done = chain_versions(spark, chain)
    if v.path not in done:
        write_text(spark, f"{chain.rstrip('/')}/{SERIES}/{len(done):09d}.{v.job}.{v.batch_id}", "")


def with_changes(base: DataFrame, changed: list[DataFrame], key: str) -> DataFrame:
    """``base`` with its rows replaced by the changed ones, of which the latest per key holds."""
    if not changed:
        return base
    rows = changed[0].select(*base.columns, F.lit(0).alias("_turn"))
    for turn, df in enumerate(changed[1:], 1):
        rows = rows.unionByName(df.select(*base.columns, F.lit(turn).alias("_turn")))
    latest = rows.withColumn("_n", F.row_number().over(Window.partitionBy(key).orderBy(F.desc("_turn"))))
    latest = latest.filter("_n = 1").select(*base.columns)
    return base.join(latest.select(key), key, "left_anti").select(*base.columns).unionByName(latest)


def append_once(spark: SparkSession, path: str, df: DataFrame, key: list[str], month: str | None = None) -> None:
    """Append rows to a stored table, skipping keys it already holds.

    The anti-join is against the stored key columns only, and the write is an
    append, so rows already stored are never rewritten. With ``month``, a column that follows from
    the key, the table is partitioned by it and only the months of the new rows are compared.
    """
    if path_exists(spark, path):
        have = spark.read.parquet(path)
        if month:
            # One value per calendar month, so this list stays short.
            months = [r[0] for r in df.select(month).distinct().collect()]
            have = have.filter(F.col(month).isin(months))
        df = df.join(have.select(*key), key, "left_anti")
    writer = df.write.mode("append")
    (writer.partitionBy(month) if month else writer).parquet(path)


def cut(df: DataFrame) -> DataFrame:
    """Store ``df`` and continue from the stored rows.

    Command jobs reuse intermediate results several times. Stored in the shared checkpoint folder, they survive
    executor loss, and later actions neither recompute nor re-plan them. Spark knows the true size of a stored table, so
    it broadcasts small ones, reads only the columns in use and starts few tasks for few rows. The folder comes from the
    session's ``spark.checkpoint.dir``, else it is one in the store.
    """
    spark = df.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None) or f"{store_root(spark)}/_checkpoints"
    path = f"{root.rstrip('/')}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def together(*steps: Callable[[], Any]) -> list[Any]:
    """The results of independent steps that run at the same time, as most small jobs spend their time on being planned."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [step.result() for step in [pool.submit(step) for step in steps]]
