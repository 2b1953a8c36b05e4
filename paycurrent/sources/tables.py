"""Reading the stored tables with their declared schemas, and the code lists.

Every table is read as ``<base>/<name>.parquet`` with the schema declared in
:mod:`paycurrent.schemas`; column pruning and filters reach the parquet scan.
The code lists (``lookups``) and ``plans`` are fixed-size, so joins against
them are broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paycurrent.schemas import TABLES
from paycurrent.sources.store import (
    Batch, Version, add_to_chain, batch_id_for, chain_versions, data_state, hadoop_fs, path_exists, with_changes,
)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One stored table read with its declared schema (never inferred), without columns from folder names."""
    return spark.read.schema(TABLES[name]).parquet(f"{base.rstrip('/')}/{name}.parquet").select(*TABLES[name].names)


def read_jdbc(
    spark: SparkSession, url: str, relation: str, name: str, partition_column: str | None = None,
    lower: int | None = None, upper: int | None = None, partitions: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A relation of a live database, read in parallel ranges and cast to the declared schema.

    With ``partition_column`` (a numeric key such as ``id``) Spark issues
    ``partitions`` range queries between ``lower`` and ``upper`` instead of one.
    """
    r = spark.read.format("jdbc").option("url", url).option("dbtable", relation)
    if partition_column:
        r = (
            r.option("partitionColumn", partition_column).option("lowerBound", str(lower))
            .option("upperBound", str(upper)).option("numPartitions", str(partitions or 1))
        )
    for k, v in (options or {}).items():
        r = r.option(k, v)
    df = r.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLES[name].fields])


# How the folders of a ledger stored by month begin.
MONTH_FOLDER = "created_month="
# Tables that command batches change, with the key of a row.
CHANGING = {"ledger": "ticket_number", "buyers": "id", "profiles": "profile_id"}


class Tables:
    """Lazy handles on the tables of one data folder.

    With ``batch``, the ledger, buyers and profiles include what earlier batches of its series changed.
    """

    def __init__(self, spark: SparkSession, base: str, batch: Batch | None = None):
        self.spark = spark
        self.base = base.rstrip("/")
        self.batch = batch

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            df = read_table(self.spark, self.base, name)
            if self.batch and name == "requests":
                df = df if self.batch.requests is None else self.spark.read.schema(TABLES[name]).parquet(self.batch.requests)
                if self.batch.day:
                    start = dt.datetime.combine(self.batch.day, dt.time())
                    df = df.filter((F.col("event_ts") >= F.lit(start)) & (F.col("event_ts") < F.lit(start + dt.timedelta(1))))
            elif name in CHANGING:
                df = self._with_batches(name, df)
            setattr(self, name, df)
            return df
        raise AttributeError(name)

    @cached_property
    def ledger_months(self) -> set[str]:
        """Months (yyyy-MM) of a ledger that is stored in one folder per creation month; none for a ledger in one piece."""
        fs, path = hadoop_fs(self.spark, f"{self.base}/ledger.parquet")
        names = [s.getPath().getName() for s in fs.listStatus(path)]
        return {n.removeprefix(MONTH_FOLDER) for n in names if n.startswith(MONTH_FOLDER)}

    def ledger_of(self, keys: DataFrame) -> DataFrame:
        """The ledger, without the months that none of the tickets in ``keys`` was created in.

        A ticket number starts with the year and month of its creation. So where the ledger is stored by
        month, looking up a few tickets reads a few folders.
        """
        if not self.ledger_months:
            return self.ledger
        number = F.col("ticket_number")
        month = F.concat(F.lit("20"), F.substring(number, 1, 2), F.lit("-"), F.substring(number, 3, 2))
        # One value for each month that is stored at most.
        named = [r[0] for r in keys.filter(month.isin(*self.ledger_months)).select(month).distinct().collect()]
        schema = T.StructType([*TABLES["ledger"].fields, T.StructField("created_month", T.StringType())])
        stored = self.spark.read.schema(schema).parquet(f"{self.base}/ledger.parquet")
        return self._with_batches("ledger", stored.filter(F.col("created_month").isin(*named)).drop("created_month"))

    def _with_batches(self, name: str, df: DataFrame) -> DataFrame:
        """A table with what the earlier batches of the series changed."""
        if not self.batch:
            return df
        done = [f"{v}/{name}" for v in chain_versions(self.spark, self.batch.chain)]
        changed = [self.spark.read.schema(df.schema).parquet(p) for p in done if path_exists(self.spark, p)]
        return with_changes(df, changed, CHANGING[name])

    @cached_property
    def codes(self) -> "Codes":
        return Codes(self.lookups)


class Codes:
    """Accessors for the small code lists held in ``lookups``.

    Copies (equal kind, id and code) collapse. Each accessor is bounded by the
    fixed size of the code list and is marked for broadcast.
    """

    def __init__(self, lookups: DataFrame):
        self.lookups = lookups.dropDuplicates(["kind", "id", "code"])

    def _kind(self, kind: str) -> DataFrame:
        return self.lookups.filter(F.col("kind") == kind)

    def currency(self) -> DataFrame:
        return F.broadcast(
            self._kind("currency").select(F.col("id").alias("currency_id"), F.col("code").alias("currency"))
        )

    def tx_status(self) -> DataFrame:
        return F.broadcast(
            self._kind("status").filter(F.col("table_name") == "transaction_x")
            .select(F.col("id").alias("status_id"), F.col("name").alias("status_name"))
            .dropDuplicates(["status_id"])
        )

    def country(self) -> DataFrame:
        return F.broadcast(
            self._kind("country").select(
                F.col("id").alias("country_id"), F.col("name").alias("country"),
                F.col("ref_id").alias("country_currency_id"),
            ).dropDuplicates(["country_id"])
        )

    def agreement(self) -> DataFrame:
        return F.broadcast(
            self._kind("agreement").select(
                F.col("id").alias("agreement_id"), F.col("name").alias("agreement"),
                F.col("active").alias("agreement_active"),
            ).dropDuplicates(["agreement_id"])
        )

    def document_type(self) -> DataFrame:
        return F.broadcast(
            self._kind("document_type").select(
                F.col("id").alias("document_type_id"), F.col("name").alias("doc")
            ).dropDuplicates(["document_type_id"])
        )

    def doc_status(self) -> DataFrame:
        return F.broadcast(
            self._kind("doc_status").select(
                F.col("id").alias("status_id"), F.col("name").alias("doc_status")
            ).dropDuplicates(["status_id"])
        )

    def vat_rate(self) -> DataFrame:
        return F.broadcast(
            self._kind("vat_rate").select(
                F.col("id").alias("vat_id"), F.col("rate").alias("vat_rate"),
                F.col("active").alias("vat_active"),
            ).dropDuplicates(["vat_id"])
        )

    def tax_rules(self) -> DataFrame:
        """One row per country with its six tax rates as columns."""
        rules = self._kind("tax_rule")
        names = ["default_vat", "fee_vat", "consumption", "retefuente", "reteiva", "reteica"]
        return F.broadcast(
            rules.groupBy(F.col("id").alias("country_id")).agg(
                *[F.max(F.when(F.col("code") == n, F.col("rate"))).alias(f"rule_{n}") for n in names]
            )
        )


def commit_outputs(t: Tables, job: str, outputs: Callable[[], dict[str, DataFrame]], result: str, *params: object) -> DataFrame:
    """Write all outputs of a batch once and return the one named ``result``.

    Without a batch the id follows from the job, its parameters and the state of the data folder. With one,
    it is the caller's, and the batch joins its series when it is complete.
    """
    batch = t.batch
    bid = batch.id if batch else batch_id_for(job, t.base, data_state(t.spark, t.base), *params)
    v = Version(t.spark, job, bid, batch.chain if batch else None)
    if not v.committed:
        # The outputs are independent, so small ones needn't wait for each other.
        with ThreadPoolExecutor(8) as pool:
            for done in [pool.submit(v.write, name, df) for name, df in outputs().items()]:
                done.result()
        v.commit()
    if batch:
        add_to_chain(t.spark, batch.chain, v)
    return v.read(result)
