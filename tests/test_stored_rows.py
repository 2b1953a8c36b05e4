"""Intermediate rows that jobs store and read again."""

from __future__ import annotations

from threading import Barrier

from pyspark.sql import functions as F

from paycurrent.sources.store import cut, together


def test_stored_rows_need_few_tasks_and_keep_their_types(spark, store):
    part = spark.range(0, 20, numPartitions=8).select(
        "id", F.timestamp_seconds("id").cast("timestamp_ntz").alias("at"), F.struct(F.lit(None).cast("string").alias("note")).alias("b")
    )
    rows = part
    for _ in range(9):
        rows = rows.unionByName(part)
    kept = cut(rows)
    assert kept.dtypes == rows.dtypes
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, rows.collect()))
    assert kept.rdd.getNumPartitions() < rows.rdd.getNumPartitions() == 80
    assert cut(rows.filter("id < 0")).count() == 0


def test_independent_steps_run_at_the_same_time():
    met = Barrier(2, timeout=20)
    assert sorted(together(met.wait, met.wait)) == [0, 1]
