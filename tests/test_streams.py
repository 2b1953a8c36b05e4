"""Streams equal their batch jobs, across several micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import glob
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import rows_of, table
from paycurrent.plans import links
from paycurrent.schemas import  REQUESTS
from paycurrent.sources.tables import Tables, read_table
from paycurrent.streaming.expiry import stream_link_expiry
from paycurrent.streaming.links import stream_link_requests


def split_feed(spark, base: str, name: str, order: str, parts: int, schema) -> list[str]:
    """Write a table as ``parts`` files in ``order`` order; returns the file folders in sequence."""
    df = spark.read.schema(schema).parquet(f"{base}/{name}.parquet")
    tie = "event_id" if "event_id" in df.columns else "record_id"
    # Splitting a small test table into parts: one ordered window over it is fine here.
    bounds = df.select(F.ntile(parts).over(Window.orderBy(order, tie)).alias("_part"), *df.columns)
    folders = []
    root = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    for p in range(1, parts + 1):
        out = f"{root}/part-{p:03d}"
        bounds.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(out)
        folders.append(out)
    return folders


def stage(folders: list[str]):
    """A feed folder that receives the part files one by one."""
    feed = tempfile.mkdtemp(prefix="feed-live-", dir="/tmp")

    def add(i: int) -> None:
        for j, f in enumerate(sorted(glob.glob(f"{folders[i]}/*.parquet"))):
            shutil.copy(f, f"{feed}/part-{i:03d}-{j}.parquet")

    return feed, add


def test_link_stream_equals_batch(spark, store, sf_medium):
    parts = split_feed(spark, sf_medium, "requests", "received_at", 3, REQUESTS)
    feed, add = stage(parts)
    add(0)
    stream_link_requests(spark, sf_medium, feed=feed, max_files=1)
    add(1)
    add(2)
    got = stream_link_requests(spark, sf_medium, feed=feed, max_files=1)
    want = links.create_links_job(spark, sf_medium)
    cols = ["event_id", "code", "amount_due"]
    assert rows_of(got.select(*cols)) == rows_of(want.select(*cols))
    made = got.filter(F.col("code") == 200)
    assert made.select("ticket_number").distinct().count() == made.count()
    ledger = read_table(spark, sf_medium, "ledger").select("ticket_number")
    assert made.join(ledger, "ticket_number").count() == 0


def test_expiry_stream_matches_definition(spark, store, sf_medium):
    delay = dt.timedelta(minutes=10)
    # The newest requests come first, so earlier outcomes arrive after their links have expired.
    feed, add = stage(split_feed(spark, sf_medium, "requests", "received_at", 2, REQUESTS))
    add(1)
    early = stream_link_expiry(spark, sf_medium, delay=delay, feed=feed, max_files=1).count()
    add(0)
    got = stream_link_expiry(spark, sf_medium, delay=delay, feed=feed, max_files=1)
    t = Tables(spark, sf_medium)
    wm = t.requests.agg(F.max("event_ts")).first()[0] - delay
    from paycurrent.streaming.expiry import outcome_tickets

    outcomes = outcome_tickets(t.requests)
    pending = t.ledger.filter((F.col("status_id") == 9) & (F.col("ticket_expires_at") <= F.lit(wm)))
    blocked = outcomes.join(pending, "ticket_number").filter(F.col("event_ts") <= F.col("ticket_expires_at"))
    want = pending.join(blocked.select("ticket_number").distinct(), "ticket_number", "left_anti").select(
        "ticket_number", "merchant_id", F.col("ticket_expires_at").alias("expired_at")
    )
    assert rows_of(got) == rows_of(want)
    assert got.count() < early
    again = stream_link_expiry(spark, sf_medium, delay=delay, feed=feed, max_files=1)
    assert again.count() == got.count()
    # Each link whose expiry stands has one history row, and no other has any.
    logged = glob.glob(f"{store}/streams/link_expiry/*/status_log")
    assert rows_of(spark.read.parquet(*logged), ["ticket_number"]) == rows_of(got, ["ticket_number"])
