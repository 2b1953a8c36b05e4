"""Continuous expiry of pending payment links.

The watermark is the greatest event time seen on the request feed minus a delay. Every pending link has a timer in
Spark's keyed state, which goes off when the watermark reaches the link's expiry, unless an outcome for it, timed at or before
its expiry, has been seen. Such an outcome that arrives later withdraws the expiry, however late it is. A micro-batch costs what its own requests and
the timers that go off cost, not what came before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paycurrent.operators import lifecycle as lc
from paycurrent.plans.links import log_table_rows
from paycurrent.schemas import REQUESTS
from paycurrent.settings import LINK_EXPIRED, PENDING
from paycurrent.sources import requests as rq
from paycurrent.sources.store import batch_id_for, cut
from paycurrent.sources.tables import Tables
from paycurrent.streaming.common import BatchStore, keyed_state, read_feed, run_available
from paycurrent.streaming.timers import EXPIRY_SCHEMA, LinkTimers

EXPIRED_SCHEMA = "ticket_number string, merchant_id bigint, expired_at timestamp_ntz"


def microseconds(time: Column) -> Column:
    return F.unix_micros(time.cast("timestamp"))


def outcome_tickets(batch: DataFrame) -> DataFrame:
    """(ticket_number, event_ts) of confirmation and callback requests with a parsable body."""
    route, param = rq.route_of(F.col("path"))
    ticket = F.when(route == rq.CONFIRM, param).otherwise(F.get_json_object("body", "$.tn"))
    outcomes = batch.filter(route.isin(rq.CONFIRM, rq.CARD_CALLBACK) & F.json_object_keys("body").isNotNull())
    return outcomes.select(ticket.alias("ticket_number"), "event_ts").filter(F.col("ticket_number").isNotNull())


def store_expiries(t: Tables, store: BatchStore, batch: DataFrame, batch_id: int) -> None:
    """Store what one micro-batch expired and withdrew, with the ledger and history rows that follow."""
    if store.is_committed(batch_id):
        return
    found = cut(batch.withColumn("expired_at", F.timestamp_micros("expires_us").cast("timestamp_ntz")))
    columns = ["ticket_number", "merchant_id", "expired_at"]
    expired, withdrawn = found.filter("not withdrawn").select(*columns), found.filter("withdrawn").select(*columns)
    store.write("expired", batch_id, expired)
    store.write("withdrawn", batch_id, withdrawn)
    store.write("status_log", batch_id, history_rows(expired, batch_id))
    changes = expired.select(
        "ticket_number", F.lit(LINK_EXPIRED).alias("status_id"), F.lit(True).alias("status_id__w"),
    )
    restored = t.ledger_of(withdrawn).join(withdrawn.select("ticket_number"), "ticket_number", "left_semi")
    store.write("ledger", batch_id, lc.changed_rows(t.ledger_of(expired), changes, ["status_id"]).unionByName(restored))
    if not withdrawn.isEmpty():
        remove_history(store, withdrawn)
    store.commit(batch_id)


def history_rows(expired: DataFrame, batch_id: int) -> DataFrame:
    return log_table_rows(expired.select(
        F.lit(batch_id).cast("bigint").alias("event_id"), "ticket_number", "merchant_id",
        F.lit(LINK_EXPIRED).alias("status_id"), F.col("expired_at").alias("created_at"),
    ))


def remove_history(store: BatchStore, withdrawn: DataFrame) -> None:
    """Take the history rows of withdrawn expiries back.

    The rows of the micro-batches concerned are written anew from what those had expired, so a retry
    after a failure ends with the same rows.
    """
    so_far = store.read("expired")
    if so_far is None:
        return
    gone = store.read("withdrawn")
    gone = withdrawn.select("ticket_number") if gone is None else gone.select("ticket_number").union(withdrawn.select("ticket_number"))
    # One value for each micro-batch in which one of these links expired.
    for row in so_far.join(withdrawn.select("ticket_number"), "ticket_number", "left_semi").select("batch").distinct().collect():
        standing = store.read_batch("expired", row["batch"]).join(gone, "ticket_number", "left_anti")
        store.write("status_log", row["batch"], history_rows(standing, row["batch"]))


def stream_link_expiry(
    spark: SparkSession, base: str, delay: dt.timedelta = dt.timedelta(minutes=10),
    feed: str | None = None, max_files: int | None = None, root: str | None = None,
) -> DataFrame:
    """Run the expiry stream over everything available; return every link whose expiry stands."""
    t = Tables(spark, base)
    source = feed or f"{t.base}/requests.parquet"
    store = BatchStore(spark, f"link_expiry/{batch_id_for(source, t.base, delay)}", root)
    pending = t.ledger.filter(F.col("status_id") == PENDING).select(
        "ticket_number", "merchant_id", microseconds(F.col("ticket_expires_at")).alias("expires_us")
    )
    requests = read_feed(spark, source, REQUESTS, max_files).withColumn("seen", F.col("event_ts").cast("timestamp"))
    requests = requests.withWatermark("seen", f"{int(delay.total_seconds() * 1000)} milliseconds")
    # Without the time column no outcome counts as too late.
    outcomes = outcome_tickets(requests).select("ticket_number", microseconds(F.col("event_ts")).alias("at_us"))
    expiries = outcomes.groupBy("ticket_number").transformWithState(
        LinkTimers(), EXPIRY_SCHEMA, "Update", "EventTime", initialState=pending.groupBy("ticket_number")
    )
    with keyed_state(spark):
        run_available(expiries, store.checkpoint, lambda df, bid: store_expiries(t, store, df, bid), "update")
    out = store.read("expired")
    if out is None:
        return spark.createDataFrame([], EXPIRED_SCHEMA)
    out = out.join(store.read("withdrawn").select("ticket_number"), "ticket_number", "left_anti")
    return out.select("ticket_number", "merchant_id", "expired_at")


def stream_link_expiry_job(spark: SparkSession, base: str) -> DataFrame:
    return stream_link_expiry(spark, base)
