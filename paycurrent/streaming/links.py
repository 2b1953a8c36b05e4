"""Continuous link creation from the request feed.

Each micro-batch takes the link requests not answered before (by event id, so
a redelivery in a later batch or after a restart gets the stored outcome and no
second ledger row), prices and gates them, and mints tickets that continue
after every ticket already in the ledger or created by earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paycurrent.operators import pricing
from paycurrent.plans.links import LINK_ROUTES, creation_log_rows, log_table_rows
from paycurrent.schemas import REQUESTS
from paycurrent.settings import DEFAULT_URL_TEMPLATE
from paycurrent.sources import requests as rq
from paycurrent.sources.store import batch_id_for, cut
from paycurrent.sources.tables import Tables
from paycurrent.streaming.common import BatchStore, anti, read_feed, run_available, seen_in_range

OUTCOME_SCHEMA = "event_id bigint, code int, ticket_number string, token string, checkout_url string, amount_due decimal(18,2)"


def link_batch(spark, t: Tables, store: BatchStore, url_template: str, batch: DataFrame, batch_id: int) -> None:
    if store.is_committed(batch_id):
        return
    ev = anti(rq.first_arrivals(rq.parse_requests(batch)), seen_in_range(store.read("outcomes"), batch, "event_ts"))
    quotes = pricing.quote_fees(pricing.link_requests(ev), t.profiles, t.plans, t.merchants, t.codes)
    made = store.read("ledger")
    tickets = t.ledger.select("ticket_number")
    if made is not None:
        tickets = tickets.unionByName(made.select("ticket_number"))
    outcomes, minted = pricing.create_links(quotes, tickets, url_template)
    minted = cut(minted)
    store.write("outcomes", batch_id, outcomes.join(ev.select("event_id", "event_ts"), "event_id"))
    store.write("ledger", batch_id, pricing.shard_layout(pricing.new_ledger_rows(minted)), ["created_month"])
    store.write("status_log", batch_id, log_table_rows(creation_log_rows(minted)))
    store.commit(batch_id)


def stream_link_requests(
    spark: SparkSession, base: str, feed: str | None = None, max_files: int | None = None,
    root: str | None = None, url_template: str = DEFAULT_URL_TEMPLATE,
) -> DataFrame:
    """Run link creation over everything available; return one outcome per event."""
    t = Tables(spark, base)
    source = feed or f"{t.base}/requests.parquet"
    store = BatchStore(spark, f"link_requests/{batch_id_for(source, t.base, url_template)}", root)
    cond = F.lit(False)
    for r in LINK_ROUTES:
        cond = cond | (F.col("path") == r)
    src = read_feed(spark, source, REQUESTS, max_files).filter(cond)
    run_available(src, store.checkpoint, lambda df, bid: link_batch(spark, t, store, url_template, df, bid))
    out = store.read("outcomes")
    if out is None:
        return spark.createDataFrame([], OUTCOME_SCHEMA)
    return out.drop("batch", "event_ts")


def stream_link_requests_job(spark: SparkSession, base: str) -> DataFrame:
    return stream_link_requests(spark, base)
