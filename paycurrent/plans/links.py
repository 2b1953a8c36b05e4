"""Link creation, pricing, signup and ticket-lookup jobs over the request feed.

Jobs that the service would persist append to stored tables under the store
folder (see :func:`paycurrent.sources.store.data_root`); every append skips keys
already stored, so rerunning a batch appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paycurrent.functions.timeutil import to_local
from paycurrent.operators import lifecycle as lc
from paycurrent.operators import pricing
from paycurrent.settings import DEFAULT_NOW, DEFAULT_URL_TEMPLATE, PENDING
from paycurrent.sources import requests as rq
from paycurrent.sources.store import Batch, Version, append_once, batch_id_for, cut, data_root, data_state, path_exists
from paycurrent.sources.tables import Tables, commit_outputs

LINK_ROUTES = (rq.SEND_PAYMENT, rq.GENERATE_V2)


def _quotes(t: Tables, routes, events: DataFrame | None = None, changes: DataFrame | None = None) -> DataFrame:
    links = pricing.link_requests(rq.events_on(t.requests if events is None else events, *routes))
    return pricing.quote_fees(links, t.profiles, t.plans, t.merchants, t.codes, changes)


def quote_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    q = _quotes(t, (rq.SEND_PAYMENT, rq.GENERATE_V2, rq.PREVIEW_V2)).filter(F.col("valid"))
    return q.select(*pricing.QUOTE_COLUMNS)


def preview_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return pricing.preview_links(_quotes(t, (rq.PREVIEW_V2,)))


def created_links(t: Tables, url_template: str, stored: DataFrame | None = None, answered: DataFrame | None = None):
    """Outcomes and minted rows of the link requests that ``answered`` doesn't hold yet."""
    quotes, ledger = _quotes(t, LINK_ROUTES), t.ledger.select("ticket_number")
    if stored is not None:
        ledger = ledger.unionByName(stored.select("ticket_number"))
    if answered is not None:
        quotes = quotes.join(answered.select("event_id"), "event_id", "left_anti")
    return pricing.create_links(quotes, ledger, url_template)


def mint_report(spark: SparkSession, base: str, url_template: str = DEFAULT_URL_TEMPLATE) -> DataFrame:
    _, minted = created_links(Tables(spark, base), url_template)
    return minted.select("event_id", "ticket_number", "token", "checkout_url", "ticket_expires_at")


def creation_log_rows(minted: DataFrame) -> DataFrame:
    """Status-9 history rows of newly created links."""
    return minted.select(
        "event_id", "ticket_number", "merchant_id", F.lit(PENDING).alias("status_id"),
        F.col("event_ts").alias("created_at"),
    )


def log_table_rows(rows: DataFrame, notes=None, agent=None) -> DataFrame:
    """History rows in the stored status-log layout; ``log_id`` is a hash of the event and change."""
    lid = F.xxhash64("event_id", "ticket_number", "status_id").bitwiseAND(F.lit(0x3FFFFFFFFFFFFFFF))
    return rows.select(
        lid.alias("log_id"), "ticket_number", "merchant_id", F.col("status_id").cast("int").alias("status_id"),
        "created_at",
        (notes if notes is not None else F.lit(None).cast("string")).alias("notes"),
        (agent if agent is not None else F.lit(None).cast("bigint")).alias("agent_id"),
        "event_id",
    )


def store_ledger_rows(spark: SparkSession, root: str, rows: DataFrame) -> None:
    """Append ledger rows to the stored ledger, partitioned by creation month."""
    append_once(spark, f"{root}/ledger", pricing.shard_layout(rows), ["ticket_number"], "created_month")


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


def link_outputs(
    t: Tables, url_template: str = DEFAULT_URL_TEMPLATE, events: DataFrame | None = None, changes: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The pending ledger rows, history rows and outcomes of the link requests among ``events``.

    ``changes`` are plan changes made among the same events; see ``quote_fees``.
    """
    outcomes, minted = pricing.create_links(_quotes(t, LINK_ROUTES, events, changes), t.ledger.select("ticket_number"), url_template)
    minted = cut(minted)
    return {"ledger": pricing.new_ledger_rows(minted), "status_log": log_table_rows(creation_log_rows(minted)), "outcomes": outcomes}


def create_links_job(
    spark: SparkSession, base: str, url_template: str = DEFAULT_URL_TEMPLATE, batch: Batch | None = None
) -> DataFrame:
    """Create links: append pending ledger rows and their creation log rows, return outcomes.

    In a series of batches the links belong to the ledger that later batches pay, settle and void. Without one, tickets are
    new to the given and the stored ledger, and requests that an earlier run has answered keep
    their outcome. The links are stored as one batch first, then appended, so a retry appends the same ones.
    """
    if batch:
        t = Tables(spark, base, batch)
        return commit_outputs(t, "create_links", lambda: link_outputs(t, url_template), "outcomes")
    t, root = Tables(spark, base), data_root(spark, base)
    v = Version(spark, "create_links", batch_id_for("create_links", base, data_state(spark, base), url_template))
    if not v.committed:
        stored, answered = stored_table(spark, f"{root}/ledger"), stored_table(spark, f"{root}/link_outcomes")
        outcomes, minted = created_links(t, url_template, stored, answered)
        v.write("minted", minted)
        v.write("outcomes", outcomes)
        v.commit()
    minted = v.read("minted")
    store_ledger_rows(spark, root, pricing.new_ledger_rows(minted))
    append_once(spark, f"{root}/status_log", log_table_rows(creation_log_rows(minted)), ["log_id"])
    append_once(spark, f"{root}/link_outcomes", v.read("outcomes"), ["event_id"])
    asked = t.requests.filter(F.col("path").isin(*LINK_ROUTES)).select("event_id").distinct()
    return spark.read.parquet(f"{root}/link_outcomes").join(asked, "event_id", "left_semi")


def created_log_rows(spark: SparkSession, base: str) -> DataFrame:
    """History rows of the links that the feed has created, with the tickets they really got."""
    created = create_links_job(spark, base).filter(F.col("code") == 200).select("event_id", "ticket_number")
    stored = spark.read.parquet(f"{data_root(spark, base)}/ledger")
    return lc.named_rows(stored, created, "merchant_id", F.col("created_at").alias("event_ts")).join(created, "ticket_number").select(
        "event_id", "ticket_number", "merchant_id", F.lit(PENDING).alias("status_id"), F.col("event_ts").alias("created_at")
    )


def ledger_append_job(spark: SparkSession, base: str) -> DataFrame:
    """Append the ledger to the stored, month-partitioned ledger; return each row's placement."""
    t = Tables(spark, base)
    store_ledger_rows(spark, data_root(spark, base), t.ledger)
    return pricing.shard_layout(t.ledger).select("ticket_number", "shard", "created_month")


def _assign(spark: SparkSession, base: str, route: str, with_vat: bool, batch: Batch | None) -> DataFrame:
    t = Tables(spark, base, batch)
    s = pricing.signups(rq.events_on(t.requests, route), with_vat)
    columns = ["event_id", "merchant_id", "code", "charging_mode_id", "status_id"]

    def assigned() -> tuple[DataFrame, DataFrame]:
        out = cut(pricing.assign_plan(s, t.plans, t.codes))
        pid = F.xxhash64(F.lit(route), "event_id").bitwiseAND(F.lit(0x3FFFFFFFFFFFFFFF))
        return out, out.filter(F.col("code") == 200).select(
            pid.alias("profile_id"), "merchant_id", "charging_mode_id", "status_id",
            F.col("event_ts").alias("created_at"), F.lit(None).cast("bigint").alias("agent_id"), "event_id",
        )

    def outputs() -> dict[str, DataFrame]:
        out, rows = assigned()
        return {"profiles": rows, "profile_log": rows, "outcomes": out.select(*columns)}

    if batch:
        return commit_outputs(t, f"signups{2 - with_vat}", outputs, "outcomes")
    out, rows = assigned()
    root = data_root(spark, base)
    append_once(spark, f"{root}/profiles", rows, ["profile_id"])
    append_once(spark, f"{root}/profile_log", rows, ["profile_id"])
    return out.select(*columns)


def assign_plan_with_vat_job(spark: SparkSession, base: str, batch: Batch | None = None) -> DataFrame:
    """Give each signup that states a VAT rate a pending profile; in a series, later links are priced by it."""
    return _assign(spark, base, rq.SIGNUP_V1, True, batch)


def assign_plan_job(spark: SparkSession, base: str, batch: Batch | None = None) -> DataFrame:
    """Give each signup a pending profile; in a series, later links are priced by it."""
    return _assign(spark, base, rq.SIGNUP_V2, False, batch)


def named_tickets(requests: DataFrame) -> DataFrame:
    """Distinct ticket numbers named by confirmations, callbacks, voids, replies, settlements and lookups."""
    r = rq.parse_requests(requests)
    b = F.col("b")
    route = F.col("route")
    key = (
        F.when(route == rq.CONFIRM, F.col("path_param"))
        .when(route.isin(rq.CARD_CALLBACK, rq.VOID, rq.VOID_REPLY), b.getField("tn"))
        .when(route == rq.SETTLE, b.getField("ticket_number"))
        .when(route.isin(rq.DETAIL, rq.VOUCHER), b.getField("trans_id"))
    )
    # A confirmation names its ticket in the path; other routes need a parsable body.
    usable = (route == rq.CONFIRM) | F.col("keys").isNotNull()
    return r.filter(usable).select(key.alias("ticket_number")).filter(
        F.col("ticket_number").isNotNull()
    ).distinct()


def transaction_info(keys: DataFrame, ledger: DataFrame, codes, as_of=DEFAULT_NOW) -> DataFrame:
    """Ledger facts of every named ticket, with its shard name and link validity at ``as_of``."""
    tx = pricing.shard_layout(ledger.join(keys, "ticket_number", "left_semi")).select(
        "ticket_number", "merchant_id", "status_id", "currency_id", "amount_due", "paid_date",
        "ticket_expires_at", "shard", F.lit(True).alias("found"),
    )
    j = (
        keys.join(tx, "ticket_number", "left")
        .join(codes.tx_status().withColumnRenamed("status_name", "status"), "status_id", "left")
        .join(codes.currency(), "currency_id", "left")
    )
    return j.select(
        "ticket_number", F.coalesce("found", F.lit(False)).alias("found"),
        F.when(F.col("found"), F.concat(F.lit("transaction_"), F.col("shard").cast("string"))).alias("tname"),
        "merchant_id", "status_id", "status", "currency", "amount_due",
        to_local("paid_date").alias("paid_date"),
        F.when(F.col("found"), F.lit(as_of) <= F.col("ticket_expires_at")).alias("valid_token"),
    )


def transaction_info_report(spark: SparkSession, base: str, as_of=DEFAULT_NOW) -> DataFrame:
    t = Tables(spark, base)
    keys = cut(named_tickets(t.requests))
    return transaction_info(keys, t.ledger_of(keys), t.codes, as_of)
