"""Ledger transitions applied to whole tables of commands.

Commands of one ticket apply in ``(event_ts, event_id)`` order. Each rule is
written so that a batch equals applying its commands one at a time, without
folding a ticket's commands in Python:

* Payment outcomes are last-write-wins per column: ``max_by`` over the events
  that write each column, a partial aggregation that also splits hot tickets.
* A settlement is accepted while the ticket is approved (14), so the first
  accepted command whose target is not 14 ends the chain.
* A void is accepted while the ticket is approved; the first accepted void with
  a PSP reply moves the ticket, and each void's reply is found with a forward
  window over the ticket's voids and replies.
* A payout order moves the approved tickets in its scope that no earlier order
  moved, so each ticket goes to the first covering order, found by joining
  tickets to per-merchant and per-user first orders.
* A plan change applies only when the stated current plan matches, a chain
  cut into slots of time whose effects are combined (:mod:`paycurrent.operators.sequences`).
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paycurrent.functions.money import zero_sum, net
from paycurrent.functions.tokens import ticket_of
from paycurrent.operators.audit import iso_text
from paycurrent.schemas import SUM_MONEY
from paycurrent.settings import (
    APPROVED, CODE_ALREADY_PROCESSED, CODE_BAD_PARAMS, CODE_NOT_FOUND, CODE_NOT_VOIDABLE, CODE_OK,
    CODE_REFUSED, CODE_WRITE_FAILED, LINK_EXPIRED, LOCAL_ZONE, PENDING, REJECTED_BY_PSP,
    VOID_CLAIM, VOID_DONE, VOID_MANUAL,
)
from paycurrent.functions.text import split_words
from paycurrent.functions.timeutil import clock_text, to_local
from paycurrent.sources import requests as rq
from paycurrent.sources.store import with_changes

ORDER = ["event_ts", "event_id"]
TOKEN_SIGNS = string.digits + string.ascii_letters


def order_key() -> Column:
    return F.struct(*[F.col(c) for c in ORDER])


def _v() -> Column:
    return F.try_parse_json("body")


def _json_at(path: str) -> Column:
    """JSON text of the value at ``path`` of the body (null when absent)."""
    return F.to_json(F.try_variant_get(_v(), path, "variant"))


def _text_at(path: str, typ: str = "string") -> Column:
    return F.try_variant_get(_v(), path, typ)


def named_rows(tx: DataFrame, keys: DataFrame, *columns) -> DataFrame:
    """Ledger rows of the tickets in ``keys``.

    The few keys are the right side of a semi join, so Spark can broadcast them and needn't shuffle the
    ledger. What is left is small enough to be joined to the commands in any way.
    """
    wanted = keys.select("ticket_number").filter(F.col("ticket_number").isNotNull()).distinct()
    return tx.join(wanted, "ticket_number", "left_semi").select("ticket_number", *columns)


# ---------------------------------------------------------------- tokens


def resolve_tokens(tokens: DataFrame, tx: DataFrame) -> DataFrame:
    """Ticket, kind (found, unknown, malformed), merchant and status of each distinct token."""
    t = tokens.select("token").filter(F.col("token").isNotNull()).distinct()
    t = t.withColumn("ticket_number", ticket_of("token"))
    led = named_rows(tx, t, "merchant_id", "status_id", F.lit(True).alias("_found"))
    j = t.join(led, "ticket_number", "left")
    kind = (
        F.when(F.col("ticket_number").isNull(), F.lit("malformed"))
        .when(F.col("_found").isNull(), F.lit("unknown"))
        .otherwise(F.lit("found"))
    )
    return j.select("token", "ticket_number", kind.alias("kind"), "merchant_id", "status_id")


def token_events(requests: DataFrame, route: str) -> DataFrame:
    """Events whose path ends in a checkout token, one per event."""
    ev = rq.events_on(requests, route)
    return ev.withColumn("token", F.col("path_param"))


# ---------------------------------------------------------------- checkout visits


def checkout_status(visits: DataFrame, tx: DataFrame) -> DataFrame:
    """Per visit: 200 while pending and valid, 300 once lapsed (the ticket expires) or expired, else 210.

    Visits only move 9 to 10, and every visit after expiry sorts after every
    visit before it, so each visit's code depends on its own time alone.
    """
    res = resolve_tokens(visits.select("token"), tx).select("token", "ticket_number", "kind")
    led = named_rows(tx, res, F.col("status_id").alias("s0"), "ticket_expires_at")
    v = visits.join(res, "token", "left").join(led, "ticket_number", "left")
    lapsed = F.col("event_ts") > F.col("ticket_expires_at")
    code = (
        F.when(~F.col("valid"), F.lit(CODE_BAD_PARAMS))
        .when(F.col("kind") != "found", F.lit(CODE_NOT_FOUND))
        .when((F.col("s0") == PENDING) & ~lapsed, F.lit(CODE_OK))
        .when(F.col("s0") == PENDING, F.lit(CODE_REFUSED))
        .when(F.col("s0") == LINK_EXPIRED, F.lit(CODE_REFUSED))
        .otherwise(F.lit(CODE_ALREADY_PROCESSED))
    )
    after = F.when(F.col("s0") == PENDING, F.when(lapsed, F.lit(LINK_EXPIRED)).otherwise(F.lit(PENDING))).otherwise(F.col("s0"))
    found = F.col("code").isin(CODE_OK, CODE_REFUSED, CODE_ALREADY_PROCESSED)
    out = v.withColumn("code", code)
    return out.select(
        "event_id", "event_ts",
        F.when(found, F.col("ticket_number")).alias("ticket_number"),
        "code",
        F.when(found, after).cast("int").alias("status_id"),
        (found & (F.col("s0") == PENDING) & lapsed).alias("expires"),
    )


def expiry_changes(outcomes: DataFrame) -> DataFrame:
    """Tickets expired by their first lapsed visit: status 10 and updated_at."""
    first = outcomes.filter(F.col("expires")).groupBy("ticket_number").agg(F.min("event_ts").alias("updated_at"))
    return first.select(
        "ticket_number", F.lit(LINK_EXPIRED).alias("status_id"), F.lit(True).alias("status_id__w"),
        "updated_at", F.lit(True).alias("updated_at__w"),
    )


# ---------------------------------------------------------------- payment outcomes


def confirmation_events(requests: DataFrame) -> DataFrame:
    """PSP confirmations as per-column writes; the ticket is in the path."""
    ev = rq.events_on(requests, rq.CONFIRM)
    auth = F.try_variant_get(_v(), "$.weft.cardAuthInfo", "variant")
    has_card = auth.isNotNull() & (F.to_json(auth) != "null")
    approve = _json_at("$.code") == '"0"'
    buyer = F.to_json(
        F.struct(
            _text_at("$.weft.cardAuthInfo.cardholderName").alias("name"),
            _text_at("$.weft.payerData.email").alias("email"),
        ),
        {"ignoreNullFields": "false"},
    )
    return ev.select(
        "event_id", "event_ts", F.col("path_param").alias("ticket_number"), "valid",
        F.lit("confirmation").alias("kind"),
        F.coalesce(approve, F.lit(False)).alias("approve"),
        F.when(F.coalesce(approve, F.lit(False)), F.lit(APPROVED)).otherwise(F.lit(REJECTED_BY_PSP)).alias("status_id"),
        _text_at("$.weft.cardAuthInfo.approvalCode").alias("psp_approval_code"),
        _text_at("$.weft.cardAuthInfo.maskedPan").alias("masked_number"),
        F.coalesce(has_card, F.lit(False)).alias("has_card"),
        buyer.alias("buyer"),
    )


def callback_events(requests: DataFrame) -> DataFrame:
    """Card callbacks with every field they write; the ticket is the body's ``tn``."""
    ev = rq.events_on(requests, rq.CARD_CALLBACK)
    name = _text_at("$.buyer.name")
    blank = F.coalesce(F.size(split_words(name)) <= 0, F.lit(True))
    approve = F.coalesce(_json_at("$.code") == "200", F.lit(False))
    return ev.select(
        "event_id", "event_ts", _text_at("$.tn").alias("ticket_number"),
        "valid", (~blank).alias("named"),
        F.lit("callback").alias("kind"),
        approve.alias("approve"),
        F.when(approve, F.lit(APPROVED)).otherwise(F.lit(REJECTED_BY_PSP)).alias("status_id"),
        _text_at("$.approval_code").alias("psp_approval_code"),
        _text_at("$.ldigits").alias("masked_number"),
        _text_at("$.psp_id", "int").alias("psp_id"),
        name.alias("buyer_name"),
        _text_at("$.buyer.email").alias("buyer_email"),
        _text_at("$.buyer.phone").alias("buyer_phone"),
        _json_at("$.buyer").alias("buyer"),
        _json_at("$.buyer_fingerprint").alias("buyer_fingerprint"),
        _json_at("$.merchant").alias("psp_pos"),
        _json_at("$.psp_outcome").alias("outcome_metadata"),
        _text_at("$.psp_outcome.receipt_code").alias("psp_reference"),
        _text_at("$.merchant.code").alias("merchant_code"),
        _text_at("$.merchant.terminal").alias("merchant_terminal"),
    )


def outcome_codes(events: DataFrame, tx: DataFrame) -> DataFrame:
    """Code per event: 100 for a bad body, 404 for an unknown ticket, else 200 (applied).

    A callback for a known ticket whose buyer has no name gets 100 too. A confirmation names its ticket in
    the path, so an unknown one comes before a bad body there.
    """
    led = named_rows(tx, events, "merchant_id", "amount_due", F.lit(True).alias("_known"))
    e = events.join(led, "ticket_number", "left")
    in_path = F.col("kind") == "confirmation"
    named = F.col("named") if "named" in events.columns else F.lit(True)
    code = (
        F.when(~in_path & ~F.col("valid"), F.lit(CODE_BAD_PARAMS))
        .when(F.col("_known").isNull(), F.lit(CODE_NOT_FOUND))
        .when(~F.col("valid") | ~named, F.lit(CODE_BAD_PARAMS))
        .otherwise(F.lit(CODE_OK))
    )
    return e.withColumn("code", code).drop("_known")


def resolve_customers(callbacks: DataFrame, buyers: DataFrame, buckets: int = 64) -> DataFrame:
    """Customer of each applied callback: an active buyer with exactly that email, else a new one.

    Each unmatched email makes one customer from its earliest callback; a null
    email makes one per callback. New ids continue after the largest buyer id:
    keys are hashed into buckets, bucket sizes give offsets, and each bucket is
    numbered on its own, so no single task numbers every new customer.
    """
    active = buyers.filter(F.col("active") & F.col("email").isNotNull()).groupBy("email").agg(
        F.min_by(F.struct(F.col("id"), F.col("first_name"), F.col("last_name")), F.col("id")).alias("m")
    )
    cb = callbacks.select("event_id", "event_ts", F.col("buyer_email").alias("email"), "buyer_name")
    j = cb.join(active, "email", "left")
    matched = j.filter(F.col("m").isNotNull()).select(
        "event_id", F.col("m.id").alias("matched_id"), F.lit(False).alias("is_new"),
        F.col("m.first_name").alias("first_name"), F.col("m.last_name").alias("last_name"),
        F.col("m.id").alias("customer_id"),
    )
    new = j.filter(F.col("m").isNull()).withColumn(
        "new_key", F.coalesce(F.concat(F.lit("e:"), F.col("email")), F.concat(F.lit("n:"), F.col("event_id").cast("string")))
    )
    creators = new.groupBy("new_key").agg(
        F.min_by(F.struct("event_ts", "event_id", "buyer_name"), order_key()).alias("c")
    )
    words = split_words(F.col("c.buyer_name"))
    creators = creators.select(
        "new_key", F.col("c.event_ts").alias("c_ts"), F.col("c.event_id").alias("c_id"),
        F.element_at(words, 1).alias("first_name"),
        F.array_join(F.slice(words, 2, F.size(words)), " ").alias("last_name"),
        F.pmod(F.xxhash64("new_key"), F.lit(buckets)).alias("bucket"),
    )
    max_id = buyers.agg(F.max("id")).first()[0] or 0
    sizes = {r["bucket"]: r["n"] for r in creators.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, acc = [], 0
    for b in range(buckets):
        offsets.append(acc)
        acc += sizes.get(b, 0)
    off = F.element_at(F.array(*[F.lit(o) for o in offsets]), (F.col("bucket") + 1).cast("int"))
    w = Window.partitionBy("bucket").orderBy("c_ts", "c_id", "new_key")
    creators = creators.withColumn(
        "customer_id", (F.lit(max_id) + off + F.row_number().over(w)).cast("bigint")
    )
    made = new.join(creators.select("new_key", "first_name", "last_name", "customer_id"), "new_key").select(
        "event_id", F.lit(None).cast("bigint").alias("matched_id"), F.lit(True).alias("is_new"),
        "first_name", "last_name", "customer_id",
    )
    return matched.unionByName(made)


def new_buyer_rows(resolved: DataFrame, callbacks: DataFrame) -> DataFrame:
    """Buyer rows for customers created by callbacks (from each creator's callback)."""
    c = callbacks.select("event_id", "event_ts", F.col("buyer_email").alias("email"), "buyer_phone")
    first = resolved.filter(F.col("is_new")).join(c, "event_id").groupBy("customer_id").agg(
        F.min_by(F.struct("first_name", "last_name", "email", "buyer_phone", "event_ts"), order_key()).alias("r")
    )
    return first.select(
        F.col("customer_id").alias("id"), F.col("r.first_name").alias("first_name"),
        F.col("r.last_name").alias("last_name"), F.col("r.email").alias("email"),
        F.col("r.buyer_phone").alias("phone"), F.lit(True).alias("active"),
        F.col("r.event_ts").alias("created_at"),
    )


OUTCOME_COLUMNS = [
    "status_id", "paid_date", "psp_id", "payment_method_id", "psp_approval_code", "masked_number",
    "psp_reference", "customer_id", "buyer", "buyer_fingerprint", "psp_pos", "outcome_metadata",
    "ticket_metadata", "updated_at",
]


def outcome_writes(confirmations: DataFrame | None, callbacks: DataFrame | None) -> DataFrame:
    """One row per applied outcome event with each column's value and whether it writes it."""
    parts = []
    if confirmations is not None:
        c = confirmations
        a = F.col("approve")
        parts.append(c.select(
            "ticket_number", "event_id", "event_ts", "kind", "approve", "status_id",
            F.when(a, F.col("event_ts")).alias("paid_date"), a.alias("paid_date__w"),
            F.lit(1).alias("psp_id"),
            F.lit(None).cast("int").alias("payment_method_id"), F.lit(False).alias("payment_method_id__w"),
            "psp_approval_code", a.alias("psp_approval_code__w"),
            "masked_number", a.alias("masked_number__w"),
            F.lit(None).cast("string").alias("psp_reference"), F.lit(False).alias("psp_reference__w"),
            F.lit(None).cast("bigint").alias("customer_id"), F.lit(False).alias("customer_id__w"),
            "buyer", F.col("has_card").alias("buyer__w"),
            *[F.lit(None).cast("string").alias(x) for x in ("buyer_fingerprint", "psp_pos", "outcome_metadata", "ticket_metadata")],
            *[F.lit(False).alias(x + "__w") for x in ("buyer_fingerprint", "psp_pos", "outcome_metadata", "ticket_metadata")],
        ))
    if callbacks is not None:
        c = callbacks
        t = F.lit(True)
        meta = F.to_json(F.struct(
            F.col("merchant_code"), F.col("merchant_terminal"), iso_text(F.col("event_ts")).alias("date"),
            F.col("psp_reference").alias("receipt_code"), F.col("ticket_number").alias("reference"),
            F.col("amount_due").alias("amount"),
        ), {"ignoreNullFields": "false"})
        parts.append(c.select(
            "ticket_number", "event_id", "event_ts", "kind", "approve", "status_id",
            F.col("event_ts").alias("paid_date"), t.alias("paid_date__w"),
            "psp_id",
            F.lit(1).alias("payment_method_id"), t.alias("payment_method_id__w"),
            "psp_approval_code", t.alias("psp_approval_code__w"),
            "masked_number", t.alias("masked_number__w"),
            "psp_reference", t.alias("psp_reference__w"),
            "customer_id", t.alias("customer_id__w"),
            "buyer", t.alias("buyer__w"),
            "buyer_fingerprint", "psp_pos", "outcome_metadata", meta.alias("ticket_metadata"),
            *[t.alias(x + "__w") for x in ("buyer_fingerprint", "psp_pos", "outcome_metadata", "ticket_metadata")],
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (
        out.withColumn("status_id__w", F.lit(True)).withColumn("psp_id__w", F.lit(True))
        .withColumn("updated_at", F.col("event_ts")).withColumn("updated_at__w", F.lit(True))
    )


def last_writes(writes: DataFrame, columns: list[str]) -> DataFrame:
    """Per ticket, each column from the last event (by event_ts, event_id) that writes it."""
    aggs = [F.count(F.lit(1)).alias("events_applied")]
    for c in columns:
        key = F.when(F.col(c + "__w"), order_key())
        aggs.append(F.max_by(F.col(c), key).alias(c))
        aggs.append(F.coalesce(F.max(F.col(c + "__w")), F.lit(False)).alias(c + "__w"))
    return writes.groupBy("ticket_number").agg(*aggs)


def apply_changes(tx: DataFrame, changes: DataFrame, columns: list[str]) -> DataFrame:
    """New snapshot: ledger columns overwritten where a change writes them."""
    ch = changes.select("ticket_number", *[F.col(c).alias("_n_" + c) for c in columns], *[F.col(c + "__w").alias("_w_" + c) for c in columns])
    j = tx.join(ch, "ticket_number", "left")
    cols = []
    for c in tx.columns:
        if c in columns:
            cols.append(F.when(F.coalesce(F.col("_w_" + c), F.lit(False)), F.col("_n_" + c)).otherwise(F.col(c)).cast(tx.schema[c].dataType).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def final_values(tx: DataFrame, changes: DataFrame, columns: list[str]) -> DataFrame:
    """Touched tickets with their final values (snapshot values where no event wrote a column)."""
    led = named_rows(tx, changes, *[F.col(c).alias("_o_" + c) for c in columns])
    j = changes.join(led, "ticket_number", "left")
    return j.select(
        "ticket_number", "events_applied",
        *[F.when(F.col(c + "__w"), F.col(c)).otherwise(F.col("_o_" + c)).cast(tx.schema[c].dataType).alias(c) for c in columns],
    )


def outcome_log_rows(applied: DataFrame) -> DataFrame:
    """One status-history row per applied outcome event (overridden ones included)."""
    return applied.select("event_id", "ticket_number", "merchant_id", "status_id", F.col("event_ts").alias("created_at"))


def approved_payment_events(
    approvals: DataFrame, merchants: DataFrame, users: DataFrame, currency: str = "USD"
) -> DataFrame:
    """One approved_payment record per applied approval with an active merchant and seller."""
    sellers = users.filter(
        (F.col("role_id") == 2) & F.col("user_active") & F.col("link_active")
    ).groupBy("merchant_id").agg(
        F.min_by(F.struct("first_name", "last_name"), F.col("user_account_id")).alias("s")
    )
    m = merchants.filter(F.col("active")).select(
        F.col("id").alias("merchant_id"), F.col("email").alias("com_email"), F.col("name").alias("com_name")
    )
    return approvals.join(m, "merchant_id").join(sellers, "merchant_id").select(
        "event_id", F.lit("approved_payment").alias("event"), "merchant_id", "com_email", "com_name",
        F.concat(F.col("s.first_name"), F.lit(" "), F.col("s.last_name")).alias("com_seller"),
        F.col("amount_due").alias("amount"), F.lit(currency).alias("currency"),
    )


# ---------------------------------------------------------------- back-office commands


def settle_commands(requests: DataFrame) -> DataFrame:
    ev = rq.events_on(requests, rq.SETTLE)
    b = F.col("b")
    return ev.select(
        "event_id", "event_ts", "valid", b.getField("ticket_number").alias("ticket_number"),
        rq.num(b, "status_id", "int").alias("target"), b.getField("notes").alias("notes"),
        rq.num(b, "sys_user_id").alias("agent_id"),
    )


def settle_transactions(cmds: DataFrame, tx: DataFrame) -> DataFrame:
    """Per settlement: 200 while the ticket is approved (status becomes the target), else 300."""
    led = named_rows(tx, cmds, F.col("status_id").alias("s0"), F.lit(True).alias("_known"))
    c = cmds.join(led, "ticket_number", "left")
    live = c.filter(F.col("valid") & F.col("_known").isNotNull())
    brk = live.groupBy("ticket_number").agg(
        F.min_by(F.struct(order_key().alias("k"), F.col("target")), F.when(F.col("target") != APPROVED, order_key())).alias("brk")
    )
    c = c.join(brk, "ticket_number", "left")
    k = order_key()
    brk_key = F.col("brk.k")
    accepted = (F.col("s0") == APPROVED) & (brk_key.isNull() | (k <= brk_key))
    final = F.when((F.col("s0") == APPROVED) & brk_key.isNotNull(), F.col("brk.target")).otherwise(F.col("s0"))
    code = (
        F.when(~F.col("valid"), F.lit(CODE_BAD_PARAMS))
        .when(F.col("_known").isNull(), F.lit(CODE_NOT_FOUND))
        .when(accepted, F.lit(CODE_OK))
        .otherwise(F.lit(CODE_REFUSED))
    )
    after = F.when(accepted, F.col("target")).otherwise(final)
    known = F.col("valid") & F.col("_known").isNotNull()
    return c.select(
        "event_id", "event_ts", "ticket_number", code.alias("code"),
        F.when(known, after).cast("int").alias("status_id"), "notes", "agent_id",
    )


def void_commands(requests: DataFrame) -> DataFrame:
    ev = rq.events_on(requests, rq.VOID)
    b = F.col("b")
    return ev.select(
        "event_id", "event_ts", "valid", b.getField("tn").alias("ticket_number"),
        b.getField("notes").alias("notes"), rq.num(b, "sys_userid").alias("agent_id"),
    )


def void_replies(requests: DataFrame) -> DataFrame:
    ev = rq.events_on(requests, rq.VOID_REPLY).filter(F.col("valid"))
    b = F.col("b")
    return ev.select(
        "event_id", "event_ts", b.getField("tn").alias("ticket_number"), rq.num(b, "code", "int").alias("reply_code")
    )


def next_replies(voids: DataFrame, replies: DataFrame) -> DataFrame:
    """Each void's first PSP reply at or after it, by ``(event_ts, event_id)``.

    Voids and replies of a ticket are sorted newest first and a running ``last``
    carries the nearest later reply to each void in one pass.
    """
    live = voids.select("ticket_number", "event_id", "event_ts", F.lit(0).alias("_k"), F.lit(None).cast("int").alias("reply_code"))
    rp = replies.join(live.select("ticket_number").distinct(), "ticket_number", "left_semi").select(
        "ticket_number", "event_id", "event_ts", F.lit(1).alias("_k"), "reply_code"
    )
    w = Window.partitionBy("ticket_number").orderBy(F.col("event_ts").desc(), F.col("event_id").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reply = F.when(F.col("_k") == 1, F.struct(F.col("reply_code").alias("code")))
    return (
        live.unionByName(rp)
        .withColumn("_r", F.last(reply, ignorenulls=True).over(w))
        .filter(F.col("_k") == 0)
        .select("event_id", F.col("_r.code").alias("_reply"), F.col("_r").isNotNull().alias("_has"))
    )


def void_transactions(cmds: DataFrame, replies: DataFrame, tx: DataFrame, zone: str = LOCAL_ZONE):
    """Per void: 100, 404, 300 (not approved or unpaid), 110 (method not 1) or 200.

    Returns ``(outcomes, psp_requests)``. The first accepted void that has a
    reply moves the ticket (200 to 20, 120 to 21, other to 22); later voids get 300.
    """
    led = named_rows(
        tx, cmds, F.col("status_id").alias("s0"), "paid_date", "payment_method_id",
        "outcome_metadata", F.lit(True).alias("_known"),
    )
    c = cmds.join(led, "ticket_number", "left")
    known = F.col("valid") & F.col("_known").isNotNull()
    nxt = next_replies(c.filter(known), replies)
    c = c.join(nxt, "event_id", "left")
    eligible = (F.col("s0") == APPROVED) & F.col("paid_date").isNotNull() & (F.col("payment_method_id") == 1)
    mover = c.filter(known & eligible & F.coalesce(F.col("_has"), F.lit(False))).groupBy("ticket_number").agg(
        F.min(order_key()).alias("_mk")
    )
    c = c.join(mover, "ticket_number", "left")
    k = order_key()
    moved_status = (
        F.when(F.col("_reply") == 200, F.lit(VOID_DONE))
        .when(F.col("_reply") == 120, F.lit(VOID_CLAIM))
        .otherwise(F.lit(VOID_MANUAL))
    )
    c = c.withColumn("_moved", moved_status)
    final = c.groupBy("ticket_number").agg(
        F.max_by(F.col("_moved"), F.when(k == F.col("_mk"), k)).alias("_final")
    )
    c = c.join(final, "ticket_number", "left")
    before_move = F.col("_mk").isNull() | (k <= F.col("_mk"))
    status_ok = (F.col("s0") == APPROVED) & F.col("paid_date").isNotNull()
    code = (
        F.when(~F.col("valid"), F.lit(CODE_BAD_PARAMS))
        .when(F.col("_known").isNull(), F.lit(CODE_NOT_FOUND))
        .when(~status_ok | ~before_move, F.lit(CODE_REFUSED))
        .when(F.coalesce(F.col("payment_method_id"), F.lit(-1)) != 1, F.lit(CODE_NOT_VOIDABLE))
        .otherwise(F.lit(CODE_OK))
    )
    c = c.withColumn("code", code)
    is_mover = F.col("_mk").isNotNull() & (k == F.col("_mk"))
    after = (
        F.when(~known, F.lit(None))
        .when(is_mover, F.col("_moved"))
        .when(F.col("code") == CODE_OK, F.col("s0"))
        .when(F.col("_final").isNotNull(), F.col("_final"))
        .otherwise(F.col("s0"))
    )
    accepted = F.col("code") == CODE_OK
    outcomes = c.select(
        "event_id", "event_ts", "ticket_number", "code",
        F.when(accepted & F.coalesce(F.col("_has"), F.lit(False)), F.col("_reply")).cast("int").alias("reply_code"),
        after.cast("int").alias("status_id"), is_mover.alias("moves"), "notes", "agent_id",
        F.when(accepted, F.to_json(F.struct(
            F.get_json_object("outcome_metadata", "$.receipt_code").alias("receipt_number"),
            F.col("ticket_number").alias("tn"),
            clock_text(to_local("paid_date", zone), 10).alias("paid_date"),
        ), {"ignoreNullFields": "false"})).alias("psp_request"),
    )
    return outcomes, void_requests(outcomes)


def void_requests(outcomes: DataFrame) -> DataFrame:
    """Outbox of PSP void requests: one per accepted void."""
    return outcomes.filter(F.col("psp_request").isNotNull()).select(
        "event_id", "ticket_number", F.col("psp_request").alias("request")
    )


def payout_orders(requests: DataFrame) -> DataFrame:
    ev = rq.events_on(requests, rq.PAYOUT_ORDER)
    b = F.col("b")
    return ev.select(
        "event_id", "event_ts", "valid", rq.num(b, "merchant_id").alias("merchant_id"),
        rq.num(b, "role_id", "int").alias("role_id"), rq.num(b, "user_id").alias("user_id"),
    )


def payout_token(event_id: Column) -> Column:
    """10 letters and digits derived from the order's event id, so a rerun gives the same token.

    Upper and lower case both count: with 62 ** 10 tokens, equal ones are not to be expected
    before some hundred million orders.
    """
    digest = F.sha2(F.concat(F.lit("payout:"), event_id.cast("string")), 256)
    places = [F.conv(F.substring(digest, 1 + 6 * i, 6), 16, 10).cast("int") % len(TOKEN_SIGNS) for i in range(10)]
    return F.concat(*[F.substring(F.lit(TOKEN_SIGNS), p + 1, F.lit(1)) for p in places])


def request_payouts(orders: DataFrame, tx: DataFrame):
    """Move approved tickets to payable, each to the first order whose scope covers it.

    Returns ``(outcomes, moved)`` where ``moved`` has one row per moved ticket.
    """
    o = orders.filter(F.col("valid"))
    narrow = (F.col("role_id") == 4) & (F.col("user_id") != 0)
    wide = o.filter(~narrow).groupBy("merchant_id").agg(F.min(order_key()).alias("_wk"))
    per_user = o.filter(narrow).groupBy("merchant_id", "user_id").agg(F.min(order_key()).alias("_uk"))
    t = tx.filter(F.col("status_id") == APPROVED).select("ticket_number", "merchant_id", "user_id", "amount_detail")
    t = t.join(wide, "merchant_id", "left").join(per_user, ["merchant_id", "user_id"], "left")
    first = F.least(F.col("_wk"), F.col("_uk"))
    moved = t.withColumn("_k", first).filter(F.col("_k").isNotNull()).select(
        "ticket_number", "merchant_id", F.col("_k.event_id").alias("order_id"),
        F.col("_k.event_ts").alias("order_ts"), net("amount_detail").alias("net"),
    )
    per_order = moved.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("net").cast(SUM_MONEY).alias("amount")
    )
    out = orders.join(per_order, orders["event_id"] == per_order["order_id"], "left")
    code = (
        F.when(~F.col("valid"), F.lit(CODE_BAD_PARAMS))
        .when(F.col("tickets").isNull(), F.lit(CODE_NOT_FOUND))
        .otherwise(F.lit(CODE_OK))
    )
    outcomes = out.select(
        "event_id", "merchant_id", "user_id", code.alias("code"),
        F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets"),
        F.coalesce("amount", zero_sum()).alias("amount"),
        F.when(F.col("tickets").isNotNull(), payout_token(F.col("event_id"))).alias("payout_token"),
    )
    moved = moved.withColumn("payout_token", payout_token(F.col("order_id")))
    return outcomes, moved


def profile_commands(requests: DataFrame) -> DataFrame:
    ev = rq.events_on(requests, rq.PROFILE_UPDATE)
    b = F.col("b")
    return ev.select(
        "event_id", "event_ts", "valid", rq.num(b, "merchant_id").alias("merchant_id"),
        rq.num(b, "current_profile_id", "int").alias("current_id"),
        rq.num(b, "new_profile_id", "int").alias("new_id"), rq.num(b, "sys_user_id").alias("agent_id"),
    )


def change_profiles(cmds: DataFrame, current: DataFrame) -> DataFrame:
    """Swap a merchant's plan when the stated current plan matches, in command order.

    A merchant's valid commands are split over tasks by time (see :mod:`paycurrent.operators.sequences`).
    """
    from paycurrent.operators.sequences import plan_changes

    valid = cmds.filter(F.col("valid") & F.col("merchant_id").isNotNull())
    folded = plan_changes(valid, current)
    out = cmds.select("event_id", "event_ts", "merchant_id", "valid", "agent_id").join(folded, "event_id", "left")
    return out.select(
        "event_id", "event_ts", "merchant_id",
        F.when(~F.col("valid"), F.lit(CODE_BAD_PARAMS)).otherwise(F.coalesce("code", F.lit(CODE_WRITE_FAILED))).cast("int").alias("code"),
        F.when(F.col("valid"), F.col("charging_mode_id")).cast("int").alias("charging_mode_id"),
        "agent_id",
    )


# ---------------------------------------------------------------- PSP order registrations


def has_order(keys: Column) -> Column:
    """Whether a registration's body has an order document."""
    return F.coalesce(F.array_contains(keys, "ipay_order"), F.lit(False))


def attach_psp_orders(events: DataFrame, tx: DataFrame):
    """PSP order document on the ticket of each registration token; the last event wins.

    Returns ``(touched, outcomes)``.
    """
    res = resolve_tokens(events.select("token"), tx).select("token", "ticket_number", "kind")
    e = events.join(res, "token", "left").withColumn("doc", _json_at("$.ipay_order"))
    body_ok = has_order(F.col("keys"))
    code = (
        F.when(F.col("kind") != "found", F.lit(CODE_NOT_FOUND))
        .when(~body_ok, F.lit(CODE_BAD_PARAMS))
        .otherwise(F.lit(CODE_OK))
    )
    e = e.withColumn("code", F.coalesce(code, F.lit(CODE_NOT_FOUND)))
    applied = e.filter(F.col("code") == CODE_OK)
    last = applied.groupBy("ticket_number").agg(
        F.max_by(F.struct(F.col("doc"), F.col("event_ts")), order_key()).alias("l"),
        F.count(F.lit(1)).alias("events_applied"),
    )
    led = tx.select("ticket_number", "status_id")
    touched = last.join(led, "ticket_number").select(
        "ticket_number", F.col("l.doc").alias("psp_order_metadata"), F.col("l.event_ts").alias("updated_at"),
        "status_id", "events_applied",
    )
    outcomes = e.select("event_id", "ticket_number", "code")
    return touched, outcomes


# ---------------------------------------------------------------- generic patches


def ledger_update(tx: DataFrame, patches: DataFrame, columns: list[str], order: list[str]):
    """Overwrite the named columns from patches matched on ``ticket_number``.

    Several patches of one ticket reduce to the last by ``order`` (partial
    aggregation). Returns ``(snapshot, report)``: the changed rows of the new
    snapshot (see :func:`read_snapshot`) and one report
    row per patched ticket with ``matched`` (false for unknown tickets), the
    number of patches and the written values.
    """
    key = F.struct(*[F.col(c) for c in order])
    last = patches.groupBy("ticket_number").agg(
        F.count(F.lit(1)).alias("patches"),
        *[F.max_by(F.col(c), key).alias(c) for c in columns],
    )
    changes = last.select("ticket_number", *columns, *[F.lit(True).alias(c + "__w") for c in columns])
    snapshot = changed_rows(tx, changes, columns)
    known = named_rows(tx, last, F.lit(True).alias("_m"))
    report = last.join(known, "ticket_number", "left").select(
        "ticket_number", F.coalesce("_m", F.lit(False)).alias("matched"), "patches", *columns
    )
    return snapshot, report


# ---------------------------------------------------------------- snapshots


def changed_rows(tx: DataFrame, changes: DataFrame, columns: list[str]) -> DataFrame:
    """The ledger rows that ``changes`` names, with the changes applied.

    Only these are written for a new snapshot, so a batch stores as much as it changes.
    """
    touched = tx.join(changes.select("ticket_number"), "ticket_number", "left_semi")
    return apply_changes(touched, changes, columns)


def read_snapshot(base_ledger: DataFrame, changed: DataFrame) -> DataFrame:
    """The full ledger after a batch: its changed rows, and all others from the base."""
    return with_changes(base_ledger, [changed], "ticket_number")
