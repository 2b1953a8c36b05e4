"""Command jobs: apply a batch of requests to the ledger snapshot.

Each job writes every output of its batch (changed ledger rows, status-history rows,
outboxes, per-command outcomes) into one version folder and commits it last; rerunning a
committed batch writes nothing and returns the stored outcome.

By itself, a job works on the tables of its data folder. Given a ``Batch``, it goes on from what the
earlier batches of the same series changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paycurrent.functions.tokens import ticket_of
from paycurrent.operators import accounts, persons
from paycurrent.operators import lifecycle as lc
from paycurrent.operators.views import current_profiles
from paycurrent.plans.links import created_log_rows, log_table_rows
from paycurrent.settings import CODE_OK
from paycurrent.sources import requests as rq
from paycurrent.sources.store import Batch, Version, append_once, batch_id_for, cut, data_root, data_state
from paycurrent.sources.tables import Tables, commit_outputs

CONFIRM_COLUMNS = ["status_id", "psp_id", "updated_at", "psp_approval_code", "masked_number", "paid_date", "buyer"]


def ledger_snapshot(spark: SparkSession, base: str, job: str) -> DataFrame:
    """The full ledger as of a job's committed batch for the data folder ``base``."""
    v = Version(spark, job, batch_id_for(job, base.rstrip("/"), data_state(spark, base)))
    return lc.read_snapshot(Tables(spark, base).ledger, v.read("ledger"))


def tokens_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    toks = lc.token_events(t.requests, rq.CHECKOUT_VISIT).select("token").unionByName(
        lc.token_events(t.requests, rq.ORDER_REGISTER).select("token")
    )
    return lc.resolve_tokens(toks, t.ledger_of(toks.select(ticket_of("token").alias("ticket_number"))))


def checkout_status_job(spark: SparkSession, base: str, batch: Batch | None = None) -> DataFrame:
    t = Tables(spark, base, batch)

    def outputs() -> dict[str, DataFrame]:
        visits = cut(lc.token_events(t.requests, rq.CHECKOUT_VISIT))
        ledger = t.ledger_of(visits.select(ticket_of("token").alias("ticket_number")))
        out = cut(lc.checkout_status(visits, ledger))
        changes = lc.expiry_changes(out)
        # A ticket expires once, at its first lapsed visit.
        expired = out.filter(F.col("expires")).groupBy("ticket_number").agg(
            F.min_by(F.struct("event_id", "event_ts", "status_id"), lc.order_key()).alias("first")
        ).select("ticket_number", "first.*")
        logs = expired.join(lc.named_rows(ledger, expired, "merchant_id"), "ticket_number").select(
            "event_id", "ticket_number", "merchant_id", "status_id", F.col("event_ts").alias("created_at")
        )
        return {
            "ledger": lc.changed_rows(ledger, changes, ["status_id", "updated_at"]),
            "status_log": log_table_rows(logs),
            "outcomes": out.select("event_id", "ticket_number", "code", "status_id"),
        }

    return commit_outputs(t, "checkout_status", outputs, "outcomes")


def _confirmations(t: Tables) -> DataFrame:
    events = lc.confirmation_events(t.requests)
    return lc.outcome_codes(events, t.ledger_of(events))


def _callbacks(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Coded callbacks with their resolved customers, and the resolution rows."""
    events = lc.callback_events(t.requests)
    cb = cut(lc.outcome_codes(events, t.ledger_of(events)))
    applied = cb.filter(F.col("code") == CODE_OK)
    resolved = lc.resolve_customers(applied, t.buyers)
    cb = cb.join(resolved.select("event_id", "customer_id"), "event_id", "left")
    return cb, resolved


def approval_notices(applied: DataFrame, t: Tables, currency: str = "USD") -> DataFrame:
    return lc.approved_payment_events(applied.filter(F.col("approve")), t.merchants, t.merchant_users, currency)


def _outcomes(t: Tables, conf: bool, cbk: bool, columns: list[str], result_cols: list[str]) -> dict[str, DataFrame]:
    """Everything that a batch of confirmations, callbacks or both changes and sends."""
    parts, coded, extra = [], [], {}
    c_applied = b_applied = None
    if conf:
        c = cut(_confirmations(t))
        coded.append(c.select("event_id", "kind", "ticket_number", "code"))
        c_applied = c.filter(F.col("code") == CODE_OK)
        parts.append(c_applied.select("event_id", "ticket_number", "merchant_id", "status_id", "event_ts", "approve", "amount_due"))
    if cbk:
        b, resolved = _callbacks(t)
        b = cut(b)
        coded.append(b.select("event_id", "kind", "ticket_number", "code"))
        b_applied = b.filter(F.col("code") == CODE_OK)
        parts.append(b_applied.select("event_id", "ticket_number", "merchant_id", "status_id", "event_ts", "approve", "amount_due"))
        extra["buyers"] = lc.new_buyer_rows(resolved, b_applied)
    applied = parts[0]
    for p in parts[1:]:
        applied = applied.unionByName(p)
    writes = lc.outcome_writes(c_applied, b_applied)
    changes = cut(lc.last_writes(writes, columns))
    ledger = t.ledger_of(changes)
    final = lc.final_values(ledger, changes, columns)
    codes_df = coded[0]
    for p in coded[1:]:
        codes_df = codes_df.unionByName(p)
    return {
        "ledger": lc.changed_rows(ledger, changes, columns),
        "status_log": log_table_rows(lc.outcome_log_rows(applied)),
        "approved_payment": approval_notices(applied, t),
        "outcomes": codes_df,
        "touched": final.select("ticket_number", *result_cols, "events_applied"),
        **extra,
    }


def _outcome_job(t: Tables, job: str, *how) -> DataFrame:
    return commit_outputs(t, job, lambda: _outcomes(t, *how), "touched")


def psp_confirmations_job(spark: SparkSession, base: str, batch: Batch | None = None) -> DataFrame:
    return _outcome_job(
        Tables(spark, base, batch), "psp_confirmations", True, False, CONFIRM_COLUMNS,
        ["status_id", "psp_id", "psp_approval_code", "masked_number", "paid_date", "buyer", "updated_at"],
    )


def card_callbacks_job(spark: SparkSession, base: str, batch: Batch | None = None) -> DataFrame:
    return _outcome_job(
        Tables(spark, base, batch), "card_callbacks", False, True, lc.OUTCOME_COLUMNS,
        ["status_id", "paid_date", "payment_method_id", "psp_id", "psp_approval_code", "masked_number",
         "psp_reference", "customer_id", "updated_at"],
    )


def outcome_batch_job(spark: SparkSession, base: str, batch: Batch | None = None) -> DataFrame:
    return _outcome_job(
        Tables(spark, base, batch), "payment_outcomes", True, True, lc.OUTCOME_COLUMNS,
        ["status_id", "paid_date", "psp_id", "payment_method_id", "psp_approval_code", "masked_number",
         "psp_reference", "updated_at"],
    )


def resolve_customers_report(spark: SparkSession, base: str, batch: Batch | None = None) -> DataFrame:
    """The customer of each applied callback; new ones are stored as buyers."""
    t = Tables(spark, base, batch)

    def outputs() -> dict[str, DataFrame]:
        coded, resolved = _callbacks(t)
        resolved = cut(resolved)
        return {"resolved": resolved, "buyers": lc.new_buyer_rows(resolved, coded.filter(F.col("code") == CODE_OK))}

    return commit_outputs(t, "resolved_customers", outputs, "resolved")


def double_charges_report(spark: SparkSession, base: str) -> DataFrame:
    """Tickets that buyers paid more than once, as each approval overwrites the one before."""
    t = Tables(spark, base)
    columns = ["ticket_number", "psp_approval_code", "event_ts", "event_id"]
    applied = [_confirmations(t), lc.outcome_codes(lc.callback_events(t.requests), t.ledger)]
    made = [e.filter((F.col("code") == CODE_OK) & F.col("approve")).select(*columns) for e in applied]
    approvals = cut(made[0].unionByName(made[1]))
    return accounts.double_charges(approvals, t.ledger_of(approvals))


def merge_buyers_job(spark: SparkSession, base: str, batch: Batch | None = None) -> DataFrame:
    """Find buyers that are one person and put their payments under the one with the lowest id."""
    t = Tables(spark, base, batch)

    def outputs() -> dict[str, DataFrame]:
        people = cut(persons.merge_buyers(t.buyers, t.ledger))
        return {"people": people, "ledger": persons.merged_ledger_rows(t.ledger, people)}

    return commit_outputs(t, "merged_buyers", outputs, "people")


def approved_events_report(spark: SparkSession, base: str, currency: str = "USD", batch: Batch | None = None) -> DataFrame:
    """Notifications of applied approvals, written to an outbox."""
    t = Tables(spark, base, batch)

    def outputs() -> dict[str, DataFrame]:
        cols = ["event_id", "merchant_id", "approve", "amount_due"]
        c = _confirmations(t).filter(F.col("code") == CODE_OK).select(*cols)
        b = lc.outcome_codes(lc.callback_events(t.requests), t.ledger).filter(F.col("code") == CODE_OK).select(*cols)
        return {"approved_payment": approval_notices(c.unionByName(b), t, currency)}

    return commit_outputs(t, "approved_payments", outputs, "approved_payment", currency)


def status_log_append_job(spark: SparkSession, base: str) -> DataFrame:
    """History rows of link creations and applied outcomes, appended once per event.

    Links that the feed asks for and nobody has created yet are created first.
    """
    t = Tables(spark, base)
    c = _confirmations(t).filter(F.col("code") == CODE_OK)
    b = lc.outcome_codes(lc.callback_events(t.requests), t.ledger).filter(F.col("code") == CODE_OK)
    rows = cut(created_log_rows(spark, base).unionByName(lc.outcome_log_rows(c)).unionByName(lc.outcome_log_rows(b)))
    append_once(spark, f"{data_root(spark, base)}/status_log_events", log_table_rows(rows), ["event_id"])
    return rows.select("event_id", "ticket_number", "merchant_id", "status_id", "created_at")


def settle_job(spark: SparkSession, base: str, batch: Batch | None = None) -> DataFrame:
    t = Tables(spark, base, batch)

    def outputs() -> dict[str, DataFrame]:
        asked = cut(lc.settle_commands(t.requests))
        ledger = t.ledger_of(asked)
        out = cut(lc.settle_transactions(asked, ledger))
        ok = out.filter(F.col("code") == CODE_OK)
        last = ok.groupBy("ticket_number").agg(F.max_by(F.struct("status_id", "event_ts"), lc.order_key()).alias("l"))
        changes = last.select(
            "ticket_number", F.col("l.status_id").alias("status_id"), F.lit(True).alias("status_id__w"),
            F.col("l.event_ts").alias("updated_at"), F.lit(True).alias("updated_at__w"),
        )
        logs = ok.join(lc.named_rows(ledger, ok, "merchant_id"), "ticket_number").select(
            "event_id", "ticket_number", "merchant_id", "status_id", F.col("event_ts").alias("created_at"), "notes", "agent_id"
        )
        return {
            "ledger": lc.changed_rows(ledger, changes, ["status_id", "updated_at"]),
            "status_log": log_table_rows(logs, F.col("notes"), F.col("agent_id")),
            "outcomes": out.select("event_id", "ticket_number", "code", "status_id"),
        }

    return commit_outputs(t, "settlements", outputs, "outcomes")


def void_job(spark: SparkSession, base: str, batch: Batch | None = None) -> DataFrame:
    t = Tables(spark, base, batch)

    def outputs() -> dict[str, DataFrame]:
        asked = cut(lc.void_commands(t.requests))
        ledger = t.ledger_of(asked)
        out, _ = lc.void_transactions(asked, cut(lc.void_replies(t.requests)), ledger)
        out = cut(out)
        psp = lc.void_requests(out)
        movers = out.filter(F.col("moves"))
        changes = movers.select(
            "ticket_number", "status_id", F.lit(True).alias("status_id__w"),
            F.col("event_ts").alias("updated_at"), F.lit(True).alias("updated_at__w"),
        )
        logs = movers.join(lc.named_rows(ledger, movers, "merchant_id"), "ticket_number").select(
            "event_id", "ticket_number", "merchant_id", "status_id", F.col("event_ts").alias("created_at"), "notes", "agent_id"
        )
        return {
            "ledger": lc.changed_rows(ledger, changes, ["status_id", "updated_at"]),
            "status_log": log_table_rows(logs, F.col("notes"), F.col("agent_id")),
            "psp_void_requests": psp,
            "outcomes": out.select("event_id", "ticket_number", "code", "reply_code", "status_id"),
        }

    return commit_outputs(t, "voids", outputs, "outcomes")


def payouts_job(spark: SparkSession, base: str, batch: Batch | None = None) -> DataFrame:
    t = Tables(spark, base, batch)

    def outputs() -> dict[str, DataFrame]:
        out, moved = lc.request_payouts(cut(lc.payout_orders(t.requests)), t.ledger)
        moved = cut(moved)
        changes = moved.select(
            "ticket_number", F.lit(15).alias("status_id"), F.lit(True).alias("status_id__w"),
            "payout_token", F.lit(True).alias("payout_token__w"),
            F.col("order_ts").alias("updated_at"), F.lit(True).alias("updated_at__w"),
        )
        logs = moved.select(
            F.col("order_id").alias("event_id"), "ticket_number", "merchant_id", F.lit(15).alias("status_id"),
            F.col("order_ts").alias("created_at"),
        )
        return {
            "ledger": lc.changed_rows(t.ledger, changes, ["status_id", "payout_token", "updated_at"]),
            "status_log": log_table_rows(logs),
            "outcomes": out,
        }

    return commit_outputs(t, "payouts", outputs, "outcomes")


def profile_outputs(t: Tables, requests: DataFrame) -> dict[str, DataFrame]:
    """New profile rows and outcomes of the plan changes among ``requests``, and the changes that were made."""
    cur = current_profiles(t.profiles)
    out = cut(lc.change_profiles(cut(lc.profile_commands(requests)), cur))
    ok = out.filter(F.col("code") == CODE_OK)
    pid = F.xxhash64(F.lit("profile-change"), "event_id").bitwiseAND(F.lit(0x3FFFFFFFFFFFFFFF))
    rows = cut(ok.join(cur.select("merchant_id", "profile_status"), "merchant_id", "left").select(
        pid.alias("profile_id"), "merchant_id", "charging_mode_id",
        F.col("profile_status").alias("status_id"), F.col("event_ts").alias("created_at"), "agent_id", "event_id",
    ))
    return {
        "profiles": rows, "profile_log": rows,
        "outcomes": out.select("event_id", "merchant_id", "code", "charging_mode_id"),
        "changes": ok.select("event_id", "event_ts", "merchant_id", "charging_mode_id"),
    }


def change_profiles_job(spark: SparkSession, base: str, batch: Batch | None = None) -> DataFrame:
    t = Tables(spark, base, batch)
    return commit_outputs(t, "profile_changes", lambda: profile_outputs(t, t.requests), "outcomes")


def attach_orders_job(spark: SparkSession, base: str, batch: Batch | None = None) -> DataFrame:
    t = Tables(spark, base, batch)

    def outputs() -> dict[str, DataFrame]:
        asked = cut(lc.token_events(t.requests, rq.ORDER_REGISTER))
        ledger = t.ledger_of(asked.select(ticket_of("token").alias("ticket_number")))
        touched, outcomes = lc.attach_psp_orders(asked, ledger)
        touched = cut(touched)
        changes = touched.select(
            "ticket_number", "psp_order_metadata", F.lit(True).alias("psp_order_metadata__w"),
            "updated_at", F.lit(True).alias("updated_at__w"),
        )
        return {
            "ledger": lc.changed_rows(ledger, changes, ["psp_order_metadata", "updated_at"]),
            "outcomes": outcomes,
            "touched": touched,
        }

    return commit_outputs(t, "psp_orders", outputs, "touched")


def ledger_update_job(
    spark: SparkSession, base: str, patches: DataFrame, columns: list[str], order: list[str], batch: Batch | None = None,
) -> DataFrame:
    """Apply column patches to the ledger as a new snapshot version; report per patched ticket."""
    t = Tables(spark, base, batch)

    def outputs() -> dict[str, DataFrame]:
        return dict(zip(("ledger", "report"), lc.ledger_update(t.ledger, patches, columns, order)))

    return commit_outputs(t, "ledger_update", outputs, "report", columns, patches.semanticHash())
