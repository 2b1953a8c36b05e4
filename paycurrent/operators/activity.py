"""Ranked per-merchant lists and single-ticket records (detail and voucher).

Every list pages the ledger per merchant first (ledger plus the broadcast
currency list), and only the page rows are then joined to buyers, status names
and the status history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paycurrent.functions.money import zero, amount_doc, net, retained
from paycurrent.functions.text import receipt_date
from paycurrent.functions.timeutil import local_text, month_window
from paycurrent.operators.paging import paginate
from paycurrent.operators.views import last_payout_logs, with_buyer, with_currency, with_status_name
from paycurrent.schemas import OUTCOME_METADATA, PSP_POS
from paycurrent.settings import ACCREDITED, APPROVED, DEFAULT_AS_OF, FINISHED_STATUSES, LOCAL_ZONE, PAYABLE

LIST_TAIL = ["position", "total_results", "total_pages", "current_page"]


def _page(rows: DataFrame, order: list[Column], page, limit) -> DataFrame:
    return paginate(rows, ["merchant_id"], order, page, limit)


def _finish(paged: DataFrame, buyers: DataFrame, codes) -> DataFrame:
    return with_status_name(with_buyer(paged, buyers), codes, "status")


def _by_paid_text(tx: DataFrame, statuses, as_of, page, limit, buyers, codes, zone) -> DataFrame:
    rows = with_currency(
        tx.filter(F.col("status_id").isin(*statuses) & month_window("paid_date", as_of, 3)).select(
            "merchant_id", F.col("ticket_number").alias("trans_id"),
            local_text("paid_date", zone).alias("paid_date"),
            F.col("amount_due").alias("amount_paid"), "currency_id", "customer_id", "status_id",
        ),
        codes,
    )
    paged = _page(rows, [F.col("paid_date").desc(), F.col("trans_id").asc()], page, limit)
    return _finish(paged, buyers, codes).select(
        "merchant_id", "trans_id", "paid_date", "amount_paid", "currency", "customer_id",
        "customer_names", "customer_last_names", "status", *LIST_TAIL,
    )


def activity_summary(tx, buyers, codes, as_of=DEFAULT_AS_OF, page=None, limit=None, zone=LOCAL_ZONE):
    """Per merchant, a page of finished payments (13-22) in the window, newest local paid time first."""
    return _by_paid_text(tx, FINISHED_STATUSES, as_of, page, limit, buyers, codes, zone)


def latest_approved(tx, buyers, codes, as_of=DEFAULT_AS_OF, page=None, limit=None, zone=LOCAL_ZONE):
    """Per merchant, a page of approved payments in the window, newest local paid time first."""
    return _by_paid_text(tx, (APPROVED,), as_of, page, limit, buyers, codes, zone)


def _by_amount(tx: DataFrame) -> DataFrame:
    return tx.select(
        "merchant_id", F.col("ticket_number").alias("trans_id"),
        F.col("amount_due").alias("amount_paid"), "currency_id",
        F.coalesce(net("amount_detail"), zero()).alias("amount_payable"), "customer_id", "status_id",
    )


def amount_order() -> list[Column]:
    """Largest amount first (nulls first, as the service's database sorts), then ticket."""
    return [F.col("amount_paid").desc_nulls_first(), F.col("trans_id").asc()]


def latest_payout(tx, status_log, buyers, codes, as_of=DEFAULT_AS_OF, page=None, limit=None, zone=LOCAL_ZONE):
    """Per merchant, a page of paid-out payments in the window, largest amount first, with payout time."""
    rows = with_currency(
        _by_amount(tx.filter((F.col("status_id") == ACCREDITED) & month_window("paid_date", as_of, 3))),
        codes,
    )
    paged = _page(rows, amount_order(), page, limit)
    logs = last_payout_logs(status_log).withColumnRenamed("ticket_number", "trans_id")
    out = _finish(paged, buyers, codes).join(logs, "trans_id", "left")
    return out.select(
        "merchant_id", "trans_id", "amount_paid", "currency", "amount_payable", "customer_id",
        "customer_names", "customer_last_names",
        local_text("payout_utc", zone).alias("payout_date"), "status", *LIST_TAIL,
    )


def payable_activity(tx, buyers, codes, page=None, limit=None):
    """Per merchant, a page of payable payments (status 15), all time, largest amount first."""
    rows = with_currency(_by_amount(tx.filter(F.col("status_id") == PAYABLE)), codes)
    paged = _page(rows, amount_order(), page, limit)
    return _finish(paged, buyers, codes).select(
        "merchant_id", "trans_id", "amount_paid", "currency", "amount_payable", "customer_id",
        "customer_names", "customer_last_names", "status", *LIST_TAIL,
    )


def _keyed_rows(keys: DataFrame, tx: DataFrame, codes) -> DataFrame:
    k = keys.select("merchant_id", "trans_id").distinct()
    t = tx.withColumnRenamed("ticket_number", "trans_id")
    return with_currency(t.join(k, ["merchant_id", "trans_id"]), codes)


def transaction_detail(keys: DataFrame, tx: DataFrame, buyers: DataFrame, codes, zone=LOCAL_ZONE) -> DataFrame:
    """Detail record per requested (merchant, ticket): buyer, status, amounts, taxes, fee, approval code."""
    rows = _keyed_rows(keys, tx, codes)
    doc = amount_doc("amount_detail")

    def z(k: str) -> Column:
        return F.coalesce(doc.getField(k), zero())

    out = _finish(rows, buyers, codes)
    return out.select(
        "merchant_id", "trans_id", "customer_names", "customer_last_names", "status",
        local_text("paid_date", zone).alias("paid_date"), "amount_due",
        retained(doc, F.col("country_id")).alias("amount_retained"),
        z("monto_depositar").alias("amount_payable"), "currency",
        F.struct(
            z("valor_iva").alias("amount_iva"), z("impoconsumo").alias("impoconsumo"),
            z("retefuente").alias("retefuente"), z("reteiva").alias("reteiva"),
            z("reteica").alias("reteica"),
        ).alias("tax"),
        z("total_comision").alias("fee"),
        F.trim("psp_approval_code").alias("sku"),
    )


def voucher_records(keys: DataFrame, tx: DataFrame, buyers: DataFrame, codes, zone=LOCAL_ZONE) -> DataFrame:
    """Receipt dataset per requested (merchant, ticket), with a Spanish date text."""
    rows = _keyed_rows(keys, tx, codes)
    doc = amount_doc("amount_detail")
    pos = F.from_json("psp_pos", PSP_POS)
    meta = F.from_json("outcome_metadata", OUTCOME_METADATA)

    def z(k: str) -> Column:
        return F.coalesce(doc.getField(k), zero())

    out = _finish(rows, buyers, codes)
    return out.select(
        "merchant_id", "trans_id", "customer_names", "customer_last_names",
        receipt_date("paid_date", zone).alias("paid_date"),
        F.col("amount_due").alias("amount_paid"), "currency",
        z("valor_iva").alias("iva"), z("valor_base_iva").alias("taxable_income"),
        F.col("untaxed_amount").alias("net_amount"), z("monto_depositar").alias("total_balance"),
        F.coalesce(pos.getField("code"), F.lit("")).alias("unique_code"),
        F.coalesce(pos.getField("terminal"), F.lit("")).alias("terminal"),
        F.coalesce("psp_reference", F.lit("")).alias("transaction_number"),
        F.coalesce("psp_reference", F.lit("")).alias("reference"),
        "description", "status",
        F.coalesce(F.array_join(meta.getField("errors"), " | "), F.lit("")).alias("details"),
        F.trim("psp_approval_code").alias("sku"),
    )
