"""Refresh jobs that recompute and store whole report families, and history checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paycurrent.operators import backoffice, balances, views
from paycurrent.plans.reports import dashboard_rows
from paycurrent.schemas import SUM_MONEY
from paycurrent.settings import DEFAULT_AS_OF
from paycurrent.sources.store import publish
from paycurrent.sources.tables import Tables


def merchant_reports_refresh(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Store all merchant balance reports and return one summary row per merchant."""
    t = Tables(spark, base)
    tx = t.ledger
    reports = {
        "balance_daily": balances.balance_daily(tx, as_of),
        "balance_monthly": balances.balance_monthly(tx, as_of),
        "balance_yearly": balances.balance_yearly(tx, as_of),
        "approved_balance": balances.approved_balance(tx, t.merchants),
        "payable_count": balances.payable_count(tx, t.merchants),
        "payable_balance": balances.payable_balance(tx, t.merchants),
        "merchant_overview": balances.merchant_overview(tx, t.buyers, t.merchants, as_of),
        "regular_customers": balances.regular_customers(tx, t.buyers, as_of),
    }
    v = publish(spark, "merchant_reports", reports)
    daily = v.read("balance_daily").select("merchant_id", F.col("total").alias("daily_total"))
    monthly = v.read("balance_monthly").groupBy("merchant_id").agg(F.max("cash_flow").alias("monthly_total"))
    yearly = v.read("balance_yearly").select("merchant_id", F.col("total").alias("yearly_total"))

    def user0(name: str, col: str, alias: str) -> DataFrame:
        return v.read(name).filter(F.col("user_id") == 0).select("merchant_id", F.col(col).alias(alias))

    regulars = v.read("regular_customers").groupBy("merchant_id").agg(F.count(F.lit(1)).alias("regular_customers"))
    m = t.merchants.select(F.col("id").alias("merchant_id"))
    out = (
        m.join(daily, "merchant_id", "left").join(monthly, "merchant_id", "left")
        .join(yearly, "merchant_id", "left")
        .join(user0("approved_balance", "balance", "approved_balance"), "merchant_id", "left")
        .join(user0("payable_balance", "payable_balance", "payable_balance"), "merchant_id", "left")
        .join(user0("payable_count", "total_transactions", "payable_count"), "merchant_id", "left")
        .join(regulars, "merchant_id", "left")
    )
    return out.select(
        "merchant_id", F.col("daily_total").cast(SUM_MONEY), F.col("monthly_total").cast(SUM_MONEY),
        F.col("yearly_total").cast(SUM_MONEY), F.col("approved_balance").cast(SUM_MONEY),
        F.col("payable_balance").cast(SUM_MONEY), F.col("payable_count").cast("bigint"),
        F.coalesce("regular_customers", F.lit(0)).cast("bigint").alias("regular_customers"),
    )


def backoffice_reports_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Store the back-office reports with default parameters and return a daily summary."""
    t = Tables(spark, base)
    dash = dashboard_rows(t)
    docs = views.merchant_documents(t.tax_documents, t.codes)
    reports = {
        "transaction_tracking": backoffice.transaction_tracking(dash),
        "sales_settlement": backoffice.sales_settlement(dash, docs),
        "payment_statistics": backoffice.payment_statistics(t.ledger),
        "latest_transactions": backoffice.latest_transactions(t.ledger, t.merchants, t.codes),
    }
    publish(spark, "backoffice_reports", reports)
    return backoffice.daily_backoffice_summary(t.ledger)


def status_history_check(tx: DataFrame, status_log: DataFrame) -> DataFrame:
    """Tickets whose ledger status differs from the last logged status, or that lack one side.

    The log is reduced per (ticket, status) first, then per ticket, so a ticket
    with many log rows is combined map-side.
    """
    per_status = status_log.groupBy("ticket_number", "status_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("created_at", "log_id")).alias("last")
    )
    per_ticket = per_status.groupBy("ticket_number").agg(
        F.max_by("status_id", "last").alias("last_log_status"),
        F.sum("n").alias("log_rows"),
        F.sum(F.col("n") - 1).alias("repeated_rows"),
    )
    led = tx.select("ticket_number", "merchant_id", F.col("status_id").alias("ledger_status"), F.lit(True).alias("_in"))
    j = led.join(per_ticket, "ticket_number", "full_outer")
    differs = (
        F.col("_in").isNull() | F.col("last_log_status").isNull()
        | (F.col("ledger_status") != F.col("last_log_status"))
    )
    return j.filter(differs).select(
        "ticket_number", "merchant_id", "ledger_status", "last_log_status",
        F.coalesce("log_rows", F.lit(0)).cast("bigint").alias("log_rows"),
        F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows"),
    )


def status_history_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return status_history_check(t.ledger, t.status_log)
