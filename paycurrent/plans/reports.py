"""Report jobs: each reads the tables of a data folder and returns one report DataFrame.

Every function takes ``(spark, base)``, where ``base`` is the folder holding
``<table>.parquet``; parameters keep the service's defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paycurrent.operators import accounts, activity, attempts, backoffice, balances, filters, tracing, views
from paycurrent.settings import DEFAULT_AS_OF, LOCAL_ZONE
from paycurrent.sources.store import append_once, data_root
from paycurrent.sources import requests as rq
from paycurrent.sources.tables import Tables


def trailing_months_report(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, n: int = 3) -> DataFrame:
    return filters.trailing_months(Tables(spark, base).ledger, as_of, n)


def trailing_dates_report(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return filters.trailing_dates(Tables(spark, base).ledger, as_of)


def localized_ledger(spark: SparkSession, base: str, zone: str = LOCAL_ZONE) -> DataFrame:
    return filters.localize_ledger(Tables(spark, base).ledger, zone)


def amount_breakdown_report(spark: SparkSession, base: str) -> DataFrame:
    return filters.amount_breakdown(Tables(spark, base).ledger)


def payout_scopes(requests: DataFrame) -> DataFrame:
    """Scopes named by valid payout-order requests, one per event."""
    ev = rq.events_on(requests, rq.PAYOUT_ORDER).filter(F.col("valid"))
    return ev.select(
        "event_id", "event_ts",
        rq.num(F.col("b"), "merchant_id").alias("merchant_id"),
        rq.num(F.col("b"), "role_id", "int").alias("role_id"),
        rq.num(F.col("b"), "user_id").alias("user_id"),
    )


def scoped_ledger_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return filters.scope_by_role(payout_scopes(t.requests), t.ledger)


def enriched_transactions(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return views.enrich_transactions(t.ledger, t.buyers, t.codes)


def dashboard_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return views.dashboard_transactions(t.ledger, t.merchants, t.merchant_users, t.plans, t.codes)


def dashboard_rows(t: Tables, tx: DataFrame | None = None) -> DataFrame:
    return views.dashboard_wide(tx if tx is not None else t.ledger, t.merchants, t.merchant_users, t.plans, t.codes)


def tracking_report(
    spark: SparkSession, base: str, status_id=None, agreement_id=None, start_date=None, end_date=None
) -> DataFrame:
    t = Tables(spark, base)
    return backoffice.transaction_tracking(dashboard_rows(t), status_id, agreement_id, start_date, end_date)


def merchant_tracking_report(
    spark: SparkSession, base: str, merchant_id: int = 1, status_id=None, agreement_id=None,
    start_date=None, end_date=None,
) -> DataFrame:
    t = Tables(spark, base)
    tx = t.ledger.filter(F.col("merchant_id") == int(merchant_id))
    return backoffice.transaction_tracking(dashboard_rows(t, tx), status_id, agreement_id, start_date, end_date)


def merchants_joined_report(spark: SparkSession, base: str, start_date=None, end_date=None) -> DataFrame:
    return backoffice.merchants_joined(Tables(spark, base).merchants, start_date, end_date)


def documents_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return views.merchant_documents(t.tax_documents, t.codes)


def _profiles_view(t: Tables) -> DataFrame:
    docs = views.merchant_documents(t.tax_documents, t.codes)
    return views.merchant_profiles(t.merchants, t.profiles, t.plans, t.codes, docs)


def profiles_report(spark: SparkSession, base: str) -> DataFrame:
    return _profiles_view(Tables(spark, base))


def merchant_search_report(
    spark: SparkSession, base: str, active=None, email=None, name=None, cm_id=None, page=None, limit=None
) -> DataFrame:
    return backoffice.merchant_search(_profiles_view(Tables(spark, base)), active, email, name, cm_id, page, limit)


def filter_options_report(spark: SparkSession, base: str) -> DataFrame:
    return backoffice.tracking_filter_options(Tables(spark, base).codes)


def plan_catalog_report(spark: SparkSession, base: str, country_id: int = 1) -> DataFrame:
    t = Tables(spark, base)
    return backoffice.charging_mode_catalog(t.plans, t.codes, country_id)


def settlement_report(spark: SparkSession, base: str, status_id=None, start_date=None, end_date=None) -> DataFrame:
    t = Tables(spark, base)
    docs = views.merchant_documents(t.tax_documents, t.codes)
    return backoffice.sales_settlement(dashboard_rows(t), docs, status_id, start_date, end_date)


def regular_customers_report(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return balances.regular_customers(t.ledger, t.buyers, as_of)


def daily_balance_report(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return balances.balance_daily(Tables(spark, base).ledger, as_of)


def monthly_balance_report(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return balances.balance_monthly(Tables(spark, base).ledger, as_of)


def yearly_balance_report(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return balances.balance_yearly(Tables(spark, base).ledger, as_of)


def approved_balance_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return balances.approved_balance(t.ledger, t.merchants)


def payable_count_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return balances.payable_count(t.ledger, t.merchants)


def payable_balance_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return balances.payable_balance(t.ledger, t.merchants)


def overview_report(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return balances.merchant_overview(t.ledger, t.buyers, t.merchants, as_of)


def statistics_report(spark: SparkSession, base: str, start_date=None, end_date=None) -> DataFrame:
    return backoffice.payment_statistics(Tables(spark, base).ledger, start_date, end_date)


def latest_transactions_report(spark: SparkSession, base: str, merchant_id=None, limit: int = 10) -> DataFrame:
    t = Tables(spark, base)
    return backoffice.latest_transactions(t.ledger, t.merchants, t.codes, merchant_id, limit)


def payout_dates_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return views.payout_dates(t.ledger, t.status_log)


def activity_summary_report(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, page=None, limit=None) -> DataFrame:
    t = Tables(spark, base)
    return activity.activity_summary(t.ledger, t.buyers, t.codes, as_of, page, limit)


def latest_approved_report(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, page=None, limit=None) -> DataFrame:
    t = Tables(spark, base)
    return activity.latest_approved(t.ledger, t.buyers, t.codes, as_of, page, limit)


def latest_payout_report(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, page=None, limit=None) -> DataFrame:
    t = Tables(spark, base)
    return activity.latest_payout(t.ledger, t.status_log, t.buyers, t.codes, as_of, page, limit)


def payable_activity_report(spark: SparkSession, base: str, page=None, limit=None) -> DataFrame:
    t = Tables(spark, base)
    return activity.payable_activity(t.ledger, t.buyers, t.codes, page, limit)


def ledger_page_report(spark: SparkSession, base: str, page=None, limit=None) -> DataFrame:
    """One page per merchant of its ledger rows, newest first."""
    from paycurrent.operators.paging import paginate

    tx = Tables(spark, base).ledger.select("merchant_id", F.col("ticket_number").alias("trans_id"), "created_at")
    out = paginate(tx, ["merchant_id"], [F.col("created_at").desc(), F.col("trans_id").asc()], page, limit)
    return out.select(
        "merchant_id", "trans_id", "position", "total_results", "total_pages", "current_page", "total_returned"
    )


def lookup_keys(requests: DataFrame, route: str) -> DataFrame:
    """(merchant_id, trans_id) pairs named by detail or voucher lookups."""
    r = rq.parse_requests(requests.filter(F.col("path") == route))
    b = F.col("b")
    return r.select(
        rq.num(b, "merchant_id").alias("merchant_id"), b.getField("trans_id").alias("trans_id")
    ).filter(F.col("merchant_id").isNotNull() & F.col("trans_id").isNotNull()).distinct()


def detail_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return activity.transaction_detail(lookup_keys(t.requests, rq.DETAIL), t.ledger, t.buyers, t.codes)


def voucher_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return activity.voucher_records(lookup_keys(t.requests, rq.VOUCHER), t.ledger, t.buyers, t.codes)


def validated_requests(spark: SparkSession, base: str) -> DataFrame:
    """Validity of every request; the invalid ones are also set aside with their code."""
    tagged = rq.validate_requests(Tables(spark, base).requests)
    bad = tagged.filter(~F.col("valid"))
    append_once(spark, f"{data_root(spark, base)}/quarantine/requests", bad, ["event_id", "received_at"])
    return tagged


def timeline_report(spark: SparkSession, base: str) -> DataFrame:
    """Status changes, requests, PSP calls and access records of every ticket in time order."""
    t = Tables(spark, base)
    return tracing.transaction_timeline(t.status_log, t.requests, t.psp_calls, t.access_log, t.ledger)


def limit_usage_report(spark: SparkSession, base: str) -> DataFrame:
    """Each merchant's monthly payments against its plan's limits."""
    t = Tables(spark, base)
    return tracing.plan_limit_usage(t.ledger, t.profiles, t.plans)


def statements_report(spark: SparkSession, base: str, last_month: str = "2021-05") -> DataFrame:
    """Every merchant's monthly account statement."""
    t = Tables(spark, base)
    return accounts.merchant_statements(t.status_log, t.ledger, last_month)


def card_attempts_report(spark: SparkSession, base: str, hours: int = 24) -> DataFrame:
    """Every card payment attempt with what came before it from the same device and IP address."""
    return attempts.attempt_history(attempts.card_attempts(Tables(spark, base).requests), hours)
