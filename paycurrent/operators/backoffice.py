"""Back-office reports: tracking, settlement, statistics, searches and filter lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycurrent.functions.money import zero_sum, sum_or_zero
from paycurrent.functions.text import clean_search_term, contains_term
from paycurrent.functions.timeutil import as_date, local_date_range, local_text, midnight, to_local
from paycurrent.operators.paging import paginate
from paycurrent.operators.views import full_name
from paycurrent.schemas import DOC_ENTRY, SUM_MONEY
from paycurrent.settings import (
    ACCREDITED, APPROVED, LATEST_HIDDEN_STATUSES, LOCAL_ZONE, PENDING, SETTLED_STATUSES,
    UNSETTLED_STATUSES,
)
from paycurrent.sources.tables import Codes
import datetime as dt

TRACKING_COLUMNS = [
    "ticket_number", "fingerprint", "com_id", "com_name", "com_address", "com_phone",
    "com_date_joined", "com_email", "com_taxpayer_code", "com_taxpayer", "charging_mode",
    "agreement", "amount_due", "tax", "amount_detail", "approval_code", "cost_buyer", "paid_date",
    "status", "description", "tx_created_at", "tx_updated_at", "country", "currency", "usr_id",
    "usr_email", "usr_fname", "usr_lname", "com_bank_account",
]


def _off(v) -> bool:
    """0, '' and null switch a filter off."""
    return v is None or v == 0 or v == ""


def _both(start, end) -> bool:
    return not _off(start) and not _off(end)


def transaction_tracking(
    dash: DataFrame, status_id=None, agreement_id=None, start_date=None, end_date=None,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Tracking report over the wide dashboard rows, newest local creation first."""
    d = dash
    if not _off(status_id):
        d = d.filter(F.col("status_id") == int(status_id))
    if not _off(agreement_id):
        d = d.filter(F.col("agreement_id") == int(agreement_id))
    if _both(start_date, end_date):
        d = d.filter(local_date_range("tx_created_at", start_date, end_date, zone))
    d = (
        d.withColumn("com_date_joined", to_local("com_date_joined", zone))
        .withColumn("tx_created_at", to_local("tx_created_at", zone))
        .withColumn("tx_updated_at", to_local("tx_updated_at", zone))
    )
    return d.select(*TRACKING_COLUMNS).orderBy(F.col("tx_created_at").desc(), F.col("ticket_number").asc())


def merchants_joined(merchants: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Merchants whose stored join date lies in the inclusive range, or all of them."""
    if _both(start_date, end_date):
        lo = midnight(as_date(start_date))
        hi = midnight(as_date(end_date) + dt.timedelta(days=1))
        merchants = merchants.filter((F.col("date_joined") >= F.lit(lo)) & (F.col("date_joined") < F.lit(hi)))
    return merchants.select(
        "id", "name", "email", "active", "address", "phone", "date_joined", "taxpayer_code",
        "taxpayer", "bank_account", "country_id",
    )


def merchant_search(
    profiles_view: DataFrame, active=None, email=None, name=None, cm_id=None, page=None, limit=None
) -> DataFrame:
    """Merchant search on the merchant-profile rows, paged by ``com_id``."""
    d = profiles_view
    if active is not None and active != "":
        d = d.filter(F.col("com_active") == F.lit(str(active).strip().lower() in ("true", "1")))
    for col, term in (("com_email", email), ("com_name", name)):
        if term is not None and term != "":
            t = clean_search_term(term)
            d = d.filter(contains_term(F.col(col), t))
    if not _off(cm_id):
        d = d.filter(F.col("cm_id") == int(cm_id))
    d = d.select(
        "com_id", "com_name", "com_email", "com_active", "com_phone", "docs", "country", "cm_id",
        "cm_name", "cm_agreement", "max_monthly_transactions", "max_amount_per_link",
        "max_daily_amount", "max_monthly_amount",
    )
    return paginate(d, [], [F.col("com_id").asc()], page, limit).drop("position")


def tracking_filter_options(codes: Codes) -> DataFrame:
    """Active agreements and active transaction statuses, each ordered by id."""
    lk = codes.lookups.filter(F.col("active"))
    ag = lk.filter(F.col("kind") == "agreement").select(F.lit("agreement").alias("kind"), "id", "name")
    st = lk.filter((F.col("kind") == "status") & (F.col("table_name") == "transaction_x")).select(
        F.lit("status").alias("kind"), "id", "name"
    )
    return ag.unionByName(st).dropDuplicates(["kind", "id"]).orderBy("kind", "id")


def charging_mode_catalog(plans: DataFrame, codes: Codes, country_id: int = 1) -> DataFrame:
    """Active plans of one country on an active agreement, by agreement name."""
    ag = codes.agreement().filter(F.col("agreement_active")).select(
        F.col("agreement_id").alias("ag_id"), F.col("agreement").alias("ag_name")
    )
    p = plans.filter(F.col("active") & (F.col("country_id") == int(country_id)))
    return p.join(ag, p["agreement_id"] == ag["ag_id"]).select(
        F.col("id").alias("cm_id"), F.col("name").alias("cm_name"), F.col("rate").alias("cm_rate"),
        F.col("fixed_charge").alias("cm_fixed_charge"), "ag_id", "ag_name",
    ).orderBy("ag_name", "cm_id")


def sales_settlement(
    dash: DataFrame, docs: DataFrame, status_id=None, start_date=None, end_date=None,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Settlement report with a merchant object, its documents and a settled flag."""
    d = dash
    if _off(status_id):
        d = d.filter(~F.col("status_id").isin(*UNSETTLED_STATUSES))
    else:
        d = d.filter(F.col("status_id") == int(status_id))
    if _both(start_date, end_date):
        d = d.filter(local_date_range("tx_created_at", start_date, end_date, zone))
    member = full_name(F.col("usr_fname"), F.col("usr_lname"))
    commerce = F.struct(
        F.col("com_name").alias("name"),
        F.col("com_email").alias("email"),
        F.coalesce("com_address", F.lit("")).alias("address"),
        F.coalesce(member, F.lit("")).alias("member"),
        F.coalesce("com_phone", F.lit("")).alias("phone"),
        F.coalesce("usr_doc", F.lit("")).alias("member_doc"),
        local_text("com_date_joined", zone).alias("date_joined"),
        F.coalesce("com_taxpayer", F.lit("")).alias("taxpayer"),
        F.col("charging_mode"),
        F.col("agreement"),
    )
    out = d.join(docs, "merchant_id", "left").select(
        "ticket_number",
        commerce.alias("commerce"),
        F.col("com_docs").cast(f"array<{DOC_ENTRY.simpleString()}>").alias("com_docs"),
        "com_bank_account", "amount_due", "tax", "amount_detail", "approval_code", "cost_buyer",
        "paid_date", "status",
        F.coalesce("description", F.lit("")).alias("trans_description"),
        "country", "currency",
        to_local("tx_created_at", zone).alias("trans_created_at"),
        F.when(F.col("status_id").isin(*SETTLED_STATUSES), F.lit(1)).otherwise(F.lit(0)).alias("settle"),
    )
    return out.orderBy(F.col("trans_created_at").desc(), F.col("ticket_number").asc())


def _bucket_measures():
    s = F.col("status_id")
    amt = F.col("amount_due")
    declined = ~s.isin(9, 14, 16, 17, 18)
    return [
        F.count(F.lit(1)).alias("total_trans"),
        F.sum(amt).alias("total_amount"),
        F.count_if(s == PENDING).alias("total_created"),
        F.sum(F.when(s == PENDING, amt)).alias("created_amount"),
        F.count_if(declined).alias("total_declined"),
        F.sum(F.when(declined, amt)).alias("declined_amount"),
        F.count_if(s == APPROVED).alias("total_approved"),
        F.sum(F.when(s == APPROVED, amt)).alias("approved_amount"),
        F.count_if(s == ACCREDITED).alias("total_accredited"),
        F.sum(F.when(s == ACCREDITED, amt)).alias("accredited_amount"),
    ]


STAT_COLUMNS = [
    "total_trans", "total_amount", "total_created", "created_amount", "total_declined",
    "declined_amount", "total_approved", "approved_amount", "total_accredited", "accredited_amount",
]


COUNT_COLUMNS = {"total_trans", "total_created", "total_declined", "total_approved", "total_accredited"}


def _fill_stats(df: DataFrame) -> DataFrame:
    cols = []
    for c in STAT_COLUMNS:
        if c in COUNT_COLUMNS:
            cols.append(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c))
        else:
            cols.append(F.coalesce(F.col(c).cast(SUM_MONEY), zero_sum()).alias(c))
    return df.select("merchant_id", *cols)


def payment_statistics(tx: DataFrame, start_date=None, end_date=None, zone: str = LOCAL_ZONE) -> DataFrame:
    """Counts and gross amounts by outcome bucket: one overall row and one per merchant.

    The overall row is re-aggregated from the per-merchant rows, and a global
    aggregate always yields a row, so empty input still gives zeros.
    """
    t = tx
    if _both(start_date, end_date):
        t = t.filter(local_date_range("created_at", start_date, end_date, zone))
    per = t.groupBy("merchant_id").agg(*_bucket_measures())
    overall = per.agg(*[F.sum(c).alias(c) for c in STAT_COLUMNS]).select(
        F.lit(None).cast("bigint").alias("merchant_id"), *STAT_COLUMNS
    )
    return _fill_stats(overall).unionByName(_fill_stats(per))


def latest_transactions(
    tx: DataFrame, merchants: DataFrame, codes: Codes, merchant_id=None, limit: int = 10,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Newest transactions by local creation time, hiding pending and payout statuses.

    The top-k runs on the ledger alone; only the kept rows are joined to names.
    """
    t = tx.filter(~F.col("status_id").isin(*LATEST_HIDDEN_STATUSES))
    if not _off(merchant_id):
        t = t.filter(F.col("merchant_id") == int(merchant_id))
    t = t.select(
        "ticket_number", "merchant_id", "amount_due", "status_id", "masked_number", "country_id",
        "currency_id", to_local("created_at", zone).alias("created_at"),
    )
    top = t.orderBy(F.col("created_at").desc(), F.col("ticket_number").asc()).limit(int(limit))
    m = merchants.select(F.col("id").alias("merchant_id"), F.col("name").alias("com_name")).dropDuplicates(["merchant_id"])
    out = (
        top.join(m, "merchant_id", "left")
        .join(codes.tx_status().withColumnRenamed("status_name", "status"), "status_id", "left")
        .join(codes.country().drop("country_currency_id"), "country_id", "left")
        .join(codes.currency(), "currency_id", "left")
    )
    return out.select(
        "ticket_number", "com_name", "amount_due", "status",
        F.coalesce(F.substring("masked_number", -4, 4), F.lit("")).alias("last_numbers"),
        "created_at", "country", "currency",
    ).orderBy(F.col("created_at").desc(), F.col("ticket_number").asc())


def daily_backoffice_summary(tx: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Per local creation day: counts and gross amounts overall, approved, accredited and settled."""
    s = F.col("status_id")
    amt = F.col("amount_due")
    return tx.groupBy(F.to_date(to_local("created_at", zone)).alias("day")).agg(
        F.count(F.lit(1)).alias("total_trans"),
        sum_or_zero(amt).alias("total_amount"),
        F.count_if(s == APPROVED).cast("bigint").alias("total_approved"),
        sum_or_zero(F.when(s == APPROVED, amt)).alias("approved_amount"),
        F.count_if(s == ACCREDITED).cast("bigint").alias("total_accredited"),
        sum_or_zero(F.when(s == ACCREDITED, amt)).alias("accredited_amount"),
        F.count_if(~s.isin(*UNSETTLED_STATUSES)).cast("bigint").alias("settlement_rows"),
        F.count_if(s.isin(*SETTLED_STATUSES)).cast("bigint").alias("settled"),
    )
