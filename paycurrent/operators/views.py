"""Joined views of the ledger that the merchant and back-office reports share.

All joins are equi-joins. The code lists and plans are fixed-size and go out
as broadcasts; merchants, users and buyers grow with the data, so their join
strategy is left to the optimizer and adaptive execution (which also splits a
hot merchant's partition when a sort-merge join is chosen).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paycurrent.functions.text import last_four
from paycurrent.functions.timeutil import to_local
from paycurrent.schemas import DOC_ENTRY
from paycurrent.settings import LOCAL_ZONE
from paycurrent.sources.tables import Codes


def with_buyer(df: DataFrame, buyers: DataFrame) -> DataFrame:
    """Buyer names by ``customer_id``: 0 and '' when the buyer is null or unknown."""
    b = buyers.select(
        F.col("id").alias("_buyer_id"),
        F.col("first_name").alias("_buyer_first"),
        F.col("last_name").alias("_buyer_last"),
    )
    found = F.col("_buyer_id").isNotNull()
    return (
        df.join(b, df["customer_id"] == b["_buyer_id"], "left")
        .withColumn("customer_id", F.when(found, F.col("customer_id")).otherwise(F.lit(0).cast("bigint")))
        .withColumn("customer_names", F.when(found, F.col("_buyer_first")).otherwise(F.lit("")))
        .withColumn("customer_last_names", F.when(found, F.col("_buyer_last")).otherwise(F.lit("")))
        .drop("_buyer_id", "_buyer_first", "_buyer_last")
    )


def with_currency(df: DataFrame, codes: Codes, how: str = "inner") -> DataFrame:
    """Currency code; the default inner join drops rows of an unknown currency."""
    return df.join(codes.currency(), "currency_id", how)


def with_status_name(df: DataFrame, codes: Codes, name: str = "status_name") -> DataFrame:
    return df.join(codes.tx_status().withColumnRenamed("status_name", name), "status_id", "left")


def enrich_transactions(tx: DataFrame, buyers: DataFrame, codes: Codes) -> DataFrame:
    """Ledger rows as every merchant report sees them: buyer, currency, status name."""
    base = with_currency(
        tx.select(
            "ticket_number", "merchant_id", "user_id", "status_id", "amount_due", "currency_id",
            "customer_id", "paid_date", "created_at",
        ),
        codes,
    )
    out = with_status_name(with_buyer(base, buyers), codes)
    return out.select(
        "ticket_number", "merchant_id", "user_id", "status_id", "status_name", "amount_due",
        "currency", "customer_id", "customer_names", "customer_last_names", "paid_date", "created_at",
    )


DASHBOARD_COLUMNS = [
    "ticket_number", "fingerprint", "com_id", "com_name", "com_address", "com_phone",
    "com_date_joined", "com_email", "com_taxpayer_code", "com_taxpayer", "charging_mode",
    "agreement_id", "agreement", "amount_due", "tax", "amount_detail", "approval_code",
    "cost_buyer", "paid_date", "status_id", "status", "description", "tx_created_at",
    "tx_updated_at", "country", "currency", "usr_id", "usr_email", "usr_fname", "usr_lname",
    "com_bank_account", "last_numbers",
]


def dashboard_wide(
    tx: DataFrame, merchants: DataFrame, users: DataFrame, plans: DataFrame, codes: Codes
) -> DataFrame:
    """One wide back-office row per ticket; every lookup is a left join.

    Carries ``merchant_id`` and the user's ``usr_doc`` besides the report columns.
    """
    m = merchants.select(
        F.col("id").alias("com_id"), F.col("name").alias("com_name"),
        F.col("address").alias("com_address"), F.col("phone").alias("com_phone"),
        F.col("date_joined").alias("com_date_joined"), F.col("email").alias("com_email"),
        F.col("taxpayer_code").alias("com_taxpayer_code"), F.col("taxpayer").alias("com_taxpayer"),
        F.col("bank_account").alias("com_bank_account"),
    )
    u = users.select(
        F.col("user_account_id").alias("usr_id"), F.col("email").alias("usr_email"),
        F.col("first_name").alias("usr_fname"), F.col("last_name").alias("usr_lname"),
        F.col("doc_number").alias("usr_doc"),
    ).dropDuplicates(["usr_id"])
    p = F.broadcast(
        plans.select(
            F.col("id").alias("charging_mode_id"), F.col("name").alias("charging_mode"),
            F.col("agreement_id"),
        )
    )
    ag = codes.agreement().drop("agreement_active")
    t = tx.select(
        "ticket_number", "merchant_id", "user_id", "fingerprint", "amount_due", "tax",
        "amount_detail", F.col("psp_approval_code").alias("approval_code"), "cost_buyer",
        "paid_date", "status_id", "description", F.col("created_at").alias("tx_created_at"),
        F.col("updated_at").alias("tx_updated_at"), "country_id", "currency_id",
        "charging_mode_id", "masked_number",
    )
    out = (
        t.join(m, t["merchant_id"] == m["com_id"], "left")
        .join(u, t["user_id"] == u["usr_id"], "left")
        .join(p, "charging_mode_id", "left")
        .join(ag, "agreement_id", "left")
        .join(codes.country().drop("country_currency_id"), "country_id", "left")
        .join(codes.currency(), "currency_id", "left")
        .join(codes.tx_status().withColumnRenamed("status_name", "status"), "status_id", "left")
        .withColumn("last_numbers", last_four("masked_number"))
    )
    return out.select(*DASHBOARD_COLUMNS, "merchant_id", "usr_doc")


def dashboard_transactions(
    tx: DataFrame, merchants: DataFrame, users: DataFrame, plans: DataFrame, codes: Codes
) -> DataFrame:
    return dashboard_wide(tx, merchants, users, plans, codes).select(*DASHBOARD_COLUMNS)


def merchant_documents(tax_documents: DataFrame, codes: Codes) -> DataFrame:
    """Per merchant, its sorted list of ``{doc, number, status, verified}``.

    A merchant with no document whose type and status are known has no row, so
    a left join from merchants gives null rather than an empty list.
    """
    d = (
        tax_documents.join(codes.document_type(), "document_type_id")
        .join(codes.doc_status(), "status_id")
    )
    entry = F.struct(
        F.col("doc"),
        F.coalesce(F.col("document_number"), F.lit("")).alias("number"),
        F.col("doc_status").alias("status"),
        F.when(F.col("verified"), F.lit("SI")).otherwise(F.lit("NO")).alias("verified"),
    ).cast(DOC_ENTRY)
    return d.groupBy("merchant_id").agg(F.sort_array(F.collect_list(entry)).alias("com_docs"))


def current_profiles(profiles: DataFrame) -> DataFrame:
    """Each merchant's latest profile row (ties: highest profile_id), by partial aggregation."""
    latest = F.max_by(
        F.struct("profile_id", "charging_mode_id", "status_id", "created_at"),
        F.struct("created_at", "profile_id"),
    )
    return profiles.groupBy("merchant_id").agg(latest.alias("p")).select(
        "merchant_id",
        F.col("p.profile_id").alias("profile_id"),
        F.col("p.charging_mode_id").alias("charging_mode_id"),
        F.col("p.status_id").alias("profile_status"),
        F.col("p.created_at").alias("profile_created_at"),
    )


def merchant_profiles(
    merchants: DataFrame, profiles: DataFrame, plans: DataFrame, codes: Codes, docs: DataFrame
) -> DataFrame:
    """Current plan, limits, link lifetime, country, currency and documents per merchant."""
    cur = current_profiles(profiles)
    p = F.broadcast(
        plans.select(
            F.col("id").alias("charging_mode_id"), F.col("name").alias("cm_name"),
            F.col("agreement_id"), F.col("active").alias("cm_active"), "unit_duration",
            "duration_per_link", "max_monthly_transactions", "max_amount_per_link",
            "max_daily_amount", "max_monthly_amount",
        )
    )
    ag = codes.agreement().select("agreement_id", F.col("agreement").alias("cm_agreement"))
    cur_cur = codes.currency().withColumnRenamed("currency_id", "country_currency_id")
    m = merchants.select(
        F.col("id").alias("com_id"), F.col("name").alias("com_name"),
        F.col("email").alias("com_email"), F.col("active").alias("com_active"),
        F.col("phone").alias("com_phone"), "country_id",
    )
    out = (
        m.join(cur, m["com_id"] == cur["merchant_id"], "left").drop("merchant_id")
        .join(p, "charging_mode_id", "left")
        .join(ag, "agreement_id", "left")
        .join(codes.country(), "country_id", "left")
        .join(cur_cur, "country_currency_id", "left")
        .join(docs.withColumnRenamed("com_docs", "docs"), F.col("com_id") == docs["merchant_id"], "left")
    )
    return out.select(
        "com_id", "com_name", "com_email", "com_active", "com_phone", "docs", "country",
        "currency", "profile_status", F.col("charging_mode_id").alias("cm_id"), "cm_name",
        "cm_agreement", "cm_active", "unit_duration", "duration_per_link",
        "max_monthly_transactions", "max_amount_per_link", "max_daily_amount",
        "max_monthly_amount",
    )


def last_payout_logs(status_log: DataFrame) -> DataFrame:
    """Latest status-16 log time per ticket (UTC); several rows keep the latest."""
    return (
        status_log.filter(F.col("status_id") == 16)
        .groupBy("ticket_number")
        .agg(F.max("created_at").alias("payout_utc"))
    )


def payout_dates(tx: DataFrame, status_log: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Each ledger ticket's local payout time from the status history, or null."""
    t = tx.select("ticket_number")
    return t.join(last_payout_logs(status_log), "ticket_number", "left").select(
        "ticket_number", to_local("payout_utc", zone).alias("payout_date")
    )


def full_name(first: Column, last: Column) -> Column:
    """``first || ' ' || last``: null when either part is null."""
    return F.concat(first, F.lit(" "), last)
