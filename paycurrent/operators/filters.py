"""Row filters and column derivations over the ledger.

Time windows are written as raw ranges on the stored UTC columns so that they
reach the parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycurrent.functions.money import zero_sum, amount_doc, amount_fields, retained
from paycurrent.functions.timeutil import (
    clock_text,
    add_months, as_date, date_window, local_text, midnight, month_window, to_local,
)
from paycurrent.settings import DEFAULT_AS_OF, LOCAL_ZONE
from paycurrent.schemas import SUM_MONEY


def in_scope(tx_user, role_id, user_id):
    """Row predicate of a report scope: role 4 with a user id sees only that user's rows."""
    return ~((role_id == 4) & (user_id != 0)) | (tx_user == user_id)


def scope_by_role(scopes: DataFrame, tx: DataFrame) -> DataFrame:
    """Row count, amount and ticket range of each scope ``(event_id, merchant_id, role_id, user_id)``.

    The ledger is first reduced per (merchant, user), so a scope joins a handful
    of aggregate rows instead of its merchant's raw rows.
    """
    per_user = tx.groupBy("merchant_id", F.col("user_id").alias("tx_user")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount_due").alias("amt"),
        F.min("ticket_number").alias("lo"),
        F.max("ticket_number").alias("hi"),
    )
    s = scopes.select("event_id", "merchant_id", "role_id", "user_id")
    j = s.join(
        per_user,
        (s["merchant_id"] == per_user["merchant_id"])
        & in_scope(per_user["tx_user"], s["role_id"], s["user_id"]),
        "left",
    ).drop(per_user["merchant_id"])
    return j.groupBy("event_id", "merchant_id", "role_id", "user_id").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("amt").cast(SUM_MONEY), zero_sum()).alias("amount_due"),
        F.min("lo").alias("first_ticket"),
        F.max("hi").alias("last_ticket"),
    )


def trailing_months(tx: DataFrame, as_of=DEFAULT_AS_OF, n: int = 3) -> DataFrame:
    """Rows paid in the ``n + 1`` whole UTC calendar months ending with ``as_of``'s month."""
    return tx.filter(month_window("paid_date", as_of, n)).select(
        "ticket_number", "merchant_id", clock_text("paid_date", 7).alias("paid_month")
    )


def trailing_dates(tx: DataFrame, as_of=DEFAULT_AS_OF, months=(1, 3, 12)) -> DataFrame:
    """One row per (ticket, window) for each window of ``months`` that holds its UTC paid date.

    One scan filtered by the widest window; the narrower windows are tested per row.
    """
    d = as_date(as_of)
    widest = max(months)
    rows = tx.filter(date_window("paid_date", d, widest)).select(
        "ticket_number", "merchant_id", "paid_date"
    )
    tags = F.array(*[
        F.when(F.col("paid_date") >= F.lit(midnight(add_months(d, -m))), F.lit(m)) for m in months
    ])
    return (
        rows.withColumn("months", F.explode(tags))
        .filter(F.col("months").isNotNull())
        .select(
            "ticket_number", F.col("months").cast("int").alias("months"), "merchant_id",
            F.to_date("paid_date").alias("paid_day"),
        )
    )


def localize_ledger(tx: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Local timestamps, dates and display text for every ledger row."""
    return tx.select(
        "ticket_number",
        to_local("created_at", zone).alias("created_local"),
        to_local("paid_date", zone).alias("paid_local"),
        to_local("updated_at", zone).alias("updated_local"),
        F.to_date(to_local("created_at", zone)).alias("created_local_date"),
        F.to_date(to_local("paid_date", zone)).alias("paid_local_date"),
        local_text("paid_date", zone).alias("paid_local_text"),
    )


def amount_breakdown(tx: DataFrame) -> DataFrame:
    """The eleven amount keys as decimal columns (0.00 when absent) plus the retained amount."""
    doc = amount_doc("amount_detail")
    return tx.select(
        "ticket_number", *amount_fields("amount_detail"),
        retained(doc, F.col("country_id")).alias("amount_retained"),
    )
