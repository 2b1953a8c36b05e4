"""Merchant balances and cash flow for all merchants in one job.

Cash flow sums the net owed to the merchant (``monto_depositar``) of paid-out
(status 16) payments. Rows are reduced to merchant-day (or merchant-year) sums
before any array is collected, so a merchant's arrays are bounded by the number
of days in the window however many payments it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paycurrent.functions.money import zero_sum, net, sum_money
from paycurrent.functions.timeutil import clock_text, date_window, month_window, to_local
from paycurrent.schemas import SUM_MONEY
from paycurrent.settings import ACCREDITED, APPROVED, COMPLETED_STATUSES, DEFAULT_AS_OF, LOCAL_ZONE, PAYABLE


def _paid_out(tx: DataFrame, as_of, months: int) -> DataFrame:
    return tx.filter((F.col("status_id") == ACCREDITED) & date_window("paid_date", as_of, months))


def _daily_net(tx: DataFrame, as_of, months: int, zone: str) -> DataFrame:
    rows = _paid_out(tx, as_of, months).select(
        "merchant_id",
        F.to_date(to_local("paid_date", zone)).alias("local_day"),
        net("amount_detail").alias("net"),
    )
    return rows.groupBy("merchant_id", "local_day").agg(sum_money(F.col("net")).alias("amount"))


def balance_daily(tx: DataFrame, as_of=DEFAULT_AS_OF, zone: str = LOCAL_ZONE) -> DataFrame:
    """Last month's paid-out net per merchant by local day, with the total."""
    days = _daily_net(tx, as_of, 1, zone)
    entry = F.struct(F.col("local_day").alias("date"), F.col("amount"))
    return (
        days.groupBy("merchant_id")
        .agg(
            sum_money(F.col("amount")).alias("total"),
            F.sort_array(F.collect_list(entry)).alias("cash_flow"),
        )
        .filter(F.col("total").isNotNull())
    )


def balance_monthly(tx: DataFrame, as_of=DEFAULT_AS_OF, zone: str = LOCAL_ZONE) -> DataFrame:
    """Three months of paid-out net per merchant and local day, with month and grand totals.

    Flat: one row per merchant-day repeating its month total and the merchant's
    grand total. Both totals are windows over the merchant-day rows (at most ~93
    per merchant), which share one partitioning by merchant.
    """
    days = _daily_net(tx, as_of, 3, zone).select(
        "merchant_id",
        clock_text("local_day", 7).alias("month"),
        F.dayofmonth("local_day").cast("int").alias("day"),
        "amount",
    )
    merchant = Window.partitionBy("merchant_id")
    month = Window.partitionBy("merchant_id", "month")
    return days.select(
        "merchant_id", "month", "day", "amount",
        F.sum("amount").over(month).cast(SUM_MONEY).alias("total"),
        F.sum("amount").over(merchant).cast(SUM_MONEY).alias("cash_flow"),
    )


def balance_yearly(tx: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Twelve months of paid-out net per merchant by UTC year, with the total."""
    years = (
        _paid_out(tx, as_of, 12)
        .select("merchant_id", F.year("paid_date").alias("year"), net("amount_detail").alias("net"))
        .groupBy("merchant_id", "year")
        .agg(sum_money(F.col("net")).alias("amount"))
    )
    entry = F.struct(F.col("year").cast("int").alias("year"), F.col("amount"))
    return (
        years.groupBy("merchant_id")
        .agg(sum_money(F.col("amount")).alias("total"), F.sort_array(F.collect_list(entry)).alias("cash_flow"))
        .filter(F.col("total").isNotNull())
    )


def _scoped_measure(tx: DataFrame, merchants: DataFrame, measure, name: str, zero) -> DataFrame:
    """One row per merchant (user_id 0) plus one per (merchant, user) of the ledger.

    The merchant rows are re-aggregated from the per-user rows, so the ledger is
    scanned and shuffled once.
    """
    per_user = tx.groupBy("merchant_id", "user_id").agg(measure.alias(name))
    per_merchant = per_user.groupBy("merchant_id").agg(F.sum(name).alias(name))
    m = merchants.select(F.col("id").alias("merchant_id")).join(per_merchant, "merchant_id", "left")
    m = m.select("merchant_id", F.lit(0).cast("bigint").alias("user_id"), name)
    return m.unionByName(per_user.select("merchant_id", "user_id", name)).withColumn(
        name, F.coalesce(F.col(name), zero)
    )


def approved_balance(tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """All-time net of approved (status 14) payments per merchant and per user."""
    m = F.sum(F.when(F.col("status_id") == APPROVED, net("amount_detail"))).cast(SUM_MONEY)
    return _scoped_measure(tx, merchants, m, "balance", zero_sum()).withColumn(
        "balance", F.col("balance").cast(SUM_MONEY)
    )


def payable_count(tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """All-time count of payable (status 15) payments per merchant and per user."""
    m = F.count_if(F.col("status_id") == PAYABLE).cast("bigint")
    return _scoped_measure(tx, merchants, m, "total_transactions", F.lit(0).cast("bigint")).withColumn(
        "total_transactions", F.col("total_transactions").cast("bigint")
    )


def payable_balance(tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """All-time net of payable (status 15) payments per merchant and per user."""
    m = F.sum(F.when(F.col("status_id") == PAYABLE, net("amount_detail"))).cast(SUM_MONEY)
    return _scoped_measure(tx, merchants, m, "payable_balance", zero_sum()).withColumn(
        "payable_balance", F.col("payable_balance").cast(SUM_MONEY)
    )


def regular_customers(tx: DataFrame, buyers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per merchant, the buyers with a completed payment in the four-month window."""
    pairs = (
        tx.filter(F.col("status_id").isin(*COMPLETED_STATUSES) & month_window("paid_date", as_of, 3))
        .select("merchant_id", "customer_id")
        .filter(F.col("customer_id").isNotNull())
        .distinct()
    )
    b = buyers.select(
        F.col("id").alias("customer_id"), F.col("first_name").alias("names"),
        F.col("last_name").alias("last_names"), "email", "phone",
    )
    return pairs.join(b, "customer_id").select(
        "merchant_id", "customer_id", "names", "last_names", "email", "phone"
    )


def merchant_overview(
    tx: DataFrame, buyers: DataFrame, merchants: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Payable balance, payable count and regular-customer list per merchant.

    The customer list is one array per merchant by definition of this report;
    consumers of very large merchants should read ``regular_customers`` instead.
    """
    payable = tx.filter(F.col("status_id") == PAYABLE).groupBy("merchant_id").agg(
        F.sum(net("amount_detail")).cast(SUM_MONEY).alias("payable_balance"),
        F.count(F.lit(1)).alias("total_transactions"),
    )
    entry = F.struct("customer_id", "names", "last_names", "email", "phone")
    cust = regular_customers(tx, buyers, as_of).groupBy("merchant_id").agg(
        F.sort_array(F.collect_list(entry)).alias("customers")
    )
    m = merchants.select(F.col("id").alias("merchant_id"))
    return (
        m.join(payable, "merchant_id", "left")
        .join(cust, "merchant_id", "left")
        .select(
            "merchant_id",
            F.coalesce("payable_balance", zero_sum()).alias("payable_balance"),
            F.coalesce("total_transactions", F.lit(0)).cast("bigint").alias("total_transactions"),
            F.coalesce("customers", F.array().cast("array<struct<customer_id:bigint,names:string,last_names:string,email:string,phone:string>>")).alias("customers"),
        )
    )
