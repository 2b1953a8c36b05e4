"""What merchants are owed month by month, payments that buyers made more than once, and those that the PSP sees differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paycurrent.functions.money import net, zero_sum
from paycurrent.functions.timeutil import clock_text, to_local
from paycurrent.operators.audit import parse_psp_calls
from paycurrent.operators.lifecycle import named_rows
from paycurrent.schemas import SUM_MONEY
from paycurrent.settings import ACCREDITED, APPROVED, LOCAL_ZONE, PAYABLE

# Ledger statuses of tickets that were paid and not given back.
PAID_STATUSES = (14, 15, 16, 17, 18, 19)
RETURNED_STATUSES = (20, 21, 22)
# PSP methods that move money, and the response codes of those that succeeded.
PSP_MOVES = ("confirm", "reverse", "refund")
PSP_SUCCESS = ("0", "200")


def double_charges(approvals: DataFrame, tx: DataFrame) -> DataFrame:
    """Tickets that were charged more than once.

    ``approvals`` has ticket_number, psp_approval_code, event_ts and event_id of each approval that the service applied. What
    the ledger holds as paid counts as the earliest one. Approvals with the same code, apart from spaces around it,
    are one charge, and so are those without a code. ``excess_amount`` is what the buyer paid too much.
    """
    code = F.coalesce(F.trim("psp_approval_code"), F.lit(""))
    at = F.struct("event_ts", "event_id")
    made = approvals.select("ticket_number", code.alias("code"), at.alias("at"))
    ledger = named_rows(tx, approvals, "merchant_id", "amount_due", "status_id", "psp_approval_code")
    first = F.struct(F.lit("0001-01-01").cast("timestamp_ntz").alias("event_ts"), F.lit(-1).cast("bigint").alias("event_id"))
    held = ledger.filter(F.col("status_id").isin(*PAID_STATUSES)).select("ticket_number", code.alias("code"), first.alias("at"))
    charges = made.unionByName(held).groupBy("ticket_number", "code").agg(F.max("at").alias("at"))
    tickets = charges.groupBy("ticket_number").agg(
        F.count(F.lit(1)).alias("charges"), F.max_by("code", "at").alias("last_code"), F.sort_array(F.collect_list("code")).alias("codes")
    ).filter("charges > 1")
    return tickets.join(ledger, "ticket_number").select(
        "ticket_number", "merchant_id", "charges", "last_code",
        F.array_remove("codes", F.col("last_code")).alias("other_codes"),
        ((F.col("charges") - 1) * F.col("amount_due")).cast(SUM_MONEY).alias("excess_amount"),
    )


def merchant_statements(status_log: DataFrame, tx: DataFrame, last_month: str = "2021-05", zone: str = LOCAL_ZONE) -> DataFrame:
    """Monthly account statement of each merchant, from the first month with a credited ticket through ``last_month``.

    A ticket's net is owed while its latest status is approved or payable. It is credited when that begins, and ``paid_out`` when
    it ends with the payment to the merchant; any other end counts as ``withdrawn``.
    """
    owed = F.col("status_id").isin(APPROVED, PAYABLE)
    history = status_log.select("ticket_number", "status_id", "created_at", "log_id", clock_text(to_local("created_at", zone), 7).alias("month"))
    in_order = Window.partitionBy("ticket_number").orderBy("created_at", "log_id")
    turns = history.filter(F.col("month") <= last_month).withColumn("before", F.coalesce(F.lag(owed).over(in_order), F.lit(False))).filter(owed != F.col("before"))
    facts = tx.select("ticket_number", "merchant_id", F.coalesce(net("amount_detail"), F.lit(0)).cast(SUM_MONEY).alias("net"))
    moves = turns.join(facts, "ticket_number")

    def total(when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col("net"))), zero_sum()).cast(SUM_MONEY)

    paid = F.col("status_id") == ACCREDITED
    monthly = moves.groupBy("merchant_id", "month").agg(
        total(owed).alias("credited"), total(~owed & paid).alias("paid_out"), total(~owed & ~paid).alias("withdrawn"),
        F.sum(F.when(owed, 1).otherwise(-1)).alias("opened"),
    )
    day = lambda month: F.to_date(F.concat(month, F.lit("-01")))
    months = monthly.groupBy("merchant_id").agg(F.min("month").alias("first")).select(
        "merchant_id", F.explode(F.sequence(day(F.col("first")), day(F.lit(last_month)), F.expr("interval 1 month"))).alias("day")
    ).select("merchant_id", F.date_format("day", "yyyy-MM").alias("month"))
    amounts = ["credited", "paid_out", "withdrawn"]
    so_far = Window.partitionBy("merchant_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    full = months.join(monthly, ["merchant_id", "month"], "left").na.fill(0, ["opened"])
    full = full.select("merchant_id", "month", "opened", *[F.coalesce(c, zero_sum()).cast(SUM_MONEY).alias(c) for c in amounts])
    change = F.col("credited") - F.col("paid_out") - F.col("withdrawn")
    full = full.withColumn("closing", F.sum(change).over(so_far).cast(SUM_MONEY)).withColumn("open_tickets", F.sum("opened").over(so_far))
    return full.select("merchant_id", "month", (F.col("closing") - change).cast(SUM_MONEY).alias("opening"), *amounts, "closing", "open_tickets")


def psp_payments(psp_calls: DataFrame) -> DataFrame:
    """Each ticket's state and amount by the last successful PSP call that moved its money."""
    # The JSON text of a number has no quotes, so other values don't become one.
    cents = F.to_json(F.try_variant_get(F.try_parse_json("req"), "$.amount", "variant")).try_cast("decimal(38,6)")
    moves = parse_psp_calls(psp_calls).filter(
        F.col("valid") & F.col("method").isin(*PSP_MOVES) & F.col("rsp_code").isin(*PSP_SUCCESS) & F.col("trans_ticket_number").isNotNull()
    )
    last = F.max_by(F.struct("method", cents.alias("cents")), F.struct("received_at", "record_id"))
    return moves.groupBy(F.col("trans_ticket_number").alias("ticket_number")).agg(last.alias("l")).select(
        "ticket_number", F.when(F.col("l.method") == "confirm", "paid").otherwise("returned").alias("psp_state"),
        (F.col("l.cents") / 100).try_cast("decimal(18,2)").alias("psp_amount"),
    )


def psp_reconciliation(payments: DataFrame, touched: DataFrame, tx: DataFrame) -> DataFrame:
    """Compares what the PSP did with what the ledger holds, ticket by ticket.

    ``payments`` comes from ``psp_payments``. ``touched`` names the tickets that payment outcomes or voids changed; of these, paid and
    returned ones are compared even if the PSP has no record of them.
    """
    status = F.col("status_id")
    state = F.when(status.isin(*PAID_STATUSES), "paid").when(status.isin(*RETURNED_STATUSES), "returned").otherwise("unpaid")
    asked = payments.select("ticket_number").union(touched.select("ticket_number")).distinct()
    ledger = named_rows(tx, asked, state.alias("ledger_state"), "amount_due")
    sides = asked.join(payments, "ticket_number", "left").join(ledger, "ticket_number", "left")
    finding = (
        F.when(F.col("ledger_state").isNull(), "not_in_ledger").when(F.col("psp_state").isNull(), "not_at_psp")
        .when(F.col("psp_state") != F.col("ledger_state"), "state_differs").when(F.col("psp_amount") != F.col("amount_due"), "amount_differs")
        .otherwise("agrees")
    )
    return sides.filter(F.col("psp_state").isNotNull() | F.col("ledger_state").isin("paid", "returned")).select(
        "ticket_number", "psp_state", "ledger_state", "psp_amount", "amount_due", finding.alias("finding")
    )
