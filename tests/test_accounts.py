"""Double charges and the comparison with the PSP. The approvals, calls and tickets are made up for the tests."""

from __future__ import annotations

import json
from decimal import Decimal

from helpers import table, ts
from paycurrent.operators.accounts import double_charges, psp_payments, psp_reconciliation


def test_charges_are_told_apart_by_their_codes(spark):
    tickets = [("a", 14, " X1 "), ("b", 9, None), ("c", 16, None), ("d", 20, "Z")]
    ledger = table(spark, "ledger", [
        {"ticket_number": t, "merchant_id": 5, "status_id": s, "psp_approval_code": c, "amount_due": Decimal("10.50")} for t, s, c in tickets
    ])
    rows = [("a", "X1", 1), ("a", "x1", 3), ("a", "B", 2), ("b", "A", 1), ("b", "A ", 2), ("c", "", 1), ("c", "Q", 2), ("d", "Y", 1), ("new", "A", 1), ("new", "B", 2)]
    approvals = spark.createDataFrame(
        [(t, c, ts(f"2021-06-0{n} 00:00:00"), n) for t, c, n in rows], "ticket_number string, psp_approval_code string, event_ts timestamp_ntz, event_id bigint"
    )
    got = {r["ticket_number"]: tuple(r)[1:] for r in double_charges(approvals, ledger).collect()}
    assert got == {"a": (5, 3, "x1", ["B", "X1"], Decimal("21.00")), "c": (5, 2, "Q", [""], Decimal("10.50"))}
    assert double_charges(approvals.limit(0), ledger).count() == 0


def test_psp_and_ledger_are_compared_ticket_by_ticket(spark):
    calls = [
        ("a", "confirm", "0", 1050), ("b", "confirm", "0", 1000), ("b", "refund", "200", 1000), ("c", "confirm", "0", 999), ("d", "confirm", "0", "1050"),
        ("e", "confirm", "5", 1050), ("new", "confirm", "0", 1), (None, "confirm", "0", 1), ("g", "order_status", "0", 1),
    ]
    records = table(spark, "psp_calls", [
        {"record_id": n, "received_at": ts(f"2021-06-01 00:00:0{n}"), "body": json.dumps({
            "ticket_number": t, "method": m, "tlapse": 0.1, "req": {"amount": a}, "rsp_code": c, "rsp": {}, "level": "INFO"})}
        for n, (t, m, c, a) in enumerate(calls)
    ])
    statuses = {"a": 14, "b": 16, "c": 15, "d": 19, "e": 14, "f": 13, "g": 21, "h": 14}
    ledger = table(spark, "ledger", [{"ticket_number": t, "status_id": s, "amount_due": Decimal("10.50")} for t, s in statuses.items()])
    touched = spark.createDataFrame([("a",), ("e",), ("f",), ("g",)], "ticket_number string")
    got = {r["ticket_number"]: (r["psp_state"], r["ledger_state"], r["psp_amount"], r["finding"]) for r in psp_reconciliation(psp_payments(records), touched, ledger).collect()}
    assert got == {
        "a": ("paid", "paid", Decimal("10.50"), "agrees"), "b": ("returned", "paid", Decimal("10.00"), "state_differs"),
        "c": ("paid", "paid", Decimal("9.99"), "amount_differs"), "d": ("paid", "paid", None, "agrees"), "e": (None, "paid", None, "not_at_psp"),
        "g": (None, "returned", None, "not_at_psp"), "new": ("paid", None, Decimal("0.01"), "not_in_ledger"),
    }
