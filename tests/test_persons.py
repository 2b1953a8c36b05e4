"""Buyers that are one person. The buyers, emails and phones are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from helpers import table
from paycurrent.operators.persons import lowest_reachable, merge_buyers, merged_ledger_rows


def test_shared_contacts_make_one_person(spark):
    contacts = {
        1: ("a@x.test", "1"), 2: (" A@X.test\t", "2"), 3: ("b@x.test", "(2)"), 4: (None, None), 5: ("", "-"), 6: (" ", ""),
        7: ("2", "7"), 9: ("c@x.test", "+57 300"), 8: ("C@x.test", "57300"),
    }
    buyers = table(spark, "buyers", [{"id": i, "email": e, "phone": p, "active": i != 2} for i, (e, p) in contacts.items()])
    paid = [(1, 14, "1.00"), (3, 15, "2.50"), (3, 13, "9.00"), (9, 16, "4.00"), (None, 14, "5.00"), (99, 14, "7.00")]
    ledger = table(spark, "ledger", [
        {"ticket_number": f"t{n}", "customer_id": c, "status_id": s, "amount_due": Decimal(a)} for n, (c, s, a) in enumerate(paid)
    ])
    people = merge_buyers(buyers, ledger)
    none = Decimal("0.00")
    want = {i: (i, 1, 0, none) for i in (4, 5, 6, 7)} | {i: (1, 3, 2, Decimal("3.50")) for i in (1, 2, 3)} | {i: (8, 2, 1, Decimal("4.00")) for i in (8, 9)}
    assert {r["buyer_id"]: tuple(r)[1:] for r in people.collect()} == want
    moved = merged_ledger_rows(ledger, people)
    assert {(r["ticket_number"], r["customer_id"]) for r in moved.collect()} == {("t1", 1), ("t2", 1), ("t3", 8)}


def test_long_chains_end_at_their_lowest_id(spark):
    # Links always lead from the higher id to the lower one.
    order = [(i * 7) % 41 for i in range(41)]
    links = [(max(p), min(p)) for p in zip(order, order[1:])] + [(102, 101), (103, 101)]
    found = {tuple(r) for r in lowest_reachable(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {(i, 0) for i in range(1, 41)} | {(102, 101), (103, 101)}
