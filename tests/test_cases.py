"""Hand-computed cases on small rows built here.

All merchants, tickets, buyers and payment events below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import net_doc, table, ts
from paycurrent.operators import activity, audit, backoffice, balances, filters, lifecycle, paging
from paycurrent.operators.views import enrich_transactions, merchant_documents
from paycurrent.sources.requests import parse_requests
from paycurrent.sources.tables import Codes


def lookups(spark):
    rows = [{"kind": "currency", "id": 1, "code": "COP", "active": True},
            {"kind": "currency", "id": 2, "code": "USD", "active": True},
            {"kind": "country", "id": 1, "code": "CO", "name": "Colombia", "ref_id": 1, "active": True}]
    rows += [{"kind": "status", "id": s, "name": f"s{s}", "table_name": "transaction_x", "active": True} for s in range(9, 23)]
    rows += [{"kind": "document_type", "id": 1, "name": "RUT", "active": True},
             {"kind": "doc_status", "id": 30, "name": "Recibido", "active": True}]
    return Codes(table(spark, "lookups", rows))


def tx(spark, rows):
    base = {"merchant_id": 1, "user_id": 10, "currency_id": 1, "country_id": 1, "amount_due": Decimal("1.00"),
            "created_at": ts("2021-01-01 00:00:00")}
    out = []
    for i, r in enumerate(rows):
        d = dict(base)
        d["ticket_number"] = f"T{i:05d}"
        d.update(r)
        out.append(d)
    return table(spark, "ledger", out)


def test_monthly_cash_flow_from_documented_amounts(spark):
    days = [("2021-03-09", 5000), ("2021-03-15", 15000), ("2021-03-29", 10000), ("2021-04-01", 25000), ("2021-04-15", 125000)]
    t = tx(spark, [{"status_id": 16, "paid_date": ts(f"{d} 17:00:00"), "amount_detail": net_doc(a)} for d, a in days])
    rows = balances.balance_monthly(t, dt.date(2021, 5, 31)).collect()
    totals = {r["month"]: r["total"] for r in rows}
    assert totals == {"2021-03": Decimal("30000.00"), "2021-04": Decimal("150000.00")}
    assert {r["cash_flow"] for r in rows} == {Decimal("180000.00")}


def test_local_day_and_utc_year(spark):
    t = tx(spark, [
        {"status_id": 16, "paid_date": ts("2021-04-01 03:00:00"), "amount_detail": net_doc(7)},
        {"status_id": 16, "paid_date": ts("2021-01-01 03:00:00"), "amount_detail": net_doc(9)},
    ])
    m = balances.balance_monthly(t, dt.date(2021, 5, 31)).collect()
    assert [(r["month"], r["day"]) for r in m] == [("2021-03", 31)]
    y = balances.balance_yearly(t, dt.date(2021, 5, 31)).collect()[0]
    assert [e["year"] for e in y["cash_flow"]] == [2021]


def test_month_and_date_windows(spark):
    paid = ["2021-01-31", "2021-02-01", "2021-02-27", "2021-02-28", "2021-06-01"]
    t = tx(spark, [{"status_id": 14, "paid_date": ts(f"{p} 12:00:00")} for p in paid])
    months = {r["ticket_number"] for r in filters.trailing_months(t).collect()}
    assert months == {"T00001", "T00002", "T00003"}
    dates = filters.trailing_dates(t).filter(F.col("months") == 3).collect()
    assert [r["ticket_number"] for r in dates] == ["T00003"]


def test_statistics_buckets(spark):
    t = tx(spark, [{"status_id": s, "amount_due": Decimal("1.00")} for s in range(9, 23)])
    row = backoffice.payment_statistics(t).filter(F.col("merchant_id").isNull()).collect()[0]
    assert (row["total_trans"], row["total_created"], row["total_declined"], row["total_approved"],
            row["total_accredited"]) == (14, 1, 9, 1, 1)
    empty = backoffice.payment_statistics(t.limit(0)).collect()
    assert len(empty) == 1 and empty[0]["total_trans"] == 0 and empty[0]["total_amount"] == Decimal("0.00")


def test_user_scope_balance(spark):
    t = tx(spark, [{"status_id": 14, "user_id": 11, "amount_detail": net_doc(10)},
                   {"status_id": 14, "user_id": 12, "amount_detail": net_doc(20)}])
    merchants = table(spark, "merchants", [{"id": 1, "name": "m"}])
    got = {(r["user_id"]): r["balance"] for r in balances.approved_balance(t, merchants).collect()}
    assert got == {0: Decimal("30.00"), 11: Decimal("10.00"), 12: Decimal("20.00")}
    scopes = spark.createDataFrame([(1, 1, 4, 11), (2, 1, 2, 0)], "event_id long, merchant_id long, role_id int, user_id long")
    rows = {r["event_id"]: r["rows"] for r in filters.scope_by_role(scopes, t).collect()}
    assert rows == {1: 1, 2: 2}


def test_deep_pages_equal_slices_of_the_sorted_table(spark, store, monkeypatch):
    monkeypatch.setattr(paging, "TOP_ROWS", 100)
    ids = [(i * 37) % 1000 for i in range(1000)]
    df = spark.createDataFrame([(i // 3, i) for i in ids], "a bigint, id bigint")
    want = sorted(ids, key=lambda i: (-(i // 3), i))
    for page in (11, 37, 50, 51):
        got = paging.paginate(df, [], [F.col("a").desc(), F.col("id")], page, 20).collect()
        assert [r["id"] for r in sorted(got, key=lambda r: r["position"])] == want[page * 20 - 20:page * 20]
        assert {(r["total_results"], r["total_pages"], r["total_returned"]) for r in got} <= {(1000, 50, 20)}


def test_page_rules(spark):
    df = spark.range(25).select(F.lit(1).alias("k"), F.col("id"))
    p = paging.paginate(df, ["k"], [F.col("id")], 3, 10).collect()
    assert len(p) == 5 and {r["total_pages"] for r in p} == {3}
    big = spark.range(700).select(F.lit(1).alias("k"), F.col("id"))
    p = paging.paginate(big, ["k"], [F.col("id")], 2, 600).collect()
    assert sorted(r["position"] for r in p) == list(range(601, 611))
    assert {r["total_pages"] for r in p} == {70}
    assert paging.paginate(df, ["k"], [F.col("id")], 0, 10).select("current_page").distinct().collect()[0][0] == 0
    assert paging.paginate(df, ["k"], [F.col("id")], 9, 10).count() == 0
    assert paging.page_request(None, 5) == paging.PageRequest(1, 10, 0)


def test_payout_list_orders_by_amount(spark):
    t = tx(spark, [
        {"status_id": 16, "paid_date": ts("2021-03-01 00:00:00"), "amount_due": Decimal("900.00")},
        {"status_id": 16, "paid_date": ts("2021-05-01 00:00:00"), "amount_due": Decimal("100.00")},
    ])
    log = table(spark, "status_log", [])
    buyers = table(spark, "buyers", [])
    rows = activity.latest_payout(t, log, buyers, lookups(spark)).orderBy("position").collect()
    assert [r["amount_paid"] for r in rows] == [Decimal("900.00"), Decimal("100.00")]


def test_enrich_defaults_and_unknown_currency(spark):
    t = tx(spark, [{"status_id": 14, "customer_id": None}, {"status_id": 14, "currency_id": 99}])
    rows = enrich_transactions(t, table(spark, "buyers", []), lookups(spark)).collect()
    assert len(rows) == 1
    assert (rows[0]["customer_id"], rows[0]["customer_names"], rows[0]["customer_last_names"]) == (0, "", "")


def test_retained_amount(spark):
    doc = json.dumps({"total_comision": 608, "retefuente": 50, "reteiva": 4057, "reteica": 403})
    t = tx(spark, [{"amount_detail": doc, "country_id": 1}, {"amount_detail": doc, "country_id": 2},
                   {"amount_detail": json.dumps({"total_comision": 1}), "country_id": 1}])
    got = [r["amount_retained"] for r in filters.amount_breakdown(t).orderBy("ticket_number").collect()]
    assert got == [Decimal("5118.00"), Decimal("0.00"), None]


def test_settlement_member_and_missing_documents(spark):
    dash = spark.createDataFrame(
        [("T1", 1, 15, "Ana", None, ts("2021-01-01 00:00:00"))],
        "ticket_number string, merchant_id long, status_id int, usr_fname string, usr_lname string, tx_created_at timestamp_ntz",
    )
    for c in ["com_name", "com_email", "com_address", "com_phone", "usr_doc", "com_taxpayer", "charging_mode",
              "agreement", "com_bank_account", "amount_detail", "approval_code", "status", "description",
              "country", "currency"]:
        dash = dash.withColumn(c, F.lit(None).cast("string"))
    dash = (dash.withColumn("com_date_joined", F.lit(None).cast("timestamp_ntz"))
            .withColumn("amount_due", F.lit(None).cast("decimal(18,2)")).withColumn("tax", F.lit(None).cast("decimal(18,2)"))
            .withColumn("cost_buyer", F.lit(None).cast("boolean")).withColumn("paid_date", F.lit(None).cast("timestamp_ntz")))
    docs = merchant_documents(table(spark, "tax_documents", []), lookups(spark))
    row = backoffice.sales_settlement(dash, docs).collect()[0]
    assert row["commerce"]["member"] == "" and row["com_docs"] is None and row["settle"] == 1


def test_search_terms(spark):
    view = spark.createDataFrame([(1, "aXb", "x@y"), (2, "zzz", "q@r"), (3, None, "n@n")],
                                 "com_id long, com_name string, com_email string")
    for c in ["com_phone", "country", "cm_name", "cm_agreement"]:
        view = view.withColumn(c, F.lit(None).cast("string"))
    view = (view.withColumn("com_active", F.lit(True)).withColumn("docs", F.lit(None).cast("array<string>"))
            .withColumn("cm_id", F.lit(1)).withColumn("max_monthly_transactions", F.lit(1))
            .withColumn("max_amount_per_link", F.lit(1)).withColumn("max_daily_amount", F.lit(1))
            .withColumn("max_monthly_amount", F.lit(1)))
    assert [r["com_id"] for r in backoffice.merchant_search(view, name="a_b").collect()] == [1]
    assert sorted(r["com_id"] for r in backoffice.merchant_search(view, name="%").collect()) == [1, 2]


def test_receipt_date_text(spark):
    t = tx(spark, [{"paid_date": ts("2021-04-05 05:05:00"), "status_id": 14}])
    keys = spark.createDataFrame([(1, "T00000")], "merchant_id long, trans_id string")
    row = activity.voucher_records(keys, t, table(spark, "buyers", []), lookups(spark)).collect()[0]
    assert row["paid_date"] == "05 abril 2021 a las 12:05 a.m"


def _requests(spark, rows):
    return table(spark, "requests", [
        {"event_id": i + 1, "received_at": ts(r[0]), "event_ts": ts(r[0]), "method": "POST", "path": r[1], "body": r[2]}
        for i, r in enumerate(rows)
    ])


def test_new_customer_from_spaced_name(spark):
    # Made-up callbacks: the same buyer twice with an unseen email.
    body = json.dumps({"tn": "T00000", "code": 200, "ldigits": "1", "approval_code": "A", "psp_id": 1,
                       "buyer": {"name": "Ana  María Ruiz", "email": "ana@example.test", "phone": "1"},
                       "buyer_fingerprint": {}, "psp_outcome": {"receipt_code": "R"},
                       "merchant": {"code": "M", "terminal": "T"}})
    req = _requests(spark, [("2021-06-01 00:00:00", "/callback/card/checkout-charge", body),
                            ("2021-06-01 00:01:00", "/callback/card/checkout-charge", body)])
    t = tx(spark, [{"status_id": 9}])
    buyers = table(spark, "buyers", [{"id": 5, "first_name": "X", "last_name": "Y", "email": "x@example.test", "active": True}])
    cb = lifecycle.outcome_codes(lifecycle.callback_events(req), t)
    res = lifecycle.resolve_customers(cb.filter(F.col("code") == 200), buyers).collect()
    assert {(r["first_name"], r["last_name"], r["customer_id"], r["is_new"]) for r in res} == {("Ana", "María Ruiz", 6, True)}


def test_approval_then_rejection(spark):
    # Made-up PSP confirmations for one ticket.
    ok = json.dumps({"code": "0", "weft": {"cardAuthInfo": {"cardholderName": "A B", "approvalCode": "X1", "maskedPan": "4111"},
                                            "payerData": {"email": "a@b.test"}}})
    no = json.dumps({"code": "5", "weft": {}})
    req = _requests(spark, [("2021-06-01 10:00:00", "/paylink/ipay-confirm/T00000", ok),
                            ("2021-06-01 11:00:00", "/paylink/ipay-confirm/T00000", no)])
    t = tx(spark, [{"status_id": 9}])
    c = lifecycle.outcome_codes(lifecycle.confirmation_events(req), t).filter(F.col("code") == 200)
    changes = lifecycle.last_writes(lifecycle.outcome_writes(c, None), ["status_id", "paid_date", "updated_at"])
    row = lifecycle.final_values(t, changes, ["status_id", "paid_date", "updated_at"]).collect()[0]
    assert row["status_id"] == 13 and row["paid_date"] == ts("2021-06-01 10:00:00") and row["events_applied"] == 2
    assert lifecycle.outcome_log_rows(c).count() == 2


def test_two_settlements(spark):
    body = json.dumps({"ticket_number": "T00000", "status_id": 16, "notes": "n", "sys_user_id": 1})
    req = _requests(spark, [("2021-06-01 10:00:00", "/backoffice/control/settle-transaction", body),
                            ("2021-06-01 11:00:00", "/backoffice/control/settle-transaction", body)])
    t = tx(spark, [{"status_id": 14}])
    out = lifecycle.settle_transactions(lifecycle.settle_commands(req), t).orderBy("event_id").collect()
    assert [(r["code"], r["status_id"]) for r in out] == [(200, 16), (300, 16)]


def test_voids_and_replies(spark):
    # Made-up voids and PSP replies: three voidable tickets and one paid by another method.
    t = tx(spark, [{"status_id": 14, "paid_date": ts("2021-05-01 00:00:00"), "payment_method_id": 1},
                   {"status_id": 14, "paid_date": ts("2021-05-01 00:00:00"), "payment_method_id": 1},
                   {"status_id": 14, "paid_date": ts("2021-05-01 00:00:00"), "payment_method_id": 1},
                   {"status_id": 14, "paid_date": ts("2021-05-01 00:00:00"), "payment_method_id": 2}])
    rows = []
    for i, code in enumerate([200, 120, 500]):
        rows.append(("2021-06-01 10:00:00", "/backoffice/dashboard/void-transaction",
                     json.dumps({"tn": f"T{i:05d}", "notes": "n", "sys_userid": 1})))
        rows.append(("2021-06-01 11:00:00", "/psp/void-reply", json.dumps({"tn": f"T{i:05d}", "code": code})))
    rows.append(("2021-06-01 10:00:00", "/backoffice/dashboard/void-transaction",
                 json.dumps({"tn": "T00003", "notes": "n", "sys_userid": 1})))
    req = _requests(spark, rows)
    out, psp = lifecycle.void_transactions(lifecycle.void_commands(req), lifecycle.void_replies(req), t)
    got = {r["ticket_number"]: (r["code"], r["status_id"]) for r in out.collect()}
    assert got == {"T00000": (200, 20), "T00001": (200, 21), "T00002": (200, 22), "T00003": (110, 14)}
    assert psp.count() == 3


def test_manifest_diff(spark):
    before = spark.createDataFrame([("a", "1"), ("b", "2"), ("c", "3")], "path string, md5 string")
    after = spark.createDataFrame([("a", "1"), ("b", "9"), ("d", "4")], "path string, md5 string")
    got = {r["path"]: r["status"] for r in audit.snapshot_diff(before, after).collect()}
    assert got == {"a": "OK", "b": "FAILED", "c": "DELETED", "d": "NEW FILE"}


def test_manifest_prefixes(spark):
    objs = spark.createDataFrame([("/src1/a", b"x"), ("/src10/b", b""), ("/src2/c", b"")], "path string, content binary")
    got = {r["path"]: r["md5"] for r in audit.content_manifest(objs, ("/src1",)).collect()}
    assert got == {"/src2/c": "d41d8cd98f00b204e9800998ecf8427e"}


def test_validation_keys(spark):
    req = _requests(spark, [
        ("2021-06-01 00:00:00", "/psp/void-reply", json.dumps({"tn": "1", "code": 200})),
        ("2021-06-01 00:00:01", "/psp/void-reply", json.dumps({"tn": "1", "code": 200, "extra": "x"})),
        ("2021-06-01 00:00:02", "/balance/v1/payable-balance/order", json.dumps({"merchant_id": "7", "role_id": 2, "user_id": 0})),
        ("2021-06-01 00:00:03", "/balance/v1/payable-balance/order", json.dumps({"merchant_id": "x", "role_id": 2, "user_id": 0})),
        ("2021-06-01 00:00:04", "/psp/checkout-web/get-payment/abc", None),
        ("2021-06-01 00:00:05", "/balance/v1/payable-balance/order", '{"merchant_id": 4, "rol'),
    ])
    got = [r["valid"] for r in parse_requests(req).orderBy("event_id").collect()]
    assert got == [True, False, True, False, True, False]


def test_merchant_documents_sorted(spark):
    docs = table(spark, "tax_documents", [
        {"document_id": 1, "merchant_id": 1, "document_type_id": 1, "document_number": None, "status_id": 30, "verified": None},
        {"document_id": 2, "merchant_id": 1, "document_type_id": 9, "document_number": "1", "status_id": 30, "verified": True},
    ])
    row = merchant_documents(docs, lookups(spark)).collect()[0]
    assert [tuple(e) for e in row["com_docs"]] == [("RUT", "", "Recibido", "NO")]


def test_snapshot_stores_changed_rows_only(spark):
    t = tx(spark, [{"status_id": 14, "created_at": ts(f"2021-0{m}-10 00:00:00")} for m in (1, 2, 3)])
    changes = spark.createDataFrame([("T00001", 15, True)], "ticket_number string, status_id int, status_id__w boolean")
    changed = lifecycle.changed_rows(t, changes, ["status_id"])
    assert [r["ticket_number"] for r in changed.collect()] == ["T00001"]
    full = lifecycle.read_snapshot(t, changed)
    got = {r["ticket_number"]: r["status_id"] for r in full.collect()}
    assert got == {"T00000": 14, "T00001": 15, "T00002": 14}


def test_trace_records(spark):
    # Made-up access records; the Authorization value is a placeholder, not a credential.
    base = {"method": "GET", "endpoint": "e", "remote_addr": "10.0.0.1", "user_agent": "ua", "message": "m",
            "code": 200, "started_at": ts("2021-06-01 00:00:00"), "ended_at": ts("2021-06-01 00:00:01.2345678"),
            "uri_params": {}, "json_params": {"card": "x", "keep": "y"}}
    rows = [
        {**base, "record_id": 1, "path": "/a", "host": "h:5000", "status": 200, "request_id": "",
         "headers": {"Authorization": "placeholder", "X-Forwarded-For": "1.2.3.4"}},
        {**base, "record_id": 2, "path": "/b", "host": "h", "status": 404, "request_id": "rid", "correlation_id": "c",
         "headers": {"X-Request-Id": "hdr"}},
        {**base, "record_id": 3, "path": "/static/x.css", "host": "h", "status": 200, "request_id": "", "headers": {}},
        {**base, "record_id": 4, "path": "/favicon.ico", "host": "h", "status": 200, "request_id": "", "headers": {}},
        {**base, "record_id": 5, "path": "/c", "host": "h", "status": 500, "request_id": "r5", "headers": {}},
    ]
    out = {r["record_id"]: r for r in audit.request_trace_records(table(spark, "access_log", rows), ("card",)).collect()}
    assert set(out) == {1, 2, 5}
    assert (out[1]["level"], out[1]["ip"], out[1]["host"], out[1]["correlation_id"]) == ("INFO", "1.2.3.4", "h", "guest")
    assert "Authorization" not in out[1]["headers"] and out[1]["json_params"] == {"keep": "y"}
    assert out[1]["request_id"] and out[2]["request_id"] == "hdr" and out[5]["request_id"] == "r5"
    assert (out[2]["level"], out[5]["level"]) == ("WARNING", "ERROR")
    assert out[1]["tlapse"] == 1.234567  # timestamps keep microseconds


def test_psp_log_ingest(spark):
    keys = {"ticket_number": "T1", "method": "pay", "tlapse": "0.5", "req": {"a": 1}, "rsp_code": "0", "rsp": None, "level": "INFO"}
    rows = [
        {"record_id": 1, "received_at": ts("2021-06-01 00:00:00"), "body": json.dumps(keys)},
        {"record_id": 1, "received_at": ts("2021-06-01 00:00:00"), "body": json.dumps(keys)},
        {"record_id": 2, "received_at": ts("2021-06-01 00:00:00"), "body": json.dumps({**keys, "tlapse": "n/a"})},
        {"record_id": 3, "received_at": ts("2021-06-01 00:00:00"), "body": json.dumps({**keys, "extra": 1})},
        {"record_id": 4, "received_at": ts("2021-06-01 00:00:00"), "body": '{"ticket_number": "T'},
    ]
    good, bad = audit.psp_log_ingest(table(spark, "psp_calls", rows))
    g = good.collect()
    assert len(g) == 1 and g[0]["tlapse"] == 0.5 and g[0]["rsp"] == "null" and json.loads(g[0]["req"]) == {"a": 1}
    assert sorted(r["record_id"] for r in bad.collect()) == [2, 3, 4]
