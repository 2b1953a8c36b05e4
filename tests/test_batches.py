"""Stored batches: nothing lost, nothing stale, and later batches see earlier changes.

The ledgers, requests and buyers below are made up for the tests.
"""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import table, ts
from paycurrent.functions.text import receipt_date
from paycurrent.functions.timeutil import local_text
from paycurrent.operators import audit, lifecycle
from paycurrent.plans import commands, links, refresh, reports
from paycurrent.schemas import TABLES
from paycurrent.sources.store import Batch, data_root

TICKET = "210601000000000001"


def request(event_id, path, body, at="2021-06-01 00:00:05"):
    return {"event_id": event_id, "received_at": ts(at), "event_ts": ts(at), "method": "POST", "path": path,
            "body": body if body is None or isinstance(body, str) else json.dumps(body)}


def callback(event_id, ticket, name="Ana Gil", email=None, **more):
    body = {"tn": ticket, "code": 200, "ldigits": "1234", "approval_code": "A1", "psp_id": 1,
            "buyer": {"name": name, "email": email, "phone": "1"}, "buyer_fingerprint": {},
            "psp_outcome": {"receipt_code": "R"}, "merchant": {"code": "c", "terminal": "t"}}
    return request(event_id, "/paylink/card-callback", body, **more)


def write(spark, folder, **rows):
    for name in TABLES:
        table(spark, name, rows.get(name, [])).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def ledger_row(ticket, status=9, **more):
    return {"ticket_number": ticket, "merchant_id": 1, "user_id": 1, "status_id": status, "amount_due": None,
            "created_at": ts("2021-06-01 00:00:00"), "ticket_expires_at": ts("2021-06-02 00:00:00")} | more


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="data-", dir="/tmp")


def test_a_settlement_sees_the_approval_of_the_batch_before(spark, store, folder):
    from paycurrent.sources import requests as rq

    second = TICKET[:-1] + "2"
    write(spark, folder, ledger=[ledger_row(TICKET), ledger_row(second)], buyers=[{"id": 7, "active": True}])
    for name, rows in {
        "day1": [callback(1, TICKET, email="a@example.com") | {"path": rq.CARD_CALLBACK}],
        "day2": [callback(3, second, email="b@example.com") | {"path": rq.CARD_CALLBACK}],
        "day3": [request(2, rq.SETTLE, {"ticket_number": TICKET, "status_id": 16, "notes": "", "sys_user_id": 5})],
    }.items():
        table(spark, "requests", rows).write.parquet(f"{folder}/{name}")
    steps = [Batch(f"{store}/series", f"b{i}", f"{folder}/day{i}") for i in (1, 2, 3)]
    made = [commands.card_callbacks_job(spark, folder, s).first()["customer_id"] for s in steps[:2]]
    assert made == [8, 9]
    for _ in range(2):  # a retry changes nothing
        settled = commands.settle_job(spark, folder, steps[2]).first()
        assert (settled["code"], settled["status_id"]) == (200, 16)
    alone = commands.settle_job(spark, folder, Batch(f"{store}/other", "b1", f"{folder}/day3")).first()
    assert alone["code"] == 300


def test_reports_follow_the_data(spark, store, folder):
    write(spark, folder, ledger=[ledger_row(TICKET, 15)], merchants=[{"id": 1, "name": "m", "active": True}])
    assert refresh.merchant_reports_refresh(spark, folder).first()["payable_count"] == 1
    table(spark, "ledger", [ledger_row(TICKET, 15), ledger_row(TICKET[:-1] + "2", 15)]).write.mode("overwrite").parquet(
        f"{folder}/ledger.parquet"
    )
    assert refresh.merchant_reports_refresh(spark, folder).first()["payable_count"] == 2


def test_stored_ledger_has_a_folder_per_month(spark, store, folder):
    write(spark, folder, ledger=[ledger_row(TICKET), ledger_row("210501000000000001", created_at=ts("2021-05-01 00:00:00"))])
    for _ in range(2):
        links.ledger_append_job(spark, folder)
    stored = spark.read.parquet(f"{data_root(spark, folder)}/ledger")
    assert stored.count() == 2
    months = {r[0].split("created_month=")[1][:7] for r in stored.select(F.input_file_name()).collect()}
    assert months == {"2021-05", "2021-06"}


def test_blank_buyer_names_are_refused(spark, store, folder):
    from paycurrent.sources import requests as rq

    names = ["Ana  Gil", "\t  ", ""]
    write(spark, folder, ledger=[ledger_row(TICKET)], buyers=[{"id": 7, "active": True}],
          requests=[callback(i, TICKET, n) | {"path": rq.CARD_CALLBACK} for i, n in enumerate(names)])
    r = commands.resolve_customers_report(spark, folder).collect()
    assert [(x["event_id"], x["first_name"], x["last_name"], x["customer_id"]) for x in r] == [(0, "Ana", "Gil", 8)]


def test_invalid_requests_are_set_aside(spark, store, folder):
    write(spark, folder, requests=[request(1, "/x", "{"), request(2, "/x", "{}")])
    assert reports.validated_requests(spark, folder).count() == 2
    kept = spark.read.parquet(f"{data_root(spark, folder)}/quarantine/requests").collect()
    assert [(r["event_id"], r["code"]) for r in kept] == [(1, 100)]


def test_payout_tokens_use_letters_of_both_cases(spark):
    tokens = [r[0] for r in spark.range(3000).select(lifecycle.payout_token(F.col("id"))).collect()]
    assert len(set(tokens)) == 3000 and all(len(t) == 10 and t.isalnum() for t in tokens)
    assert len(set("".join(tokens))) == 62


def test_time_text_does_not_depend_on_the_session_zone(spark):
    # 02:30 on that day does not exist in New York.
    t = spark.createDataFrame([(ts("2021-03-14 07:30:00"),)], "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = t.select(local_text("t"), receipt_date("t"), audit.iso_text(F.col("t") - F.expr("interval 5 hours"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == ("2021-03-14 02:30:00", "14 marzo 2021 a las 02:30 a.m", "2021-03-14T02:30:00")
