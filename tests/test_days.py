"""Series of batches that create, price, pay and settle links. The requests and tables are made up for the tests."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from helpers import table, ts
from paycurrent.plans import commands, links
from paycurrent.schemas import TABLES
from paycurrent.sources import requests as rq
from paycurrent.sources.store import Batch, data_root
from paycurrent.sources.tables import Tables

PLAN = {"agreement_id": 1, "country_id": 1, "active": True, "unit_duration": "d", "duration_per_link": 9, "apply_iva": False,
        "juridical_person": False, "max_amount_per_link": Decimal(1000), "rate": Decimal(0), "fixed_charge": Decimal(0)}


def request(event_id, path, body, at):
    return {"event_id": event_id, "received_at": ts(at), "event_ts": ts(at), "method": "POST", "path": path, "body": json.dumps(body)}


def link(event_id, at, amount=100):
    body = {"merchant_id": 1, "source": 1, "amount": amount, "vat_id": 1, "cost_buyer": 0, "fingerprint": "{}", "user_id": 1, "description": "x"}
    return request(event_id, rq.GENERATE_V2, body, at)


def confirmation(event_id, ticket, at):
    return request(event_id, f"{rq.CONFIRM}/{ticket}", {"code": "0", "weft": {"cardAuthInfo": {"approvalCode": "A1"}}}, at)


@pytest.fixture
def folder(spark, tmp_path):
    rules = [{"kind": "tax_rule", "id": 1, "code": c, "active": True, "rate": Decimal(0)} for c in
             ("default_vat", "fee_vat", "consumption", "retefuente", "reteiva", "reteica")]
    rows = {
        "plans": [PLAN | {"id": 1}, PLAN | {"id": 2, "fixed_charge": Decimal(7)}],
        "profiles": [{"profile_id": 1, "merchant_id": 1, "charging_mode_id": 1, "status_id": 2, "created_at": ts("2021-01-01")}],
        "merchants": [{"id": 1, "name": "m", "active": True, "country_id": 1}],
        "lookups": [*rules, {"kind": "vat_rate", "id": 1, "active": True, "rate": Decimal(0)}, {"kind": "country", "id": 1, "name": "c", "active": True, "ref_id": 1}],
    }
    for name in TABLES:
        table(spark, name, rows.get(name, [])).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def feed(spark, folder, name, *rows):
    table(spark, "requests", list(rows)).write.parquet(f"{folder}/{name}")
    return f"{folder}/{name}"


def test_a_link_is_created_paid_and_settled_in_three_batches(spark, store, folder):
    first = Batch(f"{store}/series", "1", feed(spark, folder, "day1", link(1, "2021-06-01 10:00:00")))
    ticket = links.create_links_job(spark, folder, batch=first).first()["ticket_number"]
    second = Batch(f"{store}/series", "2", feed(spark, folder, "day2", confirmation(2, ticket, "2021-06-02 10:00:00")))
    assert commands.psp_confirmations_job(spark, folder, second).first()["status_id"] == 14
    body = {"ticket_number": ticket, "status_id": 16, "notes": "", "sys_user_id": 5}
    third = Batch(f"{store}/series", "3", feed(spark, folder, "day3", request(3, rq.SETTLE, body, "2021-06-03 10:00:00")))
    row = commands.settle_job(spark, folder, third).first()
    assert (row["code"], row["status_id"]) == (200, 16)


def test_history_names_the_tickets_that_were_created(spark, store, folder):
    for event in (9, 8):  # two links in one second, the later one with the lower event id
        table(spark, "requests", [link(event, "2021-06-01 10:00:00")]).write.mode("overwrite").parquet(f"{folder}/requests.parquet")
        made = links.create_links_job(spark, folder).first()
        logged = commands.status_log_append_job(spark, folder).first()
        assert (logged["event_id"], logged["ticket_number"]) == (event, made["ticket_number"])
    stored = spark.read.parquet(f"{data_root(spark, folder)}/status_log_events")
    assert stored.select("ticket_number").distinct().count() == 2
