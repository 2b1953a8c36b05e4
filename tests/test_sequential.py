"""Each command job equals applying its commands one at a time, in event order.

The simulations below walk the commands of the sf0.01 feed in plain Python (the
tables are small) and are compared with the Spark jobs' outcomes.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from paycurrent.operators import lifecycle as lc
from paycurrent.operators.views import current_profiles
from paycurrent.sources.tables import Tables


def ledger_state(t: Tables) -> dict:
    return {r["ticket_number"]: r.asDict() for r in t.ledger.collect()}


def test_settlements_one_at_a_time(spark, sf_medium):
    t = Tables(spark, sf_medium)
    cmds = lc.settle_commands(t.requests)
    got = {r["event_id"]: (r["code"], r["status_id"]) for r in lc.settle_transactions(cmds, t.ledger).collect()}
    state = ledger_state(t)
    status = {k: v["status_id"] for k, v in state.items()}
    want = {}
    for c in sorted(cmds.collect(), key=lambda c: (c["event_ts"], c["event_id"])):
        if not c["valid"]:
            want[c["event_id"]] = (100, None)
        elif c["ticket_number"] not in status:
            want[c["event_id"]] = (404, None)
        elif status[c["ticket_number"]] == 14:
            status[c["ticket_number"]] = c["target"]
            want[c["event_id"]] = (200, c["target"])
        else:
            want[c["event_id"]] = (300, status[c["ticket_number"]])
    assert got == want


def test_voids_one_at_a_time(spark, sf_medium):
    t = Tables(spark, sf_medium)
    cmds, replies = lc.void_commands(t.requests), lc.void_replies(t.requests)
    out, _ = lc.void_transactions(cmds, replies, t.ledger)
    got = {r["event_id"]: (r["code"], r["reply_code"], r["status_id"]) for r in out.collect()}
    state = ledger_state(t)
    rep = sorted(replies.collect(), key=lambda r: (r["event_ts"], r["event_id"]))
    want = {}
    for c in sorted(cmds.collect(), key=lambda c: (c["event_ts"], c["event_id"])):
        s = state.get(c["ticket_number"])
        if not c["valid"]:
            want[c["event_id"]] = (100, None, None)
        elif s is None:
            want[c["event_id"]] = (404, None, None)
        elif s["status_id"] != 14 or s["paid_date"] is None:
            want[c["event_id"]] = (300, None, s["status_id"])
        elif s["payment_method_id"] != 1:
            want[c["event_id"]] = (110, None, s["status_id"])
        else:
            nxt = [r for r in rep if r["ticket_number"] == c["ticket_number"]
                   and (r["event_ts"], r["event_id"]) >= (c["event_ts"], c["event_id"])]
            if nxt:
                code = nxt[0]["reply_code"]
                s["status_id"] = 20 if code == 200 else 21 if code == 120 else 22
                want[c["event_id"]] = (200, code, s["status_id"])
            else:
                want[c["event_id"]] = (200, None, 14)
    assert got == want


def test_payouts_one_at_a_time(spark, sf_medium):
    t = Tables(spark, sf_medium)
    orders = lc.payout_orders(t.requests)
    out, moved = lc.request_payouts(orders, t.ledger)
    got = {r["event_id"]: (r["code"], r["tickets"]) for r in out.collect()}
    got_moved = {r["ticket_number"]: r["order_id"] for r in moved.collect()}
    state = ledger_state(t)
    want, want_moved = {}, {}
    for o in sorted(orders.collect(), key=lambda o: (o["event_ts"], o["event_id"])):
        if not o["valid"]:
            want[o["event_id"]] = (100, 0)
            continue
        narrow = o["role_id"] == 4 and o["user_id"] != 0
        n = 0
        for k, s in state.items():
            if s["merchant_id"] == o["merchant_id"] and (not narrow or s["user_id"] == o["user_id"]) and s["status_id"] == 14:
                s["status_id"] = 15
                want_moved[k] = o["event_id"]
                n += 1
        want[o["event_id"]] = (200 if n else 404, n)
    assert got == want and got_moved == want_moved


def test_many_plan_changes_of_one_merchant(spark):
    # Made-up commands: one merchant changes plans all day, and two others hardly ever.
    rng, start = random.Random(5), dt.datetime(2021, 6, 1)
    cmds = [
        (i, start + dt.timedelta(minutes=rng.randrange(1440)), True, rng.choice([1] * 20 + [2, 3]), rng.choice([1, 2, 3, None]), rng.choice([1, 2, 3, 4]), 7)
        for i in range(1500)
    ]
    schema = "event_id bigint, event_ts timestamp_ntz, valid boolean, merchant_id bigint, current_id int, new_id int, agent_id bigint"
    plans = {1: 2, 2: 1}
    current = spark.createDataFrame(list(plans.items()), "merchant_id bigint, charging_mode_id int")
    want = {}
    for event, _, _, merchant, stated, new, _ in sorted(cmds, key=lambda c: (c[1], c[0])):
        fits = stated is not None and plans.get(merchant) == stated
        if fits:
            plans[merchant] = new
        want[event] = (200 if fits else 500, plans.get(merchant))
    changed = lc.change_profiles(spark.createDataFrame(cmds, schema), current)
    assert {r["event_id"]: (r["code"], r["charging_mode_id"]) for r in changed.collect()} == want


def test_plan_changes_one_at_a_time(spark, sf_medium):
    t = Tables(spark, sf_medium)
    cmds = lc.profile_commands(t.requests)
    cur = current_profiles(t.profiles)
    got = {r["event_id"]: (r["code"], r["charging_mode_id"]) for r in lc.change_profiles(cmds, cur).collect()}
    plan = {r["merchant_id"]: r["charging_mode_id"] for r in cur.collect()}
    want = {}
    for c in sorted(cmds.collect(), key=lambda c: (c["event_ts"], c["event_id"])):
        if not c["valid"]:
            want[c["event_id"]] = (100, None)
            continue
        p = plan.get(c["merchant_id"])
        if p is not None and p == c["current_id"]:
            plan[c["merchant_id"]] = c["new_id"]
            want[c["event_id"]] = (200, c["new_id"])
        else:
            want[c["event_id"]] = (500, p)
    assert got == want


def test_outcomes_one_at_a_time(spark, sf_medium):
    t = Tables(spark, sf_medium)
    conf = lc.outcome_codes(lc.confirmation_events(t.requests), t.ledger).filter(F.col("code") == 200)
    cols = ["status_id", "psp_id", "updated_at", "psp_approval_code", "masked_number", "paid_date", "buyer"]
    changes = lc.last_writes(lc.outcome_writes(conf, None), cols)
    got = {r["ticket_number"]: r.asDict() for r in lc.final_values(t.ledger, changes, cols).collect()}
    state = ledger_state(t)
    want = {}
    for e in sorted(conf.collect(), key=lambda e: (e["event_ts"], e["event_id"])):
        s = want.setdefault(e["ticket_number"], {**{c: state[e["ticket_number"]][c] for c in cols}, "events_applied": 0})
        s.update(status_id=14 if e["approve"] else 13, psp_id=1, updated_at=e["event_ts"])
        if e["approve"]:
            s.update(psp_approval_code=e["psp_approval_code"], masked_number=e["masked_number"], paid_date=e["event_ts"])
        if e["has_card"]:
            s["buyer"] = e["buyer"]
        s["events_applied"] += 1
    assert {k: {c: v[c] for c in cols + ["events_applied"]} for k, v in got.items()} == want
