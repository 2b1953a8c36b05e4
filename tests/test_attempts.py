"""The history of card attempts against a comparison of all pairs. The attempts are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from paycurrent.operators.attempts import attempt_history

SCHEMA = "event_id bigint, ticket_number string, at timestamp_ntz, rejected bigint, email string, device string, ip string"


def test_history_equals_all_pairs(spark):
    rng = random.Random(3)
    start = dt.datetime(2021, 6, 1)
    rows = [
        (i, rng.choice(["t1", "t2", None]), start + dt.timedelta(minutes=rng.choice([0, 5, 10, 30]) + 60 * rng.randrange(8)), rng.randrange(2),
         rng.choice(["a", "b", "c", None]), rng.choice(["d1", "d1", "d2", "", None]), rng.choice(["10.0.0.1", "10.0.0.2", None]))
        for i in range(150)
    ]

    def before(row, column):
        if not row[column]:
            return 0, 0, 0
        past = [r for r in rows if r[column] == row[column] and (r[2], r[0]) < (row[2], row[0]) and r[2] >= row[2] - dt.timedelta(hours=2)]
        return len(past), sum(r[3] for r in past), len({r[4] for r in past} - {None})

    want = sorted((r[0], r[1], *before(r, 5), *before(r, 6)) for r in rows)
    attempts = spark.createDataFrame(rows, SCHEMA)
    assert sorted(tuple(r) for r in attempt_history(attempts, hours=2).collect()) == want
    assert attempt_history(attempts.limit(0)).count() == 0
