"""Latency percentiles stay within their rank-error bound of the exact order statistics."""

from __future__ import annotations

from collections import defaultdict

from paycurrent.operators import audit
from paycurrent.sources.tables import Tables


def within_rank(values: list[float], q: float, got: float) -> bool:
    """True when ``got`` is a value of the group at a 1-based rank r with |r - q n| <= 0.01 n + 1."""
    xs = sorted(values)
    n = len(xs)
    ranks = [i + 1 for i, x in enumerate(xs) if x == got]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def check(groups: dict, rows, key) -> None:
    for r in rows:
        vals = groups[key(r)]
        assert r["n"] == len(vals)
        assert r["max_tlapse"] == max(vals)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert within_rank(vals, q, r[col]), (key(r), col)


def test_psp_latency_percentiles(spark, sf_medium):
    good, _ = audit.psp_log_ingest(Tables(spark, sf_medium).psp_calls)
    groups = defaultdict(list)
    for r in good.collect():
        groups[(r["method"], r["rsp_code"])].append(r["tlapse"])
    rows = audit.psp_latency_quantiles(good).collect()
    assert len(rows) == len(groups)
    check(groups, rows, lambda r: (r["method"], r["rsp_code"]))


def test_request_latency_percentiles(spark, sf_medium):
    traces = audit.request_trace_records(Tables(spark, sf_medium).access_log)
    groups = defaultdict(list)
    errors = defaultdict(int)
    for r in traces.collect():
        groups[(r["function"], r["level"])].append(r["tlapse"])
        errors[(r["function"], r["level"])] += int(r["status"] == 200 and r["code"] != 200)
    rows = audit.request_latency_quantiles(traces).collect()
    assert len(rows) == len(groups)
    check(groups, rows, lambda r: (r["function"], r["level"]))
    assert all(r["business_errors"] == errors[(r["function"], r["level"])] for r in rows)
