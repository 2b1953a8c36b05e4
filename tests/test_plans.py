"""Physical plans: filters reach the scan, pages keep a group limit, Python stays off the hot path."""

from __future__ import annotations

from paycurrent.operators import activity, balances, backoffice
from paycurrent.sources.tables import Tables


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_cash_flow_filters_reach_parquet(spark, sf_medium):
    t = Tables(spark, sf_medium)
    p = plan(balances.balance_monthly(t.ledger))
    assert "PushedFilters: [IsNotNull(status_id), IsNotNull(paid_date), EqualTo(status_id,16)" in p
    assert "GreaterThanOrEqual(paid_date" in p and "LessThan(paid_date" in p
    assert "ReadSchema: struct<merchant_id:bigint,status_id:int,amount_detail:string,paid_date:timestamp_ntz>" in p


def test_local_date_range_is_a_raw_utc_range(spark, sf_medium):
    t = Tables(spark, sf_medium)
    p = plan(backoffice.payment_statistics(t.ledger, "2021-01-01", "2021-01-31"))
    assert "GreaterThanOrEqual(created_at,2021-01-01T05:00)" in p
    assert "LessThan(created_at,2021-02-01T05:00)" in p


def test_merchant_pages_use_group_limit(spark, sf_medium):
    t = Tables(spark, sf_medium)
    p = plan(activity.activity_summary(t.ledger, t.buyers, t.codes))
    assert "WindowGroupLimit" in p


def test_no_python_in_reports(spark, sf_medium):
    t = Tables(spark, sf_medium)
    for df in (
        balances.merchant_overview(t.ledger, t.buyers, t.merchants),
        activity.latest_payout(t.ledger, t.status_log, t.buyers, t.codes),
        backoffice.latest_transactions(t.ledger, t.merchants, t.codes),
    ):
        p = plan(df)
        assert "EvalPython" not in p and "PythonUDF" not in p


def test_no_cross_or_nested_loop_joins(spark, sf_medium):
    from paycurrent.plans import links, refresh, reports

    jobs = [getattr(reports, n) for n in dir(reports) if n.endswith(("_report", "_transactions", "_ledger", "_requests"))]
    jobs += [links.quote_report, links.preview_report, links.transaction_info_report, refresh.status_history_report]
    for job in jobs:
        p = plan(job(spark, sf_medium))
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p, job.__name__
