"""Physical-plan shape: pushdown, pruning, no Python in hot paths, no cartesian
products, group limits before shuffles."""

from __future__ import annotations

import pytest

from lakeloom.plans import feeds, landing, reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_limits_before_the_shuffle(spark, sf001):
    p = plan_of(reports.run_newest_lines(spark, sf001))
    assert "WindowGroupLimit" in p
    assert p.index("WindowGroupLimit") != p.rindex("WindowGroupLimit") or "Partial" in p


def test_reports_read_only_needed_columns(spark, sf001):
    p = plan_of(reports.run_daily_log_counts(spark, sf001))
    schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert "_host" not in schema and "_line" in schema and "_ts" in schema


@pytest.mark.parametrize("run", [
    reports.run_account_sessions, reports.run_top_uris_per_day, reports.run_webhook_net_flow_daily,
    reports.run_request_id_reuse, reports.run_busiest_accounts_per_day,
    landing.run_pending_files, landing.run_ledger_audit, feeds.run_statement_webhook_match,
    feeds.run_orders_with_returns, feeds.run_return_rate_by_state])
def test_no_cartesian_and_no_python(spark, sf001, run):
    p = plan_of(run(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in p


def test_aggregations_combine_before_shuffle(spark, sf001):
    p = plan_of(reports.run_webhook_events(spark, sf001))
    assert p.count("HashAggregate") + p.count("ObjectHashAggregate") + \
        p.count("SortAggregate") >= 2


def test_heavy_hitter_threshold_is_a_scalar_subquery(spark, sf001):
    p = plan_of(reports.run_approx_top_uris(spark, sf001))
    assert "Subquery" in p and "CartesianProduct" not in p


def test_sessions_move_requests_once(spark, sf001):
    out = reports.run_account_sessions(spark, sf001)
    out.collect()
    final = out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("FileScan parquet") == 1
    assert "ReusedExchange" in final


def test_lid_dedup_combines_before_the_shuffle(spark, sf001):
    p = plan_of(reports.run_dedup_logs_by_lid(spark, sf001))
    assert p.count("FileScan parquet") == 1 and p.count("Exchange") == 1
    above, below = p.split("Exchange")
    assert "Aggregate" in above and "partial_min" in below
