"""Physical plans: no Python in the scoring path, no single-task windows, pruned scans."""

from __future__ import annotations

import os

import pytest

from refundlens.operators import cohorts, requests, scoring, signals
from refundlens.plans import sql_reports
from refundlens.sources.tables import read_food_orders, read_refund_events


@pytest.fixture(scope="module")
def orders(spark, sf001):
    return read_food_orders(spark, os.path.join(sf001, "food_orders.parquet"))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        scoring.customer_risk_table,
        scoring.fraud_suspects,
        signals.last_order_context,
        sql_reports.report_repeated_reasons,
        sql_reports.report_city_impact,
    ],
)
def test_core_plans_stay_in_the_jvm_and_prune_columns(orders, build):
    plan = _plan(build(orders))
    assert "EvalPython" not in plan
    assert "Complaint_Text" not in plan
    assert "CartesianProduct" not in plan


def test_scoring_uses_no_window_and_broadcasts_only_the_bounds(orders):
    plan = _plan(scoring.scored_suspects(orders))
    assert "Window" not in plan
    assert "BroadcastNestedLoopJoin" in plan


def test_signal_rollup_uses_hash_aggregation(orders):
    plan = _plan(signals.customer_reason_rollup(orders))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_sliding_window_partitions_by_customer_and_time_slice(spark, sf001):
    events = read_refund_events(spark, os.path.join(sf001, "refund_requests.parquet"))
    plan = _plan(requests.repeat_request_alerts(events))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("Customer_ID" in w for w in windows)
    # The event-level window is keyed by (customer, slice); only the per-slice table is keyed by customer alone.
    assert any("slice" in w for w in windows)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_cohorts_scan_orders_once_for_the_customer_pipeline(orders):
    plan = _plan(cohorts.repeat_offender_cohorts(orders))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    # One scan feeds the customer pipeline, one reads only the order dates for the calendar bounds.
    assert len(scans) == 2
    assert any("ReadSchema: struct<Order_Date:string>" in s for s in scans)
