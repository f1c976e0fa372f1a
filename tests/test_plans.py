"""Physical-plan properties: no pairing joins, pruned scans, partition pruning."""

from __future__ import annotations

import inspect
import os

import pytest

from revspine.plans import jobs, warehouse
from revspine.sources.sinks import store

STORING = {"ingest_raw_tables", "export_raw_csv", "build_mrr_daily_fact", "build_star_schema", "build_warehouse",
           "merge_late_events", "quarantine_raw_events", "stream_event_ingest", "stream_current_state"}
PURE = sorted(name for name, fn in vars(jobs).items()
              if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
              and name not in STORING)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE)
def test_no_cartesian_or_nested_loop_join(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_history_scan_reads_only_needed_columns(spark, data_root):
    text = plan_text(jobs.contract_mrr_daily(spark, os.path.join(data_root, "sf0.001")))
    scans = [line for line in text.splitlines() if "raw_subscription_events" in line and "ReadSchema" in line]
    assert scans and all("reason" not in s.split("ReadSchema")[1] for s in scans)


@pytest.mark.parametrize("name", ["mrr_movements_prior_close", "mrr_bridge_prior_close", "quick_ratio_monthly"])
def test_prior_close_movements_join_nothing(spark, data_root, name):
    assert "Join" not in plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))


@pytest.mark.parametrize("name", ["cohort_logo_retention", "cohort_revenue_retention", "mrr_bridge_by_segment",
                                  "mrr_by_segment_monthly", "net_dollar_retention_by_cohort"])
def test_reports_do_not_gather_customers_on_the_driver(spark, data_root, name):
    """However small its files are, the join of monthly figures and customers is a shuffle join."""
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    joins = [line for line in text.splitlines() if "Join [" in line]
    assert "SortMergeJoin [customer_id" in joins[0] or "SortMergeJoin [customer_id" in joins[1], joins


@pytest.mark.parametrize("name", ["mrr_bridge_prior_close", "quick_ratio_monthly", "cohort_revenue_retention"])
def test_histories_do_not_gather_subscriptions_on_the_driver(spark, data_root, monkeypatch, name):
    """Coverage windows meet their histories in a shuffle join, however small the snapshot's files are."""
    plans = []
    monkeypatch.setattr(warehouse, "store", lambda df, path: plans.append(plan_text(df)) or store(df, path))
    getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    assert "SortMergeJoin [subscription_id" in plans[0] and "BroadcastHashJoin [subscription_id" not in plans[0]
