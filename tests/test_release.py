"""Marts are released only if every row passes, and readers keep the former version otherwise."""

from __future__ import annotations

import os

import pytest
from compare import duck
from rawdata import event, frames, invoice, line, sub

from revspine.__main__ import main
from revspine.operators.reference_sql import ORACLE_SQL
from revspine.plans import jobs, release
from revspine.plans.warehouse import Warehouse

STATUS = "('active', 'paused', 'canceled', 'delinquent')"
FAULTS = {
    "dim_date": "false", "dim_customer": "false", "dim_plan": "false",
    "dim_subscription": f"current_status not in {STATUS} or not exists (from dim_plan p where p.plan_id = current_plan_id) "
                        "or not exists (from dim_customer c where c.customer_id = m.customer_id)",
    "fct_mrr_daily": f"date_day is null or customer_id is null or mrr is null or mrr < 0 or daily_status not in {STATUS} "
                     "or not exists (from dim_plan p where p.plan_id = m.plan_id)"
                     "or not exists (from dim_subscription s where s.subscription_id = m.subscription_id)",
    "fct_subscription_events": "occurred_at is null or event_type not in ('created', 'canceled', 'paused', 'resumed', 'reactivated', "
                               "'plan_changed', 'payment_failed', 'payment_recovered', 'renewed') "
                               "or not exists (from dim_subscription s where s.subscription_id = m.subscription_id)",
    "fct_invoice_lines": "amount is null or line_type not in ('recurring_charge', 'proration_credit', 'proration_charge', 'adjustment') "
                         "or not exists (from dim_plan p where p.plan_id = m.plan_id)",
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_counts_equal_looking_at_every_row(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    con = duck(path)
    for name in FAULTS:
        con.execute(f"create or replace temp table {name} as {ORACLE_SQL[name]}")
    for row in jobs.release_marts(spark, path).collect():
        key = ", ".join(release.RULES[row["model"]].key)
        want = con.execute(f"select count(*), count(*) filter (coalesce({FAULTS[row['model']]}, false) or n > 1) from "
                           f"(select *, count(*) over (partition by {key}) n from {row['model']}) m").fetchone()
        assert (row["row_count"], row["failing_rows"]) == want and row["released"] == (want[1] == 0), row["model"]


def test_a_mart_held_back_keeps_its_former_version(spark, scratch_dir):
    """Rows made up so that the second delivery has an event of an unknown kind and a second invoice line."""
    def raw(kind: str, lines: int):
        return Warehouse(spark, frames(
            spark, raw_subscriptions=[sub("S1", "2025-01-01", cpe="2025-03-31")],
            raw_subscription_events=[event("E1", "S1", "created", "2025-01-01", new="BM"), event("E2", "S1", kind, "2025-02-01")],
            raw_invoices=[invoice("I1", "S1", "2025-01-01")],
            raw_invoice_lines=[line(f"L{i}", "I1", "S1", "2025-01-01", "2025-01-31") for i in range(lines)]), checkpoint_runs=True)

    assert all(r["released"] for r in release.release_marts(raw("paused", 1), scratch_dir + "/a", "held").collect())
    second = {r["model"]: r["released"] for r in release.release_marts(raw("odd", 2), scratch_dir + "/b", "held").collect()}
    assert [name for name, released in second.items() if not released] == ["fct_subscription_events"]
    assert {r["event_type"] for r in spark.table("held.fct_subscription_events").collect()} == {"created", "paused"}
    assert spark.table("held.fct_invoice_lines").count() == 2


def test_the_run_fails_if_a_test_does(spark, data_root, scratch_dir, capsys):
    source = os.path.join(data_root, "sf0.001")
    assert main(["quality_report", source, scratch_dir + "/report"]) == 1
    assert "failed" in capsys.readouterr().err
