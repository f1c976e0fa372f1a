"""A subscription with a huge event log and a row delivered thousands of times.

All rows are made up for the test. The history, audit and monthly queries
must still equal the day-by-day reference SQL.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from compare import diff, duck, rows_of_spark, rows_of_sql
from rawdata import customer, event, frames, invoice, line, sub
from revspine.operators.reference_sql import ORACLE_SQL
from revspine.plans import jobs

QUERIES = ["status_segments", "plan_segments", "contract_mrr_daily", "customer_mrr_monthly",
           "mrr_movements_prior_close", "audit_pause_mrr", "audit_reactivation_mrr", "audit_delinquent_mrr",
           "billing_gaps", "schedule_plan_changes", "recurring_charge_lines", "dunning_recovery", "current_state",
           "audit_downgrade_timing", "billing_periods", "customer_mrr_daily", "mrr_trend", "mrr_movements",
           "cohort_logo_retention", "cohort_revenue_retention", "mrr_by_segment_monthly", "customer_revenue_snapshot",
           "mrr_as_of", "plan_mix"]


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    rng = random.Random(3)
    base = dt.date(2025, 1, 1)
    kinds = ["paused", "resumed", "canceled", "reactivated", "payment_failed", "payment_recovered", "plan_changed"]
    events, n = [], 0
    for _ in range(3000):
        day = base + dt.timedelta(rng.randint(0, 364))
        kind = rng.choice(kinds)
        stamp = f"{day.isoformat()} {rng.randint(0, 23):02d}:{rng.randint(0, 59):02d}:00"
        old, new = (rng.sample(["BM", "PM", "NEG"], 2) if kind == "plan_changed" else (None, None))
        eff = "same" if rng.random() > 0.1 else None
        events.append(event(f"E{n:07d}", "HOT", kind, stamp, effective=eff, cust="C1", old=old, new=new))
        n += 1
    events += [event("E9999999", "HOT", "paused", "2025-06-01 10:00:00", cust="C1")] * 4000
    subs = [sub("HOT", "2025-01-01", plan="PM", cust="C1", cpe="2025-12-31")]
    for i in range(30):
        sid = f"S{i:03d}"
        start = (base + dt.timedelta(rng.randint(0, 200))).isoformat()
        subs.append(sub(sid, start, plan=rng.choice(["BM", "PM", "BA"]), cust=f"C{i % 7}",
                        cpe=(dt.date.fromisoformat(start) + dt.timedelta(rng.randint(30, 360))).isoformat()))
        events.append(event(f"F{i:04d}", sid, "created", start, cust=f"C{i % 7}", new="BM"))
    # One reseller-like customer owning 200 subscriptions with paid first invoices.
    for i in range(200):
        sid = f"R{i:04d}"
        start = (base + dt.timedelta(rng.randint(0, 300))).isoformat()
        subs.append(sub(sid, start, plan=rng.choice(["BM", "PM", "BA", "PA"]), cust="C0",
                        cpe=(dt.date.fromisoformat(start) + dt.timedelta(rng.randint(20, 400))).isoformat()))
        events.append(event(f"G{i:04d}", sid, "created", start, cust="C0", new="BM"))
        if rng.random() < 0.3:
            stop = (dt.date.fromisoformat(start) + dt.timedelta(rng.randint(5, 60))).isoformat()
            events.append(event(f"H{i:04d}", sid, "canceled", stop, cust="C0"))
    reseller_invoices = [invoice(f"J{i}", f"R{i:04d}", "2025-01-15", paid="2025-01-16", cust="C0") for i in range(5)]
    lines = [line(f"L{i}", f"I{i}", "HOT", (base + dt.timedelta(30 * i)).isoformat(),
                  (base + dt.timedelta(30 * i + 30)).isoformat()) for i in range(0, 12, 2)]
    invoices = [invoice(f"I{i}", "HOT", (base + dt.timedelta(30 * i)).isoformat(), paid=None, status="uncollectible")
                for i in range(0, 12, 2)]
    raw = frames(spark, raw_customers=[customer(f"C{i}") for i in range(7)], raw_subscriptions=subs,
                 raw_subscription_events=events, raw_invoices=invoices + reseller_invoices, raw_invoice_lines=lines)
    out = str(tmp_path_factory.mktemp("hot"))
    for name, df in raw.items():
        df.coalesce(1).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


@pytest.mark.parametrize("name", QUERIES)
def test_hot_subscription_matches_reference(spark, hot_dir, name):
    cols, got = rows_of_spark(getattr(jobs, name)(spark, hot_dir))
    want = rows_of_sql(duck(hot_dir), ORACLE_SQL[name], cols)
    assert got == want, diff(got, want)
