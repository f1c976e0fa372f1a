"""Reports across billing, plans and history against plain Python over the collected inputs."""

from __future__ import annotations

import calendar
import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from rawdata import event, frames, invoice, line, sub
from revspine.operators import accounting, billing, metrics, quality
from revspine.plans import jobs
from revspine.plans.warehouse import Warehouse

AS_OF = dt.date(2025, 12, 31)
CENT = Decimal("0.01")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def path(request, data_root):
    return os.path.join(data_root, request.param)


def bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def later(month: dt.date, n: int) -> dt.date:
    at = month.year * 12 + month.month - 1 + n
    return dt.date(at // 12, at % 12 + 1, 1)


def test_retention_follows_daily_mrr(spark, path):
    wh = Warehouse.from_path(spark, path)
    mrr = {(r.customer_id, r.date_day): r.customer_mrr for r in wh.customer_mrr_daily.collect()}
    end = lambda m: m.replace(day=calendar.monthrange(m.year, m.month)[1])
    want = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for r in wh.first_paid.collect():
        m = r.first_paid_month
        if m is None or end(later(m, 12)) > AS_OF:
            continue
        a, b = mrr.get((r.customer_id, end(m)), 0), mrr.get((r.customer_id, end(later(m, 12))), 0)
        if a > 0:
            parts = (1, a, b - a if b > a else 0, b - a if 0 < b < a else 0, -a if b == 0 else 0, b)
            want[m] = [x + y for x, y in zip(want[m], parts)]
    got = jobs.net_dollar_retention_by_cohort(spark, path).collect()
    assert {r.cohort_month: list(r[1:7]) for r in got} == dict(want)
    assert all(r.net_dollar_retention == pytest.approx(float(r.end_mrr / r.start_mrr)) for r in got)


def test_funnel_counts_first_terms_only(spark, path):
    wh = Warehouse.from_path(spark, path)
    months = {r.plan_id: r.billing_period_months for r in wh.stg_plans.collect()}
    segments, marks = defaultdict(list), defaultdict(set)
    for r in wh.plan_segments.collect():
        segments[r.subscription_id].append(r)
    for r in wh.plan_changes.collect():
        marks[r.subscription_id].add((r.change_kind, r.requested_date))
    for r in wh.stg_events.where("is_churn_event").collect():
        marks[r.subscription_id].add(("cancel", r.effective_date or (r.occurred_at and r.occurred_at.date())))
    want = defaultdict(lambda: [0] * 5)
    for c in wh.coverage_periods.collect():
        plan = [s.plan_id for s in segments[c.subscription_id] if s.plan_start_date <= c.start_date
                and (s.plan_end_date is None or c.start_date < s.plan_end_date)]
        if plan and plan[0] in months:
            m = months[plan[0]]
            stop = c.start_date + dt.timedelta(3 * (360 if m == 12 else 30 * m))
            seen = {k for k, day in marks[c.subscription_id] if day and c.start_date <= day < stop}
            row = (1, stop - dt.timedelta(1) <= AS_OF, "upgrade" in seen, "downgrade" in seen, "cancel" in seen)
            want[plan[0]] = [x + y for x, y in zip(want[plan[0]], row)]
    got = jobs.plan_change_funnel(spark, path).collect()
    assert {r.plan_id: list(r[1:6]) for r in got} == dict(want)


def test_reconciliation_lists_every_difference(spark, path):
    wh = Warehouse.from_path(spark, path)
    status = {(r.subscription_id, r.date_day): r.daily_status for r in wh.status_daily.collect()}
    expected, billed = defaultdict(Decimal), defaultdict(Decimal)
    for r in jobs.recurring_charge_lines(spark, path).collect():
        if status.get((r.subscription_id, r.service_period_start)) != "canceled":
            expected[r.subscription_id, "recurring_charge", r.service_period_start] += r.amount or 0
    day = {r.event_id: r.effective_date for r in wh.stg_events.collect()}
    moved = [(r.event_id, r.subscription_id, r.old_plan_id, r.new_plan_id, r.change_kind, r.requested_date,
              day[r.event_id] or r.applies_date) for r in wh.plan_changes.collect()]
    changes = spark.createDataFrame(moved, wh.plan_changes.schema)
    for r in billing.proration_lines(changes, wh.stg_plans, wh.billing_periods).collect():
        expected[r.subscription_id, r.line_type, r.service_period_start] += r.amount or 0
    for r in wh.stg_invoice_lines.collect():
        if r.line_type in accounting.RECONCILED_TYPES:
            billed[r.subscription_id, r.line_type, r.service_period_start] += r.amount or 0
    want = {}
    for key in expected.keys() | billed.keys():
        e, b = expected.get(key, Decimal(0)), billed.get(key, Decimal(0))
        outcome = "missing" if key not in billed else "unexpected" if key not in expected else "amount_differs"
        if outcome != "amount_differs" or abs(e - b) > CENT:
            want[key] = (outcome, e, b, b - e)
    assert {tuple(r[:3]): tuple(r[3:]) for r in jobs.reconcile_billing(spark, path).collect()} == want


def test_revenue_is_earned_by_day(spark, path):
    wh = Warehouse.from_path(spark, path)
    issued = {r.invoice_id: r.issued_at.date().replace(day=1) for r in wh.stg_invoices.where("is_paid").collect()}
    billed, earned = defaultdict(Decimal), defaultdict(Decimal)
    for r in wh.stg_invoice_lines.where("amount is not null").collect():
        if r.invoice_id not in issued:
            continue
        billed[issued[r.invoice_id]] += r.amount
        days, month, before = (r.service_period_end - r.service_period_start).days, r.service_period_start.replace(day=1), Decimal(0)
        if days <= 0:
            earned[month] += r.amount
        while days > 0 and month < r.service_period_end:
            served = min((later(month, 1) - r.service_period_start).days, days)
            now = (r.amount * served / days).quantize(CENT, ROUND_HALF_UP)
            earned[month] += now - before
            month, before = later(month, 1), now
    rows = jobs.revenue_recognition(spark, path).orderBy("month").collect()
    balance, month = Decimal(0), min(billed.keys() | earned.keys())
    for r in rows:
        balance += billed[month] - earned[month]
        assert tuple(r) == (month, billed[month], earned[month], balance)
        month = later(month, 1)
    assert balance == 0 and month > max(billed.keys() | earned.keys())


def test_snapshot_conflicts_by_hand(spark):
    raw = frames(spark, raw_subscriptions=[sub("S1", "2025-01-01"), sub("S2", "2025-01-01", status="canceled"),
                                           sub("S3", "2025-01-01", plan="PM"), sub("S4", "2025-01-01")],
                 raw_subscription_events=[event(f"E{i}", f"S{i}", "created", "2025-01-01", new="BM") for i in (1, 2, 3, 5)])
    wh = Warehouse(spark, raw)
    found = quality.audit_snapshot_state(wh.stg_subscriptions, billing.current_state(wh.stg_events, AS_OF))
    assert {r[0]: r[1] for r in found.collect()} == {
        "S2": "status_differs", "S3": "plan_differs", "S4": "missing_events", "S5": "missing_snapshot"}


def test_recognition_by_hand(spark):
    """30.00 over 10 January and 20 February days, an odd cent split, and a line without service days."""
    raw = frames(spark, raw_invoices=[invoice("I1", "S1", "2025-01-22", paid="2025-01-23"), invoice("I2", "S1", "2025-03-01", "open")],
                 raw_invoice_lines=[line("L1", "I1", "S1", "2025-01-22", "2025-02-21"), line("L2", "I1", "S1", "2025-01-31", "2025-02-03", "0.10"),
                                    line("L3", "I1", "S1", "2025-04-05", "2025-04-05", "7.00"), line("L4", "I2", "S1", "2025-03-01", "2025-03-31")])
    wh = Warehouse(spark, raw)
    paid = accounting.paid_lines(wh.stg_invoice_lines, wh.stg_invoices)
    got = accounting.revenue_by_month(paid, accounting.recognition_schedule(paid)).orderBy("month").collect()
    assert [(r.month.month, *map(str, r[1:])) for r in got] == [
        (1, "37.10", "10.03", "27.07"), (2, "0.00", "20.07", "7.00"), (3, "0.00", "0.00", "7.00"), (4, "0.00", "7.00", "0.00")]


def test_a_plan_without_a_period_has_no_terms(spark):
    from rawdata import PLANS
    odd = dict(PLANS[0], plan_id="ZERO", billing_period_months=0)
    raw = frames(spark, raw_plans=[*PLANS, odd], raw_subscriptions=[sub("S1", "2025-01-01", plan="ZERO"), sub("S2", "2025-12-01")],
                 raw_subscription_events=[event("E1", "S1", "plan_changed", "2025-02-01", old="ZERO", new="PM")])
    wh = Warehouse(spark, raw)
    assert {r.subscription_id for r in wh.billing_periods.collect()} == {"S2"}
    assert billing.proration_lines(wh.plan_changes, wh.stg_plans, wh.billing_periods).count() == 0
    assert metrics.plan_change_funnel(wh.coverage_periods, wh.plan_segments, wh.stg_plans, wh.plan_changes, wh.stg_events, AS_OF).count() == 2
