"""Scenario tests: hand-made subscriptions, each checking one billing rule.

All rows are made up for the tests (see ``rawdata``).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from rawdata import customer, d, event, frames, invoice, line, sub
from revspine.operators import billing, metrics, quality
from revspine.plans.warehouse import Warehouse


def wh_of(spark, **tables):
    return Warehouse(spark, frames(spark, **tables), as_of="2025-12-31")


def daily(wh, sid):
    rows = wh.fct_mrr_daily.where(f"subscription_id = '{sid}'").orderBy("date_day").collect()
    return [(r.date_day.isoformat(), r.daily_status, float(r.mrr)) for r in rows]


def runs_of(rows):
    """Compress day rows into (first day, last day, status, mrr) runs."""
    out = []
    for day, status, mrr in rows:
        if out and out[-1][2] == status and out[-1][3] == mrr:
            out[-1][1] = day
        else:
            out.append([day, day, status, mrr])
    return [tuple(r) for r in out]


def test_monthly_term_gives_31_rows(spark):
    wh = wh_of(spark, raw_subscriptions=[sub("S1", "2025-01-01", cpe="2025-01-31")],
               raw_subscription_events=[event("E1", "S1", "created", "2025-01-01", new="BM")])
    rows = daily(wh, "S1")
    assert len(rows) == 31 and {r[2] for r in rows} == {30.0}


def test_cancel_day_has_a_zero_row(spark):
    wh = wh_of(spark, raw_subscriptions=[sub("S3", "2025-01-01", status="canceled", canceled="2025-01-20",
                                             cpe="2025-01-31")],
               raw_subscription_events=[event("E1", "S3", "created", "2025-01-01", new="BM"),
                                        event("E2", "S3", "canceled", "2025-01-20")])
    assert runs_of(daily(wh, "S3")) == [("2025-01-01", "2025-01-19", "active", 30.0),
                                        ("2025-01-20", "2025-01-20", "canceled", 0.0)]


def test_null_effective_date_uses_day_of_occurrence(spark):
    wh = wh_of(spark, raw_subscriptions=[sub("S1", "2025-01-01", cpe="2025-01-31")],
               raw_subscription_events=[event("E1", "S1", "paused", "2025-01-10 13:00:00", effective=None),
                                        event("E2", "S1", "resumed", "2025-01-20 08:00:00", effective=None)])
    assert runs_of(daily(wh, "S1")) == [("2025-01-01", "2025-01-09", "active", 30.0),
                                        ("2025-01-10", "2025-01-19", "paused", 0.0),
                                        ("2025-01-20", "2025-01-31", "active", 30.0)]


def test_plan_change_ends_a_pause(spark):
    wh = wh_of(spark, raw_subscriptions=[sub("S1", "2025-01-01", plan="PM", cpe="2025-01-31")],
               raw_subscription_events=[
                   event("E1", "S1", "paused", "2025-01-05"),
                   event("E2", "S1", "plan_changed", "2025-01-10", old="BM", new="PM"),
                   event("E3", "S1", "resumed", "2025-01-20")])
    assert runs_of(daily(wh, "S1")) == [("2025-01-01", "2025-01-04", "active", 60.0),
                                        ("2025-01-05", "2025-01-09", "paused", 0.0),
                                        ("2025-01-10", "2025-01-31", "active", 60.0)]


def test_same_day_status_tie_takes_greatest_event_id(spark):
    # The earlier event (09:00) has the greater id, so it wins despite its time.
    wh = wh_of(spark, raw_subscriptions=[sub("S1", "2025-01-01", cpe="2025-01-31")],
               raw_subscription_events=[event("E9", "S1", "paused", "2025-01-10 09:00:00"),
                                        event("E1", "S1", "resumed", "2025-01-10 18:00:00"),
                                        event("E5", "S1", "resumed", "2025-01-15")])
    segs = {r.status_start_date.isoformat(): r.status for r in wh.status_segments.collect()}
    assert segs["2025-01-10"] == "paused" and segs["2025-01-15"] == "active"


def test_same_day_plan_tie_takes_earliest_change(spark):
    wh = wh_of(spark, raw_subscriptions=[sub("S1", "2025-01-01", plan="BM", cpe="2025-01-31")],
               raw_subscription_events=[
                   event("E1", "S1", "created", "2025-01-01", new="BM"),
                   event("E7", "S1", "plan_changed", "2025-01-10 15:00:00", old="BM", new="BA"),
                   event("E3", "S1", "plan_changed", "2025-01-10 09:00:00", old="BM", new="PM")])
    seg = wh.plan_segments.where("plan_start_date = '2025-01-10'").collect()
    assert [(r.plan_id, r.plan_event_id) for r in seg] == [("PM", "E3")]


def test_last_payment_failure_under_active_snapshot_reads_active(spark):
    wh = wh_of(spark, raw_subscriptions=[sub("S1", "2025-01-01", cpe="2025-01-31")],
               raw_subscription_events=[event("E1", "S1", "payment_failed", "2025-01-20")])
    assert {r[1] for r in daily(wh, "S1")} == {"active"}
    # The audit still sees the open delinquency window with MRR in it.
    audit = quality.audit_delinquent_mrr(wh.fct_mrr_runs, wh.stg_events)
    assert audit.count() == 12


def test_no_events_uses_snapshot_status_and_plan(spark):
    wh = wh_of(spark, raw_subscriptions=[sub("S1", "2025-03-01", plan="PA", status="paused", cpe="2025-03-10")])
    assert runs_of(daily(wh, "S1")) == [("2025-03-01", "2025-03-10", "paused", 0.0)]


def test_cancel_after_spine_end_is_cut(spark):
    # Period end 01-31 defines the spine end; the later cancel date extends coverage past it.
    wh = wh_of(spark, raw_subscriptions=[sub("S1", "2025-01-01", status="canceled", canceled="2025-02-15",
                                             cpe="2025-01-31")])
    rows = daily(wh, "S1")
    assert rows[-1][0] == "2025-01-31" and len(rows) == 31


def test_movements_read_observed_days(spark):
    wh = wh_of(spark, raw_customers=[customer(c) for c in ("A", "B", "C", "D")], raw_subscriptions=[
        sub("SA", "2025-01-15", cust="A", cpe="2025-03-31"),
        sub("SB", "2025-01-01", cust="B", status="canceled", canceled="2025-02-15", cpe="2025-03-31"),
        sub("SC", "2025-01-01", cust="C", status="canceled", canceled="2025-02-01", cpe="2025-03-31"),
        sub("SD", "2025-01-01", cust="D", cpe="2025-03-31"),
    ], raw_subscription_events=[
        event("E1", "SD", "paused", "2025-01-01"), event("E2", "SD", "resumed", "2025-01-10"),
        event("E0", "SB", "created", "2025-01-01", cust="B", new="BM"),
        event("E5", "SC", "created", "2025-01-01", cust="C", new="BM"),
        event("E3", "SB", "canceled", "2025-02-15"), event("E4", "SC", "canceled", "2025-02-01")])
    mv = {(r.customer_id, r.month.isoformat()): r.movement_type for r in wh.mrr_movements.collect()}
    assert mv[("A", "2025-01-01")] == "retained"
    assert mv[("B", "2025-02-01")] == "churn"
    assert mv[("C", "2025-02-01")] == "no_mrr"
    assert mv[("D", "2025-01-01")] == "new"


def test_unknown_plan_earns_zero_and_negative_plan_is_dropped(spark):
    wh = wh_of(spark, raw_subscriptions=[sub("S1", "2025-01-01", plan="GHOST", cpe="2025-01-10"),
                                         sub("S2", "2025-01-01", plan="NEG", cpe="2025-01-10")],
               raw_subscription_events=[event("E1", "S2", "paused", "2025-01-05"),
                                        event("E2", "S2", "resumed", "2025-01-08")])
    assert {r[2] for r in daily(wh, "S1")} == {0.0} and len(daily(wh, "S1")) == 10
    assert runs_of(daily(wh, "S2")) == [("2025-01-05", "2025-01-07", "paused", 0.0)]
    assert quality.audit_negative_mrr(wh.fct_mrr_daily).count() == 0


def test_line_without_header_is_kept(spark):
    wh = wh_of(spark, raw_invoice_lines=[line("L1", "MISSING", "S1", "2025-01-01", "2025-01-31")])
    r = wh.enrich_invoice_lines.collect()
    assert len(r) == 1 and r[0].is_paid_invoice is None and r[0].invoice_status is None
    assert r[0].is_proration_credit is False and r[0].service_days == 30


def test_no_subscriptions_gives_one_day_spine(spark):
    wh = wh_of(spark, raw_subscriptions=[])
    assert [r.date_day for r in wh.date_spine.collect()] == [dt.date(2025, 12, 31)]


def test_upgrade_prorates_and_downgrade_waits_for_term_end(spark):
    wh = wh_of(spark, raw_subscriptions=[sub("S5", "2025-01-01", plan="PM", cpe="2025-01-31"),
                                         sub("S9", "2025-01-01", plan="PM", cpe="2025-01-31")],
               raw_subscription_events=[
                   event("E1", "S5", "created", "2025-01-01", new="BM"),
                   event("E2", "S5", "plan_changed", "2025-01-11", old="BM", new="PM"),
                   event("E3", "S9", "created", "2025-01-01", new="PM"),
                   event("E4", "S9", "plan_changed", "2025-01-10", effective="2025-01-31", old="PM", new="BM")])
    changes = {r.event_id: (r.change_kind, r.applies_date) for r in wh.plan_changes.collect()}
    assert changes == {"E2": ("upgrade", d("2025-01-11")), "E4": ("downgrade", d("2025-01-31"))}
    lines = {r.line_type: (r.plan_id, r.amount, r.service_period_end)
             for r in billing.proration_lines(wh.plan_changes, wh.stg_plans, wh.billing_periods).collect()}
    assert lines == {"proration_credit": ("BM", Decimal("-20.00"), d("2025-01-31")),
                     "proration_charge": ("PM", Decimal("40.00"), d("2025-01-31"))}
    assert runs_of(daily(wh, "S9")) == [("2025-01-01", "2025-01-30", "active", 60.0),
                                        ("2025-01-31", "2025-01-31", "active", 30.0)]
    assert quality.audit_downgrade_timing(wh.fct_mrr_runs, wh.plan_changes, wh.stg_plans).count() == 0


def test_reactivation_restarts_terms(spark):
    wh = wh_of(spark, raw_subscriptions=[sub("S1", "2025-01-01", cpe="2025-03-31")],
               raw_subscription_events=[event("E1", "S1", "canceled", "2025-02-10"),
                                        event("E2", "S1", "reactivated", "2025-03-01", new="BM")])
    terms = [(r.term_index, r.term_start.isoformat(), r.term_end.isoformat())
             for r in wh.billing_periods.orderBy("term_index").collect()]
    assert terms == [(0, "2025-01-01", "2025-01-31"), (1, "2025-01-31", "2025-03-01"),
                     (2, "2025-03-01", "2025-03-31")]


def test_billing_gap_for_an_uninvoiced_term(spark):
    wh = wh_of(spark, raw_subscriptions=[sub("S1", "2025-01-01", cpe="2025-03-02")],
               raw_invoice_lines=[line("L1", "I1", "S1", "2025-01-01", "2025-01-31")])
    gaps = metrics.billing_gaps(wh.fct_mrr_runs, wh.stg_invoice_lines, wh.coverage_periods).collect()
    assert [(g.gap_start.isoformat(), g.gap_end.isoformat(), g.gap_days) for g in gaps] == [
        ("2025-01-31", "2025-03-01", 30)]


def test_prior_close_bridge_balances_and_chains(spark):
    wh = wh_of(spark, raw_customers=[customer("A"), customer("B")], raw_subscriptions=[
        sub("S1", "2025-01-15", cust="A", cpe="2025-04-30"),
        sub("S2", "2025-02-01", cust="B", status="canceled", canceled="2025-03-10", cpe="2025-04-30")],
        raw_subscription_events=[event("E0", "S2", "created", "2025-02-01", cust="B", new="BM"),
                                 event("E1", "S2", "canceled", "2025-03-10")])
    rows = metrics.mrr_bridge(wh.mrr_movements_prior_close).orderBy("month").collect()
    prev_close = Decimal("0.00")
    for r in rows:
        assert r.opening_mrr == prev_close
        assert r.opening_mrr + r.new_mrr + r.expansion_mrr + r.contraction_mrr + r.churn_mrr == r.closing_mrr
        prev_close = r.closing_mrr
    assert [r.month.isoformat() for r in rows] == ["2025-01-01", "2025-02-01", "2025-03-01", "2025-04-01"]


def test_current_state_ignores_future_changes_and_clears_cancel_on_reactivation(spark):
    wh = wh_of(spark, raw_subscription_events=[
        event("E1", "S1", "created", "2025-01-01", new="BM"),
        event("E2", "S1", "canceled", "2025-02-01"),
        event("E3", "S1", "reactivated", "2025-03-01", new="BM"),
        event("E4", "S1", "plan_changed", "2025-12-20", effective="2026-01-19", old="BM", new="PM")])
    r = billing.current_state(wh.stg_events, "2025-12-31").collect()[0]
    assert (r.status, r.plan_id, r.canceled_at) == ("active", "BM", None)


@pytest.mark.parametrize("parts", [3, 11])
def test_results_do_not_depend_on_partitioning(spark, data_root, parts):
    import os
    base = Warehouse.from_path(spark, os.path.join(data_root, "sf0.001"))
    expected = sorted(base.customer_mrr_monthly.collect())
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        again = Warehouse.from_path(spark, os.path.join(data_root, "sf0.001"))
        assert sorted(again.customer_mrr_monthly.collect()) == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_proration_rounds_half_cent_ties_away_from_zero(spark):
    from rawdata import PLANS
    # A made-up legacy plan at 9.99: 5 of 30 days remaining gives exactly 1.665.
    legacy = dict(PLANS[0], plan_id="LG", plan_name="Legacy", price_per_period=Decimal("9.99"),
                  mrr_equivalent=Decimal("9.99"))
    wh = wh_of(spark, raw_plans=PLANS + [legacy],
               raw_subscriptions=[sub("S1", "2025-01-01", plan="BM", cpe="2025-01-31")],
               raw_subscription_events=[event("E1", "S1", "created", "2025-01-01", new="LG"),
                                        event("E2", "S1", "plan_changed", "2025-01-26", old="LG", new="BM")])
    lines = {r.line_type: r.amount
             for r in billing.proration_lines(wh.plan_changes, wh.stg_plans, wh.billing_periods).collect()}
    assert lines == {"proration_credit": Decimal("-1.67"), "proration_charge": Decimal("5.00")}


def test_cancel_then_reactivate_mrr(spark):
    wh = wh_of(spark, raw_subscriptions=[sub("S13", "2025-01-01", cpe="2025-03-31")],
               raw_subscription_events=[event("E1", "S13", "created", "2025-01-01", new="BM"),
                                        event("E2", "S13", "canceled", "2025-02-10"),
                                        event("E3", "S13", "reactivated", "2025-03-01", new="BM")])
    assert runs_of(daily(wh, "S13")) == [("2025-01-01", "2025-02-09", "active", 30.0),
                                         ("2025-02-10", "2025-02-28", "canceled", 0.0),
                                         ("2025-03-01", "2025-03-31", "active", 30.0)]
    assert quality.audit_reactivation_mrr(wh.fct_mrr_runs, wh.stg_events).count() == 0


def test_failed_payment_then_recovery_mrr(spark):
    wh = wh_of(spark, raw_subscriptions=[sub("S14", "2025-01-01", cpe="2025-03-02")],
               raw_subscription_events=[event("E1", "S14", "created", "2025-01-01", new="BM"),
                                        event("E2", "S14", "payment_failed", "2025-01-31"),
                                        event("E3", "S14", "payment_recovered", "2025-02-10")])
    assert runs_of(daily(wh, "S14")) == [("2025-01-01", "2025-01-30", "active", 30.0),
                                         ("2025-01-31", "2025-02-09", "delinquent", 0.0),
                                         ("2025-02-10", "2025-03-02", "active", 30.0)]
    assert sum(r[2] for r in daily(wh, "S14")) == 1530.0
    assert quality.audit_delinquent_mrr(wh.fct_mrr_runs, wh.stg_events).count() == 0


@pytest.mark.parametrize("start,change,period_end,credit,charge,split", [
    ("2025-01-01", "2025-04-01", "2025-12-27", "-225.00", "450.00", "2025-03-31"),
    ("2025-02-10", "2025-06-10", "2026-02-05", "-200.00", "400.00", "2025-06-09"),
])
def test_annual_upgrade_prorates_rest_of_term(spark, start, change, period_end, credit, charge, split):
    wh = wh_of(spark, raw_subscriptions=[sub("SA", start, plan="PA", cpe=period_end)],
               raw_subscription_events=[event("E1", "SA", "created", start, new="BA"),
                                        event("E2", "SA", "plan_changed", change, old="BA", new="PA")])
    lines = {r.line_type: (r.amount, r.service_period_start, r.service_period_end)
             for r in billing.proration_lines(wh.plan_changes, wh.stg_plans, wh.billing_periods).collect()}
    assert lines == {"proration_credit": (Decimal(credit), d(change), d(period_end)),
                     "proration_charge": (Decimal(charge), d(change), d(period_end))}
    assert runs_of(daily(wh, "SA")) == [(start, split, "active", 25.0), (change, period_end, "active", 50.0)]


def test_invoice_total_audit_rules(spark):
    invoices = [invoice("I1", "S1", "2025-01-01", paid="2025-01-02", total="25.00"),   # lines 30 - 5: passes
                invoice("I2", "S1", "2025-02-01", paid="2025-02-02", total="30.00"),   # lines 30 - 5: off by 5
                invoice("I3", "S1", "2025-03-01", paid="2025-03-02", total="10.00")]   # no lines: off by 10
    empty_total = dict(invoice("I4", "S1", "2025-04-01"), total_amount=None)            # null total: skipped
    lines = [line("L1", "I1", "S1", "2025-01-01", "2025-01-31"),
             line("L2", "I1", "S1", "2025-01-01", "2025-01-31", amount="-5.00", ltype="adjustment"),
             line("L3", "I2", "S1", "2025-02-01", "2025-03-03"),
             line("L4", "I2", "S1", "2025-02-01", "2025-03-03", amount="-5.00", ltype="adjustment"),
             line("L5", "I2", "S1", "2025-02-01", "2025-03-03", amount=None, ltype="adjustment"),
             line("L9", "GONE", "S1", "2025-02-01", "2025-03-03")]                     # header missing
    wh = wh_of(spark, raw_invoices=invoices + [empty_total], raw_invoice_lines=lines + [lines[0]])
    got = {r.invoice_id: (r.invoice_total, r.lines_total, r.diff)
           for r in quality.audit_invoice_totals(wh.stg_invoices, wh.stg_invoice_lines).collect()}
    assert got == {"I2": (Decimal("30.00"), Decimal("25.00"), Decimal("5.00")),
                   "I3": (Decimal("10.00"), Decimal("0.00"), Decimal("10.00"))}


def test_quality_report_statuses(spark):
    # Made-up customers: one repeated id, one missing segment.
    raw = frames(spark, raw_customers=[customer("A"), customer("A"), customer("B", segment=None), customer("C")])
    cust = raw["raw_customers"]
    report = {r.rule_id: (r.failures, r.status) for r in quality.quality_report([
        ("ids_unique", quality.check_unique(cust, "customer_id"), "error"),
        ("segment_present", quality.check_not_null(cust, "customer_segment"), "warn"),
        ("country_accepted", quality.check_accepted_values(cust, "country", ["DE"]), None),
    ]).collect()}
    assert report == {"ids_unique": (1, "error"), "segment_present": (1, "warn"), "country_accepted": (0, "pass")}
