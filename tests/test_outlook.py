"""Survival, committed MRR, receivables, closed books and the catalogue, worked out by hand on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from rawdata import event, frames, invoice, sub

from revspine.operators import accounting, outlook
from revspine.plans import closing
from revspine.plans.warehouse import Warehouse

YEAR_END = dt.date(2025, 12, 31)


def test_running_subscriptions_count_until_last_seen(spark):
    """Ends after 10 and 30 days, one still running after 20: it is at risk at 10 only."""
    raw = frames(spark, raw_subscriptions=[sub("S1", "2025-01-01", canceled="2025-01-11"), sub("S2", "2025-12-11"), sub("S3", "2025-01-01")],
                 raw_subscription_events=[event("E1", "S3", "canceled", "2025-01-31"), event("E2", "S3", "reactivated", "2025-02-01"),
                                          event("E3", "S3", "canceled", "2025-03-01"), event("E4", "S2", "canceled", "2026-01-05")])
    wh = Warehouse(spark, raw)
    got = outlook.subscription_survival(wh.coverage_periods, wh.plan_segments, wh.delivered_events, YEAR_END)
    assert [tuple(r) for r in got.orderBy("age_days").collect()] == [("BM", 10, 3, 1, pytest.approx(2 / 3)), ("BM", 30, 1, 1, 0.0)]


def outlook_of(wh: Warehouse, as_of) -> dict:
    rows = outlook.committed_mrr_outlook(wh.fct_mrr_runs, wh.coverage_periods, wh.plan_segments, wh.stg_plans, as_of).collect()
    return {r.month.month: tuple(map(int, r[1:])) for r in rows}


def test_outlook_follows_plans_and_ends(spark):
    """S1 moves up in March and ends in May; S2 does not renew after February; S3 renews; S4 ended already."""
    raw = frames(spark, raw_subscriptions=[
        sub("S1", "2025-01-01", canceled="2026-05-10", cpe="2026-12-31"), sub("S2", "2025-01-01", plan="PM", cpe="2026-02-28", auto_renew=False),
        sub("S3", "2025-01-01", cpe="2026-01-31"), sub("S4", "2025-01-01", canceled="2025-11-30", cpe="2026-01-31")],
        raw_subscription_events=[event("E1", "S1", "plan_changed", "2025-12-01", "2026-03-05", old="BM", new="PM"),
                                 event("E2", "S1", "plan_changed", "2025-12-01", "2026-06-05", old="PM", new="BM")])
    got = outlook_of(Warehouse(spark, raw), YEAR_END)
    assert got == {1: (120, 0, 0, 120), 2: (120, -60, 0, 60), 3: (60, 0, 30, 90), 4: (90, 0, 0, 90), 5: (90, -60, 0, 30),
                   **{m: (30, 0, 0, 30) for m in range(6, 13)}}
    with pytest.raises(ValueError):
        outlook_of(Warehouse(spark, raw), dt.date(2025, 12, 30))


def test_receivables_grow_older_until_paid(spark):
    raw = frames(spark, raw_invoices=[
        invoice("I1", "S1", "2025-08-31", "open"), invoice("I2", "S1", "2025-09-10", paid="2025-11-30"),
        invoice("I3", "S1", "2025-09-10", "uncollectible"), invoice("I4", "S1", "2025-09-10"),
        invoice("I5", "S1", "2025-12-20", "open", total="-5.00"), invoice("I6", "S1", "2026-01-01", "open")])
    rows = accounting.receivables_aging(Warehouse(spark, raw).stg_invoices, dt.date(2025, 12, 25)).orderBy("month").collect()
    assert [(r.month.month, *map(int, r[2:])) for r in rows] == [
        (8, 1, 30, 0, 0, 0, 30), (9, 2, 60, 0, 0, 0, 60), (10, 2, 0, 30, 30, 0, 60), (11, 1, 0, 0, 0, 30, 30), (12, 2, -5, 0, 0, 30, 25)]


def test_a_closed_book_never_changes(spark, scratch_dir):
    """A cancellation of January that is recorded in March restates January and February, not their books."""
    known = [event("E1", "S1", "created", "2025-01-05", new="BM"), event("E2", "S2", "created", "2025-01-05", new="PM")]
    late = event("E3", "S1", "canceled", "2025-03-02", "2025-01-20")
    path = os.path.join(scratch_dir, "books")

    def close(rows, as_of):
        wh = Warehouse(spark, frames(spark, raw_subscription_events=rows))
        books = closing.close_books(spark, path, wh.delivered_events, wh.stg_plans, as_of)
        return books, closing.restatements(books, wh.delivered_events, wh.stg_plans, as_of)

    def files():
        return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns
                for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}

    close(known, dt.date(2025, 2, 28))
    before = files()
    close(known, dt.date(2025, 3, 30))
    assert before == files()
    # An entry that claims to be from January, but arrives after the closing, leaves the books as they are too.
    hidden = event("E4", "S2", "paused", "2025-01-10")
    books, report = close([*known, late, hidden], dt.date(2025, 3, 31))
    assert before.items() <= files().items()
    assert Counter(r.month.month for r in books.collect()) == {1: 2, 2: 2, 3: 2}
    assert [(r.month.month, *map(int, r[1:])) for r in report.orderBy("month").collect()] == [
        (1, 90, 0, -90, 2), (2, 90, 0, -90, 2), (3, 0, 0, 0, 0)]
