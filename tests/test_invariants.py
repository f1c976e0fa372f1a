"""Invariants: equivalent paths agree, histories do not overlap, bridges balance."""

from __future__ import annotations

import datetime as dt

import os
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from revspine.operators import metrics, revenue, temporal
from revspine.plans.warehouse import Warehouse


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def wh(request, spark, data_root):
    return Warehouse.from_path(spark, os.path.join(data_root, request.param))


def test_day_and_run_paths_agree(wh):
    daily = wh.customer_mrr_daily
    last = wh.last_fact_day
    assert bag(revenue.customer_mrr_monthly(daily)) == bag(wh.customer_mrr_monthly)
    assert bag(revenue.customer_mrr_monthly(daily, basis="prior_close", last_day=last)) == bag(
        wh.mrr_movements_prior_close.select("customer_id", "month", "mrr_start", "mrr_end"))
    assert bag(revenue.closing_mrr(daily, last)) == bag(
        wh.closing_mrr.select("customer_id", "month", "closing"))


def test_fact_is_status_days_joined_to_plan_days(wh):
    sd = wh.status_daily.select("subscription_id", "date_day", "customer_id", "daily_status")
    pdl = wh.plan_daily.select("subscription_id", "date_day", "plan_id")
    prices = wh.stg_plans.select("plan_id", "mrr_equivalent")
    joined = (sd.join(pdl, ["subscription_id", "date_day"]).join(prices, "plan_id", "left")
                .where(~F.coalesce((F.col("daily_status") == "active") & (F.col("mrr_equivalent") < 0), F.lit(False))))
    cols = ["subscription_id", "date_day", "customer_id", "daily_status", "plan_id"]
    assert bag(joined.select(*cols)) == bag(wh.contract_mrr_daily.select(*cols))
    separate = revenue.mrr_runs(wh.status_runs, wh.plan_runs, wh.stg_plans)
    assert bag(revenue.contract_mrr_daily(separate)) == bag(wh.contract_mrr_daily)


def test_segments_never_overlap(wh):
    for seg, start, end in ((wh.status_segments, "status_start_date", "status_end_date"),
                            (wh.plan_segments, "plan_start_date", "plan_end_date")):
        w = Window.partitionBy("subscription_id").orderBy(start)
        bad = seg.withColumn("next", F.lead(start).over(w)).where(
            (F.col(end).isNull() & F.col("next").isNotNull()) | (F.col(end) != F.col("next")))
        assert bad.count() == 0


def test_bridges_balance(wh):
    for mv in (wh.mrr_movements, wh.mrr_movements_prior_close):
        b = metrics.mrr_bridge(mv)
        off = b.where(F.col("opening_mrr") + F.col("new_mrr") + F.col("expansion_mrr") + F.col("contraction_mrr")
                      + F.col("churn_mrr") != F.col("closing_mrr"))
        assert off.count() == 0
    w = Window.orderBy("month")
    pc = metrics.mrr_bridge(wh.mrr_movements_prior_close).withColumn("prev", F.lag("closing_mrr").over(w))
    assert pc.where(F.coalesce("prev", F.lit(0)) != F.col("opening_mrr")).count() == 0


def test_status_runs_cover_every_covered_day_once(wh):
    runs = temporal.status_runs(wh.coverage_periods, wh.status_segments, *wh.spine_bounds)
    total = runs.agg(F.sum(F.datediff("run_to", "run_from") + 1)).first()[0]
    lo, hi = wh.spine_bounds
    cov = wh.coverage_periods.select(
        F.greatest("active_from_date", F.lit(lo)).alias("a"), F.least("active_to_date", F.lit(hi)).alias("b")
    ).where("a <= b").agg(F.sum(F.datediff("b", "a") + 1)).first()[0]
    assert total == cov


def test_signup_anchored_cohorts_match_brute_force(wh):
    last = wh.last_fact_day
    got = {(r.cohort_month, r.months_since): (r.cohort_customers, r.retained_customers)
           for r in metrics.cohort_logo_retention(wh.closing_mrr, wh.first_paid, last, anchor="signup",
                                                  customers=wh.stg_customers).collect()}
    closing = {}
    for r in wh.customer_mrr_daily.collect():
        import calendar
        end = r.date_day.replace(day=calendar.monthrange(r.date_day.year, r.date_day.month)[1])
        if r.date_day == min(end, last):
            closing[(r.customer_id, r.date_day.replace(day=1))] = r.customer_mrr
    last_month = last.replace(day=1)
    members = {}
    for c in wh.stg_customers.collect():
        if c.created_at is not None and c.created_at.date().replace(day=1) <= last_month:
            members[c.customer_id] = c.created_at.date().replace(day=1)
    want = {}
    for cohort in set(members.values()):
        size = sum(1 for m in members.values() if m == cohort)
        k, month = 0, cohort
        while month <= last_month:
            kept = sum(1 for c, m in members.items() if m == cohort and closing.get((c, month), 0) > 0)
            want[(cohort, k)] = (size, kept)
            k += 1
            month = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    assert got == want


def test_spine_bounds_can_be_given(spark, wh):
    spine = temporal.date_spine(wh.stg_subscriptions, "2025-12-31", start="2025-03-01", end="2025-03-31")
    days = [r.date_day for r in spine.orderBy("date_day").collect()]
    assert days[0] == dt.date(2025, 3, 1) and days[-1] == dt.date(2025, 3, 31) and len(days) == 31
